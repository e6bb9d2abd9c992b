"""Declared schemas of the input tables and a reader that applies them.

Every input is read with its declared schema, so ids stay text and no type is
inferred.  Tables are Parquet by default; callers with other storage can pass
ready DataFrames to the operators instead.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, I, D, B, TS, DT = (
    T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BooleanType(),
    T.TimestampNTZType(), T.DateType(),
)
MONEY = T.DecimalType(18, 2)


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "alert_sheet": _schema(
        ("source_file", S), ("row_no", L), ("payment_id", S), ("amount", MONEY),
        ("payment_status", S), ("infra_risk_status", S), ("created_at", TS), ("org_id", S),
        ("alert_count", I), ("alert_codes", S), ("added_at", S), ("analyst", S),
        ("reviewed", S), ("risk_status", S), ("fraud_type", S), ("fraud_ring", S),
        ("notes", S), ("date_reviewed", S), ("alert_url", S)),
    "payment_labels": _schema(("payment_id", S), ("amount", MONEY), ("is_fraud", B), ("is_bad", B)),
    "decisions": _schema(
        ("decision_id", L), ("entity_id", S), ("decision", S), ("source", S),
        ("code_id", L), ("created_at", TS)),
    "decision_codes": _schema(("code_id", L), ("subcategory", S), ("code_name", S)),
    "payments": _schema(
        ("payment_id", S), ("org_id", S), ("delivery_method_id", S), ("amount", MONEY),
        ("created_at", TS), ("scheduled_date", DT), ("create_origin", S), ("status", S),
        ("partner_name", S), ("is_financed", B), ("money_direction", S)),
    "organizations": _schema(
        ("org_id", S), ("created_at", TS), ("create_origin", S), ("tax_id_type", S),
        ("company_name", S), ("decision_label", S)),
    "delivery_methods": _schema(
        ("delivery_method_id", S), ("delivery_type", S), ("created_at", TS),
        ("is_verified", B), ("routing_number", S), ("wire_aba", S), ("vendor_email", S)),
    "routing_risk": _schema(("routing_number", S), ("risk_category", S), ("bad_org_rate", D)),
    "model_results": _schema(("payment_id", S), ("created_at", TS), ("model_result", S)),
    "alert_catalog": _schema(("alert_name", S), ("url", S), ("sql_text", S)),
    "alert_conditions": _schema(
        ("alert_name", S), ("node_id", I), ("parent_id", I), ("node_type", S),
        ("negated", B), ("table_alias", S), ("column_name", S), ("sql_operator", S),
        ("operands", T.ArrayType(S))),
    "feature_catalog": _schema(
        ("table_alias", S), ("column_name", S), ("feature", S), ("value_type", S),
        ("verdict", S), ("note", S)),
    "rule_leaves": _schema(
        ("alert_name", S), ("node_id", L), ("seq", L), ("fact", S), ("operator", S), ("value_json", S)),
    "org_lists": _schema(
        ("org_id", S), ("vendor_email_domains", T.ArrayType(S)), ("review_labels", T.ArrayType(S))),
}


class Tables:
    """Reads the named input tables of one data folder with declared schemas.

    ``overrides`` maps a table name to a ready DataFrame, which is how a job
    runs on a restricted or streamed copy of one input.
    """

    def __init__(self, spark: SparkSession, base_dir: str, overrides: dict | None = None):
        self.spark = spark
        self.base_dir = base_dir
        self.overrides = dict(overrides or {})

    def path(self, name: str) -> str:
        for candidate in (f"{name}.parquet", name):
            p = os.path.join(self.base_dir, candidate)
            if os.path.exists(p) or "://" in self.base_dir:
                return p
        return os.path.join(self.base_dir, f"{name}.parquet")

    def __call__(self, name: str) -> DataFrame:
        if name in self.overrides:
            return self.overrides[name]
        reader = self.spark.read
        if name in SCHEMAS:
            reader = reader.schema(SCHEMAS[name])
        return reader.parquet(self.path(name))

    def with_table(self, name: str, df: DataFrame) -> "Tables":
        return Tables(self.spark, self.base_dir, {**self.overrides, name: df})


def empty(spark: SparkSession, schema: T.StructType | str) -> DataFrame:
    """An empty DataFrame with the given schema."""
    return spark.createDataFrame([], schema)
