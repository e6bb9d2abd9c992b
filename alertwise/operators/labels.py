"""Fraud labels for sheet payments and the audit of label coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertwise.functions.frames import one_row
from alertwise.functions.text import is_fraud_status, is_reviewed


def label_lookup(scoped: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per distinct scoped payment id with is_fraud / is_bad (false when unknown).

    The label table is first narrowed to the requested ids with a semi join, so
    the per-payment flags are aggregated only for sheet payments; repeated or
    conflicting label rows collapse under bool_or.
    """
    ids = scoped.select("payment_id").distinct()
    flags = (labels.join(ids, "payment_id", "left_semi")
             .groupBy("payment_id")
             .agg(F.bool_or("is_fraud").alias("is_fraud"), F.bool_or("is_bad").alias("is_bad"),
                  F.lit(True).alias("_has_label")))
    return ids.join(flags, "payment_id", "left").select(
        "payment_id",
        F.coalesce("is_fraud", F.lit(False)).alias("is_fraud"),
        F.coalesce("is_bad", F.lit(False)).alias("is_bad"),
        F.coalesce("_has_label", F.lit(False)).alias("has_label"))


def label_audit(scoped: DataFrame, looked_up: DataFrame) -> DataFrame:
    """Label coverage and the effect of review exclusions on scoped rows (one row)."""
    rows = scoped.join(looked_up, "payment_id", "left")
    sheet_fraud = is_fraud_status(F.col("risk_status"))
    return one_row(
        looked_up.agg(F.count_if(~F.col("has_label")).alias("ids_without_label")),
        rows.agg(
            F.count_if(F.col("is_fraud")).alias("label_fraud_rows"),
            F.count_if(~F.coalesce(F.col("is_fraud"), F.lit(False)) & sheet_fraud).alias("sheet_only_fraud_rows"),
            F.count(F.lit(1)).alias("rows_before"),
            F.count_if(is_reviewed(F.col("reviewed"))).alias("rows_after")))
