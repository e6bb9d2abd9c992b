"""From alert conditions to rule leaves: features, operators, dates and coverage.

Conditions arrive as one row per node of each alert's WHERE-clause tree.
Mapping a leaf is a join with the feature catalogue; translating its SQL
operator and operands into rule leaves is a projection of built-in string
and JSON functions, so the whole conversion runs as ordinary Spark stages.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NUM = r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
_DATEADD = r"(?i)^\s*DATEADD\(\s*day\s*,\s*([+-]?[0-9]+)\s*,\s*CURRENT_DATE\(\s*\)\s*\)\s*$"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def leaves(conditions: DataFrame) -> DataFrame:
    return conditions.where(F.col("node_type") == "leaf").dropDuplicates(["alert_name", "node_id"])


def feature_mapping(conditions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each leaf's feature, or status skipped/unmapped, from the catalogue (exact alias and column)."""
    lv = leaves(conditions).select("alert_name", "node_id", "table_alias", "column_name")
    cat = catalog.select(F.col("table_alias").alias("_a"), F.col("column_name").alias("_c"),
                         "feature", "value_type", "verdict")
    j = lv.join(cat, (F.col("table_alias") == F.col("_a")) & (F.col("column_name") == F.col("_c")), "left")
    is_mapped = (F.col("verdict") == "mapped") & F.col("feature").isNotNull()
    agg = j.groupBy("alert_name", "node_id", "table_alias", "column_name").agg(
        F.min(F.when(is_mapped, F.col("feature"))).alias("feature"),
        F.min_by(F.when(is_mapped, F.col("value_type")), F.when(is_mapped, F.col("feature"))).alias("value_type"),
        F.bool_or(F.coalesce(F.col("verdict") == "skipped", F.lit(False))).alias("_skipped"))
    status = (F.when(F.col("feature").isNotNull(), F.lit("mapped"))
               .when(F.col("_skipped"), F.lit("skipped")).otherwise(F.lit("unmapped")))
    return agg.select("alert_name", "node_id", "table_alias", "column_name", "feature", "value_type",
                      status.alias("status"))


def json_text(c: Column) -> Column:
    """JSON string literal for text (quotes and escapes handled by to_json)."""
    arr = F.to_json(F.array(c))
    return F.substring(arr, F.lit(2), F.length(arr) - 2)


def _typed_value(o: Column, value_type: Column, routing: Column) -> Column:
    """JSON text of one operand for the feature's value type; null when it does not fit."""
    bare = F.regexp_replace(F.trim(o), r"^'(.*)'$", "$1")
    number = F.when(bare.rlike(_NUM), F.regexp_replace(bare, r"^(-?)0+(?=[0-9])", "$1"))
    boolean = F.when(F.lower(bare).isin("true", "false"), F.lower(bare))
    text = F.when(routing & o.rlike(r"^[0-9]{1,8}$"), F.lpad(o, 9, "0")).otherwise(o)
    return (F.when(value_type == "number", number)
             .when(value_type == "boolean", boolean)
             .when(value_type == "date", F.lit(None).cast("string"))
             .otherwise(json_text(text)))


_COMPARE = {"=": "equal", "<>": "notEqual", "!=": "notEqual", ">": "greaterThan",
            ">=": "greaterThanInclusive", "<": "lessThan", "<=": "lessThanInclusive"}


def operator_mapping(conditions: DataFrame, mapped: DataFrame) -> DataFrame:
    """Rule leaves (fact, operator, JSON value) for each mapped condition leaf.

    One row per leaf with seq 1, two for BETWEEN; a leaf that cannot be
    expressed gets one row with null operator and value.
    """
    lv = leaves(conditions).select("alert_name", "node_id", "sql_operator", "operands")
    m = mapped.where(F.col("status") == "mapped").select("alert_name", "node_id", "column_name", "feature",
                                                          "value_type")
    j = m.join(lv, ["alert_name", "node_id"])
    op = F.upper(F.regexp_replace(F.trim(F.col("sql_operator")), r"\s+", " "))
    ops = F.coalesce(F.col("operands"), F.array().cast("array<string>"))
    n = F.size(ops)
    vt = F.col("value_type")
    routing = (F.col("column_name") == "routing_number") | F.col("feature").contains("routing_number")
    first = F.get(ops, 0)
    second = F.get(ops, 1)
    v1 = _typed_value(first, vt, routing)
    v2 = _typed_value(second, vt, routing)
    dateadd_days = F.regexp_extract(first, _DATEADD, 1)
    is_dateadd = first.rlike(_DATEADD)
    in_values = F.transform(ops, lambda o: _typed_value(o, vt, routing))
    in_ok = (n > 0) & F.forall(in_values, lambda v: v.isNotNull())
    in_json = F.concat(F.lit("["), F.array_join(in_values, ","), F.lit("]"))
    # LIKE 'X%' where X has no other wildcard: a case-insensitive prefix regex.
    like_prefix = F.regexp_extract(first, r"^([^%_]*)%$", 1)
    like_ok = first.rlike(r"^[^%_]*%$")
    escaped = F.regexp_replace(like_prefix, r"([\\.^$|?*+()\[\]{}])", r"\\$1")
    like_json = F.to_json(F.struct(F.concat(F.lit("^"), escaped).alias("pattern"), F.lit("i").alias("flags")))
    date_json = F.to_json(F.struct(dateadd_days.cast("int").alias("daysOffset"),
                                   (op == ">=").alias("inclusive")))

    def leaf(seq, operator, value):
        return F.struct(F.lit(seq).alias("seq"), operator.alias("operator"), value.alias("value_json"))

    none = F.array(leaf(1, F.lit(None).cast("string"), F.lit(None).cast("string")))
    compare_op = F.create_map(*[x for k, v in _COMPARE.items() for x in (F.lit(k), F.lit(v))])[op]
    single = (n == 1)
    rows = (
        F.when(op.isin("IS NULL", "IS NOT NULL"),
               F.array(leaf(1, F.when(op == "IS NULL", F.lit("isNull")).otherwise(F.lit("isNotNull")), F.lit("null"))))
        .when(op.isin(">=", ">") & single & (vt == "date") & is_dateadd,
              F.array(leaf(1, F.lit("isDateWithinRange"), date_json)))
        .when(compare_op.isNotNull() & single & v1.isNotNull(), F.array(leaf(1, compare_op, v1)))
        .when(op.isin("IN", "NOT IN") & in_ok,
              F.array(leaf(1, F.when(op == "IN", F.lit("in")).otherwise(F.lit("notIn")), in_json)))
        .when((op == "BETWEEN") & (n == 2) & v1.isNotNull() & v2.isNotNull(),
              F.array(leaf(1, F.lit("greaterThanInclusive"), v1), leaf(2, F.lit("lessThanInclusive"), v2)))
        .when((op == "LIKE") & single & like_ok & (vt == "string"),
              F.array(leaf(1, F.lit("regExpMatches"), like_json)))
        .otherwise(none))
    out = j.select("alert_name", "node_id", F.col("feature").alias("fact"), F.explode(rows).alias("r"))
    return out.select("alert_name", "node_id", F.col("r.seq").cast("int").alias("seq"), "fact",
                      F.col("r.operator").alias("operator"), F.col("r.value_json").alias("value_json"))


def absolute_date_flags(conditions: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Leaf operands that are fixed calendar dates, with their offset from the run date."""
    lv = leaves(conditions).select("alert_name", "node_id", "table_alias", "column_name", "sql_operator",
                                   F.explode("operands").alias("operand"))
    d = F.try_to_date(F.col("operand"), "yyyy-MM-dd")
    flagged = lv.where(F.col("operand").rlike(_ISO_DATE) & d.isNotNull())
    run_date = F.lit(as_of.date())
    return flagged.select(
        "alert_name", "node_id", "table_alias", "column_name", "sql_operator",
        d.alias("literal_date"), F.datediff(d, run_date).cast("int").alias("days_offset"),
        F.lit("flag").alias("action")).dropDuplicates(["alert_name", "node_id", "literal_date"])


def relative_dates(conditions: DataFrame, mapped: DataFrame, as_of: dt.datetime) -> DataFrame:
    """``rule_json`` for each leaf that compares a date feature with fixed calendar dates.

    The dates become whole-day offsets from the run date.  On the run date, the
    rule is true, false or unknown exactly where the comparison with the dates
    at midnight is; later it moves along with the run date.
    """
    day = lambda i: F.datediff(F.try_to_date(F.get("operands", i), "yyyy-MM-dd"), F.lit(as_of.date()))
    dates = F.forall("operands", lambda o: o.rlike(_ISO_DATE) & F.try_to_date(o, "yyyy-MM-dd").isNotNull())
    lv = leaves(conditions).where(dates).select(
        "alert_name", "node_id", F.upper(F.trim("sql_operator")).alias("op"), F.size("operands").alias("n"),
        day(0).alias("first"), F.coalesce(day(1), day(0)).alias("last"))
    dated = mapped.where("status = 'mapped' AND value_type = 'date'").select("alert_name", "node_id", "feature")

    def since(days: str, inclusive: bool, negated: bool = False) -> Column:
        return F.struct(F.col("feature").alias("fact"), F.lit("$.value").alias("path"), F.lit("isDateWithinRange").alias("operator"),
                        F.struct(F.col(days).alias("daysOffset"), F.lit(inclusive).alias("inclusive")).alias("value"),
                        F.lit(True if negated else None).cast("boolean").alias("not"))

    def within(negated: bool = False) -> Column:
        return F.to_json(F.struct(F.array(since("first", True), since("last", False, negated=True)).alias("all"),
                                  F.lit(True if negated else None).cast("boolean").alias("not")))

    one = F.col("n") == 1
    rule = (F.when((F.col("op") == "BETWEEN") & (F.col("n") == 2) | (F.col("op") == "=") & one, within())
            .when(F.col("op").isin("<>", "!=") & one, within(negated=True))
            .when((F.col("op") == ">=") & one, F.to_json(since("first", True)))
            .when((F.col("op") == ">") & one, F.to_json(since("first", False)))
            .when((F.col("op") == "<") & one, F.to_json(since("first", True, negated=True)))
            .when((F.col("op") == "<=") & one, F.to_json(since("first", False, negated=True))))
    return lv.join(dated, ["alert_name", "node_id"]).select("alert_name", "node_id", rule.alias("rule_json")).where(
        "rule_json IS NOT NULL")


def feature_suggestions(mapped: DataFrame, catalog: DataFrame) -> DataFrame:
    """Candidate features for unmapped leaves by keyword search of feature names.

    Keywords are the lower-cased column name and its underscore parts of four
    or more characters.  The catalogue's feature names are a fixed, small set,
    so each distinct keyword is matched with it once and joined back to its leaves.
    """
    um = mapped.where(F.col("status") == "unmapped").select(
        "alert_name", "node_id", "column_name",
        F.array_distinct(F.concat(
            F.array(F.lower("column_name")),
            F.filter(F.split(F.lower("column_name"), "_"), lambda p: F.length(p) >= 4))).alias("_kw"))
    feats = catalog.where(F.col("feature").isNotNull()).select("feature").distinct()
    leaves = um.select("alert_name", "node_id", "column_name", F.explode("_kw").alias("_kw"))
    found = leaves.select("_kw").distinct().join(feats, F.lower(F.col("feature")).contains(F.col("_kw")))
    return leaves.join(found, "_kw").select("alert_name", "node_id", "column_name", "feature").distinct()


def mapping_coverage(conditions: DataFrame, mapped: DataFrame, ops: DataFrame) -> DataFrame:
    """Per alert: leaf counts by status, unsupported mapped leaves, missing columns, convertibility."""
    unsupported = ops.groupBy("alert_name", "node_id").agg(
        F.bool_or(F.col("operator").isNull()).alias("_unsupported"))
    m = mapped.join(unsupported, ["alert_name", "node_id"], "left")
    per = m.groupBy("alert_name").agg(
        F.count(F.lit(1)).alias("leaves"),
        F.count_if(F.col("status") == "mapped").alias("mapped"),
        F.count_if(F.col("status") == "skipped").alias("skipped"),
        F.count_if(F.col("status") == "unmapped").alias("unmapped"),
        F.count_if((F.col("status") == "mapped") & F.coalesce(F.col("_unsupported"), F.lit(False)))
        .alias("unsupported"),
        F.array_sort(F.collect_set(F.when(F.col("status") == "unmapped",
                                          F.concat_ws(".", "table_alias", "column_name")))).alias("missing_columns"))
    alerts = conditions.select("alert_name").distinct()
    j = alerts.join(per, "alert_name", "left")
    z = F.lit(0).cast("bigint")
    return j.select(
        "alert_name",
        F.coalesce("leaves", z).alias("leaves"), F.coalesce("mapped", z).alias("mapped"),
        F.coalesce("skipped", z).alias("skipped"), F.coalesce("unmapped", z).alias("unmapped"),
        F.coalesce("unsupported", z).alias("unsupported"),
        F.coalesce("missing_columns", F.array().cast("array<string>")).alias("missing_columns"),
        ((F.coalesce("unmapped", z) == 0) & (F.coalesce("unsupported", z) == 0)).alias("fully_mappable"),
    )
