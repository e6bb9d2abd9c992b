"""Incremental value: fraud an alert catches beyond existing decisions, and its review load.

A flagged payment is incremental when its first decision would not have
stopped it: the system approved it, or it was held only for policy or
compliance.  The decision log is the largest input, so it is narrowed to
flagged entities with a semi join before anything is ranked, and the first
decision per entity uses a top-1 window that Spark limits map-side
(WindowGroupLimit) so a hot entity never piles up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alertwise.config import (BAD_RATE_PCT, BAD_RATE_PCT_WITH_VALUE, FAIL_TO_FETCH, MONTHLY_FRAUD_TPV,
                              MONTHLY_LOAD_CAP, TIMEFRAMES)
from alertwise.functions.metrics import monthly_count, monthly_money, rate_pct_half_up

INCREMENTAL_SCHEMA = (
    "alert_name string, timeframe string, manual_review_load bigint, fraud_count bigint, "
    "bad_rate_pct double, fraud_tpv decimal(18,2), monthly_manual_review_load bigint, "
    "monthly_fraud_tpv decimal(18,2), passes_threshold boolean, error string")

# What is counted over outcomes; all other figures follow from these.
COUNTED = ("manual_review_load", "fraud_count", "fraud_tpv")


def first_decision(decisions: DataFrame, codes: DataFrame) -> DataFrame:
    """Earliest decision of each entity over its whole history, with its code's subcategory.

    Order: created_at (nulls last), code_id (nulls last), source, decision,
    decision_id.  Exact repeated rows tie completely and yield the same row.
    """
    w = Window.partitionBy("entity_id").orderBy(
        F.asc_nulls_last("created_at"), F.asc_nulls_last("code_id"), "source", "decision", "decision_id")
    first = (decisions.select("entity_id", "decision_id", "decision", "source", "code_id", "created_at")
             .withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn"))
    code_sub = codes.select("code_id", "subcategory").dropDuplicates(["code_id"])
    return first.join(code_sub, "code_id", "left").select(
        "entity_id", "decision_id", "decision", "source", "code_id", "created_at", "subcategory")


def flagged_decisions(decisions: DataFrame, hits: DataFrame) -> DataFrame:
    """Every decision of a flagged payment, at any time; repeats of a decision row stay."""
    ids = hits.select(F.col("payment_id").alias("entity_id")).distinct()
    return decisions.join(ids, "entity_id", "left_semi").select(*decisions.columns)


def is_incremental(subcategory, source, decision):
    return subcategory.isin("policy", "compliance") | ((source == "system") & (decision == "approve"))


def incremental_payments(hits: DataFrame, decisions: DataFrame, codes: DataFrame) -> DataFrame:
    """Hits whose first decision is policy/compliance or a system approve (exact comparisons)."""
    first = first_decision(flagged_decisions(decisions, hits), codes)
    joined = hits.join(first.withColumnRenamed("entity_id", "payment_id"), "payment_id")
    keep = F.coalesce(is_incremental(F.col("subcategory"), F.col("source"), F.col("decision")), F.lit(False))
    return joined.where(keep).select("alert_name", "timeframe", "payment_id", "decision", "source", "subcategory")


def incremental_outcomes(incremental: DataFrame, labels: DataFrame) -> DataFrame:
    """Incremental payments with each matching label row's amount and fraud flag; unlabelled drop out."""
    return incremental.join(labels.select("payment_id", "amount", "is_fraud"), "payment_id").select(
        "alert_name", "timeframe", "payment_id", "amount", "is_fraud")


def outcome_metrics(outcomes: DataFrame, keys=("alert_name", "timeframe")) -> DataFrame:
    """Load, fraud count and fraud value per alert and timeframe (null amounts add nothing)."""
    return outcomes.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("manual_review_load"),
        F.count_if(F.col("is_fraud")).alias("fraud_count"),
        F.sum(F.when(F.col("is_fraud"), F.col("amount"))).alias("fraud_tpv"))


def passes_threshold(rate, monthly_tpv, monthly_load):
    return (((rate >= BAD_RATE_PCT) | ((rate >= BAD_RATE_PCT_WITH_VALUE) & (monthly_tpv >= MONTHLY_FRAUD_TPV)))
            & (monthly_load < MONTHLY_LOAD_CAP))


def finish_metrics(grid: DataFrame, metrics: DataFrame, timeframes=TIMEFRAMES, keys=("alert_name", "timeframe")) -> DataFrame:
    """Complete figures for every grid row (keys and error); missing metrics are zeros."""
    m = grid.join(metrics, [*keys], "left")
    counted = {c: F.when(F.col("error").isNull(), F.col(c)) for c in COUNTED}
    return with_figures(m.withColumns(counted), [*keys], timeframes, ["error"])


def with_figures(counted: DataFrame, keys: list[str], timeframes=TIMEFRAMES, rest=()) -> DataFrame:
    """Rate, monthly figures and verdict of each row with load, fraud count, fraud value and timeframe; nulls are zeros."""
    days = F.create_map(*[x for name, _, _, d in timeframes for x in (F.lit(name), F.lit(d))])
    load, fraud, tpv = (F.coalesce(c, F.lit(0)) for c in COUNTED)
    out = counted.select(*keys, load.cast("bigint").alias("manual_review_load"), fraud.cast("bigint").alias("fraud_count"),
                         tpv.cast("decimal(18,2)").alias("fraud_tpv"), *rest, days[F.col("timeframe")].alias("_days"))
    out = out.select(
        *keys, "manual_review_load", "fraud_count",
        rate_pct_half_up(F.col("fraud_count"), F.col("manual_review_load")).alias("bad_rate_pct"),
        "fraud_tpv",
        monthly_count(F.col("manual_review_load"), F.col("_days")).alias("monthly_manual_review_load"),
        monthly_money(F.col("fraud_tpv"), F.col("_days")).alias("monthly_fraud_tpv"),
        *rest)
    return out.select(
        *keys, "manual_review_load", "fraud_count", "bad_rate_pct", "fraud_tpv",
        "monthly_manual_review_load", "monthly_fraud_tpv",
        passes_threshold(F.col("bad_rate_pct"), F.col("monthly_fraud_tpv"),
                         F.col("monthly_manual_review_load")).alias("passes_threshold"),
        *rest)


def evaluation_grid(qualifying: DataFrame, definitions: DataFrame, skip=(), timeframes=TIMEFRAMES,
                    failed: dict[str, str] | None = None) -> DataFrame:
    """(alert_name, timeframe, error) for every qualifying alert; error null when it will be evaluated.

    error is 'Fail to fetch' when the catalogue holds the fetch-failure marker,
    'missing' when no definition was found and 'skipped' for skip-listed alerts.
    ``failed`` holds the error text of alerts whose definition can't be evaluated.
    """
    status = definitions.select(F.col("alert"), "status")
    q = qualifying.select("alert").join(status, "alert", "left")
    error = (F.when(F.col("status") == "failed", F.lit(FAIL_TO_FETCH))
             .when(F.col("status").isNull() | (F.col("status") == "missing"), F.lit("missing"))
             .when(F.col("alert").isin(*skip) if skip else F.lit(False), F.lit("skipped")))
    for name, text in (failed or {}).items():
        error = error.when(F.col("alert") == name, F.lit(text))
    tf = F.array(*[F.lit(name) for name, _, _, _ in timeframes])
    return q.select(F.col("alert").alias("alert_name"), F.explode(tf).alias("timeframe"), error.alias("error"))


def escalated_alerts(incremental_value: DataFrame) -> DataFrame:
    """Alerts passing in at least one timeframe, with the passing timeframes sorted."""
    return (incremental_value.where(F.col("passes_threshold"))
            .groupBy("alert_name").agg(F.array_sort(F.collect_set("timeframe")).alias("passing_timeframes")))
