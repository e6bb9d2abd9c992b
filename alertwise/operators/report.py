"""Recommendations, report text and the run summary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertwise.config import MIN_PRECISION_PCT, PRECISION_WINDOWS, TIMEFRAMES
from alertwise.functions.frames import one_row


def recommendations(escalated: DataFrame, definitions: DataFrame, precision: DataFrame,
                    incremental: DataFrame, candidates: DataFrame, windows=PRECISION_WINDOWS,
                    timeframes=TIMEFRAMES, min_pct: float = MIN_PRECISION_PCT) -> DataFrame:
    """One evidence row per escalated alert: strong windows, both timeframes, SQL and rule."""
    order = F.create_map(*[x for i, (n, _) in enumerate(windows) for x in (F.lit(n), F.lit(i))])
    strong = precision.where(F.col("precision_pct") >= F.lit(float(min_pct))).groupBy("alert").agg(
        F.array_sort(F.collect_list(F.struct(
            order[F.col("time_window")].alias("_o"), "time_window", "precision_pct", "total_payments",
            "fraud_payments"))).alias("_w"))
    strong = strong.select(F.col("alert").alias("alert_name"), F.transform("_w", lambda s: F.struct(
        s["time_window"].alias("time_window"), s["precision_pct"].alias("precision_pct"),
        s["total_payments"].alias("total_payments"), s["fraud_payments"].alias("fraud_payments")))
        .alias("precision_windows"))
    figs = []
    for name, _, _, _ in timeframes:
        t = F.col("timeframe") == name
        figs += [F.max(F.when(t, F.col("bad_rate_pct"))).alias(f"{name}_bad_rate_pct"),
                 F.max(F.when(t, F.col("monthly_fraud_tpv"))).alias(f"{name}_monthly_fraud_tpv"),
                 F.max(F.when(t, F.col("monthly_manual_review_load"))).alias(f"{name}_monthly_load"),
                 F.bool_or(F.when(t, F.col("passes_threshold"))).alias(f"{name}_passes")]
    per_tf = incremental.groupBy("alert_name").agg(*figs)
    defs = definitions.select(F.col("alert").alias("alert_name"), "url", "sql_text")
    rules = candidates.select("alert_name", F.col("conditions_json").alias("rule_json"))
    j = (escalated.select("alert_name").join(defs, "alert_name", "left").join(strong, "alert_name", "left")
         .join(per_tf, "alert_name", "left").join(rules, "alert_name", "left"))
    empty = F.array().cast("array<struct<time_window:string,precision_pct:double,total_payments:bigint,"
                           "fraud_payments:bigint>>")
    tf_cols = [c for name, _, _, _ in timeframes for c in
               (f"{name}_bad_rate_pct", f"{name}_monthly_fraud_tpv", f"{name}_monthly_load", f"{name}_passes")]
    return j.select("alert_name", "url", F.coalesce("precision_windows", empty).alias("precision_windows"),
                    *tf_cols, "sql_text", "rule_json")


NO_ALERTS_NOTICE = "No alerts qualified for escalation in this run."


def report_text(recs: DataFrame, timeframes=TIMEFRAMES) -> DataFrame:
    """Message text per recommended alert, or a single notice row when there is none."""
    windows = F.array_join(F.transform("precision_windows", lambda w: F.format_string(
        "%s %s%% (%d/%d)", w["time_window"], F.format_number(w["precision_pct"], 1),
        w["fraud_payments"], w["total_payments"])), ", ")
    lines = [F.format_string("*%s*: recommended for escalation", F.col("alert_name")),
             F.concat(F.lit("Precision: "), F.when(F.size("precision_windows") > 0, windows).otherwise("none >= 10%"))]
    for name, _, _, _ in timeframes:
        lines.append(F.format_string(
            "%s: bad rate %s%%, monthly fraud TPV $%s, monthly review load %s %s", F.lit(name),
            F.format_number(F.col(f"{name}_bad_rate_pct"), 1), F.format_number(F.col(f"{name}_monthly_fraud_tpv"), 2),
            F.format_number(F.col(f"{name}_monthly_load"), 0),
            F.when(F.col(f"{name}_passes"), F.lit("(passes)")).otherwise(F.lit("(does not pass)"))))
    lines += [F.concat(F.lit("Query: "), F.coalesce("url", F.lit("unknown"))),
              F.concat(F.lit("SQL:\n"), F.coalesce("sql_text", F.lit(""))),
              F.concat(F.lit("Candidate rule: "), F.coalesce("rule_json", F.lit("none")))]
    texts = recs.select("alert_name", F.concat_ws("\n", *lines).alias("text"))
    notice = recs.agg(F.count(F.lit(1)).alias("n")).where(F.col("n") == 0).select(
        F.lit(None).cast("string").alias("alert_name"), F.lit(NO_ALERTS_NOTICE).alias("text"))
    return texts.unionByName(notice)


def run_summary(precision: DataFrame, qualifying: DataFrame, escalated: DataFrame, incremental: DataFrame,
                candidates: DataFrame, coverage: DataFrame) -> DataFrame:
    """One-row counts of a run; zeros for empty sources."""
    rules = candidates.join(coverage.select("alert_name", "fully_mappable"), "alert_name", "left")
    return one_row(
        precision.agg(F.count_distinct("alert").alias("alerts_evaluated")),
        qualifying.agg(F.count(F.lit(1)).alias("alerts_qualified")),
        escalated.agg(F.count(F.lit(1)).alias("alerts_escalated")),
        incremental.agg(F.count_if(F.col("error").isNull()).alias("evaluations_succeeded"),
                        F.count_if(F.col("error").isNotNull()).alias("evaluations_failed")),
        rules.agg(F.count(F.lit(1)).alias("rules_written"),
                  F.count_if(F.coalesce("fully_mappable", F.lit(False))).alias("rules_fully_mapped"),
                  F.count_if(F.col("skeleton")).alias("rules_skeleton")))
