"""Alert precision over nested trailing windows.

A pair is one alert name occurrence on a reviewed, in-scope sheet row.  Each
pair is tagged with every window it falls in by a projection (no join), and
all windows are aggregated together in one grouped pass with map-side partial
aggregation, so a hot alert only costs one partial row per task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alertwise.config import MIN_PRECISION_PCT, PRECISION_WINDOWS
from alertwise.functions.literals import ts_lit
from alertwise.functions.metrics import precision_pct
from alertwise.functions.text import is_fraud_status, is_reviewed, split_names

PRECISION_COLUMNS = ("time_window", "alert", "total_payments", "fraud_payments", "precision_pct")


def alert_pairs(scoped: DataFrame, looked_up: DataFrame) -> DataFrame:
    """Reviewed scoped rows exploded into payment-alert pairs tagged with fraud.

    Fraud is the label's is_fraud or the analyst verdict; repeats are kept and a
    name repeated within one cell gives two pairs.
    """
    rows = scoped.where(is_reviewed(F.col("reviewed"))).join(
        looked_up.select("payment_id", F.col("is_fraud").alias("_label")), "payment_id", "left")
    fraud = F.coalesce(F.col("_label"), F.lit(False)) | is_fraud_status(F.col("risk_status"))
    return rows.select(
        "source_file", "row_no", "payment_id",
        F.explode(split_names(F.col("alert_codes"))).alias("alert"),
        "added_at", fraud.alias("is_fraud"))


def _window_order(windows=PRECISION_WINDOWS):
    return F.create_map(*[x for i, (name, _) in enumerate(windows) for x in (F.lit(name), F.lit(i))])


def precision_order(df: DataFrame, windows=PRECISION_WINDOWS) -> DataFrame:
    """Order precision rows by window length, then alert in code-point order."""
    return df.orderBy(_window_order(windows)[F.col("time_window")], "alert")


def tag_windows(df: DataFrame, ts_col: str, as_of: dt.datetime, windows=PRECISION_WINDOWS) -> DataFrame:
    """Explode each row into every trailing window whose start (as_of - length) is <= ts."""
    tags = F.array_compact(F.array(*[
        F.when(F.col(ts_col) >= ts_lit(as_of - dt.timedelta(days=d)), F.lit(name))
        for name, d in windows]))
    return df.select("*", F.explode(tags).alias("time_window"))


def window_precision(pairs: DataFrame, as_of: dt.datetime, windows=PRECISION_WINDOWS,
                     ts_col: str = "added_at") -> DataFrame:
    """Per window and alert: pairs, fraud pairs and half-even rounded precision.

    Groups without pairs give no row.  Rows are ordered by window length, then
    alert in code-point order.
    """
    tagged = tag_windows(pairs, ts_col, as_of, windows)
    agg = tagged.groupBy("time_window", "alert").agg(
        F.count(F.lit(1)).alias("total_payments"),
        F.count_if(F.col("is_fraud")).alias("fraud_payments"))
    out = agg.select(
        "time_window", "alert", "total_payments", "fraud_payments",
        precision_pct(F.col("fraud_payments"), F.col("total_payments")).alias("precision_pct"))
    return out


def window_coverage(pairs: DataFrame, as_of: dt.datetime, windows=PRECISION_WINDOWS) -> DataFrame:
    """Per window: distinct alerts and pairs, with zero rows for empty windows."""
    tagged = tag_windows(pairs, "added_at", as_of, windows)
    agg = tagged.groupBy("time_window").agg(
        F.count_distinct("alert").alias("alerts"), F.count(F.lit(1)).alias("pairs"))
    spark = pairs.sparkSession
    all_windows = spark.createDataFrame([(n, i) for i, (n, _) in enumerate(windows)],
                                        "time_window string, _ord int")
    return (F.broadcast(all_windows).join(agg, "time_window", "left")
            .select("time_window",
                    F.coalesce("alerts", F.lit(0)).cast("bigint").alias("alerts"),
                    F.coalesce("pairs", F.lit(0)).cast("bigint").alias("pairs"), "_ord")
            .orderBy("_ord").drop("_ord"))


def qualifying_alerts(precision: DataFrame, min_pct: float = MIN_PRECISION_PCT) -> DataFrame:
    """Alerts with a rounded precision >= min_pct in some window, with their best precision."""
    return precision.groupBy("alert").agg(
        F.max("precision_pct").alias("max_precision_pct"),
        F.bool_or(F.col("precision_pct") >= F.lit(float(min_pct))).alias("_ok"),
    ).where("_ok").select("alert", "max_precision_pct")


def precision_leaderboard(qualifying: DataFrame) -> DataFrame:
    """Qualifying alerts ranked by best precision, ties by name; ranks 1..n without gaps.

    The qualifying set holds one row per alert that reached the threshold, a
    catalogue-sized list, so the global ordering window runs on a small input.
    """
    from pyspark.sql import Window
    w = Window.orderBy(F.desc("max_precision_pct"), F.asc("alert"))
    return qualifying.select("alert", "max_precision_pct",
                             F.row_number().over(w).cast("int").alias("rank")).orderBy("rank")


def approx_flagged_payments(pairs: DataFrame, as_of: dt.datetime, windows=PRECISION_WINDOWS,
                            rsd: float = 0.01) -> DataFrame:
    """Estimated distinct payments (and fraud payments) per window and alert.

    HyperLogLog++ sketches are merged map-side, so the estimate costs a fixed
    amount of memory per group whatever the group's size; rsd 0.01 keeps the
    estimate well inside 5% relative error.
    """
    tagged = tag_windows(pairs, "added_at", as_of, windows)
    agg = tagged.groupBy("time_window", "alert").agg(
        F.approx_count_distinct("payment_id", rsd).cast("double").alias("distinct_payments"),
        F.approx_count_distinct(F.when(F.col("is_fraud"), F.col("payment_id")), rsd).cast("double")
        .alias("distinct_fraud_payments"))
    return agg


def precision_trend(backfill: DataFrame) -> DataFrame:
    """Each backfilled precision row with the previous run date's figure for the same alert and window.

    The previous run is the latest earlier run date that has a row for the
    alert and window (an empty window gives no row, so gaps are skipped).
    A window partition holds one row per run date of one alert and window,
    so no group grows with the payments.  change_pct is null on the first run.
    """
    w = Window.partitionBy("alert", "time_window").orderBy("run_date")
    prev_date = F.lag("run_date").over(w)
    prev_pct = F.lag("precision_pct").over(w)
    return backfill.select(
        "run_date", "time_window", "alert", "total_payments", "fraud_payments", "precision_pct",
        prev_date.alias("previous_run_date"), prev_pct.alias("previous_precision_pct"),
        F.bround(F.col("precision_pct") - prev_pct, 2).alias("change_pct"))
