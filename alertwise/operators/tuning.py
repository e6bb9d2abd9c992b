"""The smallest payment amount that makes an alert worth its review load."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alertwise.config import TIMEFRAMES
from alertwise.operators.incremental import COUNTED, outcome_metrics, with_figures

STEP = 1000  # amounts are summed up by thousands first, so that no task sorts all amounts of an alert


def figures_from_amount(points: DataFrame, timeframes=TIMEFRAMES) -> DataFrame:
    """Figures of each alert at every amount it could start from, counting all payments of at least that amount.

    ``points`` has one row per alert, timeframe and paid amount with what was counted there.
    """
    group = ["alert_name", "timeframe", "step"]
    points = points.withColumn("step", F.floor(F.col("paid") / STEP))
    higher = Window.partitionBy(*group[:2]).orderBy(F.desc("step")).rowsBetween(Window.unboundedPreceding, -1)
    above = points.groupBy(*group).agg(*[F.sum(c).alias(c) for c in COUNTED]).select(
        *group, *[F.sum(c).over(higher).alias(f"above_{c}") for c in COUNTED])
    within = Window.partitionBy(*group).orderBy(F.desc("paid")).rowsBetween(Window.unboundedPreceding, 0)
    sums = {c: F.coalesce(F.sum(c).over(within), F.lit(0)) for c in COUNTED}
    total = {c: F.col(c) + F.coalesce(f"above_{c}", F.lit(0)) for c in COUNTED}
    return with_figures(points.withColumns(sums).join(above, group).withColumns(total),
                        ["alert_name", "timeframe", "paid"], timeframes)


def tune_amounts(alerts: DataFrame, outcomes: DataFrame, payments: DataFrame, timeframes=TIMEFRAMES,
                 chosen_on: str = "mature_90_30") -> DataFrame:
    """Each alert's best minimum amount, and its figures from there on in every timeframe.

    The minimum is the paid amount at which the alert passes escalation in
    timeframe ``chosen_on`` with the most fraud value; the greatest of several.
    It is null, and all payments count, where the alert passes at none.  The
    other timeframes only show how the choice does on payments it wasn't made on.
    """
    paid = payments.select("payment_id", F.col("amount").alias("paid"))
    points = outcome_metrics(outcomes.join(paid, "payment_id"), ("alert_name", "timeframe", "paid"))
    best = (figures_from_amount(points.where(F.col("timeframe") == chosen_on), timeframes).where("passes_threshold")
            .groupBy("alert_name").agg(F.max(F.struct("fraud_tpv", "paid"))["paid"].alias("min_amount")))
    kept = (points.join(best, "alert_name", "left").where("min_amount IS NULL OR paid >= min_amount")
            .groupBy("alert_name", "timeframe").agg(*[F.sum(c).alias(c) for c in COUNTED]))
    every = alerts.select("alert_name", F.explode(F.array(*[F.lit(name) for name, *_ in timeframes])).alias("timeframe"))
    return with_figures(every.join(best, "alert_name", "left").join(kept, ["alert_name", "timeframe"], "left"),
                        ["alert_name", "timeframe", "min_amount"], timeframes)
