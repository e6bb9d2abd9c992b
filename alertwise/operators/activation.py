"""The order in which rules are best activated."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertwise.functions.lineage import cut_lineage

ACTIVATION_SCHEMA = ("position int, alert_name string, added_reviews bigint, added_fraud_count bigint, "
                     "added_fraud_value decimal(18,2)")


def caught_payments(incremental: DataFrame, labels: DataFrame) -> DataFrame:
    """alert_name, payment_id, is_fraud and value of every labelled payment that a rule catches, once each.

    A payment is fraud when any of its labels says so; its value is the
    greatest amount among those labels.
    """
    caught = incremental.select("alert_name", "payment_id").distinct()
    judged = (labels.join(caught.select("payment_id").distinct(), "payment_id", "left_semi").groupBy("payment_id")
              .agg(F.coalesce(F.bool_or("is_fraud"), F.lit(False)).alias("is_fraud"),
                   F.coalesce(F.max(F.when(F.col("is_fraud"), F.col("amount"))), F.lit(0)).alias("value")))
    return caught.join(judged, "payment_id")


def activation_order(rules: list[str], caught: DataFrame) -> DataFrame:
    """Each rule's position when the next one is always that which adds the most fraud value.

    Ties go to the rule that adds fewer payments, then to the smaller name.
    Payments caught by the same rules are summed up once, so that a round reads
    one row per combination of rules; the driver only sees a row per rule.
    """
    groups = cut_lineage(
        caught.groupBy("payment_id", "is_fraud", "value").agg(F.collect_set("alert_name").alias("rules"))
        .groupBy(F.array_sort("rules").alias("rules"))
        .agg(F.count(F.lit(1)).alias("n"), F.count_if("is_fraud").alias("frauds"), F.sum("value").alias("value")))
    left, order = set(rules), []
    while left:
        active = F.array(*[F.lit(name) for *_, name in order]).cast("array<string>")
        gains = {r.rule: (r["value"], r.n, r.frauds) for r in
                 groups.where(~F.arrays_overlap("rules", active)).select(F.explode("rules").alias("rule"), "n", "frauds", "value")
                 .groupBy("rule").agg(*[F.sum(c).alias(c) for c in ("n", "frauds", "value")]).collect()}
        none = (Decimal(0), 0, 0)
        best = min(left, key=lambda name: (-gains.get(name, none)[0], gains.get(name, none)[1], name))
        order.append((*gains.get(best, none), best))
        left.remove(best)
        if not gains:  # nothing is left to catch
            order += [(*none, name) for name in sorted(left)]
            left = set()
    rows = [(i, name, n, frauds, value) for i, (value, n, frauds, name) in enumerate(order, 1)]
    return groups.sparkSession.createDataFrame(rows, ACTIVATION_SCHEMA)
