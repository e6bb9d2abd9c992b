"""Groups of payments whose fraud neither decisions nor alerts stop."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertwise.config import TIMEFRAMES
from alertwise.operators.incremental import COUNTED, outcome_metrics, with_figures

# Facts with few values, in the order in which a segment names them.
SEGMENT_FACTS = ("delivery_method__raw__delivery_type", "delivery_method__raw__is_verified", "organization__raw__create_origin",
                 "organization__raw__tax_id_type", "payment__raw__create_origin", "payment__raw__money_direction",
                 "routing_number__tag__risk_category")
MAX_CONDITIONS = 3
# Every choice of some, but not all, of a segment's conditions.
PARTS = """transform(sequence(1, cast(power(2, size(conditions)) AS int) - 2),
                     chosen -> filter(conditions, (c, i) -> (shiftright(chosen, i) & 1) = 1))"""


def uncaught_segments(outcomes: DataFrame, facts: DataFrame, min_fraud: int = 3, timeframes=TIMEFRAMES) -> DataFrame:
    """Segments that would pass escalation as alerts of their own, each with as few conditions as do.

    ``outcomes`` are labelled payments that nothing stopped, ``facts`` their
    features.  A segment fixes one to three features to a value, null included.
    Payments are summed up by all features first, so the number of rows that
    are copied to segments depends on the features' values alone.
    """
    combined = outcome_metrics(outcomes.join(facts, "payment_id"), ("timeframe", *SEGMENT_FACTS))
    condition = {f: F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("value")) for f in SEGMENT_FACTS}
    segments = F.array(*[F.array(*[condition[f] for f in chosen])
                         for n in range(1, MAX_CONDITIONS + 1) for chosen in combinations(SEGMENT_FACTS, n)])
    # As JSON text, segments with null values can be grouped and joined like any others.
    counted = (combined.select("timeframe", *COUNTED, F.explode(segments).alias("conditions"))
               .groupBy("timeframe", F.to_json("conditions").alias("segment"))
               .agg(F.first("conditions").alias("conditions"), *[F.sum(c).alias(c) for c in COUNTED]))
    passing = with_figures(counted, ["timeframe", "segment", "conditions"], timeframes).where(
        F.col("passes_threshold") & (F.col("fraud_count") >= min_fraud))
    parts = passing.where(F.size("conditions") > 1).select("timeframe", "segment", F.explode(F.expr(PARTS)).alias("part"))
    wider = parts.select("timeframe", F.col("segment").alias("narrow"), F.to_json("part").alias("segment")).join(
        passing.select("timeframe", "segment"), ["timeframe", "segment"], "left_semi")
    narrow = wider.select("timeframe", F.col("narrow").alias("segment"))
    return passing.join(narrow, ["timeframe", "segment"], "left_anti").select(
        F.col("conditions.feature").alias("features"), F.col("conditions.value").alias("feature_values"), *COUNTED[:2],
        "bad_rate_pct", "fraud_tpv", "monthly_manual_review_load", "monthly_fraud_tpv")
