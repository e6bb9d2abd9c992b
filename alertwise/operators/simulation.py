"""Alerts that a caller supplies as queries, and what each would have caught."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping
from string import Formatter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertwise.config import AS_OF, TIMEFRAMES
from alertwise.functions.lineage import cut_lineage
from alertwise.functions.literals import timeframe_bounds, ts_lit
from alertwise.operators.features import model_feature_extract
from alertwise.operators.incremental import finish_metrics, incremental_outcomes, incremental_payments, outcome_metrics
from alertwise.sources.tables import Tables

# An end for timeframes without one, so that queries can always compare with it.
OPEN_END = dt.datetime(9999, 12, 31)
MAX_ERROR = 500

# A query returns payment_id for the payments it flags between two instants, both included.  It is a function of
# (tables, start, end), or SQL text that names tables in braces and the instants, as text, :start and :end.
AlertQuery = str | Callable[[Tables, dt.datetime, dt.datetime], DataFrame]


def payments_between(t: Tables, start: dt.datetime, end: dt.datetime) -> DataFrame:
    return t("payments").where(F.col("created_at").between(ts_lit(start), ts_lit(end)))


def high_score(t: Tables, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """A payment once for each of its model results with a score of at least 0.8."""
    scored = model_feature_extract(t("model_results")).where("score >= 0.8").select("payment_id")
    return payments_between(t, start, end).select("payment_id").join(scored, "payment_id")


REPEATED_AMOUNT_SQL = """
WITH recent AS (SELECT payment_id, org_id, amount FROM {payments} WHERE created_at BETWEEN :start AND :end),
repeated AS (SELECT org_id, amount FROM recent GROUP BY org_id, amount HAVING count(*) > 1)
SELECT payment_id FROM recent JOIN repeated USING (org_id, amount)
"""
FRAUD_RING_SQL = "SELECT payment_id FROM {payments} WHERE proxy AND created_at BETWEEN :start AND :end"

# 'Fraud Ring' needs a column that payments lack so far; it stays listed and reports that as its error.
DEFAULT_ALERTS: dict[str, AlertQuery] = {
    "Repeated Amount": REPEATED_AMOUNT_SQL, "High Score": high_score, "Fraud Ring": FRAUD_RING_SQL}


def flagged_payments(tables: Tables, query: AlertQuery, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """payment_id of every row that the query returns, null ids left out."""
    if callable(query):
        found = query(tables, start, end)
    else:
        named = {name for _, name, _, _ in Formatter().parse(query) if name}
        found = tables.spark.sql(query, args={"start": str(start), "end": str(end)}, **{n: tables(n) for n in named})
    return found.select(F.col("payment_id").cast("string").alias("payment_id")).where("payment_id IS NOT NULL")


def simulate_alerts(tables: Tables, alerts: Mapping[str, AlertQuery] = DEFAULT_ALERTS, as_of: dt.datetime = AS_OF,
                    timeframes=TIMEFRAMES) -> DataFrame:
    """Incremental value of each alert in each timeframe, with the error of those that failed.

    Every query runs on its own and its payments are written before anything
    else reads them.  A query that can't be planned, or fails while it runs,
    gives a row of zeros with its error and leaves the others as they are.
    Payments that an alert returns several times count as often.
    """
    spark, hits, grid = tables.spark, None, []
    for name, query in alerts.items():
        for timeframe, start, end, _ in timeframe_bounds(as_of, timeframes):
            error = None
            try:
                part = cut_lineage(flagged_payments(tables, query, start, end or OPEN_END).select(
                    F.lit(name).alias("alert_name"), F.lit(timeframe).alias("timeframe"), "payment_id"))
                hits = part if hits is None else hits.unionByName(part)
            except Exception as e:  # whatever is wrong with a caller's query is that alert's result
                error = f"{type(e).__name__}: {e}"[:MAX_ERROR]
            grid.append((name, timeframe, error))
    asked = spark.createDataFrame(grid, "alert_name string, timeframe string, error string")
    if hits is None:
        hits = asked.select("alert_name", "timeframe", F.lit("").alias("payment_id")).where(F.lit(False))
    payments = incremental_payments(hits, tables("decisions"), tables("decision_codes"))
    return finish_metrics(asked, outcome_metrics(incremental_outcomes(payments, tables("payment_labels"))), timeframes)
