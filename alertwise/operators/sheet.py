"""Alert sheet ingest: parse, scope, and harvest alert links and names.

The sheet is the analysts' export of flagged payments, one row per payment
with a comma-separated list of alert names.  Links are harvested from every
row before scoping, because an out-of-scope row can still carry the only
hyperlink of an alert.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertwise.config import SCOPE_DAYS
from alertwise.functions.frames import one_row
from alertwise.functions.literals import ts_lit
from alertwise.functions.text import clean_text, parse_utc, split_names

SCOPED_COLUMNS = ("source_file", "row_no", "payment_id", "alert_codes", "added_at",
                  "reviewed", "risk_status", "date_reviewed")


def added_at_parse(sheet: DataFrame) -> DataFrame:
    """Every sheet row's free-text added_at with its parsed UTC instant (null when unparseable)."""
    return sheet.select(
        "source_file", "row_no", F.col("added_at").alias("added_at_text"),
        parse_utc(F.col("added_at")).alias("added_at"))


def _classified(sheet: DataFrame, as_of: dt.datetime, days: int) -> DataFrame:
    cutoff = as_of - dt.timedelta(days=days)
    pid = clean_text(F.col("payment_id"))
    added = parse_utc(F.col("added_at"))
    return sheet.select(
        "*",
        pid.alias("_pid"),
        added.alias("_added"),
        F.when(pid == "", F.lit("without_id"))
         .when(added.isNull() | (added < ts_lit(cutoff)), F.lit("out_of_scope"))
         .otherwise(F.lit("in_scope")).alias("_scope"))


def ingest(sheet: DataFrame, as_of: dt.datetime, days: int = SCOPE_DAYS) -> DataFrame:
    """Scoped sheet: rows with a non-empty cleaned id added at or after as_of - days.

    There is no upper bound, so rows added after as_of stay.  Text columns are
    trimmed, null text becomes '', and exact repeats are kept.
    """
    c = _classified(sheet, as_of, days).where(F.col("_scope") == "in_scope")
    return c.select(
        clean_text(F.col("source_file")).alias("source_file"),
        "row_no",
        F.col("_pid").alias("payment_id"),
        clean_text(F.col("alert_codes")).alias("alert_codes"),
        F.col("_added").alias("added_at"),
        clean_text(F.col("reviewed")).alias("reviewed"),
        clean_text(F.col("risk_status")).alias("risk_status"),
        clean_text(F.col("date_reviewed")).alias("date_reviewed"))


def unique_alerts(scoped: DataFrame) -> DataFrame:
    """Distinct alert names of in-scope rows (reviewed or not), sorted in code-point order."""
    names = scoped.select(F.explode(split_names(F.col("alert_codes"))).alias("alert"))
    return names.distinct()


def alert_links(sheet: DataFrame) -> DataFrame:
    """One URL per alert name from alert-cell hyperlinks of all sheet rows.

    A linked cell with exactly one name confirms it, and the last such row in
    sheet order (source_file, row_no) wins.  A cell with several names offers
    its URL as a fallback; the first offer wins, and a confirmed URL always
    beats a fallback.
    """
    linked = sheet.where(F.col("alert_url").isNotNull()).select(
        F.struct("source_file", "row_no").alias("_order"),
        F.col("alert_url").alias("url"),
        split_names(F.col("alert_codes")).alias("_names"))
    per_name = linked.select(
        "_order", "url", (F.size("_names") == 1).alias("_single"),
        F.explode("_names").alias("alert"))
    agg = per_name.groupBy("alert").agg(
        F.max_by(F.when(F.col("_single"), F.col("url")), F.when(F.col("_single"), F.col("_order"))).alias("_confirmed"),
        F.min_by(F.when(~F.col("_single"), F.col("url")), F.when(~F.col("_single"), F.col("_order"))).alias("_offered"),
        F.bool_or("_single").alias("confirmed"))
    return agg.select(
        "alert", F.coalesce(F.when(F.col("confirmed"), F.col("_confirmed")), F.col("_offered")).alias("url"),
        "confirmed")


def alerts_without_link(names: DataFrame, links: DataFrame) -> DataFrame:
    """In-scope names that have no resolved link."""
    return names.join(links.select("alert"), "alert", "left_anti").select("alert")


def ingest_audit(sheet: DataFrame, names: DataFrame, links: DataFrame,
                 without_link: DataFrame, as_of: dt.datetime, days: int = SCOPE_DAYS) -> DataFrame:
    """One-row audit of what ingest kept and dropped, plus name and link counts."""
    c = _classified(sheet, as_of, days)
    return one_row(
        c.agg(
            F.count(F.lit(1)).alias("rows_total"),
            F.count_if(F.col("_scope") == "without_id").alias("rows_without_id"),
            F.count_if(F.col("_scope") == "out_of_scope").alias("rows_out_of_scope"),
            F.count_if(F.col("_scope") == "in_scope").alias("rows_in_scope")),
        names.agg(F.count(F.lit(1)).alias("alert_names")),
        links.agg(F.count_if(F.col("confirmed")).alias("confirmed_links"),
                  F.count_if(~F.col("confirmed")).alias("fallback_links")),
        without_link.agg(F.count(F.lit(1)).alias("names_without_link")))


# Expected header of each used sheet position, in workbook column order.
EXPECTED_HEADERS = (
    (0, "Payment ID"), (1, "Amount"), (2, "Payment Status"), (3, "Risk Status"),
    (4, "Created At (Payment)"), (5, "Org ID"), (6, "Alert Count"), (7, "Alerts"),
    (8, "Added At"), (9, "Analyst"), (10, "Reviewed"), (11, "Risk Status"),
    (12, "Fraud type"), (13, "Fraud Ring"), (14, "Notes"), (15, "Date reviewed"),
)

# Positions the pipeline reads; drift there is reported.
USED_POSITIONS = (0, 7, 8, 10, 11, 15)


def layout_drift(headers: DataFrame) -> DataFrame:
    """Used column positions whose header differs from the expected one, per export file.

    ``headers`` has ``source_file`` and ``headers`` (array of header cells).
    Reports rather than fails, so a renamed column is visible in the run log.
    """
    used = [F.struct(F.lit(p).alias("position"), F.lit(h).alias("expected_header"))
            for p, h in EXPECTED_HEADERS if p in USED_POSITIONS]
    # Each used position is looked up in the file's header row; a missing
    # column reports a null header.
    checked = headers.select("source_file", "headers", F.explode(F.array(*used)).alias("e")).select(
        "source_file", F.col("e.position").alias("position"),
        F.col("e.expected_header").alias("expected_header"),
        F.get(F.col("headers"), F.col("e.position")).alias("found_header"))
    return checked.where(~F.col("found_header").eqNullSafe(F.col("expected_header")))
