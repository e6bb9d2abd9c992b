"""Rows that a run adds to the analysts' alert sheet."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertwise.functions.text import split_names, strip_text
from alertwise.sources.tables import SCHEMAS

# Columns that say where a row was read from aren't typed into the sheet.
READ_FROM = ("source_file", "row_no", "alert_url")


def sheet_additions(hits: DataFrame, payments: DataFrame, sheet: DataFrame) -> DataFrame:
    """Flagged payments with the alerts that no sheet row lists for them yet, whatever that row's date or review.

    Names and ids are compared without outer white space.  The sheet is cut
    down to flagged payments before its cells are split.
    """
    flags = hits.select(strip_text(F.col("payment_id")).alias("id"), strip_text(F.col("alert_name")).alias("alert")).distinct()
    listed = sheet.select(strip_text(F.col("payment_id")).alias("id"), "alert_codes").join(
        flags.select("id").distinct(), "id", "left_semi")
    known = listed.select("id", F.explode(split_names(F.col("alert_codes"))).alias("alert")).distinct()
    new = (flags.join(known, ["id", "alert"], "left_anti").groupBy("id")
           .agg(F.array_sort(F.collect_set("alert")).alias("alerts")))
    in_sheet = listed.select("id").distinct().withColumn("in_sheet", F.lit(True))
    flagged = payments.select(strip_text(F.col("payment_id")).alias("id"), "payment_id", "amount", "status", "created_at", "org_id")
    return flagged.join(new, "id").join(in_sheet, "id", "left").select(
        "payment_id", "amount", "status", "created_at", "org_id", F.size("alerts").alias("alert_count"), "alerts",
        F.coalesce("in_sheet", F.lit(False)).alias("in_sheet"))


def as_sheet_rows(additions: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Additions in the sheet's columns; those that analysts fill in are null."""
    given = {"payment_id": F.col("payment_id"), "amount": F.col("amount"), "payment_status": F.col("status"),
             "created_at": F.col("created_at"), "org_id": F.col("org_id"), "alert_count": F.col("alert_count"),
             "alert_codes": F.array_join("alerts", ", "), "added_at": F.lit(as_of.isoformat(" ", "seconds"))}
    return additions.select(*[given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name)
                              for f in SCHEMAS["alert_sheet"] if f.name not in READ_FROM])
