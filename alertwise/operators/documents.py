"""Candidate rules as complete JSON documents, with notes for the analyst who reviews them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alertwise.config import RULE_DECISION, RULE_PRIORITY, RULE_SUBCATEGORY, TIMEFRAMES
from alertwise.functions.text import slug
from alertwise.operators.mapping import json_text

KEEP_NULLS = {"ignoreNullFields": "false"}


def analyst_notes(candidates: DataFrame, date_flags: DataFrame) -> DataFrame:
    """What a person has to decide before a candidate rule can go live, per alert."""
    dates = date_flags.groupBy("alert_name").agg(F.array_sort(F.collect_set(F.format_string(
        "Condition %d compares %s %s with the fixed date %s, %d days from the run date. Decide whether to leave it out "
        "or to let it move with the run date.",
        "node_id", "column_name", "sql_operator", F.col("literal_date").cast("string"), "days_offset"))).alias("dates"))
    missing = F.transform(F.array_distinct("dropped"), lambda column: F.concat(
        F.lit("No rule feature covers "), column, F.lit("; the rule matches more or fewer payments than the alert.")))
    empty = F.when(F.col("skeleton"), F.array(F.lit("No condition could be converted; write this rule by hand.")))
    texts = F.array().cast("array<string>")
    return candidates.join(dates, "alert_name", "left").select(
        "alert_name", F.concat(F.coalesce("dates", texts), missing, F.coalesce(empty, texts)).alias("analyst_notes"))


def rule_documents(candidates: DataFrame, definitions: DataFrame, incremental_value: DataFrame, date_flags: DataFrame,
                   timeframes=TIMEFRAMES) -> DataFrame:
    """alert_name, document_json and analyst_notes for each candidate rule; alert names stay as they are."""
    figures = lambda name: F.max(F.when(F.col("timeframe") == name, F.struct("bad_rate_pct", "monthly_fraud_tpv"))).alias(name)
    stats = incremental_value.groupBy("alert_name").agg(
        F.struct(*[figures(name) for name, *_ in timeframes]).alias("alert_stats"))
    urls = definitions.select(F.col("alert").alias("alert_name"), "url")
    joined = (candidates.join(urls, "alert_name", "left").join(stats, "alert_name", "left")
              .join(analyst_notes(candidates, date_flags), "alert_name"))
    name = F.col("alert_name")
    params = F.struct(F.lit(RULE_DECISION).alias("decision"), F.array().cast("array<string>").alias("mos"),
                      F.lit(RULE_SUBCATEGORY).alias("subcategory"), name.alias("reason"))
    parts = {
        "name": json_text(F.concat(name, F.lit(" — candidate"))), "priority": F.lit(str(RULE_PRIORITY)),
        "conditions": F.col("conditions_json"),
        "event": F.to_json(F.struct(F.lit("decision").alias("type"), params.alias("params"))),
        "_conversion_notes": F.to_json(F.struct(name.alias("source_alert"), "url", "alert_stats",
                                                F.col("dropped").alias("unmapped_conditions")), KEEP_NULLS)}
    return joined.select("alert_name", json_object(parts).alias("document_json"), "analyst_notes")


def json_object(parts: dict[str, Column]) -> Column:
    """A JSON object from keys and the JSON text of their values."""
    return F.concat(F.lit("{"), F.concat_ws(",", *[F.concat(F.lit(f'"{k}":'), v) for k, v in parts.items()]), F.lit("}"))


def document_files(documents: DataFrame) -> DataFrame:
    """``document`` (a file-safe name of its own for each alert) and ``value``, the document with its notes inside.

    The name is the alert's slug and a digest of its exact name, so that alerts
    with equal slugs never share a file, whichever others a run has.
    """
    notes = F.concat(F.lit(',"analyst_notes":'), F.to_json("analyst_notes"), F.lit("}}"))
    return documents.select(
        F.concat_ws("-", slug(F.col("alert_name")), F.substring(F.sha2("alert_name", 256), 1, 12)).alias("document"),
        F.concat(F.expr("left(document_json, length(document_json) - 2)"), notes).alias("value"))


def conversion_report(candidates: DataFrame, mapped: DataFrame, date_flags: DataFrame) -> DataFrame:
    """Per candidate rule: its mapped and unmapped conditions, the columns that lack a feature, and what to do next."""
    column = F.concat_ws(".", "table_alias", "column_name")
    listed = lambda status: F.array_sort(F.collect_list(F.when(F.col("status") == status, column)))
    per_alert = mapped.groupBy("alert_name").agg(
        listed("mapped").alias("mapped_conditions"), F.array_sort(F.collect_list(F.when(F.col("status") != "mapped", column)))
        .alias("unmapped_conditions"), F.array_distinct(listed("unmapped")).alias("missing_features"))
    notes = analyst_notes(candidates, date_flags).withColumnRenamed("analyst_notes", "next_steps")
    return candidates.select("alert_name").join(per_alert, "alert_name", "left").join(notes, "alert_name")
