"""Continuously maintained results with Structured Streaming.

Each job is a stateful streaming aggregation (the per-key state lives in
Spark's state store and the progress in the stream checkpoint, so a restart
resumes without loss or double counting).  No watermark is set: a row that
arrives late, however late, still updates its key.

Updated keys are written by ``foreachBatch`` to an append-only changelog
tagged with the batch id.  A replayed batch rewrites identical rows, and the
maintained table is the latest row per key, so replays change nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from alertwise.config import AS_OF, PRECISION_WINDOWS, SCOPE_DAYS
from alertwise.functions.lineage import cut_lineage
from alertwise.functions.literals import ts_lit
from alertwise.functions.metrics import precision_pct
from alertwise.functions.text import clean_text, is_fraud_status, is_reviewed, parse_utc, split_names


def _changelog_writer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(path)
    return write


def run_to_changelog(updates: DataFrame, changelog: str, checkpoint: str, available_now: bool = True):
    """Run a streaming aggregation in update mode into the changelog; returns the finished query."""
    writer = updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint) \
        .foreachBatch(_changelog_writer(changelog))
    writer = writer.trigger(availableNow=True) if available_now else writer
    q = writer.start()
    q.awaitTermination()
    return q


def latest_per_key(spark: SparkSession, changelog: str, keys: list[str], schema: T.StructType) -> DataFrame:
    """The maintained table: the row of the latest batch for every key."""
    full = T.StructType(list(schema.fields) + [T.StructField("_batch_id", T.LongType())])
    log = spark.read.schema(full).parquet(changelog)
    w = Window.partitionBy(*keys).orderBy(F.desc("_batch_id"))
    return log.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn", "_batch_id")


# -- first decision per entity ----------------------------------------------------

FIRST_DECISION_STATE = T.StructType([
    T.StructField("entity_id", T.StringType()),
    T.StructField("first", T.StructType([
        T.StructField("no_time", T.BooleanType()), T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("no_code", T.BooleanType()), T.StructField("code_id", T.LongType()),
        T.StructField("source", T.StringType()), T.StructField("decision", T.StringType()),
        T.StructField("decision_id", T.LongType())])),
])


def first_decision_updates(decisions: DataFrame) -> DataFrame:
    """Streaming per-entity minimum of the decision order key (nulls last)."""
    key = F.struct(
        F.col("created_at").isNull().alias("no_time"), F.col("created_at"),
        F.col("code_id").isNull().alias("no_code"), F.col("code_id"),
        F.col("source"), F.col("decision"), F.col("decision_id"))
    return decisions.groupBy("entity_id").agg(F.min(key).alias("first"))


def first_decision_table(spark: SparkSession, changelog: str, codes: DataFrame) -> DataFrame:
    state = latest_per_key(spark, changelog, ["entity_id"], FIRST_DECISION_STATE)
    f = state.select("entity_id", F.col("first.decision_id").alias("decision_id"),
                     F.col("first.decision").alias("decision"), F.col("first.source").alias("source"),
                     F.col("first.code_id").alias("code_id"), F.col("first.created_at").alias("created_at"))
    code_sub = codes.select("code_id", "subcategory")
    return f.join(code_sub, "code_id", "left").select(
        "entity_id", "decision_id", "decision", "source", "code_id", "created_at", "subcategory"
    )


# -- labels per payment -------------------------------------------------------------

LABEL_STATE = T.StructType([
    T.StructField("payment_id", T.StringType()), T.StructField("is_fraud", T.BooleanType()),
    T.StructField("is_bad", T.BooleanType()), T.StructField("label_rows", T.LongType())])


def label_updates(labels: DataFrame) -> DataFrame:
    """Streaming per-payment flags (true once any row is true) and row counts."""
    return labels.groupBy("payment_id").agg(
        F.coalesce(F.bool_or("is_fraud"), F.lit(False)).alias("is_fraud"),
        F.coalesce(F.bool_or("is_bad"), F.lit(False)).alias("is_bad"),
        F.count(F.lit(1)).alias("label_rows"))


def label_table(spark: SparkSession, changelog: str) -> DataFrame:
    return latest_per_key(spark, changelog, ["payment_id"], LABEL_STATE)


# -- sheet precision ------------------------------------------------------------------

PRECISION_STATE = T.StructType([
    T.StructField("time_window", T.StringType()), T.StructField("alert", T.StringType()),
    T.StructField("total_payments", T.LongType()), T.StructField("fraud_payments", T.LongType())])


def precision_updates(sheet: DataFrame, labels: DataFrame, as_of: dt.datetime = AS_OF,
                      scope_days: int = SCOPE_DAYS, windows=PRECISION_WINDOWS) -> DataFrame:
    """Streaming per-window, per-alert pair counts from sheet rows and static labels.

    The static labels are reduced to one flag per payment and written once
    before the stream-static join, so repeated label rows never multiply sheet
    rows and no batch groups the labels again.
    """
    pid = clean_text(F.col("payment_id"))
    added = parse_utc(F.col("added_at"))
    cutoff = as_of - dt.timedelta(days=scope_days)
    rows = sheet.select(pid.alias("payment_id"), added.alias("added_at"), "alert_codes", "reviewed",
                        "risk_status") \
        .where((F.col("payment_id") != "") & (F.col("added_at") >= ts_lit(cutoff))) \
        .where(is_reviewed(F.col("reviewed")))
    flags = cut_lineage(labels.groupBy("payment_id").agg(F.bool_or("is_fraud").alias("_label")))
    j = rows.join(flags, "payment_id", "left")
    fraud = F.coalesce(F.col("_label"), F.lit(False)) | is_fraud_status(F.col("risk_status"))
    tags = F.array_compact(F.array(*[
        F.when(F.col("added_at") >= ts_lit(as_of - dt.timedelta(days=d)), F.lit(name)) for name, d in windows]))
    pairs = j.select(fraud.alias("is_fraud"), "added_at",
                     F.explode(split_names(F.col("alert_codes"))).alias("alert")) \
        .select("is_fraud", "alert", F.explode(tags).alias("time_window"))
    return pairs.groupBy("time_window", "alert").agg(
        F.count(F.lit(1)).alias("total_payments"), F.count_if(F.col("is_fraud")).alias("fraud_payments"))


def precision_table(spark: SparkSession, changelog: str) -> DataFrame:
    state = latest_per_key(spark, changelog, ["time_window", "alert"], PRECISION_STATE)
    return state.select("time_window", "alert", "total_payments", "fraud_payments",
                        precision_pct(F.col("fraud_payments"), F.col("total_payments")).alias("precision_pct"))
