"""Prepares documents for training: quality rules, deduplication, source mix and encoding.

Every stage takes (spark, docs, folder) and returns documents again, the last
one with their tokens.  ``run`` writes each stage's result as Parquet under
``spark.checkpoint.dir`` and hands the written table to the next stage.

Every row is a document of its own, also where ids repeat or are missing: of
equal rows, deduplication keeps one.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertwise.functions.lineage import cut_lineage
from alertwise.llm.bpe import encode_texts
from alertwise.llm.exact import exact_duplicates
from alertwise.llm.frames import without
from alertwise.llm.minhash import near_duplicates
from alertwise.llm.mixing import mixed_documents
from alertwise.llm.quality import quality_verdicts


def with_keys(docs: DataFrame) -> DataFrame:
    """Add ``_key``, unique and in the order of doc_id: the id itself, or the row's number if ids repeat or are missing."""
    if docs.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL").isEmpty():
        return docs.withColumn("_key", F.col("doc_id"))
    # The place in the table keeps many rows of one id from being sorted in one task.
    placed = docs.withColumn("_place", F.monotonically_increasing_id())
    ordered = placed.orderBy(F.col("doc_id").asc_nulls_last(), "_place").drop("_place")
    return cut_lineage(ordered.withColumn("_key", F.monotonically_increasing_id()))


def by_key(docs: DataFrame) -> DataFrame:
    return docs.withColumn("doc_id", F.col("_key")).drop("_key")


def kept_by(judge: Callable[[DataFrame], DataFrame], docs: DataFrame) -> DataFrame:
    """The documents that ``judge`` doesn't reject; it gives verdicts (doc_id, kept)."""
    keyed = with_keys(docs)
    rejected = cut_lineage(judge(by_key(keyed)).where("NOT kept").select(F.col("doc_id").alias("_key")))
    return without(keyed, rejected, "_key").select(docs.columns)


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return kept_by(quality_verdicts, docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return kept_by(exact_duplicates, docs)


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return kept_by(near_duplicates, docs)


def source_mixture(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as often as the mix takes it, to the nearest whole number: up to three times, or not at all."""
    keyed = with_keys(docs.withColumn("_id", F.col("doc_id")))
    return mixed_documents(by_key(keyed)).withColumn("doc_id", F.col("_id")).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return encode_texts(docs).select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", "decoded")


STAGES = [
    ("quality rules", quality_rules),
    ("exact dedup", exact_dedup),
    ("near dedup", near_dedup),
    ("source mixture", source_mixture),
    ("encode", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, folder))
    return docs
