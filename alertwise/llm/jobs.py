"""Named corpus jobs: each takes (spark, folder), reads whole tables and returns one row per document or page."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertwise.functions.lineage import work_path
from alertwise.llm.bpe import encode_texts
from alertwise.llm.contamination import benchmark_passages
from alertwise.llm.exact import exact_duplicates
from alertwise.llm.language import page_languages
from alertwise.llm.lines import drop_shared_lines
from alertwise.llm.minhash import near_duplicates
from alertwise.llm.mixing import mix_sources
from alertwise.llm.quality import quality_verdicts
from alertwise.llm.retrieval import ranked_documents
from alertwise.llm.sharding import shard_documents
from alertwise.llm.warc import read_records, split_members, write_archives
from alertwise.llm.wrappers import extract_main_text


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words the mix takes of each document, with its source's size and target."""
    return mix_sources(_table(spark, folder, "documents")).select(
        "doc_id", "source", "size", "source_size", "target", "taken")


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's text statistics and whether the quality rules keep it."""
    return quality_verdicts(_table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's shard and place in it.  Shards hold equally many rows, give or take one."""
    return shard_documents(_table(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's near-duplicate component over two-word shingles, and whether it stays."""
    return near_duplicates(_table(spark, folder, "documents"), shingle_words=2)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of each document, and digests of its token ids and of the text decoded from them."""
    return encode_texts(_table(spark, folder, "documents")).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of exact copies and whether it is the one that stays."""
    return exact_duplicates(_table(spark, folder, "documents")).withColumnRenamed("digest", "text_sha256")


def shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines each document loses because at least ten documents hold them, and a digest of what stays."""
    return drop_shared_lines(_table(spark, folder, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as read back from archives that were written, split into members and indexed."""
    archives, members = work_path(spark, "archives"), work_path(spark, "members")
    write_archives(_table(spark, folder, "pages"), archives)
    return read_records(split_members(spark, archives, members)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def language_of_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each page; the labelled documents teach the languages."""
    return page_languages(_table(spark, folder, "pages"), _table(spark, folder, "documents"))


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each page."""
    return extract_main_text(_table(spark, folder, "pages"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in passages of benchmark items, and which items those are."""
    found = benchmark_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    hit = F.array_distinct(F.flatten(F.transform(
        "passages", lambda p: F.sequence(p["start"], p["start"] + p["length"] - 1))))
    items = F.array_sort(F.array_distinct(F.flatten("passages.item_ids")))
    return found.select("doc_id", "n_words", F.size(hit).cast("long").alias("n_hit"), items.alias("items")).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def documents_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents that rank highest for each benchmark item."""
    return ranked_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
