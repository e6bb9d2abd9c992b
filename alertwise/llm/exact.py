"""Exact deduplication that survives groups of copies of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertwise.functions.lineage import cut_lineage
from alertwise.llm.frames import SPACE, mark_likely, text_or_empty

SALTS = 64


def exact_duplicates(docs: DataFrame, digest=lambda text: F.sha2(text, 256)) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, digest of the normalised text.

    Texts are copies when they are equal without their ASCII white space; of
    copies, the one with the most characters stays, then the smallest id.

    Digests are compared first.  Only texts whose digest occurs again are brought
    together, one of each kind from every task, and compared as a whole: should
    two different texts ever share a digest, their documents are told apart by
    the text itself.  A document finds its group through one of 64 salted parts
    of it, so the rows of a large group never meet in one task.

    Null text counts as empty, and all empty texts are copies of each other.
    Rows that repeat an id count as copies; a null id stays only where no copy
    has an id.  An empty table gives no rows.
    """
    rows = docs.select("doc_id", text_or_empty(F.col("text")).alias("original")).select(
        "doc_id", F.char_length("original").cast("decimal(38,0)").alias("length"),
        F.regexp_replace("original", SPACE + "+", "").alias("content"))
    rows = rows.select("doc_id", "length", "content", digest(F.col("content")).alias("digest"),
                       F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int").alias("salt"))
    members = cut_lineage(rows.select("doc_id", "digest", F.xxhash64("content").alias("check"), "salt"))
    repeated = members.groupBy("digest").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    # One ordering number per row: longest first, then smallest id.  It fits a fixed-width aggregation buffer.
    order = F.col("length") * F.lit(str(2 ** 64)).cast("decimal(20,0)") - F.coalesce("doc_id", F.lit(2 ** 63 - 1))
    groups = (mark_likely(rows, repeated, "digest", "repeated").where("repeated")
              .withColumn("order", order.cast("decimal(38,0)"))
              .groupBy("digest", "content")
              .agg(F.max_by("doc_id", "order").alias("keep_id"), F.count(F.lit(1)).alias("group_size"),
                   F.bit_or(F.expr("shiftleft(1L, salt)")).alias("salts"))
              .where("group_size > 1"))
    return _grouped(members, cut_lineage(groups.select(
        "digest", F.xxhash64("content").alias("check"), "keep_id", "group_size", "salts")))


def _grouped(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Attach each member's group; a member without one is alone."""
    parts = groups.withColumn("salt", F.explode(F.filter(
        F.sequence(F.lit(0), F.lit(SALTS - 1)), lambda s: F.getbit(F.col("salts"), s) == 1))).drop("salts")
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return members.join(parts, ["digest", "check", "salt"], "left").select(
        "doc_id", keep_id.alias("keep_id"), F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"), "digest")
