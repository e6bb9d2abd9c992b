"""Removal of lines that many documents share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alertwise.llm.frames import SPACE, bind, text_or_empty

SALTS = 32


def line_keys(lines: Column) -> Column:
    """Each line without surrounding ASCII white space and with A-Z in lower case."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.transform(lines, lambda line: F.translate(F.btrim(line, F.lit(" \t\n\x0b\f\r")), upper, lower))


def drop_shared_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1) -> DataFrame:
    """One row per document: doc_id, n_lines, n_dropped and the kept text.

    A line's key is its trimmed lower-case form.  Keys of at least
    ``min_chars`` characters found in at least ``min_docs`` documents lose all
    their lines everywhere; the other lines stay in their order.

    Lines are exploded as a position and a 128-bit hash, never as text.  The
    documents of a hash are counted in salted parts, and the lines find the
    verdict through the same salts, so a line found in every third document is
    spread over many tasks.  Only the positions to drop return to the document.

    Null text is one empty line.  Every row counts as a document and gives a
    row, also where ids are null or repeat.  An empty table gives no rows.
    """
    rows = docs.select("doc_id", text_or_empty(F.col("text")).alias("text")).select(
        "doc_id", "text", F.coalesce("doc_id", F.lit(0)).alias("id"), F.xxhash64("text").alias("version"))
    rows = rows.withColumn("salt", F.pmod(F.xxhash64("id", "version"), F.lit(SALTS)).cast("int"))
    keys = line_keys(F.split("text", "\n"))

    distinct = rows.select("salt", F.explode(F.array_distinct(keys)).alias("key")).where(
        F.char_length("key") >= min_chars)
    per_salt = distinct.groupBy(*_hashes("key"), "salt").agg(F.count(F.lit(1)).alias("n"))
    shared = (per_salt.groupBy("h1", "h2")
              .agg(F.sum("n").alias("n"), F.bit_or(F.expr("shiftleft(1L, salt)")).alias("salts"))
              .where(F.col("n") >= min_docs)
              .select("h1", "h2", F.explode(F.filter(F.sequence(F.lit(0), F.lit(SALTS - 1)),
                                                     lambda s: F.getbit(F.col("salts"), s) == 1)).alias("salt")))

    positions = rows.select("id", "version", "salt", F.posexplode(keys).alias("pos", "key"))
    dropped = (positions.select("id", "version", "salt", "pos", *_hashes("key"))
               .join(shared, ["h1", "h2", "salt"], "left_semi")
               .groupBy("id", "version").agg(F.collect_set("pos").alias("dropped")))

    none = F.array().cast("array<int>")
    kept = bind(F.split("text", "\n"), lambda lines: F.struct(
        F.size(lines).cast("long").alias("n_lines"),
        F.transform(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.coalesce("dropped", none)),
                    lambda i: F.get(lines, i)).alias("lines")))
    return (rows.drop("salt").join(dropped, ["id", "version"], "left")
            .select("doc_id", kept.alias("kept"))
            .select("doc_id", "kept.n_lines", (F.col("kept.n_lines") - F.size("kept.lines")).alias("n_dropped"),
                    F.array_join("kept.lines", "\n").alias("text")))


def _hashes(key: str) -> list[Column]:
    return [F.xxhash64(key).alias("h1"), F.xxhash64(F.lit(1), key).alias("h2")]
