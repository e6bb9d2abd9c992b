"""Column and join helpers shared by the corpus operators.

All of them stay correct when one key, source or group of copies holds a
large share of the rows: joins spread such a key over several slices, and
running totals are computed over hash buckets instead of one sorted group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"
MARK_BITS = 18


def text_or_empty(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def words(text: Column) -> Column:
    """Maximal runs of characters outside ASCII white space; none for null."""
    return F.array_remove(F.split(text_or_empty(text), SPACE + "+"), "")


def bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def spread_join(rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner",
                slices: int = 16) -> DataFrame:
    """Join ``rows`` with the much smaller ``lookup`` where a few keys may hold most of ``rows``.

    Each lookup row is repeated once per slice and each row goes to one slice,
    so that the rows of a single key reach ``slices`` tasks instead of one.
    """
    spread = rows.withColumn("_slice", F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in rows.columns]), F.lit(slices)))
    copies = lookup.withColumn("_slice", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slices - 1).cast("long"))))
    return spread.join(copies, [*on, "_slice"], how).drop("_slice")


def mark_likely(rows: DataFrame, keys: DataFrame, on: str, name: str) -> DataFrame:
    """Add ``name``: true for every row whose ``on`` is among ``keys``, and for few others.

    Keys are marked by hash in a broadcast table of fixed size, 64 bits a row.
    A join or grouping that only concerns ``keys`` can leave the other rows
    where they are, however many keys there are.
    """
    key = F.xxhash64(on)
    place = (F.shiftrightunsigned(key, 64 - MARK_BITS).alias("_row"), key.bitwiseAND(F.lit(63)).cast("int").alias("_bit"))
    marks = keys.select(*place).groupBy("_row").agg(F.bit_or(F.expr("shiftleft(1L, _bit)")).alias("_marks"))
    marked = F.coalesce(F.getbit("_marks", F.col("_bit")) == 1, F.lit(False))
    return rows.select("*", *place).join(F.broadcast(marks), "_row", "left").select(*rows.columns, marked.alias(name))


def without(rows: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """The rows whose ``on`` isn't among ``keys``; only those that may be among them are moved."""
    marked = mark_likely(rows, keys, on, "_doubtful")
    doubtful = marked.where("_doubtful").join(keys, on, "left_anti")
    return marked.where("NOT _doubtful").unionByName(doubtful).select(rows.columns)


def running_total(rows: DataFrame, group: Sequence[str], bucket: str, order: Sequence[str], value: Column,
                  name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the earlier rows of each group.

    ``bucket`` must not fall along the order of the rows.  Only the sums of
    the buckets are accumulated per group; rows are sorted within one bucket
    at a time, so a group of any size is spread over the cluster.  ``rows`` is
    read twice and should be a stored table.  Group and bucket must not be null.
    """
    keys = [*group, bucket]
    before = Window.partitionBy(*group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy(*keys).agg(F.sum(value).alias("_sum"))
               .select(*keys, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before")))
    return (rows.join(offsets, keys)
            .withColumn(name, F.col("_before") + F.coalesce(F.sum(value).over(within), F.lit(0)))
            .drop("_before"))


def hash_bucket(key: Column, bits: int = 12) -> Column:
    """The leading bits of a 64-bit hash: a bucket number that never falls along the order of the hashes."""
    return F.shiftright(key, 64 - bits)
