"""Mixing sources to target weights with a low-discrepancy schedule of equal blocks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alertwise.functions.lineage import cut_lineage
from alertwise.llm.frames import hash_bucket, running_total, spread_join, text_or_empty, words

GOLDEN = 0.6180339887498949
CELLS = 1024


def source_key() -> Column:
    return F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("-"))


def shuffled() -> Column:
    return F.xxhash64(F.lit("mix"), "doc_id")


def mix_sources(docs: DataFrame, max_epochs: int = 3, block_words: int = 2048, min_blocks: int = 512) -> DataFrame:
    """One row per document: doc_id, source, size, source_size, target, order and taken (words the mix takes of it).

    Sources in code point order, null last, weigh 1, 2, 3 and so on repeating,
    and share as many words as all documents hold.  No source gives more than
    ``max_epochs`` times its size; what is cut off goes to the others by weight.

    Each source's documents lie in a shuffled order (by ``order``, then id), cut into blocks of equal
    word count.  The mix is a sequence of slots: multiples of the golden ratio,
    taken modulo one, fall into the sources' cumulative weights, so every
    stretch of the sequence holds the sources in their target shares.  A
    source's n-th slot takes its n-th block, starting over at the end.  Shuffle and
    schedule depend on ids and sizes alone, so reruns agree.

    Null and empty texts have size 0 and nothing to take.  Repeated rows are
    separate documents.  An empty table gives no rows.
    """
    sizes = cut_lineage(docs.select(
        "doc_id", "source", source_key().alias("source_key"),
        F.size(words(F.col("text"))).cast("long").alias("size"),
        shuffled().alias("order")).withColumn("bucket", hash_bucket(F.col("order"))))
    sources = cut_lineage(source_targets(sizes, max_epochs, block_words, min_blocks))
    times = block_counts(sources, max_epochs)

    per_source = sources.select("source_key", "source_size", "target", "block_size")
    placed = running_total(sizes.where("size > 0"), ["source_key"], "bucket", ["order", "doc_id", "size"], F.col("size"), "start")
    placed = spread_join(placed, per_source, ["source_key"])
    blocks = F.expr("sequence(start DIV block_size, (start + size - 1) DIV block_size)")
    pieces = placed.withColumn("block", F.explode(blocks)).join(times, ["source_key", "block"], "left")
    overlap = (F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * F.col("block_size"))
               - F.greatest(F.col("start"), F.col("block") * F.col("block_size")))
    # Documents with words start at different places of their source; those without have no place to tell them apart.
    taken = (pieces.groupBy("doc_id", "source", "source_key", "start", "size", "source_size", "target", "order")
             .agg(F.coalesce(F.sum(F.col("times") * overlap), F.lit(0)).alias("taken"))
             .drop("source_key", "start"))
    wordless = spread_join(sizes.where("size = 0"), per_source, ["source_key"]).withColumn("taken", F.lit(0).cast("long"))
    return taken.unionByName(wordless.select(taken.columns))


def mixed_documents(docs: DataFrame, max_epochs: int = 3) -> DataFrame:
    """The documents, each as often as the mix takes it, to the nearest whole number: up to ``max_epochs`` times, or not at all.

    The schedule goes through a source's blocks in order and starts over, so it
    never takes a document more often than one before it.  The last document
    taken once, twice and so on therefore tells for the whole source how often
    each is taken, and texts are repeated where they lie instead of being
    joined with a count for each.  Ids must be unique.
    """
    place = F.struct(F.col("order").alias("order"), F.col("doc_id").alias("doc_id"))
    times = F.round(F.try_divide("taken", "size"))
    lasts = [f"_last{n}" for n in range(1, max_epochs + 1)]
    ends = cut_lineage(mix_sources(docs, max_epochs).groupBy(source_key().alias("_source")).agg(
        *[F.max(F.when(times >= n, place)).alias(last) for n, last in enumerate(lasts, 1)]))
    own = F.struct(shuffled().alias("order"), F.col("doc_id").alias("doc_id"))
    taken = sum((F.coalesce((own <= F.col(last)).cast("int"), F.lit(0)) for last in lasts), F.lit(0))
    with_words = docs.where(F.btrim(text_or_empty(F.col("text")), F.lit(" \t\n\x0b\f\r")) != "")
    return (spread_join(with_words.withColumn("_source", source_key()), ends, ["_source"])
            .withColumn("_times", taken).where("_times > 0")
            .withColumn("_time", F.explode(F.sequence(F.lit(1), F.col("_times")))).select(docs.columns))


def source_targets(sizes: DataFrame, max_epochs: int, block_words: int, min_blocks: int) -> DataFrame:
    """Per source: its size, target, block size and its stretch [low, high) of the cumulative slot weights.

    The table has one row per source, so ordering it in one task is safe.
    """
    sources = sizes.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    # "=" sorts after "-", the key of null, so null is moved last explicitly.
    by_name = Window.orderBy(F.col("source_key") == "-", "source_key")
    sources = sources.withColumn("weight", ((F.row_number().over(by_name) - 1) % 3 + 1).cast("double"))
    # A source is full when its limit lies below its share of what the sources before it leave.  In order of
    # limit per weight, the level at which all others settle is the highest level any source sees.
    limit = F.col("source_size") * max_epochs
    fill = Window.orderBy(limit / F.col("weight"), "source_key")
    earlier, later = fill.rowsBetween(Window.unboundedPreceding, -1), fill.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(earlier), F.lit(0))
    sources = sources.withColumn("level", left / F.sum("weight").over(later))
    target = F.least(limit.cast("double"), F.col("weight") * F.max("level").over(everything))
    sources = sources.withColumn("target", target).withColumn(
        "block_size", F.greatest(F.lit(1), F.least(F.lit(block_words), F.expr(f"source_size DIV {min_blocks}"))))
    slots = F.col("target") / F.col("block_size")
    high = F.sum(slots).over(by_name.rowsBetween(Window.unboundedPreceding, 0))
    return (sources.withColumn("high", high)
            .withColumn("low", F.coalesce(F.lag("high").over(by_name), F.lit(0.0)))
            .drop("weight", "level"))


def block_counts(sources: DataFrame, max_epochs: int) -> DataFrame:
    """How often the schedule takes each block: source_key, block, times."""
    spark = sources.sparkSession
    total = sources.agg(F.max("high")).first()[0] or 0.0
    point = (F.col("slot") * GOLDEN) % 1 * total
    slots = spark.range(round(total)).withColumnRenamed("id", "slot").select(
        "slot", point.alias("point"), F.floor(point * CELLS / total if total else F.lit(0.0)).alias("cell"))
    cells = (sources.where("high > low")
             .withColumn("cell", F.explode(F.sequence(F.floor(F.col("low") * CELLS / (total or 1)),
                                                      F.floor(F.col("high") * CELLS / (total or 1))))))
    owned = (slots.join(cells, "cell").where("point >= low AND point < high")
             .select("slot", "source_key", F.expr("slot DIV 65536").alias("bucket"),
                     F.ceil(F.col("source_size") / F.col("block_size")).alias("n_blocks")))
    ranked = running_total(cut_lineage(owned), ["source_key"], "bucket", ["slot"], F.lit(1), "rank")
    return (ranked.where(F.col("rank") < max_epochs * F.col("n_blocks"))
            .groupBy("source_key", (F.col("rank") % F.col("n_blocks")).alias("block"))
            .agg(F.count(F.lit(1)).alias("times")))
