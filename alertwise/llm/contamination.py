"""Documents that repeat passages of benchmark items."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alertwise.functions.lineage import cut_lineage
from alertwise.llm.frames import text_or_empty

# What separates words once A-Z is lower-cased: every ASCII character but digits and letters.
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SHINGLE_WORDS = 3
PIECE_WORDS = 64


def plain_words(text: Column) -> Column:
    return F.array_remove(F.split(F.translate(text_or_empty(text), UPPER, LOWER), GAP), "")


def benchmark_pieces(benchmark: DataFrame, window: int) -> DataFrame:
    """``words`` of each piece of an item, the ``window`` length to find in it, and the ``item_ids`` that hold it.

    Neighbouring pieces overlap by a window less one word, so every window lies
    in exactly one piece, and no row grows with an item's length.
    """
    items = benchmark.select("item_id", plain_words(F.col("text")).alias("all")).where(F.size("all") > 0)
    starts = F.sequence(F.lit(0), F.greatest(F.size("all") - window, F.lit(0)), F.lit(max(1, PIECE_WORDS - window + 1)))
    return (items.select("item_id", "all", F.explode(starts).alias("start"))
            .groupBy(F.slice("all", F.col("start") + 1, max(PIECE_WORDS, window)).alias("words"))
            .agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
            .withColumn("window", F.least(F.size("words"), F.lit(window))))


def _piece_shingles(pieces: DataFrame) -> DataFrame:
    """A row for each shingle of each window: the piece, the window's start, the shingle's place and hash."""
    length = F.least("window", F.lit(SHINGLE_WORDS))
    placed = pieces.select(
        "words", "item_ids", "window", length.alias("length"),
        F.explode(F.sequence(F.lit(0), F.size("words") - F.col("window"))).alias("start"))
    placed = placed.withColumn("at", F.explode(F.sequence("start", F.col("start") + F.col("window") - F.col("length"))))
    return placed.withColumn("shingle", F.xxhash64(*[
        F.when(F.col("length") > i, F.get("words", F.col("at") + i)) for i in range(SHINGLE_WORDS)]))


def _document_shingles(docs: DataFrame, lengths: list[int]) -> DataFrame:
    """Every shingle of every document, for each of the ``lengths``, with its place and the document's word count."""
    words = docs.select("k1", "k2", plain_words(F.col("text")).alias("words"))
    shifted = F.arrays_zip(*[F.slice("words", i + 1, 2 ** 30).alias(f"w{i}") for i in range(SHINGLE_WORDS)])
    placed = words.select("k1", "k2", F.size("words").alias("n"), F.posexplode(shifted).alias("pos", "s"))
    hashes = [F.xxhash64(*[F.col("s")[f"w{i}"] for i in range(length)]) for length in lengths]
    return placed.select("k1", "k2", "n", "pos",
                         (hashes[0] if len(hashes) == 1 else F.explode(F.array(*hashes))).alias("shingle"))


def _confirmed(words: Column, found: Column) -> Column:
    """The windows of one aligned piece that equal the document's words, as (start, length, item_ids)."""
    piece, window = found["words"], found["window"]
    first = F.greatest(found["start"], F.lit(0))
    shared = F.least(F.size(piece) - first + found["start"], F.size(words) - first)
    same = F.zip_with(F.slice(words, first + 1, shared), F.slice(piece, first - found["start"] + 1, shared),
                      lambda a, b: a == b)
    starts = F.filter(F.sequence(F.lit(0), shared - window),
                      lambda i: F.forall(F.slice(same, i + 1, window), lambda equal: equal))
    return F.transform(starts, lambda i: F.struct((first + i).alias("start"), window.alias("length"),
                                                  found["item_ids"].alias("item_ids")))


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """One row per document: doc_id, n_words and ``passages``, the benchmark windows that occur in it.

    A passage has its first word's place (from 0), its length in words and the
    ids of the items that hold it.  A window is ``window`` consecutive words of
    an item; a shorter item is one window.

    Shingles are ordered by how often documents hold them.  A window can only
    occur where its rarest shingle does, so documents are joined on that one;
    places where too few words are left drop out, and the rest are compared
    word by word, over the whole length of the aligned piece of the item.

    Null and empty texts have no words and no passages.  Repeated rows each
    give a row, and different texts under one id or without id are judged
    apart.  Items without words are never found; one without an id is found,
    but adds none to item_ids.  An empty table of documents gives no rows.
    """
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("k1"),
                        F.xxhash64(F.lit(1), "doc_id", "text").alias("k2"))
    shingles = cut_lineage(_piece_shingles(benchmark_pieces(benchmark, window)))
    lengths = sorted(row[0] for row in shingles.select("length").distinct().collect()) or [SHINGLE_WORDS]
    known = cut_lineage(shingles.select("shingle").distinct())
    met = cut_lineage(_document_shingles(keyed, lengths).join(known, "shingle"))

    piece = ["words", "item_ids", "window"]
    rarity = met.groupBy("shingle").count()
    rarest = (shingles.join(rarity, "shingle").groupBy(*piece, "length", "start")
              .agg(F.min(F.struct("count", "shingle", "at")).alias("rarest"), F.count(F.lit(1)).alias("present"))
              .where("present = window - length + 1"))
    needed = cut_lineage(rarest.select(*piece, "rarest.shingle", "rarest.at").distinct())
    aligned = (met.join(needed, "shingle").withColumn("start", F.col("pos") - F.col("at"))
               .where("start + size(words) >= window AND start + window <= n")
               .groupBy("k1", "k2").agg(F.collect_set(F.struct("start", *piece)).alias("found")))
    passages = F.flatten(F.transform("found", lambda f: _confirmed(F.col("all"), f)))
    confirmed = cut_lineage(
        keyed.join(aligned, ["k1", "k2"]).select("k1", "k2", "found", plain_words(F.col("text")).alias("all"))
        .select("k1", "k2", passages.alias("passages")).where(F.size("passages") > 0).dropDuplicates(["k1", "k2"]))
    return (keyed.select("doc_id", "k1", "k2", F.size(plain_words(F.col("text"))).cast("long").alias("n_words"))
            .join(confirmed, ["k1", "k2"], "left")
            .select("doc_id", "n_words", F.coalesce("passages", F.array()).alias("passages")))
