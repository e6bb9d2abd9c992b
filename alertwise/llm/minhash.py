"""Near-duplicate documents by HyperMinHash sketches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alertwise.functions.lineage import cut_lineage
from alertwise.functions.shipping import ensure_on_executors
from alertwise.llm.components import components
from alertwise.llm.frames import bind, mark_likely, spread_join, text_or_empty, without, words

BUCKET_BITS = 8  # 256 registers
MANTISSA_BITS = 10
BAND_ROWS = 6
BANDS = 2 ** BUCKET_BITS // BAND_ROWS
COUNTER_BITS = 18
SMALL_BUCKET = 16
PAIRS_AT_ONCE = 1024
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def shingle_set(text: Column, size: int) -> Column:
    """Sorted distinct 64-bit hashes of the text's runs of ``size`` words; a shorter text is one run."""
    hashes = lambda w: F.transform(F.sequence(F.lit(0), F.size(w) - size),
                                   lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(size)]))
    return bind(words(F.translate(text_or_empty(text), UPPER, LOWER)), lambda w: F.when(
        F.size(w) >= size, F.array_sort(F.array_distinct(hashes(w)))).when(
        F.size(w) > 0, F.array(F.xxhash64(w))).otherwise(F.array().cast("array<bigint>")))


def registers(hashes: np.ndarray) -> np.ndarray:
    """HyperMinHash registers of a set of 64-bit hashes; all zero for an empty one.

    The leading bits choose the register.  It keeps the smallest remainder in
    compressed form: the count of leading zeros and the bits after them.  An
    empty register repeats the next filled one, so that small sets still agree
    in as many registers as they share elements.
    """
    if not len(hashes):
        return np.zeros(2 ** BUCKET_BITS, np.uint16)
    ordered = np.sort(hashes.view(np.uint64))
    owner = (ordered >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    first = np.flatnonzero(np.diff(owner, prepend=-1))
    mantissa, exponent = np.frexp(((ordered[first] << np.uint64(BUCKET_BITS)) >> np.uint64(BUCKET_BITS)).astype(np.float64))
    zeros = 64 - BUCKET_BITS - np.clip(exponent, 0, 64 - BUCKET_BITS)
    bits = np.clip((mantissa * 2 - 1) * 2 ** MANTISSA_BITS, 0, 2 ** MANTISSA_BITS - 1).astype(np.int64)
    values = (zeros << MANTISSA_BITS | bits).astype(np.uint16)
    following = np.searchsorted(owner[first], np.arange(2 ** BUCKET_BITS)) % len(first)
    return values[following]


def estimated_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Jaccard estimates from rows of registers, less the share of registers that agree by chance."""
    chance = 2.0 ** -MANTISSA_BITS / 3
    return ((left == right).mean(axis=1) - chance) / (1 - chance)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = batch["shingles"]
        hashes, ends = sets.values.to_numpy(zero_copy_only=False), sets.offsets.to_numpy()
        kept = ["doc_id", "n", "h1", "h2"]
        yield pa.RecordBatch.from_arrays([
            *(batch[c] for c in kept),
            pa.array([registers(hashes[a:b]).tobytes() for a, b in zip(ends, ends[1:])], pa.binary())], [*kept, "sketch"])


def _sketches(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(len(column), -1)


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    factors = np.random.default_rng(7).integers(1, 2 ** 63, (BANDS, BAND_ROWS + 1), dtype=np.uint64) | np.uint64(1)
    for batch in batches:
        sketches, buckets = _sketches(batch["sketch"]), np.empty((len(batch), BANDS), np.uint64)
        for band, (start, *weights) in enumerate(factors):
            rows = sketches[:, band * BAND_ROWS:(band + 1) * BAND_ROWS].astype(np.uint64)
            buckets[:, band] = (rows * np.array(weights)).sum(axis=1, dtype=np.uint64) ^ start
        yield pa.RecordBatch.from_arrays([
            batch["id"], batch["n"],
            pa.ListArray.from_arrays(np.arange(0, len(batch) * BANDS + 1, BANDS, dtype="int32"),
                                     buckets.ravel().view(np.int64))], ["id", "n", "buckets"])


def near_duplicates(docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept.

    Documents are linked when their sets of word shingles have a Jaccard
    similarity of at least ``similarity``.  ``component_id`` is the smallest id
    reachable over links, and the document with that id is kept.

    Documents with equal sets form one class, and only one document of a class
    is compared.  Its HyperMinHash sketch is cut into 42 bands of six
    registers; two documents at 0.8 miss each other in all bands about three
    times in 10^6 pairs.  Documents that meet in a band are first compared by sketch,
    where only pairs far below the limit drop out, then by their whole sets.

    First, one member of every bucket is compared with the others, which joins
    most true copies.  What is left of small buckets is compared pair by pair.
    Where many documents meet, as in a large group of near copies, those whose
    buckets still hold several components are searched by their rarest shingles
    instead, which finds every similar pair that is left, so that no link is lost.

    Null and empty texts have no shingles and no links.  Rows without an id
    aren't linked and are kept.  Rows that repeat an id are one document.  An
    empty table gives no rows.
    """
    ensure_on_executors(docs.sparkSession)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    sets = docs.select("doc_id", shingle_set(F.col("text"), shingle_words).alias("shingles"))
    members = cut_lineage(sets.select(
        "doc_id", F.size("shingles").cast("long").alias("n"), F.xxhash64("shingles").alias("h1"),
        F.xxhash64(F.lit(1), "shingles").alias("h2"), "shingles")
        .mapInArrow(_sketch, f"doc_id {id_type}, n long, h1 long, h2 long, sketch binary"))
    copies = cut_lineage(members.where("n > 0 AND doc_id IS NOT NULL").groupBy("h1", "h2")
                         .agg(F.min("doc_id").alias("id"), F.count(F.lit(1)).alias("size")).where("size > 1").drop("size"))
    classed = cut_lineage(spread_join(members.select("doc_id", "n", "h1", "h2"), copies, ["h1", "h2"], "left")
                          .select("doc_id", "n", F.coalesce("id", "doc_id").alias("id")))
    repeated = cut_lineage(classed.where("doc_id != id").select(F.col("doc_id").alias("id")))
    sketches = members.where("n > 0 AND doc_id IS NOT NULL").select(F.col("doc_id").alias("id"), "n", "sketch")
    placed = (without(sketches, repeated, "id").mapInArrow(_bands, f"id {id_type}, n long, buckets array<bigint>")
              .select("id", "n", F.explode("buckets").alias("bucket")))
    roots = _link(placed, sketches.select("id", "sketch"), docs.select(F.col("doc_id").alias("id"), "text"),
                  shingle_words, similarity)
    component = F.when(F.col("n") > 0, F.coalesce("root", "id")).otherwise(F.col("doc_id"))
    return classed.join(roots, "id", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), component.alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")) | F.col("doc_id").isNull())


def _link(placed: DataFrame, sketches: DataFrame, texts: DataFrame, shingle_words: int, similarity: float) -> DataFrame:
    """Components (id, root) of the documents whose sets are similar; ``placed`` has every bucket of every document."""
    shared = cut_lineage(placed.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1"))
    # Most buckets hold one document, so only few rows have to move for this join.
    met = cut_lineage(_likely_asked(placed, shared, "bucket").join(shared, "bucket").groupBy("id", "n").agg(
        F.sum("size").alias("company"), F.collect_list("bucket").alias("buckets")))

    placed = cut_lineage(_with_hubs(met.select("id", "n", "company", F.explode("buckets").alias("bucket"))))
    roots = components(_similar(_ordered(placed), sketches, texts, shingle_words, similarity))
    # Hubs have met all others of their bucket, so only the others can still hold links among themselves.
    others = placed.join(roots, "id", "left").select("id", "n", "bucket", "size", F.coalesce("root", "id").alias("root"))
    pairs = _pairs_within(others.where(F.col("size") <= SMALL_BUCKET))
    crowd = cut_lineage(_apart(others.where(F.col("size") > SMALL_BUCKET)).select("id", "n", "root").distinct())
    if not crowd.isEmpty():
        asked = _likely_asked(texts, crowd, "id")
        held = cut_lineage(crowd.join(asked, "id").select(
            "id", "n", "root", shingle_set(F.col("text"), shingle_words).alias("shingles")))
        pairs = pairs.unionByName(_prefix_pairs(held, similarity))
    links = _similar(pairs, sketches, texts, shingle_words, similarity)
    return components(links.unionByName(roots.select(F.col("id").alias("a"), F.col("root").alias("b"))))


def _likely_asked(rows: DataFrame, asked: DataFrame, on: str = "id") -> DataFrame:
    """All rows whose ``on`` is among ``asked`` and few others, so that a join with ``asked`` doesn't move every row."""
    return mark_likely(rows, asked, on, "_asked").where("_asked").drop("_asked")


def _pairs_within(rows: DataFrame) -> DataFrame:
    """All pairs of different components that share a bucket."""
    others = rows.select("bucket", F.col("id").alias("b"), F.col("n").alias("n_b"), F.col("root").alias("root_b"))
    return _ordered(rows.join(others, "bucket").where("id < b AND root != root_b"))


def _apart(rows: DataFrame) -> DataFrame:
    """The rows of buckets that hold several components, with each bucket's largest one as ``main``."""
    parts = rows.groupBy("bucket", "root").agg(F.count(F.lit(1)).alias("size"))
    mixed = parts.groupBy("bucket").agg(F.max(F.struct("size", "root")).alias("largest"), F.count(F.lit(1)).alias("parts"))
    return rows.join(mixed.where("parts > 1").select("bucket", F.col("largest.root").alias("main")), "bucket")


def _with_hubs(placed: DataFrame) -> DataFrame:
    """All members of each bucket but one, the bucket's hub, which stands beside them as ``b``.

    Buckets choose the member that meets the most documents in all its buckets.
    In a group of near copies that is the one with the fewest changes of its
    own, so the group's buckets agree on it and most copies are similar to it.
    """
    hubs = placed.groupBy("bucket").agg(
        F.max(F.struct("company", "id", "n")).alias("hub"), F.count(F.lit(1)).alias("size")).select(
        "bucket", "size", F.col("hub.id").alias("b"), F.col("hub.n").alias("n_b"))
    return placed.join(hubs, "bucket").where("id != b").select("id", "n", "bucket", "size", "b", "n_b")


def _ordered(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.least("id", "b").alias("a"), F.greatest("id", "b").alias("b"),
                        F.least("n", "n_b").alias("fewer"), F.greatest("n", "n_b").alias("more")).distinct()


def _prefix_pairs(held: DataFrame, similarity: float) -> DataFrame:
    """All pairs of different components that can be similar, found by the rarest shingles of each set.

    With one order of shingles for all sets, similar sets share one of their
    first few, and the place of the first one they share bounds how many they
    can share in all.  Shingles are ordered by how many sets hold them, counted
    in a table of fixed size; which shingles fall together there costs time,
    never a pair.
    """
    percent = round(similarity * 100)
    counter = F.shiftrightunsigned("s", 64 - COUNTER_BITS).cast("int").alias("counter")
    counted = held.select(F.explode("shingles").alias("s")).groupBy(counter).agg(F.count(F.lit(1)).alias("n")).toArrow()
    counts = np.zeros(2 ** COUNTER_BITS, np.int64)
    counts[counted["counter"].to_numpy()] = counted["n"].to_numpy()
    rarity = held.sparkSession.sparkContext.broadcast(counts)

    def first_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, ends = batch["shingles"].values.to_numpy(), batch["shingles"].offsets.to_numpy()
            owners, places, found = [], [], []
            for i, (start, end) in enumerate(zip(ends, ends[1:])):
                own = hashes[start:end]
                length = len(own) - -(-percent * len(own) // 100) + 1
                order = np.lexsort((own, rarity.value[own.view(np.uint64) >> np.uint64(64 - COUNTER_BITS)]))[:length]
                found.append(own[order])
                places.append(np.arange(length))
                owners.append(np.full(length, i))
            rows = batch.select(["id", "n", "root"]).take(pa.array(np.concatenate(owners)))
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(np.concatenate(places)), pa.array(np.concatenate(found))],
                                             ["id", "n", "root", "place", "bucket"])

    id_type = held.schema["id"].dataType.simpleString()
    indexed = cut_lineage(_apart(held.mapInArrow(
        first_shingles, f"id {id_type}, n long, root {id_type}, place long, bucket long")))
    # Members of a shingle's largest component only meet those outside it.
    others = indexed.where("root != main").select("bucket", *[F.col(c).alias(f"{c}_b") for c in ("id", "n", "root", "place")])
    possible = (F.least(F.col("n") - F.col("place"), F.col("n_b") - F.col("place_b")) * (100 + percent)
                >= percent * (F.col("n") + F.col("n_b")))
    return _ordered(indexed.join(others, (indexed["bucket"] == others["bucket"]) & (F.col("root") != F.col("root_b"))
                                 & ((F.col("root") == F.col("main")) | (F.col("id") < F.col("id_b"))) & possible)
                    .select("id", "n", F.col("id_b").alias("b"), "n_b"))


def _similar(pairs: DataFrame, sketches: DataFrame, texts: DataFrame, shingle_words: int, similarity: float) -> DataFrame:
    """The pairs (a, b) whose whole sets reach the similarity.

    Sets take more room than texts, so texts are brought together and sets made of them there.
    """
    percent = round(similarity * 100)

    def plausible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, PAIRS_AT_ONCE) for b in batches for i in range(0, len(b), PAIRS_AT_ONCE)):
            # Six standard deviations of the estimate; small sets fill few registers.
            filled = np.minimum(batch["fewer"].to_numpy(), 2 ** BUCKET_BITS)
            slack = 6 * np.sqrt(similarity * (1 - similarity) / filled)
            near = estimated_similarity(_sketches(batch["sketch_a"]), _sketches(batch["sketch_b"])) >= similarity - slack
            yield batch.select(["a", "b"]).filter(pa.array(near))

    id_type = sketches.schema["id"].dataType.simpleString()
    possible = cut_lineage(pairs.where(100 * F.col("fewer") >= percent * F.col("more")).select("a", "b", "fewer"))
    near = cut_lineage(_with_both(possible, sketches, "sketch").select("a", "b", "fewer", "sketch_a", "sketch_b")
                       .mapInArrow(plausible, f"a {id_type}, b {id_type}"))
    sets = F.struct(*[shingle_set(F.col(f"text_{side}"), shingle_words).alias(side) for side in "ab"])
    alike = bind(sets, lambda s: bind(F.size(F.array_intersect(s["a"], s["b"])), lambda both: (
        100 * both >= percent * (F.size(s["a"]) + F.size(s["b"]) - both))))
    return cut_lineage(_with_both(near, texts, "text").where(alike).select("a", "b"))


def _with_both(pairs: DataFrame, rows: DataFrame, value: str) -> DataFrame:
    """Add ``value`` of both documents of each pair.  ``pairs`` is read several times and should be a stored table."""
    joined = pairs
    for side in "ab":
        asked = _likely_asked(rows, pairs.select(F.col(side).alias("id")), "id")
        joined = joined.join(asked.select(F.col("id").alias(side), F.col(value).alias(f"{value}_{side}")), side)
    return joined
