"""The highest-ranking documents for each of many queries, by exact term scores."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alertwise.functions.lineage import cut_lineage
from alertwise.functions.shipping import ensure_on_executors

BLOCK_BYTES = 4_000_000  # of query text searched for at once, and so of what is broadcast
DOCUMENTS_PER_INDEX = 8_192
INTERVALS_AT_ONCE = 256
# Lower-cases A-Z and turns every other ASCII character but digits into a space.
_PLAIN = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).translate(
    bytes(b + 32 if 65 <= b <= 90 else b for b in range(256)))


def terms(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_PLAIN).split()


class PostingIndex:
    """Posting lists of some documents, each with a sparse table that answers range-maximum queries.

    Documents are known by their place, in the order in which equal scores rank.
    Entry [j, i] of the table is the greatest impact of postings i to i + 2**j - 1,
    with the posting that has it in the lower 32 bits.
    """

    def __init__(self, docs: np.ndarray, term_ids: np.ndarray, impacts: np.ndarray, n_docs: int, n_terms: int):
        self.n_docs = n_docs
        order = np.argsort(term_ids * n_docs + docs, kind="stable")
        self.places, self.docs, self.impacts = (term_ids * n_docs + docs)[order], docs[order], impacts[order]
        self.starts = np.searchsorted(self.places, np.arange(n_terms + 1) * n_docs)
        longest = int(np.diff(self.starts).max(initial=1))
        self.table = np.empty((max(longest, 1).bit_length(), len(docs)), np.int64)
        self.table[0] = self.impacts << 32 | np.arange(len(docs))
        for j, (shorter, longer) in enumerate(zip(self.table, self.table[1:])):
            longer[:] = shorter
            np.maximum(shorter[:-2 ** j], shorter[2 ** j:], out=longer[:-2 ** j])

    def greatest(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The table's greatest entry for postings ``first`` to ``end`` - 1; 0 where there are none."""
        some = end > first
        level = np.frexp(np.where(some, end - first, 1).astype(np.float64))[1] - 1
        left, right = np.where(some, first, 0), np.where(some, end - (1 << level), 0)
        return np.where(some, np.maximum(self.table[level, left], self.table[level, right]), 0)

    def search(self, query: np.ndarray, weights: np.ndarray, count: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of the ``count`` best documents that score at least ``floor``, best first.

        An interval of documents can't score above the sum of its terms' range
        maxima.  The intervals with the highest bounds are split first, each at
        the document with the greatest impact, which gets its exact score.
        Intervals that can't reach the results any more are dropped.
        """
        best, scores, last = np.empty(0, np.int64), np.empty(0, np.int64), self.n_docs
        first, end, low = self.starts[query][None], self.starts[query + 1][None], np.zeros(1, np.int64)
        peaks = self.greatest(first, end)
        bounds = (peaks >> 32) @ weights
        while True:
            open_ = (bounds > floor) | (bounds == floor) & (low <= last)
            first, end, low, peaks, bounds = (x[open_] for x in (first, end, low, peaks, bounds))
            if not len(bounds):
                return best, scores
            chosen = np.zeros(len(bounds), bool)
            chosen[np.argpartition(-bounds, min(INTERVALS_AT_ONCE, len(bounds)) - 1)[:INTERVALS_AT_ONCE]] = True
            a, b, top = first[chosen], end[chosen], peaks[chosen]
            strongest = np.argmax((top >> 32) * weights, axis=1)
            split = self.docs[top[np.arange(len(top)), strongest] & 0xFFFFFFFF]
            at = np.searchsorted(self.places, query * self.n_docs + split[:, None])
            held = (at < b) & (self.docs[np.minimum(at, len(self.docs) - 1)] == split[:, None])
            exact = np.where(held, self.impacts[np.minimum(at, len(self.docs) - 1)], 0) @ weights

            best, scores = np.append(best, split), np.append(scores, exact)
            order = np.lexsort((best, -scores))[:count]
            best, scores = best[order], scores[order]
            best, scores = best[scores >= floor], scores[scores >= floor]
            if len(best) == count and scores[-1] >= floor:
                floor, last = scores[-1], best[-1]
            halves = np.concatenate([a, at + held]), np.concatenate([at, b])
            new_peaks = self.greatest(*halves)
            keep = ~chosen
            first, end = np.concatenate([first[keep], halves[0]]), np.concatenate([end[keep], halves[1]])
            low = np.concatenate([low[keep], low[chosen], split + 1])
            peaks = np.concatenate([peaks[keep], new_peaks])
            bounds = np.concatenate([bounds[keep], (new_peaks >> 32) @ weights])


def _term_counts(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """doc_id, n (terms with repeats) and the ``term_ids`` and ``counts`` of the vocabulary's terms in each document."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, ends, ids, counts = [], [0], [], []
            for text in batch["text"].cast(pa.binary()).to_pylist():
                found = terms(text)
                lengths.append(len(found))
                held = Counter(found)
                shared = held.keys() & known.value.keys()
                ids.extend(map(known.value.__getitem__, shared))
                counts.extend(map(held.__getitem__, shared))
                ends.append(len(ids))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(v, pa.int64())) for v in (ids, counts)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(lengths, pa.int64()), *lists],
                                             ["doc_id", "n", "term_ids", "counts"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        count, f"doc_id {id_type}, n long, term_ids array<bigint>, counts array<bigint>")


def _search_block(docs: DataFrame, queries: list, count: int) -> DataFrame:
    """The best documents of every task for each of ``queries``, (number, text): query, doc_id and score."""
    spark = docs.sparkSession
    asked = {number: Counter(terms((text or "").encode())) for number, text in queries}
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*asked.values())))}
    counted = cut_lineage(_term_counts(docs, vocabulary))
    n_docs, n_terms = counted.where("n > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = dict(counted.select(F.explode("term_ids").alias("t")).groupBy("t").count().collect())
    weight = lambda i: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding.get(i, 0) + 1)))
    plan = spark.sparkContext.broadcast([
        (number, np.array([vocabulary[t] for t in held], np.int64),
         np.array([weight(vocabulary[t]) * n for t, n in held.items()], np.int64))
        for number, held in asked.items() if held])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        floors = {number: np.ones(count, np.int64) for number, _, _ in plan.value}
        for rows in _portions(batches):
            rows = rows.take(pc.sort_indices(rows["doc_id"]))
            lists = rows["term_ids"].combine_chunks()
            size = np.diff(lists.offsets.to_numpy())
            place = np.repeat(np.arange(len(rows)), size)
            tf = rows["counts"].combine_chunks().values.to_numpy()
            norm = 100 - 25 + 25 * rows["n"].to_numpy() * n_docs // max(n_terms, 1)
            index = PostingIndex(place, lists.values.to_numpy(), 1_000_000_000 * tf // (1000 * tf + 12 * norm[place]),
                                 len(rows), len(vocabulary))
            found = [(number, *index.search(ids, weights, count, floors[number][0])) for number, ids, weights in plan.value]
            for number, _, scores in found:
                floors[number] = np.sort(np.append(floors[number], scores))[-count:]
            numbers = np.repeat([number for number, _, _ in found], [len(best) for _, best, _ in found])
            best, scores = (np.concatenate([f[i] for f in found]) for i in (1, 2))
            yield pa.RecordBatch.from_arrays(
                [pa.array(numbers, pa.int64()), rows["doc_id"].combine_chunks().take(pa.array(best)), pa.array(scores)],
                ["query", "doc_id", "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return counted.where(F.size("term_ids") > 0).mapInArrow(search, f"query long, doc_id {id_type}, score long")


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of ``batches`` in tables of about DOCUMENTS_PER_INDEX rows."""
    held = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= DOCUMENTS_PER_INDEX:
            yield pa.Table.from_batches(held)
            held = []
    if sum(map(len, held)):
        yield pa.Table.from_batches(held)


def ranked_documents(docs: DataFrame, items: DataFrame, count: int = 20) -> DataFrame:
    """The ``count`` documents that score highest for each item's text: item_id, rank (from 1), doc_id and score.

    A term scores by how rare it is over all documents, and by how often the
    document holds it for its length.  Documents without a term of the item
    aren't returned; equal scores rank by doc_id, null last.

    Every task indexes its documents in portions and searches each with all
    items, so documents are never shuffled.  Items are searched in blocks of
    about 4 MB of text, each of which is broadcast and reads the documents once.

    Null and empty texts have no terms.  Repeated rows of documents rank side by
    side, and repeated rows of items each get their own ranking.  Empty tables
    give no rows.
    """
    spark = docs.sparkSession
    ensure_on_executors(spark)
    numbered = cut_lineage(items.select("item_id", "text").withColumn("query", F.monotonically_increasing_id()))
    size = numbered.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks, found = size // BLOCK_BYTES + 1, None
    for block in range(blocks):
        queries = numbered.where(F.pmod(F.xxhash64("query"), F.lit(blocks)) == block).select("query", "text").collect()
        part = _search_block(docs, queries, count)
        found = part if found is None else found.unionByName(part)
    best_first = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= count)
    return numbered.select("query", "item_id").join(ranked, "query").select("item_id", "rank", "doc_id", "score")
