"""Prefix tries of conversations: which openings conversations share, and what sharing them saves."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alertwise.functions.lineage import cut_lineage
from alertwise.functions.shipping import ensure_on_executors
from alertwise.llm.frames import text_or_empty

KEY = ["k1", "k2"]
IDS_PER_CHUNK_BITS = 13
# Odd multipliers of the two rolling digests that stand for the turns so far.
FACTORS = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93))


def _digest_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn digests into digests of the turns so far, starting with that of no turns."""
    for batch in batches:
        turns = batch["d1"]
        before = turns.offsets.to_numpy().astype(np.int64)
        length = np.diff(before)
        start = (before - before[0] + np.arange(len(before)))[:-1]
        by_length = np.argsort(-length, kind="stable")
        keys = []
        for name, factor in zip(("d1", "d2"), FACTORS):
            digests = batch[name].values.to_numpy(zero_copy_only=False).view(np.uint64)
            prefix = np.zeros(int(length.sum()) + len(length), np.uint64)
            for depth in range(1, int(length.max(initial=0)) + 1):
                going = by_length[:np.searchsorted(-length[by_length], -depth, side="right")]
                at = start[going] + depth
                prefix[at] = (prefix[at - 1] + np.uint64(1)) * factor + digests[before[going] + depth - 1]
            offsets = pa.array(np.append(start, len(prefix)).astype(np.int32))
            keys.append(pa.ListArray.from_arrays(offsets, pa.array(prefix.view(np.int64))))
        yield pa.RecordBatch.from_arrays([batch["conv_id"], *keys, batch["n_bytes"]], ["conv_id", *KEY, "n_bytes"])


def _peel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of the trie of each batch, with the sums of two values over the nodes' subtrees.

    Starts at the greatest depth.  At each depth, conversations that end there
    join the nodes that survived from below, equal prefixes are grouped, the
    groups are given out as nodes, and each one's smallest conversation goes on
    without its last turn.
    """
    for batch in batches:
        if not len(batch):
            continue
        batch = batch.take(pc.sort_indices(batch["conv_id"]))
        start = batch["k1"].offsets.to_numpy().astype(np.int64)
        k1, k2, *values = (batch[c].values.to_numpy(zero_copy_only=False) for c in ("k1", "k2", "first", "second"))
        start, length, values = start[:-1], np.diff(start) - 1, np.array(values)
        by_length = np.argsort(length, kind="stable")
        carriers, sums, found = np.empty(0, np.int64), np.empty((2, 0), np.int64), []
        for depth in range(int(length.max()), -1, -1):
            ended = by_length[slice(*np.searchsorted(length[by_length], [depth, depth + 1]))]
            carriers = np.concatenate([carriers, ended])
            at = start[carriers] + depth
            sums = np.concatenate([sums, np.zeros((2, len(ended)), np.int64)], axis=1) + values[:, at]
            order = np.lexsort((carriers, k2[at], k1[at]))
            carriers, at = carriers[order], at[order]
            heads = np.flatnonzero(np.append(True, (k1[at][1:] != k1[at][:-1]) | (k2[at][1:] != k2[at][:-1])))
            sums = np.add.reduceat(sums[:, order], heads, axis=1)
            carriers, at = carriers[heads], at[heads]
            above = at - (depth > 0)
            found.append((carriers, np.full(len(at), depth), k1[at], k2[at], k1[above], k2[above], *sums))
        conversations, *columns = map(np.concatenate, zip(*found))
        yield pa.RecordBatch.from_arrays([batch["conv_id"].take(pa.array(conversations)), *map(pa.array, columns)],
                                         ["conv_id", "depth", *KEY, "p1", "p2", "first", "second"])


def _merged(sequences: DataFrame, first: Column, second: Column) -> DataFrame:
    """Peel every task's conversations, then merge the nodes that several tasks found."""
    id_type = sequences.schema["conv_id"].dataType.simpleString()
    longs = lambda value: value.cast("array<bigint>")
    parts = sequences.select("conv_id", *KEY, longs(first).alias("first"), longs(second).alias("second")).mapInArrow(
        _peel, f"conv_id {id_type}, depth long, k1 long, k2 long, p1 long, p2 long, first long, second long")
    return parts.groupBy("depth", *KEY).agg(F.min("conv_id").alias("conv_id"), F.min("p1").alias("p1"),
                                           F.min("p2").alias("p2"), F.sum("first").alias("first"),
                                           F.sum("second").alias("second"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The trie of all conversations: its nodes, and the node where each conversation ends.

    ``turns`` has conv_id, turn, role and text; ``conversations`` may add ids
    (conv_id) of conversations without turns.  A node is a distinct sequence of
    first turns, the root being the empty one.  Nodes have depth, conv_id (the
    smallest conversation that starts so), parent_conv_id (null for the root),
    n_convs, n_children, n_leaves and saved_bytes: what storing each node's last
    text once saves over the node's subtree.  Nodes and ends (conv_id) share the
    key columns k1 and k2, a 128-bit digest of the turns.

    A first peel counts conversations.  A second one sums leaves and savings,
    which depend on those counts, over subtrees.  Neither needs a Spark job for
    each depth, so conversations may be long.

    Turns are ordered by number, null first; equal numbers by their content's
    digest.  Null roles and texts count as empty.  Repeated rows are turns of
    their own.  Turns without a conv_id belong to no conversation and are left
    out.  Empty tables give no nodes.
    """
    ensure_on_executors(turns.sparkSession)
    role, text = text_or_empty(F.col("role")), text_or_empty(F.col("text"))
    turn = F.struct(F.col("turn").isNotNull().alias("numbered"), F.col("turn").alias("turn"),
                    F.xxhash64(role, text).alias("d1"), F.xxhash64(F.lit(1), role, text).alias("d2"),
                    F.octet_length(text).cast("long").alias("n_bytes"))
    told = (turns.where("conv_id IS NOT NULL").select("conv_id", turn.alias("t"))
            .groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("t")))
    if conversations is not None:
        told = conversations.select("conv_id").where("conv_id IS NOT NULL").distinct().join(told, "conv_id", "full")
    field = lambda name: F.coalesce(F.col(f"t.{name}"), F.array().cast("array<bigint>"))
    id_type = turns.schema["conv_id"].dataType.simpleString()
    sequences = cut_lineage(
        told.select("conv_id", field("d1").alias("d1"), field("d2").alias("d2"),
                    F.concat(F.array(F.lit(0).cast("long")), field("n_bytes")).alias("n_bytes"))
        .mapInArrow(_digest_prefixes, f"conv_id {id_type}, k1 array<bigint>, k2 array<bigint>, n_bytes array<bigint>"))

    one_at_end = F.concat(F.array_repeat(F.lit(0), F.size("k1") - 1), F.array(F.lit(1)))
    counted = cut_lineage(_merged(sequences, one_at_end, F.array_repeat(F.lit(0), F.size("k1")))
                          .withColumnRenamed("first", "n_convs").drop("second"))
    children = (counted.where("depth > 0").groupBy(F.col("p1").alias("k1"), F.col("p2").alias("k2"))
                .agg(F.count(F.lit(1)).alias("n_children")))
    nodes = cut_lineage(counted.join(children, KEY, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))))

    # A conversation that is a node's smallest is also the smallest of all deeper nodes on its path.
    owned = nodes.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("depth", "n_convs", "n_children"))).alias("own"))
    above = F.size("k1") - F.size("own")
    padded = lambda values: F.concat(F.array_repeat(F.lit(0).cast("long"), above), values)
    saved = F.zip_with("own", F.slice("n_bytes", above + 1, F.size("own")), lambda own, size: (own["n_convs"] - 1) * size)
    leaves = F.transform("own", lambda own: (own["n_children"] == 0).cast("long"))
    totals = _merged(sequences.join(owned, "conv_id"), padded(saved), padded(leaves)).select(
        *KEY, F.col("first").alias("saved_bytes"), F.col("second").alias("n_leaves"))
    parents = nodes.select(F.col("k1").alias("p1"), F.col("k2").alias("p2"), F.col("conv_id").alias("parent_conv_id"))
    trie = (nodes.join(totals, KEY).join(parents, ["p1", "p2"], "left")
            .withColumn("parent_conv_id", F.when(F.col("depth") > 0, F.col("parent_conv_id"))))
    ends = sequences.select("conv_id", *[F.element_at(k, -1).alias(k) for k in KEY])
    return trie.select(*KEY, "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes"), ends


def id_digests(ends: DataFrame) -> DataFrame:
    """``ids_sha256`` for each node where conversations end: SHA-256 of their whole-number ids, ascending, joined by commas.

    A digest must read its ids in order.  Ids are joined in chunks first, so
    that one task reads few rows and holds one chunk of a node at a time.
    """
    ensure_on_executors(ends.sparkSession)

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for k1, k2, ids in zip(*(batch[c].to_pylist() for c in (*KEY, "ids"))):
                if (k1, k2) == node:
                    digest.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (k1, k2), hashlib.sha256(ids.encode())
            yield rows(done)
        if node:
            yield rows([(*node, digest.hexdigest())])

    def rows(done: list[tuple]) -> pa.RecordBatch:
        columns = zip(*done) if done else ([], [], [])
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()))],
                                          [*KEY, "ids_sha256"])

    chunks = ends.groupBy(*KEY, F.shiftright("conv_id", IDS_PER_CHUNK_BITS).alias("chunk")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    return chunks.repartition(*KEY).sortWithinPartitions(*KEY, "chunk").mapInArrow(
        digests, "k1 long, k2 long, ids_sha256 string")
