"""Shards of equal size that keep copies together: balanced propagation of shard labels, by whole groups."""

from __future__ import annotations

import heapq
import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alertwise.functions.lineage import cut_lineage
from alertwise.llm.frames import hash_bucket, running_total, spread_join, text_or_empty

BUCKET_BITS = 10
PARTS = 256  # a group of more than a 256th of a shard is placed on its own; few groups can be that large
SPARE_ROWS = 256  # rows a shard in small groups that are held back to close the gaps left by others


def balanced_shards(nodes: DataFrame, shards: int) -> DataFrame:
    """Put every node (id, group) into one of ``shards`` shards: id, shard and slot, gapless from 0 in each shard.

    Row counts differ by at most one.  Within that, the nodes of a group share
    a shard.  Nodes start in the shard their id hashes to, and a group's label
    moves as a whole:

    1. Large groups, largest first, go to the fullest shard with room for them.
       One that fits nowhere fills the emptiest shard, and its rest looks on.
    2. Each small group votes for the shard most of its nodes started in, and
       shards admit groups while they have room.
    3. Refused groups are dealt over the room that is left.  The few that would
       lie across two shards, and the smallest ones, are placed like large ones.

    Nodes without a partner take the places left, in their own shard if they
    can.  So a group is cut only if no shard had room for it at its turn.  Ids
    must be unique and ids and groups not null.
    """
    total = nodes.count()
    rooms = [total // shards + (shard < total % shards) for shard in range(shards)]
    start = F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")
    votes = nodes.groupBy("group", start.alias("shard")).agg(F.count(F.lit(1)).alias("n"))
    tie = F.pmod(F.xxhash64("group", "shard"), F.lit(1024))
    groups = cut_lineage(votes.groupBy("group").agg(
        F.sum("n").alias("n"), F.max_by("shard", F.col("n") * 1024 + tie).alias("shard")).where("n > 1").select(
        "group", "n", "shard", F.xxhash64("group").alias("order"), F.lit(0).alias("all"),
        # Larger groups come first, so that the smallest are left for the gaps.
        F.struct((-F.ceil(F.log2("n"))).cast("int").alias("class"),
                 hash_bucket(F.xxhash64("group"), BUCKET_BITS).alias("part")).alias("bucket")))
    is_large = F.col("n") * PARTS > total // shards
    pieces = _place(groups.where(is_large).select("group", "n").collect(), rooms)

    asking = cut_lineage(running_total(groups.where(~is_large), ["shard"], "bucket", ["order", "group"], F.col("n"), "before"))
    admitted = F.col("before") + F.col("n") <= F.get(F.array(*map(F.lit, rooms)), F.col("shard"))
    for row in asking.where(admitted).groupBy("shard").agg(F.sum("n").alias("n")).collect():
        rooms[row["shard"]] -= row["n"]
    refused = cut_lineage(asking.where(~admitted).drop("before"))
    waiting = refused.agg(F.sum("n")).first()[0] or 0
    dealt = cut_lineage(running_total(refused, ["all"], "bucket", ["order", "group"], F.col("n"), "before").select(
        "group", "n", _room_of(F.col("before"), F.col("before") + F.col("n"), rooms,
                               waiting - SPARE_ROWS * shards).alias("shard")))
    for row in dealt.where("shard IS NOT NULL").groupBy("shard").agg(F.sum("n").alias("n")).collect():
        rooms[row["shard"]] -= row["n"]
    pieces += _place(dealt.where("shard IS NULL").select("group", "n").collect(), rooms)

    whole = [p for p in pieces if p["whole"]]
    cut = [p for p in pieces if not p["whole"]]
    places = (asking.where(admitted).select("group", "shard")
              .unionByName(dealt.where("shard IS NOT NULL").select("group", "shard"))
              .unionByName(_table(nodes.sparkSession, whole).select("group", "shard"))
              .unionByName(_table(nodes.sparkSession, cut).select("group", F.lit(-1).alias("shard")).distinct()))
    labels = cut_lineage(spread_join(nodes, cut_lineage(places), ["group"], "left").select(
        "id", "group", F.coalesce("shard", start).alias("shard"), F.col("shard").isNull().cast("int").alias("rank_class"),
        F.xxhash64(F.lit("order"), "id").alias("order")))
    if cut:
        members = cut_lineage(labels.where("shard < 0").drop("shard").withColumn(
            "bucket", hash_bucket(F.col("order"), BUCKET_BITS)))
        members = spread_join(running_total(members, ["group"], "bucket", ["order", "id"], F.lit(1), "place"),
                              _table(nodes.sparkSession, cut), ["group"]).where("place >= first AND place < last")
        labels = cut_lineage(labels.where("shard >= 0").unionByName(members.select(labels.columns)))
    return _even_out(labels.drop("group"), shards, total)


def _place(groups: list, rooms: list[int]) -> list[dict]:
    """Take room for each group, largest first: pieces of group, first and last (places in the group), shard and whole."""
    waiting = [(-row["n"], row["group"], 0) for row in groups]
    heapq.heapify(waiting)
    pieces = []
    while waiting:
        n, group, first = heapq.heappop(waiting)
        fitting = [shard for shard, room in enumerate(rooms) if room >= -n]
        shard = min(fitting, key=rooms.__getitem__) if fitting else max(range(len(rooms)), key=rooms.__getitem__)
        taken = min(-n, rooms[shard])
        rooms[shard] -= taken
        pieces.append({"group": group, "first": first, "last": first + taken, "shard": shard,
                       "whole": first == 0 and taken == -n})
        if taken < -n:
            heapq.heappush(waiting, (n + taken, group, first + taken))
    return pieces


def _room_of(first: Column, last: Column, rooms: list[int], limit: int) -> Column:
    """The shard whose room, with all rooms end to end, holds all of first to last; null for none and from ``limit`` on."""
    start, shard = 0, F.lit(None).cast("int")
    for i, room in enumerate(rooms):
        shard = F.when((first >= start) & (last <= start + room) & (last <= limit), F.lit(i)).otherwise(shard)
        start += room
    return shard


def _table(spark: SparkSession, pieces: list[dict]) -> DataFrame:
    schema = "array<struct<group: string, first: long, last: long, shard: int>>"
    return spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(pieces)), schema)))


def _even_out(labels: DataFrame, shards: int, total: int) -> DataFrame:
    bucket = F.struct("rank_class", hash_bucket(F.col("order"), BUCKET_BITS))
    ranked = cut_lineage(running_total(labels.withColumn("bucket", bucket), ["shard"], "bucket", ["order", "id"],
                                       F.lit(1), "slot"))
    quota = F.lit(total // shards) + (F.col("shard") < total % shards).cast("int")
    extra = ranked.where(F.col("slot") >= quota).select(
        "id", F.lit(0).alias("all"), F.col("order"), hash_bucket(F.col("order"), BUCKET_BITS).alias("bucket"))
    extra = running_total(cut_lineage(extra), ["all"], "bucket", ["order", "id"], F.lit(1), "place").select("id", "place")
    # The rooms of the shards, end to end, hold exactly the extra rows.  This is a table of one row per shard.
    rooms = (labels.sparkSession.range(shards).select(F.col("id").cast("int").alias("shard"))
             .join(ranked.groupBy("shard").agg(F.count(F.lit(1)).alias("n")), "shard", "left")
             .select("shard", F.least(F.coalesce("n", F.lit(0)), quota).alias("filled"), quota.alias("quota"))
             .orderBy("shard").collect())
    starts, shard, slot = 0, F.lit(None).cast("int"), F.lit(None).cast("long")
    for room in rooms:
        free = room["quota"] - room["filled"]
        here = (F.col("place") >= starts) & (F.col("place") < starts + free)
        shard = F.when(here, F.lit(room["shard"])).otherwise(shard)
        slot = F.when(here, F.col("place") - starts + room["filled"]).otherwise(slot)
        starts += free
    stays = ranked.where(F.col("slot") < quota).select("id", "shard", "slot")
    return stays.unionByName(extra.select("id", shard.alias("shard"), slot.alias("slot")))


def shard_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """One row per document: doc_id, size (UTF-8 bytes plus one), text_crc32, shard and slot.

    Documents of equal text form a group and share a shard where the even
    row counts allow it.  Null text counts as empty, and empty texts are equal
    to each other.  A row that repeats an id, or has none, counts as a row of
    its own.  An empty table gives no rows.
    """
    data = F.encode(text_or_empty(F.col("text")), "utf-8")
    rows = docs.select("doc_id", (F.octet_length(data) + 1).cast("long").alias("size"),
                       F.crc32(data).alias("text_crc32"), F.sha2(data, 256).alias("digest"))
    # Rows are numbered, because ids may repeat; equal rows may swap numbers without any effect.
    rows = rows.withColumn("order", F.xxhash64("doc_id", "digest")).withColumn("bucket", hash_bucket(F.col("order")))
    rows = running_total(cut_lineage(rows.withColumn("all", F.lit(0))), ["all"], "bucket",
                         ["order", "doc_id", "digest"], F.lit(1), "id")
    rows = cut_lineage(rows.select("doc_id", "size", "text_crc32", "digest", "id"))
    nodes = rows.select("id", F.col("digest").alias("group"))
    return rows.join(balanced_shards(nodes, shards), "id").select(
        "doc_id", "size", "text_crc32", "shard", "slot")
