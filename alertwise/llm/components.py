"""Connected components of link tables too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertwise.functions.lineage import cut_lineage


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``root``, the smallest id reachable, for every node of ``links`` (a, b) except the roots.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest one, then its smaller neighbours and itself.
    The number of rounds grows with the logarithm of a component's size.  Only
    pairs of ids are shuffled; adaptive execution splits the links of a node
    that has very many.
    """
    edges = cut_lineage(links.select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("root"))
                        .where("id != root").distinct())
    seen = None
    while True:
        both = edges.unionByName(edges.select(F.col("root").alias("id"), F.col("id").alias("root")))
        smallest = both.groupBy("id").agg(F.min("root").alias("least")).withColumn("least", F.least("id", "least"))
        large = (both.join(smallest, "id").where("root > id")
                 .select(F.col("root").alias("id"), F.col("least").alias("root")).distinct())
        smallest = large.groupBy("id").agg(F.min("root").alias("least"))
        small = large.join(smallest, "id").select(
            F.explode(F.array(F.struct("id", F.col("least").alias("root")),
                              F.struct(F.col("root").alias("id"), F.col("least").alias("root")))).alias("e"))
        edges = cut_lineage(small.select("e.id", "e.root").where("id != root").distinct())
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("id", "root"))).first()
        if state == seen:
            return edges
        seen = state
