"""Helpers that combine small result frames without cartesian products."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_row(*frames: DataFrame) -> DataFrame:
    """Combine one-row aggregate frames into one row with all their columns.

    Each frame is turned into (column, value) pairs, the pairs are unioned and
    folded back into a row by a single global aggregate, so no join is needed.
    Columns keep their types by travelling inside a struct of nullable fields.
    """
    fields = [(f.name, f.dataType) for df in frames for f in df.schema.fields]
    parts = []
    for i, df in enumerate(frames):
        cols = [F.lit(None).cast(t).alias(n) for n, t in fields]
        own = {f.name for f in df.schema.fields}
        cols = [F.col(n) if n in own else c for (n, _), c in zip(fields, cols)]
        parts.append(df.select(F.lit(i).alias("_part"), *cols))
    stacked = reduce(DataFrame.unionByName, parts)
    owner = {f.name: i for i, df in enumerate(frames) for f in df.schema.fields}
    return stacked.agg(*[F.max_by(F.col(n), F.when(F.col("_part") == owner[n], F.lit(1))).alias(n)
                         for n, _ in fields])
