"""Lineage cuts give back exactly the rows and schema they were given."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from alertwise.functions.lineage import cut_lineage


def test_cut_lineage_keeps_rows_and_schema(spark):
    rows = [("a", Decimal("1.10"), dt.datetime(2024, 1, 31, 23, 59, 59, 999999), ["x", None], {"k": 1}),
            ("a", Decimal("1.10"), dt.datetime(2024, 1, 31, 23, 59, 59, 999999), ["x", None], {"k": 1}),
            (None, None, None, None, None), ("é\nz", Decimal("-0.01"), dt.datetime(1969, 12, 31), [], {})]
    df = spark.createDataFrame(rows, "s string, d decimal(18,2), t timestamp_ntz, a array<string>, m map<string,int>")
    out = cut_lineage(df)
    assert out.schema == df.schema
    assert sorted(map(repr, out.collect())) == sorted(map(repr, df.collect()))


def test_cut_lineage_null_typed_column(spark):
    df = spark.range(3).select("id", F.lit(None).alias("nothing"))
    out = cut_lineage(df)
    assert out.schema == df.schema
    assert sorted(r.id for r in out.collect()) == [0, 1, 2]
