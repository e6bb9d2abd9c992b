"""Result comparison helpers: DuckDB reference SQL against Spark job output."""

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = ("alert_sheet", "payment_labels", "decisions", "decision_codes", "payments", "organizations",
          "delivery_methods", "routing_risk", "model_results", "alert_catalog", "alert_conditions",
          "feature_catalog", "rule_leaves", "org_lists")


def duck(base_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def rows_of_spark(df):
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def rows_of_duck(con, sql):
    rel = con.sql(sql)
    return sorted((tuple(_norm(x) for x in r) for r in rel.fetchall()), key=repr), rel.columns


def assert_same(spark_df, con, sql, name=""):
    want, cols = rows_of_duck(con, sql)
    got = rows_of_spark(spark_df)
    assert list(spark_df.columns) == list(cols), f"{name}: columns {spark_df.columns} != {cols}"
    if got != want:
        gs, ws = set(got), set(want)
        extra = [r for r in got if r not in ws][:5]
        missing = [r for r in want if r not in gs][:5]
        raise AssertionError(f"{name}: {len(got)} rows vs {len(want)} expected; "
                             f"unexpected {extra}; missing {missing}")
