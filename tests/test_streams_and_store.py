"""Streams against batch results, the run store's replace semantics, round trips and deep trees."""

import datetime as dt
import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from alertwise.operators.precision import precision_trend
from alertwise.operators.trees import condition_tree_paths
from alertwise.plans import daily
from alertwise.plans import queries as q
from alertwise.plans.run import AlertRun
from alertwise.plans.reference_sql import REFERENCE_SQL
from alertwise.sources.tables import SCHEMAS, Tables
from alertwise.streaming import maintained as m
from compare import assert_same, duck, rows_of_spark
from folders import data


def _split(table_path, out_dir, parts, seed):
    """Write the table's rows shuffled into ``parts`` files, returning their paths."""
    t = pq.read_table(table_path)
    idx = list(range(t.num_rows))
    random.Random(seed).shuffle(idx)
    paths = []
    for i in range(parts):
        chunk = t.take(idx[i::parts])
        p = os.path.join(out_dir, f"part-{i:03d}.parquet")
        pq.write_table(chunk, p)
        paths.append(p)
    return paths


def _stream(spark, folder, name):
    return spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", 1).parquet(folder)


@pytest.mark.parametrize("name", ["decisions", "payment_labels", "alert_sheet"])
def test_stream_restart_matches_batch(spark, scratch, name):
    base = data("odd")
    src = os.path.join(scratch, "src")
    hold = os.path.join(scratch, "hold")
    os.makedirs(src)
    os.makedirs(hold)
    paths = _split(os.path.join(base, f"{name}.parquet"), hold, 6, seed=len(name))
    # The first half arrives, the stream stops, then the rest arrives and it resumes.
    for p in paths[:3]:
        os.link(p, os.path.join(src, os.path.basename(p)))
    changelog, ckpt = os.path.join(scratch, "log"), os.path.join(scratch, "ckpt")
    tables = Tables(spark, base)

    def updates():
        s = _stream(spark, src, name)
        if name == "decisions":
            return m.first_decision_updates(s)
        if name == "payment_labels":
            return m.label_updates(s)
        return m.precision_updates(s, tables("payment_labels"))

    m.run_to_changelog(updates(), changelog, ckpt)
    for p in paths[3:]:
        os.link(p, os.path.join(src, os.path.basename(p)))
    m.run_to_changelog(updates(), changelog, ckpt)
    # Running again with nothing new changes nothing.
    m.run_to_changelog(updates(), changelog, ckpt)
    if name == "decisions":
        got, sql = m.first_decision_table(spark, changelog, tables("decision_codes")), REFERENCE_SQL["first_decision"]
    elif name == "payment_labels":
        got, sql = m.label_table(spark, changelog), REFERENCE_SQL["label_stream_lookup"]
    else:
        got, sql = m.precision_table(spark, changelog), REFERENCE_SQL["alert_precision"]
    assert_same(got, duck(base), sql, name)


@pytest.fixture(scope="module")
def small_tables(spark):
    return Tables(spark, data("sf0.001"))


def _stored(store, table, schema, run_date):
    return rows_of_spark(store.read(table, schema).where(F.col("run_date") == F.lit(run_date)).drop("run_date"))


def test_run_partition_upsert(spark, scratch, small_tables):
    got = q.run_partition_upsert(spark, small_tables.base_dir, os.path.join(scratch, "runs"))
    by_date = {}
    for r in got.collect():
        by_date.setdefault(r.run_date, []).append(tuple(r)[1:])
    for day in (29, 31):
        want = q.alert_precision(spark, small_tables.base_dir, dt.datetime(2024, 1, day)).collect()
        assert sorted(by_date.get(dt.date(2024, 1, day), [])) == sorted(tuple(r) for r in want)
    changed = small_tables.with_table("alert_sheet", daily.restrict_sheet(small_tables("alert_sheet"),
                                                                          dt.datetime(2024, 1, 29)))
    want30 = q.AlertRun(changed, as_of=dt.datetime(2024, 1, 30)).precision.collect()
    assert sorted(by_date.get(dt.date(2024, 1, 30), [])) == sorted(tuple(r) for r in want30)


def test_tree_paths_any_depth(spark):
    depth = 300
    rows = [("deep", 1, None, "all", False)]
    rows += [("deep", i, i - 1, "any" if i % 2 else "all", i % 7 == 0) for i in range(2, depth + 1)]
    rows += [("cyc", 1, 2, "all", False), ("cyc", 2, 1, "all", False), ("cyc", 3, 1, "leaf", False),
             ("lost", 1, None, "all", True), ("lost", 2, 9, "leaf", False)]
    conds = spark.createDataFrame([r + (None, None, None, None) for r in rows], SCHEMAS["alert_conditions"])
    got = {(r.alert_name, r.node_id): r for r in condition_tree_paths(conds).collect()}
    last = got[("deep", depth)]
    assert last.path == list(range(1, depth + 1)) and last.depth == depth - 1
    assert last.negations == depth // 7 and last.effective_negated == (depth // 7 % 2 == 1)
    for key in [("cyc", 1), ("cyc", 2), ("cyc", 3), ("lost", 2)]:
        assert got[key].path is None and got[key].negations == 0 and got[key].effective_negated is None
    assert got[("lost", 1)].path == [1] and got[("lost", 1)].effective_negated is True


def test_incremental_value_backfill_equals_single_runs(spark):
    tables = Tables(spark, data("sf0.001"))
    first, last = dt.date(2024, 1, 29), dt.date(2024, 1, 31)
    got = daily.incremental_value_backfill(tables, first, last)
    for d in (first, last):
        as_of = dt.datetime.combine(d, dt.time())
        t = tables.with_table("alert_sheet", daily.restrict_sheet(tables("alert_sheet"), as_of))
        want = AlertRun(t, as_of=as_of).incremental_value
        day = got.where(got.run_date == d).drop("run_date")
        assert sorted(map(repr, day.collect())) == sorted(map(repr, want.collect()))
    assert {r.run_date for r in got.select("run_date").distinct().collect()} <= {first, first + dt.timedelta(1), last}


def test_incremental_value_backfill_reads_large_tables_once(spark, monkeypatch):
    read, asked = Tables.__call__, []
    monkeypatch.setattr(Tables, "__call__", lambda self, name: asked.append(name) or read(self, name))
    got = daily.incremental_value_backfill(Tables(spark, data("sf0.001")), dt.date(2024, 1, 29), dt.date(2024, 1, 31))
    assert got.select("run_date").distinct().count() == 3
    assert [asked.count(name) for name in ("decisions", "payment_labels", "model_results")] == [1, 2, 1]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_precision_trend_matches_plain_python(spark, folder):
    back = daily.precision_backfill(Tables(spark, data(folder)), dt.date(2024, 1, 1), dt.date(2024, 1, 31))
    rows = back.collect()
    got = {(r.alert, r.time_window, r.run_date): r for r in precision_trend(back).collect()}
    assert len(got) == len(rows)
    series = {}
    for r in rows:
        series.setdefault((r.alert, r.time_window), []).append(r)
    for (alert, window), items in series.items():
        items.sort(key=lambda r: r.run_date)
        for prev, cur in zip([None] + items[:-1], items):
            g = got[(alert, window, cur.run_date)]
            assert g.precision_pct == cur.precision_pct
            if prev is None:
                assert g.previous_run_date is None and g.change_pct is None
            else:
                assert g.previous_run_date == prev.run_date
                assert g.previous_precision_pct == prev.precision_pct
                assert abs(g.change_pct - (cur.precision_pct - prev.precision_pct)) <= 0.005 + 1e-9
