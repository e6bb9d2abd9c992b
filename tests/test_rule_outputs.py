"""Simulated alerts, rule order, date policies and written results against plain Python."""

import collections
import datetime as dt
import json
import os
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import bruteforce as bf
from alertwise.config import AS_OF
from alertwise.functions.metrics import rate_pct_half_up
from alertwise.operators import activation, documents, mapping, rules, simulation, trees
from alertwise.plans import queries as q
from alertwise.sources.tables import SCHEMAS, Tables
from compare import rows_of_spark
from folders import data


def expected_simulation(base):
    payments, _ = bf.load(base, "payments")
    results, _ = bf.load(base, "model_results")
    scores = collections.Counter()
    for r in results:
        try:
            score = json.loads(r["model_result"])["score"]
        except (TypeError, ValueError, KeyError):
            continue
        scores[r["payment_id"]] += isinstance(score, (int, float)) and not isinstance(score, bool) and score >= 0.8
    hits = []
    for timeframe, (start, end, _) in bf.TIMEFRAMES.items():
        recent = [p for p in payments if start <= p["created_at"] and (end is None or p["created_at"] <= end)]
        same = collections.Counter((p["org_id"], p["amount"]) for p in recent)
        hits += [("Repeated Amount", timeframe, p["payment_id"]) for p in recent if same[p["org_id"], p["amount"]] > 1]
        hits += [("High Score", timeframe, p["payment_id"]) for p in recent for _ in range(scores[p["payment_id"]])]
    outcomes = bf.incremental_outcomes(base, hits)
    for name in ("Repeated Amount", "High Score"):
        for timeframe, (_, _, days) in bf.TIMEFRAMES.items():
            load, fraud, rate, value, *monthly, passes = bf.metrics([o for o in outcomes if o[:2] == (name, timeframe)], days)
            yield name, timeframe, (load, fraud, rate, float(value), monthly[0], float(monthly[1]), passes)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_simulated_alerts(spark, folder):
    alerts = simulation.DEFAULT_ALERTS | {
        "fails while it runs": "SELECT raise_error('made up for the test') AS payment_id FROM {payments}",
        "no payment_id": "SELECT org_id FROM {payments}", "null ids": "SELECT null AS payment_id FROM {payments}"}
    found = {(r.alert_name, r.timeframe): tuple(float(v) if isinstance(v, Decimal) else v for v in r[2:])
             for r in simulation.simulate_alerts(Tables(spark, data(folder)), alerts).collect()}
    assert len(found) == 2 * len(alerts)
    for name, timeframe, figures in expected_simulation(data(folder)):
        assert found.pop((name, timeframe)) == (*figures, None)
    for (name, _), (*figures, error) in found.items():
        assert (figures, error is None) == ([0, 0, 0.0, 0.0, 0, 0.0, False], name == "null ids")


def test_activation_order(spark):
    rng = random.Random(3)
    for _ in range(3):
        names = [f"rule {c}" for c in "aBcDé"] + ["never"]
        caught = [(name, f"p{i}", i % 3 == 0, Decimal(i % 5 * 10 if i % 3 == 0 else 0))
                  for name in names[:-1] for i in rng.sample(range(40), rng.randint(0, 25))]
        left, seen, expected = set(names), set(), []
        while left:
            added = {n: {c[1:] for c in caught if c[0] == n and c[1] not in seen} for n in left}
            best = min(left, key=lambda n: (-sum(c[2] for c in added[n]), len(added[n]), n))
            seen |= {c[0] for c in added[best]}
            left.remove(best)
            expected.append((len(expected) + 1, best, len(added[best]), sum(c[1] for c in added[best]),
                             sum((c[2] for c in added[best]), Decimal(0))))
        table = spark.createDataFrame(caught, "alert_name string, payment_id string, is_fraud boolean, value decimal(18,2)")
        assert [tuple(r) for r in activation.activation_order(names, table).orderBy("position").collect()] == expected


def test_caught_payments(spark):
    hits = spark.createDataFrame([("r", "a"), ("r", "a"), ("r", "b"), ("s", "c"), ("s", "no label")], "alert_name string, payment_id string")
    labels = spark.createDataFrame([("a", Decimal(5), True), ("a", Decimal(9), False), ("b", None, True), ("c", Decimal(7), None)],
                                   "payment_id string, amount decimal(18,2), is_fraud boolean")
    assert rows_of_spark(activation.caught_payments(hits, labels).select("alert_name", "payment_id", "is_fraud", "value")) == [
        ("r", "a", True, 5.0), ("r", "b", True, 0.0), ("s", "c", False, 0.0)]


def test_fixed_dates_become_offsets(spark):
    compare = {"=": lambda v, a, b: v == a, "<>": lambda v, a, b: v != a, "<": lambda v, a, b: v < a, "<=": lambda v, a, b: v <= a,
               ">": lambda v, a, b: v > a, ">=": lambda v, a, b: v >= a, "BETWEEN": lambda v, a, b: a <= v <= b}
    day = dt.datetime(2023, 12, 5)
    second = dt.timedelta(seconds=1)
    times = [None, day - second, day, day + second, day + dt.timedelta(days=2), day + dt.timedelta(days=2) + second]
    features = spark.createDataFrame([(str(i), v, v and v.date()) for i, v in enumerate(times)],
                                     "payment_id string, made timestamp_ntz, due date")
    types = {f.name: f.dataType for f in features.schema}
    leaves = [(f"{op} {column}", 1, None, "leaf", False, "p", column, op, ["2023-12-05", "2023-12-07"][:1 + (op == "BETWEEN")])
              for op in compare for column in ("made", "due")]
    leaves.append(("IN made", 1, None, "leaf", False, "p", "made", "IN", ["2023-12-05"]))
    catalog = [("p", c, c, "date", "mapped", None) for c in ("made", "due")]
    conditions = spark.createDataFrame(leaves, SCHEMAS["alert_conditions"])
    mapped = mapping.feature_mapping(conditions, spark.createDataFrame(catalog, SCHEMAS["feature_catalog"]))
    found = {r.alert_name: json.loads(r.rule_json) for r in mapping.relative_dates(conditions, mapped, AS_OF).collect()}
    assert found.keys() == {name for name, *_ in leaves} - {"IN made"}
    for name, rule in found.items():
        op, column = name.split()
        truth = features.select("payment_id", column, rules.rule_column(rule, types, AS_OF).alias("holds")).orderBy("payment_id")
        last = day + dt.timedelta(days=2)
        for r in truth.collect():
            bounds = (day, last) if column == "made" else (day.date(), last.date())
            assert r.holds == (None if r[column] is None else compare[op](r[column], *bounds)), (name, r)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_date_policies(spark, folder):
    found = {(r.alert_name, r.policy): r for r in q.absolute_date_policies(spark, data(folder)).collect()}
    matched = {r.alert_name: r["count"] for r in q.apply_rules(spark, data(folder)).groupBy("alert_name").count().collect()}
    flagged = {r.alert_name for r in q.absolute_date_flags(spark, data(folder)).collect()}
    assert found.keys() == {(name, policy) for name in flagged for policy in ("skip", "convert")}
    assert all(r.matched_payments == matched.get(name, 0) for (name, policy), r in found.items() if policy == "skip")


def test_rule_documents_are_written(spark, scratch):
    # Two made-up alert names with one slug.
    names = ["Café Ring", "Cafà Ring"]
    candidates = spark.createDataFrame([(n, '{"all": []}', ["p.status"], True) for n in names],
                                       "alert_name string, conditions_json string, dropped array<string>, skeleton boolean")
    definitions = spark.createDataFrame([(names[0], 'https://x.test/"1"')], "alert string, url string")
    value = spark.createDataFrame([(names[0], "last_2w", 8.5, Decimal("12.30"))],
                                  "alert_name string, timeframe string, bad_rate_pct double, monthly_fraud_tpv decimal(18,2)")
    flags = spark.createDataFrame([(names[1], 3, "created_at", "<", dt.date(2023, 1, 1), -395)], "alert_name string, node_id int, "
                                  "column_name string, sql_operator string, literal_date date, days_offset int")
    made = documents.rule_documents(candidates, definitions, value, flags)
    rows = {r.alert_name: r for r in made.collect()}
    assert json.loads(rows[names[0]].document_json) == {
        "name": "Café Ring — candidate", "priority": 10, "conditions": {"all": []},
        "event": {"type": "decision", "params": {"decision": "pending", "mos": [], "subcategory": "fraud", "reason": "Café Ring"}},
        "_conversion_notes": {"source_alert": "Café Ring", "url": 'https://x.test/"1"', "unmapped_conditions": ["p.status"],
                              "alert_stats": {"last_2w": {"bad_rate_pct": 8.5, "monthly_fraud_tpv": 12.3}, "mature_90_30": None}}}
    assert json.loads(rows[names[1]].document_json)["_conversion_notes"]["url"] is None
    assert any("2023-01-01" in note for note in rows[names[1]].analyst_notes)
    documents.document_files(made).write.partitionBy("document").text(f"{scratch}/documents")
    files = [os.path.join(d, f) for d, _, fs in os.walk(f"{scratch}/documents") for f in fs if f.endswith(".txt")]
    written = [json.load(open(f, encoding="utf-8")) for f in files]
    assert len(files) == 2 and sorted(w["_conversion_notes"]["source_alert"] for w in written) == sorted(names)
    assert all(w["_conversion_notes"]["analyst_notes"] == rows[w["_conversion_notes"]["source_alert"]].analyst_notes for w in written)


def test_exact_ties_round_up(spark):
    df = spark.createDataFrame([(23, 160), (1, 3), (0, 0), (5, 0), (7, 7)], "a long, b long")
    assert [r[0] for r in df.select(rate_pct_half_up(F.col("a"), F.col("b"))).collect()] == [14.38, 33.33, 0.0, 0.0, 100.0]


def test_dropped_columns_without_table(spark):
    rows = [("x", 1, None, "all", False, None, None, None, None), ("x", 2, 1, "leaf", False, None, "partner_name", "=", ["a"])]
    conditions = spark.createDataFrame(rows, SCHEMAS["alert_conditions"])
    mapped = mapping.feature_mapping(conditions, spark.createDataFrame([], SCHEMAS["feature_catalog"]))
    assert trees.rule_trees(conditions, mapped, mapping.operator_mapping(conditions, mapped)).first().dropped == ["partner_name"]
