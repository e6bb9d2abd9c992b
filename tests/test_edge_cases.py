"""Hand-built rows pinning the sheet, decision, threshold and rule semantics."""

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from alertwise.functions.metrics import monthly_count, precision_pct, rate_pct_half_up
from alertwise.functions.text import slug
from alertwise.operators import conditions as cond
from alertwise.operators import incremental as inc
from alertwise.operators import mapping as mp
from alertwise.operators import rules as rl
from alertwise.operators import trees as tr
from alertwise.plans.run import AlertRun
from alertwise.sources.tables import SCHEMAS, Tables

AS_OF = dt.datetime(2024, 1, 31)


def sheet_row(row_no, pid, alerts, url, added, reviewed, status):
    return ("export.xlsx", row_no, pid, None, None, None, None, None, None, alerts, added, None, reviewed, status,
            None, None, None, None, url)


@pytest.fixture(scope="module")
def sheet_run(spark):
    rows = [
        sheet_row(2, "p1", "A", "u1", "2024-01-30 00:00:00", "Yes", "Good Payment"),
        sheet_row(3, " p2 ", "A, B", "u2", "2024-01-29 12:00:00", "yes", "bad payment"),
        sheet_row(4, "p3", "B,B,", "u3", "2024-01-25 00:00:00", "Maybe", "BAD PAYMENT"),
        sheet_row(5, "p4", "A", "u4", "2024-01-30 06:00:00", " NO ", "Bad Payment"),
        sheet_row(6, "p5", "C", None, "2024-01-30 06:00:00", None, None),
        sheet_row(7, None, "D", "u5", "2024-01-30 06:00:00", "Yes", "Good Payment"),
        sheet_row(8, "p6", "A", None, "junk", "Yes", "Good Payment"),
        sheet_row(9, "p7", "A", None, "2023-12-31 23:59:59", "Yes", "Bad Payment"),
        sheet_row(10, "p8", "A", None, "2024-02-05 00:00:00", "Yes", "Escalated"),
    ]
    labels = [("p1", Decimal("1.00"), True, False), ("p3", Decimal("1.00"), False, False),
              ("p4", Decimal("1.00"), True, True), ("p8", Decimal("1.00"), False, False)]
    t = Tables(spark, "/nonexistent", {
        "alert_sheet": spark.createDataFrame(rows, SCHEMAS["alert_sheet"]),
        "payment_labels": spark.createDataFrame(labels, SCHEMAS["payment_labels"]),
    })
    return AlertRun(t, as_of=AS_OF)


def test_sheet_precision(sheet_run):
    got = {(r.time_window, r.alert): (r.total_payments, r.fraud_payments, r.precision_pct)
           for r in sheet_run.precision.collect()}
    want = {("1d", "A"): (2, 1, 50.0), ("3d", "A"): (3, 2, 66.67), ("3d", "B"): (1, 1, 100.0)}
    for w in ("1w", "2w", "1m"):
        want[(w, "A")] = (3, 2, 66.67)
        want[(w, "B")] = (3, 1, 33.33)
    assert got == want


def test_sheet_links_names_and_audit(sheet_run):
    links = {r.alert: (r.url, r.confirmed) for r in sheet_run.links.collect()}
    assert links == {"A": ("u4", True), "D": ("u5", True), "B": ("u2", False)}
    assert sorted(r.alert for r in sheet_run.names.collect()) == ["A", "B", "C"]
    assert [r.alert for r in sheet_run.without_link.collect()] == ["C"]
    audit = sheet_run.ingest_audit.collect()[0].asDict()
    assert audit["rows_in_scope"] == 6 and audit["rows_without_id"] == 1 and audit["rows_out_of_scope"] == 2
    assert audit["rows_total"] == 9
    assert sheet_run.label_audit.collect()[0]["rows_after"] == 4


def test_incremental_decision_cases(spark):
    decisions = [
        (1, "q1", "approve", "system", None, dt.datetime(2024, 1, 20, 1)),
        (2, "q1", "decline", "analyst", 3, dt.datetime(2024, 1, 20, 2)),
        (3, "q2", "decline", "analyst", 8, dt.datetime(2024, 1, 20, 1)),
        (4, "q3", "decline", "system", 3, dt.datetime(2024, 1, 20, 1)),
        (5, "q3", "approve", "system", None, dt.datetime(2024, 1, 20, 2)),
        (6, "q5", "approve", "system", None, dt.datetime(2024, 1, 20, 1)),
        (7, "q6", "approve", "system", 99, dt.datetime(2024, 1, 20, 1)),
        (8, "q7", "approve", "analyst", 99, dt.datetime(2024, 1, 20, 1)),
    ]
    codes = [(3, "fraud", "C3"), (8, "policy", "C8")]
    labels = [("q1", Decimal("100.00"), True, True), ("q2", Decimal("50.00"), False, False),
              ("q3", Decimal("900.00"), True, True), ("q4", Decimal("900.00"), True, True),
              ("q6", Decimal("70.00"), None, None), ("q7", Decimal("900.00"), True, True)]
    hits = spark.createDataFrame([("X", "last_2w", f"q{i}") for i in range(1, 8)],
                                 "alert_name string, timeframe string, payment_id string")
    pays = inc.incremental_payments(hits, spark.createDataFrame(decisions, SCHEMAS["decisions"]),
                                    spark.createDataFrame(codes, SCHEMAS["decision_codes"]))
    outcomes = inc.incremental_outcomes(pays, spark.createDataFrame(labels, SCHEMAS["payment_labels"]))
    grid = spark.createDataFrame([("X", "last_2w", None), ("Y", "last_2w", None)],
                                 "alert_name string, timeframe string, error string")
    rows = {r.alert_name: r for r in inc.finish_metrics(grid, inc.outcome_metrics(outcomes)).collect()}
    x = rows["X"]
    assert (x.manual_review_load, x.fraud_count, x.bad_rate_pct, x.fraud_tpv) == (3, 1, 33.33, Decimal("100.00"))
    assert (x.monthly_manual_review_load, x.monthly_fraud_tpv, x.passes_threshold) == (6, Decimal("214.29"), True)
    y = rows["Y"]
    assert (y.manual_review_load, y.fraud_count, y.bad_rate_pct, y.passes_threshold) == (0, 0, 0.0, False)


@pytest.mark.parametrize("rate,value,load,passes", [
    (8.00, 0, 599, True), (50.00, 1000000, 600, False), (7.99, 13999.99, 10, False),
    (6.00, 14000.00, 10, True), (5.99, 1000000, 10, False)])
def test_escalation_threshold(spark, rate, value, load, passes):
    df = spark.createDataFrame([(rate, Decimal(str(value)), load)], "r double, v decimal(18,2), l bigint")
    assert df.select(inc.passes_threshold(F.col("r"), F.col("v"), F.col("l"))).first()[0] is passes


def test_rounding(spark):
    df = spark.createDataFrame([(1199, 1, 32), (1197, 1, 32)], "load bigint, f bigint, n bigint")
    got = df.select(monthly_count(F.col("load"), 60), precision_pct(F.col("f"), F.col("n")),
                    rate_pct_half_up(F.col("f"), F.col("n"))).collect()
    assert [tuple(r) for r in got] == [(600, 3.12, 3.13), (598, 3.12, 3.13)]


def _leaf(alert, node, parent, kind, alias=None, column=None, op=None, operands=None, negated=False):
    return (alert, node, parent, kind, negated, alias, column, op, operands)


@pytest.fixture(scope="module")
def rule_setup(spark):
    conditions = spark.createDataFrame([
        _leaf("R", 1, None, "all"),
        _leaf("R", 2, 1, "leaf", "p", "amount", "BETWEEN", ["9000", "10000"]),
        _leaf("R", 3, 1, "leaf", "dm", "routing_number", "IN", ["12345678"]),
        _leaf("R", 4, 1, "any"),
        _leaf("R", 5, 4, "leaf", "p", "partner_name", "=", ["x"]),
        _leaf("R", 6, 4, "leaf", "o", "company_name", "LIKE", ["ab%"]),
        _leaf("R", 7, 1, "leaf", "dm", "created_at", ">=", ["DATEADD(day, -10, CURRENT_DATE())"]),
    ], SCHEMAS["alert_conditions"])
    catalog = spark.createDataFrame([
        ("p", "amount", "payment.amount", "number", "mapped", None),
        ("dm", "routing_number", "dm.routing", "string", "mapped", None),
        ("o", "company_name", "org.name", "string", "mapped", None),
        ("dm", "created_at", "dm.created", "date", "mapped", None),
    ], SCHEMAS["feature_catalog"])
    mapped = mp.feature_mapping(conditions, catalog)
    ops = mp.operator_mapping(conditions, mapped)
    return conditions, catalog, mapped, ops


def test_operator_mapping_cases(rule_setup):
    _, _, mapped, ops = rule_setup
    got = {(r.node_id, r.seq): (r.operator, json.loads(r.value_json) if r.value_json else None) for r in ops.collect()}
    assert got[(2, 1)] == ("greaterThanInclusive", 9000) and got[(2, 2)] == ("lessThanInclusive", 10000)
    assert got[(3, 1)] == ("in", ["012345678"])
    assert got[(6, 1)] == ("regExpMatches", {"pattern": "^ab", "flags": "i"})
    assert got[(7, 1)] == ("isDateWithinRange", {"daysOffset": -10, "inclusive": True})
    status = {r.node_id: r.status for r in mapped.collect()}
    assert status[5] == "unmapped"


def test_rule_tree_drops_unmapped_leaf(spark, rule_setup):
    conditions, _, mapped, ops = rule_setup
    tree = tr.rule_trees(conditions, mapped, ops).collect()[0]
    assert tree.dropped == ["p.partner_name"] and tree.kept_leaves == 5 and not tree.skeleton
    body = json.loads(tree.conditions_json)
    assert [list(c)[0] if "all" in c or "any" in c else c["operator"] for c in body["all"]] == \
        ["all", "in", "any", "isDateWithinRange"]
    assert len(body["all"][2]["any"]) == 1


def test_empty_catalogue_gives_skeleton(spark, rule_setup):
    conditions = rule_setup[0]
    empty = spark.createDataFrame([], SCHEMAS["feature_catalog"])
    mapped = mp.feature_mapping(conditions, empty)
    assert {r.status for r in mapped.collect()} == {"unmapped"}
    tree = tr.rule_trees(conditions, mapped, mp.operator_mapping(conditions, mapped)).collect()[0]
    assert tree.skeleton and tree.kept_leaves == 0 and json.loads(tree.conditions_json) == {"all": []}


def test_rule_leaves_on_facts(spark):
    feats = spark.createDataFrame(
        [("a", Decimal("9000.00"), "ABC", None, dt.datetime(2024, 1, 21)),
         ("b", Decimal("10000.00"), None, "x", dt.datetime(2024, 1, 20, 23, 59, 59)),
         ("c", Decimal("10000.01"), "zab", "y", None)],
        "payment_id string, amount decimal(18,2), name string, partner string, created timestamp_ntz")
    types = {f.name: f.dataType for f in feats.schema.fields}

    def hits(leaf):
        col = rl.leaf_column(leaf, types, AS_OF)
        return sorted(r.payment_id for r in feats.where(col).collect())

    assert hits({"fact": "amount", "operator": "greaterThanInclusive", "value": 9000}) == ["a", "b", "c"]
    assert hits({"fact": "amount", "operator": "lessThanInclusive", "value": 10000}) == ["a", "b"]
    assert hits({"fact": "name", "operator": "regExpMatches", "value": {"pattern": "^ab", "flags": "i"}}) == ["a"]
    assert hits({"fact": "partner", "operator": "notEqual", "value": "x"}) == ["c"]
    assert hits({"fact": "created", "operator": "isDateWithinRange",
                 "value": {"daysOffset": -10, "inclusive": True}}) == ["a"]
    assert hits({"fact": "created", "operator": "isDateWithinRange",
                 "value": {"daysOffset": -10, "inclusive": False}}) == []
    assert hits({"fact": "partner", "operator": "notIn", "value": ["x"]}) == ["c"]
    assert hits({"fact": "name", "operator": "isNullOrEmpty", "value": None}) == ["b"]
    assert hits({"fact": "name", "operator": "lengthGreaterThan", "value": 2}) == ["a", "c"]


def test_slug(spark):
    df = spark.createDataFrame([("(Risky) Org/Ring",), ("Café Vendor",)], "n string")
    assert [r[0] for r in df.select(slug(F.col("n"))).collect()] == ["_risky__org_ring", "caf__vendor"]


def test_array_leaves_match_plain_python(spark):
    # Made-up array facts: repeats, null elements, empty and null arrays.
    rows = [("a", ["x", "y"]), ("b", ["z"]), ("c", None), ("d", []), ("e", ["x", None]), ("f", ["z", None]),
            ("g", ["y", "y"])]
    feats = spark.createDataFrame(rows, "payment_id string, tags array<string>")
    types = {f.name: f.dataType for f in feats.schema.fields}

    def hits(op, value):
        col = rl.leaf_column({"fact": "tags", "operator": op, "value": value}, types, AS_OF)
        return sorted(r.payment_id for r in feats.where(col).collect())

    def brute(op, value):
        out = []
        for pid, tags in rows:
            if tags is None:
                continue
            present = [t for t in tags if t is not None]
            ok = {"contains": value in present, "doesNotContain": value not in present,
                  "intersects": any(v in present for v in value),
                  "containsArray": all(v in present for v in value)}[op]
            if ok:
                out.append(pid)
        return sorted(out)

    for op, value in [("contains", "x"), ("doesNotContain", "x"), ("contains", "q"), ("intersects", ["y", "z"]),
                      ("intersects", ["q"]), ("containsArray", ["x", "y"]), ("containsArray", [])]:
        assert hits(op, value) == brute(op, value), (op, value)
    assert hits("lengthGreaterThan", 1) == ["a", "g"]
    assert hits("doesNotContain", 5) == []


def test_failing_definition_spares_other_alerts(spark):
    out_of_range = "DATEADD(day, -999999, CURRENT_DATE())"
    conditions = spark.createDataFrame([
        _leaf("bad", 1, None, "leaf", "p", "created_at", ">=", [out_of_range]),
        _leaf("good", 1, None, "leaf", "p", "amount", ">", ["10"])], SCHEMAS["alert_conditions"])
    ctx = spark.createDataFrame([("a", 5.0, AS_OF), ("b", 50.0, AS_OF)],
                                "p__payment_id string, p__amount double, p__created_at timestamp_ntz")
    hits = [cond.match_alerts(ctx, p, ["p__payment_id"]).collect() for p in cond.alert_predicates(conditions, ctx, AS_OF)]
    assert [[tuple(r) for r in part] for part in hits] == [[("b", "good")]]

    failed = cond.definition_errors(conditions, ctx, AS_OF)
    assert list(failed) == ["bad"] and failed["bad"].startswith("OverflowError")
    names = spark.createDataFrame([("bad",), ("good",)], "alert string")
    definitions = names.selectExpr("alert", "'ok' AS status")
    metrics = spark.createDataFrame([("good", "last_2w", 4, 2, None)], "alert_name string, timeframe string, "
                                    "manual_review_load long, fraud_count long, fraud_tpv decimal(18,2)")
    rows = {(r.alert_name, r.timeframe): r for r in inc.finish_metrics(
        inc.evaluation_grid(names, definitions, failed=failed), metrics).collect()}
    assert len(rows) == 4
    bad, good = rows["bad", "last_2w"], rows["good", "last_2w"]
    assert (bad.error, bad.manual_review_load, bad.fraud_count) == (failed["bad"], 0, 0)
    assert (good.error, good.manual_review_load, good.fraud_count) == (None, 4, 2)
