"""Mapping coverage on small made-up conditions, and estimated distinct payments against exact counts."""

import pytest

from alertwise.operators.mapping import mapping_coverage
from alertwise.operators.precision_sql import LABELS_CTE, PAIRS_CTE, SCOPED_SHEET_CTE, WINDOWS_CTE
from alertwise.plans import queries as q
from compare import duck
from folders import data


def test_mapping_coverage(spark):
    conditions = spark.createDataFrame([("a",), ("a",), ("b",), ("c",)], "alert_name string")
    mapped = spark.createDataFrame([
        ("a", 1, "p", "amount", "mapped"), ("a", 2, "p", "status", "mapped"), ("a", 3, "o", "org_id", "skipped"),
        ("a", 4, "v", "name", "unmapped"), ("a", 5, "v", "name", "unmapped"), ("a", 6, None, "city", "unmapped"),
        ("b", 1, "p", "amount", "mapped"), ("b", 2, "o", "org_id", "skipped"),
    ], "alert_name string, node_id int, table_alias string, column_name string, status string")
    # Leaf 2 of alert a turns into two rule leaves, one of which has no operator.
    ops = spark.createDataFrame([("a", 1, "equal"), ("a", 2, "equal"), ("a", 2, None), ("b", 1, "in")],
                                "alert_name string, node_id int, operator string")
    found = {r.alert_name: tuple(r)[1:] for r in mapping_coverage(conditions, mapped, ops).collect()}
    assert found == {"a": (6, 2, 1, 3, 1, ["city", "v.name"], False), "b": (2, 1, 1, 0, 0, [], True),
                     "c": (0, 0, 0, 0, 0, [], True)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_estimates_lie_within_five_percent(spark, folder):
    exact = duck(data(folder)).sql(f"""
        WITH {SCOPED_SHEET_CTE}, {LABELS_CTE}, {PAIRS_CTE}, {WINDOWS_CTE}
        SELECT w.time_window, p.alert, count(DISTINCT p.payment_id), count(DISTINCT p.payment_id) FILTER (WHERE p.is_fraud)
        FROM pairs p JOIN windows w ON p.added_at >= TIMESTAMP '2024-01-31 00:00:00' - to_days(w.days)
        GROUP BY ALL""").fetchall()
    found = {(r.time_window, r.alert): (r.distinct_payments, r.distinct_fraud_payments)
             for r in q.approx_flagged_payments(spark, data(folder)).collect()}
    assert exact and found.keys() == {tuple(row[:2]) for row in exact}
    for window, alert, payments, fraud in exact:
        assert found[window, alert] == (pytest.approx(payments, rel=0.05), pytest.approx(fraud, rel=0.05))
