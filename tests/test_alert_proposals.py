"""Tuned amounts, uncaught segments, history alerts and sheet additions against plain Python."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal
from itertools import combinations

import pytest

import bruteforce as bf
from alertwise.config import AS_OF
from alertwise.operators import additions, history, segments, tuning
from alertwise.plans import queries as q
from alertwise.sources.tables import Tables
from folders import data

FOLDERS = ("sf0.01", "odd")


@pytest.fixture(scope="module", params=FOLDERS)
def base(request):
    return data(request.param)


@pytest.fixture(scope="module")
def hits(spark, base):
    grouped = {(r.alert_name, r.timeframe, r.payment_id) for r in q.org_grouped_alert_hits(spark, base).collect()}
    return sorted(bf.alert_hits(base) | grouped)


def plain(row):
    return tuple(float(v) if isinstance(v, Decimal) else v for v in row)


def tuned(outcomes, amounts, alerts):
    """Every candidate amount tried one by one."""
    for name in alerts:
        rows = {t: [o for o in outcomes if o[:2] == (name, t)] for t in bf.TIMEFRAMES}
        best = None
        for least in {amounts[o[2]] for o in rows["mature_90_30"]}:
            figures = bf.metrics([o for o in rows["mature_90_30"] if amounts[o[2]] >= least], 60)
            if figures[-1] and (best is None or (figures[3], least) > best):
                best = figures[3], least
        for t, (*_, days) in bf.TIMEFRAMES.items():
            kept = [o for o in rows[t] if best is None or amounts[o[2]] >= best[1]]
            yield plain((name, t, best and best[1], *bf.metrics(kept, days)))


def test_amount_tuning(spark, base, hits):
    amounts = {p["payment_id"]: p["amount"] for p in bf.load(base, "payments")[0]}
    alerts = sorted(r.alert for r in q.runnable_alerts(spark, base).collect())
    found = {plain(r) for r in map(in_order, q.alert_amount_tuning(spark, base).collect())}
    assert found == set(tuned(bf.incremental_outcomes(base, hits), amounts, alerts))
    # Every catalogued alert, whether or not it qualifies, gives more cases than the runnable ones.
    names = sorted({h[0] for h in hits}) + ["without hits"]
    outcomes = bf.incremental_outcomes(base, hits)
    rows = tuning.tune_amounts(
        spark.createDataFrame([(n,) for n in names], "alert_name string"),
        spark.createDataFrame(outcomes, "alert_name string, timeframe string, payment_id string, amount decimal(18,2), is_fraud boolean"),
        Tables(spark, base)("payments")).collect()
    assert {plain(in_order(r)) for r in rows} == set(tuned(outcomes, amounts, names))


def in_order(r):
    return (r.alert_name, r.timeframe, r.min_amount, r.manual_review_load, r.fraud_count, r.bad_rate_pct, r.fraud_tpv,
            r.monthly_manual_review_load, r.monthly_fraud_tpv, r.passes_threshold)


def test_uncaught_segments(spark, base, hits):
    start, end, days = bf.TIMEFRAMES["mature_90_30"]
    flagged = {h[2] for h in hits if h[1] == "mature_90_30"}
    facts = {}
    for c in bf.contexts(base)[0]:
        p, o, dm, rr = (c[k] or defaultdict(lambda: None) for k in ("p", "o", "dm", "rr"))
        if start <= p["created_at"] <= end and p["payment_id"] not in flagged:
            verified = dm["is_verified"]
            facts[p["payment_id"]] = (dm["delivery_type"], None if verified is None else str(verified).lower(), o["create_origin"],
                                      o["tax_id_type"], p["create_origin"], p["money_direction"], rr["risk_category"])
    groups = defaultdict(list)
    for o in bf.incremental_outcomes(base, [("", "mature_90_30", p) for p in facts]):
        for n in (1, 2, 3):
            for chosen in combinations(range(7), n):
                groups[tuple((segments.SEGMENT_FACTS[i], facts[o[2]][i]) for i in chosen)].append(o)
    assert list(segments.SEGMENT_FACTS) == sorted(segments.SEGMENT_FACTS)
    for min_fraud in (1, 3):
        passing = {k: m for k, rows in groups.items() if (m := bf.metrics(rows, days))[-1] and m[1] >= min_fraud}
        expected = {k: plain(m[:-1]) for k, m in passing.items()
                    if not any(part in passing for n in range(1, len(k)) for part in combinations(k, n))}
        rows = q.uncaught_fraud_segments(spark, base, min_fraud=min_fraud).collect()
        found = {tuple(zip(r.features, r.feature_values)): plain(r[2:]) for r in rows}
        assert len(rows) == len(found) and found == expected


def history_hits(payments, methods, labels):
    """Each payment's history gathered anew."""
    domains = {}
    for m in methods:
        _, at, domain = (m["vendor_email"] or "").rpartition("@")
        domains[m["delivery_method_id"]] = domain.strip().lower() or None if at else None
    fraud = {r["payment_id"] for r in labels if r["is_fraud"]}
    by_org, by_method = defaultdict(list), defaultdict(list)
    for p in payments:
        by_org[p["org_id"]].append(p)
        by_method[p["delivery_method_id"]].append(p)
    day = dt.timedelta(days=1)
    for p in payments:
        at, method = p["created_at"], p["delivery_method_id"]
        frames = [t for t, (lo, hi, _) in bf.TIMEFRAMES.items() if lo <= at and (hi is None or at <= hi)]
        if not frames:
            continue
        past = [h for h in by_org[p["org_id"]] if h["created_at"] < at]
        last = sum(h["amount"] for h in past if h["created_at"] >= at - 7 * day) + p["amount"]
        before = sum(h["amount"] for h in past if at - 35 * day <= h["created_at"] < at - 7 * day)
        domain = domains.get(method)
        flags = {
            "Dormant Account": past and all(h["created_at"] < at - 60 * day for h in past),
            "Explosive Growth": before > 0 and last > 5 * before,
            "New Email Domain": past and domain and all(domains.get(h["delivery_method_id"]) != domain for h in past),
            "Linked Payee": method is not None and any(
                h["created_at"] < at and h["org_id"] != p["org_id"] and h["payment_id"] in fraud for h in by_method[method])}
        yield from ((name, t, p["payment_id"]) for name, flag in flags.items() if flag for t in frames)


def test_history_at_the_edges(spark):
    # Made-up payments at equal instants and exactly on the bounds of a period.
    at = dt.datetime(2024, 1, 20, 10, 30)
    times = [at, at, at - dt.timedelta(days=60), at - dt.timedelta(days=7), at - dt.timedelta(days=7, microseconds=1),
             at - dt.timedelta(days=35), at - dt.timedelta(minutes=5), at + dt.timedelta(days=5)]
    payments = [{"payment_id": f"p{i}{org}", "org_id": org, "delivery_method_id": method, "created_at": t, "amount": Decimal(10 + 90 * i)}
                for org, kept in (("a", times), ("b", times[:3]), ("c", times[:2]), ("d", times[:6:5])) for i, t in enumerate(kept)
                for method in (None if i == 1 else "m",)]
    methods = [{"delivery_method_id": "m", "vendor_email": " x@Pay.Example "}]
    labels = [{"payment_id": p, "is_fraud": f} for p, f in (("p2b", True), ("p2b", None), ("p0c", True), ("p2a", False))]
    frames = [spark.createDataFrame([tuple(r.values()) for r in rows], schema) for rows, schema in (
        (payments, "payment_id string, org_id string, delivery_method_id string, created_at timestamp_ntz, amount decimal(18,2)"),
        (methods, "delivery_method_id string, vendor_email string"), (labels, "payment_id string, is_fraud boolean"))]
    found = sorted(map(tuple, history.history_hits(*frames, AS_OF).collect()))
    assert found and found == sorted(history_hits(payments, methods, labels))
    assert history.history_hits(*(f.limit(0) for f in frames), AS_OF).count() == 0
