"""Alert hits and the incremental-value chain against row-by-row restatements."""

import pytest

import bruteforce as bf
from alertwise.plans import queries as q
from alertwise.plans.reference_sql import REFERENCE_SQL
from compare import duck
from folders import data

FOLDERS = ("sf0.01", "odd")


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    base = data(request.param)
    return base, bf.alert_hits(base)


def test_alert_hits(spark, folder):
    base, want = folder
    got = {tuple(r) for r in q.alert_hits(spark, base).collect()}
    assert got == want
    assert q.alert_hits(spark, base).count() == len(want)


def _all_hits(spark, base, cond_hits):
    grouped = {(r.alert_name, r.timeframe, r.payment_id) for r in q.org_grouped_alert_hits(spark, base).collect()}
    return list(cond_hits) + sorted(grouped)


def test_flagged_decisions(spark, folder):
    base, hits = folder
    hits = _all_hits(spark, base, hits)
    ids = {h[2] for h in hits}
    decisions, _ = bf.load(base, "decisions")
    want = sorted(tuple(r.values()) for r in decisions if r["entity_id"] in ids)
    got = sorted(tuple(r) for r in q.flagged_decisions(spark, base).collect())
    assert got == want


def test_incremental_payments_and_outcomes(spark, folder):
    base, hits = folder
    hits = _all_hits(spark, base, hits)
    first = bf.first_decisions(base)
    want = set()
    for a, tf, pid in hits:
        f = first.get(pid)
        if f and (f["subcategory"] in ("policy", "compliance") or (f["source"] == "system" and f["decision"] == "approve")):
            want.add((a, tf, pid, f["decision"], f["source"], f["subcategory"]))
    got = [tuple(r) for r in q.incremental_payments(spark, base).collect()]
    assert sorted(got) == sorted(want)
    want_out = sorted(bf.incremental_outcomes(base, hits), key=repr)
    got_out = sorted((tuple(r) for r in q.incremental_outcomes(spark, base).collect()), key=repr)
    assert got_out == want_out


def test_incremental_value(spark, folder):
    base, hits = folder
    hits = _all_hits(spark, base, hits)
    con = duck(base)
    qualifying = {r[0] for r in con.sql(REFERENCE_SQL["qualifying_alerts"]).fetchall()}
    defs = {r[0]: r[3] for r in con.sql(REFERENCE_SQL["alert_definition_lookup"]).fetchall()}
    outcomes = bf.incremental_outcomes(base, hits)
    want = {}
    for alert in qualifying:
        status = defs.get(alert)
        error = None if status == "ok" else ("Fail to fetch" if status == "failed" else "missing")
        for tf, (_, _, days) in bf.TIMEFRAMES.items():
            rows = [o for o in outcomes if o[0] == alert and o[1] == tf] if error is None else []
            load_, fraud, rate, tpv, m_load, m_tpv, passes = bf.metrics(rows, days)
            want[(alert, tf)] = (load_, fraud, rate, float(tpv), m_load, float(m_tpv), passes, error)
    got = {(r.alert_name, r.timeframe): (r.manual_review_load, r.fraud_count, r.bad_rate_pct, float(r.fraud_tpv),
                                         r.monthly_manual_review_load, float(r.monthly_fraud_tpv),
                                         r.passes_threshold, r.error)
           for r in q.incremental_value(spark, base).collect()}
    assert got == want
    esc = {r.alert_name: r.passing_timeframes for r in q.escalated_alerts(spark, base).collect()}
    want_esc = {}
    for (a, tf), v in want.items():
        if v[6]:
            want_esc.setdefault(a, []).append(tf)
    assert esc == {a: sorted(v) for a, v in want_esc.items()}
