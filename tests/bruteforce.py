"""Plain-Python restatements of alert hits and incremental value, for checking the Spark jobs.

Everything here loops over rows one by one; it is slow but obviously shaped
like the rules it restates, which is the point.
"""

import datetime as dt
import os
import re
from decimal import Decimal, InvalidOperation

import pyarrow as pa
import pyarrow.parquet as pq

AS_OF = dt.datetime(2024, 1, 31)
D0 = AS_OF
TIMEFRAMES = {"last_2w": (D0 - dt.timedelta(days=14), None, 14),
              "mature_90_30": (D0 - dt.timedelta(days=90), D0 - dt.timedelta(days=30), 60)}


def load(base, name):
    t = pq.read_table(os.path.join(base, f"{name}.parquet"))
    return t.to_pylist(), {f.name: f.type for f in t.schema}


def _convert(text, typ):
    if text is None:
        return None
    t = text.strip()
    if pa.types.is_timestamp(typ) or pa.types.is_date(typ):
        m = re.match(r"(?i)^DATEADD\(\s*day\s*,\s*([+-]?\d+)\s*,\s*CURRENT_DATE\(\s*\)\s*\)$", t)
        if m:
            v = D0 + dt.timedelta(days=int(m.group(1)))
        else:
            try:
                v = dt.datetime.strptime(t, "%Y-%m-%d")
            except ValueError:
                return None
        return v.date() if pa.types.is_date(typ) else v
    if pa.types.is_decimal(typ) or pa.types.is_integer(typ) or pa.types.is_floating(typ):
        try:
            return Decimal(t.strip("'\""))
        except InvalidOperation:
            return None
    if pa.types.is_boolean(typ):
        return {"true": True, "false": False}.get(t.lower())
    return text


def _cmp(a, b, op):
    if a is None or b is None:
        return None
    if isinstance(a, float):
        a = Decimal(repr(a))
    return {"=": a == b, "<>": a != b, "!=": a != b, ">": a > b, ">=": a >= b, "<": a < b, "<=": a <= b}[op]


def _like(value, pattern):
    rx = "".join(".*" if c == "%" else "." if c == "_" else re.escape(c) for c in pattern)
    return re.fullmatch(rx, value, re.S) is not None


def leaf(ctx, types, node):
    alias, col, op = node["table_alias"], node["column_name"], node["sql_operator"]
    alias = "o" if alias == "org" else alias
    if alias not in ctx or op is None or col not in types.get(alias, {}):
        return None
    typ = types[alias][col]
    row = ctx[alias]
    v = None if row is None else row.get(col)
    ops = [_convert(o, typ) for o in (node["operands"] or [])]
    op = " ".join(op.upper().split())
    if op == "IS NULL":
        return v is None
    if op == "IS NOT NULL":
        return v is not None
    if op in ("=", "<>", "!=", ">", ">=", "<", "<="):
        return _cmp(v, ops[0], op) if len(ops) == 1 else None
    if op in ("IN", "NOT IN"):
        if v is None:
            return None
        res = [_cmp(v, o, "=") for o in ops]
        found = True if any(r is True for r in res) else (None if any(r is None for r in res) else False)
        if op == "IN":
            return found
        return None if found is None else not found
    if op == "BETWEEN":
        if len(ops) != 2:
            return None
        lo, hi = _cmp(v, ops[0], ">="), _cmp(v, ops[1], "<=")
        return and3([lo, hi])
    if op == "LIKE":
        if v is None or not isinstance(v, str):
            return None
        return _like(v, node["operands"][0])
    return None


def and3(vals):
    if any(v is False for v in vals):
        return False
    if any(v is None for v in vals):
        return None
    return True


def or3(vals):
    if any(v is True for v in vals):
        return True
    if any(v is None for v in vals):
        return None
    return False


def evaluate(nodes, ctx, types):
    by_id = {}
    for n in nodes:
        by_id.setdefault(n["node_id"], n)
    kids = {}
    for nid in sorted(by_id):
        kids.setdefault(by_id[nid]["parent_id"], []).append(nid)

    def ev(nid):
        n = by_id[nid]
        if n["node_type"] == "leaf":
            v = leaf(ctx, types, n)
        elif n["node_type"] in ("all", "any"):
            vals = [ev(c) for c in kids.get(nid, [])]
            v = and3(vals) if n["node_type"] == "all" else or3(vals)
        else:
            v = None
        if n["negated"] and v is not None:
            v = not v
        return v

    roots = kids.get(None, [])
    return and3([ev(r) for r in roots]) if roots else False


def contexts(base):
    pays, ptypes = load(base, "payments")
    orgs, otypes = load(base, "organizations")
    dms, dtypes = load(base, "delivery_methods")
    rrs, rtypes = load(base, "routing_risk")
    o_by = {o["org_id"]: o for o in orgs}
    dm_by = {d["delivery_method_id"]: d for d in dms}
    rr_by = {r["routing_number"]: r for r in rrs}
    types = {"p": ptypes, "o": otypes, "dm": dtypes, "rr": rtypes}
    out = []
    for p in pays:
        dm = dm_by.get(p["delivery_method_id"])
        rn = None if dm is None else dm["routing_number"]
        key = None if rn is None else (rn.rjust(9, "0") if len(rn) <= 9 else rn)
        out.append({"p": p, "o": o_by.get(p["org_id"]), "dm": dm, "rr": rr_by.get(key)})
    return out, types


def alert_hits(base):
    conds, _ = load(base, "alert_conditions")
    by_alert = {}
    for c in conds:
        by_alert.setdefault(c["alert_name"], []).append(c)
    ctxs, types = contexts(base)
    hits = set()
    for ctx in ctxs:
        t = ctx["p"]["created_at"]
        tfs = [name for name, (lo, hi, _) in TIMEFRAMES.items() if t >= lo and (hi is None or t <= hi)]
        if not tfs:
            continue
        for name, nodes in by_alert.items():
            if evaluate(nodes, ctx, types) is True:
                for tf in tfs:
                    hits.add((name, tf, ctx["p"]["payment_id"]))
    return hits


def first_decisions(base):
    rows, _ = load(base, "decisions")
    codes, _ = load(base, "decision_codes")
    sub = {c["code_id"]: c["subcategory"] for c in codes}
    best = {}

    def key(r):
        return (r["created_at"] is None, r["created_at"] or dt.datetime.min, r["code_id"] is None,
                r["code_id"] or 0, r["source"], r["decision"], r["decision_id"])
    for r in rows:
        cur = best.get(r["entity_id"])
        if cur is None or key(r) < key(cur):
            best[r["entity_id"]] = r
    return {e: dict(r, subcategory=sub.get(r["code_id"])) for e, r in best.items()}


def incremental_outcomes(base, hits):
    first = first_decisions(base)
    labels, _ = load(base, "payment_labels")
    by_pid = {}
    for lb in labels:
        by_pid.setdefault(lb["payment_id"], []).append(lb)
    out = []
    for alert, tf, pid in hits:
        f = first.get(pid)
        if f is None:
            continue
        if not (f["subcategory"] in ("policy", "compliance") or (f["source"] == "system" and f["decision"] == "approve")):
            continue
        for lb in by_pid.get(pid, []):
            out.append((alert, tf, pid, lb["amount"], lb["is_fraud"]))
    return out


def _half_even(x: Decimal, places: str) -> Decimal:
    from decimal import ROUND_HALF_EVEN
    return x.quantize(Decimal(places), rounding=ROUND_HALF_EVEN)


def metrics(rows, days):
    from decimal import ROUND_HALF_UP
    load_ = len(rows)
    fraud = sum(1 for r in rows if r[4] is True)
    tpv = sum((r[3] for r in rows if r[4] is True and r[3] is not None), Decimal("0.00"))
    rate = 0.0 if load_ == 0 else float((Decimal(fraud) / Decimal(load_) * 100).quantize(Decimal("0.01"),
                                                                                          rounding=ROUND_HALF_UP))
    m_load = int(_half_even(Decimal(load_ * 30) / Decimal(days), "1"))
    m_tpv = _half_even(tpv * 30 / Decimal(days), "0.01")
    passes = (rate >= 8 or (rate >= 6 and m_tpv >= 14000)) and m_load < 600
    return load_, fraud, rate, tpv, m_load, m_tpv, passes
