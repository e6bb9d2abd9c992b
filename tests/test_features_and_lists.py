"""The feature table, and leaves on lists and lengths, against plain Python over whole tables."""

import datetime as dt
import json

import pytest

from alertwise.operators.list_leaves import array_leaf_matches, length_leaf_matches
from alertwise.plans import queries as q
from alertwise.sources.tables import SCHEMAS, Tables
from compare import rows_of_spark
from folders import data

FOLDERS = ("sf0.01", "odd")
DAY = dt.date(2024, 1, 31)

# Made-up leaves with values of the wrong form, repeats, nulls and unknown facts.
DOMAINS, LABELS = "organization.list__vendor_email_domains", "organization.list__review_labels"
ODD_LEAVES = [(f"odd {i}", 1, 1, fact, operator, value) for i, (fact, operator, value) in enumerate([
    (DOMAINS, "contains", "5"), (DOMAINS, "doesNotContain", "5"), (DOMAINS, "doesNotContain", None),
    (DOMAINS, "doesNotContain", "null"), (DOMAINS, "doesNotContain", "not json"), (LABELS, "containsArray", "[]"),
    (LABELS, "containsArray", "[null]"), (LABELS, "intersects", "[]"), (LABELS, "intersects", '["fraud", 5]'),
    (LABELS, "intersects", '"fraud"'), (LABELS, "containsArray", '["fraud", null, "fraud"]'),
    ("organization.list__unknown", "doesNotContain", '"x"'), (LABELS, "lengthGreaterThan", "1.5"),
    (LABELS, "lengthGreaterThan", '"1"'), (LABELS, "lengthGreaterThan", "-1"), ("payment.raw__amount", "lengthGreaterThan", "0"),
    ("payment.unknown", "lengthGreaterThan", "0"), ("vendor.raw__contact_email", "lengthGreaterThan", "22")])]


def records(spark, folder, name):
    return [r.asDict() for r in Tables(spark, data(folder))(name).collect()]


@pytest.mark.parametrize("folder", FOLDERS)
def test_payment_features(spark, folder):
    orgs = {r["org_id"]: r for r in records(spark, folder, "organizations")}
    methods = {r["delivery_method_id"]: r for r in records(spark, folder, "delivery_methods")}
    risks = {r["routing_number"]: r for r in records(spark, folder, "routing_risk")}
    found = {r.payment_id: r.asDict() for r in q.payment_features(spark, data(folder)).collect()}
    payments = records(spark, folder, "payments")
    assert len(found) == len(payments)
    for p in payments:
        o, d = orgs.get(p["org_id"], {}), methods.get(p["delivery_method_id"], {})
        number = (d.get("routing_number") or "").strip()
        number = number.zfill(9) if number.isascii() and number.isdigit() and len(number) <= 9 else None
        risk, kind, label = risks.get(number, {}), d.get("delivery_type"), (o.get("decision_label") or "").strip().lower()
        assert found[p["payment_id"]] == {
            "payment_id": p["payment_id"],
            **{f"payment__raw__{c}": p[c] for c in ("amount", "created_at", "create_origin", "scheduled_date", "money_direction")},
            **{f"payment__derived__is__delivery_type_{n}": None if kind is None else kind == k
               for n, k in (("ach", "ach"), ("check", "check"), ("card", "card"), ("wire", "domestic_wire"))},
            **{f"organization__raw__{c}": o.get(c) for c in ("created_at", "create_origin", "tax_id_type")},
            "organization__derived__decision_label": o.get("decision_label"),
            "organization__derived__num__days_since_created_at": (DAY - o["created_at"].date()).days if o else None,
            **{f"organization__derived__is__label_{w}": label == w if o else None for w in ("fraud", "ato", "abuse")},
            **{f"delivery_method__raw__{c}": d.get(c) for c in ("delivery_type", "created_at", "is_verified")},
            "delivery_method__normalized_routing_number": number,
            "delivery_method__raw__wire_account_aba": d.get("wire_aba"), "vendor__raw__contact_email": d.get("vendor_email"),
            "routing_number__tag__risk_category": risk.get("risk_category"),
            "routing_number__rate__bad_org_rate_6m": risk.get("bad_org_rate")}


def leaf_true(leaf, lists, features):
    try:
        value = json.loads(leaf["value_json"] or "null")
    except ValueError:
        return False
    operator, fact = leaf["operator"], leaf["fact"]
    held = lists.get(fact.removeprefix("organization.list__")) if "list__" in fact else features.get(fact.replace(".", "__"))
    if isinstance(held, list):
        held = [x for x in held if x is not None]
    if operator == "lengthGreaterThan":
        return isinstance(held, (str, list)) and isinstance(value, (int, float)) and len(held) > value
    if not isinstance(held, list):
        return False
    if operator in ("contains", "doesNotContain"):
        return isinstance(value, str) and (value in held) == (operator == "contains")
    if not isinstance(value, list) or any(not isinstance(v, (str, type(None))) for v in value):
        return False
    wanted = {v for v in value if v is not None}
    return bool(wanted & set(held)) if operator == "intersects" else wanted <= set(held)


@pytest.mark.parametrize("folder", FOLDERS)
def test_list_and_length_leaves(spark, folder):
    t = Tables(spark, data(folder))
    leaves = t("rule_leaves").unionByName(spark.createDataFrame(ODD_LEAVES, SCHEMAS["rule_leaves"]))
    features = q.payment_features(spark, data(folder))
    found = array_leaf_matches(leaves, t("org_lists"), t("payments")).unionByName(
        length_leaf_matches(leaves, t("org_lists"), t("payments"), features))
    lists = {r["org_id"]: r for r in records(spark, folder, "org_lists")}
    facts = {r.payment_id: r.asDict() for r in features.collect()}
    asked = [r.asDict() for r in leaves.collect()]
    expected = [(leaf["alert_name"], leaf["node_id"], leaf["seq"], p["payment_id"])
                for p in records(spark, folder, "payments")
                for leaf in asked
                if leaf_true(leaf, lists.get(p["org_id"], {}), facts[p["payment_id"]])]
    assert rows_of_spark(found) == sorted(expected, key=repr)
