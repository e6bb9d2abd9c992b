"""Feature tables that rules read: payment features, routing risk and model outputs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertwise.config import AS_OF, BAD_ORG_LABELS
from alertwise.functions.json import typed_json_field
from alertwise.functions.literals import ts_lit
from alertwise.functions.text import normalize_routing, strip_text

# Facts of the delivery method, its payee and its routing number, in the order of the feature table.
METHOD_FACTS = ("delivery_method__raw__delivery_type", "delivery_method__raw__created_at", "delivery_method__raw__is_verified",
                "delivery_method__normalized_routing_number", "delivery_method__raw__wire_account_aba",
                "vendor__raw__contact_email", "routing_number__tag__risk_category", "routing_number__rate__bad_org_rate_6m")


def routing_number_normalize(delivery_methods: DataFrame, routing_risk: DataFrame) -> DataFrame:
    """Routing numbers as nine-digit text, checked against the routing risk table."""
    rr = routing_risk.select(F.col("routing_number").alias("_rn"), "risk_category").dropDuplicates(["_rn"])
    dm = delivery_methods.where(F.col("routing_number").isNotNull()).select(
        "delivery_method_id", "routing_number", normalize_routing(F.col("routing_number")).alias("normalized_routing_number"))
    j = dm.join(rr, F.col("normalized_routing_number") == F.col("_rn"), "left")
    return j.select("delivery_method_id", "routing_number", "normalized_routing_number",
                    F.col("_rn").isNotNull().alias("in_risk_table"), "risk_category")


def model_feature_extract(model_results: DataFrame) -> DataFrame:
    """Score, model and named features of each model result as typed columns (null when malformed)."""
    mr = F.col("model_result")
    return model_results.select(
        "payment_id", "created_at",
        typed_json_field(mr, "$.score", "double").alias("score"),
        typed_json_field(mr, "$.model", "string").alias("model"),
        typed_json_field(mr, "$.features.payorIpNetworkScore", "int").alias("payor_ip_network_score"),
        typed_json_field(mr, "$.features.payorIpIdentityScore", "int").alias("payor_ip_identity_score"),
        typed_json_field(mr, "$.features.payorIpIsProxy", "boolean").alias("payor_ip_is_proxy"),
        typed_json_field(mr, "$.features.emailDomainAgeDays", "int").alias("email_domain_age_days"))


def routing_bad_org_rate(payments: DataFrame, delivery_methods: DataFrame, organizations: DataFrame,
                         as_of: dt.datetime, days: int = 180, bad_labels=BAD_ORG_LABELS) -> DataFrame:
    """Per normalized routing number: organizations paying to it recently and the share with a bad label.

    Payments in [as_of - days, as_of) are reduced to distinct (routing number,
    organization) pairs before counting, so a busy routing number costs one
    row per organization, not one per payment.
    """
    lo = as_of - dt.timedelta(days=days)
    p = payments.where((F.col("created_at") >= ts_lit(lo)) & (F.col("created_at") < ts_lit(as_of))) \
        .select("org_id", "delivery_method_id")
    dm = delivery_methods.select("delivery_method_id", normalize_routing(F.col("routing_number")).alias("routing_number"))
    pairs = p.join(dm, "delivery_method_id").where(F.col("routing_number").isNotNull()) \
        .select("routing_number", "org_id").distinct()
    bad = organizations.select(
        "org_id", F.lower(strip_text(F.col("decision_label"))).isin(*bad_labels).alias("_bad"))
    j = pairs.join(bad, "org_id", "left")
    agg = j.groupBy("routing_number").agg(
        F.count(F.lit(1)).alias("orgs"), F.count_if(F.coalesce("_bad", F.lit(False))).alias("bad_orgs"))
    return agg.select("routing_number", "orgs", "bad_orgs",
                      (F.col("bad_orgs") / F.col("orgs")).alias("bad_org_rate"))


def payment_features(payments: DataFrame, organizations: DataFrame, delivery_methods: DataFrame,
                     routing_risk: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    """The table that rules read: one row per payment, a column per fact, the fact's dot written as two underscores.

    Facts come from the payment, its organization, its delivery method and the
    risk of the method's normalized routing number; without a match they are null.
    """
    label = F.lower(strip_text(F.col("decision_label")))
    labelled = [F.coalesce(label == word, F.lit(False)).alias(f"organization__derived__is__label_{word}")
                for word in ("fraud", "ato", "abuse")]
    paid_by = [(F.col("delivery_method__raw__delivery_type") == kind).alias(f"payment__derived__is__delivery_type_{name}")
               for name, kind in (("ach", "ach"), ("check", "check"), ("card", "card"), ("wire", "domestic_wire"))]
    p = payments.select(
        "payment_id", "org_id", "delivery_method_id",
        *[F.col(c).alias(f"payment__raw__{c}")
          for c in ("amount", "created_at", "create_origin", "scheduled_date", "money_direction")])
    o = organizations.select(
        "org_id", *[F.col(c).alias(f"organization__raw__{c}") for c in ("created_at", "create_origin", "tax_id_type")],
        F.col("decision_label").alias("organization__derived__decision_label"),
        F.datediff(F.lit(as_of.date()), F.col("created_at").cast("date")).alias(
            "organization__derived__num__days_since_created_at"), *labelled)
    d = delivery_methods.select(
        "delivery_method_id",
        *[F.col(c).alias(f"delivery_method__raw__{c}") for c in ("delivery_type", "created_at", "is_verified")],
        normalize_routing(F.col("routing_number")).alias("delivery_method__normalized_routing_number"),
        F.col("wire_aba").alias("delivery_method__raw__wire_account_aba"),
        F.col("vendor_email").alias("vendor__raw__contact_email"))
    r = routing_risk.select(
        F.col("routing_number").alias("delivery_method__normalized_routing_number"),
        F.col("risk_category").alias("routing_number__tag__risk_category"),
        F.col("bad_org_rate").alias("routing_number__rate__bad_org_rate_6m"))
    d = d.join(r, "delivery_method__normalized_routing_number", "left")
    joined = p.join(o, "org_id", "left").join(d, "delivery_method_id", "left")
    return joined.select(*p.drop("org_id", "delivery_method_id").columns, *paid_by, *o.drop("org_id").columns,
                         *METHOD_FACTS)


def fact_column(fact: str) -> str:
    """The feature table's column for a rule fact."""
    return fact.replace(".", "__")
