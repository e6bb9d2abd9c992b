"""Alerts that judge a payment against everything its organization or payee did before.

A payment's history holds all payments created strictly before it.  Sums over
history are differences of running totals, which are built from hourly totals
and a running sum inside each hour.  So no task ever holds all payments of an
organization, however many it has.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alertwise.config import TIMEFRAMES
from alertwise.functions.lineage import cut_lineage
from alertwise.functions.literals import earliest_bound, timeframe_tags, ts_lit
from alertwise.functions.text import strip_text

DORMANT_DAYS = 60
GROWTH_DAYS, GROWTH_BASE_DAYS, GROWTH_FACTOR = 7, 28, 5
HISTORY_ALERTS = ("Dormant Account", "Explosive Growth", "New Email Domain", "Linked Payee")


def _hour(ts: Column) -> Column:
    return F.unix_date(F.to_date(ts)) * 24 + F.hour(ts)


def totals_before(payments: DataFrame, judged: DataFrame, days: tuple[int, ...]) -> DataFrame:
    """payment_id with the organization's totals up to so many days before each judged payment.

    Columns count_N and amount_N cover payments created strictly before the
    instant N days before the judged one.
    """
    instants = F.array(*[F.struct(F.lit(n).alias("days"), (F.col("created_at") - F.expr(f"INTERVAL {n} DAYS")).alias("at"))
                         for n in days])
    asked = judged.select("org_id", "payment_id", F.explode(instants).alias("i")).select(
        "org_id", "i.at", "payment_id", "i.days", F.lit(0).alias("n"), F.lit(0).cast("decimal(18,2)").alias("amount"))
    paid = payments.select("org_id", F.col("created_at").alias("at"), F.lit(None).cast("string").alias("payment_id"),
                           F.lit(None).cast("int").alias("days"), F.lit(1).alias("n"), "amount")
    rows = asked.unionByName(paid).withColumn("hour", _hour(F.col("at")))
    earlier = Window.partitionBy("org_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = rows.groupBy("org_id", "hour").agg(F.sum("n").alias("n"), F.sum("amount").alias("amount")).select(
        "org_id", "hour", F.sum("n").over(earlier).alias("n_earlier"), F.sum("amount").over(earlier).alias("amount_earlier"))
    # Asked instants (n = 0) come before payments of the same instant, which aren't history yet.
    inside = Window.partitionBy("org_id", "hour").orderBy("at", "n").rowsBetween(Window.unboundedPreceding, 0)
    found = rows.select("org_id", "hour", "payment_id", "days", F.sum("n").over(inside).alias("n"),
                        F.sum("amount").over(inside).alias("amount")).where("payment_id IS NOT NULL")
    found = found.join(hours, ["org_id", "hour"]).select(
        "payment_id", "days", (F.col("n") + F.coalesce("n_earlier", F.lit(0))).alias("n"),
        (F.col("amount") + F.coalesce("amount_earlier", F.lit(0))).alias("amount"))
    return found.groupBy("payment_id").agg(*[
        F.max(F.when(F.col("days") == n, F.col(c))).alias(f"{name}_{n}") for n in days for name, c in (("count", "n"), ("amount", "amount"))])


def _email_domain(email: Column) -> Column:
    domain = F.lower(strip_text(F.substring_index(email, "@", -1)))
    return F.when(F.contains(email, F.lit("@")) & (domain != ""), domain)


def history_hits(payments: DataFrame, delivery_methods: DataFrame, labels: DataFrame, as_of: dt.datetime,
                 timeframes=TIMEFRAMES) -> DataFrame:
    """(alert_name, timeframe, payment_id) of payments in the timeframes that stand out against their history.

    - Dormant Account: the organization has history, but none in the last 60 days.
    - Explosive Growth: its last 7 days and the payment exceed 5 times the 28 days before, which aren't empty.
    - New Email Domain: it has history, but none to a payee with this one's email domain.
    - Linked Payee: another organization used the same delivery method before, for a payment labelled as fraud.
    """
    tags = timeframe_tags(F.col("created_at"), as_of, timeframes)
    columns = ["payment_id", "org_id", "delivery_method_id", "created_at", "amount"]
    domains = delivery_methods.select("delivery_method_id", _email_domain(F.col("vendor_email")).alias("domain"))
    known = payments.select(*columns).join(domains, "delivery_method_id", "left")
    judged = cut_lineage(known.where(F.col("created_at") >= ts_lit(earliest_bound(as_of, timeframes)))
                         .withColumn("timeframes", tags).where(F.size("timeframes") > 0))

    growth_start = GROWTH_DAYS + GROWTH_BASE_DAYS
    totals = totals_before(payments, judged, (0, GROWTH_DAYS, growth_start, DORMANT_DAYS))
    first_use = known.where("domain IS NOT NULL").groupBy("org_id", "domain").agg(F.min("created_at").alias("first_use"))
    # Of a method's organizations with fraud, the two that had it first are enough to find another than the payment's own.
    fraud = payments.join(labels.where("is_fraud").select("payment_id").distinct(), "payment_id", "left_semi")
    by_time = Window.partitionBy("delivery_method_id").orderBy("since", "org_id")
    linked = (fraud.where("delivery_method_id IS NOT NULL").groupBy("delivery_method_id", "org_id")
              .agg(F.min("created_at").alias("since")).withColumn("place", F.row_number().over(by_time)).where("place <= 2")
              .groupBy("delivery_method_id").agg(F.collect_list(F.struct("org_id", "since")).alias("frauds")))

    found = (judged.join(totals, "payment_id").join(first_use, ["org_id", "domain"], "left")
             .join(linked, "delivery_method_id", "left"))
    at, org = F.col("created_at"), F.col("org_id")
    has_history = F.col("count_0") > 0
    recent = F.col("amount_0") - F.col(f"amount_{GROWTH_DAYS}") + F.col("amount")
    base = F.col(f"amount_{GROWTH_DAYS}") - F.col(f"amount_{growth_start}")
    flags = dict(zip(HISTORY_ALERTS, (
        has_history & (F.col("count_0") == F.col(f"count_{DORMANT_DAYS}")),
        (base > 0) & (recent > GROWTH_FACTOR * base),
        has_history & (F.col("first_use") >= at),
        F.exists("frauds", lambda f: (f["org_id"] != org) & (f["since"] < at)))))
    alerts = F.array_compact(F.array(*[F.when(flag, F.lit(name)) for name, flag in flags.items()]))
    return found.select("payment_id", "timeframes", F.explode(alerts).alias("alert_name")).select(
        "alert_name", F.explode("timeframes").alias("timeframe"), "payment_id")
