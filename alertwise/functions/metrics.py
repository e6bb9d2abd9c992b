"""Scalar Column functions for rates, percentages and money scaling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def precision_pct(fraud: Column, total: Column) -> Column:
    """fraud / total * 100, rounded half-to-even to two decimals; 0 when total is 0."""
    return F.coalesce(F.bround(F.try_divide(fraud.cast("double"), total) * 100, 2), F.lit(0.0))


def rate_pct_half_up(num: Column, den: Column) -> Column:
    """num / den * 100 rounded half away from zero to two decimals; 0 when den is 0.

    Counts are divided as whole numbers, so that an exact tie such as 23 of 160 rounds up.
    """
    doubled, parts = 20000 * num + den, F.when(den > 0, 2 * den)
    hundredths = (doubled - doubled % parts) / parts
    return F.coalesce(hundredths / 100, F.lit(0.0))


def monthly_count(count: Column, days: Column | int) -> Column:
    """count * 30 / days rounded half-to-even to an integer, computed exactly."""
    days = days if isinstance(days, Column) else F.lit(days)
    exact = count.cast("decimal(38,0)") * 30 / days.cast("decimal(10,0)")
    return F.bround(exact, 0).cast("bigint")


def monthly_money(amount: Column, days: Column | int) -> Column:
    """amount * 30 / days rounded half-to-even to cents, computed exactly."""
    days = days if isinstance(days, Column) else F.lit(days)
    exact = amount.cast("decimal(30,2)") * 30 / days.cast("decimal(10,0)")
    return F.bround(exact, 2).cast("decimal(18,2)")
