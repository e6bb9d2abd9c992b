"""Time-zone independent literals and run-time bounds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ts_lit(value: dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal; built from text so the session time zone never shifts it."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def midnight(value: dt.datetime) -> dt.datetime:
    return dt.datetime.combine(value.date(), dt.time())


def timeframe_bounds(as_of: dt.datetime, timeframes) -> list[tuple[str, dt.datetime, dt.datetime | None, int]]:
    """(name, lower, upper or None, days) per timeframe, anchored at midnight of the run date."""
    d0 = midnight(as_of)
    return [(name, d0 - dt.timedelta(days=start), None if end is None else d0 - dt.timedelta(days=end), days)
            for name, start, end, days in timeframes]


def timeframe_tags(ts: Column, as_of: dt.datetime, timeframes) -> Column:
    """Array of the timeframe names whose inclusive bounds contain ts."""
    tags = []
    for name, lo, hi, _ in timeframe_bounds(as_of, timeframes):
        cond = ts >= ts_lit(lo)
        if hi is not None:
            cond = cond & (ts <= ts_lit(hi))
        tags.append(F.when(cond, F.lit(name)))
    return F.array_compact(F.array(*tags))


def earliest_bound(as_of: dt.datetime, timeframes) -> dt.datetime:
    return min(lo for _, lo, _, _ in timeframe_bounds(as_of, timeframes))
