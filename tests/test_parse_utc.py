"""Sheet time parsing compared with a plain-Python reading of the same text."""

import datetime as dt
import re

from pyspark.sql import functions as F

from alertwise.functions.text import parse_utc

_FULL = re.compile(r"^(\d{4}-\d{2}-\d{2})(?:[ T](\d{2}:\d{2}:\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?)?$")

# Made-up cell texts covering offsets, fractions, padding and values that must not parse.
CASES = [
    "2024-01-05", "  2024-01-05 10:11:12  ", "2024-01-05T10:11:12Z", "2024-01-05 10:11:12.5",
    "2024-01-05 10:11:12.123456+05:30", "2024-01-05 23:30:00-02:00", "2024-02-29 00:00:01",
    "2024-02-30", "2023-02-29", "2024-01-05 25:00:00", "2024-01-05 10:60:00", "05/01/2024", "2024",
    "yesterday", "", None, "2024-01-05 10:11:12.1234567", "2024-01-05 10:11", "1969-12-31 23:59:59.5",
    "2024-01-05 10:11:12+14:00", "2024-01-05\t", "　2024-01-05 01:02:03　",
]


def expected(text):
    if text is None:
        return None
    m = _FULL.match(text.strip(" \t\n\r　"))
    if not m:
        return None
    date, time, frac, off = m.groups()
    try:
        local = dt.datetime.fromisoformat(f"{date} {time or '00:00:00'}.{(frac or '.')[1:].ljust(6, '0')}")
    except ValueError:
        return None
    if off and off != "Z":
        sign = 1 if off[0] == "+" else -1
        local -= sign * dt.timedelta(hours=int(off[1:3]), minutes=int(off[4:6]))
    return local


def test_parse_utc_matches_plain_python(spark):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(CASES)], "i int, t string")
    got = {r.i: r.p for r in df.select("i", parse_utc(F.col("t")).alias("p")).collect()}
    for i, text in enumerate(CASES):
        assert got[i] == expected(text), text
