"""Scalar Column functions for cleaning and parsing sheet text.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from alertwise.config import FRAUD_STATUSES, MISSING_TOKENS

# Code points trimmed from text edges: Unicode White_Space plus the ASCII
# separator controls 0x1C-0x1F (the set Python's str.strip removes).
SPACE_CODES = (9, 10, 11, 12, 13, 28, 29, 30, 31, 32, 133, 160, 5760, *range(8192, 8203), 8232, 8233, 8239,
               8287, 12288)
_SPACES = "".join(chr(c) for c in SPACE_CODES)


def strip_text(c: Column) -> Column:
    """Trim leading and trailing white space (tabs, newlines, Unicode spaces); keep null."""
    return F.btrim(c, F.lit(_SPACES))


def clean_text(c: Column) -> Column:
    """Trim white space at both ends; null becomes ''. Case is never changed."""
    return strip_text(F.coalesce(c.cast("string"), F.lit("")))


def split_names(c: Column) -> Column:
    """Split a comma-separated alert cell into trimmed, non-empty names, keeping repeats."""
    parts = F.split(F.coalesce(c, F.lit("")), ",", -1)
    return F.filter(F.transform(parts, strip_text), lambda n: n != F.lit(""))


# YYYY-MM-DD, optionally followed by a space or T and HH:MM:SS with an
# optional fraction of up to six digits and an optional Z or +-HH:MM offset.
_TS_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})"
    r"(?:[ T](\d{2}:\d{2}:\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?)?$"
)
_EPOCH = "1970-01-01 00:00:00"


def parse_utc(c: Column) -> Column:
    """Parse free-text sheet time into a UTC TIMESTAMP_NTZ; null when unparseable.

    Accepts a date (midnight) or a date-time with optional fraction and offset;
    an offset converts to UTC and no offset means UTC.  Impossible dates and
    times, day-first dates, bare years and words give null.  Each part of the
    pattern is extracted once and rebuilt as 'yyyy-MM-dd HH:mm:ss.ffffff+HH:MM'
    for one strict parse; text that does not match extracts empty parts and so
    fails that parse.  No sub-expression is repeated, which keeps the generated
    code small.
    """
    s = strip_text(c)
    date, time, frac, off = (F.regexp_extract(s, _TS_PATTERN, i) for i in range(1, 5))
    text = F.concat(
        date, F.lit(" "), F.when(time == "", F.lit("00:00:00")).otherwise(time),
        F.lit("."), F.rpad(F.substring(frac, 2, 6), 6, "0"),
        F.when((off == "") | (off == "Z"), F.lit("+00:00")).otherwise(off))
    micros = F.unix_micros(F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss.SSSSSSXXX")))
    return F.lit(_EPOCH).cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), (micros.cast("decimal(38,0)") / F.lit(1000000)).cast("decimal(18,6)"))


def is_reviewed(reviewed: Column) -> Column:
    """A row counts as reviewed unless its cell is blank, a missing-value token or 'no'."""
    r = clean_text(reviewed)
    return ~((r == "") | r.isin(*MISSING_TOKENS) | (F.lower(r) == "no"))


def is_fraud_status(status: Column) -> Column:
    """The analyst verdict marks fraud only with the two accepted spellings."""
    return F.coalesce(clean_text(status).isin(*FRAUD_STATUSES), F.lit(False))


def slug(c: Column) -> Column:
    """Every character that is not an ASCII letter or digit becomes '_', then lower-case."""
    return F.lower(F.regexp_replace(c, r"(?s)[^A-Za-z0-9]", "_"))


def normalize_routing(c: Column) -> Column:
    """Trim a routing number; one to nine ASCII digits are left-padded to nine, else null."""
    s = strip_text(c)
    return F.when(s.rlike(r"^[0-9]{1,9}$"), F.lpad(s, 9, "0"))
