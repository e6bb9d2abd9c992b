"""Text builders for the reference SQL (DuckDB dialect) that states what jobs return.

The reference SQL restates each job's result in plain SQL over the input
tables registered as views under their names.  These helpers spell the
shared cleaning and parsing rules once, so every statement applies them the
same way as the Spark functions in ``alertwise.functions.text``.
"""

from __future__ import annotations

from alertwise.functions.text import SPACE_CODES

SPACES = " || ".join(f"chr({c})" for c in SPACE_CODES)


def strip(x: str) -> str:
    return f"trim({x}, {SPACES})"


def clean(x: str) -> str:
    return strip(f"coalesce(CAST({x} AS VARCHAR), '')")


def split_names(x: str) -> str:
    return (f"list_filter(list_transform(string_split(coalesce({x}, ''), ','), lambda n: {strip('n')}), "
            f"lambda n: n <> '')")


_TS_RE = (r"(\d{4})-(\d{2})-(\d{2})(?:[ T](\d{2}):(\d{2}):(\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?)?")


def parse_utc(x: str) -> str:
    s = strip(x)

    def g(i: int) -> str:
        return f"regexp_extract({s}, '^{_TS_RE}$', {i})"

    local = (f"try_cast(concat({g(1)}, '-', {g(2)}, '-', {g(3)}, ' ', coalesce(nullif({g(4)}, ''), '00'), ':', "
             f"coalesce(nullif({g(5)}, ''), '00'), ':', coalesce(nullif({g(6)}, ''), '00'), {g(7)}) AS TIMESTAMP)")
    off = g(8)
    sign = f"(CASE WHEN substr({off}, 1, 1) = '-' THEN -1 ELSE 1 END)"
    has = f"regexp_full_match({off}, '[+-]\\d{{2}}:\\d{{2}}')"
    oh = f"(CASE WHEN {has} THEN CAST(substr({off}, 2, 2) AS INTEGER) ELSE 0 END)"
    om = f"(CASE WHEN {has} THEN CAST(substr({off}, 5, 2) AS INTEGER) ELSE 0 END)"
    valid = (f"regexp_full_match({s}, '{_TS_RE}') AND coalesce(CAST(nullif({g(4)}, '') AS INTEGER), 0) <= 23 "
             f"AND coalesce(CAST(nullif({g(5)}, '') AS INTEGER), 0) <= 59 "
             f"AND coalesce(CAST(nullif({g(6)}, '') AS INTEGER), 0) <= 59 AND {om} <= 59 AND {oh} * 60 + {om} <= 18 * 60")
    return (f"(CASE WHEN {valid} THEN {local} - to_minutes(CAST({sign} * ({oh} * 60 + {om}) AS BIGINT)) END)")


def is_reviewed(x: str) -> str:
    r = clean(x)
    return (f"NOT ({r} = '' OR {r} IN ('N/A', 'NA', 'n/a', '#N/A', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>') "
            f"OR lower({r}) = 'no')")


def is_fraud_status(x: str) -> str:
    return f"coalesce({clean(x)} IN ('Bad Payment', 'bad payment'), false)"
