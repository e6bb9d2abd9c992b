"""JSON helpers: typed reads from JSON text columns and number-literal checks."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER = re.compile(r"^-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?$")

_INTEGRAL = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def json_number(text: str | None) -> str | None:
    """The text when it is a JSON number literal (leading zeros allowed), else None."""
    if text is None:
        return None
    t = text.strip()
    return t if re.match(r"^-?\d+(\.\d+)?([eE][+-]?\d+)?$", t) else None


def typed_json_field(text: Column, path: str, kind: str) -> Column:
    """Read ``path`` from JSON text as ``kind`` (double, int, string, boolean).

    Null when the text is null or not valid JSON, the key is absent, the value
    is JSON null, or the value has another JSON type.  Integers must be whole
    numbers that fit the type.
    """
    v = F.try_parse_json(text)
    raw = F.try_variant_get(v, path, "variant")
    t = F.schema_of_variant(raw)
    if kind == "double":
        ok = t.isin(*_INTEGRAL, "DOUBLE", "FLOAT") | t.startswith("DECIMAL")
        return F.when(ok, F.try_variant_get(v, path, "double"))
    if kind == "int":
        whole = t.isin(*_INTEGRAL) | (t.startswith("DECIMAL") & t.endswith(",0)"))
        return F.when(whole, F.try_variant_get(v, path, "int"))
    if kind == "string":
        return F.when(t == "STRING", F.try_variant_get(v, path, "string"))
    if kind == "boolean":
        return F.when(t == "BOOLEAN", F.try_variant_get(v, path, "boolean"))
    raise ValueError(kind)
