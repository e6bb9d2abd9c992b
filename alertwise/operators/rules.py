"""Rules as native predicates over the payment feature table.

A rule is a JSON tree of ``all`` / ``any`` groups and leaves
``{fact, path, operator, value}``, optionally negated with ``"not": true``.
Rules are few and small, so they are read on the driver and compiled into one
boolean Column each; every rule is then evaluated in a single scan of the
feature table.  Logic is SQL three-valued: a leaf on a null fact is unknown
(except the null checks), and a rule matches only when its root is true.
"""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from alertwise.functions.literals import midnight, ts_lit
from alertwise.operators.features import fact_column

COMPARE_OPERATORS = ("equal", "notEqual", "lessThan", "lessThanInclusive", "greaterThan", "greaterThanInclusive")
MEMBERSHIP_OPERATORS = ("in", "notIn")
ARRAY_OPERATORS = ("contains", "doesNotContain", "intersects", "containsArray")
NULL_OPERATORS = ("isNull", "isNotNull", "isNullOrEmpty")
DATE_OPERATORS = ("isDateWithinRange",)
REGEX_OPERATORS = ("regExpMatches",)
LENGTH_OPERATORS = ("lengthGreaterThan",)


def _unknown() -> Column:
    return F.lit(None).cast("boolean")


def parse_value(value_json: str | None):
    """Parse a leaf value keeping numbers exact."""
    if value_json is None:
        return None
    return json.loads(value_json, parse_float=Decimal, parse_int=Decimal)


def _literal(value, dtype: T.DataType | None) -> Column | None:
    """A literal comparable with a fact of ``dtype``; None when the types cannot compare."""
    if value is None:
        return None
    if isinstance(value, bool):
        return F.lit(value) if isinstance(dtype, (T.BooleanType, T.NullType)) or dtype is None else None
    if isinstance(value, Decimal):
        if isinstance(dtype, T.StringType):
            return None
        return F.lit(value)
    if isinstance(value, str):
        if isinstance(dtype, (T.StringType, T.NullType)) or dtype is None:
            return F.lit(value)
        return None
    return None


def _fact_value(fact: Column, dtype, value) -> Column:
    """The fact, cast so that a number value compares numerically with text facts."""
    if isinstance(value, Decimal) and isinstance(dtype, T.StringType):
        return fact.try_cast("decimal(38,10)")
    return fact


def leaf_column(leaf: dict, types: dict, as_of: dt.datetime) -> Column:
    """Predicate of one rule leaf over the feature table."""
    fact_name = fact_column(leaf.get("fact") or "")
    op = leaf.get("operator")
    dtype = types.get(fact_name)
    fact = F.col(fact_name) if fact_name in types else F.lit(None)
    try:
        value = parse_value(leaf["value_json"]) if "value_json" in leaf else leaf.get("value")
    except (TypeError, ValueError):
        return _unknown()
    if isinstance(value, float):
        value = Decimal(str(value))
    if isinstance(value, int) and not isinstance(value, bool):
        value = Decimal(value)
    if op in NULL_OPERATORS:
        if op == "isNull":
            return fact.isNull()
        if op == "isNotNull":
            return fact.isNotNull()
        if isinstance(dtype, T.ArrayType):
            return fact.isNull() | (F.size(fact) == 0)
        return fact.isNull() | (fact.cast("string") == "")
    if fact_name not in types:
        return _unknown()
    if op in COMPARE_OPERATORS:
        lit = _literal(value, dtype)
        if lit is None:
            if isinstance(value, Decimal) and isinstance(dtype, T.StringType):
                lit = F.lit(value)
            else:
                return _unknown()
        f = _fact_value(fact, dtype, value)
        return {"equal": f == lit, "notEqual": f != lit, "lessThan": f < lit, "lessThanInclusive": f <= lit,
                "greaterThan": f > lit, "greaterThanInclusive": f >= lit}[op]
    if op in MEMBERSHIP_OPERATORS:
        if not isinstance(value, list):
            return _unknown()
        items = [v if not isinstance(v, float) else Decimal(str(v)) for v in value if v is not None]
        numeric = any(isinstance(v, Decimal) for v in items)
        f = fact.try_cast("decimal(38,10)") if numeric and isinstance(dtype, T.StringType) else fact
        lits = [F.lit(v) for v in items]
        inside = f.isin(*lits) if lits else F.lit(False)
        if op == "in":
            return F.when(f.isNotNull(), inside)
        return F.when(f.isNotNull(), ~inside)
    if op in ARRAY_OPERATORS:
        if isinstance(dtype, T.ArrayType):
            if op in ("contains", "doesNotContain"):
                if not isinstance(value, str):
                    return _unknown()
                # array_position skips null elements, so [x, null] does not contain y rather than "maybe";
                # a null array stays unknown.
                hit = F.array_position(fact, F.lit(value).cast(dtype.elementType)) > 0
                return hit if op == "contains" else ~hit
            if not isinstance(value, list):
                return _unknown()
            arr = F.array(*[F.lit(v) for v in value if v is not None]).cast(dtype) if value else \
                F.array().cast(dtype)
            if op == "intersects":
                return F.when(fact.isNotNull(), F.exists(fact, lambda x: F.array_contains(arr, x)))
            return F.when(fact.isNotNull(), F.size(F.array_except(arr, fact)) == 0)
        if isinstance(dtype, T.StringType) and op in ("contains", "doesNotContain") and isinstance(value, str):
            hit = fact.contains(value)
            return hit if op == "contains" else ~hit
        return _unknown()
    if op in DATE_OPERATORS:
        if not isinstance(value, dict) or "daysOffset" not in value:
            return _unknown()
        bound = midnight(as_of) + dt.timedelta(days=int(value["daysOffset"]))
        b = F.lit(bound.date()) if isinstance(dtype, T.DateType) else ts_lit(bound)
        return fact >= b if value.get("inclusive", True) else fact > b
    if op in REGEX_OPERATORS:
        if not isinstance(value, dict) or not isinstance(value.get("pattern"), str):
            return _unknown()
        flags = value.get("flags") or ""
        prefix = "(?iu)" if "i" in flags else ""
        return fact.cast("string").rlike(prefix + value["pattern"])
    if op in LENGTH_OPERATORS:
        if not isinstance(value, Decimal):
            return _unknown()
        size = F.size(F.array_compact(fact)) if isinstance(dtype, T.ArrayType) else F.length(fact)
        return size > F.lit(value)
    return _unknown()


def rule_column(tree, types: dict, as_of: dt.datetime) -> Column:
    """Compile a rule condition tree (parsed JSON) into one boolean Column."""
    if isinstance(tree, str):
        tree = parse_value(tree)
    if not isinstance(tree, dict):
        return _unknown()
    if "all" in tree or "any" in tree:
        kind = "all" if "all" in tree else "any"
        parts = [rule_column(c, types, as_of) for c in tree[kind] or []]
        if not parts:
            out = F.lit(kind == "all")
        else:
            out = parts[0]
            for p in parts[1:]:
                out = (out & p) if kind == "all" else (out | p)
    else:
        out = leaf_column(tree, types, as_of)
    if tree.get("not") is True:
        out = ~out
    return out


def match_rules(features: DataFrame, rules: list[tuple[str, object]], as_of: dt.datetime,
                keep=("payment_id",)) -> DataFrame:
    """(kept columns..., alert_name) for every feature row and rule whose root is true."""
    types = {f.name: f.dataType for f in features.schema.fields}
    if not rules:
        return features.select(*keep, F.lit(None).cast("string").alias("alert_name")).where(F.lit(False))
    hits = F.array_compact(F.array(*[F.when(rule_column(tree, types, as_of), F.lit(name)) for name, tree in rules]))
    return features.select(*keep, F.explode(hits).alias("alert_name"))


def leaf_matches(features: DataFrame, leaves: DataFrame, operators, as_of: dt.datetime) -> DataFrame:
    """One row per rule leaf (with one of ``operators``) and payment where the leaf is true.

    Leaves come from the small converted-rule catalogue and are compiled into
    one projection over the feature table.
    """
    rows = (leaves.where(F.col("operator").isin(*operators))
            .select("alert_name", "node_id", "seq", "fact", "operator", "value_json")
            .orderBy("alert_name", "node_id", "seq").collect())
    types = {f.name: f.dataType for f in features.schema.fields}
    if not rows:
        return features.sparkSession.createDataFrame(
            [], "alert_name string, node_id int, seq int, payment_id string")
    tags = [F.when(leaf_column(r.asDict(), types, as_of),
                   F.struct(F.lit(r["alert_name"]).alias("alert_name"), F.lit(r["node_id"]).alias("node_id"),
                            F.lit(r["seq"]).alias("seq"))) for r in rows]
    out = features.select("payment_id", F.explode(F.array_compact(F.array(*tags))).alias("l"))
    return out.select(F.col("l.alert_name").alias("alert_name"), F.col("l.node_id").cast("int").alias("node_id"),
                      F.col("l.seq").cast("int").alias("seq"), "payment_id")
