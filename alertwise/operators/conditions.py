"""Alert condition trees compiled into native Spark predicates.

Each catalogued alert's WHERE clause is stored as a tree, one row per node.
The catalogue is small and fixed, so its rows are read on the driver and
compiled into one Column per alert; the payments are then scanned once and
every alert is evaluated in the same projection.  No Python runs per row.
"""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal, InvalidOperation

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from alertwise.config import ORG_GROUPED_ALERT, ORG_GROUPED_MIN_SCORE, TIMEFRAMES
from alertwise.functions.json import json_number
from alertwise.functions.literals import earliest_bound, midnight, timeframe_tags, ts_lit

# Table aliases the condition trees use, with the input table each stands for.
ALIASES = {"p": "payments", "o": "organizations", "org": "organizations",
           "dm": "delivery_methods", "rr": "routing_risk"}

_DATEADD = re.compile(r"(?i)^\s*DATEADD\(\s*day\s*,\s*([+-]?\d+)\s*,\s*CURRENT_DATE\(\s*\)\s*\)\s*$")
_DATE = re.compile(r"^\d{4}-\d{2}-\d{2}$")
_DATETIME = re.compile(r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$")

# Upper bound on catalogue rows compiled into one plan; a larger catalogue
# is evaluated in several scans whose hits are unioned.
MAX_NODES_PER_PLAN = 5000


def payment_context(payments: DataFrame, organizations: DataFrame, delivery_methods: DataFrame,
                    routing_risk: DataFrame, since: dt.datetime | None = None) -> DataFrame:
    """Payments with their organization, delivery method and routing risk, columns prefixed by alias.

    A filter on payments.created_at (``since``) is applied before the joins so
    it reaches the Parquet scan.  Organizations and delivery methods grow with
    the data and join by shuffle (adaptive execution splits skewed keys);
    routing_risk is a fixed reference table that the planner broadcasts.
    """
    p = payments if since is None else payments.where(F.col("created_at") >= ts_lit(since))
    p = p.select(*[F.col(c).alias(f"p__{c}") for c in payments.columns])
    o = organizations.select(*[F.col(c).alias(f"o__{c}") for c in organizations.columns])
    dm = delivery_methods.select(*[F.col(c).alias(f"dm__{c}") for c in delivery_methods.columns])
    rr = routing_risk.select(*[F.col(c).alias(f"rr__{c}") for c in routing_risk.columns])
    padded = F.when(F.length("dm__routing_number") <= 9, F.lpad("dm__routing_number", 9, "0")) \
        .otherwise(F.col("dm__routing_number"))
    ctx = (p.join(o, F.col("p__org_id") == F.col("o__org_id"), "left")
            .join(dm, F.col("p__delivery_method_id") == F.col("dm__delivery_method_id"), "left")
            .withColumn("_rr_key", padded))
    ctx = ctx.join(rr, F.col("_rr_key") == F.col("rr__routing_number"), "left").drop("_rr_key")
    return ctx


def context_column(ctx_types: dict, alias: str | None, column: str | None):
    """The context column for alias.column and its type, or (None, None) when unknown."""
    if alias is None or column is None:
        return None, None
    table = ALIASES.get(alias)
    if table is None:
        return None, None
    prefix = {"payments": "p", "organizations": "o", "delivery_methods": "dm", "routing_risk": "rr"}[table]
    name = f"{prefix}__{column}"
    if name not in ctx_types:
        return None, None
    return F.col(name), ctx_types[name]


def convert_operand(text: str | None, dtype: T.DataType, d0: dt.datetime):
    """Convert one operand text to a Python value of the column's type; None when impossible."""
    if text is None:
        return None
    t = text.strip()
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType, T.DateType)):
        m = _DATEADD.match(t)
        if m:
            value = d0 + dt.timedelta(days=int(m.group(1)))
        elif _DATE.match(t):
            try:
                value = dt.datetime.strptime(t, "%Y-%m-%d")
            except ValueError:
                return None
        elif _DATETIME.match(t):
            try:
                value = dt.datetime.fromisoformat(t.replace("T", " "))
            except ValueError:
                return None
        else:
            return None
        return value.date() if isinstance(dtype, T.DateType) else value
    if isinstance(dtype, (T.DecimalType, T.IntegralType)):
        t = t.strip("'\"")
        if json_number(t) is None:
            return None
        try:
            return Decimal(t)
        except InvalidOperation:
            return None
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        t = t.strip("'\"")
        if json_number(t) is None:
            return None
        return float(t)
    if isinstance(dtype, T.BooleanType):
        low = t.lower().strip("'\"")
        return {"true": True, "false": False}.get(low)
    return text


def _lit(value, dtype: T.DataType) -> Column:
    if value is None:
        return F.lit(None).cast(dtype)
    if isinstance(value, dt.datetime):
        lit = ts_lit(value)
        return lit.cast("timestamp") if isinstance(dtype, T.TimestampType) else lit
    return F.lit(value)


def leaf_predicate(col: Column | None, dtype, operator: str | None, operands, d0: dt.datetime) -> Column:
    """SQL semantics of one leaf; null (unknown) for unknown columns or operators."""
    unknown = F.lit(None).cast("boolean")
    if col is None or operator is None:
        return unknown
    op = " ".join(operator.upper().split())
    vals = [_lit(convert_operand(o, dtype, d0), dtype) for o in (operands or [])]
    if op in ("IS NULL", "IS NOT NULL"):
        return col.isNull() if op == "IS NULL" else col.isNotNull()
    if op in ("=", "==", "<>", "!=", ">", ">=", "<", "<="):
        if len(vals) != 1:
            return unknown
        v = vals[0]
        return {"=": col == v, "==": col == v, "<>": col != v, "!=": col != v,
                ">": col > v, ">=": col >= v, "<": col < v, "<=": col <= v}[op]
    if op in ("IN", "NOT IN"):
        if not vals:
            return unknown
        inside = col.isin(*vals)
        return inside if op == "IN" else ~inside
    if op == "BETWEEN":
        if len(vals) != 2:
            return unknown
        return (col >= vals[0]) & (col <= vals[1])
    if op in ("LIKE", "NOT LIKE"):
        if len(operands or []) != 1 or not isinstance(dtype, T.StringType) or operands[0] is None:
            return unknown
        pattern = operands[0].replace("\\", "\\\\")
        like = col.like(pattern)
        return like if op == "LIKE" else ~like
    return unknown


def _tree_nodes(rows):
    """Index rows of one alert: node_id -> row and parent_id -> ordered child ids."""
    nodes = {}
    for r in rows:
        nodes.setdefault(r["node_id"], r)
    children: dict = {}
    for nid in sorted(n for n in nodes if n is not None):
        parent = nodes[nid]["parent_id"]
        children.setdefault(parent, []).append(nid)
    return nodes, children


def compile_tree(rows, leaf_fn, combine_empty_all=True) -> Column:
    """Fold one alert's node rows into a Column with AND/OR/NOT, iteratively (no recursion limit).

    ``leaf_fn(row)`` gives a leaf's predicate.  Nodes not reachable from the
    root are ignored; an alert without a root matches nothing.
    """
    nodes, children = _tree_nodes(rows)
    roots = children.get(None, [])
    if not roots:
        return F.lit(False)
    built: dict = {}
    seen = set()
    stack = [(r, False) for r in reversed(roots)]
    while stack:
        nid, expanded = stack.pop()
        row = nodes[nid]
        kind = (row["node_type"] or "").lower()
        if kind == "leaf" or not expanded and kind not in ("all", "any"):
            pred = leaf_fn(row) if kind == "leaf" else F.lit(None).cast("boolean")
        elif not expanded:
            if nid in seen:
                continue
            seen.add(nid)
            stack.append((nid, True))
            stack.extend((c, False) for c in reversed(children.get(nid, [])))
            continue
        else:
            parts = [built[c] for c in children.get(nid, []) if c in built]
            if not parts:
                pred = F.lit(kind == "all")
            else:
                pred = parts[0]
                for p in parts[1:]:
                    pred = (pred & p) if kind == "all" else (pred | p)
        if row["negated"]:
            pred = ~pred
        built[nid] = pred
    preds = [built[r] for r in roots if r in built]
    out = preds[0]
    for p in preds[1:]:
        out = out & p
    return out


def _catalogue_rows(conditions: DataFrame):
    """Condition rows grouped by alert, read on the driver (a small fixed catalogue)."""
    by_alert: dict = {}
    for r in conditions.dropDuplicates(["alert_name", "node_id"]).toLocalIterator():
        by_alert.setdefault(r["alert_name"], []).append(r.asDict())
    return by_alert


def _chunks(by_alert: dict, limit: int = MAX_NODES_PER_PLAN):
    chunk, size = [], 0
    for name in sorted(by_alert):
        n = len(by_alert[name])
        if chunk and size + n > limit:
            yield chunk
            chunk, size = [], 0
        chunk.append(name)
        size += n
    if chunk:
        yield chunk


def compile_alerts(conditions: DataFrame, ctx: DataFrame, as_of: dt.datetime):
    """Yield lists of (alert_name, predicate Column, error) per plan-sized chunk of the catalogue.

    A definition that can't be compiled has no predicate but an error text, so
    that one bad alert never stops the others.
    """
    d0 = midnight(as_of)
    types = {f.name: f.dataType for f in ctx.schema.fields}

    def leaf(row):
        col, dtype = context_column(types, row["table_alias"], row["column_name"])
        return leaf_predicate(col, dtype, row["sql_operator"], row["operands"], d0)

    def compiled(name, rows):
        try:
            return name, compile_tree(rows, leaf), None
        except Exception as e:  # whatever is wrong with a definition is reported as that alert's error
            return name, None, f"{type(e).__name__}: {e}"

    by_alert = _catalogue_rows(conditions)
    for names in _chunks(by_alert):
        yield [compiled(name, by_alert[name]) for name in names]


def columns_read(conditions: DataFrame, ctx: DataFrame) -> list[Column]:
    """The context columns that some condition reads, each once."""
    types = {f.name: f.dataType for f in ctx.schema.fields}
    found = {}
    for r in conditions.select("table_alias", "column_name").distinct().collect():
        column, _ = context_column(types, r["table_alias"], r["column_name"])
        if column is not None:
            found[ALIASES[r["table_alias"]], r["column_name"]] = column
    return [found[key] for key in sorted(found)]


def alert_predicates(conditions: DataFrame, ctx: DataFrame, as_of: dt.datetime):
    """Yield lists of (alert_name, predicate Column) per chunk, without the definitions that fail."""
    for chunk in compile_alerts(conditions, ctx, as_of):
        predicates = [(name, predicate) for name, predicate, error in chunk if error is None]
        if predicates:
            yield predicates


def definition_errors(conditions: DataFrame, ctx: DataFrame, as_of: dt.datetime) -> dict[str, str]:
    """Error text of each alert whose definition can't be compiled."""
    return {name: error for chunk in compile_alerts(conditions, ctx, as_of)
            for name, _, error in chunk if error is not None}


def match_alerts(ctx: DataFrame, predicates, keep: list[str | Column]) -> DataFrame:
    """One row per context row and alert whose predicate is true (unknown is no match)."""
    hits = F.array_compact(F.array(*[F.when(pred, F.lit(name)) for name, pred in predicates]))
    return ctx.select(*keep, F.explode(hits).alias("alert_name"))


def alert_hits(conditions: DataFrame, ctx_source, as_of: dt.datetime, timeframes=TIMEFRAMES) -> DataFrame:
    """(alert_name, timeframe, payment_id) for every alert, timeframe and payment it flags.

    ``ctx_source(since)`` builds the payment context restricted to payments
    created on or after ``since``; both timeframes come from one scan.
    """
    since = earliest_bound(as_of, timeframes)
    ctx = ctx_source(since)
    tagged = ctx.select("*", F.explode(timeframe_tags(F.col("p__created_at"), as_of, timeframes)).alias("timeframe"))
    out = None
    for predicates in alert_predicates(conditions, ctx, as_of):
        part = match_alerts(tagged, predicates, ["timeframe", "p__payment_id"])
        out = part if out is None else out.unionByName(part)
    if out is None:
        return ctx.sparkSession.createDataFrame([], "alert_name string, timeframe string, payment_id string")
    return out.select("alert_name", "timeframe", F.col("p__payment_id").alias("payment_id"))


def _score(model_result: Column) -> Column:
    """Top-level numeric score of a model result; null for invalid JSON or non-numeric values."""
    v = F.try_parse_json(model_result)
    raw = F.try_variant_get(v, "$.score", "variant")
    kind = F.schema_of_variant(raw)
    numeric = kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
    return F.when(numeric, F.try_variant_get(v, "$.score", "double"))


def high_scores(model_results: DataFrame, min_score: float = ORG_GROUPED_MIN_SCORE) -> DataFrame:
    return model_results.where(_score(F.col("model_result")) >= F.lit(min_score))


def org_grouped_hits(payments: DataFrame, model_results: DataFrame, as_of: dt.datetime,
                     timeframes=TIMEFRAMES, alert_name: str = ORG_GROUPED_ALERT,
                     min_score: float = ORG_GROUPED_MIN_SCORE) -> DataFrame:
    """One hit per timeframe and organization: its greatest high-score payment id.

    Candidates are payments in the timeframe with a model result in the same
    timeframe scoring at least ``min_score``.  Bounds apply before grouping.
    The per-organization max is a hash aggregate with map-side partial
    aggregation, so large organizations do not concentrate in one task.
    """
    since = earliest_bound(as_of, timeframes)
    pays = payments.where(F.col("created_at") >= ts_lit(since)).select(
        "payment_id", "org_id", F.explode(timeframe_tags(F.col("created_at"), as_of, timeframes)).alias("timeframe"))
    scored = high_scores(model_results.where(F.col("created_at") >= ts_lit(since)), min_score).select(
        "payment_id", F.explode(timeframe_tags(F.col("created_at"), as_of, timeframes)).alias("timeframe"))
    cands = pays.join(scored, ["payment_id", "timeframe"], "left_semi")
    return cands.groupBy("timeframe", "org_id").agg(F.max("payment_id").alias("payment_id")).select(
        F.lit(alert_name).alias("alert_name"), "timeframe", "org_id", "payment_id")
