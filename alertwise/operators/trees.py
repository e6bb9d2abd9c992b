"""Condition trees: node paths, and candidate rule trees built from converted leaves."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertwise.config import RULE_DECISION, RULE_PRIORITY, RULE_SUBCATEGORY
from alertwise.functions.lineage import cut_lineage
from alertwise.functions.shipping import ensure_on_executors


def condition_tree_paths(conditions: DataFrame) -> DataFrame:
    """Path from the root, depth and effective negation of every condition node.

    Uses pointer doubling: each round joins every unresolved node with the
    state of its current ancestor, so a chain of length D resolves in about
    log2(D) rounds whatever the depth.  A node whose chain hits a missing
    parent or a cycle gets a null path.  Each round is checkpointed so the
    plan does not grow with the number of rounds.
    """
    nodes = conditions.dropDuplicates(["alert_name", "node_id"]).select(
        "alert_name", "node_id", "parent_id", F.coalesce("negated", F.lit(False)).alias("negated"))
    state = nodes.select(
        "alert_name", "node_id", F.col("parent_id").alias("anc"), F.array("node_id").alias("seg"),
        F.col("negated").cast("int").alias("negs"), F.lit(False).alias("broken"))
    state = cut_lineage(state)
    for _ in range(64):  # each round doubles the reach, so this covers 2^64 levels and ends on cycles
        open_rows = state.where(F.col("anc").isNotNull() & ~F.col("broken"))
        if open_rows.isEmpty():
            break
        b = state.select(F.col("alert_name").alias("b_alert"), F.col("node_id").alias("b_node"),
                         F.col("anc").alias("b_anc"), F.col("seg").alias("b_seg"),
                         F.col("negs").alias("b_negs"), F.col("broken").alias("b_broken"))
        done = state.where(F.col("anc").isNull() | F.col("broken"))
        j = open_rows.join(b, (F.col("alert_name") == F.col("b_alert")) & (F.col("anc") == F.col("b_node")), "left")
        missing = F.col("b_node").isNull()
        cycle = ~missing & F.arrays_overlap(F.col("b_seg"), F.col("seg"))
        stepped = j.select(
            "alert_name", "node_id",
            F.when(missing | cycle, F.col("anc")).otherwise(F.col("b_anc")).alias("anc"),
            F.when(missing | cycle, F.col("seg")).otherwise(F.concat("b_seg", "seg")).alias("seg"),
            F.when(missing | cycle, F.col("negs")).otherwise(F.col("negs") + F.col("b_negs")).alias("negs"),
            (missing | cycle | F.coalesce(F.col("b_broken"), F.lit(False))).alias("broken"))
        state = cut_lineage(done.unionByName(stepped))
    ok = F.col("anc").isNull() & ~F.col("broken")
    return state.select(
        "alert_name", "node_id",
        F.when(ok, F.col("seg")).alias("path"),
        F.when(ok, F.size("seg") - 1).cast("int").alias("depth"),
        F.when(ok, F.col("negs")).otherwise(F.lit(0)).cast("int").alias("negations"),
        F.when(ok, F.col("negs") % 2 == 1).alias("effective_negated"),
    )


RULE_TREE_SCHEMA = "alert_name string, conditions_json string, kept_leaves int, dropped array<string>, skeleton boolean"


def _missing(v) -> bool:
    return v is None or (isinstance(v, float) and pd.isna(v))


def _build_rule_tree(pdf: pd.DataFrame) -> pd.DataFrame:
    """Assemble one alert's rule tree from its nodes and converted leaves.

    Unconvertible leaves are dropped, then groups left empty, bottom-up; the
    root group always remains.  Children keep node order.
    """
    name = pdf["alert_name"].iloc[0]
    nodes: dict = {}
    ops: dict = {}
    for r in pdf.sort_values(["node_id", "seq"], na_position="first").to_dict("records"):
        nid = int(r["node_id"])
        nodes.setdefault(nid, r)
        if not _missing(r.get("seq")):
            ops.setdefault(nid, []).append(r)
    children: dict = {}
    for nid in sorted(nodes):
        p = nodes[nid]["parent_id"]
        children.setdefault(None if _missing(p) else int(p), []).append(nid)
    roots = children.get(None, [])
    built: dict = {}
    dropped: list = []
    kept = 0
    order = []
    stack = [(r, False) for r in reversed(roots)]
    while stack:
        nid, expanded = stack.pop()
        kind = (nodes[nid]["node_type"] or "").lower()
        if kind in ("all", "any") and not expanded:
            stack.append((nid, True))
            stack.extend((c, False) for c in reversed(children.get(nid, [])))
            continue
        order.append(nid)
        row = nodes[nid]
        neg = bool(row["negated"]) if not _missing(row["negated"]) else False
        obj = None
        if kind == "leaf" and not _missing(row.get("rule_json")):
            obj = json.loads(row["rule_json"])
            kept += 1
        elif kind == "leaf":
            leaf_ops = ops.get(nid, [])
            ok = (row.get("status") == "mapped" and leaf_ops
                  and all(not _missing(o["operator"]) for o in leaf_ops))
            if ok:
                leaves = [{"fact": o["fact"], "path": "$.value", "operator": o["operator"],
                           "value": json.loads(o["value_json"])} for o in leaf_ops]
                kept += len(leaves)
                obj = leaves[0] if len(leaves) == 1 else {"all": leaves}
            else:
                dropped.append((nid, ".".join(p for p in (row["table_alias"], row["column_name"]) if not _missing(p))))
        elif kind in ("all", "any"):
            kids = [built[c] for c in children.get(nid, []) if built.get(c) is not None]
            if kids or nid in roots:
                obj = {kind: kids}
        if obj is not None and neg:
            obj = {"all": [obj]} if "not" in obj else obj
            obj = dict(obj, **{"not": True})
        built[nid] = obj
    root_objs = [built.get(r) for r in roots if built.get(r) is not None]
    if not root_objs:
        tree = {"all": []}
    elif len(root_objs) == 1:
        tree = root_objs[0]
    else:
        tree = {"all": root_objs}
    if "all" not in tree and "any" not in tree:
        tree = {"all": [tree]}
    return pd.DataFrame([{
        "alert_name": name,
        "conditions_json": json.dumps(tree, ensure_ascii=False),
        "kept_leaves": kept,
        "dropped": [d for _, d in sorted(dropped)],
        "skeleton": kept == 0,
    }])


def rule_trees(conditions: DataFrame, mapped: DataFrame, ops: DataFrame, rewritten: DataFrame | None = None) -> DataFrame:
    """One candidate rule tree per alert in ``conditions``.

    ``rewritten`` may hold leaves (alert_name, node_id) with the ``rule_json`` to
    use in place of their converted operator.

    Each alert's nodes form one group (a single WHERE clause, so bounded in
    size); the tree is assembled per group with applyInPandas.
    """
    nodes = conditions.dropDuplicates(["alert_name", "node_id"]).select(
        "alert_name", "node_id", "parent_id", "node_type", "negated", "table_alias", "column_name")
    st = mapped.select("alert_name", "node_id", "status")
    o = ops.select("alert_name", "node_id", "seq", "fact", "operator", "value_json")
    rows = nodes.join(st, ["alert_name", "node_id"], "left").join(o, ["alert_name", "node_id"], "left")
    if rewritten is not None:
        rows = rows.join(rewritten, ["alert_name", "node_id"], "left")
    ensure_on_executors(conditions.sparkSession)
    return rows.groupBy("alert_name").applyInPandas(_build_rule_tree, RULE_TREE_SCHEMA)


def rule_candidates(trees: DataFrame, escalated: DataFrame) -> DataFrame:
    """Candidate rules for escalated alerts, with the default event parameters."""
    t = trees.join(escalated.select("alert_name"), "alert_name", "left_semi")
    return t.select(
        "alert_name", F.concat(F.col("alert_name"), F.lit(" — candidate")).alias("rule_name"),
        F.lit(RULE_PRIORITY).cast("int").alias("priority"), F.lit(RULE_DECISION).alias("decision"),
        F.lit(RULE_SUBCATEGORY).alias("subcategory"), F.array().cast("array<string>").alias("mos"),
        "conditions_json", "kept_leaves", "dropped", "skeleton")
