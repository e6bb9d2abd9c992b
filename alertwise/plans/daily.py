"""The scheduled daily run, its resumption, per-date storage and backfills."""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertwise.config import AS_OF, PRECISION_WINDOWS, SCOPE_DAYS
from alertwise.functions.lineage import cut_lineage
from alertwise.functions.literals import earliest_bound, timeframe_tags, ts_lit
from alertwise.functions.text import clean_text, parse_utc
from alertwise.operators import conditions as cond
from alertwise.operators import definitions as defs
from alertwise.operators import incremental as inc
from alertwise.operators import labels as lab
from alertwise.operators import precision as prec
from alertwise.operators import sheet as sh
from alertwise.operators.incremental import INCREMENTAL_SCHEMA
from alertwise.plans.run import AlertRun
from alertwise.plans.store import RunStore
from alertwise.sources.tables import SCHEMAS, Tables, empty

# Stages of a daily run in order, each stored under the run date.
STAGES = ("sheet_ingest", "ingest_audit", "label_lookup", "label_audit", "alert_precision",
          "incremental_value", "rule_candidates", "alert_recommendations", "run_summary")

SUMMARY_COLUMNS = ("alerts_evaluated", "alerts_qualified", "alerts_escalated", "evaluations_succeeded",
                   "evaluations_failed", "rules_written", "rules_fully_mapped", "rules_skeleton")


class StopRun(Exception):
    """Raised to stop a run after a given stage (used to exercise resumption)."""


def input_fingerprint(tables: Tables, as_of: dt.datetime, skip=(), names=tuple(SCHEMAS)) -> str:
    """Hash of the run's parameters and of every input file's path, size and modification time.

    Spark lists the files without reading their content and combines them to
    one row per table.  A table whose folder does not exist counts as empty;
    any other failure to list it ends the run.
    """
    h = hashlib.sha256(f"{as_of.isoformat()}|{sorted(skip)}".encode())
    for name in sorted(names):
        if name in tables.overrides:
            h.update(uuid.uuid4().bytes)  # rows without files can't be recognised later, so nothing made from them is reused
            continue
        try:
            files = (tables.spark.read.format("binaryFile").option("recursiveFileLookup", "true")
                     .load(tables.path(name)).select(F.xxhash64("path", "length", "modificationTime").alias("file")))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            continue
        state = files.agg(F.count(F.lit(1)), F.bit_xor("file"), F.bit_xor(F.xxhash64("file"))).first()
        h.update(f"{name}|{tuple(state)}".encode())
    return h.hexdigest()


# Stage name -> the AlertRun attribute it stores.
_STAGE_ATTRS = {"sheet_ingest": "scoped", "ingest_audit": "ingest_audit", "label_lookup": "labels",
                "label_audit": "label_audit", "alert_precision": "precision",
                "incremental_value": "incremental_value", "rule_candidates": "rule_candidates",
                "alert_recommendations": "recommendations", "run_summary": "run_summary"}


def daily_alert_run(tables: Tables, out_dir: str, as_of: dt.datetime = AS_OF, skip=(),
                    stop_after: str | None = None) -> DataFrame:
    """Run every stage for ``as_of`` and store each output under its run date.

    Stages already committed with the same input fingerprint are not redone,
    so restarting a stopped run finishes it with results equal to one
    uninterrupted run.  When precision has no rows, later stages store empty
    outputs.  Returns the run summary row with its run_date.
    """
    store = RunStore(tables.spark, out_dir)
    run = AlertRun(tables, as_of=as_of, skip=skip)
    run_date = as_of.date()
    fp = input_fingerprint(tables, as_of, skip)
    for stage in STAGES:
        attr = _STAGE_ATTRS[stage]
        stored = store.committed(stage, run_date, fp)
        if stored is not None:
            if stage != "label_lookup":
                run.__dict__[attr] = stored
            if stop_after == stage:
                raise StopRun(stage)
            continue
        if stage == "incremental_value" and run.precision.isEmpty():
            # Nothing qualifies, so no alert is evaluated; the stages after this one find no rows either.
            run.incremental_value = empty(tables.spark, INCREMENTAL_SCHEMA)
        df = getattr(run, attr)
        if stage == "label_lookup":
            df = df.drop("has_label")
        store.write(stage, df, run_date, fp)
        if stop_after == stage:
            raise StopRun(stage)
        # Later stages continue from the committed output rather than the
        # lineage that produced it.
        if stage != "label_lookup":
            stored = store.read(stage, df.schema).where(F.col("run_date") == F.lit(run_date)).drop("run_date")
            run.__dict__[attr] = stored.select(*df.columns)
    return run.run_summary.select(F.lit(run_date).alias("run_date"), *SUMMARY_COLUMNS)


def daily_run_resume(tables: Tables, out_dir: str, as_of: dt.datetime = AS_OF,
                     stop_after: str = "alert_precision") -> DataFrame:
    """Start a run, stop it after ``stop_after``, then start it again to completion."""
    try:
        daily_alert_run(tables, out_dir, as_of, stop_after=stop_after)
    except StopRun:
        pass
    return daily_alert_run(tables, out_dir, as_of)


def restrict_sheet(sheet: DataFrame, before: dt.datetime) -> DataFrame:
    """Sheet rows whose parsed added_at is strictly before ``before``."""
    return sheet.where(parse_utc(F.col("added_at")) < ts_lit(before))


def store_precision(tables: Tables, store: RunStore, as_of: dt.datetime) -> None:
    run = AlertRun(tables, as_of=as_of)
    store.write("alert_precision", run.precision, as_of.date(), input_fingerprint(tables, as_of))


def run_partition_upsert(tables: Tables, out_dir: str) -> DataFrame:
    """Store precision for three run dates, then replace the middle date from a changed input."""
    store = RunStore(tables.spark, out_dir)
    for day in (29, 30, 31):
        store_precision(tables, store, dt.datetime(2024, 1, day))
    changed = tables.with_table("alert_sheet", restrict_sheet(tables("alert_sheet"), dt.datetime(2024, 1, 29)))
    store_precision(changed, store, dt.datetime(2024, 1, 30))
    schema = AlertRun(tables).precision.schema
    return store.read("alert_precision", schema).select("run_date", *prec.PRECISION_COLUMNS)



def midnight(day: dt.date) -> dt.datetime:
    return dt.datetime.combine(day, dt.time())


def _dates(first: dt.date, last: dt.date) -> list[dt.date]:
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def precision_backfill(tables: Tables, first: dt.date = dt.date(2023, 12, 1), last: dt.date = dt.date(2024, 1, 31),
                       scope_days: int = SCOPE_DAYS, windows=PRECISION_WINDOWS) -> DataFrame:
    """Alert precision as each daily run in [first, last] would have computed it, in one job.

    Runs start at midnight, so all pairs added on one day lie in the same
    windows of the same runs: those of the following days, up to the window's
    length or the scope.  Pairs are therefore counted per alert and day first,
    and only these counts are added up for each run date and window.
    """
    sheet = tables("alert_sheet")
    pid = clean_text(F.col("payment_id"))
    t = parse_utc(F.col("added_at"))
    rows = sheet.select("source_file", "row_no", pid.alias("payment_id"),
                        clean_text(F.col("alert_codes")).alias("alert_codes"), t.alias("added_at"),
                        clean_text(F.col("reviewed")).alias("reviewed"),
                        clean_text(F.col("risk_status")).alias("risk_status"),
                        clean_text(F.col("date_reviewed")).alias("date_reviewed")) \
        .where((F.col("payment_id") != "") & (F.col("added_at") >= ts_lit(midnight(first) - dt.timedelta(days=scope_days)))
               & (F.col("added_at") < ts_lit(midnight(last))))
    looked = lab.label_lookup(rows, tables("payment_labels"))
    pairs = prec.alert_pairs(rows, looked)
    daily = pairs.groupBy("alert", F.to_date("added_at").alias("day")).agg(
        F.count(F.lit(1)).alias("total"), F.count_if("is_fraud").alias("fraud"))
    spans = F.array(*[F.struct(F.lit(name).alias("time_window"), F.lit(min(days, scope_days)).alias("days"))
                      for name, days in windows])
    start = F.greatest(F.date_add("day", 1), F.lit(first))
    end = F.least(F.date_add("day", F.col("days")), F.lit(last))
    dated = daily.select("*", F.inline(spans)).where(start <= end).select(
        "time_window", "alert", "total", "fraud", F.explode(F.sequence(start, end)).alias("run_date"))
    agg = dated.groupBy("run_date", "time_window", "alert").agg(
        F.sum("total").alias("total_payments"), F.sum("fraud").alias("fraud_payments"))
    return agg.select("run_date", "time_window", "alert", "total_payments", "fraud_payments",
                      prec.precision_pct(F.col("fraud_payments"), F.col("total_payments")).alias("precision_pct"))


def incremental_value_backfill(tables: Tables, first: dt.date = dt.date(2024, 1, 25),
                               last: dt.date = dt.date(2024, 1, 31)) -> DataFrame:
    """Incremental value verdicts each daily run in [first, last] would have given.

    Runs differ in scope, windows, timeframes and the relative dates of
    conditions, but judge the same payments.  Payments whose first decision
    would not have stopped them are therefore found once and stored with their
    labels and all that conditions read.  Each run date only scans that table,
    and the counts of all dates are added up together.
    """
    run = AlertRun(tables)
    since = earliest_bound(midnight(first), run.timeframes)
    payments = tables("payments").where(F.col("created_at") >= ts_lit(since))
    asked = payments.select(F.lit("").alias("alert_name"), F.lit("").alias("timeframe"), "payment_id").distinct()
    judged = inc.incremental_payments(asked, tables("decisions"), tables("decision_codes"))
    outcomes = cut_lineage(inc.incremental_outcomes(judged, tables("payment_labels")).select("payment_id", "amount", "is_fraud"))

    conditions = cut_lineage(run.conditions)
    read = cond.columns_read(conditions, run.context())
    labelled = payments.join(outcomes.select("payment_id", F.struct("amount", "is_fraud").alias("_outcome")), "payment_id")
    facts = cut_lineage(cond.payment_context(labelled, tables("organizations"), tables("delivery_methods"), tables("routing_risk"))
                        .select(F.col("p__created_at").alias("created_at"), "p___outcome.*", *read))

    sheet = tables("alert_sheet")
    linked = cut_lineage(sheet.where("alert_url IS NOT NULL").select(
        "source_file", "row_no", "alert_codes", "alert_url", parse_utc(F.col("added_at")).alias("added_at")))
    precision = cut_lineage(precision_backfill(tables, first, last, run.scope_days, run.windows))
    grids, flagged = [], [_dated_org_hits(tables, payments, first, last, run.timeframes).join(outcomes, "payment_id").select(
        "run_date", "alert_name", "timeframe", "amount", "is_fraud")]
    for day in _dates(first, last):
        as_of = midnight(day)
        qualifying = prec.qualifying_alerts(precision.where(F.col("run_date") == F.lit(day)), run.min_pct)
        links = sh.alert_links(linked.where(F.col("added_at") < ts_lit(as_of)))
        definitions = defs.definition_lookup(qualifying, links, tables("alert_catalog"))
        tagged = facts.withColumn("timeframe", F.explode(timeframe_tags(F.col("created_at"), as_of, run.timeframes)))
        failed = {}
        for alerts in cond.compile_alerts(conditions, facts, as_of):
            failed |= {name: error for name, _, error in alerts if error is not None}
            predicates = [(name, predicate) for name, predicate, error in alerts if error is None]
            if predicates:
                flagged.append(cond.match_alerts(tagged, predicates, [F.lit(day).alias("run_date"), "timeframe", "amount", "is_fraud"]))
        grid = inc.evaluation_grid(qualifying, definitions, run.skip, run.timeframes, failed)
        grids.append(grid.withColumn("run_date", F.lit(day)))
    keys = ("run_date", "alert_name", "timeframe")
    metrics = inc.outcome_metrics(reduce(DataFrame.unionByName, flagged), keys)
    # At most dates x alerts x timeframes rows.
    return cut_lineage(inc.finish_metrics(reduce(DataFrame.unionByName, grids), metrics, run.timeframes, keys))


def _dated_org_hits(tables: Tables, payments: DataFrame, first: dt.date, last: dt.date, timeframes) -> DataFrame:
    """Hits of the alert grouped by organization (run_date, alert_name, timeframe, payment_id) for each date in [first, last]."""
    # Only payments with a high score are tagged with the timeframes of every date.
    since = ts_lit(earliest_bound(midnight(first), timeframes))
    scored = cut_lineage(cond.high_scores(tables("model_results").where(F.col("created_at") >= since)))
    candidates = cut_lineage(payments.select("payment_id", "org_id", "created_at").join(scored, "payment_id", "left_semi"))
    # A timeframe of an earlier date is one of the last date that lies as many days further back.
    dated = [(f"{day} {name}", start + back, None if end is None else end + back, days)
             for day in _dates(first, last) for back in [(last - day).days] for name, start, end, days in timeframes]
    hits = cond.org_grouped_hits(candidates, scored, midnight(last), dated)
    return hits.select(F.to_date(F.substring_index("timeframe", " ", 1)).alias("run_date"), "alert_name",
                       F.substring_index("timeframe", " ", -1).alias("timeframe"), "payment_id")
