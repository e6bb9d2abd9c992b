"""One run of the alert pipeline: every stage as a DataFrame, built when it is first asked for.

``AlertRun`` wires the operators together for one ``as_of``.  Each property
builds its plan once.  Most stay lazy, so that later stages extend earlier
plans; results that several stages reuse are written as soon as they are asked
for.  Nothing is collected but the alert and rule catalogues.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertwise.config import (AS_OF, MIN_PRECISION_PCT, PRECISION_WINDOWS, RULE_DECISION, RULE_PRIORITY,
                              RULE_SUBCATEGORY, SCOPE_DAYS, TIMEFRAMES)
from alertwise.functions.lineage import cut_lineage
from alertwise.functions.literals import earliest_bound, timeframe_tags, ts_lit
from alertwise.operators import activation as act
from alertwise.operators import additions as add
from alertwise.operators import conditions as cond
from alertwise.operators import definitions as defs
from alertwise.operators import documents as docs
from alertwise.operators import features as ft
from alertwise.operators import history as hist
from alertwise.operators import incremental as inc
from alertwise.operators import labels as lab
from alertwise.operators import mapping as mp
from alertwise.operators import precision as prec
from alertwise.operators import report as rp
from alertwise.operators import rules as rl
from alertwise.operators import segments as seg
from alertwise.operators import sheet as sh
from alertwise.operators import trees as tr
from alertwise.operators import tuning as tune
from alertwise.sources.tables import Tables


class AlertRun:
    def __init__(self, tables: Tables, as_of: dt.datetime = AS_OF, skip=(), min_pct: float = MIN_PRECISION_PCT,
                 scope_days: int = SCOPE_DAYS, windows=PRECISION_WINDOWS, timeframes=TIMEFRAMES):
        self.t = tables
        self.as_of = as_of
        self.skip = tuple(skip)
        self.min_pct = min_pct
        self.scope_days = scope_days
        self.windows = windows
        self.timeframes = timeframes

    @classmethod
    def at(cls, spark: SparkSession, base_dir: str, **kw) -> "AlertRun":
        return cls(Tables(spark, base_dir), **kw)

    @property
    def spark(self) -> SparkSession:
        return self.t.spark

    # -- sheet ---------------------------------------------------------------
    @cached_property
    def sheet(self) -> DataFrame:
        return self.t("alert_sheet")

    @cached_property
    def scoped(self) -> DataFrame:
        return sh.ingest(self.sheet, self.as_of, self.scope_days)

    @cached_property
    def names(self) -> DataFrame:
        return sh.unique_alerts(self.scoped)

    @cached_property
    def links(self) -> DataFrame:
        return sh.alert_links(self.sheet)

    @cached_property
    def without_link(self) -> DataFrame:
        return sh.alerts_without_link(self.names, self.links)

    @cached_property
    def ingest_audit(self) -> DataFrame:
        return sh.ingest_audit(self.sheet, self.names, self.links, self.without_link, self.as_of, self.scope_days)

    # -- labels and precision ------------------------------------------------
    @cached_property
    def labels(self) -> DataFrame:
        return lab.label_lookup(self.scoped, self.t("payment_labels"))

    @cached_property
    def label_audit(self) -> DataFrame:
        return lab.label_audit(self.scoped, self.labels)

    @cached_property
    def pairs(self) -> DataFrame:
        return prec.alert_pairs(self.scoped, self.labels)

    @cached_property
    def precision(self) -> DataFrame:
        # At most alerts x windows rows, reused by qualifying, runnable, the grid and the report.
        return cut_lineage(prec.window_precision(self.pairs, self.as_of, self.windows))

    @cached_property
    def coverage(self) -> DataFrame:
        return prec.window_coverage(self.pairs, self.as_of, self.windows)

    @cached_property
    def qualifying(self) -> DataFrame:
        return prec.qualifying_alerts(self.precision, self.min_pct)

    @cached_property
    def leaderboard(self) -> DataFrame:
        return prec.precision_leaderboard(self.qualifying)

    # -- definitions ---------------------------------------------------------
    @cached_property
    def definitions(self) -> DataFrame:
        # One row per sheet alert name, reused by the grid, runnable alerts and the report.
        return cut_lineage(defs.definition_lookup(self.names, self.links, self.t("alert_catalog")))

    @cached_property
    def runnable(self) -> DataFrame:
        return defs.runnable_alerts(self.qualifying, self.definitions, self.skip)

    # -- hits and incremental value -----------------------------------------
    def context(self, since: dt.datetime | None = None) -> DataFrame:
        return cond.payment_context(self.t("payments"), self.t("organizations"), self.t("delivery_methods"),
                                    self.t("routing_risk"), since)

    @cached_property
    def condition_hits(self) -> DataFrame:
        return cond.alert_hits(self.t("alert_conditions"), self.context, self.as_of, self.timeframes)

    @cached_property
    def grouped_hits(self) -> DataFrame:
        return cond.org_grouped_hits(self.t("payments"), self.t("model_results"), self.as_of, self.timeframes)

    @cached_property
    def hits(self) -> DataFrame:
        # Evaluated over every payment once, then read by the decision narrowing and the join back to hits.
        return cut_lineage(
            self.condition_hits.unionByName(self.grouped_hits.select("alert_name", "timeframe", "payment_id")))

    @cached_property
    def flagged_decisions(self) -> DataFrame:
        return inc.flagged_decisions(self.t("decisions"), self.hits)

    @cached_property
    def incremental_payments(self) -> DataFrame:
        return inc.incremental_payments(self.hits, self.t("decisions"), self.t("decision_codes"))

    @cached_property
    def incremental_outcomes(self) -> DataFrame:
        return inc.incremental_outcomes(self.incremental_payments, self.t("payment_labels"))

    @cached_property
    def incremental_value(self) -> DataFrame:
        failed = cond.definition_errors(self.conditions, self.context(), self.as_of)
        grid = inc.evaluation_grid(self.qualifying, self.definitions, self.skip, self.timeframes, failed)
        # Only hits of alerts that will be evaluated reach the decision log.
        evaluated = grid.where(F.col("error").isNull()).select(F.col("alert_name")).distinct()
        hits = self.hits.join(evaluated, "alert_name", "left_semi")
        payments = inc.incremental_payments(hits, self.t("decisions"), self.t("decision_codes"))
        outcomes = inc.incremental_outcomes(payments, self.t("payment_labels"))
        # At most alerts x timeframes rows; escalation, rules, report and summary all start here.
        return cut_lineage(inc.finish_metrics(grid, inc.outcome_metrics(outcomes), self.timeframes))

    @cached_property
    def escalated(self) -> DataFrame:
        return inc.escalated_alerts(self.incremental_value)

    # -- what to change about alerts -----------------------------------------
    def _outcomes(self, hits: DataFrame) -> DataFrame:
        payments = inc.incremental_payments(hits, self.t("decisions"), self.t("decision_codes"))
        return inc.incremental_outcomes(payments, self.t("payment_labels"))

    @cached_property
    def amount_tuning(self) -> DataFrame:
        alerts = cut_lineage(self.runnable.select(F.col("alert").alias("alert_name")))
        outcomes = cut_lineage(self._outcomes(self.hits.join(alerts, "alert_name", "left_semi")))
        recent = self.t("payments").where(F.col("created_at") >= ts_lit(earliest_bound(self.as_of, self.timeframes)))
        return tune.tune_amounts(alerts, outcomes, recent, self.timeframes)

    def uncaught_segments(self, timeframe: str, min_fraud: int) -> DataFrame:
        """Segments of the timeframe's payments that no alert flags and no decision stops."""
        tags = timeframe_tags(F.col("created_at"), self.as_of, self.timeframes)
        since = ts_lit(earliest_bound(self.as_of, self.timeframes))
        payments = self.t("payments").where((F.col("created_at") >= since) & F.array_contains(tags, timeframe))
        missed = payments.join(self.hits.where(F.col("timeframe") == timeframe), "payment_id", "left_anti")
        facts = cut_lineage(ft.payment_features(missed, self.t("organizations"), self.t("delivery_methods"), self.t("routing_risk"),
                                                self.as_of).select("payment_id", *seg.SEGMENT_FACTS))
        hits = facts.select(F.lit("").alias("alert_name"), F.lit(timeframe).alias("timeframe"), "payment_id")
        return seg.uncaught_segments(self._outcomes(hits), facts, min_fraud, self.timeframes)

    @cached_property
    def history_value(self) -> DataFrame:
        hits = cut_lineage(hist.history_hits(self.t("payments"), self.t("delivery_methods"), self.t("payment_labels"), self.as_of,
                                             self.timeframes))
        grid = self.spark.createDataFrame([(a, t, None) for a in hist.HISTORY_ALERTS for t, *_ in self.timeframes],
                                          "alert_name string, timeframe string, error string")
        return inc.finish_metrics(grid, inc.outcome_metrics(self._outcomes(hits)), self.timeframes).drop("error")

    def sheet_additions(self, timeframe: str) -> DataFrame:
        """Payments flagged in ``timeframe`` with the alerts that the sheet doesn't list for them yet."""
        return add.sheet_additions(self.hits.where(F.col("timeframe") == timeframe), self.t("payments"), self.sheet)

    # -- rule conversion -----------------------------------------------------
    @cached_property
    def conditions(self) -> DataFrame:
        return self.t("alert_conditions")

    @cached_property
    def feature_mapping(self) -> DataFrame:
        return mp.feature_mapping(self.conditions, self.t("feature_catalog"))

    @cached_property
    def operator_mapping(self) -> DataFrame:
        return mp.operator_mapping(self.conditions, self.feature_mapping)

    @cached_property
    def mapping_coverage(self) -> DataFrame:
        return mp.mapping_coverage(self.conditions, self.feature_mapping, self.operator_mapping)

    @cached_property
    def rule_trees(self) -> DataFrame:
        return tr.rule_trees(self.conditions, self.feature_mapping, self.operator_mapping)

    @cached_property
    def rule_candidates(self) -> DataFrame:
        names = self.escalated.join(self.conditions.select("alert_name").distinct(), "alert_name", "left_semi")
        return tr.rule_candidates(self.rule_trees, names)

    @cached_property
    def date_flags(self) -> DataFrame:
        return mp.absolute_date_flags(self.conditions, self.as_of)

    @cached_property
    def rule_documents(self) -> DataFrame:
        # One row per escalated alert, written to files and returned.
        return cut_lineage(docs.rule_documents(self.rule_candidates, self.definitions, self.incremental_value,
                                               self.date_flags, self.timeframes))

    # -- rule application ----------------------------------------------------
    @cached_property
    def payment_features(self) -> DataFrame:
        return ft.payment_features(self.t("payments"), self.t("organizations"), self.t("delivery_methods"),
                                   self.t("routing_risk"), self.as_of)

    def live_rules(self) -> list:
        """(alert_name, conditions_json) of every non-skeleton rule; a small per-alert list."""
        rows = self.rule_trees.where(~F.col("skeleton")).select("alert_name", "conditions_json") \
            .orderBy("alert_name").collect()
        return [(r["alert_name"], r["conditions_json"]) for r in rows]

    @cached_property
    def rule_matches(self) -> DataFrame:
        return rl.match_rules(self.payment_features, self.live_rules(), self.as_of)

    @cached_property
    def apply_rules(self) -> DataFrame:
        return self.rule_matches.select(
            "payment_id", "alert_name", F.lit(RULE_PRIORITY).cast("int").alias("priority"),
            F.lit(RULE_DECISION).alias("decision"), F.lit(RULE_SUBCATEGORY).alias("subcategory"))

    @cached_property
    def rule_hits(self) -> DataFrame:
        """apply_rules matches tagged with the timeframes their payment falls in, written once for reuse."""
        recent = self.payment_features.where(
            F.col("payment__raw__created_at") >= ts_lit(earliest_bound(self.as_of, self.timeframes)))
        matches = rl.match_rules(recent, self.live_rules(), self.as_of,
                                 keep=("payment_id", F.col("payment__raw__created_at").alias("created_at")))
        return cut_lineage(matches.select(
            "alert_name", F.explode(timeframe_tags(F.col("created_at"), self.as_of, self.timeframes)).alias("timeframe"),
            "payment_id"))

    @cached_property
    def rule_backtest(self) -> DataFrame:
        rules = self.rule_trees.where(~F.col("skeleton")).select("alert_name")
        tf = F.array(*[F.lit(n) for n, _, _, _ in self.timeframes])
        grid = rules.select("alert_name", F.explode(tf).alias("timeframe"), F.lit(None).cast("string").alias("error"))
        payments = inc.incremental_payments(self.rule_hits, self.t("decisions"), self.t("decision_codes"))
        outcomes = inc.incremental_outcomes(payments, self.t("payment_labels"))
        # At most rules x timeframes rows.
        return cut_lineage(inc.finish_metrics(grid, inc.outcome_metrics(outcomes), self.timeframes))

    @cached_property
    def rule_alert_agreement(self) -> DataFrame:
        a = self.condition_hits.select("alert_name", "timeframe", "payment_id", F.lit(True).alias("_a"))
        r = self.rule_hits.select("alert_name", "timeframe", "payment_id", F.lit(True).alias("_r"))
        j = a.join(r, ["alert_name", "timeframe", "payment_id"], "full")
        counts = j.groupBy("alert_name", "timeframe").agg(
            F.count_if(F.col("_a") & F.col("_r")).alias("both"),
            F.count_if(F.col("_a") & F.col("_r").isNull()).alias("alert_only"),
            F.count_if(F.col("_r") & F.col("_a").isNull()).alias("rule_only"))
        tf = F.array(*[F.lit(n) for n, _, _, _ in self.timeframes])
        grid = self.conditions.select("alert_name").distinct().select("alert_name", F.explode(tf).alias("timeframe"))
        z = F.lit(0).cast("bigint")
        return grid.join(counts, ["alert_name", "timeframe"], "left").select(
            "alert_name", "timeframe", F.coalesce("both", z).alias("both"),
            F.coalesce("alert_only", z).alias("alert_only"), F.coalesce("rule_only", z).alias("rule_only")
        )

    def activation_order(self, timeframe: str) -> DataFrame:
        """The order in which this run's candidate rules add the most fraud in ``timeframe``."""
        rules = [r.alert_name for r in self.rule_candidates.where("NOT skeleton").select("alert_name").collect()]
        hits = self.rule_hits.where((F.col("timeframe") == timeframe) & F.col("alert_name").isin(rules))
        payments = inc.incremental_payments(hits, self.t("decisions"), self.t("decision_codes"))
        return act.activation_order(rules, act.caught_payments(payments, self.t("payment_labels")))

    @cached_property
    def absolute_date_policies(self) -> DataFrame:
        """Rules of alerts with fixed dates, without those conditions and with them made relative, and what they match."""
        moved = mp.relative_dates(self.conditions, self.feature_mapping, self.as_of)
        converted = tr.rule_trees(self.conditions, self.feature_mapping, self.operator_mapping, moved)
        flagged = self.date_flags.select("alert_name").distinct()
        rules = cut_lineage(self.rule_trees.withColumn("policy", F.lit("skip"))
                            .unionByName(converted.withColumn("policy", F.lit("convert"))).join(flagged, "alert_name", "left_semi")
                            .withColumn("rule", F.to_json(F.struct("alert_name", "policy"))))
        live = [(r.rule, r.conditions_json) for r in rules.where("NOT skeleton").select("rule", "conditions_json").collect()]
        matched = (rl.match_rules(self.payment_features, live, self.as_of).groupBy(F.col("alert_name").alias("rule"))
                   .agg(F.count(F.lit(1)).alias("matched")))
        return rules.join(matched, "rule", "left").select(
            "alert_name", "policy", "conditions_json", F.coalesce("matched", F.lit(0)).alias("matched_payments"))

    def leaf_matches(self, operators) -> DataFrame:
        return rl.leaf_matches(self.payment_features, self.operator_mapping, operators, self.as_of)

    # -- precision from hits -------------------------------------------------
    @cached_property
    def hit_precision(self) -> DataFrame:
        # Only hits within the longest window count, so older payments are never read.
        ctx = self.context(since=self.as_of - dt.timedelta(days=max(days for _, days in self.windows)))
        hits = None
        for predicates in cond.alert_predicates(self.conditions, ctx, self.as_of):
            part = cond.match_alerts(ctx, predicates, ["p__payment_id", "p__created_at"])
            hits = part if hits is None else hits.unionByName(part)
        if hits is None:  # no alert has conditions
            hits = ctx.select("p__payment_id", "p__created_at", F.lit("").alias("alert_name")).where(F.lit(False))
        hits = cut_lineage(hits.select(F.col("p__payment_id").alias("payment_id"),
                                       F.col("p__created_at").alias("created_at"), F.col("alert_name").alias("alert")))
        labels = (self.t("payment_labels").join(hits.select("payment_id").distinct(), "payment_id", "left_semi")
                  .groupBy("payment_id").agg(F.bool_or("is_fraud").alias("_f")))
        pairs = hits.join(labels, "payment_id", "left").select(
            "payment_id", "alert", "created_at", F.coalesce("_f", F.lit(False)).alias("is_fraud"))
        return prec.window_precision(pairs, self.as_of, self.windows, ts_col="created_at")

    # -- report --------------------------------------------------------------
    @cached_property
    def recommendations(self) -> DataFrame:
        return rp.recommendations(self.escalated, self.definitions, self.precision, self.incremental_value,
                                  self.rule_candidates, self.windows, self.timeframes, self.min_pct)

    @cached_property
    def report_text(self) -> DataFrame:
        return rp.report_text(self.recommendations, self.timeframes)

    @cached_property
    def run_summary(self) -> DataFrame:
        return rp.run_summary(self.precision, self.qualifying, self.escalated, self.incremental_value,
                              self.rule_candidates, self.mapping_coverage)
