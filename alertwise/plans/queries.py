"""Named jobs: each takes (spark, base_dir) and returns the result DataFrame.

``base_dir`` is a folder holding the input tables as Parquet, one file or
folder per table name.  Keyword parameters default to the usual run.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from alertwise.config import AS_OF
from alertwise.functions.lineage import cut_lineage
from alertwise.operators import sheet as sh
from alertwise.operators import precision as prec
from alertwise.plans.run import AlertRun
from alertwise.sources.tables import Tables


def _run(spark: SparkSession, base_dir: str, as_of: dt.datetime = AS_OF, **kw) -> AlertRun:
    return AlertRun.at(spark, base_dir, as_of=as_of, **kw)


def sheet_added_at_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every sheet row's free-text added_at parsed to a UTC instant."""
    return sh.added_at_parse(_run(spark, base_dir).sheet)


def sheet_ingest(spark: SparkSession, base_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """The typed, scoped six-column sheet."""
    return _run(spark, base_dir, as_of).scoped


def alert_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """One resolved query URL per alert name from sheet hyperlinks."""
    return _run(spark, base_dir).links


def unique_alerts(spark: SparkSession, base_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Distinct in-scope alert names."""
    return _run(spark, base_dir, as_of).names.orderBy("alert")


def alerts_without_link(spark: SparkSession, base_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """In-scope alert names without a resolved URL."""
    return _run(spark, base_dir, as_of).without_link


def ingest_audit(spark: SparkSession, base_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """One-row audit of sheet ingest."""
    return _run(spark, base_dir, as_of).ingest_audit


def label_lookup(spark: SparkSession, base_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Fraud and bad flags per distinct in-scope sheet payment."""
    return _run(spark, base_dir, as_of).labels.drop("has_label")


def label_audit(spark: SparkSession, base_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """One-row label coverage and review-exclusion audit."""
    return _run(spark, base_dir, as_of).label_audit


def alert_pairs(spark: SparkSession, base_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Reviewed in-scope payment-alert pairs tagged with fraud."""
    return _run(spark, base_dir, as_of).pairs


def alert_precision(spark: SparkSession, base_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Precision per trailing window and alert, ordered by window length then alert."""
    return prec.precision_order(_run(spark, base_dir, as_of).precision)


def window_coverage(spark: SparkSession, base_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Distinct alerts and pairs per precision window."""
    return _run(spark, base_dir, as_of).coverage


def qualifying_alerts(spark: SparkSession, base_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Alerts reaching the precision threshold in some window."""
    return _run(spark, base_dir, as_of).qualifying


def precision_leaderboard(spark: SparkSession, base_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Qualifying alerts ranked by best precision."""
    return _run(spark, base_dir, as_of).leaderboard


def approx_flagged_payments(spark: SparkSession, base_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Estimated distinct flagged (and fraud) payments per window and alert."""
    return prec.approx_flagged_payments(_run(spark, base_dir, as_of).pairs, as_of)


def alert_definition_lookup(spark: SparkSession, base_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Each in-scope alert's catalogued SQL and fetch status."""
    return _run(spark, base_dir, as_of).definitions


def runnable_alerts(spark: SparkSession, base_dir: str, as_of: dt.datetime = AS_OF, skip=()) -> DataFrame:
    """Qualifying alerts with a fetched definition, minus a skip list."""
    return _run(spark, base_dir, as_of, skip=skip).runnable


def alert_slugs(spark: SparkSession, base_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """File-safe slug per alert name with collision flags."""
    from alertwise.operators.definitions import alert_slugs as slugs
    r = _run(spark, base_dir, as_of)
    return slugs(r.t("alert_catalog"), r.names)


def alert_hits(spark: SparkSession, base_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Payments each catalogued alert flags per incremental timeframe."""
    return _run(spark, base_dir, as_of).condition_hits


def org_grouped_alert_hits(spark: SparkSession, base_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """The one-payment-per-organization high-score alert's hits per timeframe."""
    return _run(spark, base_dir, as_of).grouped_hits


def flagged_decisions(spark: SparkSession, base_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Whole decision history of every flagged payment."""
    return _run(spark, base_dir, as_of).flagged_decisions


def first_decision(spark: SparkSession, base_dir: str) -> DataFrame:
    """Earliest decision of every entity with its subcategory."""
    from alertwise.operators.incremental import first_decision as fd
    r = _run(spark, base_dir)
    return fd(r.t("decisions"), r.t("decision_codes"))


def incremental_payments(spark: SparkSession, base_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Flagged payments that existing decisions would not have stopped."""
    return _run(spark, base_dir, as_of).incremental_payments


def incremental_outcomes(spark: SparkSession, base_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Incremental payments with label amount and fraud flag."""
    return _run(spark, base_dir, as_of).incremental_outcomes


def incremental_value(spark: SparkSession, base_dir: str, as_of: dt.datetime = AS_OF, skip=()) -> DataFrame:
    """Incremental fraud caught, review load and escalation verdict per qualifying alert and timeframe."""
    return _run(spark, base_dir, as_of, skip=skip).incremental_value


def escalated_alerts(spark: SparkSession, base_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Alerts passing the escalation threshold in some timeframe."""
    return _run(spark, base_dir, as_of).escalated


def feature_mapping(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each condition leaf's rule feature or skipped/unmapped status."""
    return _run(spark, base_dir).feature_mapping


def operator_mapping(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule leaves with typed JSON values for each mapped condition leaf."""
    return _run(spark, base_dir).operator_mapping


def mapping_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-alert conversion coverage."""
    return _run(spark, base_dir).mapping_coverage


def absolute_date_flags(spark: SparkSession, base_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Condition leaves comparing with fixed calendar dates."""
    from alertwise.operators.mapping import absolute_date_flags as flags
    return flags(_run(spark, base_dir).conditions, as_of)


def feature_suggestions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keyword-matched feature suggestions for unmapped condition columns."""
    from alertwise.operators.mapping import feature_suggestions as sugg
    r = _run(spark, base_dir)
    return sugg(r.feature_mapping, r.t("feature_catalog"))


def condition_tree_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Root path, depth and effective negation of every condition node."""
    from alertwise.operators.trees import condition_tree_paths as paths
    return paths(_run(spark, base_dir).conditions)


def rule_candidates(spark: SparkSession, base_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Candidate rule per escalated alert."""
    return _run(spark, base_dir, as_of).rule_candidates


def apply_rules(spark: SparkSession, base_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Every payment each converted rule would send to review."""
    return _run(spark, base_dir, as_of).apply_rules


def rule_backtest(spark: SparkSession, base_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Incremental value of each converted rule as if it had been live."""
    return _run(spark, base_dir, as_of).rule_backtest


def rule_alert_agreement(spark: SparkSession, base_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Overlap of alert hits and converted-rule matches per alert and timeframe."""
    return _run(spark, base_dir, as_of).rule_alert_agreement


def rule_compare_leaves(spark: SparkSession, base_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Payments matching each comparison rule leaf."""
    from alertwise.operators.rules import COMPARE_OPERATORS
    return _run(spark, base_dir, as_of).leaf_matches(COMPARE_OPERATORS)


def rule_membership_leaves(spark: SparkSession, base_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Payments matching each in/notIn rule leaf."""
    from alertwise.operators.rules import MEMBERSHIP_OPERATORS
    return _run(spark, base_dir, as_of).leaf_matches(MEMBERSHIP_OPERATORS)


def rule_null_leaves(spark: SparkSession, base_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Payments matching each null-check rule leaf."""
    from alertwise.operators.rules import NULL_OPERATORS
    return _run(spark, base_dir, as_of).leaf_matches(NULL_OPERATORS)


def rule_date_range_leaves(spark: SparkSession, base_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Payments matching each isDateWithinRange rule leaf."""
    from alertwise.operators.rules import DATE_OPERATORS
    return _run(spark, base_dir, as_of).leaf_matches(DATE_OPERATORS)


def rule_regex_leaves(spark: SparkSession, base_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Payments matching each regExpMatches rule leaf."""
    from alertwise.operators.rules import REGEX_OPERATORS
    return _run(spark, base_dir, as_of).leaf_matches(REGEX_OPERATORS)


def rule_array_leaves(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments matching each contains/doesNotContain/intersects/containsArray leaf on their organization's lists."""
    from alertwise.operators.list_leaves import array_leaf_matches
    t = Tables(spark, base_dir)
    return array_leaf_matches(t("rule_leaves"), t("org_lists"), t("payments"))


def rule_length_leaves(spark: SparkSession, base_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Payments matching each lengthGreaterThan leaf, on the length of a text or of an organization's list."""
    from alertwise.operators.list_leaves import length_leaf_matches
    r = _run(spark, base_dir, as_of)
    return length_leaf_matches(r.t("rule_leaves"), r.t("org_lists"), r.t("payments"), r.payment_features)


def payment_features(spark: SparkSession, base_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Every payment with the facts that rules read."""
    return _run(spark, base_dir, as_of).payment_features


def routing_number_normalize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivery-method routing numbers as nine-digit text with risk lookup."""
    from alertwise.operators.features import routing_number_normalize as norm
    r = _run(spark, base_dir)
    return norm(r.t("delivery_methods"), r.t("routing_risk"))


def model_feature_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed score and features of every model result."""
    from alertwise.operators.features import model_feature_extract as extract
    return extract(_run(spark, base_dir).t("model_results"))


def routing_bad_org_rate(spark: SparkSession, base_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Share of recent paying organizations with a bad label, per routing number."""
    from alertwise.operators.features import routing_bad_org_rate as rate
    r = _run(spark, base_dir, as_of)
    return rate(r.t("payments"), r.t("delivery_methods"), r.t("organizations"), as_of)


def hit_precision(spark: SparkSession, base_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Precision of each catalogued alert from its hits and payment labels."""
    return _run(spark, base_dir, as_of).hit_precision


def alert_recommendations(spark: SparkSession, base_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Evidence row per escalated alert."""
    return _run(spark, base_dir, as_of).recommendations


def alert_report_text(spark: SparkSession, base_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Message text per escalated alert, or one notice."""
    return _run(spark, base_dir, as_of).report_text


def run_summary(spark: SparkSession, base_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """One-row counts of a run."""
    return _run(spark, base_dir, as_of).run_summary


def _out_dir(spark: SparkSession, name: str, out_dir: str | None) -> str:
    from alertwise.functions.lineage import work_path
    return out_dir or work_path(spark, name)


def daily_alert_run(spark: SparkSession, base_dir: str, as_of: dt.datetime = AS_OF,
                    out_dir: str | None = None) -> DataFrame:
    """The full daily run stored under its run date; returns the summary row."""
    from alertwise.plans.daily import daily_alert_run as run
    return run(Tables(spark, base_dir), _out_dir(spark, "daily_run", out_dir), as_of)


def daily_run_resume(spark: SparkSession, base_dir: str, as_of: dt.datetime = AS_OF,
                     out_dir: str | None = None) -> DataFrame:
    """A daily run stopped part-way and restarted to completion; returns the summary row."""
    from alertwise.plans.daily import daily_run_resume as resume
    return resume(Tables(spark, base_dir), _out_dir(spark, "daily_run", out_dir), as_of)


def run_partition_upsert(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-run-date precision storage where a rerun replaces only its own date."""
    from alertwise.plans.daily import run_partition_upsert as upsert
    return upsert(Tables(spark, base_dir), _out_dir(spark, "precision_runs", out_dir))


def precision_backfill(spark: SparkSession, base_dir: str, first: dt.date = dt.date(2023, 12, 1),
                       last: dt.date = dt.date(2024, 1, 31)) -> DataFrame:
    """Precision as each past daily run would have computed it."""
    from alertwise.plans.daily import precision_backfill as backfill
    return backfill(Tables(spark, base_dir), first, last)


def precision_trend(spark: SparkSession, base_dir: str, first: dt.date = dt.date(2023, 12, 1),
                    last: dt.date = dt.date(2024, 1, 31)) -> DataFrame:
    """Backfilled precision per run date with the change from the alert's previous run in the same window."""
    from alertwise.operators.precision import precision_trend as trend
    return trend(precision_backfill(spark, base_dir, first, last))


def incremental_value_backfill(spark: SparkSession, base_dir: str, first: dt.date = dt.date(2024, 1, 25),
                               last: dt.date = dt.date(2024, 1, 31)) -> DataFrame:
    """Incremental value verdicts of each past daily run."""
    from alertwise.plans.daily import incremental_value_backfill as backfill
    return backfill(Tables(spark, base_dir), first, last)


def rule_activation_order(spark: SparkSession, base_dir: str, as_of: dt.datetime = AS_OF,
                          timeframe: str = "mature_90_30") -> DataFrame:
    """The order in which to activate candidate rules, so that each adds the most fraud not yet caught."""
    return _run(spark, base_dir, as_of).activation_order(timeframe)


def absolute_date_policies(spark: SparkSession, base_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Rules of alerts with fixed calendar dates under either policy, and how many payments they match."""
    return _run(spark, base_dir, as_of).absolute_date_policies


def alert_amount_tuning(spark: SparkSession, base_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Each runnable alert's minimum payment amount with the most fraud value, and its figures from there on."""
    return _run(spark, base_dir, as_of).amount_tuning


def uncaught_fraud_segments(spark: SparkSession, base_dir: str, as_of: dt.datetime = AS_OF, min_fraud: int = 3,
                            timeframe: str = "mature_90_30") -> DataFrame:
    """Payment segments whose fraud passes both decisions and alerts, as proposals for new alerts."""
    return _run(spark, base_dir, as_of).uncaught_segments(timeframe, min_fraud)


def _stream(spark: SparkSession, base_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    from alertwise.sources.tables import SCHEMAS
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = Tables(spark, base_dir).path(name)
    if os.path.isfile(path):
        # A table stored as one file: watch its folder for that file name.
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def first_decision_stream(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """First decision per entity maintained from the decision log read as a stream."""
    from alertwise.functions.lineage import work_path
    from alertwise.streaming import maintained as m
    base = work_dir or work_path(spark, "first_decision_stream")
    m.run_to_changelog(m.first_decision_updates(_stream(spark, base_dir, "decisions")),
                       f"{base}/changelog", f"{base}/checkpoint")
    return m.first_decision_table(spark, f"{base}/changelog", Tables(spark, base_dir)("decision_codes"))


def label_stream_lookup(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Per-payment label flags maintained from label rows read as a stream."""
    from alertwise.functions.lineage import work_path
    from alertwise.streaming import maintained as m
    base = work_dir or work_path(spark, "label_stream_lookup")
    m.run_to_changelog(m.label_updates(_stream(spark, base_dir, "payment_labels")),
                       f"{base}/changelog", f"{base}/checkpoint")
    return m.label_table(spark, f"{base}/changelog")


def sheet_precision_stream(spark: SparkSession, base_dir: str, as_of: dt.datetime = AS_OF,
                           work_dir: str | None = None) -> DataFrame:
    """Alert precision maintained from sheet rows read as a stream."""
    from alertwise.functions.lineage import work_path
    from alertwise.streaming import maintained as m
    base = work_dir or work_path(spark, "sheet_precision_stream")
    updates = m.precision_updates(_stream(spark, base_dir, "alert_sheet"), Tables(spark, base_dir)("payment_labels"),
                                  as_of)
    m.run_to_changelog(updates, f"{base}/changelog", f"{base}/checkpoint")
    return prec.precision_order(m.precision_table(spark, f"{base}/changelog"))
