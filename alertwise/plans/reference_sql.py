"""Reference SQL of each job that SQL can state, keyed by job name (DuckDB dialect)."""

from alertwise.operators import definitions_sql as d
from alertwise.operators import features_sql as f
from alertwise.operators import incremental_sql as i
from alertwise.operators import labels_sql as lb
from alertwise.operators import mapping_sql as m
from alertwise.operators import precision_sql as p
from alertwise.operators import sheet_sql as s

REFERENCE_SQL = {
    "sheet_added_at_parse": s.SHEET_ADDED_AT_PARSE_SQL,
    "sheet_ingest": s.SHEET_INGEST_SQL,
    "alert_links": s.ALERT_LINKS_SQL,
    "unique_alerts": s.UNIQUE_ALERTS_SQL,
    "alerts_without_link": s.ALERTS_WITHOUT_LINK_SQL,
    "ingest_audit": s.INGEST_AUDIT_SQL,
    "label_lookup": lb.LABEL_LOOKUP_SQL,
    "label_audit": lb.LABEL_AUDIT_SQL,
    "alert_pairs": p.ALERT_PAIRS_SQL,
    "alert_precision": p.ALERT_PRECISION_SQL,
    "sheet_precision_stream": p.ALERT_PRECISION_SQL,
    "window_coverage": p.WINDOW_COVERAGE_SQL,
    "qualifying_alerts": p.QUALIFYING_ALERTS_SQL,
    "precision_leaderboard": p.PRECISION_LEADERBOARD_SQL,
    "precision_backfill": p.PRECISION_BACKFILL_SQL,
    "precision_trend": p.PRECISION_TREND_SQL,
    "alert_definition_lookup": d.ALERT_DEFINITION_LOOKUP_SQL,
    "runnable_alerts": d.RUNNABLE_ALERTS_SQL,
    "alert_slugs": d.ALERT_SLUGS_SQL,
    "first_decision": i.FIRST_DECISION_SQL,
    "first_decision_stream": i.FIRST_DECISION_SQL,
    "routing_number_normalize": f.ROUTING_NUMBER_NORMALIZE_SQL,
    "model_feature_extract": f.MODEL_FEATURE_EXTRACT_SQL,
    "routing_bad_org_rate": f.ROUTING_BAD_ORG_RATE_SQL,
    "org_grouped_alert_hits": f.ORG_GROUPED_ALERT_HITS_SQL,
    "label_stream_lookup": f.LABEL_STREAM_LOOKUP_SQL,
    "feature_mapping": m.FEATURE_MAPPING_SQL,
    "absolute_date_flags": m.ABSOLUTE_DATE_FLAGS_SQL,
    "feature_suggestions": m.FEATURE_SUGGESTIONS_SQL,
    "condition_tree_paths": m.CONDITION_TREE_PATHS_SQL,
}
