"""Reference SQL (DuckDB) for routing numbers, model outputs and the grouped high-score alert."""

from alertwise.functions.sql_text import strip

_NORMALIZED = (f"CASE WHEN regexp_full_match({strip('routing_number')}, '[0-9]{{1,9}}') "
               f"THEN lpad({strip('routing_number')}, 9, '0') END")

ROUTING_NUMBER_NORMALIZE_SQL = f"""
WITH dm AS (
  SELECT delivery_method_id, routing_number, {_NORMALIZED} AS normalized_routing_number
  FROM delivery_methods WHERE routing_number IS NOT NULL
)
SELECT dm.delivery_method_id, dm.routing_number, dm.normalized_routing_number,
       rr.routing_number IS NOT NULL AS in_risk_table, rr.risk_category
FROM dm LEFT JOIN routing_risk rr ON rr.routing_number = dm.normalized_routing_number
"""


def _typed(path: str, kind: str) -> str:
    t = f"json_type(CASE WHEN json_valid(model_result) THEN model_result END, '{path}')"
    v = f"json_extract(CASE WHEN json_valid(model_result) THEN model_result END, '{path}')"
    if kind == "double":
        return f"CASE WHEN {t} IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST({v} AS DOUBLE) END"
    if kind == "int":
        return f"CASE WHEN {t} IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(CAST({v} AS VARCHAR) AS INTEGER) END"
    if kind == "string":
        return f"CASE WHEN {t} = 'VARCHAR' THEN json_extract_string({v}, '$') END"
    return f"CASE WHEN {t} = 'BOOLEAN' THEN CAST({v} AS BOOLEAN) END"


MODEL_FEATURE_EXTRACT_SQL = f"""
SELECT payment_id, created_at,
       {_typed('$.score', 'double')} AS score,
       {_typed('$.model', 'string')} AS model,
       {_typed('$.features.payorIpNetworkScore', 'int')} AS payor_ip_network_score,
       {_typed('$.features.payorIpIdentityScore', 'int')} AS payor_ip_identity_score,
       {_typed('$.features.payorIpIsProxy', 'boolean')} AS payor_ip_is_proxy,
       {_typed('$.features.emailDomainAgeDays', 'int')} AS email_domain_age_days
FROM model_results
"""

ROUTING_BAD_ORG_RATE_SQL = f"""
WITH p AS (
  SELECT p.org_id, {_NORMALIZED.replace('routing_number', 'dm.routing_number')} AS routing_number
  FROM payments p JOIN delivery_methods dm USING (delivery_method_id)
  WHERE p.created_at >= TIMESTAMP '2024-01-31 00:00:00' - to_days(180) AND p.created_at < TIMESTAMP '2024-01-31 00:00:00'
),
pairs AS (SELECT DISTINCT routing_number, org_id FROM p WHERE routing_number IS NOT NULL),
j AS (
  SELECT pairs.routing_number, pairs.org_id,
         coalesce(lower({strip('o.decision_label')}) IN ('fraud', 'ato', 'abuse'), false) AS bad
  FROM pairs LEFT JOIN organizations o USING (org_id)
)
SELECT routing_number, count(*) AS orgs, count(*) FILTER (WHERE bad) AS bad_orgs,
       count(*) FILTER (WHERE bad)::DOUBLE / count(*) AS bad_org_rate
FROM j GROUP BY routing_number ORDER BY routing_number
"""

TIMEFRAMES_CTE = """
timeframes AS (
  SELECT * FROM (VALUES ('last_2w', TIMESTAMP '2024-01-17 00:00:00', TIMESTAMP '9999-12-31 00:00:00'),
                        ('mature_90_30', TIMESTAMP '2023-11-02 00:00:00', TIMESTAMP '2024-01-01 00:00:00'))
    AS t(timeframe, lo, hi)
)"""

_SCORE = ("CASE WHEN json_valid(model_result) AND json_type(model_result, '$.score') IN ('DOUBLE', 'UBIGINT', "
          "'BIGINT') THEN CAST(json_extract(model_result, '$.score') AS DOUBLE) END")

ORG_GROUPED_ALERT_HITS_SQL = f"""
WITH {TIMEFRAMES_CTE},
pays AS (SELECT t.timeframe, p.payment_id, p.org_id FROM payments p JOIN timeframes t
         ON p.created_at >= t.lo AND p.created_at <= t.hi),
scored AS (SELECT DISTINCT t.timeframe, m.payment_id FROM model_results m JOIN timeframes t
           ON m.created_at >= t.lo AND m.created_at <= t.hi WHERE {_SCORE} >= 0.8),
cands AS (SELECT p.* FROM pays p JOIN scored s USING (timeframe, payment_id))
SELECT 'Org Max Score Daily' AS alert_name, timeframe, org_id, max(payment_id) AS payment_id
FROM cands GROUP BY timeframe, org_id
"""

LABEL_STREAM_LOOKUP_SQL = """
SELECT payment_id, coalesce(bool_or(is_fraud), false) AS is_fraud, coalesce(bool_or(is_bad), false) AS is_bad,
       count(*) AS label_rows
FROM payment_labels GROUP BY payment_id ORDER BY payment_id
"""
