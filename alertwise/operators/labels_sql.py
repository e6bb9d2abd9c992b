"""Reference SQL (DuckDB) for label lookup and label audit at the usual run instant."""

from alertwise.functions.sql_text import is_fraud_status, is_reviewed
from alertwise.operators.sheet_sql import SCOPED_SHEET_CTE

# Distinct scoped ids with bool_or flags; ids without a label row are clean.
LABELS_CTE = """
ids AS (SELECT DISTINCT payment_id FROM scoped),
flags AS (
  SELECT payment_id, bool_or(is_fraud) AS is_fraud, bool_or(is_bad) AS is_bad
  FROM payment_labels WHERE payment_id IN (SELECT payment_id FROM ids) GROUP BY payment_id
),
looked AS (
  SELECT i.payment_id, coalesce(f.is_fraud, false) AS is_fraud, coalesce(f.is_bad, false) AS is_bad,
         f.payment_id IS NOT NULL AS has_label
  FROM ids i LEFT JOIN flags f USING (payment_id)
)"""

LABEL_LOOKUP_SQL = f"""
WITH {SCOPED_SHEET_CTE}, {LABELS_CTE}
SELECT payment_id, is_fraud, is_bad FROM looked
"""

LABEL_AUDIT_SQL = f"""
WITH {SCOPED_SHEET_CTE}, {LABELS_CTE},
rows AS (SELECT s.*, l.is_fraud AS label FROM scoped s LEFT JOIN looked l USING (payment_id))
SELECT
  (SELECT count(*) FROM looked WHERE NOT has_label) AS ids_without_label,
  (SELECT count(*) FROM rows WHERE label) AS label_fraud_rows,
  (SELECT count(*) FROM rows WHERE NOT coalesce(label, false) AND {is_fraud_status('risk_status')})
    AS sheet_only_fraud_rows,
  (SELECT count(*) FROM rows) AS rows_before,
  (SELECT count(*) FROM rows WHERE {is_reviewed('reviewed')}) AS rows_after
"""
