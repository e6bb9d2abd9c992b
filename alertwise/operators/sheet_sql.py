"""Reference SQL (DuckDB) for the sheet ingest jobs at the usual run instant 2024-01-31 00:00:00."""

from alertwise.functions.sql_text import clean, parse_utc, split_names

# Rows of alert_sheet kept by ingest: cleaned id non-empty, added in the 30 days before the run.
SCOPED_SHEET_CTE = f"""
scoped AS (
  SELECT {clean('source_file')} AS source_file, row_no, {clean('payment_id')} AS payment_id,
         {clean('alert_codes')} AS alert_codes, {parse_utc('added_at')} AS added_at,
         {clean('reviewed')} AS reviewed, {clean('risk_status')} AS risk_status,
         {clean('date_reviewed')} AS date_reviewed
  FROM alert_sheet
  WHERE {clean('payment_id')} <> '' AND {parse_utc('added_at')} >= TIMESTAMP '2024-01-01 00:00:00'
)"""

# One URL per alert name from alert-cell hyperlinks (last single-name cell wins, else first multi-name cell).
ALERT_LINKS_CTE = f"""
linked AS (
  SELECT source_file, row_no, alert_url AS url, {split_names('alert_codes')} AS names
  FROM alert_sheet WHERE alert_url IS NOT NULL
),
per_name AS (
  SELECT source_file, row_no, url, len(names) = 1 AS single, unnest(names) AS alert FROM linked
),
confirmed AS (
  SELECT alert, url, true AS conf FROM (
    SELECT alert, url, row_number() OVER (PARTITION BY alert ORDER BY source_file DESC, row_no DESC) AS rn
    FROM per_name WHERE single) WHERE rn = 1
),
offered AS (
  SELECT alert, url FROM (
    SELECT alert, url, row_number() OVER (PARTITION BY alert ORDER BY source_file, row_no) AS rn
    FROM per_name WHERE NOT single) WHERE rn = 1
),
links AS (
  SELECT alert, coalesce(c.url, o.url) AS url, coalesce(c.conf, false) AS confirmed
  FROM confirmed c FULL JOIN offered o USING (alert)
)"""

UNIQUE_ALERTS_CTE = f"""
names AS (
  SELECT DISTINCT unnest({split_names('alert_codes')}) AS alert FROM scoped
)"""

SHEET_ADDED_AT_PARSE_SQL = f"""
SELECT source_file, row_no, added_at AS added_at_text, {parse_utc('added_at')} AS added_at
FROM alert_sheet
"""

SHEET_INGEST_SQL = f"""
WITH {SCOPED_SHEET_CTE}
SELECT * FROM scoped
"""

ALERT_LINKS_SQL = f"""
WITH {ALERT_LINKS_CTE}
SELECT alert, url, confirmed FROM links
"""

UNIQUE_ALERTS_SQL = f"""
WITH {SCOPED_SHEET_CTE}, {UNIQUE_ALERTS_CTE}
SELECT alert FROM names ORDER BY alert
"""

ALERTS_WITHOUT_LINK_SQL = f"""
WITH {SCOPED_SHEET_CTE}, {UNIQUE_ALERTS_CTE}, {ALERT_LINKS_CTE}
SELECT alert FROM names WHERE alert NOT IN (SELECT alert FROM links)
"""

INGEST_AUDIT_SQL = f"""
WITH {SCOPED_SHEET_CTE}, {UNIQUE_ALERTS_CTE}, {ALERT_LINKS_CTE},
classified AS (
  SELECT CASE WHEN {clean('payment_id')} = '' THEN 'without_id'
              WHEN {parse_utc('added_at')} IS NULL
                   OR {parse_utc('added_at')} < TIMESTAMP '2024-01-01 00:00:00' THEN 'out_of_scope'
              ELSE 'in_scope' END AS scope
  FROM alert_sheet
)
SELECT
  (SELECT count(*) FROM classified) AS rows_total,
  (SELECT count(*) FROM classified WHERE scope = 'without_id') AS rows_without_id,
  (SELECT count(*) FROM classified WHERE scope = 'out_of_scope') AS rows_out_of_scope,
  (SELECT count(*) FROM classified WHERE scope = 'in_scope') AS rows_in_scope,
  (SELECT count(*) FROM names) AS alert_names,
  (SELECT count(*) FROM links WHERE confirmed) AS confirmed_links,
  (SELECT count(*) FROM links WHERE NOT confirmed) AS fallback_links,
  (SELECT count(*) FROM names WHERE alert NOT IN (SELECT alert FROM links)) AS names_without_link
"""
