"""Reference SQL (DuckDB) for definition lookup, runnable alerts and slugs at the usual run instant."""

from alertwise.operators.labels_sql import LABELS_CTE
from alertwise.operators.precision_sql import PAIRS_CTE, PRECISION_CTE, QUALIFYING_CTE
from alertwise.operators.sheet_sql import ALERT_LINKS_CTE, SCOPED_SHEET_CTE, UNIQUE_ALERTS_CTE

DEFINITIONS_CTE = """
by_name AS (
  SELECT alert_name, url, sql_text FROM (
    SELECT alert_name, url, sql_text, row_number() OVER (PARTITION BY alert_name ORDER BY url) AS rn
    FROM alert_catalog) WHERE rn = 1
),
by_url AS (SELECT DISTINCT url, sql_text FROM alert_catalog),
defs AS (
  SELECT n.alert,
         CASE WHEN l.url IS NOT NULL THEN l.url ELSE bn.url END AS url,
         CASE WHEN l.url IS NOT NULL THEN bu.sql_text ELSE bn.sql_text END AS found_sql
  FROM names n LEFT JOIN links l USING (alert)
  LEFT JOIN by_url bu ON bu.url = l.url
  LEFT JOIN by_name bn ON bn.alert_name = n.alert
),
definitions AS (
  SELECT alert, url, coalesce(found_sql, 'Fail to fetch') AS sql_text,
         CASE WHEN found_sql IS NULL THEN 'missing' WHEN found_sql = 'Fail to fetch' THEN 'failed' ELSE 'ok' END
           AS status
  FROM defs
)"""

ALERT_DEFINITION_LOOKUP_SQL = f"""
WITH {SCOPED_SHEET_CTE}, {UNIQUE_ALERTS_CTE}, {ALERT_LINKS_CTE}, {DEFINITIONS_CTE}
SELECT alert, url, sql_text, status FROM definitions ORDER BY alert
"""

RUNNABLE_ALERTS_SQL = f"""
WITH {SCOPED_SHEET_CTE}, {UNIQUE_ALERTS_CTE}, {ALERT_LINKS_CTE}, {DEFINITIONS_CTE}, {LABELS_CTE}, {PAIRS_CTE},
{PRECISION_CTE}, {QUALIFYING_CTE}
SELECT d.alert, d.url, d.sql_text FROM definitions d JOIN qualifying q USING (alert)
WHERE d.status = 'ok' ORDER BY d.alert
"""

ALERT_SLUGS_SQL = f"""
WITH {SCOPED_SHEET_CTE}, {UNIQUE_ALERTS_CTE},
all_names AS (SELECT alert_name AS alert FROM alert_catalog UNION SELECT alert FROM names),
slugged AS (SELECT alert, lower(regexp_replace(alert, '[^A-Za-z0-9]', '_', 'g')) AS slug FROM all_names)
SELECT alert, slug, count(*) OVER (PARTITION BY slug) > 1 AS shared_slug FROM slugged ORDER BY alert
"""
