"""Reference SQL (DuckDB) for pairs, precision and window statistics at the usual run instant."""

from alertwise.functions.sql_text import clean, is_fraud_status, is_reviewed, parse_utc, split_names
from alertwise.operators.labels_sql import LABELS_CTE
from alertwise.operators.sheet_sql import SCOPED_SHEET_CTE

WINDOWS_CTE = """
windows AS (
  SELECT * FROM (VALUES ('1d', 1, 0), ('3d', 3, 1), ('1w', 7, 2), ('2w', 14, 3), ('1m', 30, 4))
    AS w(time_window, days, ord)
)"""

PAIRS_CTE = f"""
pairs AS (
  SELECT s.source_file, s.row_no, s.payment_id, unnest({split_names('s.alert_codes')}) AS alert, s.added_at,
         coalesce(l.is_fraud, false) OR {is_fraud_status('s.risk_status')} AS is_fraud
  FROM scoped s LEFT JOIN looked l USING (payment_id)
  WHERE {is_reviewed('s.reviewed')}
)"""

PRECISION_CTE = f"""
{WINDOWS_CTE},
prec AS (
  SELECT w.time_window, p.alert, count(*) AS total_payments, count(*) FILTER (WHERE p.is_fraud) AS fraud_payments,
         round_even(count(*) FILTER (WHERE p.is_fraud)::DOUBLE / count(*) * 100, 2) AS precision_pct, min(w.ord) AS ord
  FROM pairs p JOIN windows w ON p.added_at >= TIMESTAMP '2024-01-31 00:00:00' - to_days(w.days)
  GROUP BY w.time_window, p.alert
)"""

ALERT_PAIRS_SQL = f"""
WITH {SCOPED_SHEET_CTE}, {LABELS_CTE}, {PAIRS_CTE}
SELECT * FROM pairs
"""

ALERT_PRECISION_SQL = f"""
WITH {SCOPED_SHEET_CTE}, {LABELS_CTE}, {PAIRS_CTE}, {PRECISION_CTE}
SELECT time_window, alert, total_payments, fraud_payments, precision_pct FROM prec ORDER BY ord, alert
"""

WINDOW_COVERAGE_SQL = f"""
WITH {SCOPED_SHEET_CTE}, {LABELS_CTE}, {PAIRS_CTE}, {WINDOWS_CTE}
SELECT w.time_window, count(DISTINCT p.alert) AS alerts, count(p.alert) AS pairs
FROM windows w LEFT JOIN pairs p ON p.added_at >= TIMESTAMP '2024-01-31 00:00:00' - to_days(w.days)
GROUP BY w.time_window, w.ord ORDER BY w.ord
"""

QUALIFYING_CTE = """
qualifying AS (
  SELECT alert, max(precision_pct) AS max_precision_pct FROM prec GROUP BY alert
  HAVING bool_or(precision_pct >= 10.0)
)"""

QUALIFYING_ALERTS_SQL = f"""
WITH {SCOPED_SHEET_CTE}, {LABELS_CTE}, {PAIRS_CTE}, {PRECISION_CTE}, {QUALIFYING_CTE}
SELECT alert, max_precision_pct FROM qualifying
"""

PRECISION_LEADERBOARD_SQL = f"""
WITH {SCOPED_SHEET_CTE}, {LABELS_CTE}, {PAIRS_CTE}, {PRECISION_CTE}, {QUALIFYING_CTE}
SELECT alert, max_precision_pct,
       CAST(row_number() OVER (ORDER BY max_precision_pct DESC, alert) AS INTEGER) AS rank
FROM qualifying ORDER BY rank
"""

# Every run date d in [2023-12-01, 2024-01-31] on the rows added before d.
PRECISION_BACKFILL_SQL = f"""
WITH {WINDOWS_CTE},
rows AS (
  SELECT source_file, row_no, {clean('payment_id')} AS payment_id, {clean('alert_codes')} AS alert_codes,
         {parse_utc('added_at')} AS added_at, {clean('reviewed')} AS reviewed, {clean('risk_status')} AS risk_status
  FROM alert_sheet
),
dates AS (SELECT CAST(d AS TIMESTAMP) AS run_ts FROM range(TIMESTAMP '2023-12-01', TIMESTAMP '2024-02-01',
                                                          INTERVAL 1 DAY) t(d)),
scoped AS (
  SELECT d.run_ts, r.* FROM rows r JOIN dates d
    ON r.added_at < d.run_ts AND r.added_at >= d.run_ts - to_days(30) AND r.payment_id <> ''
),
flags AS (
  SELECT payment_id, bool_or(is_fraud) AS is_fraud FROM payment_labels
  WHERE payment_id IN (SELECT payment_id FROM scoped) GROUP BY payment_id
),
pairs AS (
  SELECT s.run_ts, unnest({split_names('s.alert_codes')}) AS alert, s.added_at,
         coalesce(f.is_fraud, false) OR {is_fraud_status('s.risk_status')} AS is_fraud
  FROM scoped s LEFT JOIN flags f USING (payment_id) WHERE {is_reviewed('s.reviewed')}
)
SELECT CAST(p.run_ts AS DATE) AS run_date, w.time_window, p.alert, count(*) AS total_payments,
       count(*) FILTER (WHERE p.is_fraud) AS fraud_payments,
       round_even(count(*) FILTER (WHERE p.is_fraud)::DOUBLE / count(*) * 100, 2) AS precision_pct
FROM pairs p JOIN windows w ON p.added_at >= p.run_ts - to_days(w.days)
GROUP BY p.run_ts, w.time_window, p.alert
"""

# Backfilled precision beside the previous run that has a row for the same alert and window.
PRECISION_TREND_SQL = f"""
SELECT run_date, time_window, alert, total_payments, fraud_payments, precision_pct,
       lag(run_date) OVER w AS previous_run_date,
       lag(precision_pct) OVER w AS previous_precision_pct,
       round_even(precision_pct - lag(precision_pct) OVER w, 2) AS change_pct
FROM ({PRECISION_BACKFILL_SQL}) b
WINDOW w AS (PARTITION BY alert, time_window ORDER BY run_date)
"""
