"""Reference SQL (DuckDB) for feature mapping, date flags, suggestions and condition tree paths."""

FEATURE_MAPPING_CTE = """
leaves AS (SELECT DISTINCT alert_name, node_id, table_alias, column_name FROM alert_conditions
           WHERE node_type = 'leaf'),
mapping AS (
  SELECT l.alert_name, l.node_id, l.table_alias, l.column_name,
         min(c.feature) FILTER (WHERE c.verdict = 'mapped' AND c.feature IS NOT NULL) AS feature,
         arg_min(c.value_type, c.feature) FILTER (WHERE c.verdict = 'mapped' AND c.feature IS NOT NULL)
           AS value_type,
         coalesce(bool_or(c.verdict = 'skipped'), false) AS any_skipped
  FROM leaves l LEFT JOIN feature_catalog c ON c.table_alias = l.table_alias AND c.column_name = l.column_name
  GROUP BY ALL
),
mapped AS (
  SELECT alert_name, node_id, table_alias, column_name, feature, value_type,
         CASE WHEN feature IS NOT NULL THEN 'mapped' WHEN any_skipped THEN 'skipped' ELSE 'unmapped' END AS status
  FROM mapping
)"""

FEATURE_MAPPING_SQL = f"""
WITH {FEATURE_MAPPING_CTE}
SELECT * FROM mapped ORDER BY alert_name, node_id
"""

ABSOLUTE_DATE_FLAGS_SQL = """
WITH ops AS (
  SELECT DISTINCT alert_name, node_id, table_alias, column_name, sql_operator, unnest(operands) AS operand
  FROM alert_conditions WHERE node_type = 'leaf'
)
SELECT DISTINCT alert_name, node_id, table_alias, column_name, sql_operator,
       try_cast(operand AS DATE) AS literal_date,
       CAST(try_cast(operand AS DATE) - DATE '2024-01-31' AS INTEGER) AS days_offset, 'flag' AS action
FROM ops
WHERE regexp_full_match(operand, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(operand AS DATE) IS NOT NULL
"""

FEATURE_SUGGESTIONS_SQL = f"""
WITH {FEATURE_MAPPING_CTE},
kw AS (
  SELECT DISTINCT alert_name, node_id, column_name, k FROM (
    SELECT alert_name, node_id, column_name,
           unnest(list_concat([lower(column_name)],
                              list_filter(string_split(lower(column_name), '_'), lambda p: length(p) >= 4))) AS k
    FROM mapped WHERE status = 'unmapped')
),
feats AS (SELECT DISTINCT feature FROM feature_catalog WHERE feature IS NOT NULL)
SELECT DISTINCT kw.alert_name, kw.node_id, kw.column_name, f.feature
FROM kw JOIN feats f ON contains(lower(f.feature), kw.k)
"""

CONDITION_TREE_PATHS_SQL = """
WITH RECURSIVE nodes AS (
  SELECT DISTINCT alert_name, node_id, parent_id, coalesce(negated, false) AS negated FROM alert_conditions
),
walk AS (
  SELECT alert_name, node_id, [node_id] AS path, CAST(negated AS INTEGER) AS negs
  FROM nodes WHERE parent_id IS NULL
  UNION ALL
  SELECT n.alert_name, n.node_id, list_append(w.path, n.node_id), w.negs + CAST(n.negated AS INTEGER)
  FROM walk w JOIN nodes n ON n.alert_name = w.alert_name AND n.parent_id = w.node_id
  WHERE NOT list_contains(w.path, n.node_id)
)
SELECT n.alert_name, n.node_id, w.path, CAST(len(w.path) - 1 AS INTEGER) AS depth,
       CAST(coalesce(w.negs, 0) AS INTEGER) AS negations,
       CASE WHEN w.path IS NOT NULL THEN w.negs % 2 = 1 END AS effective_negated
FROM nodes n LEFT JOIN walk w USING (alert_name, node_id)
ORDER BY n.alert_name, n.node_id
"""
