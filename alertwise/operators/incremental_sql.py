"""Reference SQL (DuckDB) for the first decision of every entity."""

FIRST_DECISION_CTE = """
first AS (
  SELECT entity_id, decision_id, decision, source, code_id, created_at FROM (
    SELECT *, row_number() OVER (PARTITION BY entity_id
                                 ORDER BY created_at ASC NULLS LAST, code_id ASC NULLS LAST, source, decision,
                                          decision_id) AS rn
    FROM decisions) WHERE rn = 1
)"""

FIRST_DECISION_SQL = f"""
WITH {FIRST_DECISION_CTE}
SELECT f.entity_id, f.decision_id, f.decision, f.source, f.code_id, f.created_at, c.subcategory
FROM first f LEFT JOIN decision_codes c USING (code_id)
"""
