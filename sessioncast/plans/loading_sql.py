"""DuckDB reference queries for the ``loading`` jobs."""

from sessioncast.plans.inputs_sql import SESSIONS_CTE

SPLIT_AT_DATE_SQL = f"""
WITH {SESSIONS_CTE}
SELECT row_id, full_visitor_id, date AS session_date,
       CASE WHEN date <= DATE '2017-05-31' THEN 'dev' WHEN date IS NOT NULL THEN 'valid' END AS subset
FROM train
"""

SESSIONS_IN_DATE_ORDER_SQL = """
SELECT row_id, visit_date, row_number() OVER (ORDER BY visit_date, row_id) AS sort_position FROM train_sessions
"""

FIRST_ROWS_EXTRACT_SQL = "SELECT * FROM train_sessions ORDER BY row_id LIMIT 500"

REVENUE_TARGETS_SQL = f"""
WITH {SESSIONS_CTE}
SELECT row_id, full_visitor_id, revenue, y AS log_revenue, (revenue > 0)::INTEGER AS purchased FROM train
"""
