"""DuckDB reference queries for the ``late_sessions`` jobs."""

from sessioncast.plans.inputs_sql import build_sessions_cte

_VERSIONS_CTE = """
exported AS (
    SELECT * FROM train_sessions
    QUALIFY row_number() OVER (PARTITION BY session_id, visit_date ORDER BY row_id DESC) = 1
), delivered AS (
    SELECT * FROM late_sessions
    QUALIFY row_number() OVER (PARTITION BY session_id, visit_date ORDER BY delivered_at DESC, update_id DESC) = 1
), current_versions AS (
    SELECT delivered.*, CASE WHEN row_id IS NULL THEN 'inserted' ELSE 'updated' END AS change_type
    FROM delivered LEFT JOIN exported USING (session_id, visit_date)
    UNION ALL BY NAME
    SELECT *, 'kept' AS change_type FROM exported ANTI JOIN delivered USING (session_id, visit_date)
)"""

UPSERT_LATE_SESSIONS_SQL = f"""
WITH {_VERSIONS_CTE}
SELECT session_id, visit_date, change_type, update_id, full_visitor_id, visit_id, visit_number, visit_start_time,
       channel_grouping, device, geo_network, totals, traffic_source
FROM current_versions
"""

_OLD_AND_NEW_SESSIONS_QUERY = "SELECT 'old' AS split, * FROM exported UNION ALL BY NAME SELECT 'new' AS split, * FROM current_versions"

REFRESH_TARGET_STATS_SQL = f"""
WITH {_VERSIONS_CTE}, {build_sessions_cte(_OLD_AND_NEW_SESSIONS_QUERY)}
SELECT network_domain, count(*) FILTER (split = 'old') AS old_sessions, avg(y) FILTER (split = 'old') AS old_mean_y,
       count(*) FILTER (split = 'new') AS new_sessions, avg(y) FILTER (split = 'new') AS new_mean_y
FROM sessions WHERE network_domain IS NOT NULL GROUP BY network_domain
"""
