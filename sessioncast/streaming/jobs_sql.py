"""DuckDB SQL for the expected output of each streaming job once all files have been processed."""

from sessioncast.plans.cleaning_sql import CLEANED_CTE
from sessioncast.plans.inputs_sql import SESSIONS_CTE, build_sessions_cte

STREAM_CLEAN_SESSIONS_SQL = f"""
WITH {build_sessions_cte("SELECT DISTINCT 'train' AS split, update_id AS row_id, * FROM late_sessions")}, {CLEANED_CTE}
SELECT row_id AS update_id, session_id, full_visitor_id, visit_date, browser, country, network_domain, source, medium,
       keyword, hits, pageviews, transaction_revenue, bounces, new_visits, is_video_ad, is_true_direct
FROM cleaned
"""

STREAM_CALENDAR_VISITORS_SQL = f"""
WITH {SESSIONS_CTE}, units AS (
    SELECT full_visitor_id, unnest(['month', 'day', 'weekday']) AS unit,
           unnest([month(date), day(date), isodow(date) - 1])::INTEGER AS unit_value
    FROM train WHERE date IS NOT NULL
)
SELECT unit, unit_value, count(*) AS sessions, count(DISTINCT full_visitor_id) AS visitors FROM units GROUP BY ALL
"""

STREAM_DOMAIN_STATS_SQL = f"""
WITH {SESSIONS_CTE}, measured AS (
    SELECT network_domain, ln(1 + hits) AS hits, ln(1 + coalesce(pageviews, 0)) AS pageviews FROM train
)
SELECT network_domain, count(hits) AS count_hits, coalesce(sum(hits), 0) AS sum_hits, avg(hits) AS mean_hits,
       max(hits) AS max_hits, count(pageviews) AS count_pageviews, sum(pageviews) AS sum_pageviews,
       avg(pageviews) AS mean_pageviews, max(pageviews) AS max_pageviews
FROM measured WHERE network_domain IS NOT NULL GROUP BY network_domain
"""

STREAM_VISITOR_FORECAST_SQL = f"""
WITH {SESSIONS_CTE}, codes AS (
    SELECT source, country, avg(y) AS code FROM train WHERE source IS NOT NULL AND country IS NOT NULL GROUP BY ALL
)
SELECT full_visitor_id, count(*) AS sessions, count(*) - count(code) AS fallback_sessions,
       ln(1 + sum(exp(coalesce(code, (SELECT avg(code) FROM codes), 0)) - 1)) AS predicted_log_revenue
FROM test LEFT JOIN codes USING (source, country) GROUP BY full_visitor_id
"""
