"""DuckDB reference queries for the ``features`` jobs."""

from sessioncast.plans.cleaning_sql import CLEANED_CTE
from sessioncast.plans.inputs_sql import SESSIONS_CTE

_NORMALIZED_KEYWORD = r"regexp_replace(lower(keyword), '[\t-\r\x{85}\p{Z}]', '', 'g')"
_KEYWORD_GROUP = f"""
CASE WHEN keyword IS NULL OR lower(keyword) = 'nan' THEN 'nan'
     WHEN regexp_matches({_NORMALIZED_KEYWORD}, 'provided') THEN 'not_provided'
     WHEN regexp_matches({_NORMALIZED_KEYWORD}, 'yo|tub') THEN 'youtube'
     WHEN regexp_matches({_NORMALIZED_KEYWORD}, 'goo|gle') THEN 'google' ELSE 'other' END"""


def _window_aggregate(key: str, statistic: str, measure: str) -> str:
    function = {"mean": "avg", "var": "var_samp"}.get(statistic, statistic)
    expr = f"{function}({measure}) OVER (PARTITION BY split, {key})"
    return f"CASE WHEN {key} IS NOT NULL THEN {f'coalesce({expr}, 0)' if statistic == 'sum' else expr} END"


STATIC_FEATURES_CTE = f"""
{SESSIONS_CTE}, {CLEANED_CTE}, static_features AS (
    SELECT split, row_id, year(date)::INTEGER AS year, quarter(date)::INTEGER AS quarter, month(date)::INTEGER AS month,
           day(date)::INTEGER AS day, (isodow(date) - 1)::INTEGER AS weekday, weekofyear(date)::INTEGER AS weekofyear,
           day(date) = 1 AS is_month_start, date = last_day(date) AS is_month_end,
           is_month_start AND month(date) % 3 = 1 AS is_quarter_start,
           is_month_end AND month(date) % 3 = 0 AS is_quarter_end,
           is_month_start AND month(date) = 1 AS is_year_start, is_month_end AND month(date) = 12 AS is_year_end,
           hour(started)::INTEGER AS hour, minute(started)::INTEGER AS minute,
           count(DISTINCT full_visitor_id) OVER (PARTITION BY month(date)) AS month_unique_user_count,
           count(DISTINCT full_visitor_id) OVER (PARTITION BY day(date)) AS day_unique_user_count,
           count(DISTINCT full_visitor_id) OVER (PARTITION BY isodow(date)) AS weekday_unique_user_count,
           (visit_id <> visit_start_time)::DOUBLE AS diff_visit_id_time, {_KEYWORD_GROUP} AS keyword_group,
           browser || '_' || device_category AS browser_category, browser || '_' || operating_system AS browser_os,
           source || '_' || country AS source_country,
           CASE WHEN visit_number >= 0 THEN ln(1 + visit_number::DOUBLE) END AS log_visit_number,
           ln(1 + hits) AS log_hits, ln(1 + pageviews) AS log_pageviews,
           visit_number / (pageviews + 1) AS page_hits_ratio
    FROM (SELECT *, strptime(visit_date::VARCHAR, '%Y%m%d')::DATE AS date,
                 make_timestamp(visit_start_time * 1000000) AS started FROM cleaned)
)"""

STATIC_FEATURES_SQL = f"WITH {STATIC_FEATURES_CTE} SELECT * FROM static_features"

_GROUP_FEATURES = [
    *[
        f"{_window_aggregate(key, 'count', 'DISTINCT full_visitor_id')} AS {unit}_unique_user_count"
        for unit, key in (
            ("month", "month(date)"),
            ("day", "day(date)"),
            ("weekday", "isodow(date)"),
        )
    ],
    f"{_window_aggregate('day(date)', 'var', 'log_hits')} AS var_hits_per_day",
    *[
        f"{_window_aggregate('day(date)', stat, f'log_{measure}')} AS {stat}_{measure}_per_day"
        for measure in ("hits", "pageviews")
        for stat in ("mean", "sum", "max", "min")
    ],
    *[
        f"{_window_aggregate('network_domain', stat, f'log_{measure}')} AS {stat}_{measure}_per_network_domain"
        for measure in ("pageviews", "hits")
        for stat in ("sum", "count", "mean", "max")
    ],
    *[
        f"{_window_aggregate('medium', stat, 'log_hits')} AS medium_hits_{stat}"
        for stat in ("mean", "max", "min", "sum", "var")
    ],
]

PER_SPLIT_FEATURES_SQL = f"""
WITH {SESSIONS_CTE}, measured AS (
    SELECT *, ln(1 + hits) AS log_hits, ln(1 + coalesce(pageviews, 0)) AS log_pageviews FROM sessions
)
SELECT split, row_id, log_hits, log_pageviews, campaign || '_' || medium AS campaign_medium,
       {", ".join(_GROUP_FEATURES)}
FROM measured
"""

KEYWORD_GROUPS_SQL = f"""
WITH {SESSIONS_CTE}
SELECT keyword, {_KEYWORD_GROUP} AS keyword_group,
       count(*) FILTER (split = 'train') AS train_rows, count(*) FILTER (split = 'test') AS test_rows
FROM (SELECT split, coalesce(keyword, 'nan') AS keyword FROM sessions) GROUP BY keyword
"""

TRAIN_FITTED_VISITOR_COUNTS_SQL = f"""
WITH {SESSIONS_CTE},
months AS (SELECT month(date) AS key, count(DISTINCT full_visitor_id) AS visitors FROM train GROUP BY key),
days AS (SELECT day(date) AS key, count(DISTINCT full_visitor_id) AS visitors FROM train GROUP BY key),
weekdays AS (SELECT isodow(date) AS key, count(DISTINCT full_visitor_id) AS visitors FROM train GROUP BY key)
SELECT row_id, months.visitors AS month_unique_user_count, days.visitors AS day_unique_user_count,
       weekdays.visitors AS weekday_unique_user_count
FROM test LEFT JOIN months ON months.key = month(date) LEFT JOIN days ON days.key = day(date)
     LEFT JOIN weekdays ON weekdays.key = isodow(date)
"""
