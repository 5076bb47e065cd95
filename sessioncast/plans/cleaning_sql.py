"""DuckDB SQL equivalents of the ``cleaning`` jobs."""

from sessioncast.plans.inputs_sql import SESSIONS_CTE

_JSON_COLUMNS = ("device", "geo_network", "totals", "traffic_source")
_REQUIRED_COLUMNS = ("visit_id", "visit_number", "visit_start_time", *_JSON_COLUMNS)
_DIGITS_PATTERN = "'[0-9]{1,18}'"
_NUMERIC_TEXT_COLUMNS = {
    "hits": "hits_text",
    "pageviews": "pageviews_text",
    "transactionRevenue": "revenue_text",
}

# Each check is a tuple of (column, problem, invalid value, failure condition).
_CHECKS = [
    *[(name, "missing", "NULL", f"{name} IS NULL") for name in _REQUIRED_COLUMNS],
    (
        "totals.hits",
        "missing",
        "NULL",
        "totals_object IS NOT NULL AND hits_text IS NULL",
    ),
    *[
        (
            column,
            "bad_json",
            column,
            f"{column} IS NOT NULL AND {column}_object IS NULL",
        )
        for column in _JSON_COLUMNS
    ],
    *[
        (
            f"totals.{key}",
            "bad_number",
            column,
            f"{column} NOT SIMILAR TO {_DIGITS_PATTERN}",
        )
        for key, column in _NUMERIC_TEXT_COLUMNS.items()
    ],
    ("visit_date", "bad_date", "visit_date", "date IS NULL"),
]

SESSION_VALIDATION_SQL = f"WITH {SESSIONS_CTE} " + " UNION ALL ".join(
    f"SELECT split, row_id, '{column}' AS column_name, '{problem}' AS problem, {value}::VARCHAR AS raw_value"
    f" FROM sessions WHERE {condition}"
    for column, problem, value, condition in _CHECKS
)

CLEANED_CTE = f"""
cleaned AS (
    SELECT split, row_id, session_id, full_visitor_id, visit_id, visit_number, visit_start_time, visit_date,
           channel_grouping, browser, operating_system, device_category, is_mobile, continent, sub_continent,
           country, region, metro, city, network_domain, hits, coalesce(pageviews, 0) AS pageviews,
           coalesce(bounces, '0') AS bounces, coalesce(new_visits, '0') AS new_visits,
           CASE WHEN split = 'train' THEN revenue END AS transaction_revenue,
           campaign, source, medium, keyword, referral_path, ad_content,
           coalesce(is_true_direct, false) AS is_true_direct, page, slot, ad_network_type, gcl_id,
           coalesce(is_video_ad, true) AS is_video_ad
    FROM sessions WHERE ({" OR ".join(f"({check[-1]})" for check in _CHECKS)}) IS NOT TRUE
)"""

CLEAN_SESSIONS_SQL = f"WITH {SESSIONS_CTE}, {CLEANED_CTE} SELECT * FROM cleaned"
