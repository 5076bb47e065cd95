"""DuckDB common table expressions (CTEs) that parse the raw sessions.

The ``*_sql`` modules are reference implementations of the corresponding jobs, written for clarity rather
than scale. They share no logic with the jobs, and the tests compare the results of the two.
"""

_JSON_COLUMNS = ("device", "geo_network", "totals", "traffic_source")
_TEXT_FIELDS = {
    "browser": "device.browser",
    "operating_system": "device.operatingSystem",
    "device_category": "device.deviceCategory",
    "continent": "geo_network.continent",
    "sub_continent": "geo_network.subContinent",
    "country": "geo_network.country",
    "region": "geo_network.region",
    "metro": "geo_network.metro",
    "city": "geo_network.city",
    "network_domain": "geo_network.networkDomain",
    "hits_text": "totals.hits",
    "pageviews_text": "totals.pageviews",
    "revenue_text": "totals.transactionRevenue",
    "bounces": "totals.bounces",
    "new_visits": "totals.newVisits",
    "campaign": "traffic_source.campaign",
    "source": "traffic_source.source",
    "medium": "traffic_source.medium",
    "keyword": "traffic_source.keyword",
    "referral_path": "traffic_source.referralPath",
    "ad_content": "traffic_source.adContent",
    "page": "traffic_source.adwordsClickInfo.page",
    "slot": "traffic_source.adwordsClickInfo.slot",
    "ad_network_type": "traffic_source.adwordsClickInfo.adNetworkType",
    "gcl_id": "traffic_source.adwordsClickInfo.gclId",
}
_FLAG_FIELDS = {
    "is_mobile": "device.isMobile",
    "is_true_direct": "traffic_source.isTrueDirect",
    "is_video_ad": "traffic_source.adwordsClickInfo.isVideoAd",
}


def _json_field_expr(function: str, path: str) -> str:
    column, field_path = path.split(".", 1)
    return f"{function}({column}_object, '$.{field_path}')"


def _parse_count(expr: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({expr}, '[0-9]{{1,18}}') THEN {expr}::BIGINT END"
    )


def hash_fold(key: str, num_folds: int) -> str:
    return f"(('0x' || left(md5('2601:' || {key}), 8))::BIGINT % {num_folds})::INTEGER"


def finite_or_null(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def smoothed_estimate(
    count: str,
    estimate: str,
    prior: str,
    min_leaf: int | str = 100,
    smoothing: int | str = 2,
) -> str:
    weight = f"(1 / (1 + exp(least(({min_leaf} - {count}) / {smoothing}, 700))))"
    return f"coalesce({prior} * (1 - {weight}) + {estimate} * {weight}, {prior})"


def unpivot_columns(columns: dict[str, str], keep: str, table: str) -> str:
    """Build a query that unpivots ``columns`` into ``field`` and ``category``, retaining the ``keep`` columns."""
    return " UNION ALL ".join(
        f"SELECT {keep}, '{field}' AS field, {expr}::VARCHAR AS category FROM {table}"
        for field, expr in columns.items()
    )


_JSON_OBJECT_EXPRS = ", ".join(
    f"CASE WHEN json_type(try_cast({column} AS JSON)) = 'OBJECT' THEN {column}::JSON END AS {column}_object"
    for column in _JSON_COLUMNS
)
_TEXT_FIELD_EXPRS = ", ".join(
    f"{_json_field_expr('json_extract_string', path)} AS {name}"
    for name, path in _TEXT_FIELDS.items()
)
_FLAG_FIELD_EXPRS = ", ".join(
    f"CASE WHEN {_json_field_expr('json_type', path)} = 'BOOLEAN' THEN {_json_field_expr('json_extract', path)}::BOOLEAN END AS {name}"
    for name, path in _FLAG_FIELDS.items()
)
_JSON_LEAVES_QUERY = " UNION ALL ".join(
    f"""SELECT split, row_id, is_whole, '{column}' || replace(substr(fullkey, 2), '"', '') AS column_name,
               type, value ->> '$' AS text
        FROM sessions, json_tree({column}_object) WHERE type <> 'OBJECT' AND NOT contains(fullkey, '[')"""
    for column in _JSON_COLUMNS
)


def build_sessions_cte(source_query: str) -> str:
    """Build the ``sessions`` CTE from a query on raw sessions, adding the parsed JSON fields, ``y`` and ``date``."""
    return f"""
    objects AS (
        SELECT *, {_JSON_OBJECT_EXPRS} FROM ({source_query})
    ), fields AS (
        SELECT *, {_TEXT_FIELD_EXPRS}, {_FLAG_FIELD_EXPRS} FROM objects
    ), sessions AS (
        SELECT *, {_parse_count("hits_text")} AS hits, {_parse_count("pageviews_text")} AS pageviews,
               coalesce({_parse_count("revenue_text")}, 0) AS revenue, ln(1 + revenue::DOUBLE) AS y,
               CASE WHEN visit_date >= 10000000 THEN try_strptime(visit_date::VARCHAR, '%Y%m%d')::DATE END AS date,
               {" AND ".join(f"{column}_object IS NOT NULL" for column in _JSON_COLUMNS)} AS is_whole
        FROM fields
    )"""


SESSIONS_CTE = f"""
{build_sessions_cte("SELECT 'train' AS split, * FROM train_sessions UNION ALL SELECT 'test', * FROM test_sessions")},
train AS (SELECT * FROM sessions WHERE split = 'train'),
test AS (SELECT * FROM sessions WHERE split = 'test')"""

SESSIONS_AND_LEAVES_CTE = f"{SESSIONS_CTE}, leaves AS ({_JSON_LEAVES_QUERY})"
