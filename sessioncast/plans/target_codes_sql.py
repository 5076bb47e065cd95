"""DuckDB reference queries for the ``target_codes`` jobs."""

from sessioncast.plans.inputs_sql import (
    SESSIONS_CTE,
    hash_fold,
    smoothed_estimate,
    unpivot_columns,
)

_DOMAIN_STATS_CTE = """domains AS (
    SELECT network_domain, count(*) AS n, avg(y) AS mean, median(y) AS median FROM train GROUP BY ALL
)"""
_PRIOR = "(SELECT avg(y) FROM train)"

GROUP_TARGET_STATS_SQL = f"""
WITH {SESSIONS_CTE}
SELECT source, country, count(*) AS sessions, avg(y) AS mean_y, median(y) AS median_y
FROM train WHERE source IS NOT NULL AND country IS NOT NULL GROUP BY ALL
"""

_PRIOR_FIELDS = {
    "networkDomain": "network_domain",
    "city": "city",
    "source": "source",
    "keyword": "keyword",
    "browser": "browser",
    "pageviews": "pageviews",
}

TARGET_PRIORS_SQL = f"""
WITH {SESSIONS_CTE}, stats AS (
    SELECT field, category, avg(y) FILTER (category IS NOT NULL) AS mean,
           median(y) FILTER (category IS NOT NULL) AS median
    FROM ({unpivot_columns(_PRIOR_FIELDS, "y", "train")}) GROUP BY field, category
)
SELECT field, count(category) AS group_count, {_PRIOR} AS row_mean,
       avg(mean) AS mean_of_means, median(median) AS median_of_medians
FROM stats GROUP BY field
"""

SMOOTHED_TARGET_CODES_SQL = f"""
WITH {SESSIONS_CTE}, {_DOMAIN_STATS_CTE}
SELECT split, row_id, {smoothed_estimate("n", "mean", _PRIOR, 1, 1)} AS mean_code,
       {smoothed_estimate("n", "median", _PRIOR, 1, 1)} AS median_code
FROM sessions LEFT JOIN domains USING (network_domain)
"""

TARGET_CODE_FORECAST_SQL = f"""
WITH {SESSIONS_CTE}, {_DOMAIN_STATS_CTE}
SELECT full_visitor_id, count(*) AS sessions,
       ln(1 + sum(exp({smoothed_estimate("n", "mean", _PRIOR)}) - 1)) AS predicted_log_revenue
FROM test LEFT JOIN domains USING (network_domain) GROUP BY full_visitor_id
"""

_LEAKAGE_FIELDS = {
    "networkDomain": "network_domain",
    "gclId": "gcl_id",
    "keyword": "keyword",
    "referralPath": "referral_path",
    "city": "city",
    "country": "country",
}

TARGET_CODE_LEAKAGE_SQL = f"""
WITH {SESSIONS_CTE}, cells AS (
    {unpivot_columns(_LEAKAGE_FIELDS, f"y, {hash_fold('row_id', 10)} AS fold", "train")}
), visible AS (
    SELECT viewer AS fold, field, category, y
    FROM (SELECT *, unnest(range(10)) AS viewer FROM cells) WHERE viewer <> fold
), in_sample AS (
    SELECT field, category, avg(y) AS code FROM cells GROUP BY ALL
), out_of_fold AS (
    SELECT fold, field, category, avg(y) AS code FROM visible GROUP BY ALL
), priors AS (
    SELECT fold, field, avg(y) AS prior FROM visible GROUP BY ALL
)
SELECT field, sqrt(avg((y - coalesce(in_sample.code, {_PRIOR})) ^ 2)) AS in_sample_rmse,
       sqrt(avg((y - coalesce(out_of_fold.code, prior)) ^ 2)) AS out_of_fold_rmse, stddev_pop(y) AS baseline_rmse
FROM cells LEFT JOIN in_sample USING (field, category) LEFT JOIN out_of_fold USING (fold, field, category)
     LEFT JOIN priors USING (fold, field)
GROUP BY field
"""

SMOOTHING_SEARCH_SQL = f"""
WITH {SESSIONS_CTE}, fitting AS (
    SELECT * FROM train WHERE visit_date <= 20170531
), domains AS (
    SELECT network_domain, count(*) AS n, avg(y) AS mean FROM fitting GROUP BY ALL
), grid AS (
    SELECT min_leaf, unnest([1, 2, 10, 50]) AS smoothing FROM (SELECT unnest([1, 10, 100, 1000]) AS min_leaf)
)
SELECT min_leaf, smoothing, count(y) AS valid_rows,
       sqrt(avg((y - {smoothed_estimate("n", "mean", "(SELECT avg(y) FROM fitting)", "min_leaf", "smoothing")}) ^ 2)) AS rmse
FROM grid LEFT JOIN train ON visit_date > 20170531 LEFT JOIN domains USING (network_domain)
GROUP BY min_leaf, smoothing
"""
