"""DuckDB reference queries for the ``folds`` jobs."""

from sessioncast.plans.cleaning_sql import CLEANED_CTE
from sessioncast.plans.inputs_sql import (
    SESSIONS_CTE,
    hash_fold,
    smoothed_estimate,
    unpivot_columns,
)

FOLD_GROUP_STATS_SQL = f"""
WITH {SESSIONS_CTE}, folded AS (
    SELECT *, {hash_fold("row_id", 10)} AS fold FROM train
), stats AS (
    SELECT viewer AS fold, network_domain, count(*) AS group_count, sum(pageviews)::BIGINT AS group_sum,
           group_sum / group_count AS group_mean,
           dense_rank() OVER (PARTITION BY viewer ORDER BY group_mean) AS group_rank
    FROM (SELECT *, unnest(range(10)) AS viewer FROM folded)
    WHERE viewer <> fold AND network_domain IS NOT NULL AND pageviews IS NOT NULL GROUP BY viewer, network_domain
)
SELECT row_id, folded.fold, group_count, group_sum, group_mean, group_rank
FROM folded LEFT JOIN stats USING (fold, network_domain)
"""

_ENCODED_FIELDS = {"domain": "network_domain", "city": "city", "keyword": "keyword"}

VISITOR_FOLD_TARGET_CODES_SQL = f"""
WITH {SESSIONS_CTE}, folded AS (
    SELECT *, {hash_fold("full_visitor_id", 5)} AS fold FROM train
), cells AS (
    {unpivot_columns(_ENCODED_FIELDS, "row_id, fold, y", "folded")}
), visible AS (
    SELECT viewer AS fold, field, category, y
    FROM (SELECT *, unnest(range(5)) AS viewer FROM cells) WHERE viewer <> fold
), priors AS (
    SELECT fold, field, avg(y) AS prior FROM visible GROUP BY ALL
), stats AS (
    SELECT fold, field, category, count(*) AS n, avg(y) AS own FROM visible GROUP BY ALL
)
SELECT row_id, cells.fold,
       {", ".join(f"max({smoothed_estimate('n', 'own', 'prior')}) FILTER (field = '{name}') AS {name}_code" for name in _ENCODED_FIELDS)}
FROM cells LEFT JOIN priors USING (fold, field) LEFT JOIN stats USING (fold, field, category) GROUP BY ALL
"""

_KEY_SETS = {
    "domain": "network_domain",
    "source_country": "(length(source) || ':' || source || country)",
    "browser_os": "(length(browser) || ':' || browser || operating_system)",
}
_FOLD_CODES = ", ".join(
    f"max(coalesce(stats.{stat}, fallbacks.{stat})) FILTER (field = '{name}') AS {name}_{stat}"
    for name in _KEY_SETS
    for stat in ("mean", "median")
)

FOLD_TARGET_FEATURES_SQL = f"""
WITH {SESSIONS_CTE}, {CLEANED_CTE}, folded AS (
    SELECT *, CASE WHEN split = 'train' THEN {hash_fold("row_id", 10)} ELSE -1 END AS fold,
           ln(1 + transaction_revenue::DOUBLE) AS y, strptime(visit_date::VARCHAR, '%Y%m%d')::DATE AS date,
           CASE WHEN split = 'test' THEN 'test' WHEN max(date) OVER (PARTITION BY split) - date < 21 THEN 'valid'
                ELSE 'dev' END AS subset
    FROM cleaned
), cells AS (
    {unpivot_columns(_KEY_SETS, "split, row_id, subset, fold, y", "folded")}
), stats AS (
    SELECT viewer AS fold, field, category, avg(y) AS mean, median(y) AS median
    FROM (SELECT *, unnest(range(-1, 10)) AS viewer FROM cells WHERE split = 'train' AND category IS NOT NULL)
    WHERE viewer <> fold GROUP BY viewer, field, category
), fallbacks AS (
    SELECT fold, field, avg(mean) AS mean, median(median) AS median FROM stats GROUP BY fold, field
)
SELECT split, row_id, subset, nullif(cells.fold, -1) AS fold, {_FOLD_CODES}
FROM cells LEFT JOIN fallbacks USING (fold, field) LEFT JOIN stats USING (fold, field, category) GROUP BY ALL
"""
