"""DuckDB reference queries for the ``evaluation`` jobs."""

from sessioncast.plans.inputs_sql import SESSIONS_CTE, finite_or_null

_PREDICTIONS_CTE = f"""
{SESSIONS_CTE}, predictions AS (
    SELECT full_visitor_id, fold, revenue, y, unnest(['a', 'b']) AS model,
           unnest([{finite_or_null("log_pred_a")}, {finite_or_null("log_pred_b")}]) AS log_pred
    FROM train LEFT JOIN holdout_scores USING (row_id)
), visitors AS (
    SELECT model, full_visitor_id, ln(1 + sum(revenue)::DOUBLE) AS truth,
           ln(1 + sum(exp(greatest(log_pred, 0)) - 1)) AS log_of_sum, sum(greatest(log_pred, 0)) AS sum_of_logs
    FROM predictions GROUP BY ALL
)"""

FOLD_AUC_SQL = f"""
WITH {SESSIONS_CTE}, scored AS (
    SELECT unnest([fold::VARCHAR, 'all']) AS scope, revenue > 0 AS is_positive, purchase_proba AS score
    FROM train JOIN holdout_scores USING (row_id) WHERE isfinite(purchase_proba)
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY scope ORDER BY score)
                  + (count(*) OVER (PARTITION BY scope, score) - 1) / 2 AS place
    FROM scored
    UNION ALL BY NAME SELECT 'all' AS scope
)
SELECT scope, count(*) FILTER (is_positive) AS positives, count(*) FILTER (NOT is_positive) AS negatives,
       (sum(place) FILTER (is_positive) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
FROM ranked GROUP BY scope
"""

FOLD_RMSE_SQL = f"""
WITH {_PREDICTIONS_CTE}, errors AS (
    SELECT model, unnest([fold::VARCHAR, 'all']) AS scope, y - greatest(log_pred, 0) AS error
    FROM predictions WHERE log_pred IS NOT NULL
    UNION ALL SELECT unnest(['a', 'b']), 'all', NULL
)
SELECT model, scope, count(error) AS sessions, sqrt(avg(error ^ 2)) AS rmse FROM errors GROUP BY ALL
"""

ROLLUP_RULE_COMPARISON_SQL = f"""
WITH {_PREDICTIONS_CTE}
SELECT model, rollup_rule, count(*) AS visitors, sqrt(avg((forecast - truth) ^ 2)) AS rmse
FROM (UNPIVOT visitors ON log_of_sum, sum_of_logs INTO NAME rollup_rule VALUE forecast) GROUP BY ALL
"""

BLEND_WEIGHT_SEARCH_SQL = f"""
WITH {_PREDICTIONS_CTE}, pairs AS (
    SELECT a.truth, a.log_of_sum AS a, b.log_of_sum AS b, unnest(range(0, 101, 10))::INTEGER AS weight_percent
    FROM visitors a JOIN visitors b USING (full_visitor_id) WHERE a.model = 'a' AND b.model = 'b'
), blends AS (
    SELECT *, weight_percent / 100 * a + (1 - weight_percent / 100) * b AS blend FROM pairs
)
SELECT weight_percent, count(*) AS visitors,
       sqrt(avg((CASE WHEN blend < 0.01 THEN 0 ELSE blend END - truth) ^ 2)) AS rmse
FROM blends GROUP BY weight_percent
"""
