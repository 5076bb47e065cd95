"""DuckDB reference queries for the ``forecasts`` jobs."""

from sessioncast.plans.inputs_sql import finite_or_null

_AVERAGES_CTE = f"""
averages AS (
    SELECT row_id, count(*)::INTEGER AS folds, avg({finite_or_null("purchase_proba")}) AS purchase_proba,
           avg(exp(greatest(log_pred, 0)) - 1) FILTER (isfinite(log_pred)) AS predicted_revenue,
           avg({finite_or_null("log_pred")}) AS log_pred
    FROM (SELECT DISTINCT * FROM fold_scores) GROUP BY row_id
)"""

FOLD_AVERAGE_SCORES_SQL = (
    f"WITH {_AVERAGES_CTE} SELECT * EXCLUDE (log_pred) FROM averages"
)

VISITOR_LOG_OF_SUM_SQL = f"""
WITH {_AVERAGES_CTE}
SELECT full_visitor_id, count(*) AS sessions, count(log_pred) AS scored_sessions,
       ln(1 + sum(coalesce(predicted_revenue, 0))) AS predicted_log_revenue
FROM test_sessions LEFT JOIN averages USING (row_id) GROUP BY full_visitor_id
"""

VISITOR_SUM_OF_LOGS_SQL = f"""
WITH {_AVERAGES_CTE}
SELECT full_visitor_id, count(*) AS sessions, count(log_pred) AS scored_sessions,
       sum(greatest(coalesce(log_pred, 0), 0)) AS predicted_log_revenue
FROM test_sessions LEFT JOIN averages USING (row_id) GROUP BY full_visitor_id
"""

PREDICTION_FILE_CHECK_SQL = f"""
WITH given AS (
    SELECT forecast, full_visitor_id, count(*) AS n, count({finite_or_null("predicted_log_revenue")}) AS usable
    FROM (SELECT 'base' AS forecast, * FROM base_predictions UNION ALL SELECT 'extra', * FROM extra_predictions)
    GROUP BY ALL
), expected AS (
    SELECT unnest(['base', 'extra']) AS forecast, full_visitor_id FROM submission_template
)
SELECT *, 'missing' AS problem, 0::BIGINT AS row_count FROM expected ANTI JOIN given USING (forecast, full_visitor_id)
UNION ALL SELECT forecast, full_visitor_id, 'unknown', n FROM given ANTI JOIN expected USING (forecast, full_visitor_id)
UNION ALL SELECT forecast, full_visitor_id, 'repeated', n FROM given WHERE n > 1
UNION ALL SELECT forecast, full_visitor_id, 'unusable', n FROM given WHERE usable < n
"""

BLEND_PREDICTIONS_SQL = f"""
WITH base AS (
    SELECT full_visitor_id, avg({finite_or_null("predicted_log_revenue")}) AS base_value FROM base_predictions GROUP BY ALL
), extra AS (
    SELECT full_visitor_id, avg({finite_or_null("predicted_log_revenue")}) AS extra_value FROM extra_predictions GROUP BY ALL
), blended AS (
    SELECT full_visitor_id, base_value, extra_value, 0.8::DOUBLE * base_value + (1 - 0.8::DOUBLE) * extra_value AS blend
    FROM submission_template LEFT JOIN base USING (full_visitor_id) LEFT JOIN extra USING (full_visitor_id)
)
SELECT * EXCLUDE (blend), CASE WHEN blend < 0.01 THEN 0 ELSE blend END AS predicted_log_revenue FROM blended
"""
