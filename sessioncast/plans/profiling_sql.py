"""DuckDB reference queries for the ``profiling`` jobs."""

from sessioncast.plans.inputs_sql import SESSIONS_AND_LEAVES_CTE, unpivot_columns
from sessioncast.presets import SCALAR_COLUMNS

_PROFILE_CTE = f"""
{SESSIONS_AND_LEAVES_CTE}, cells AS (
    SELECT split, is_whole, column_name, text FROM leaves
    UNION ALL {unpivot_columns({name: name for name in SCALAR_COLUMNS}, "split, is_whole", "sessions")}
    UNION ALL SELECT split, true, unnest({list(SCALAR_COLUMNS)}), NULL FROM (SELECT unnest(['train', 'test']) AS split)
), profile AS (
    SELECT column_name, total_rows, total_rows - count(text) AS null_rows, count(DISTINCT text) AS distinct_values,
           distinct_values + (null_rows > 0)::BIGINT AS distinct_with_null, min(text) AS any_text
    FROM (SELECT *, (SELECT count(*) FROM train WHERE is_whole) AS total_rows FROM cells)
    WHERE split = 'train' AND is_whole GROUP BY column_name, total_rows
)"""

FLATTEN_JSON_CELLS_SQL = f"""
WITH {SESSIONS_AND_LEAVES_CTE}, typed AS (
    SELECT split, column_name AS field,
           CASE type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'array'
                     WHEN 'NULL' THEN NULL ELSE 'number' END AS kind
    FROM leaves
)
SELECT split, field, CASE count(DISTINCT kind) WHEN 0 THEN 'null' WHEN 1 THEN min(kind) ELSE 'mixed' END AS json_type,
       count(*) AS present_rows, count(kind) AS filled_rows
FROM typed GROUP BY split, field
"""

COLUMN_CARDINALITY_SQL = f"WITH {_PROFILE_CTE} SELECT * EXCLUDE (any_text) FROM profile"

CONSTANT_COLUMN_REPORT_SQL = f"""
WITH {_PROFILE_CTE}
SELECT column_name, any_text AS only_value, total_rows - null_rows AS value_rows, null_rows
FROM profile WHERE distinct_values = 1 AND (null_rows > 0 OR any_text <> 'not available in demo dataset')
"""

PRUNE_CONSTANT_COLUMNS_SQL = f"""
WITH {_PROFILE_CTE}, marked AS (
    SELECT *, column_name IN ('full_visitor_id', 'totals.transactionRevenue') AS is_protected FROM profile
)
SELECT column_name, is_protected OR distinct_values > 1 AS keep_ignoring_null,
       is_protected OR distinct_with_null > 1 AS keep_counting_null,
       column_name IN (SELECT column_name FROM cells WHERE split = 'test' AND is_whole) AS in_test
FROM marked
"""

ALIGN_TEST_SCHEMA_SQL = f"""
WITH {SESSIONS_AND_LEAVES_CTE}, found AS (
    SELECT column_name, bool_or(split = 'train') AS in_train, bool_or(split = 'test') AS in_test
    FROM leaves GROUP BY column_name
    UNION ALL SELECT unnest({["row_id", *SCALAR_COLUMNS]}), true, true
)
SELECT *, CASE WHEN column_name = 'totals.transactionRevenue' THEN 'target' WHEN in_train AND in_test THEN 'keep'
               WHEN in_train THEN 'missing_in_test' ELSE 'drop_from_test' END AS action
FROM found
"""
