"""DuckDB reference queries for the ``encoding`` jobs."""

from sessioncast.plans.features_sql import STATIC_FEATURES_CTE
from sessioncast.plans.inputs_sql import SESSIONS_CTE, unpivot_columns
from sessioncast.presets import JSON_FIELDS, LABEL_COLUMNS, ONE_HOT_COLUMNS, export_key

_SPLIT_ROW_COUNTS = "count(*) FILTER (split = 'train') AS train_rows, count(*) FILTER (split = 'test') AS test_rows"


def _fill_null_category(column: str) -> str:
    return f"coalesce({column}, '{'nan' if column == 'keyword' else 'None'}')"


ENCODED_FEATURES_SQL = f"""
WITH {STATIC_FEATURES_CTE}, features AS (
    SELECT * FROM cleaned JOIN static_features USING (split, row_id)
), indicators AS (
    SELECT split, row_id,
           dense_rank() OVER (ORDER BY list_position({list(ONE_HOT_COLUMNS)}, field), category) - 1 AS number
    FROM ({unpivot_columns({name: name for name in ONE_HOT_COLUMNS}, "split, row_id", "features")}) WHERE category IS NOT NULL
), hot AS (
    SELECT split, row_id, string_agg(number, ',' ORDER BY number) AS hot_indicators FROM indicators GROUP BY ALL
)
SELECT split, row_id,
       {", ".join(f"dense_rank() OVER (ORDER BY {_fill_null_category(name)}) - 1 AS {name}_code" for name in LABEL_COLUMNS)},
       hot_indicators
FROM features JOIN hot USING (split, row_id)
"""

_LOW_CARDINALITY_FIELDS = {
    export_key(name): (
        f"coalesce({name}, '0')" if name in ("bounces", "new_visits") else name
    )
    for name in ONE_HOT_COLUMNS
    if name != "keyword_group"
}

ONE_HOT_LEVELS_SQL = f"""
WITH {SESSIONS_CTE}
SELECT field, category,
       (row_number() OVER (ORDER BY list_position({list(_LOW_CARDINALITY_FIELDS)}, field), category) - 1)::INTEGER
           AS indicator,
       {_SPLIT_ROW_COUNTS}
FROM ({unpivot_columns(_LOW_CARDINALITY_FIELDS, "split", "sessions")}) WHERE category IS NOT NULL GROUP BY field, category
"""

LABEL_VOCABULARY_SQL = f"""
WITH {SESSIONS_CTE}
SELECT field, category, row_number() OVER (PARTITION BY field ORDER BY category) - 1 AS code, {_SPLIT_ROW_COUNTS}
FROM ({unpivot_columns({export_key(name): _fill_null_category(name) for name in LABEL_COLUMNS if name in JSON_FIELDS}, "split", "sessions")})
GROUP BY field, category
"""

_NEW_SESSION_COLUMNS = (
    "network_domain",
    "gcl_id",
    "keyword",
    "referral_path",
    "city",
    "source",
    "browser",
)
_NEW_SESSION_CODES = ", ".join(
    f"coalesce(max(code) FILTER (field = '{name}'), -1) AS {name}_code"
    for name in _NEW_SESSION_COLUMNS
)

ENCODE_NEW_SESSIONS_SQL = f"""
WITH {SESSIONS_CTE}, cells AS (
    {unpivot_columns({name: _fill_null_category(name) for name in _NEW_SESSION_COLUMNS}, "split, row_id", "sessions")}
), dictionary AS (
    SELECT field, category, row_number() OVER (PARTITION BY field ORDER BY category) - 1 AS code
    FROM cells WHERE split = 'train' GROUP BY field, category
)
SELECT row_id, {_NEW_SESSION_CODES}
FROM cells LEFT JOIN dictionary USING (field, category) WHERE split = 'test' GROUP BY row_id
"""

SIMILARITY_CODES_SQL = f"""
WITH {SESSIONS_CTE}, keywords AS (
    SELECT lower(keyword) AS text, count(*) FILTER (split = 'train') AS train_rows
    FROM sessions WHERE keyword IS NOT NULL GROUP BY text
), texts AS (
    SELECT *, list_distinct([substr(text, start, 3) FOR start IN range(1, greatest(length(text) - 1, 2))]) AS grams
    FROM keywords
), prototypes AS (
    SELECT *, row_number() OVER (ORDER BY train_rows DESC, text)::INTEGER AS place
    FROM texts WHERE train_rows > 0 QUALIFY place <= 10
)
SELECT texts.text AS keyword, place AS prototype_rank, prototypes.text AS prototype,
       len(list_intersect(texts.grams, prototypes.grams))
           / len(list_distinct(texts.grams || prototypes.grams)) AS similarity
FROM texts, prototypes
"""
