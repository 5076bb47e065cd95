"""Skew-resistant left joins that preserve the row count.

A table is broadcast only if its measured size is within ``spark.sql.autoBroadcastJoinThreshold``.
Spark's own estimate is unreliable here: the tables are aggregates, which it assumes to be as large as their
input, so it would shuffle all rows before detecting that a broadcast is possible.
"""

from __future__ import annotations

import math
import re
from collections.abc import Collection, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from sessioncast.naming import deduplicate_names, quote
from sessioncast.runtime import materialize, without_whole_stage_codegen

FIELD = "field"
CATEGORY = "category"

# Maximum number of hot keys to track. Any other key accounts for less than 0.1% of the rows.
_BUSY_KEYS = 1_000
# Sampling only affects the join strategy for a key, never the result.
_HOT_KEY_SAMPLE_FRACTION = 0.01
# Salts are hashed to partitions, so several are needed per partition to balance the load.
_SALTS_PER_PARTITION = 4
# Number of consecutive joins whose generated method is still small enough for the JVM to compile.
_JOINS_PER_METHOD = 8
# Map lookups in Spark are linear scans, so only fields up to this size are turned into literal maps.
_MAP_BYTES = 4_096


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    table_bytes: int | None = None,
    key_counts: DataFrame | None = None,
    fallback: Mapping[str, Column | float | str] | None = None,
) -> DataFrame:
    """Left join ``table``, which must have one row per key. Null and unmatched keys get ``fallback`` or null.

    The table is measured first unless ``table_bytes`` is given. A small table is broadcast, so ``rows`` is
    not shuffled. Otherwise hot keys are salted across all partitions. They are detected from a sample of
    ``rows``. A stream cannot be sampled and requires ``key_counts``: the join keys with a ``count`` column.
    """
    if table_bytes is None:
        table = materialize(table)
        table_bytes = measure(table)
    if _can_broadcast(rows.sparkSession, table_bytes):
        joined = rows.join(F.broadcast(table), list(keys), "left")
    else:
        joined = _salted_join(rows, table, keys, key_counts)
    if fallback:
        joined = joined.withColumns(
            {name: F.coalesce(name, F.lit(value)) for name, value in fallback.items()}
        )
    return joined.selectExpr(
        *map(
            quote,
            [*rows.columns, *(name for name in table.columns if name not in keys)],
        )
    )


def join_one_to_one(
    rows: DataFrame, other: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left join two tables of the same grain. The join key must be unique on both sides, which rules out skew."""
    duplicate_columns = (set(rows.columns) & set(other.columns)) - set(join_keys)
    if duplicate_columns:
        raise ValueError(f"Both tables have the columns {sorted(duplicate_columns)}")
    return rows.join(other, list(join_keys), "left")


def stack_fields(
    df: DataFrame, fields: Mapping[str, Column], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot categorical columns into ``field`` and ``category`` rows, so one aggregation covers them all."""
    wide_df = df.select(
        *keep,
        *[category.cast("string").alias(name) for name, category in fields.items()],
    )
    return wide_df.unpivot(list(keep), list(map(quote, fields)), FIELD, CATEGORY)


def lookup_fields(
    rows: DataFrame,
    table: DataFrame,
    fields: Mapping[str, Column],
    row_key: Sequence[str],
) -> DataFrame:
    """Look up several categorical fields in one materialized table keyed by ``field`` and ``category``.

    The table's other columns, which must share one type, are each added as ``<field>_<column>``.

    A single broadcast covers as many of the smallest fields as fit within the threshold, plus the hot categories
    of the remaining fields. Their rare categories are joined together on a narrow projection, so ``rows`` is
    shuffled at most once. When there are many fields, low-cardinality ones use a literal map instead of a join.
    """
    field_sizes = dict(table.groupBy(FIELD).agg(_estimate_size_bytes(table)).collect())
    fields_by_size = sorted(fields, key=lambda name: field_sizes.get(name, 0))
    cumulative_sizes = zip(
        fields_by_size,
        accumulate(field_sizes.get(name, 0) for name in fields_by_size),
        strict=True,
    )
    small_fields = {
        name: fields[name]
        for name, total in cumulative_sizes
        if _can_broadcast(rows.sparkSession, total)
    }
    large_fields = {name: fields[name] for name in fields if name not in small_fields}
    is_numeric = all(
        isinstance(table.schema[value].dataType, NumericType)
        for value in _value_columns(table)
    )
    use_maps = is_numeric and len(fields) > _JOINS_PER_METHOD
    map_fields = {
        name: small_fields[name]
        for name in small_fields
        if use_maps and field_sizes.get(name, 0) <= _MAP_BYTES
    }
    small_fields = {
        name: small_fields[name] for name in small_fields if name not in map_fields
    }
    is_small_field = F.col(FIELD).isin(*small_fields)
    large_table = table.filter(F.col(FIELD).isin(*large_fields))

    if len(large_fields) <= 1:
        joined = _lookup_by_broadcast_join(
            rows, table.filter(is_small_field), small_fields
        )
        for name, category in large_fields.items():
            entries = large_table.select(CATEGORY, *_value_columns(table)).toDF(
                "_category", *_output_columns(name, table)
            )
            key = {"_category": category.cast("string")}
            # Sample the input, since sampling the joined rows would recompute the joins for all other fields.
            counts = (
                rows.withColumns(key)
                .select(*key)
                .sample(_HOT_KEY_SAMPLE_FRACTION, seed=0)
                .groupBy(*key)
                .count()
            )
            joined = _salted_join(joined.withColumns(key), entries, list(key), counts)
    else:
        # Put string keys last: sorting is fast only with a selective leading column, which the split name is not.
        row_key = sorted(row_key, key=lambda name: (name, "string") in rows.dtypes)
        unpivoted = stack_fields(rows, large_fields, row_key).filter(
            F.isnotnull(CATEGORY)
        )
        is_hot_key = _matches_fingerprints(
            [FIELD, CATEGORY],
            _find_hot_keys(
                unpivoted, [FIELD, CATEGORY], most=_BUSY_KEYS * len(large_fields)
            ),
        )
        broadcast_joined = _lookup_by_broadcast_join(
            rows, table.filter(is_small_field | is_hot_key), small_fields | large_fields
        )
        rare_matches = _lookup_by_shuffle_join(
            unpivoted.filter(~is_hot_key), large_table, large_fields, row_key
        )
        columns = [
            column for name in large_fields for column in _output_columns(name, table)
        ]
        coalesced_columns = {
            column: F.coalesce(quote(column), f"_rare.{quote(column)}")
            for column in columns
        }
        joined = join_one_to_one(broadcast_joined, rare_matches, row_key).withColumns(
            coalesced_columns
        )
    joined = _lookup_by_literal_map(joined, table, map_fields)
    return joined.selectExpr(
        *map(
            quote,
            [
                *rows.columns,
                *(c for name in fields for c in _output_columns(name, table)),
            ],
        )
    )


def measure(table: DataFrame) -> int:
    """Estimate a table's in-memory size in bytes from its data."""
    return table.agg(_estimate_size_bytes(table)).first()[0] or 0


def _estimate_size_bytes(table: DataFrame) -> Column:
    variable_length_types = (StringType, BinaryType, ArrayType, MapType, StructType)
    length_exprs = [
        f"coalesce(octet_length(string({quote(field.name)})), 0)"
        for field in table.schema
        if isinstance(field.dataType, variable_length_types)
    ]
    return F.expr(
        f"sum({' + '.join([f'{8 + 8 * len(table.columns)}L', *length_exprs])})"
    )


def _can_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", threshold.strip().lower()
    ).groups()
    return size_bytes <= int(number) * 1024 ** " kmgtp".index(unit or " ")


def _value_columns(table: DataFrame) -> list[str]:
    return [name for name in table.columns if name not in (FIELD, CATEGORY)]


def _output_columns(field: str, table: DataFrame) -> list[str]:
    return [f"{field}_{value}" for value in _value_columns(table)]


def _lookup_by_literal_map(
    rows: DataFrame, table: DataFrame, fields: Mapping[str, Column]
) -> DataFrame:
    """Look up each field in a literal map, which is faster than a join for a few dozen categories."""
    if not fields:
        return rows
    entries = table.filter(F.col(FIELD).isin(*fields) & F.isnotnull(CATEGORY))
    map_expr = F.map_from_entries(
        F.collect_list(F.struct(CATEGORY, F.array(*_value_columns(table))))
    )
    maps = entries.groupBy(FIELD).agg(map_expr.alias("map"))
    json_by_field = dict(maps.select(FIELD, F.to_json("map")).collect())
    map_type = maps.schema["map"].dataType
    mapped_columns, output_exprs = {}, []
    for index, (name, category) in enumerate(fields.items()):
        literal_map = F.from_json(F.lit(json_by_field.get(name, "{}")), map_type)
        mapped_columns[f"_mapped_{index}"] = without_whole_stage_codegen(
            F.try_element_at(literal_map, category.cast("string"))
        )
        output_exprs += [
            f"_mapped_{index}[{n}] AS {quote(column)}"
            for n, column in enumerate(_output_columns(name, table))
        ]
    return rows.withColumns(mapped_columns).selectExpr("*", *output_exprs)


def _lookup_by_broadcast_join(
    rows: DataFrame, table: DataFrame, fields: Mapping[str, Column]
) -> DataFrame:
    """Join once per field. The join key includes the field name, so Spark reuses one broadcast for all joins."""
    # Whole-stage codegen only applies to joins of up to 100 columns, so pack each field's values into an array.
    broadcast_table = F.broadcast(
        table.select(
            F.concat(FIELD, F.lit(":"), CATEGORY), F.array(*_value_columns(table))
        )
    )
    output_exprs = []
    for index, (name, category) in enumerate(fields.items()):
        join_condition = F.concat(F.lit(f"{name}:"), category.cast("string")) == F.col(
            f"_key_{index}"
        )
        rows = rows.join(
            broadcast_table.toDF(f"_key_{index}", f"_values_{index}"),
            join_condition,
            "left",
        )
        output_exprs += [
            f"_values_{index}[{n}] AS {quote(column)}"
            for n, column in enumerate(_output_columns(name, table))
        ]
    return rows.selectExpr("*", *output_exprs)


def _lookup_by_shuffle_join(
    unpivoted: DataFrame,
    table: DataFrame,
    fields: Collection[str],
    row_key: Sequence[str],
) -> DataFrame:
    """Join unpivoted categories to the table and pivot each row's matches into the ``_rare`` struct."""
    pivot_exprs = [
        F.max(F.when(F.col(FIELD) == name, F.col(value))).alias(column)
        for name in fields
        for value, column in zip(
            _value_columns(table), _output_columns(name, table), strict=True
        )
    ]
    # Sort by a numeric hash first, so strings are compared only when they are likely to be equal.
    fingerprint = {"_fingerprint": F.expr(_fingerprint([FIELD, CATEGORY]))}
    entries = table.withColumns(fingerprint).hint("merge")
    joined = unpivoted.withColumns(fingerprint).join(
        entries, [*fingerprint, FIELD, CATEGORY]
    )
    return joined.groupBy(*row_key).agg(F.struct(*pivot_exprs).alias("_rare"))


def _salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join that salts hot keys and replicates the matching table row for each salt.

    Salts are allocated in proportion to each hot key's row count, so replicas total only a few per partition.
    """
    total_salts = _SALTS_PER_PARTITION * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    hot_key_counts = _find_hot_keys(rows, keys, key_counts)
    rows_per_salt = sum(hot_key_counts.values()) / total_salts
    salts_per_key = {
        key: math.ceil(count / rows_per_salt)
        for key, count in hot_key_counts.items()
        if count > rows_per_salt
    }
    salt_map_sql = f"CAST(map({', '.join(f'{key}L, {salt_count}' for key, salt_count in salts_per_key.items())}) AS map<bigint, int>)"
    num_salts = F.when(
        _matches_fingerprints(keys, salts_per_key),
        F.expr(f"{salt_map_sql}[{_fingerprint(keys)}]"),
    ).otherwise(1)
    has_null_key = F.expr(" OR ".join(f"{quote(key)} IS NULL" for key in keys))

    # Derive the salt from the row's content, so partitioning is deterministic across task retries.
    hashable_columns = [
        quote(name)
        for name, dtype in rows.dtypes
        if not re.search("map<|variant", dtype)
    ]
    hash_inputs = ["row_id"] if "row_id" in rows.columns else hashable_columns
    (salt_column,) = deduplicate_names(["_salt"], [*rows.columns, *table.columns])
    salted_rows = rows.withColumn(
        salt_column,
        F.pmod(
            F.hash(*hash_inputs), F.when(has_null_key, total_salts).otherwise(num_salts)
        ),
    )
    salted_table = table.withColumn(
        salt_column, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_rows.join(
        salted_table.hint("merge"), [*keys, salt_column], "left"
    ).drop(salt_column)


def _find_hot_keys(
    rows: DataFrame,
    keys: Sequence[str],
    key_counts: DataFrame | None = None,
    most: int = _BUSY_KEYS,
) -> dict[int, int]:
    """Return counts of the most frequent keys by fingerprint, from ``key_counts`` or a sample of ``rows``."""
    fingerprint = F.expr(_fingerprint(keys)).alias("fingerprint")
    if key_counts is None:
        counts = (
            rows.select(*keys)
            .sample(_HOT_KEY_SAMPLE_FRACTION, seed=0)
            .groupBy(fingerprint)
            .count()
        )
    else:
        counts = key_counts.select(fingerprint, "count")
    return dict(counts.filter("count > 1").orderBy(F.desc("count")).take(most))


def _matches_fingerprints(keys: Sequence[str], fingerprints: Collection[int]) -> Column:
    in_list = ", ".join(f"{fingerprint}L" for fingerprint in fingerprints)
    return F.expr(f"{_fingerprint(keys)} IN ({in_list})" if in_list else "false")


def _fingerprint(keys: Sequence[str]) -> str:
    """Build SQL that hashes the keys as strings, so equal keys match even if the join sides differ in type."""
    return f"xxhash64({', '.join(f'string({quote(key)})' for key in keys)})"
