"""Jobs that profile raw exports. Nested fields are named by dotted path: the JSON column followed by its keys."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessioncast.operators import profiling
from sessioncast.operators.flattening import json_flatten, name_fields
from sessioncast.operators.profiling import (
    ColumnSummary,
    get_json_fields,
    summarize_cells,
)
from sessioncast.operators.splits import TEST, TRAIN, schema_diff
from sessioncast.plans.inputs import read_raw_sessions
from sessioncast.presets import (
    JSON_COLUMNS,
    JSON_FIELDS,
    PLACEHOLDER,
    SCALAR_COLUMNS,
    REVENUE,
    VISITOR_ID,
)
from sessioncast.runtime import (
    resolve_output_folder,
    run_concurrently,
    create_small_dataframe,
)
from sessioncast.sources.json_cells import drop_malformed_rows
from sessioncast.sources.parquet import parquet_sink, write_tables

# Recommend one-hot encoding for columns with cardinality below this threshold.
ONE_HOT_LIMIT = 20

_TARGET_COLUMN = JSON_FIELDS[REVENUE].dotted_path


def flatten_json_cells(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each split with one column per JSON leaf field it contains, and return each field's type and counts."""
    folder = resolve_output_folder(spark, output_dir)

    def flatten_split(split: str) -> list[tuple]:
        raw = read_raw_sessions(spark, data_dir, split)
        summaries = summarize_cells(raw, JSON_COLUMNS)
        flattened_df = json_flatten(
            raw, JSON_COLUMNS, name_fields(get_json_fields(summaries), raw.columns)
        )
        parquet_sink(flattened_df, f"{folder}/flat/{split}")
        return [
            (split, leaf.name, leaf.value_type, leaf.present_rows, leaf.filled_rows)
            for leaf in summaries
        ]

    train_summaries, test_summaries = run_concurrently(
        spark, [partial(flatten_split, TRAIN), partial(flatten_split, TEST)]
    )
    schema = "split string, field string, json_type string, present_rows bigint, filled_rows bigint"
    return create_small_dataframe(spark, train_summaries + test_summaries, schema)


def column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact distinct and null counts for each train column, excluding sessions with malformed JSON."""
    return profiling.cardinality_profile(
        _select_profiled_columns(read_raw_sessions(spark, data_dir, TRAIN)),
        JSON_COLUMNS,
    )


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts for each train column, with ``advice`` on how to encode or whether to drop it."""
    profile = profiling.approx_cardinality_profile(
        _select_profiled_columns(read_raw_sessions(spark, data_dir, TRAIN)),
        JSON_COLUMNS,
    )
    distinct_count = F.col("approx_distinct")
    advice = (
        F.when(distinct_count < 2, "drop")
        .when(distinct_count < ONE_HOT_LIMIT, "one_hot")
        .otherwise("label")
    )
    return profile.withColumn("advice", advice)


def constant_column_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report single-valued train columns to distinguish value-or-null flags from uninformative constants."""
    summaries = _summarize_well_formed_rows(read_raw_sessions(spark, data_dir, TRAIN))
    return profiling.constant_column_report(spark, summaries, PLACEHOLDER).drop(
        "value_type"
    )


def prune_constant_columns(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    null_is_value: bool = False,
) -> DataFrame:
    """Write flattened train and test tables under ``pruned``, dropping columns that are constant in train.

    ``null_is_value`` counts null as a distinct value, so a column with one value and some nulls is kept. The
    result reports the decision under both settings. The visitor ID and revenue columns are always kept.
    """
    raw = {split: read_raw_sessions(spark, data_dir, split) for split in (TRAIN, TEST)}
    profiling_tasks = [
        partial(_summarize_well_formed_rows, raw[TRAIN]),
        partial(
            summarize_cells, drop_malformed_rows(raw[TEST], JSON_COLUMNS), JSON_COLUMNS
        ),
    ]
    train_summaries, test_summaries = run_concurrently(spark, profiling_tasks)
    columns_to_keep = {
        count_null: {
            column.name for column in train_summaries if column.varies(count_null)
        }
        | {VISITOR_ID, _TARGET_COLUMN}
        for count_null in (False, True)
    }
    columns_to_drop = {column.name for column in train_summaries} - columns_to_keep[
        null_is_value
    ]

    # Use the same column name for each field in both tables, with the train type taking precedence.
    fields_by_path = {
        field.path: field
        for field in get_json_fields([*test_summaries, *train_summaries])
        if field.dotted_path not in columns_to_drop
    }
    fields = name_fields(
        [fields_by_path[path] for path in sorted(fields_by_path)], raw[TRAIN].columns
    )
    pruned_tables = {}
    for split, summaries in ((TRAIN, train_summaries), (TEST, test_summaries)):
        split_columns = {column.name for column in summaries}
        split_fields = {
            name: field
            for name, field in fields.items()
            if field.dotted_path in split_columns
        }
        pruned_tables[split] = json_flatten(
            raw[split].drop(*columns_to_drop), JSON_COLUMNS, split_fields
        )
    write_tables(f"{resolve_output_folder(spark, output_dir)}/pruned", pruned_tables)

    test_columns = {*SCALAR_COLUMNS, *(leaf.name for leaf in test_summaries)}
    decisions = [
        (
            c.name,
            c.name in columns_to_keep[False],
            c.name in columns_to_keep[True],
            c.name in test_columns,
        )
        for c in train_summaries
    ]
    schema = "column_name string, keep_ignoring_null boolean, keep_counting_null boolean, in_test boolean"
    return create_small_dataframe(spark, decisions, schema)


def align_test_schema(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the flattened test table to ``aligned/test`` with the columns it shares with train, in train order.

    Returns the ``action`` for every column in either table. Train-only columns are reported as
    ``missing_in_test`` and are not added to the test table.
    """
    raw_train, raw_test = (
        read_raw_sessions(spark, data_dir, split) for split in (TRAIN, TEST)
    )
    train_summaries, test_summaries = run_concurrently(
        spark,
        [partial(summarize_cells, raw, JSON_COLUMNS) for raw in (raw_train, raw_test)],
    )
    train_columns = [
        *raw_train.drop(*JSON_COLUMNS).columns,
        *(leaf.name for leaf in train_summaries),
    ]
    test_columns = [
        *raw_test.drop(*JSON_COLUMNS).columns,
        *(leaf.name for leaf in test_summaries),
    ]

    shared_columns = set(train_columns) & set(test_columns) - {_TARGET_COLUMN}
    scalar_columns = [name for name in raw_train.columns if name in shared_columns]
    fields = name_fields(get_json_fields(train_summaries), raw_train.columns)
    fields = {
        name: field
        for name, field in fields.items()
        if field.dotted_path in shared_columns
    }
    aligned_df = json_flatten(
        raw_test.select(*scalar_columns, *JSON_COLUMNS), JSON_COLUMNS, fields
    )
    parquet_sink(
        aligned_df, f"{resolve_output_folder(spark, output_dir)}/aligned/{TEST}"
    )

    action = (
        F.when(F.col("column_name") == _TARGET_COLUMN, "target")
        .when(F.expr("in_train AND in_test"), "keep")
        .when(F.col("in_train"), "missing_in_test")
        .otherwise("drop_from_test")
    )
    return schema_diff(spark, train_columns, test_columns).withColumn("action", action)


def _summarize_well_formed_rows(raw: DataFrame) -> list[ColumnSummary]:
    return profiling.summarize_valid_rows(_select_profiled_columns(raw), JSON_COLUMNS)


def _select_profiled_columns(raw: DataFrame) -> DataFrame:
    return raw.selectExpr(*SCALAR_COLUMNS, *JSON_COLUMNS)
