"""Data profiling for flat columns and the leaf fields of JSON columns."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from sessioncast.naming import quote
from sessioncast.runtime import cached, create_small_dataframe
from sessioncast.sources.json_cells import JsonField, drop_malformed_rows
from sessioncast.sources.json_leaves import (
    distinct_values,
    json_type,
    explode_row_values,
    summarize_leaves,
)

# Each field becomes a column, so cap the number of fields to limit the table's width.
MAX_FIELDS = 10_000

# HyperLogLog sketches with 2**14 registers take 8 KB and have a standard error of 0.8%.
SKETCH_PRECISION = 14


@dataclass(frozen=True)
class ColumnSummary:
    """Statistics used to decide whether to keep a column.

    ``present_rows`` counts rows containing the column, including JSON nulls; ``filled_rows`` counts non-nulls.
    ``lowest`` and ``highest`` differ only if there are multiple distinct values. A JSON leaf has one entry in
    ``fields``, or several if keys containing dots make different paths resolve to the same name.
    """

    name: str
    value_type: str
    present_rows: int
    filled_rows: int
    null_rows: int
    lowest: str | None
    highest: str | None
    fields: Sequence[JsonField] = ()

    def varies(self, null_is_value: bool = False) -> bool:
        """Return whether the column has two or more distinct values."""
        return self.lowest != self.highest or (
            null_is_value and self.filled_rows > 0 and self.null_rows > 0
        )


def summarize_columns(df: DataFrame) -> list[ColumnSummary]:
    """Summarize every column of a flat table in a single pass, without shuffling its values."""
    stat_exprs = [
        f"struct(count({c}), string(min({c})), string(max({c})))"
        for c in map(quote, df.columns)
    ]
    row_count, *column_stats = df.selectExpr("count(*)", *stat_exprs).first()
    return [
        ColumnSummary(
            name,
            value_type,
            row_count,
            non_null_count,
            row_count - non_null_count,
            min_value,
            max_value,
        )
        for (name, value_type), (non_null_count, min_value, max_value) in zip(
            df.dtypes, column_stats, strict=True
        )
    ]


def summarize_cells(df: DataFrame, cells: Sequence[str]) -> list[ColumnSummary]:
    """Summarize every leaf field of the JSON columns, ordered by path. Values are compared as strings.

    A leaf's null count excludes rows in which its JSON column is malformed.
    """

    def aggregate_leaves(leaves: DataFrame) -> DataFrame:
        return leaves.groupBy("column_name", "path").agg(
            F.collect_set("value_type").alias("value_types"),
            F.sum("rows").alias("present"),
            F.expr("sum(if(text IS NULL, 0, rows)) AS filled"),
            F.min("text").alias("lowest"),
            F.max("text").alias("highest"),
        )

    values = distinct_values(df.selectExpr(*map(quote, cells)), cells)
    stats = summarize_leaves(values, aggregate_leaves).take(len(cells) + MAX_FIELDS + 1)
    valid_row_counts = {
        row.column_name: row.present for row in stats if len(row.path) == 1
    }
    if len(stats) - len(valid_row_counts) > MAX_FIELDS:
        raise ValueError(
            f"The cells hold over {MAX_FIELDS} fields, so their keys are data rather than columns"
        )
    stats_by_name = defaultdict(list)
    for row in sorted(stats, key=lambda row: row.path):
        if len(row.path) > 1:
            stats_by_name[row.column_name].append(row)
    return [
        _summarize_leaf(name, path_stats, valid_row_counts[path_stats[0].path[0]])
        for name, path_stats in stats_by_name.items()
    ]


def summarize_valid_rows(df: DataFrame, cells: Sequence[str]) -> list[ColumnSummary]:
    """Summarize flat columns and JSON leaves, skipping rows with malformed JSON. Only JSON columns are shuffled."""
    with cached(drop_malformed_rows(df, cells)) as valid_df:
        return summarize_columns(valid_df.drop(*cells)) + summarize_cells(
            valid_df, cells
        )


def get_json_fields(summaries: Iterable[ColumnSummary]) -> list[JsonField]:
    return [field for summary in summaries for field in summary.fields]


def constant_column_report(
    spark: SparkSession, summaries: Iterable[ColumnSummary], placeholder: str
) -> DataFrame:
    """Report columns with one distinct non-null value, except those that equal the placeholder in every row.

    Constant columns that also contain nulls are often presence flags, and worth keeping.
    """
    constant_columns = [
        (
            column.name,
            column.value_type,
            column.lowest,
            column.filled_rows,
            column.null_rows,
        )
        for column in summaries
        if column.filled_rows
        and not column.varies()
        and (column.lowest != placeholder or column.null_rows)
    ]
    schema = "column_name string, value_type string, only_value string, value_rows bigint, null_rows bigint"
    return create_small_dataframe(spark, constant_columns, schema)


def cardinality_profile(df: DataFrame, cells: Sequence[str] = ()) -> DataFrame:
    """Compute exact null and distinct counts per column and JSON leaf, skipping rows with malformed JSON."""

    def aggregate_leaves(leaves: DataFrame) -> DataFrame:
        value_counts = leaves.groupBy("column_name", "text").agg(
            F.sum("rows").alias("rows")
        )
        return value_counts.groupBy("column_name").agg(
            F.sum("rows").alias("present_rows"),
            F.expr("sum(if(text IS NULL, 0, rows)) AS filled_rows"),
            F.count("text").alias("distinct_values"),
        )

    summary = summarize_leaves(
        distinct_values(drop_malformed_rows(df, cells), cells), aggregate_leaves
    )
    row_count = summary.agg(F.max("present_rows")).first()[0] or 0
    return summary.filter(~F.col("column_name").isin(*cells)).selectExpr(
        "column_name",
        f"{row_count}L AS total_rows",
        f"{row_count}L - filled_rows AS null_rows",
        "distinct_values",
        f"distinct_values + if(filled_rows < {row_count}L, 1, 0) AS distinct_with_null",
    )


def approx_cardinality_profile(df: DataFrame, cells: Sequence[str] = ()) -> DataFrame:
    """Estimate distinct counts with HyperLogLog to avoid shuffling the values. Counts of 0 and 1 are exact."""

    def aggregate_leaves(leaves: DataFrame) -> DataFrame:
        # Hash the values first, because the sketch ignores empty strings.
        hashed = F.expr("if(text IS NULL, NULL, xxhash64(text))")
        return leaves.groupBy("column_name").agg(
            F.count("text").alias("filled_rows"),
            F.expr("min(text) < max(text) AS varies"),
            F.hll_sketch_estimate(F.hll_sketch_agg(hashed, SKETCH_PRECISION)).alias(
                "estimate"
            ),
        )

    distinct_expr = (
        "least(if(varies, greatest(estimate, 2), 1), filled_rows) AS approx_distinct"
    )
    return summarize_leaves(explode_row_values(df, cells), aggregate_leaves).selectExpr(
        "column_name", "filled_rows", distinct_expr
    )


def _summarize_leaf(
    name: str, path_stats: Sequence[Row], valid_row_count: int
) -> ColumnSummary:
    value_type = json_type(
        type_name for row in path_stats for type_name in row.value_types
    )
    present_count = sum(row.present for row in path_stats)
    non_null_count = sum(row.filled for row in path_stats)
    bounds = sorted(
        bound
        for row in path_stats
        for bound in (row.lowest, row.highest)
        if bound is not None
    ) or [None]
    fields = [
        JsonField(tuple(row.path), is_flag=value_type == "boolean")
        for row in path_stats
    ]
    return ColumnSummary(
        name,
        value_type,
        present_count,
        non_null_count,
        valid_row_count - non_null_count,
        bounds[0],
        bounds[-1],
        fields,
    )
