"""Sorting, row numbering and running totals for tables and groups that are too large for one task.

A window function processes an entire group in one task. Here the rows are instead range-partitioned into
evenly sized *slices*. Each slice is processed independently, then offset by the totals of preceding slices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from sessioncast.operators.joins import lookup
from sessioncast.runtime import materialize

_SLICE = "_slice"
_GROUP = "_group"


def sort_by_date(
    df: DataFrame,
    date_column: str,
    tiebreaker: str,
    position_column: str = "sort_position",
) -> DataFrame:
    """Sort the rows by ascending date and add each row's 1-based position."""
    return with_row_number(df, [date_column, tiebreaker], position_column)


def limit_rows(df: DataFrame, num_rows: int, order_by: Sequence[str] = ()) -> DataFrame:
    """Return the first ``num_rows`` rows. The result is deterministic only when ordered by a unique key."""
    return (df.orderBy(*order_by) if order_by else df).limit(num_rows)


def with_row_number(
    df: DataFrame, order_by: Sequence[str], output_column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number per group. The ``order_by`` columns must uniquely identify rows within a group."""
    # These IDs are consecutive within a partition, which avoids the shuffle that a window would need.
    sorted_df = _assign_slices(df, order_by, by).sortWithinPartitions(*by, *order_by)
    partitioned = materialize(
        sorted_df.withColumn(output_column, F.monotonically_increasing_id())
    )
    offsets = (
        partitioned.groupBy(_SLICE, _GROUP)
        .agg(F.count("*").alias("rows"), F.min(output_column).alias("first_id"))
        .withColumn("earlier", F.sum("rows").over(_preceding_slices_window()))
        .selectExpr(_SLICE, _GROUP, "coalesce(earlier, 0) + 1 - first_id AS _shift")
    )
    if by:
        joined = lookup(partitioned, offsets, [_SLICE, _GROUP])
    else:
        slice_offsets = F.broadcast(offsets.drop(_GROUP))
        joined = partitioned.join(slice_offsets, _SLICE)
    return joined.withColumn(
        output_column, F.col(output_column) + F.col("_shift")
    ).drop(_SLICE, _GROUP, "_shift")


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[str],
    weights: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a running total (including the current row) and a group total for each weight column.

    The new columns are ``<weight>_so_far`` and ``<weight>_total``. The ``order_by`` columns must uniquely
    identify rows within a group.
    """
    slice_window = Window.partitionBy(_SLICE, *by).orderBy(*order_by)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total_columns = [f"{weight}_total" for weight in weights]
    partitioned = materialize(
        _assign_slices(df, order_by, by).select(
            "*",
            *[
                F.sum(weight).over(running_window).alias(f"{weight}_so_far")
                for weight in weights
            ],
            *[
                F.sum(weight).over(total_window).alias(f"{weight}_total")
                for weight in weights
            ],
        )
    )

    # Only a slice's first and last groups can span other slices, so this yields at most two rows per slice.
    subtotals = F.struct(_GROUP, *total_columns)
    preceding_slices = _preceding_slices_window()
    all_slices = preceding_slices.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    boundary_totals = (
        partitioned.groupBy(_SLICE)
        .agg(
            F.array_distinct(F.array(F.min(subtotals), F.max(subtotals))).alias(
                "pieces"
            )
        )
        .selectExpr(_SLICE, "inline(pieces)")
        .select(
            _SLICE,
            _GROUP,
            F.array(
                *[F.sum(total).over(preceding_slices) for total in total_columns]
            ).alias("_earlier"),
            F.array(*[F.sum(total).over(all_slices) for total in total_columns]).alias(
                "_everywhere"
            ),
        )
    )
    adjusted_columns = {}
    for index, weight in enumerate(weights):
        adjusted_columns[f"{weight}_so_far"] = F.expr(
            f"{weight}_so_far + coalesce(_earlier[{index}], 0)"
        )
        adjusted_columns[f"{weight}_total"] = F.expr(
            f"coalesce(_everywhere[{index}], {weight}_total)"
        )
    joined = partitioned.join(F.broadcast(boundary_totals), [_SLICE, _GROUP], "left")
    return joined.withColumns(adjusted_columns).drop(
        _SLICE, _GROUP, "_earlier", "_everywhere"
    )


def _assign_slices(
    df: DataFrame, order_by: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Range-partition rows into slices. Boundaries are sampled, so the result must be materialized before reuse."""
    group_key = F.struct(*by) if by else F.lit(0)
    return df.repartitionByRange(*by, *order_by).withColumns(
        {_SLICE: F.spark_partition_id(), _GROUP: group_key}
    )


def _preceding_slices_window() -> WindowSpec:
    return (
        Window.partitionBy(_GROUP)
        .orderBy(_SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
