"""Cross-validation fold assignment. Folds are 0-based and depend on keys and a seed, not on input partitioning."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessioncast.functions.randomness import portable_hash, random_bits
from sessioncast.operators.joins import lookup
from sessioncast.operators.ordering import with_row_number
from sessioncast.runtime import materialize, create_small_dataframe

FOLD = "fold"


def hash_fold(key: str, num_folds: int, seed: int) -> Column:
    """Assign a fold by hashing the key. This avoids a shuffle, but fold sizes are only approximately equal."""
    return (portable_hash(F.col(key), seed) % num_folds).cast("int")


def kfold_assign(
    df: DataFrame, row_key: Sequence[str], num_folds: int, seed: int
) -> DataFrame:
    """Assign rows to folds round-robin in seeded random order, so that fold sizes differ by at most one."""
    randomized_df = df.withColumn("_draw", random_bits(row_key, seed))
    numbered_df = with_row_number(randomized_df, ["_draw", *row_key], FOLD)
    return numbered_df.withColumn(
        FOLD, ((F.col(FOLD) - 1) % num_folds).cast("int")
    ).drop("_draw")


def group_kfold_assign(df: DataFrame, group_col: str, num_folds: int) -> DataFrame:
    """Add the fold of each row's group, as assigned by ``balanced_group_folds``."""
    return lookup(
        df, balanced_group_folds(df, group_col, num_folds).drop("count"), [group_col]
    )


def balanced_group_folds(df: DataFrame, group_col: str, num_folds: int) -> DataFrame:
    """Return one row per group with its row ``count`` and assigned ``fold``.

    Equivalent to greedily assigning groups, largest first, to the fold with the fewest rows. Groups of
    equal size are interchangeable, so it is enough to compute how many of each size every fold gets.
    A table of n rows has fewer than sqrt(2n) distinct group sizes, which bounds the work on the driver.
    """
    groups_df = materialize(df.groupBy(group_col).count())
    size_counts = groups_df.groupBy(F.col("count").alias("size")).count().collect()
    loads, num_assigned, boundaries = [0] * num_folds, 0, []
    for group_size, num_groups in sorted(size_counts, reverse=True):
        allocation = _allocate_groups_to_folds(loads, group_size, num_groups)
        loads = [
            load + group_size * count
            for load, count in zip(loads, allocation, strict=True)
        ]
        boundaries.append(
            (
                group_size,
                [
                    num_assigned + running_total
                    for running_total in accumulate(allocation)
                ],
            )
        )
        num_assigned += num_groups

    boundaries_df = create_small_dataframe(
        df.sparkSession, boundaries, "count bigint, last_places array<bigint>"
    )
    sort_keys = {"largest_first": -F.col("count"), "draw": F.xxhash64(group_col)}
    numbered_df = with_row_number(
        groups_df.withColumns(sort_keys), [*sort_keys, group_col], "place"
    )
    joined_df = lookup(
        numbered_df,
        boundaries_df,
        ["count"],
        table_bytes=len(boundaries) * 8 * (num_folds + 5),
    )
    return joined_df.select(
        group_col,
        "count",
        F.expr("size(filter(last_places, last -> last < place))").alias(FOLD),
    )


def _allocate_groups_to_folds(
    loads: Sequence[int], group_size: int, num_groups: int
) -> list[int]:
    """Return the number of equal-sized groups per fold when each is assigned to the currently least-loaded fold."""

    def count_groups_needed(target: int) -> list[int]:
        return [max(0, -((load - target) // group_size)) for load in loads]

    targets = range(min(loads), min(loads) + group_size * num_groups + 1)
    target_load = targets[
        bisect_right(
            targets, num_groups, key=lambda target: sum(count_groups_needed(target))
        )
        - 1
    ]
    allocation = count_groups_needed(target_load)
    folds_at_target = [
        fold
        for fold, load in enumerate(loads)
        if load + group_size * allocation[fold] == target_load
    ]
    for fold in folds_at_target[: num_groups - sum(allocation)]:
        allocation[fold] += 1
    return allocation
