from itertools import accumulate
from random import Random

import pytest

from sessioncast.operators.ordering import (
    limit_rows,
    sort_by_date,
    with_row_number,
    with_running_totals,
)
from tests.support import assert_rows, make_df, group_by_key, physical_plan

SCHEMA = "group string, key int, weight int"


@pytest.fixture
def rows():
    """Return skewed rows: one group holds half and spans several partitions, the rest are tiny, and one is null."""
    rng = Random(1)
    groups = ["busy"] * 40 + [None, *map(str, range(39))]
    return [
        (rng.choice(groups), key, rng.randrange(4))
        for key in rng.sample(range(-500, 500), 400)
    ]


def test_sort_by_date_numbers_rows_without_single_partition_shuffle(
    spark, rows, as_on_a_cluster
):
    numbered_df = sort_by_date(make_df(spark, SCHEMA, *rows), "weight", "key")
    assert "SinglePartition" not in physical_plan(numbered_df)
    sorted_rows = sorted(rows, key=lambda row: (row[2], row[1]))
    assert_rows(
        numbered_df,
        [(*row, row_number) for row_number, row in enumerate(sorted_rows, start=1)],
    )


def test_rows_are_numbered_within_their_group(spark, rows, at_either_size):
    groups = group_by_key((row[0], row) for row in rows).values()
    expected = [
        (*row, row_number)
        for group in groups
        for row_number, row in enumerate(sorted(group), start=1)
    ]
    assert_rows(
        with_row_number(make_df(spark, SCHEMA, *rows), ["key"], "place", by=["group"]),
        expected,
    )


def test_running_totals_accumulate_across_partitions(spark, rows, at_either_size):
    expected = []
    for group in map(sorted, group_by_key((row[0], row) for row in rows).values()):
        totals = list(accumulate(weight for _, _, weight in group))
        expected += [
            (*row, running_total, totals[-1])
            for row, running_total in zip(group, totals, strict=True)
        ]
    assert_rows(
        with_running_totals(
            make_df(spark, SCHEMA, *rows), ["key"], ["weight"], by=["group"]
        ),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    assert with_row_number(make_df(spark, SCHEMA), ["key"], "place").count() == 0
    assert with_running_totals(make_df(spark, SCHEMA), ["key"], ["weight"]).count() == 0


def test_limit_rows_orders_by_sort_key(spark, rows):
    df = make_df(spark, SCHEMA, *rows)
    assert [row.key for row in limit_rows(df, 3, ["key"]).collect()] == sorted(
        row[1] for row in rows
    )[:3]
    assert limit_rows(df, 1_000).count() == len(rows)
