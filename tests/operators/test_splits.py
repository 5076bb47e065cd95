from datetime import date

import pytest

from sessioncast.operators import splits
from tests.support import assert_rows, make_df


def test_union_and_separate_splits_round_trip(spark):
    train_df = make_df(
        spark, "id int, x string, y double", (1, "a", 2.0), (1, "a", 2.0)
    )
    union_df = splits.union_splits(
        train_df, make_df(spark, "x string, id int", ("b", 1))
    )
    assert_rows(
        union_df,
        [("train", 1, "a", 2.0), ("train", 1, "a", 2.0), ("test", 1, "b", None)],
    )

    restored_train_df, restored_test_df = splits.separate_splits(
        union_df, train_only=["y"]
    )
    assert_rows(restored_train_df, train_df.collect())
    assert_rows(restored_test_df, [(1, "b")])
    splits.require_same_schema(restored_train_df, restored_test_df, ["y"])


@pytest.mark.parametrize(
    "test_schema", ["a int", "b int, a int", "a int, b long", "a int, b int, y int"]
)
def test_rejects_unexpected_schema_differences(spark, test_schema):
    with pytest.raises(ValueError, match="must differ by"):
        splits.require_same_schema(
            make_df(spark, "a int, b int, y int"), make_df(spark, test_schema), ["y"]
        )


def test_schema_diff_is_case_sensitive(spark):
    diff_df = splits.schema_diff(spark, ["a", "b"], ["a", "B"])
    assert_rows(diff_df, [("a", True, True), ("b", True, False), ("B", False, True)])


def test_align_schema_reorders_drops_extras_and_rejects_missing_columns(spark):
    train_df = make_df(spark, "a int, y int, b int")
    assert splits.align_schema(
        make_df(spark, "extra int, b int, a int"), train_df, exclude=["y"]
    ).columns == ["a", "b"]
    with pytest.raises(ValueError, match="lacks the columns"):
        splits.align_schema(make_df(spark, "a int"), train_df, exclude=["y"])


def test_training_split_includes_cutoff_date(spark):
    df = make_df(
        spark,
        "id int, day date",
        (1, date(2017, 5, 31)),
        (2, date(2017, 6, 1)),
        (3, None),
    )
    split_dfs = splits.date_holdout_split(df, df.day, date(2017, 5, 31))
    assert [[row.id for row in split_df.collect()] for split_df in split_dfs] == [
        [1],
        [2],
    ]
