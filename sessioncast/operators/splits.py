"""Train and test utilities: unions, splits, schema comparison and date-based holdouts."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessioncast.naming import quote
from sessioncast.runtime import create_small_dataframe

SPLIT = "split"
TRAIN, TEST = "train", "test"
DEV, VALID = "dev", "valid"


def union_splits(train: DataFrame, test: DataFrame) -> DataFrame:
    """Union train and test by column name and add a ``split`` column. Missing columns are filled with null."""
    tagged_train = train.select(F.lit(TRAIN).alias(SPLIT), "*")
    return tagged_train.unionByName(
        test.withColumn(SPLIT, F.lit(TEST)), allowMissingColumns=True
    )


def separate_splits(
    df: DataFrame, train_only: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Reverse ``union_splits``, dropping the ``train_only`` columns, such as the target, from test."""
    return df.filter(in_split(TRAIN)).drop(SPLIT), df.filter(in_split(TEST)).drop(
        SPLIT, *train_only
    )


def in_split(name: str) -> Column:
    return F.col(SPLIT) == name


def split_count_conditions() -> dict[str, Column]:
    """Return the conditions for counting ``train_rows`` and ``test_rows`` in a unioned table."""
    return {f"{name}_rows": in_split(name) for name in (TRAIN, TEST)}


def schema_diff(
    spark: SparkSession, train_columns: Sequence[str], test_columns: Sequence[str]
) -> DataFrame:
    """Return one row per column in either table, with ``in_train`` and ``in_test`` flags."""
    names = dict.fromkeys([*train_columns, *test_columns])
    rows = [(name, name in train_columns, name in test_columns) for name in names]
    return create_small_dataframe(
        spark, rows, "column_name string, in_train boolean, in_test boolean"
    )


def require_same_schema(
    train: DataFrame, test: DataFrame, train_only: Collection[str]
) -> None:
    """Raise unless test matches train's column names, types and order, excluding the ``train_only`` columns."""
    expected_dtypes = [column for column in train.dtypes if column[0] not in train_only]
    if expected_dtypes != test.dtypes or not set(train_only) <= set(train.columns):
        difference = sorted(set(train.dtypes) ^ set(test.dtypes))
        raise ValueError(
            f"Train and test must differ by {sorted(train_only)} alone; they differ by {difference}"
        )


def align_schema(
    df: DataFrame, reference_df: DataFrame, exclude: Collection[str] = ()
) -> DataFrame:
    """Select the columns of ``reference_df`` from ``df`` in order, except ``exclude``. Raise if any are missing."""
    expected_columns = [name for name in reference_df.columns if name not in exclude]
    missing_columns = [name for name in expected_columns if name not in df.columns]
    if missing_columns:
        raise ValueError(f"The table lacks the columns {missing_columns}")
    return df.selectExpr(*map(quote, expected_columns))


def holdout_subset(date_column: Column, cutoff: date | int) -> Column:
    """Return ``dev`` on or before the cutoff, ``valid`` after it, and null for a null date."""
    return F.when(date_column <= cutoff, DEV).when(date_column > cutoff, VALID)


def date_holdout_split(
    df: DataFrame, date_column: Column, cutoff: date | int
) -> tuple[DataFrame, DataFrame]:
    """Split into rows on or before the cutoff and rows after it. Rows with a null date are dropped."""
    return df.filter(date_column <= cutoff), df.filter(date_column > cutoff)
