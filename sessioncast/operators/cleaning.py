"""Column clean-up for flat tables."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessioncast.naming import quote
from sessioncast.operators.profiling import ColumnSummary


def select_features(df: DataFrame, exclude: Collection[str]) -> list[str]:
    """Return the feature column names, omitting those in ``exclude`` (IDs, temporary columns and targets)."""
    return [name for name in df.columns if name not in exclude]


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns to the given types. An invalid cast fails the job, whether or not ANSI mode is on."""
    casts = {}
    for name, new_type in types.items():
        value = F.col(quote(name))
        error_message = F.concat(
            F.lit(f"Column {name} holds a value that is no {new_type}: "),
            value.cast("string"),
        )
        casts[name] = F.coalesce(
            value.try_cast(new_type),
            F.when(value.isNotNull(), F.raise_error(error_message)),
        )
    return df.withColumns(casts)


def fill_defaults(
    df: DataFrame, defaults: Mapping[str, bool | float | str]
) -> DataFrame:
    """Fill null and NaN values with each column's default. Defaults for columns not in ``df`` are ignored."""
    fill_values = {
        quote(name): value for name, value in defaults.items() if name in df.columns
    }
    return df.fillna(fill_values) if fill_values else df


def drop_constant_columns(
    df: DataFrame,
    train_summaries: Iterable[ColumnSummary],
    null_is_value: bool = False,
    keep: Collection[str] = (),
) -> DataFrame:
    """Drop columns that are constant in the training set. ``df`` may be the training set or any other table.

    With ``null_is_value``, null counts as a distinct value, so a column with one value plus nulls is kept.
    """
    constant_cols = {
        summary.name for summary in train_summaries if not summary.varies(null_is_value)
    }
    return df.drop(*constant_cols.difference(keep))
