"""Readers for the input tables in a job's data directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessioncast.functions.dates import date_to_int
from sessioncast.functions.numeric import revenue_targets
from sessioncast.operators.sessions import with_session_fields
from sessioncast.operators.splits import TEST, TRAIN, union_splits
from sessioncast.presets import JSON_FIELDS, TRAINING_END_DATE, REVENUE
from sessioncast.sources import folders
from sessioncast.sources.csv_files import read_forecast_file
from sessioncast.sources.parquet import read_parquet

TARGET = "log_revenue"
TARGETS = ("revenue", "log_revenue", "purchased")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, name))


def read_raw_sessions(spark: SparkSession, data_dir: str, split: str) -> DataFrame:
    """Read the raw sessions of one split, partitioned for parallel parsing."""
    return read_parquet(
        spark, table_path(data_dir, f"{split}_sessions"), spread_by="row_id"
    )


def read_forecast(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read visitor forecasts from ``<name>.parquet``, falling back to ``<name>.csv`` with a header row."""
    if folders.exists(spark, table_path(data_dir, name)):
        return read_table(spark, data_dir, name)
    return read_forecast_file(spark, f"{data_dir}/{name}.csv")


def select_session_columns(raw_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the given scalar columns, JSON fields and revenue targets from raw sessions. No rows are dropped."""
    has_targets = not set(columns).isdisjoint(TARGETS)
    input_columns = [*columns, REVENUE] if has_targets else columns
    sessions = with_session_fields(
        raw_df,
        {name: JSON_FIELDS[name] for name in input_columns if name in JSON_FIELDS},
    )
    return sessions.withColumns(
        revenue_targets(F.col(REVENUE)) if has_targets else {}
    ).select(*columns)


def read_train_columns(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read the given columns from the train sessions using ``select_session_columns``."""
    return select_session_columns(read_raw_sessions(spark, data_dir, TRAIN), columns)


def read_train_and_test(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read the given columns from train and test, unioned with a ``split`` column. Targets are null for test rows."""
    test = select_session_columns(
        read_raw_sessions(spark, data_dir, TEST),
        [name for name in columns if name not in TARGETS],
    )
    return union_splits(read_train_columns(spark, data_dir, *columns), test)


def is_training_period() -> Column:
    """Return a predicate for sessions on or before the training end date.

    Dates are compared as integers, so invalid calendar dates are also classified.
    """
    return F.col("visit_date") <= date_to_int(TRAINING_END_DATE)
