"""Test helpers for building small DataFrames and comparing results."""

import math
from collections import defaultdict
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pytest

from sessioncast.runtime import create_small_dataframe

CLUSTER_LIKE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def settings(spark, changed):
    original_conf = {name: spark.conf.get(name) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def mark_accuracy_test(*jobs):
    """Parametrize a test over the given jobs, marking each case as an accuracy test on the model sample."""
    return pytest.mark.parametrize(
        "job", [pytest.param(job, marks=pytest.mark.accuracy) for job in jobs]
    )


def make_df(spark, schema, *rows):
    return create_small_dataframe(spark, rows, schema)


def evaluate_column_function(spark, column_fn, value_type, values):
    """Apply a single-column function to the values and return the results as a list."""
    df = make_df(spark, f"value {value_type}", *[(value,) for value in values])
    return [row[0] for row in df.select(column_fn(df["value"])).collect()]


def assert_rows(actual, expected):
    """Assert that a DataFrame or list of rows matches the expected rows, ignoring order and rounding errors."""
    actual = actual if isinstance(actual, list) else actual.collect()
    actual, expected = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}: {actual[:20]}"
    for found, wanted in zip(actual, expected, strict=True):
        assert len(found) == len(wanted) and all(
            map(_values_match, found, wanted)
        ), f"{found} instead of {wanted}"


def assert_matches_sql(df, sql, data_dir):
    """Assert that a DataFrame's column names, types and rows match a DuckDB query on the same tables."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    schemas = [
        {field.name: field.type for field in table.schema}
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"{schemas[0]} instead of {schemas[1]}"
    tables = actual, expected.select(actual.column_names)
    assert_rows(
        *([tuple(row.values()) for row in table.to_pylist()] for table in tables)
    )


def run_sql(sql, data_dir):
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        return connection.sql(sql).to_arrow_table()


def read_csv_folder(folder):
    """Read all CSV files in a folder into one pandas DataFrame with string columns."""
    parts = [pd.read_csv(path, dtype=str) for path in Path(folder).glob("*.csv")]
    return pd.concat(parts, ignore_index=True)


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def simulate_executor_loss(spark):
    """Simulate executor loss by discarding all shuffle output and cached blocks."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark._jsc.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)


def group_by_key(pairs):
    """Collect the values of key-value pairs into a list per key."""
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return dict(groups)


def reference_rmse(y_true, y_pred):
    return float(np.sqrt(np.mean((np.asarray(y_true) - np.asarray(y_pred)) ** 2)))


def pairwise_auc(labels, scores):
    """Compute ROC AUC by comparing the scores of every positive-negative pair."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    differences = np.subtract.outer(scores[labels == 1], scores[labels == 0])
    return float((np.sign(differences).mean() + 1) / 2) if differences.size else None


def _row_sort_key(row):
    non_float_values = [value for value in row if not isinstance(value, float)]
    return repr(non_float_values), [
        (index, value) for index, value in enumerate(row) if isinstance(value, float)
    ]


def _values_match(found, wanted):
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-11) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted
