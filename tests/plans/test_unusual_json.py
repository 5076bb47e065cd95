"""Test JSON parsing edge cases using synthetic input and hand-written expected rows."""

from unittest.mock import Mock

import pandas as pd
import pytest

from sessioncast.operators import profiling as profiling_operators
from sessioncast.plans import profiling
from sessioncast.presets import JSON_COLUMNS
from tests.made_up import session, write_tables
from tests.support import assert_rows


@pytest.fixture(scope="module")
def unusual(tmp_path_factory):
    train_rows = [
        session(1, device='{"a.b":"1", "n":1}'),
        session(2, device='{"a":{"b":"2"}, "n":1.0}'),
        session(3, device='{"k":"1", "k":"2", "n":1.00}'),
        session(4, device='{"c.d":"x", "c":{"d":"y"}}'),
        session(5, device='{"e":{"k":"1", "k":"2"}}'),
        session(6, totals='{"hits":"1","transactionRevenue":"7"},{"x":1}]'),
    ]
    return write_tables(
        tmp_path_factory.mktemp("unusual"), train_sessions=train_rows, test_sessions=[]
    )


def test_flatten_deduplicates_field_names_and_counts_each_row_once(
    spark, unusual, tmp_path
):
    assert_rows(
        profiling.flatten_json_cells(spark, unusual, str(tmp_path)).drop("split"),
        [
            ("device.a.b", "string", 2, 2),
            ("device.c.d", "string", 1, 1),
            ("device.e.k", "string", 1, 1),
            ("device.k", "string", 1, 1),
            ("device.n", "number", 3, 3),
            ("totals.hits", "string", 5, 5),
        ],
    )
    assert sorted(pd.read_parquet(tmp_path / "flat/train").device_n.dropna()) == [
        "1",
        "1.0",
        "1.0",
    ]


def test_cardinality_matches_flattened_values(spark, unusual):
    profile_df = profiling.column_cardinality(spark, unusual).where(
        "column_name LIKE 'device%'"
    )
    constant_fields = [("device.c.d", 4, 1), ("device.e.k", 4, 1), ("device.k", 4, 1)]
    expected = [("device.a.b", 3, 2), ("device.n", 2, 2), *constant_fields]
    assert_rows(
        profile_df.select("column_name", "null_rows", "distinct_values"), expected
    )


def test_constant_column_report_shuffles_only_json_columns(spark, unusual, monkeypatch):
    distinct_values_spy = Mock(wraps=profiling_operators.distinct_values)
    monkeypatch.setattr(profiling_operators, "distinct_values", distinct_values_spy)
    report_df = profiling.constant_column_report(spark, unusual).where(
        "column_name RLIKE 'device|visit_number'"
    )
    expected = [
        ("device.c.d", "y", 1, 4),
        ("device.e.k", "2", 1, 4),
        ("device.k", "2", 1, 4),
    ]
    assert_rows(report_df, [*expected, ("visit_number", "1", 5, 0)])
    assert [call.args[0].columns for call in distinct_values_spy.call_args_list] == [
        list(JSON_COLUMNS)
    ]
