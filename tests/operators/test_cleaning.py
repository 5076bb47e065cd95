import math

import pytest
from pyspark.errors import SparkRuntimeException

from sessioncast.operators.cleaning import (
    cast_columns,
    drop_constant_columns,
    fill_defaults,
    select_features,
)
from sessioncast.operators.profiling import summarize_columns
from tests.support import assert_rows, make_df, settings


def test_select_features_omits_excluded_columns(spark):
    assert select_features(
        make_df(spark, "id int, b int, a int, y int"), {"id", "y", "absent"}
    ) == ["b", "a"]


def test_cast_preserves_nulls_and_rejects_invalid_values_without_ansi_mode(spark):
    with settings(spark, {"spark.sql.ansi.enabled": "false"}):
        cast_df = cast_columns(
            make_df(spark, "n string", ("3000000000",), (None,)), {"n": "long"}
        )
        assert_rows(cast_df, [(3_000_000_000,), (None,)])
        with pytest.raises(
            SparkRuntimeException, match="Column n holds a value that is no long: n/a"
        ):
            cast_columns(make_df(spark, "n string", ("n/a",)), {"n": "long"}).collect()


def test_defaults_replace_null_and_nan(spark):
    df = make_df(
        spark,
        "a long, b string, c boolean, d double",
        (None, None, None, math.nan),
        (1, "", False, 2.0),
    )
    filled_df = fill_defaults(df, {"a": 0, "b": "0", "c": True, "d": 0.5, "absent": 1})
    assert_rows(filled_df, [(0, "0", True, 0.5), (1, "", False, 2.0)])


@pytest.mark.parametrize(
    ("null_is_value", "kept"),
    [(False, ["two", "target"]), (True, ["two", "flag", "target"])],
)
def test_drops_constant_columns_based_only_on_training_data(spark, null_is_value, kept):
    schema = "two string, one string, flag string, empty string, target int"
    train_df = make_df(
        spark, schema, ("a", "a", "a", None, 0), ("b", "a", None, None, 0)
    )
    test_df = make_df(spark, schema, ("a", "a", "a", "a", 0), ("a", "b", "b", "b", 0))
    pruned = [
        drop_constant_columns(
            df, summarize_columns(train_df), null_is_value, ["target"]
        )
        for df in (train_df, test_df)
    ]
    assert [df.columns for df in pruned] == [kept, kept]
