import math

from pyspark.sql import functions as F
from pytest import approx

from sessioncast.functions import numeric
from tests.made_up import INVALID_NUMBERS, INVALID_SCORES
from tests.support import assert_rows, evaluate_column_function, make_df


def test_parse_count_accepts_only_1_to_18_ascii_digits(spark):
    assert evaluate_column_function(
        spark, numeric.parse_count, "string", ["0", "007", "9" * 18]
    ) == [0, 7, 10**18 - 1]
    assert set(
        evaluate_column_function(
            spark, numeric.parse_count, "string", [*INVALID_NUMBERS, None]
        )
    ) == {None}


def test_non_finite_values_become_null(spark):
    assert evaluate_column_function(
        spark, numeric.finite, "double", [-1e308, *INVALID_SCORES]
    ) == [-1e308, None, None, None, None]


def test_log_features_add_or_replace_columns(spark):
    df = make_df(spark, "hits long", (0,), (3,), (-1,), (None,))
    features_df = df.withColumns(numeric.log_features(["hits"]))
    assert features_df.columns == ["hits", "log_hits"]
    assert_rows(features_df, [(0, 0.0), (3, math.log(4)), (-1, None), (None, None)])
    assert df.withColumns(numeric.log_features(["hits"], replace=True)).dtypes == [
        ("hits", "double")
    ]


def test_nulls_are_flagged_as_mismatches(spark):
    df = make_df(spark, "a long, b long", (1, 1), (1, 2), (1, None), (None, None))
    assert [
        row[0] for row in df.select(numeric.mismatch_flag(df.a, df.b)).collect()
    ] == [0.0, 1.0, 1.0, 1.0]


def test_smoothed_ratio_never_divides_by_zero(spark):
    ratios = evaluate_column_function(
        spark,
        lambda views: numeric.smoothed_ratio(F.lit(6), views),
        "long",
        [0, 2, -1, None],
    )
    assert ratios == [6.0, 2.0, None, None]


def test_null_revenue_is_treated_as_no_purchase(spark):
    df = make_df(spark, "amount long", (None,), (0,), (5_000_000_000,))
    expected = [
        (None, 0, 0.0, 0),
        (0, 0, 0.0, 0),
        (5_000_000_000, 5_000_000_000, math.log1p(5e9), 1),
    ]
    assert_rows(df.withColumns(numeric.revenue_targets(df.amount)), expected)


def test_predictions_are_clipped_before_conversion_to_amounts(spark):
    predictions = [-2.0, None, math.nan, 1.0]
    assert evaluate_column_function(
        spark, numeric.clip_prediction, "double", predictions
    ) == [0.0, 0.0, 0.0, 1.0]
    assert evaluate_column_function(
        spark, numeric.predicted_amount, "double", predictions
    ) == approx([0, 0, 0, math.e - 1])


def test_only_values_strictly_below_the_threshold_become_zero(spark):
    assert evaluate_column_function(
        spark, numeric.zero_small_values, "double", [-3.0, 0.0099, 0.01, None]
    ) == [0.0, 0.0, 0.01, None]
