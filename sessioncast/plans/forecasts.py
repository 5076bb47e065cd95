"""Jobs that aggregate stored session scores into visitor forecasts, and validate and blend those forecasts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessioncast.functions.numeric import finite, predicted_amount
from sessioncast.operators.forecasts import (
    FORECAST,
    average_folds,
    blend_forecasts,
    forecast_problems,
    rollup_log_of_sum,
    rollup_sum_of_logs,
)
from sessioncast.operators.joins import join_one_to_one
from sessioncast.plans.inputs import read_forecast, read_table
from sessioncast.plans.stages import publish_forecast
from sessioncast.presets import BASE_FORECAST_WEIGHT, VISITOR_ID
from sessioncast.runtime import resolve_output_folder
from sessioncast.sources.parquet import parquet_sink

BLEND = "blend"


def fold_average_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the fold models' scores per test session. Log predictions are converted to revenue before averaging."""
    score_exprs = {
        "purchase_proba": finite(F.col("purchase_proba")),
        "predicted_revenue": _fold_predicted_revenue(),
    }
    return average_folds(
        read_table(spark, data_dir, "fold_scores"), ["row_id"], score_exprs
    )


def visitor_log_of_sum(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each test visitor's forecast as the log of their sessions' total fold-averaged revenue."""
    sessions = _join_test_scores(spark, data_dir, _fold_predicted_revenue())
    forecast = rollup_log_of_sum(
        sessions,
        [VISITOR_ID],
        F.col("score"),
        F.count("score").alias("scored_sessions"),
    )
    return publish_forecast(
        forecast, resolve_output_folder(spark, output_dir), "log_of_sum"
    )


def visitor_sum_of_logs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each test visitor's forecast as the sum of their sessions' fold-averaged log predictions."""
    sessions = _join_test_scores(spark, data_dir, finite(F.col("log_pred")))
    forecast = rollup_sum_of_logs(
        sessions,
        [VISITOR_ID],
        F.col("score"),
        F.count("score").alias("scored_sessions"),
    )
    return publish_forecast(
        forecast, resolve_output_folder(spark, output_dir), "sum_of_logs"
    )


def prediction_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the base and extra forecasts against the submission template and return the problems per visitor."""
    forecasts = {
        name: read_forecast(spark, data_dir, f"{name}_predictions")
        for name in ("base", "extra")
    }
    return forecast_problems(
        read_forecast(spark, data_dir, "submission_template"), forecasts, VISITOR_ID
    )


def blend_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    base_weight: float = BASE_FORECAST_WEIGHT,
) -> DataFrame:
    """Blend the extra forecast into the base forecast. The three inputs may be Parquet tables or CSV files."""
    extra = {"extra_value": read_forecast(spark, data_dir, "extra_predictions")}
    return blend_with_base(
        spark, data_dir, resolve_output_folder(spark, output_dir), extra, base_weight
    )


def blend_with_base(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    others: Mapping[str, DataFrame],
    base_weight: float = BASE_FORECAST_WEIGHT,
) -> DataFrame:
    """Publish the ``blend`` forecast for the visitors in the submission template.

    The remaining weight, ``1 - base_weight``, is split equally among ``others``. Visitors with a missing or
    invalid value in any forecast get null, and are written to ``lacking_values`` alongside the forecast.
    """
    forecasts = {
        "base_value": read_forecast(spark, data_dir, "base_predictions"),
        **others,
    }
    weights = [base_weight, *[(1 - base_weight) / len(others)] * len(others)]
    template = read_forecast(spark, data_dir, "submission_template")
    blend = publish_forecast(
        blend_forecasts(template, forecasts, weights, VISITOR_ID), folder, BLEND
    )
    parquet_sink(
        blend.filter(F.isnull(FORECAST)).drop(FORECAST),
        f"{folder}/{BLEND}/lacking_values",
    )
    return blend


def _fold_predicted_revenue() -> Column:
    log_prediction = F.col("log_pred")
    return F.when(finite(log_prediction).isNotNull(), predicted_amount(log_prediction))


def _join_test_scores(spark: SparkSession, data_dir: str, value: Column) -> DataFrame:
    scores = average_folds(
        read_table(spark, data_dir, "fold_scores"), ["row_id"], {"score": value}
    )
    return join_one_to_one(
        read_table(spark, data_dir, "test_sessions").select("row_id", VISITOR_ID),
        scores,
        ["row_id"],
    )
