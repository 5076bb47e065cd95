"""Run each model job at ``COMPACT`` size to get initial results on new data in seconds rather than hours.

Each function wraps the job of the same name and still uses all rows, features, folds and trials.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sessioncast.models.sizes import COMPACT
from sessioncast.plans import (
    audits,
    fold_models,
    holdout_models,
    stacking,
    stored_model,
    tuning,
    two_stage,
    workflow,
)


def boosted_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    return holdout_models.boosted_regressor(spark, data_dir, sizes=COMPACT)


def random_forest_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    return holdout_models.random_forest_regressor(spark, data_dir, sizes=COMPACT)


def extra_trees_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    return holdout_models.extra_trees_regressor(spark, data_dir, sizes=COMPACT)


def factorization_machine_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    return holdout_models.factorization_machine_regressor(
        spark, data_dir, sizes=COMPACT
    )


def stacked_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    return holdout_models.stacked_holdout(spark, data_dir, sizes=COMPACT)


def early_stopping_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return holdout_models.early_stopping_curve(spark, data_dir, sizes=COMPACT)


def encoding_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return holdout_models.encoding_comparison(spark, data_dir, sizes=COMPACT)


def purchase_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return fold_models.purchase_classifier(spark, data_dir, sizes=COMPACT)


def revenue_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    return fold_models.revenue_regressor(spark, data_dir, sizes=COMPACT)


def visitor_purchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    return fold_models.visitor_purchase_propensity(spark, data_dir, sizes=COMPACT)


def fold_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    return fold_models.fold_feature_importance(spark, data_dir, sizes=COMPACT)


def tune_boosted_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    return tuning.tune_boosted_regressor(spark, data_dir, sizes=COMPACT)


def tune_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    return tuning.tune_random_forest(spark, data_dir, sizes=COMPACT)


def tune_factorization_machine(spark: SparkSession, data_dir: str) -> DataFrame:
    return tuning.tune_factorization_machine(spark, data_dir, sizes=COMPACT)


def tune_purchase_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return tuning.tune_purchase_classifier(spark, data_dir, sizes=COMPACT)


def auto_model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    return tuning.auto_model_selection(spark, data_dir, sizes=COMPACT)


def stacked_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return stacking.stacked_forecast(spark, data_dir, sizes=COMPACT)


def two_stage_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return two_stage.two_stage_forecast(spark, data_dir, sizes=COMPACT)


def run_all_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    return workflow.run_all_stages(spark, data_dir, sizes=COMPACT)


def stored_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_model.stored_model_scoring(spark, data_dir, sizes=COMPACT, tune=False)


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.forecast_backtest(spark, data_dir, sizes=COMPACT)


def encoded_feature_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.encoded_feature_audit(spark, data_dir, sizes=COMPACT)
