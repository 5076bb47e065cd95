"""Jobs that evaluate stored holdout scores against the actual revenue of the train sessions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessioncast.functions.numeric import clip_prediction, finite, predicted_amount
from sessioncast.operators.folds import FOLD
from sessioncast.operators.forecasts import log_of_sum, sum_of_logs, weighted_blend
from sessioncast.operators.joins import join_one_to_one
from sessioncast.operators.metrics import (
    POOLED,
    SCOPE,
    approx_roc_auc,
    per_fold_and_pooled,
    rmse,
    roc_auc,
    root_mean_squared_error,
)
from sessioncast.plans.inputs import TARGET, read_table, read_train_columns
from sessioncast.presets import VISITOR_ID
from sessioncast.runtime import create_small_dataframe

# Revenue models that have a ``log_pred_<model>`` column in the holdout scores table.
MODELS = ("a", "b")


def fold_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the purchase model's exact ROC AUC, per fold and pooled."""
    return _ensure_pooled_row(
        roc_auc(
            _purchase_scores(spark, data_dir), "purchased", "purchase_proba", [SCOPE]
        )
    )


def approx_fold_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ``fold_auc`` to within 0.002 without sorting the scores, for monitoring very large tables."""
    auc_df = approx_roc_auc(
        _purchase_scores(spark, data_dir), "purchased", "purchase_proba", [SCOPE]
    )
    return _ensure_pooled_row(auc_df).withColumnRenamed("auc", "approx_auc")


def fold_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each revenue model's session-level RMSE, per fold and pooled. Negative predictions are clipped to 0."""
    scores = _join_holdout_scores(spark, data_dir, TARGET).select(
        FOLD,
        TARGET,
        *[finite(F.col(f"log_pred_{model}")).alias(model) for model in MODELS],
    )
    predictions = scores.unpivot(
        [FOLD, TARGET], list(MODELS), "model", "log_pred"
    ).dropna()
    clipped = per_fold_and_pooled(
        predictions.withColumn("log_pred", clip_prediction(F.col("log_pred")))
    )
    rmse_df = rmse(clipped, TARGET, "log_pred", ["model", SCOPE]).withColumnRenamed(
        "rows", "sessions"
    )
    pooled = create_small_dataframe(
        spark, [(model, POOLED) for model in MODELS], f"model string, {SCOPE} string"
    )
    return rmse_df.join(pooled, pooled.columns, "full").fillna({"sessions": 0})


def rollup_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's visitor-level RMSE for the log-of-sum and sum-of-logs rollups."""
    candidates = {
        (model, rule): F.col(f"{rule}_{model}")
        for model in MODELS
        for rule in ("log_of_sum", "sum_of_logs")
    }
    return _visitor_errors(spark, data_dir, ["model", "rollup_rule"], candidates)


def blend_weight_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the visitor-level RMSE of the two-model blend, varying the first model's weight from 0% to 100%."""
    forecast_columns = [f"log_of_sum_{model}" for model in MODELS]
    weight_grid = {
        percent: [percent / 100, 1 - percent / 100] for percent in range(0, 101, 10)
    }
    blends = {
        (percent,): weighted_blend(forecast_columns, weights)
        for percent, weights in weight_grid.items()
    }
    return _visitor_errors(spark, data_dir, ["weight_percent"], blends)


def _join_holdout_scores(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    sessions = read_train_columns(spark, data_dir, "row_id", *columns)
    return join_one_to_one(
        sessions, read_table(spark, data_dir, "holdout_scores"), ["row_id"]
    )


def _purchase_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return per_fold_and_pooled(_join_holdout_scores(spark, data_dir, "purchased"))


def _ensure_pooled_row(auc_df: DataFrame) -> DataFrame:
    """Ensure the pooled row is present even when there are no valid scores."""
    pooled = create_small_dataframe(auc_df.sparkSession, [(POOLED,)], f"{SCOPE} string")
    return auc_df.join(pooled, SCOPE, "full").fillna(0, ["positives", "negatives"])


def _visitor_errors(
    spark: SparkSession,
    data_dir: str,
    label_names: Sequence[str],
    candidates: Mapping[tuple, Column],
) -> DataFrame:
    """Compute the RMSE of all candidate forecasts in one pass, against the log of each visitor's total revenue."""
    rollups = []
    for model in MODELS:
        prediction = finite(F.col(f"log_pred_{model}"))
        rollups.append(
            log_of_sum(predicted_amount(prediction)).alias(f"log_of_sum_{model}")
        )
        rollups.append(sum_of_logs(prediction).alias(f"sum_of_logs_{model}"))
    sessions = _join_holdout_scores(spark, data_dir, VISITOR_ID, "revenue")
    visitors = sessions.groupBy(VISITOR_ID).agg(
        log_of_sum(F.col("revenue")).alias("truth"), *rollups
    )
    metric_structs = [
        F.struct(
            *[
                F.lit(label).alias(name)
                for name, label in zip(label_names, labels, strict=True)
            ],
            F.count("*").alias("visitors"),
            root_mean_squared_error(F.col("truth"), forecast).alias("rmse"),
        )
        for labels, forecast in candidates.items()
    ]
    return visitors.agg(F.array(*metric_structs).alias("scores")).select(
        F.inline("scores")
    )
