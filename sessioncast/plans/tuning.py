"""Hyperparameter tuning jobs that fit on earlier train sessions and validate on later ones.

Each returns one row per trial and saves the best parameters to ``<job>/best_settings`` for ``with_saved_settings``.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessioncast.functions.numeric import predicted_amount
from sessioncast.models import tuning
from sessioncast.models.matrix import estimate_fit_parallelism, training_rows
from sessioncast.models.sizes import FULL, ModelSizes
from sessioncast.models.tuning import Search
from sessioncast.operators.forecasts import rollup_log_of_sum
from sessioncast.plans.inputs import TARGET
from sessioncast.plans.model_inputs import Holdout, build_session_vectors
from sessioncast.plans.stages import publish_forecast
from sessioncast.presets import VISITOR_ID
from sessioncast.runtime import (
    resolve_output_folder,
    run_concurrently,
    create_small_dataframe,
)
from sessioncast.sources.parquet import parquet_sink

# MLlib trees have no minimum row count for splitting a node, only a minimum per child node.
_NO_MIN_SPLIT_ROWS = "int(NULL) AS min_split_rows"


def revenue_searches(sizes: ModelSizes) -> dict[str, Search]:
    """Return the hyperparameter search for each revenue model family."""
    return {
        "boosted_regressor": sizes.regressor_search(),
        "random_forest": Search(
            sizes.forest, tuning.FOREST_SPACE, tree_budget=sizes.forest_budget
        ),
        "extra_trees": Search(
            sizes.extra_trees, tuning.EXTRA_TREES_SPACE, tree_budget=sizes.forest_budget
        ),
        "factorization_machine": Search(
            sizes.factorization, tuning.FACTORIZATION_SPACE
        ),
        "ridge": Search(sizes.ridge, tuning.RIDGE_SPACE),
    }


def tune_boosted_regressor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sizes: ModelSizes = FULL,
) -> DataFrame:
    """Tune boosted trees over 50 trials and save the parameters with the lowest log revenue RMSE."""
    return _tune_revenue(
        spark, data_dir, output_dir, sizes, "boosted_regressor", "trees_grown"
    )


def tune_random_forest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sizes: ModelSizes = FULL,
) -> DataFrame:
    """Tune a random forest over 25 trials and save the parameters with the lowest log revenue RMSE."""
    return _tune_revenue(
        spark,
        data_dir,
        output_dir,
        sizes,
        "random_forest",
        _NO_MIN_SPLIT_ROWS,
        "trees_grown",
    )


def tune_factorization_machine(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sizes: ModelSizes = FULL,
) -> DataFrame:
    """Tune a factorization machine over 25 trials and save the parameters with the lowest log revenue RMSE."""
    return _tune_revenue(spark, data_dir, output_dir, sizes, "factorization_machine")


def tune_purchase_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sizes: ModelSizes = FULL,
) -> DataFrame:
    """Tune a small boosted purchase classifier over 25 trials and save the parameters with the highest ROC AUC."""
    holdout = Holdout.load(spark, data_dir, sizes.classifier)
    search = Search(
        sizes.classifier,
        tuning.SMALL_BOOSTED_SPACE,
        metric=tuning.AUC,
        tree_budget=sizes.boosting_budget,
    )
    result = search.run(holdout.fitting, holdout.valid, "purchased")
    result.save_best(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/tune_purchase_classifier/best_settings",
    )
    row_count, purchase_count = holdout.valid.selectExpr(
        "count(*)", "count_if(purchased = 1)"
    ).first()
    count_exprs = f"{row_count}L AS valid_rows", f"{purchase_count}L AS valid_purchases"
    trials = result.table(spark)
    return trials.selectExpr(
        "trial",
        *search.space,
        _NO_MIN_SPLIT_ROWS,
        "trees_grown",
        *count_exprs,
        "auc",
        "is_best",
    )


def auto_model_selection(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sizes: ModelSizes = FULL,
) -> DataFrame:
    """Tune every model family, refit the best model on all train sessions and forecast revenue per test visitor.

    Each row includes the selected ``family`` and its ``holdout_rmse``. The best trial of each family is
    written to ``selected_model/leaderboard``, alongside the forecast.
    """
    folder = resolve_output_folder(spark, output_dir)
    train, test = build_session_vectors(spark, data_dir)
    holdout = Holdout.split(train)
    searches = revenue_searches(sizes)
    equal_trial_searches = [
        replace(search, trials=sizes.trials_per_family) for search in searches.values()
    ]
    search_tasks = [
        partial(search.run, holdout.fitting, holdout.valid, TARGET)
        for search in equal_trial_searches
    ]
    results = zip(
        searches,
        run_concurrently(
            spark, search_tasks, estimate_fit_parallelism(holdout.fitting)
        ),
        strict=True,
    )
    best_trials = {
        family: result.best
        for family, result in results
        if result.best.score is not None
    }
    if not best_trials:
        raise ValueError(
            "No model could be scored, because no train session lies after the fitting period"
        )
    best_family = min(best_trials, key=lambda family: best_trials[family].score)

    leaderboard_rows = [
        (family, repr(trial.learner), trial.score, family == best_family)
        for family, trial in best_trials.items()
    ]
    leaderboard = create_small_dataframe(
        spark,
        leaderboard_rows,
        "family string, learner string, holdout_rmse double, is_best boolean",
    )
    parquet_sink(leaderboard, f"{folder}/selected_model/leaderboard")
    predictions = (
        best_trials[best_family]
        .learner.fit(training_rows(train, ["row_id"]), TARGET)
        .predict(test, "log_pred")
    )
    forecast = rollup_log_of_sum(
        predictions, [VISITOR_ID], predicted_amount(F.col("log_pred"))
    )
    metadata_columns = {
        "family": F.lit(best_family),
        "holdout_rmse": F.lit(best_trials[best_family].score),
    }
    return publish_forecast(
        forecast.withColumns(metadata_columns), folder, "selected_model"
    )


def _tune_revenue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    sizes: ModelSizes,
    family: str,
    *tree_columns: str,
) -> DataFrame:
    search = revenue_searches(sizes)[family]
    holdout = Holdout.load(spark, data_dir, search.learner)
    result = search.run(holdout.fitting, holdout.valid, TARGET)
    result.save_best(
        spark, f"{resolve_output_folder(spark, output_dir)}/tune_{family}/best_settings"
    )
    trials = result.table(spark).withColumn(
        "baseline_rmse", F.lit(holdout.baseline_rmse()).cast("double")
    )
    return trials.selectExpr(
        "trial", *search.space, *tree_columns, "rmse", "baseline_rmse", "is_best"
    )
