"""Random hyperparameter search on a single validation set (Bergstra and Bengio, 2012).

Trials are independent, so several can run concurrently, each as a distributed fit. The best
trial is selected on the validation set, so its validation score is optimistically biased.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from random import Random
from typing import Any, ClassVar

from pyspark.sql import DataFrame, SparkSession

from sessioncast.models.learners import Learner, Model
from sessioncast.operators.metrics import roc_auc, root_mean_squared_error
from sessioncast.runtime import create_small_dataframe
from sessioncast.sources.folders import Journal

logger = logging.getLogger(__name__)

_TREES_GROWN = "trees_grown"


@dataclass(frozen=True)
class IntRange:
    low: int
    high: int
    sql_type: ClassVar[str] = "int"

    def draw(self, rng: Random) -> int:
        return rng.randint(self.low, self.high)


@dataclass(frozen=True)
class FloatRange:
    low: float
    high: float
    log_scale: bool = False
    sql_type: ClassVar[str] = "double"

    def draw(self, rng: Random) -> float:
        if self.log_scale:
            return min(self.high, self.low * (self.high / self.low) ** rng.random())
        return rng.uniform(self.low, self.high)


type Space = Mapping[str, IntRange | FloatRange]

# Search spaces for each learner type. Bounds are inclusive.
BOOSTED_SPACE = {
    "trees": IntRange(250, 2500),
    "max_depth": IntRange(5, 25),
    "learning_rate": FloatRange(0.005, 0.05, log_scale=True),
    "max_bins": IntRange(100, 1000),
    "row_share": FloatRange(0.6, 0.9),
    "column_share": FloatRange(0.6, 0.9),
    "min_leaf_rows": IntRange(25, 50),
}
SMALL_BOOSTED_SPACE = {
    "trees": IntRange(50, 250),
    "max_depth": IntRange(2, 12),
    "learning_rate": FloatRange(0.00001, 1.0, log_scale=True),
    "min_leaf_rows": IntRange(1, 100),
}
FOREST_SPACE = {"trees": IntRange(50, 250), "min_leaf_rows": IntRange(1, 100)}
EXTRA_TREES_SPACE = {**FOREST_SPACE, "min_split_rows": IntRange(2, 100)}
FACTORIZATION_SPACE = {
    "factors": IntRange(4, 20),
    "learning_rate": FloatRange(0.005, 0.1),
    "l2_penalty": FloatRange(0.01, 0.5),
    "init_scale": FloatRange(0.01, 0.5),
    "passes": IntRange(4, 50),
}
RIDGE_SPACE = {"alpha": FloatRange(0.01, 100.0, log_scale=True)}


@dataclass(frozen=True)
class Metric:
    """An evaluation metric.

    ``measure`` takes a scored DataFrame and its label and prediction column names. It returns the score,
    or None if the score is undefined.
    """

    name: str
    minimize: bool
    measure: Callable[[DataFrame, str, str], float | None] = field(repr=False)


def _rmse_of_all_rows(scored: DataFrame, label: str, prediction: str) -> float | None:
    rmse = scored.agg(
        root_mean_squared_error(scored[label], scored[prediction])
    ).first()[0]
    return rmse if rmse is not None and math.isfinite(rmse) else None


RMSE = Metric("rmse", True, _rmse_of_all_rows)
AUC = Metric(
    "auc",
    False,
    lambda scored, label, prediction: roc_auc(scored, label, prediction).first().auc,
)


@dataclass(frozen=True)
class Trial:
    """The sampled hyperparameters, the evaluated learner (possibly with a capped tree count) and its score."""

    settings: Mapping[str, Any]
    learner: Learner
    score: float | None


@dataclass(frozen=True)
class Search:
    """Random search over the hyperparameters of ``learner``. ``tree_budget`` caps the trees per trial."""

    learner: Learner
    space: Space
    trials: int = 25
    metric: Metric = RMSE
    tree_budget: int | None = None
    seed: int = 42

    def run(
        self, train_df: DataFrame, validation_df: DataFrame, label: str
    ) -> SearchResult:
        def evaluate(model: Model) -> float | None:
            return self.metric.measure(
                model.predict(validation_df, "_prediction"), label, "_prediction"
            )

        rng = Random(self.seed)
        param_sets = [
            {name: bounds.draw(rng) for name, bounds in self.space.items()}
            for _ in range(self.trials)
        ]
        variants = [replace(self.learner, **params) for params in param_sets]
        if self.tree_budget is not None:
            variants = [
                replace(variant, trees=min(variant.trees, self.tree_budget))
                for variant in variants
            ]
        # Deduplicate: samples can repeat, especially under a tree budget, and equal parameters give the same model.
        unique_variants = [
            variant for i, variant in enumerate(variants) if variant not in variants[:i]
        ]
        variant_scores = self.learner.try_variants(
            unique_variants, train_df, label, evaluate
        )
        scores = [
            variant_scores[unique_variants.index(variant)] for variant in variants
        ]
        result = SearchResult(
            self,
            [Trial(*trial) for trial in zip(param_sets, variants, scores, strict=True)],
        )
        logger.info(
            "The best %s is %s, from %s",
            self.metric.name,
            result.best.score,
            result.best.learner,
        )
        return result


@dataclass(frozen=True)
class SearchResult:
    search: Search
    trials: Sequence[Trial]

    @property
    def best(self) -> Trial:
        """The best-scoring trial. Ties go to the earliest trial, and trials without a score rank last."""
        sign = 1 if self.search.metric.minimize else -1
        return min(
            self.trials,
            key=lambda trial: math.inf if trial.score is None else sign * trial.score,
        )

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``trial`` (1-based) with its hyperparameters, ``trees_grown``, score and ``is_best``."""
        best = self.best if self.best.score is not None else None
        rows = [
            (
                number,
                *trial.settings.values(),
                getattr(trial.learner, "trees", None),
                trial.score,
                trial is best,
            )
            for number, trial in enumerate(self.trials, start=1)
        ]
        params_ddl = ", ".join(
            f"{name} {bounds.sql_type}" for name, bounds in self.search.space.items()
        )
        schema = f"trial int, {params_ddl}, {_TREES_GROWN} int, {self.search.metric.name} double, is_best boolean"
        return create_small_dataframe(spark, rows, schema)

    def save_best(self, spark: SparkSession, folder: str) -> None:
        """Save the best trial's hyperparameters and, if a tree budget is set, its actual ``trees_grown``."""
        tree_metadata = (
            {}
            if self.search.tree_budget is None
            else {_TREES_GROWN: self.best.learner.trees}
        )
        Journal(spark, folder).append({**self.best.settings, **tree_metadata})


def with_saved_settings[L: Learner](learner: L, spark: SparkSession, folder: str) -> L:
    """Return a copy of ``learner`` with the best hyperparameters from the latest search saved to ``folder``."""
    _, params = Journal(spark, folder).latest()
    if params is None:
        raise FileNotFoundError(f"No search has been saved to {folder}")
    params.pop(_TREES_GROWN, None)
    return replace(learner, **params)
