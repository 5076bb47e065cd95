"""The learner interface, and the MLlib-based random forest and ridge learners.

A learner is an immutable set of hyperparameters. Use ``dataclasses.replace`` to create a variant.
"""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import ClassVar, Protocol, Self

import numpy as np
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.regression import (
    LinearRegression,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessioncast.models.matrix import FEATURES, estimate_fit_parallelism
from sessioncast.runtime import run_concurrently

logger = logging.getLogger(__name__)

# Maximum tree depth supported by MLlib.
MAX_DEPTH = 30

# The whole model is held in memory and sent to every executor, at about 100 bytes per node.
MAX_NODES = 10_000_000

# Per-task memory for split statistics, on top of what Spark tracks. Tree levels that exceed it take extra passes.
_FOREST_STATISTICS_MB = 64


class ModelTooLarge(ValueError):
    """Raised when a model could exceed ``max_nodes``, rather than silently fitting a smaller one."""


class TreeSettings(Protocol):
    trees: int
    max_depth: int
    min_leaf_rows: int
    max_nodes: int


class Model(Protocol):
    def predict(self, rows: DataFrame, name: str) -> DataFrame:
        """Add the prediction for each row's ``features`` as the column ``name``."""


class Learner(ABC):
    # Whether the feature vector may contain category indices.
    reads_categories: ClassVar[bool] = False

    @abstractmethod
    def fit(self, rows: DataFrame, label_col: str) -> Model:
        """Fit a model that predicts ``label_col`` from ``features``."""

    @classmethod
    def try_variants[T](
        cls,
        variants: Sequence[Self],
        rows: DataFrame,
        label_col: str,
        evaluate: Callable[[Model], T],
    ) -> list[T | None]:
        """Fit hyperparameter variants concurrently, keeping only the result of ``evaluate`` for each model.

        A variant whose model would be too large logs a warning and returns None instead of aborting the search.
        """

        def fit_and_evaluate(variant: Self) -> T | None:
            try:
                return evaluate(variant.fit(rows, label_col))
            except ModelTooLarge as exc:
                logger.warning("No score for %s: %s", variant, exc)
                return None

        return run_concurrently(
            rows.sparkSession,
            [partial(fit_and_evaluate, v) for v in variants],
            estimate_fit_parallelism(rows),
        )


def check_node_limit(num_nodes: int, max_nodes: int) -> None:
    if num_nodes > max_nodes:
        raise ModelTooLarge(
            f"The model could reach {num_nodes:,} nodes, but max_nodes is {max_nodes:,}."
            " Lower trees or max_depth, or raise min_leaf_rows or max_nodes."
        )


def check_projected_size(
    learner: TreeSettings,
    rows: DataFrame,
    measure_tree_size: Callable[[], int],
    existing_nodes: int = 0,
) -> None:
    """Raise ``ModelTooLarge`` before fitting if the projected node count exceeds ``max_nodes``.

    An upper bound from the depth, or else the row count, is often enough to rule this out. Otherwise,
    ``measure_tree_size`` fits one tree to get its size, provided a single tree cannot exceed the limit.
    """
    budget_per_tree = (learner.max_nodes - existing_nodes) // learner.trees
    nodes_per_tree = 2 ** (learner.max_depth + 1) - 1
    if nodes_per_tree > budget_per_tree:
        nodes_per_tree = min(nodes_per_tree, 2 * rows.count() // learner.min_leaf_rows)
    if budget_per_tree < nodes_per_tree <= learner.max_nodes:
        nodes_per_tree = measure_tree_size()
    check_node_limit(existing_nodes + learner.trees * nodes_per_tree, learner.max_nodes)


@dataclass(frozen=True)
class MLlibModel:
    """A fitted MLlib stage and the expression that extracts the prediction from its output columns."""

    stage: Transformer
    prediction: Column

    def predict(self, rows: DataFrame, name: str) -> DataFrame:
        return self.stage.transform(rows).select(
            *rows.columns, self.prediction.alias(name)
        )


@dataclass(frozen=True)
class RandomForest(Learner):
    """Random forest regressor. Each tree is trained on a bootstrap sample and considers every feature.

    Deep trees with small leaves scale with the data size, so fitting fails if the forest would exceed ``max_nodes``.
    """

    reads_categories: ClassVar[bool] = True

    trees: int = 500
    max_depth: int = MAX_DEPTH
    min_leaf_rows: int = 1
    max_bins: int = 100
    max_nodes: int = MAX_NODES
    seed: int = 1

    def fit(self, rows: DataFrame, label_col: str) -> MLlibModel:
        check_projected_size(
            self, rows, lambda: self._grow(rows, label_col, trees=1).totalNumNodes
        )
        forest = self._grow(rows, label_col, self.trees)
        # Clip predictions: leaf means come from differences of sums, so rounding can push them outside the label range.
        low, high = rows.agg(F.min(label_col), F.max(label_col)).first()
        return MLlibModel(
            forest, F.least(F.greatest("prediction", F.lit(low)), F.lit(high))
        )

    def _grow(
        self, rows: DataFrame, label_col: str, trees: int
    ) -> RandomForestRegressionModel:
        return RandomForestRegressor(
            labelCol=label_col,
            numTrees=trees,
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_leaf_rows,
            maxBins=self.max_bins,
            featureSubsetStrategy="all",
            maxMemoryInMB=_FOREST_STATISTICS_MB,
            seed=self.seed,
        ).fit(rows)


@dataclass(frozen=True)
class LinearModel(MLlibModel):
    coefficients: Sequence[float]
    intercept: float


@dataclass(frozen=True)
class Ridge(Learner):
    """Minimizes the sum of squared errors plus ``alpha`` times the sum of squared coefficients.

    The intercept is not penalized and the features are not rescaled.
    """

    alpha: float = 1.0

    def fit(self, rows: DataFrame, label_col: str) -> LinearModel:
        agg_exprs = (
            F.count(label_col),
            F.stddev_pop(label_col),
            Summarizer.variance(F.col(FEATURES)),
        )
        row_count, label_std, variances = rows.agg(*agg_exprs).first()
        # Drop constant features: their coefficient is 0, and they would make MLlib fall back from its exact solver.
        nonconstant_indices = np.flatnonzero(variances.toArray()).tolist() or [0]
        slicer = VectorSlicer(
            inputCol=FEATURES, outputCol="_varying", indices=nonconstant_indices
        )
        regression = LinearRegression(
            featuresCol="_varying",
            labelCol=label_col,
            # Compensate for MLlib using the mean error and dividing the penalty by the label's standard deviation.
            regParam=self.alpha * label_std / row_count,
            standardization=False,
        ).fit(slicer.transform(rows))
        coefficients = np.zeros(len(variances))
        coefficients[nonconstant_indices] = regression.coefficients.toArray()
        pipeline = PipelineModel([slicer, regression])
        return LinearModel(
            pipeline, F.col("prediction"), coefficients.tolist(), regression.intercept
        )
