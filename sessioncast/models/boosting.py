"""Gradient-boosted trees on MLlib, with patience-based early stopping."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager, ExitStack
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import ClassVar, Self

from py4j.java_gateway import JavaObject
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessioncast.models.learners import (
    MAX_NODES,
    Learner,
    MLlibModel,
    Model,
    check_projected_size,
)
from sessioncast.models.matrix import FEATURES
from sessioncast.runtime import cached_on_disk

# Lower bound on the log loss Hessian p(1 - p). Limits the Newton step for confidently misclassified rows.
_MIN_CURVATURE = 0.05


@dataclass(frozen=True)
class BoostedTrees(Learner):
    """Gradient boosting with squared error loss, or log loss on a binary label when ``classify`` is set.

    MLlib gives the first tree full weight and applies the learning rate to subsequent trees. Fitting fails
    before training any trees that could push the model over ``max_nodes``.
    """

    reads_categories: ClassVar[bool] = True

    trees: int = 520
    learning_rate: float = 0.01
    max_depth: int = 8
    min_leaf_rows: int = 40
    row_share: float = 0.8
    column_share: float = 0.9
    max_bins: int = 255
    max_nodes: int = MAX_NODES
    classify: bool = False
    seed: int = 56

    def fit(self, rows: DataFrame, label_col: str) -> BoostedModel:
        with cached_on_disk(_mllib_training_query(rows, label_col, self.classify)):
            return self._grow(rows, label_col)

    @classmethod
    def try_variants[T](
        cls,
        variants: Sequence[Self],
        rows: DataFrame,
        label_col: str,
        evaluate: Callable[[Model], T],
    ) -> list[T | None]:
        """Fit and evaluate the variants on a shared cache of the validated training data."""
        with ExitStack() as stack:
            for classify in {variant.classify for variant in variants}:
                stack.enter_context(
                    cached_on_disk(_mllib_training_query(rows, label_col, classify))
                )
            return super().try_variants(variants, rows, label_col, evaluate)

    def fit_until_stalled(
        self, train_df: DataFrame, val_df: DataFrame, label_col: str, patience: int
    ) -> EarlyStoppingResult:
        """Train until validation loss has not improved for ``patience`` iterations, or ``trees`` is reached.

        MLlib has no patience setting, so trees are added in batches of ``patience``, each fitted to the
        residuals of the current model. Existing trees are never retrained.
        """
        model = replace(self, trees=min(self.trees, 2 * patience)).fit(
            train_df, label_col
        )
        while True:
            result = EarlyStoppingResult(
                model, truncate_at_early_stop(model.losses(val_df), patience)
            )
            if (
                model.length == self.trees
                or len(result.losses) - result.best_length >= patience
            ):
                return result
            model = self._continue(
                model, train_df, label_col, min(patience, self.trees - model.length)
            )

    def _continue(
        self, model: BoostedModel, df: DataFrame, label_col: str, num_trees: int
    ) -> BoostedModel:
        """Extend the model with trees fitted to the Newton step, which equals the residual for squared error."""
        prediction = F.col("_so_far")
        hessian = (
            F.greatest(prediction * (1 - prediction), F.lit(_MIN_CURVATURE))
            if self.classify
            else F.lit(1.0)
        )
        newton_cols = {
            "_step": (F.col(label_col) - prediction) / hessian,
            "_weight": hessian,
        }
        batch_learner = replace(
            self, trees=num_trees, classify=False, seed=self.seed + model.length
        )
        residual_df = model.predict(df, "_so_far").withColumns(newton_cols)
        batch_model = batch_learner._grow(
            residual_df, "_step", model.ensemble.totalNumNodes, weightCol="_weight"
        )
        # The batch's first tree has full weight, so scale the batch to match the cumulative effect of the learning rate.
        scale = 1 - (1 - min(self.learning_rate, 1)) ** num_trees
        # MLlib's classifier trees sum to half the log odds.
        return model.followed_by(batch_model, scale / 2 if self.classify else scale)

    def _grow(
        self, df: DataFrame, label_col: str, existing_nodes: int = 0, **options: str
    ) -> BoostedModel:
        estimator = (GBTClassifier if self.classify else GBTRegressor)(
            labelCol=label_col,
            maxIter=self.trees,
            # MLlib's losses, and therefore its gradients, are twice the standard definitions.
            stepSize=self.learning_rate / 2,
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_leaf_rows,
            subsamplingRate=self.row_share,
            featureSubsetStrategy=str(float(self.column_share)),
            maxBins=self.max_bins,
            seed=self.seed,
            **options,
        )
        check_projected_size(
            self,
            df,
            lambda: estimator.fit(df, {estimator.maxIter: 1}).totalNumNodes,
            existing_nodes,
        )
        return BoostedModel(estimator.fit(df))


@dataclass(frozen=True)
class BoostedModel:
    """A fitted GBT model that predicts a regression target or the probability of the positive class."""

    ensemble: GBTClassificationModel | GBTRegressionModel

    @classmethod
    def load(cls, path: str, is_classifier: bool) -> BoostedModel:
        return cls(
            (GBTClassificationModel if is_classifier else GBTRegressionModel).load(path)
        )

    def save(self, path: str) -> None:
        self.ensemble.save(path)

    @property
    def classifies(self) -> bool:
        return isinstance(self.ensemble, GBTClassificationModel)

    @property
    def length(self) -> int:
        return self.ensemble.getNumTrees

    def predict(self, rows: DataFrame, name: str) -> DataFrame:
        if not self.classifies:
            return MLlibModel(self.ensemble, F.col("prediction")).predict(rows, name)
        # MLlib's probability column holds the same value, but allocates an extra vector per row.
        half_log_odds = F.unwrap_udt(F.col("rawPrediction"))["values"][1]
        return MLlibModel(
            self.ensemble, 1 - 1 / (1 + F.exp(2 * half_log_odds))
        ).predict(rows, name)

    def losses(self, df: DataFrame) -> list[float]:
        """Compute the mean loss after each boosting iteration in a single pass."""
        loss_args = () if self.classifies else ("squared",)
        return list(self.ensemble.evaluateEachIteration(df, *loss_args))

    def first_trees(self, num_trees: int) -> BoostedModel:
        """Return the model truncated to its first ``num_trees`` trees."""
        if num_trees == self.length:
            return self
        java_model = self.ensemble._java_obj
        return self._made_of(
            java_model.trees()[:num_trees], java_model.treeWeights()[:num_trees]
        )

    def followed_by(self, other: BoostedModel, scale: float) -> BoostedModel:
        """Return a model with the trees of ``other`` appended and their weights multiplied by ``scale``."""
        java_model = self.ensemble._java_obj
        java_other = other.ensemble._java_obj
        weights = [
            *java_model.treeWeights(),
            *(scale * weight for weight in java_other.treeWeights()),
        ]
        return self._made_of([*java_model.trees(), *java_other.trees()], weights)

    def label_spread(self, is_train: Column) -> Column:
        """Build an aggregate expression for the training row count and label variance."""
        return F.struct(
            F.count_if(is_train),
            F.var_pop(F.when(is_train, F.col(self.ensemble.getLabelCol()))),
        )

    def gains(
        self,
        train_df: DataFrame,
        sources: Sequence[str],
        label_stats: tuple[int, float] | None = None,
    ) -> Gains:
        """Attribute a regressor's reduction in training squared error to ``sources``, one per feature index.

        Each tree's reduction is measured directly, so it reflects the learning rate, and is then distributed over
        the tree's splits in proportion to their gain. Pass the ``label_spread`` result as ``label_stats`` to skip a scan.
        """
        row_count, variance = (
            label_stats or train_df.agg(self.label_spread(F.lit(True))).first()[0]
        )
        sse = [row_count * mse for mse in (variance, *self.losses(train_df))]
        by_source = dict.fromkeys(sources, 0.0)
        for tree, (before, after) in zip(
            self.ensemble.trees, pairwise(sse), strict=True
        ):
            for feature_idx, importance in enumerate(
                tree.featureImportances.toArray().tolist()
            ):
                # A tree trained on a subsample can increase the overall error, so clamp its gain at zero.
                by_source[sources[feature_idx]] += importance * max(before - after, 0.0)
        return Gains(by_source, base_sse=sse[0], fit_sse=sse[-1])

    def _made_of(
        self, trees: Sequence[JavaObject], weights: Sequence[float]
    ) -> BoostedModel:
        # The constructor that takes trees and weights is public, but has no Python wrapper.
        original = self.ensemble._java_obj
        jvm = SparkSession.active()._jvm
        to_java_array = self.ensemble._new_java_array
        tree_class = jvm.org.apache.spark.ml.regression.DecisionTreeRegressionModel
        model_class = getattr(jvm, original.getClass().getName())
        java_model = model_class(
            original.uid(),
            to_java_array(trees, tree_class),
            to_java_array(weights, jvm.double),
        )
        ensemble = self.ensemble._copyValues(type(self.ensemble)(java_model))
        ensemble._transfer_params_to_java()
        return BoostedModel(ensemble)


@dataclass(frozen=True)
class Gains:
    """Sum of squared errors for the mean baseline and the model, with the reduction attributed to each source."""

    by_source: dict[str, float]
    base_sse: float
    fit_sse: float

    def share(self, source: str) -> float:
        total = sum(self.by_source.values())
        return self.by_source[source] / total if total else 0.0


@dataclass(frozen=True)
class EarlyStoppingResult:
    """The trained model and its per-iteration validation losses up to the stopping point."""

    grown: BoostedModel
    losses: Sequence[float]

    @property
    def best_length(self) -> int:
        return self.losses.index(min(self.losses)) + 1

    def best_model(self) -> BoostedModel:
        return self.grown.first_trees(self.best_length)


def truncate_at_early_stop(losses: Sequence[float], patience: int) -> list[float]:
    """Truncate the losses after ``patience`` consecutive iterations without improvement."""
    best_index = 0
    for index, loss in enumerate(losses):
        if loss < losses[best_index]:
            best_index = index
        if index - best_index >= patience:
            return list(losses[: index + 1])
    return list(losses)


def _mllib_training_query(df: DataFrame, label_col: str, classify: bool) -> DataFrame:
    """Build the input query that MLlib runs three times per fit, validating every value each time.

    Spark reuses cached results for equivalent query plans, so caching this query lets every fit skip that validation.
    """
    jvm = df.sparkSession._jvm
    # The plans only match when built from MLlib's own expressions, which have no Python wrapper.
    utils = getattr(getattr(jvm, "org.apache.spark.ml.util.DatasetUtils$"), "MODULE$")
    num_classes = jvm.scala.Option.apply(2)
    labels = (
        utils.checkClassificationLabels(label_col, num_classes)
        if classify
        else utils.checkRegressionLabels(label_col)
    )
    columns = Column(labels), F.lit(1.0), Column(utils.checkNonNanVectors(FEATURES))
    return df.withColumn(label_col, F.col(label_col).cast("double")).select(*columns)
