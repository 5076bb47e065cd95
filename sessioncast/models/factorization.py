"""Factorization machines (Rendle, 2010), fitted by gradient descent with one distributed pass per step.

MLlib's implementation computes the gradient one row, feature and factor at a time and rescans the data for every
model. This one vectorizes each task with matrix products and shares each pass across all variants in a search.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, pairwise
from typing import Self

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessioncast.models.learners import Learner, Model
from sessioncast.models.matrix import FEATURES, estimate_fit_parallelism
from sessioncast.models.passes import PassRunner, passes_over, predict_blocks
from sessioncast.runtime import run_concurrently

# Sized so that a batch and its projections onto every model's factors fit in the CPU cache.
_ROWS_PER_BATCH = 512


@dataclass(frozen=True)
class FactorizationMachine(Learner):
    """Regressor with an intercept, linear terms and factorized pairwise interactions, trained on squared error.

    The features and label are standardized first, so the hyperparameters do not depend on the scale of the data.
    """

    factors: int = 12
    learning_rate: float = 0.05
    l2_penalty: float = 0.05
    init_scale: float = 0.1
    passes: int = 50
    seed: int = 1

    def fit(self, rows: DataFrame, label_col: str) -> FactorizationModel:
        return fit_factorization_machines([self], rows, label_col)[0]

    def held_out_losses(
        self, train_df: DataFrame, val_df: DataFrame, label_col: str, patience: int
    ) -> list[float]:
        """Return the validation SSE after each pass, stopping after ``patience`` passes without improvement."""
        losses = []
        with (
            passes_over(train_df, label_col) as train_runner,
            passes_over(val_df, label_col) as val_runner,
        ):
            for (model,) in _run_gradient_descent([self], train_runner):
                compute_sse = partial(
                    _squared_errors, model.weights, model.mean, model.spread
                )
                losses.append(val_runner.total(compute_sse, shape=(1,)).item())
                if len(losses) - 1 - np.argmin(losses) >= patience:
                    break
        return losses

    @classmethod
    def try_variants[T](
        cls,
        variants: Sequence[Self],
        rows: DataFrame,
        label_col: str,
        evaluate: Callable[[Model], T],
    ) -> list[T]:
        jobs = [
            partial(evaluate, model)
            for model in fit_factorization_machines(variants, rows, label_col)
        ]
        return run_concurrently(rows.sparkSession, jobs, estimate_fit_parallelism(rows))


@dataclass(frozen=True)
class FactorizationModel:
    """A fitted model whose ``weights`` hold the intercept, the linear terms and then each feature's factors.

    ``mean`` and ``spread`` (standard deviation) standardize the features. Their last element applies to the label.
    """

    weights: np.ndarray
    mean: np.ndarray
    spread: np.ndarray

    def predict(self, rows: DataFrame, name: str) -> DataFrame:
        return rows.withColumn(
            name,
            predict_blocks(partial(_predict, self.weights, self.mean, self.spread)),
        )


def fit_factorization_machines(
    machines: Sequence[FactorizationMachine], df: DataFrame, label_col: str
) -> list[FactorizationModel]:
    """Fit several factorization machines together, using only as many passes as the longest-running one needs."""
    with passes_over(df, label_col) as runner:
        return deque(_run_gradient_descent(machines, runner), maxlen=1).pop()


def _run_gradient_descent(
    machines: Sequence[FactorizationMachine], runner: PassRunner
) -> Iterator[list[FactorizationModel]]:
    """Run full-batch gradient descent, yielding the current models after each pass."""
    summarize = Summarizer.metrics("count", "mean", "std").summary
    summaries = runner.rows.select(
        summarize(F.col(FEATURES)), summarize(array_to_vector(F.array("label")))
    ).first()
    mean, std = (
        np.concatenate([summary[metric].toArray() for summary in summaries])
        for metric in ("mean", "std")
    )
    row_count, std = summaries[0]["count"], np.where(std > 0, std, 1.0)
    optimizers = [
        _NovoGradOptimizer(machine, features=len(mean) - 1) for machine in machines
    ]
    while active := [
        optimizer
        for optimizer in optimizers
        if optimizer.steps < optimizer.machine.passes
    ]:
        weights = [optimizer.weights for optimizer in active]
        end_offsets = np.cumsum([len(w) for w in weights])
        grad_sums = runner.total(
            partial(_gradient_sums, weights, mean, std), shape=(end_offsets[-1],)
        )
        for optimizer, grad_sum in zip(
            active, np.split(grad_sums, end_offsets[:-1]), strict=True
        ):
            optimizer.step(grad_sum / row_count)
        yield [
            FactorizationModel(optimizer.weights, mean, std) for optimizer in optimizers
        ]


class _NovoGradOptimizer:
    """NovoGrad optimizer (Ginsburg et al., 2019) that holds and updates the weights of one model.

    The linear terms and the factors are normalized as two separate layers. This keeps the step size independent
    of the number of features and concentrates the update on the features with the largest gradients.
    """

    MOMENTUM_DECAY, VARIANCE_DECAY, EPSILON = 0.7, 0.999, 1e-8

    def __init__(self, machine: FactorizationMachine, features: int):
        # Divide by sqrt(features) so the initial interactions stay small regardless of the feature count.
        scale = machine.init_scale / np.sqrt(features)
        factors = np.random.default_rng(machine.seed).normal(
            0.0, scale, features * machine.factors
        )
        self.machine, self.steps = machine, 0
        self.weights = np.concatenate([np.zeros(1 + features), factors])
        self._layer = np.repeat([0, 1], [1 + features, len(factors)])
        self._momentum = np.zeros(len(self.weights))
        self._variance = np.zeros(2)

    def step(self, gradient: np.ndarray) -> None:
        self.steps += 1
        self._variance += (1 - self.VARIANCE_DECAY) * (
            np.bincount(self._layer, gradient**2, 2) - self._variance
        )
        norms = (
            np.sqrt(self._variance / (1 - self.VARIANCE_DECAY**self.steps))
            + self.EPSILON
        )
        direction = (
            gradient / norms[self._layer] + self.machine.l2_penalty * self.weights
        )
        self._momentum = self.MOMENTUM_DECAY * self._momentum + direction
        self.weights = self.weights - self.machine.learning_rate * self._momentum


def _predict(
    weights: np.ndarray, mean: np.ndarray, spread: np.ndarray, features: np.ndarray
) -> np.ndarray:
    return (
        _forward(weights, (features - mean[:-1]) / spread[:-1]) * spread[-1] + mean[-1]
    )


def _squared_errors(
    weights: np.ndarray,
    mean: np.ndarray,
    spread: np.ndarray,
    blocks: Iterator[np.ndarray],
) -> np.ndarray:
    errors = (
        _predict(weights, mean, spread, block[:, :-1]) - block[:, -1]
        for block in blocks
    )
    return np.array([sum(error @ error for error in errors)], float)


def _gradient_sums(
    machines: Sequence[np.ndarray],
    mean: np.ndarray,
    spread: np.ndarray,
    blocks: Iterator[np.ndarray],
) -> np.ndarray:
    """Return the gradient of half the squared error, summed over a task's rows and concatenated across models.

    The weights of all models are stacked so that each matrix product reads the rows only once.
    """
    num_features = len(mean) - 1
    intercepts, linear = np.split(
        np.array([weights[: 1 + num_features] for weights in machines]), [1], axis=1
    )
    factors = [
        weights[1 + num_features :].reshape(num_features, -1).T for weights in machines
    ]
    factor_slices = [
        slice(*bounds) for bounds in pairwise(accumulate(map(len, factors), initial=0))
    ]
    stacked = np.vstack(factors)
    half_norms = np.array([(matrix**2).sum(axis=0) / 2 for matrix in factors])
    grad_intercepts, grad_linear, weighted_squares, grad_factors = map(
        np.zeros_like, (intercepts, linear, linear, stacked)
    )
    for block in blocks:
        for start in range(0, len(block), _ROWS_PER_BATCH):
            batch = (block[start : start + _ROWS_PER_BATCH] - mean) / spread
            x = batch[:, :-1]
            x_squared = (batch**2)[:, :-1]
            y = batch[:, -1]
            projected = stacked @ x.T
            errors = intercepts + linear @ x.T - half_norms @ x_squared.T - y
            for error, factor_slice in zip(errors, factor_slices, strict=True):
                model_projection = projected[factor_slice]
                error += np.einsum("ij,ij->j", model_projection, model_projection) / 2
                model_projection *= error
            grad_intercepts += errors.sum(axis=1, keepdims=True)
            grad_linear += errors @ x
            weighted_squares += errors @ x_squared
            grad_factors += projected @ x
    grad_sums = []
    for model_idx, factor_slice in enumerate(factor_slices):
        model_grad_factors = (
            grad_factors[factor_slice]
            - stacked[factor_slice] * weighted_squares[model_idx]
        )
        grad_sums += [
            grad_intercepts[model_idx],
            grad_linear[model_idx],
            model_grad_factors.T.ravel(),
        ]
    return np.concatenate(grad_sums)


def _forward(weights: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Compute predictions for standardized rows without materializing feature pairs."""
    intercept, linear, factors = np.split(weights, [1, 1 + x.shape[1]])
    factors = factors.reshape(x.shape[1], -1)
    projected = x @ factors
    interactions = (
        np.einsum("ij,ij->i", projected, projected) - x**2 @ (factors**2).sum(axis=1)
    ) / 2
    return intercept + x @ linear + interactions
