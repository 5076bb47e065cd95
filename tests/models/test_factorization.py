import tracemalloc
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from sessioncast.models import factorization
from sessioncast.models.factorization import (
    FactorizationMachine,
    FactorizationModel,
    fit_factorization_machines,
)
from sessioncast.models.tuning import RMSE


@pytest.fixture(scope="module")
def product_rows(vectors):
    """Return training data whose label depends on a pairwise feature interaction that a linear model cannot learn."""
    x = np.column_stack([np.random.default_rng(4).normal(size=(600, 3)), np.ones(600)])
    return vectors(x * [1, 1000, 1, 1], 10 + 3 * x[:, 0] * x[:, 1] + x[:, 2])


def test_prediction_sums_all_pairwise_interactions(vectors, predictions):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(5, 4))
    linear = rng.normal(size=4)
    factors = rng.normal(size=(4, 2))
    model = FactorizationModel(
        np.concatenate([[7], linear, factors.ravel()]),
        mean=np.zeros(5),
        spread=np.ones(5),
    )
    interactions = sum(
        factors[i] @ factors[j] * x[:, i] * x[:, j]
        for i, j in combinations(range(4), 2)
    )
    assert predictions(model, vectors(x, np.zeros(5))) == approx(
        7 + x @ linear + interactions
    )


def test_learns_feature_interaction(product_rows):
    learner = FactorizationMachine(
        factors=3, learning_rate=0.1, l2_penalty=0.01, passes=40
    )
    model = learner.fit(product_rows.filter("fold > 0"), "y")
    assert (
        RMSE.measure(model.predict(product_rows.filter("fold = 0"), "p"), "y", "p")
        < 0.6
    )


def test_weights_are_unaffected_by_joint_training_and_partitioning(product_rows):
    learners = [
        FactorizationMachine(factors=2, passes=2),
        FactorizationMachine(factors=5, passes=4),
    ]
    models = fit_factorization_machines(learners, product_rows.repartition(3), "y")
    for learner, model in zip(learners, models, strict=True):
        assert model.weights == approx(learner.fit(product_rows, "y").weights, abs=1e-8)


def test_stops_early_when_validation_loss_stops_improving(product_rows):
    train_df = product_rows.filter("fold > 0")
    validation_df = product_rows.filter("fold = 0").withColumn("y", F.lit(10.0))
    losses = FactorizationMachine().held_out_losses(
        train_df, validation_df, "y", patience=3
    )
    best_epoch = losses.index(min(losses)) + 1
    assert len(losses) == best_epoch + 3 < 50
    refitted_model = FactorizationMachine(passes=best_epoch).fit(train_df, "y")
    assert 200 * RMSE.measure(
        refitted_model.predict(validation_df, "p"), "y", "p"
    ) ** 2 == approx(min(losses))


def test_stacked_gradients_match_finite_differences_without_copying_block():
    rng = np.random.default_rng(8)
    block = rng.normal(size=(20_001, 7))
    mean = rng.normal(size=7)
    std = 1 + rng.random(7)
    model_weights = [rng.normal(size=7 + 6 * factors) for factors in (1, 4, 2)]
    tracemalloc.start()
    gradients = factorization._gradient_sums(model_weights, mean, std, iter([block]))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()

    def loss(weights):
        return (
            factorization._squared_errors(weights, mean, std, iter([block])).item()
            / std[-1] ** 2
            / 2
        )

    expected = [
        (loss(w + step) - loss(w - step)) / 2e-5
        for w in model_weights
        for step in 1e-5 * np.eye(len(w))
    ]
    assert gradients == approx(expected, rel=1e-5)
    assert peak_bytes < block.nbytes / 2
