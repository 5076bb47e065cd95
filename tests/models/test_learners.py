import numpy as np
import pytest
from pytest import approx

from sessioncast.models import learners
from sessioncast.models.learners import RandomForest, Ridge
from sessioncast.models.tuning import RMSE


@pytest.mark.parametrize("alpha", [1.0, 300.0])
def test_ridge_matches_closed_form_with_constant_and_duplicate_features(
    vectors, predictions, alpha
):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(80, 2)) * [1, 50]
    x = np.column_stack([x, np.full(80, 0.1), x[:, 0]])
    y = 3 + x @ [2, -0.1, 0, 0] + rng.normal(size=80)
    centered = x - x.mean(axis=0)
    coefficients = np.linalg.solve(
        centered.T @ centered + alpha * np.eye(4), centered.T @ y
    )

    df = vectors(x, y)
    model = Ridge(alpha).fit(df, "y")
    assert model.coefficients == approx(coefficients, abs=1e-9)
    assert predictions(model, df) == approx(y.mean() + centered @ coefficients)


def test_ridge_predicts_constant_label(vectors):
    model = Ridge().fit(vectors(np.eye(3), np.full(3, 2.0)), "y")
    assert (model.coefficients, model.intercept) == ([0, 0, 0], 2)


def test_forest_learns_step_function_within_max_depth(noisy_step):
    model = RandomForest(trees=5, max_depth=2).fit(noisy_step.filter("fold > 0"), "y")
    assert (
        RMSE.measure(model.predict(noisy_step.filter("fold = 0"), "p"), "y", "p") < 1.25
    )
    assert all(3 <= tree.numNodes <= 7 for tree in model.stage.trees)


def test_rejects_forest_only_if_estimated_size_exceeds_max_nodes(noisy_step):
    forest = RandomForest(trees=20, max_depth=8, max_nodes=1_000)
    with pytest.raises(ValueError, match="max_nodes is 1,000"):
        forest.fit(noisy_step, "y")
    assert (
        forest.fit(
            noisy_step.withColumn("y", noisy_step.y * 0), "y"
        ).stage.totalNumNodes
        == 20
    )


def test_forest_limits_histogram_memory_without_changing_predictions(
    noisy_step, predictions, monkeypatch
):
    forest = RandomForest(trees=2, max_depth=3)
    model = forest.fit(noisy_step, "y")
    assert model.stage.getMaxMemoryInMB() <= 64

    monkeypatch.setattr(learners, "_FOREST_STATISTICS_MB", 0)
    assert predictions(forest.fit(noisy_step, "y"), noisy_step) == approx(
        predictions(model, noisy_step)
    )
