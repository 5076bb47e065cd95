import numpy as np
import pytest

from sessioncast.models.matrix import training_rows, append_features
from tests.support import make_df


@pytest.fixture(scope="session")
def vectors(spark):
    """Return a factory for training DataFrames (``row_id``, ``fold``, ``y``, ``features``) from a matrix and labels."""

    def make_training_df(x, y):
        feature_cols = [f"x{i}" for i in range(x.shape[1])]
        schema = ", ".join(
            [
                "row_id long, fold int, y double",
                *(f"{name} double" for name in feature_cols),
            ]
        )
        df = make_df(
            spark,
            schema,
            *[(row_id, row_id % 3, y[row_id], *x[row_id]) for row_id in range(len(x))],
        )
        return training_rows(
            append_features(df, feature_cols, keep_existing=False).drop(*feature_cols),
            ["row_id"],
        )

    return make_training_df


@pytest.fixture(scope="session")
def predictions():
    def collect_predictions(model, df):
        return np.array(sorted(model.predict(df, "p").select("row_id", "p").collect()))[
            :, 1
        ]

    return collect_predictions


@pytest.fixture(scope="session")
def noisy_step(vectors):
    """Return training data whose label is a step function (0 or 4) of the first feature plus standard normal noise."""
    rng = np.random.default_rng(0)
    x = rng.normal(size=(600, 3))
    return vectors(x, 4.0 * (x[:, 0] > 0) + rng.normal(size=600))
