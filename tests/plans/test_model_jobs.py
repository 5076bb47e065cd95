"""Check that model jobs score every row exactly once and beat a constant baseline on held-out data."""

import json
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pytest import approx
from sessioncast.plans import tuning
from sessioncast.plans.inputs_sql import SESSIONS_CTE
from sessioncast.sources.folders import Journal
from tests.support import mark_accuracy_test, reference_rmse, run_sql

# Trial count and hyperparameter bounds for each tuning job.
SEARCHES = {
    tuning.tune_boosted_regressor: (
        50,
        {
            "trees": (250, 2500),
            "max_depth": (5, 25),
            "learning_rate": (0.005, 0.05),
            "max_bins": (100, 1000),
            "row_share": (0.6, 0.9),
            "column_share": (0.6, 0.9),
            "min_leaf_rows": (25, 50),
        },
    ),
    tuning.tune_random_forest: (25, {"trees": (50, 250), "min_leaf_rows": (1, 100)}),
    tuning.tune_factorization_machine: (
        25,
        {
            "factors": (4, 20),
            "learning_rate": (0.005, 0.1),
            "l2_penalty": (0.01, 0.5),
            "init_scale": (0.01, 0.5),
            "passes": (4, 50),
        },
    ),
    tuning.tune_purchase_classifier: (
        25,
        {
            "trees": (50, 250),
            "max_depth": (2, 12),
            "learning_rate": (0.00001, 1),
            "min_leaf_rows": (1, 100),
        },
    ),
}


def read_sessions(data_dir):
    return run_sql(f"WITH {SESSIONS_CTE} SELECT * FROM sessions", data_dir).to_pandas()


@pytest.fixture(scope="module")
def sessions(model_sample):
    return read_sessions(model_sample)


@pytest.fixture(scope="module")
def valid(sessions):
    return sessions.query("split == 'train' and visit_date > 20170531").sort_values(
        "row_id"
    )


@pytest.fixture(scope="module")
def baseline(sessions, valid):
    return reference_rmse(
        valid.y, sessions.query("split == 'train' and visit_date <= 20170531").y.mean()
    )


def holdout_error(scores, valid):
    scores = scores.sort_values("row_id")
    assert list(scores.row_id) == list(valid.row_id) and list(scores.y) == approx(
        list(valid.y)
    )
    return reference_rmse(scores.y, scores.log_pred)


def validate_and_split_scores(scores, sessions):
    """Check that scores cover all sessions with one fold per visitor, then split them into train and test."""
    keys = ["split", "row_id", "full_visitor_id"]
    assert sorted(scores[keys].itertuples(index=False)) == sorted(
        sessions[keys].itertuples(index=False)
    )
    train = scores.query("split == 'train'")
    test = scores.query("split == 'test'")
    assert (
        set(train.fold) == set(range(10))
        and train.groupby("full_visitor_id").fold.nunique().max() == 1
    )
    assert test.fold.isna().all()
    return train, test


def mean_forecast_by_activity(forecast, sessions):
    """Check session counts, then return mean forecasts for test visitors with and without a 10+ pageview session."""
    visitor_pageviews = (
        sessions.query("split == 'test'").groupby("full_visitor_id").pageviews
    )
    forecast = forecast.set_index("full_visitor_id")
    assert (
        forecast.sessions.to_dict() == visitor_pageviews.size().to_dict()
        and forecast.predicted_log_revenue.ge(0).all()
    )
    means = forecast.predicted_log_revenue.groupby(visitor_pageviews.max() >= 10).mean()
    return means[True], means[False]


def validate_and_get_best_trial(spark, job, trials, output_dir):
    """Return the best trial after checking that its parameters were saved and all trials are in the search space."""
    num_trials, search_space = SEARCHES[job]
    assert list(trials.trial) == list(range(1, num_trials + 1))
    assert all(
        trials[name].between(*bounds).all() for name, bounds in search_space.items()
    )
    (best_trial,) = trials[trials.is_best].to_dict("records")
    saved_params = Journal(
        spark, f"{output_dir}/{job.__name__}/best_settings"
    ).latest()[1]
    assert saved_params == {
        name: best_trial[name]
        for name in [*search_space, "trees_grown"]
        if name in best_trial
    }
    return best_trial


@mark_accuracy_test(
    tuning.tune_boosted_regressor,
    tuning.tune_random_forest,
    tuning.tune_factorization_machine,
)
def test_regressor_tuning_selects_lowest_rmse(spark, job, result, output, baseline):
    best_trial = validate_and_get_best_trial(spark, job, result, output)
    assert best_trial["rmse"] == result.rmse.min() < 0.9 * baseline and best_trial[
        "baseline_rmse"
    ] == approx(baseline)


@mark_accuracy_test(tuning.tune_purchase_classifier)
def test_classifier_tuning_selects_highest_auc(spark, job, result, output, valid):
    best_trial = validate_and_get_best_trial(spark, job, result, output)
    assert best_trial["auc"] == result.auc.max() > 0.9
    assert (best_trial["valid_rows"], best_trial["valid_purchases"]) == (
        len(valid),
        (valid.revenue > 0).sum(),
    )


@mark_accuracy_test(tuning.auto_model_selection)
def test_forecast_uses_best_model_family(result, output, sessions, baseline):
    leaderboard = pd.read_parquet(output / "selected_model/leaderboard").sort_values(
        "holdout_rmse", ignore_index=True
    )
    high_activity_mean, low_activity_mean = mean_forecast_by_activity(result, sessions)
    assert list(leaderboard.is_best) == [True, False, False, False, False]
    assert (
        set(result.family) == {leaderboard.family[0]}
        and leaderboard.holdout_rmse[0] < 0.9 * baseline
    )
    assert high_activity_mean > 5 * low_activity_mean
