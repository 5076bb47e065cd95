from dataclasses import replace
from random import Random
from statistics import median

import pytest

from sessioncast.models.tuning import (
    Metric,
    FloatRange,
    Search,
    IntRange,
    with_saved_settings,
)
from tests.models.stand_ins import ConstantLearner
from tests.support import make_df


def value_above_one(scored, label, prediction):
    value = scored.first()[prediction]
    return value if value > 1 else None


SEARCH_SPACE = {"value": FloatRange(0, 3), "trees": IntRange(1, 9)}
SEARCH = Search(
    ConstantLearner(),
    SEARCH_SPACE,
    trials=12,
    metric=Metric("score", True, value_above_one),
    tree_budget=4,
)


@pytest.fixture
def run(spark):
    df = make_df(spark, "y double", (0.0,))
    return lambda search: search.run(df, df, "y")


@pytest.mark.parametrize(("minimize", "choose"), [(True, min), (False, max)])
def test_best_trial_ignores_null_scores(spark, run, minimize, choose):
    trials = (
        run(replace(SEARCH, metric=replace(SEARCH.metric, minimize=minimize)))
        .table(spark)
        .collect()
    )
    scores = [trial.score for trial in trials if trial.score is not None]
    assert [trial.trial for trial in trials] == list(range(1, 13)) and 0 < len(
        scores
    ) < 12
    assert [trial.score for trial in trials if trial.is_best] == [choose(scores)]
    assert all(trial.trees_grown == min(trial.trees, 4) for trial in trials)


def test_selects_earliest_trial_on_tie(run):
    result = run(replace(SEARCH, space={"value": FloatRange(2, 2)}))
    assert result.best is result.trials[0]


def test_seeded_search_is_reproducible(run):
    assert (
        run(SEARCH).trials == run(SEARCH).trials != run(replace(SEARCH, seed=1)).trials
    )


def test_saves_and_loads_best_hyperparameters(spark, run, tmp_path):
    with pytest.raises(FileNotFoundError):
        with_saved_settings(ConstantLearner(), spark, str(tmp_path))
    result = run(SEARCH)
    result.save_best(spark, str(tmp_path))
    assert with_saved_settings(
        ConstantLearner(), spark, str(tmp_path)
    ) == ConstantLearner(**result.best.settings)


def test_log_scale_range_samples_log_uniformly():
    rng = Random(0)
    samples = [FloatRange(1e-4, 1, log_scale=True).draw(rng) for _ in range(2_000)]
    assert 1e-4 <= min(samples) and max(samples) <= 1 and 0.005 < median(samples) < 0.02


def test_equivalent_trials_share_one_fit(run, monkeypatch):
    fitted_values = []
    monkeypatch.setattr(
        ConstantLearner,
        "fit",
        lambda self, df, label: fitted_values.append(self.value) or self,
    )
    trials = run(
        replace(SEARCH, space={"value": IntRange(2, 3), "trees": IntRange(4, 9)})
    ).trials
    assert sorted(fitted_values) == [2, 3] and len(trials) == 12
    assert all(trial.score == trial.settings["value"] for trial in trials)
