import math
import re

import pytest
from pytest import approx

from sessioncast.functions.numeric import predicted_amount
from sessioncast.models.boosting import BoostedTrees
from sessioncast.models.cross_validation import (
    FoldModels,
    fit_boosted_per_fold,
    fold_gains,
    fold_splits,
)
from tests.models.stand_ins import ConstantLearner
from tests.support import assert_rows, make_df, physical_plan


def test_held_out_uses_fold_model_and_predict_averages_amounts(spark):
    models = FoldModels({0: ConstantLearner(1.0), 1: ConstantLearner(3.0)})
    df = make_df(spark, "row_id int, fold int", (7, 0), (8, 1))
    assert_rows(
        models.held_out(df, "amount", predicted_amount),
        [(7, 0, math.expm1(1)), (8, 1, math.expm1(3))],
    )
    assert [
        row.amount for row in models.predict(df, "amount", predicted_amount).collect()
    ] == approx([10.401909] * 2)


def test_out_of_fold_predictions_use_only_labels_from_other_folds(noisy_step):
    df = noisy_step.withColumn("y", noisy_step.fold * 10.0)
    mean_learner = BoostedTrees(trees=1, max_depth=0, row_share=1.0)
    out_of_fold_df = fit_boosted_per_fold(df, "y", mean_learner, patience=1).held_out(
        df, "p"
    )
    assert_rows(
        out_of_fold_df.groupBy("fold", "p").count(),
        [(0, 15.0, 200), (1, 10.0, 200), (2, 5.0, 200)],
    )


def test_out_of_fold_scoring_prunes_partitions_by_fold(noisy_step):
    plan = physical_plan(
        FoldModels({fold: ConstantLearner() for fold in range(3)}).held_out(
            noisy_step, "p"
        )
    )
    assert (
        re.findall(r"PartitionFilters: \[[^\]]*fold#\d+ = (\d)", plan)
        == ["0", "1", "2"]
        and plan.count("Scan") == 3
    )


def test_requires_at_least_two_folds(noisy_step):
    with pytest.raises(ValueError, match="two folds"):
        fold_splits(noisy_step.filter("fold = 0"))


def test_fold_gains_share_one_label_scan(noisy_step, monkeypatch):
    models = fit_boosted_per_fold(
        noisy_step, "y", BoostedTrees(trees=1, max_depth=1), patience=1
    )
    sources = "abc"
    plans, original_first = [], type(noisy_step).first
    monkeypatch.setattr(
        type(noisy_step),
        "first",
        lambda df: plans.append(physical_plan(df)) or original_first(df),
    )
    gains = fold_gains(models, noisy_step, sources)
    assert sum("var_pop" in plan for plan in plans) == 1
    splits = fold_splits(noisy_step)
    assert gains == {
        fold: models.by_fold[fold].gains(train_df, sources)
        for fold, (train_df, _) in splits.items()
    }
