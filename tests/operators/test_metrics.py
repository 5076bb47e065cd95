import math

import numpy as np
import pytest
from pytest import approx

from sessioncast.operators.metrics import (
    approx_roc_auc,
    per_fold_and_pooled,
    rmse,
    roc_auc,
)
from tests.made_up import INVALID_SCORES
from tests.support import assert_rows, make_df, pairwise_auc

SCHEMA = "label int, score double"


def test_auc_counts_ties_as_half_and_ignores_invalid_scores(spark):
    rows = [
        (0, 0.1),
        (0, 0.4),
        (1, 0.4),
        (1, 0.8),
        (None, 0.5),
        *[(1, score) for score in INVALID_SCORES],
    ]
    assert_rows(
        roc_auc(make_df(spark, SCHEMA, *rows), "label", "score"), [(2, 2, 0.875)]
    )


@pytest.mark.parametrize("area", [roc_auc, approx_roc_auc])
def test_auc_is_null_without_both_classes(spark, area):
    assert_rows(
        area(make_df(spark, SCHEMA, (1, 0.5)), "label", "score"), [(1, 0, None)]
    )
    assert_rows(area(make_df(spark, SCHEMA), "label", "score"), [(0, 0, None)])


def test_auc_matches_pairwise_reference(spark, as_on_a_cluster):
    rng = np.random.default_rng(1)
    folds, labels = rng.integers(2, size=(2, 600))
    scores = (rng.normal(size=600) + labels).round(1)
    df = make_df(spark, f"fold int, {SCHEMA}", *zip(folds, labels, scores, strict=True))

    actual = roc_auc(per_fold_and_pooled(df), "label", "score", ["scope"]).collect()
    expected = {
        str(fold): pairwise_auc(labels[folds == fold], scores[folds == fold])
        for fold in (0, 1)
    }
    assert {row.scope: row.auc for row in actual} == approx(
        expected | {"all": pairwise_auc(labels, scores)}
    )


@pytest.mark.parametrize(
    "squeeze",
    [lambda s: s, lambda s: np.exp(s - 200), lambda s: 0.5 + s * 1e-9],
    ids=["either_sign", "crowded_near_zero", "crowded_elsewhere"],
)
def test_approx_auc_is_within_tolerance(spark, squeeze):
    rng = np.random.default_rng(2)
    labels = rng.integers(2, size=2_000)
    scores = squeeze(rng.normal(size=2_000) + labels)
    estimate = approx_roc_auc(
        make_df(spark, SCHEMA, *zip(labels, scores, strict=True)), "label", "score"
    ).first()
    assert estimate.auc == approx(pairwise_auc(labels, scores), abs=0.002)


def test_rmse_ignores_invalid_predictions(spark):
    df = make_df(
        spark, "y double, p double", (1.0, 1.0), (0.0, 0.0), (0.0, 2.0), (5.0, math.nan)
    )
    assert_rows(rmse(df, "y", "p"), [(3, math.sqrt(4 / 3))])
