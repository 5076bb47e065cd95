from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import functions as F
from pytest import approx

from sessioncast.models.boosting import BoostedTrees, truncate_at_early_stop
from sessioncast.models.matrix import training_rows, append_features
from sessioncast.models.tuning import RMSE, Search, IntRange
from tests.support import physical_plan

OVERFITTING_LEARNER = BoostedTrees(
    trees=500, learning_rate=1.0, max_depth=3, min_leaf_rows=1
)


def test_truncates_losses_at_early_stop():
    assert truncate_at_early_stop([5, 4, 4, 6, 1], patience=2) == [5, 4, 4, 6]
    assert truncate_at_early_stop([5, 6, 4, 6, 3], patience=2) == [5, 6, 4, 6, 3]


@pytest.mark.parametrize("classify", [False, True])
def test_truncated_model_matches_fit_with_fewer_trees(
    noisy_step, predictions, classify
):
    df = (
        noisy_step.withColumn("y", (noisy_step.y > 2).cast("double"))
        if classify
        else noisy_step
    )
    large_model, small_model = (
        replace(OVERFITTING_LEARNER, trees=n, classify=classify).fit(df, "y")
        for n in (4, 2)
    )
    assert predictions(large_model.first_trees(2), df) == approx(
        predictions(small_model, df)
    )
    assert predictions(large_model, df) != approx(predictions(small_model, df))


def test_early_stopping_keeps_best_iteration(noisy_step):
    validation_df = noisy_step.filter("fold = 0")
    result = OVERFITTING_LEARNER.fit_until_stalled(
        noisy_step.filter("fold > 0"), validation_df, "y", patience=3
    )
    assert len(result.losses) == result.best_length + 3 < 20
    assert RMSE.measure(
        result.best_model().predict(validation_df, "p"), "y", "p"
    ) ** 2 == approx(min(result.losses))


def test_boosting_reaches_tree_limit_while_loss_decreases(noisy_step):
    learner = replace(OVERFITTING_LEARNER, trees=5, learning_rate=0.1, row_share=1.0)
    assert (
        learner.fit_until_stalled(noisy_step, noisy_step, "y", patience=1).best_length
        == 5
    )


@pytest.mark.parametrize("classify", [False, True])
def test_incremental_fit_matches_single_fit_loss_without_retraining_trees(
    vectors, monkeypatch, classify
):
    x = np.random.default_rng(6).normal(size=(500, 4))
    df = vectors(x, (x.sum(axis=1) > 0).astype(float) if classify else x.sum(axis=1))
    block_sizes, grow = [], BoostedTrees._grow
    monkeypatch.setattr(
        BoostedTrees,
        "_grow",
        lambda self, *a, **k: block_sizes.append(self.trees) or grow(self, *a, **k),
    )

    stumps = BoostedTrees(
        trees=9, learning_rate=0.2, max_depth=1, row_share=1.0, classify=classify
    )
    result = stumps.fit_until_stalled(df, df, "y", patience=2)
    assert (
        block_sizes == [4, 2, 2, 1] and result.best_length == result.grown.length == 9
    )
    assert result.losses == sorted(result.losses, reverse=True)
    assert result.losses[-1] == approx(stumps.fit(df, "y").losses(df)[-1], rel=0.05)


def test_enforces_min_leaf_rows_on_large_input(spark):
    df = spark.range(1_500 * 45 + 1).selectExpr(
        "rand(1) AS a", "rand(2) AS b", "rand(3) AS y"
    )
    df = training_rows(append_features(df, ["a", "b"], keep_existing=False), ["a"])
    for min_leaf_rows in (25, 45):
        learner = BoostedTrees(
            trees=1,
            max_depth=12,
            min_leaf_rows=min_leaf_rows,
            row_share=1.0,
            max_bins=100,
        )
        leaf_counts_df = learner.fit(df, "y").predict(df, "p").groupBy("p").count()
        assert leaf_counts_df.agg(F.min("count")).first()[0] == min_leaf_rows


def test_rejects_model_that_could_exceed_max_nodes(noisy_step):
    with pytest.raises(ValueError, match="max_nodes is 1,000"):
        BoostedTrees(trees=400, max_depth=20, max_nodes=1_000).fit(noisy_step, "y")


def test_search_skips_trials_exceeding_max_nodes(noisy_step, caplog):
    search = Search(
        BoostedTrees(trees=1, max_nodes=3), {"max_depth": IntRange(1, 2)}, trials=4
    )
    trials = search.run(noisy_step, noisy_step, "y").trials
    assert {(trial.settings["max_depth"], trial.score is None) for trial in trials} == {
        (1, False),
        (2, True),
    }
    assert "max_nodes is 3" in caplog.text


def test_gains_match_squared_error_reduction_per_split(vectors):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(400, 3))
    y = 3 * (x[:, 0] > 0) + x[:, 1] + x[:, 2] ** 2 + rng.normal(size=400)
    sources = ["step", "rest", "rest", "absent"]
    expected = {"step": 0, "rest": 0, "absent": 0}
    residual = y.copy()

    def accumulate_gains(node, row_ids, weight):
        if node.subtreeDepth() == 0:
            residual[row_ids] -= weight * residual[row_ids].mean()
            return
        feature_index = node.split().featureIndex()
        left_mask = x[row_ids, feature_index] <= node.split().threshold()
        child_row_ids = row_ids[left_mask], row_ids[~left_mask]
        gain = len(row_ids) * residual[row_ids].var() - sum(
            len(ids) * residual[ids].var() for ids in child_row_ids
        )
        expected[sources[feature_index]] += (2 * weight - weight**2) * gain
        for child, ids in zip(
            [node.leftChild(), node.rightChild()], child_row_ids, strict=True
        ):
            accumulate_gains(child, ids, weight)

    df = vectors(x, y)
    model = (
        BoostedTrees(trees=6, learning_rate=0.3, max_depth=2, row_share=1.0)
        .fit(df, "y")
        .first_trees(5)
    )
    for tree_index, tree in enumerate(model.ensemble.trees):
        accumulate_gains(
            tree._java_obj.rootNode(), np.arange(400), 0.3 if tree_index else 1.0
        )
    gains = model.gains(df, sources)
    assert gains.by_source == approx(expected) and sum(
        map(gains.share, expected)
    ) == approx(1)
    assert (gains.base_sse, gains.fit_sse) == approx(
        (400 * y.var(), residual @ residual)
    )


def test_probability_matches_mllib_with_single_udf_call(noisy_step, predictions):
    df = noisy_step.withColumn("y", (noisy_step.y > 2).cast("double"))
    model = replace(OVERFITTING_LEARNER, trees=3, classify=True).fit(df, "y")
    expected = [
        row.probability[1]
        for row in model.ensemble.transform(df).orderBy("row_id").collect()
    ]
    assert predictions(model, df) == approx(expected, rel=0, abs=1e-15)
    assert physical_plan(model.predict(df, "p")).count("UDF(") == 1


@pytest.fixture
def counted(spark, noisy_step):
    """Return a DataFrame with a binary label and an accumulator that counts feature vector reads."""
    read_count = spark.sparkContext.accumulator(0)
    count_reads = F.udf(
        lambda vector: read_count.add(1) or vector, VectorUDT(), useArrow=False
    )
    return (
        noisy_step.withColumns(
            {"y": F.expr("int(y > 2)"), "features": count_reads("features")}
        ),
        read_count,
    )


def trees_of(model):
    return [tree.toDebugString.splitlines()[1:] for tree in model.ensemble.trees]


@pytest.mark.parametrize("classify", [False, True])
def test_variants_share_one_scan_and_match_separate_fits(counted, classify):
    df, read_count = counted
    variants = [
        BoostedTrees(trees=2, max_depth=depth, max_bins=10 * depth, classify=classify)
        for depth in (1, 2, 3)
    ]
    variant_trees = BoostedTrees.try_variants(variants, df, "y", trees_of)
    # One scan estimates how many concurrent fits the memory allows; the other is shared by all fits.
    assert read_count.value == 2 * 600
    assert variant_trees == [trees_of(variant._grow(df, "y")) for variant in variants]


@pytest.mark.parametrize("classify", [False, True])
def test_fold_fit_scans_input_once_without_changing_trees(counted, classify):
    df, read_count = counted
    train_df = df.filter("fold > 0")
    learner = BoostedTrees(trees=2, max_depth=2, classify=classify)
    model = learner.fit(train_df, "y")
    assert read_count.value == 400
    assert trees_of(model) == trees_of(learner._grow(train_df, "y"))


def test_rejects_nan_features(noisy_step):
    df = append_features(
        noisy_step.withColumn("gap", F.expr("if(row_id = 7, double('nan'), 0)")),
        ["gap"],
    )
    with pytest.raises(Exception, match="MUST NOT be NaN"):
        BoostedTrees(trees=1, max_depth=1).fit(df, "y")
