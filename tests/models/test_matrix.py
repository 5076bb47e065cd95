import math

import pytest
from pyspark import SparkContext
from pyspark.ml.linalg import Vectors

from sessioncast.models.boosting import BoostedTrees
from sessioncast.models.matrix import (
    FeatureMatrix,
    feature_values,
    estimate_fit_parallelism,
    training_rows,
    append_features,
)
from sessioncast.models.tuning import FloatRange, Search
from tests.support import make_df, physical_plan

SCHEMA = "hits long, flag boolean, ratio double, empty double"


def test_imputes_training_mean_and_adds_missing_indicator(spark):
    train_df = make_df(
        spark,
        SCHEMA,
        (1, True, 2.0, None),
        (5, False, math.nan, None),
        (3, True, 4.0, None),
    )
    matrix = FeatureMatrix.fit(train_df, train_df.columns)
    assert list(matrix.sources) == ["hits", "flag", "ratio", "ratio", "empty", "empty"]

    features_df = matrix.transform(
        make_df(spark, SCHEMA, (None, True, None, 7.0), (99, False, 2.5, None)), keep=[]
    )
    assert [list(row.features) for row in features_df.collect()] == [
        [3, 1, 3, 1, 0, 0],
        [5, 0, 2.5, 0, 0, 1],
    ]


def test_packs_indicators_losslessly_into_fewer_features(spark):
    indicator_cols = [f"is_{i}" for i in range(40)]
    df = spark.range(41).selectExpr(
        *[f"int(id = {i}) AS {name}" for i, name in enumerate(indicator_cols)]
    )
    matrix = FeatureMatrix.fit(
        df, indicator_cols, indicators={"which": indicator_cols, "never_set": []}
    )
    assert matrix.sources == ["which", "which"]
    assert (
        len({tuple(row.features) for row in matrix.transform(df, keep=[]).collect()})
        == 41
    )


def test_trees_treat_packed_indicators_as_categorical(spark):
    df = spark.range(400).selectExpr(
        "id % 2 AS y", "0.0D AS zero", *[f"int(id % 4 = {n}) AS is_{n}" for n in "123"]
    )
    features_df = FeatureMatrix.fit(
        df, [], {"which": ["is_1", "is_2", "is_3"]}
    ).transform(df, ["y", "zero"])
    for train_df in (features_df, append_features(features_df, ["zero"])):
        stump = BoostedTrees(trees=1, max_depth=1, column_share=1.0).fit(train_df, "y")
        assert stump.losses(train_df) == [0.0]


def test_fit_rejects_empty_input(spark):
    with pytest.raises(ValueError, match="no rows"):
        FeatureMatrix.fit(make_df(spark, SCHEMA), ["hits"])


def test_training_partitioning_and_order_depend_only_on_keys(spark):
    input_dfs = spark.range(100), spark.range(99, -1, -1).repartition(7)
    first_df, second_df = (
        training_rows(df, ["id"]).selectExpr("id", "spark_partition_id()")
        for df in input_dfs
    )
    assert first_df.collect() == second_df.collect()


def test_seeded_search_is_reproducible_across_core_counts(spark, monkeypatch):
    def run_search(num_cores):
        monkeypatch.setattr(SparkContext, "defaultParallelism", num_cores)
        df = spark.range(70_000, numPartitions=num_cores).selectExpr(
            "id", "double(id % 97) AS x", "sin(id) AS y"
        )
        df = training_rows(append_features(df, ["x"], keep_existing=False), ["id"])
        search = Search(
            BoostedTrees(trees=2, max_depth=2, max_bins=32),
            {"row_share": FloatRange(0.6, 0.9)},
            trials=2,
        )
        return [trial.score for trial in search.run(df, df, "y").trials]

    assert run_search(1) == pytest.approx(run_search(16), rel=1e-12)


def test_wide_vector_assembly_skips_whole_stage_codegen(spark):
    df = spark.range(3).selectExpr(*[f"id + {i} AS x{i}" for i in range(70)])
    features_df = FeatureMatrix.fit(df, df.columns).transform(df, keep=[])
    assert physical_plan(features_df).startswith("Project")
    assert [list(row.features) for row in features_df.collect()] == [
        list(range(i, i + 70)) for i in range(3)
    ]


def test_dense_and_sparse_vectors_give_the_same_values(spark):
    df = spark.createDataFrame(
        [(Vectors.dense(0, 2, 0),), (Vectors.sparse(3, {1: 2}),)], ["features"]
    )
    assert [row[0] for row in df.select(feature_values()).collect()] == [[0, 2, 0]] * 2


@pytest.mark.parametrize(
    ("features", "memory", "fits"),
    [(10, 2_000_000, 3), (500, 2_000_000, 1), (10, 1, 1)],
)
def test_fit_parallelism_is_limited_by_cache_memory(
    spark, monkeypatch, features, memory, fits
):
    input_df = spark.range(1_000, numPartitions=1).selectExpr("double(id) AS x")
    df = append_features(input_df, ["x"] * features, keep_existing=False)
    assert (
        estimate_fit_parallelism(df)
        == estimate_fit_parallelism(df.filter("x < 0"))
        == 12
    )
    monkeypatch.setattr("sessioncast.models.matrix._cache_memory", lambda spark: memory)
    assert estimate_fit_parallelism(df) == fits


@pytest.mark.parametrize("indicators", [None, {"which": ["is_0", "is_1"]}])
def test_compressed_vectors_omit_zeros_and_match_dense_predictions(
    spark, predictions, indicators
):
    indicator_cols = [f"is_{i}" for i in range(20)]
    indicator_exprs = [
        f"int(id % 20 = {i}) AS {name}" for i, name in enumerate(indicator_cols)
    ]
    input_df = spark.range(400, numPartitions=1).selectExpr(
        "id AS row_id", "sin(id % 20) AS y", *indicator_exprs
    )
    matrix = FeatureMatrix.fit(input_df, indicator_cols, indicators)
    dense_df, compressed_df = (
        matrix.transform(input_df, ["row_id", "y"], compress)
        for compress in (False, True)
    )
    assert {len(row.features.values) for row in compressed_df.collect()} == {1}
    assert (
        compressed_df.select(feature_values()).collect()
        == dense_df.select(feature_values()).collect()
    )
    assert (
        compressed_df.schema["features"].metadata
        == dense_df.schema["features"].metadata
    )

    learner = BoostedTrees(trees=2, max_depth=2, min_leaf_rows=1)
    dense_preds, compressed_preds = (
        predictions(learner.fit(df, "y"), df) for df in (dense_df, compressed_df)
    )
    assert dense_preds.tolist() == compressed_preds.tolist()
