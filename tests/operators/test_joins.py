import re

import pytest
from pyspark.sql import functions as F

from sessioncast.operators.joins import join_one_to_one, lookup, lookup_fields, measure
from sessioncast.runtime import materialize
from tests.support import assert_rows, make_df, physical_plan, settings

BROADCAST_THRESHOLD_SETTING = "spark.sql.autoBroadcastJoinThreshold"


def test_null_and_unmatched_keys_use_fallback(spark, at_either_size):
    df = make_df(
        spark, "a string, b int", *[("x", 1)] * 500, ("x", 2), (None, 1), ("y", None)
    )
    lookup_df = make_df(
        spark,
        "a string, b long, code double",
        ("x", 1, 5.0),
        (None, 1, 6.0),
        ("unused", 1, 7.0),
    )
    result_df = lookup(df, lookup_df, ["a", "b"], fallback={"code": -1.0})
    assert_rows(
        result_df,
        [*[("x", 1, 5.0)] * 500, ("x", 2, -1.0), (None, 1, -1.0), ("y", None, -1.0)],
    )


def test_lookup_preserves_columns_of_any_name_and_type(spark, as_on_a_cluster):
    df = spark.range(1).selectExpr("id", "'mine' AS _salt", "map('a', 1) AS tags")
    assert_rows(
        lookup(df, make_df(spark, "id long, code int", (0, 5)), ["id"]),
        [(0, "mine", {"a": 1}, 5)],
    )


def test_broadcasts_lookup_table_only_within_threshold(spark):
    df = spark.range(10)
    lookup_df = spark.range(100).selectExpr("id", "repeat('x', 1000) AS text")
    assert 100_000 < measure(lookup_df) < 110_000
    with settings(spark, {BROADCAST_THRESHOLD_SETTING: "200k"}):
        assert "Exchange hashpartitioning" not in physical_plan(
            lookup(df, lookup_df, ["id"])
        )
    with settings(spark, {BROADCAST_THRESHOLD_SETTING: "50k"}):
        assert "Broadcast" not in physical_plan(lookup(df, lookup_df, ["id"]))


def test_hot_and_null_keys_do_not_skew_partitions(spark, as_on_a_cluster):
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    lookup_df = spark.range(30_000).selectExpr("id AS key", "id + 1 AS code")
    result_df = lookup(
        spark.range(30_000).selectExpr("id AS row_id", key_expr), lookup_df, ["key"]
    )

    counts = (
        result_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.count_if(F.expr("code = key + 1")))
        .collect()
    )
    assert (
        sum(row[1] for row in counts) == 30_000
        and sum(row[2] for row in counts) == 20_000
    )
    assert max(row[1] for row in counts) < 30_000 / 5


@pytest.fixture
def dictionary(spark):
    """Return a lookup table with 5 categories for ``a``, 300 for ``b`` and 3,000 for ``c``; code is category + 1."""
    fields_df = make_df(
        spark, "field string, size int", ("a", 5), ("b", 300), ("c", 3_000)
    )
    entries_df = fields_df.selectExpr("field", "explode(sequence(0, size - 1)) AS n")
    return materialize(
        entries_df.selectExpr("field", "string(n) AS category", "n + 1 AS code")
    )


@pytest.mark.parametrize(
    "threshold",
    ["10m", "50k", "1k", "-1"],
    ids=["none_large", "one", "two", "all_large"],
)
def test_lookup_fields_result_is_independent_of_broadcast_threshold(
    spark, dictionary, threshold
):
    values = [(n, None if n % 7 == 0 else 0 if n % 3 == 0 else n) for n in range(4_000)]
    with settings(spark, {BROADCAST_THRESHOLD_SETTING: threshold}):
        df = make_df(spark, "id int, value int", *values)
        result_df = lookup_fields(
            df,
            dictionary,
            dict.fromkeys(["a", "b", "c", "absent"], F.col("value")),
            ["id"],
        )
        assert result_df.columns == [
            "id",
            "value",
            "a_code",
            "b_code",
            "c_code",
            "absent_code",
        ]
        sizes = (5, 300, 3_000, 0)
        assert_rows(
            result_df,
            [
                (n, v, *[v + 1 if v is not None and v < s else None for s in sizes])
                for n, v in values
            ],
        )


def test_broadcast_threshold_applies_to_combined_field_size(spark, dictionary):
    with settings(spark, {BROADCAST_THRESHOLD_SETTING: str(measure(dictionary) - 1)}):
        plan = physical_plan(
            lookup_fields(
                spark.range(10), dictionary, dict.fromkeys("cba", F.col("id")), ["id"]
            )
        )
    assert (plan.count("BroadcastHashJoin"), plan.count("SortMergeJoin")) == (2, 1)


def test_hot_key_limit_applies_per_large_field(
    spark, dictionary, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr("sessioncast.operators.joins._BUSY_KEYS", 1)
    result_df = lookup_fields(
        spark.range(30_000),
        dictionary,
        dict.fromkeys("abc", F.col("id") % 3 * F.col("id")),
        ["id"],
    )
    hot_keys = re.search(r" IN \(([-\d,]+)\)", physical_plan(result_df)).group(1)
    assert len(hot_keys.split(",")) == 3


def test_small_fields_share_one_broadcast(spark, dictionary):
    result_df = lookup_fields(
        spark.range(10), dictionary, dict.fromkeys("abc", F.col("id")), ["id"]
    )
    result_df.collect()
    assert physical_plan(result_df).count("ReusedExchange") == 2


def test_join_one_to_one_matches_by_key_and_rejects_overlapping_columns(spark):
    left_df = make_df(spark, "id int, a string", (1, "x"), (2, "y"))
    right_df = make_df(spark, "id int, b int", (3, 30), (1, 10))
    assert_rows(
        join_one_to_one(left_df, right_df, ["id"]), [(1, "x", 10), (2, "y", None)]
    )
    with pytest.raises(ValueError, match="Both tables"):
        join_one_to_one(left_df, left_df, ["id"])


@pytest.mark.parametrize(("threshold", "joins"), [("10m", 2), ("50k", 1), ("3k", 0)])
def test_wide_lookup_skips_joins_for_low_cardinality_fields(
    spark, dictionary, threshold, joins
):
    codes = {
        "0": 0.1 + 0.2,
        "1": None,
        "2": float("nan"),
        'say "hi"\\': float("-inf"),
        "": 5e-324,
        None: 1.0,
    }
    names = [f"few_{i}" for i in range(7)]
    small_df = make_df(
        spark,
        "field string, category string, code double",
        *[(n, *c) for n in names for c in codes.items()],
    )
    df = make_df(spark, "id int, value string", *enumerate([*codes, "unseen"]))
    with settings(spark, {BROADCAST_THRESHOLD_SETTING: threshold}):
        fields = dict.fromkeys([*names, "absent", "b", "c"], F.col("value"))
        result_df = lookup_fields(df, small_df.union(dictionary), fields, ["id"])
        assert physical_plan(result_df).count("BroadcastHashJoin") == joins
        mapped = codes | {None: None}
        joined = {"0": 1.0, "1": 2.0, "2": 3.0}
        assert_rows(
            result_df,
            [
                (n, v, *[mapped.get(v)] * 7, None, *[joined.get(v)] * 2)
                for n, v in df.collect()
            ],
        )


def test_rare_category_joins_sort_by_numeric_key_first(
    spark, dictionary, as_on_a_cluster
):
    df = make_df(
        spark, "split string, id long", ("train", 1), ("test", 1), ("train", 400)
    )
    result_df = lookup_fields(
        df, dictionary, dict.fromkeys("bc", F.col("id")), ["split", "id"]
    )
    assert set(re.findall(r"Sort \[(\w+)#", physical_plan(result_df))) == {
        "id",
        "_fingerprint",
    }
    assert_rows(
        result_df, [("train", 1, 2, 2), ("test", 1, 2, 2), ("train", 400, None, 401)]
    )


def test_hot_key_detection_does_not_evaluate_other_fields(spark, dictionary):
    read_count = spark.sparkContext.accumulator(0)
    count_reads = F.udf(
        lambda value: read_count.add(1) or value, "long", useArrow=False
    )
    with settings(
        spark,
        {
            BROADCAST_THRESHOLD_SETTING: "50k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        result_df = lookup_fields(
            spark.range(30_000),
            dictionary,
            {"b": count_reads("id"), "c": F.expr("id % 2 * id")},
            ["id"],
        )
        assert read_count.value == 0
        counts_df = result_df.groupBy(F.spark_partition_id()).agg(
            F.count("*"), F.count("b_code"), F.count("c_code")
        )
        _, row_counts, b_counts, c_counts = zip(*counts_df.collect(), strict=True)
    assert (sum(row_counts), sum(b_counts), sum(c_counts)) == (
        30_000,
        300,
        16_500,
    ) and max(row_counts) < 30_000 / 4
