import pytest

from sessioncast.operators import profiling
from tests.support import assert_rows, make_df


@pytest.fixture
def table(spark):
    return make_df(
        spark,
        "id int, cell string",
        (1, '{"text": "1", "mixed": 1, "list": [{"a": 1}], "flag": true}'),
        (1, '{"text": "1", "mixed": 1, "list": [{"a": 1}], "flag": true}'),
        (None, '{"text": "", "mixed": "1", "number": 1.5, "flag": null, "void": null}'),
        (4, "[]"),
    )


def test_leaf_field_types_and_counts_use_only_valid_json(table):
    leaf_fields = profiling.summarize_cells(table, ["cell"])
    assert [
        (c.name, c.value_type, c.present_rows, c.filled_rows, c.null_rows, c.varies())
        for c in leaf_fields
    ] == [
        ("cell.flag", "boolean", 3, 2, 1, False),
        ("cell.list", "array", 2, 2, 1, False),
        ("cell.mixed", "mixed", 3, 3, 0, False),
        ("cell.number", "number", 1, 1, 2, False),
        ("cell.text", "string", 3, 3, 0, True),
        ("cell.void", "null", 1, 0, 3, False),
    ]


def test_rejects_too_many_distinct_json_keys(spark, monkeypatch):
    monkeypatch.setattr(profiling, "MAX_FIELDS", 5)
    json_df = spark.range(6).selectExpr("to_json(map(string(id), 1)) AS cell")
    assert len(profiling.summarize_cells(json_df.limit(5), ["cell"])) == 5
    with pytest.raises(ValueError, match="over 5 fields"):
        profiling.summarize_cells(json_df, ["cell"])


def test_constant_column_report_skips_all_null_and_all_placeholder_columns(spark):
    schema = "two string, one int, flag boolean, empty string, withheld string, partly string"
    summaries = profiling.summarize_columns(
        make_df(
            spark,
            schema,
            ("a", 1, True, None, "?", "?"),
            ("b", 1, None, None, "?", None),
        )
    )
    assert_rows(
        profiling.constant_column_report(spark, summaries, placeholder="?"),
        [
            ("one", "int", "1", 2, 0),
            ("flag", "boolean", "true", 1, 1),
            ("partly", "string", "?", 1, 1),
        ],
    )


def test_cardinality_profile_excludes_rows_with_invalid_json(table):
    exact = profiling.cardinality_profile(table, ["cell"]).collect()
    assert_rows(
        exact,
        [
            ("id", 3, 1, 1, 2),
            ("cell.flag", 3, 1, 1, 2),
            ("cell.list", 3, 1, 1, 2),
            ("cell.mixed", 3, 0, 1, 1),
            ("cell.number", 3, 2, 1, 2),
            ("cell.text", 3, 0, 2, 2),
            ("cell.void", 3, 3, 0, 1),
        ],
    )
    expected = [
        (row.column_name, row.total_rows - row.null_rows, row.distinct_values)
        for row in exact
    ]
    assert_rows(profiling.approx_cardinality_profile(table, ["cell"]), expected)


def test_high_cardinality_estimates_are_within_tolerance(spark):
    profile_df = profiling.approx_cardinality_profile(
        spark.range(200_000).selectExpr("id", "id % 5000 AS few")
    )
    estimates = {row.column_name: row.approx_distinct for row in profile_df.collect()}
    assert estimates == pytest.approx({"id": 200_000, "few": 5_000}, rel=0.03)
