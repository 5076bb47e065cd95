import pytest

from sessioncast.operators.category_encoding import (
    LabelEncoder,
    OneHotEncoder,
    SimilarityEncoder,
)
from tests.support import assert_rows, make_df, physical_plan


def texts(spark, *values):
    return make_df(spark, "id int, c string", *enumerate(values))


def test_one_hot_encoder_creates_one_indicator_per_category(spark):
    encoder = OneHotEncoder.fit(texts(spark, "it's", "IT S", "", None, "it's"), ["c"])
    encoded_df = encoder.transform(texts(spark, "it's", "IT S", "", None, "unseen"))
    assert encoded_df.columns == ["id", "c_blank", "c_IT_S", "c_it_s_2"]
    assert_rows(
        encoded_df,
        [(0, 0, 0, 1), (1, 0, 1, 0), (2, 1, 0, 0), (3, 0, 0, 0), (4, 0, 0, 0)],
    )


def test_one_hot_encoder_raises_when_max_indicators_exceeded(spark):
    with pytest.raises(ValueError, match="over 2 categories"):
        OneHotEncoder.fit(texts(spark, *"abc"), ["c"], max_indicators=2)


def test_prototype_selection_breaks_frequency_ties_lexicographically(spark):
    encoder = SimilarityEncoder.fit(
        texts(spark, *"zzzbbaac", *[None] * 5), ["c"], prototypes=2
    )
    assert encoder.prototypes == {"c": ["z", "a"]}


def test_label_codes_follow_code_point_order(spark, at_either_size):
    df = texts(spark, "b", "A", None, "10", "9", "a", "None", "\U0001f600", "～")
    encoded_df = LabelEncoder.fit(df, ["c"]).transform(df, ["id"])
    assert_rows(encoded_df, list(enumerate([5, 2, 3, 0, 1, 4, 3, 7, 6])))


def test_loaded_label_encoder_maps_unseen_values_to_minus_one(spark, tmp_path):
    LabelEncoder.fit(
        texts(spark, "z", None, "a"),
        ["c"],
        null_tokens={"c": "nan"},
        path=str(tmp_path),
    )
    encoded_df = LabelEncoder.load(spark, str(tmp_path)).transform(
        texts(spark, "a", "nan", None, "z", "Z"), ["id"]
    )
    assert_rows(encoded_df, list(enumerate([0, 1, 1, 2, -1])))


def test_misspelling_has_high_similarity_to_prototype(spark):
    encoder = SimilarityEncoder.fit(
        texts(spark, "Ruler", "ruler", "mug", None, None, None), ["c"], prototypes=5
    )
    assert encoder.prototypes == {"c": ["ruler", "mug"]}
    encoded_df = encoder.transform(texts(spark, "RULER", "rulers", "", None)).select(
        "id", *encoder.output_columns("c")
    )
    assert_rows(
        encoded_df, [(0, 1.0, 0.0), (1, 0.75, 0.0), (2, 0.0, 0.0), (3, None, None)]
    )


def test_transform_by_value_matches_transform_without_per_row_ngram_extraction(
    spark, at_either_size
):
    pairs = [
        ("Blue mug", "ab"),
        ("blue mugs", "AB"),
        ("", None),
        (None, "ab"),
        ("red cap", "ab"),
    ] * 3
    df = make_df(
        spark,
        "id int, a string, b string, c string",
        *[(n, *pair, None) for n, pair in enumerate(pairs)]
    )
    encoder = SimilarityEncoder.fit(df, ["a", "b", "c"], prototypes=3)
    by_value_df = encoder.transform_by_value(df, ["id"])
    by_row_df = encoder.transform(df)
    assert (
        by_value_df.dtypes == by_row_df.dtypes
        and "regexp_extract_all" not in physical_plan(by_value_df)
    )
    assert_rows(by_value_df, by_row_df.collect())
