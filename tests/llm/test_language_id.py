import string
import zlib
from itertools import combinations, product
from random import Random

import numpy as np
import pytest

from sessioncast.llm.language_id import (
    LanguageModel,
    fit_language_model,
    identify_languages,
    build_output_code,
)
from sessioncast.llm.queries import document_languages
from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tests.support import assert_rows, make_df

# Synthetic languages, each with its own set of syllables.
SYLLABLES = {
    f"l{index}": Random(index).sample(
        list(map("".join, product(string.ascii_lowercase[:12], "aeiou"))), 20
    )
    for index in range(9)
}
LABELLED_TEXTS = [
    (lang, generate_text(seed, 60, syllables))
    for lang, syllables in SYLLABLES.items()
    for seed in range(30)
]
SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        make_df(
            spark,
            SCHEMA,
            *LABELLED_TEXTS,
            (None, "unlabelled"),
            ("xx", None),
            ("yy", "123"),
        )
    )


@pytest.mark.parametrize("languages", [4, 6, 9, 40])
def test_decoding_corrects_bit_errors(languages):
    code = build_output_code(languages, np.random.default_rng(0))
    correctable_bits = (
        min(np.count_nonzero(a != b) for a, b in combinations(code, 2)) - 1
    ) // 2
    assert correctable_bits >= 1 and (np.abs(code.sum(axis=0)) < languages).all()
    margins = 3 * code * np.where(np.arange(code.shape[1]) < correctable_bits, -1, 1)
    decoder = LanguageModel(
        [], code, np.full(code.shape, 1 / code.shape[1]), np.zeros(0)
    )
    assert decoder.losses(margins).argmin(axis=1).tolist() == list(range(languages))


def test_decoding_downweights_unreliable_bits():
    code = np.array([[1.0, 1.0], [-1.0, -1.0]])
    margins = np.array([[1.0, -2.0]])
    for reliability, expected_class in (([0.5, 0.5], 1), ([0.9, 0.1], 0)):
        assert (
            LanguageModel([], code, np.array([reliability] * 2), np.zeros(0))
            .losses(margins)
            .argmin()
            == expected_class
        )


def test_classifies_unseen_texts_of_any_length(spark, model):
    assert model.languages == list(SYLLABLES)
    unseen_rows = [
        (lang, generate_text(99, num_words, syllables))
        for lang, syllables in SYLLABLES.items()
        for num_words in (15, 200, 30_000)
    ]
    predictions = identify_languages(
        make_df(spark, SCHEMA, *unseen_rows), model
    ).collect()
    assert all(
        row.lang_pred == row.lang and row.accepted and 0.9 < row.score <= 1
        for row in predictions
    )


def test_prediction_uses_full_text(spark, model):
    text = f"{generate_text(1, 3_000, SYLLABLES['l1'])} {generate_text(1, 30_000, SYLLABLES['l2'])}"
    assert (
        identify_languages(documents(spark, (1, text)), model).first().lang_pred == "l2"
    )


def test_rejects_texts_without_letters_or_in_unknown_scripts(spark, model):
    df = documents(
        spark,
        (1, None),
        (2, ""),
        (2, ""),
        (None, "12 + 3 🙂"),
        (4, "東京都に住んでいます" * 50),
    )
    *no_letter_rows, unknown_script_row = identify_languages(
        with_conflicting_columns(df, "prediction", "score"), model
    ).collect()
    assert {
        (row.prediction, row.lang_pred, row.score, row.accepted)
        for row in no_letter_rows
    } == {("clutter", "und", 0.0, False)}
    assert (
        unknown_script_row.lang_pred in SYLLABLES
        and unknown_script_row.ambiguous
        and not unknown_script_row.accepted
    )


def test_model_is_independent_of_duplicates_and_partitioning(spark):
    dfs = make_df(spark, SCHEMA, *LABELLED_TEXTS), make_df(
        spark, SCHEMA, *LABELLED_TEXTS[::-1], *LABELLED_TEXTS[:1] * 200
    ).repartition(5)
    first, second = (fit_language_model(df, max_rows=90) for df in dfs)
    assert np.array_equal(first.weights, second.weights)


@pytest.mark.parametrize(
    ("labelled", "expected"),
    [([], ("und", 0.0, True)), ([("xx", "abc")], ("xx", 1.0, True))],
)
def test_handles_fewer_than_two_languages(spark, labelled, expected):
    trivial_model = fit_language_model(make_df(spark, SCHEMA, *labelled))
    predictions_df = identify_languages(documents(spark, (1, "text")), trivial_model)
    assert_rows(predictions_df.select("lang_pred", "score", "accepted"), [expected])
    assert_rows(identify_languages(documents(spark), trivial_model), [])


def test_held_out_accuracy_on_sample(spark, model_sample):
    labels = dict(
        spark.read.parquet(f"{model_sample}/documents.parquet")
        .select("doc_id", "lang")
        .collect()
    )
    predictions = document_languages(spark, model_sample).collect()
    assert_rows(
        [row[:2] for row in predictions],
        [(doc_id, zlib.crc32(str(doc_id).encode()) % 3 == 1) for doc_id in labels],
    )
    assert (
        np.mean(
            [
                row.lang_pred == labels[row.doc_id] and not row.ambiguous
                for row in predictions
                if row.held_out
            ]
        )
        > 0.98
    )
