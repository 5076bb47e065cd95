import base64
import re
import textwrap
from collections import Counter
from random import Random

from sessioncast.llm.quality import (
    CompressionBand,
    fit_compression_floors,
    evaluate_quality,
)
from sessioncast.llm.queries import document_quality
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows, physical_plan

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_base_metrics(text):
    text = text or ""
    find_words = re.compile(r"[^\x20\x09-\x0D]+").findall
    words = find_words(text)
    lines = [line for line in text.split("\n") if find_words(line)]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    counts = Counter(trigrams)
    num_repeated_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    failed = len(words) < 50 or 100 * num_repeated_words > 50 * len(words)
    num_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        failed,
    )


def generate_encoded_blob(size):
    """Generate random base64 text split into 16-character words."""
    return " ".join(
        textwrap.wrap(
            base64.b64encode(Random(size).randbytes(size * 3 // 4)).decode(), 16
        )
    )


def generate_log_lines(num_lines):
    """Generate near-identical log lines with no repeated word trigrams."""
    return "\n".join(
        f"connection_to_the_primary_database_was_reset attempt={n}"
        for n in range(num_lines)
    )


def test_base_metrics_match_reference_on_edge_case_and_long_texts(spark):
    repeated_phrase = " ".join(f"a{n}" for n in range(15))
    threshold_text = (
        f"{repeated_phrase} {' '.join(f'b{n}' for n in range(30))} {repeated_phrase}"
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "x\n \nx\n \nx\r\n<#>",
        threshold_text,
        threshold_text[:-4],
        generate_text(1, 100_000),
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, "one")]
    quality_df = evaluate_quality(documents(spark, *rows))
    assert_rows(
        quality_df.select(*BASE_COLUMNS),
        [(doc_id, *reference_base_metrics(text)) for doc_id, text in rows],
    )


def test_reports_rejection_reasons_across_text_lengths(spark):
    cases = [
        *(
            (None, generate_text(1, num_words))
            for num_words in (60, 300, 3_000, 60_000)
        ),
        *(("repetitive", generate_log_lines(num_lines)) for num_lines in (30, 3_000)),
        *(("incompressible", generate_encoded_blob(size)) for size in (1_000, 90_000)),
        ("odd_chunks", f"{generate_log_lines(100)} {generate_encoded_blob(5_000)}"),
        ("repeated_words", f"{generate_text(2, 40)} " * 2),
        ("too_short", generate_text(3, 49)),
        ("too_short", None),
    ]
    quality_df = evaluate_quality(
        documents(spark, *enumerate(text for _, text in cases))
    )
    expected = [
        (doc_id, reason, reason is None) for doc_id, (reason, _) in enumerate(cases)
    ]
    assert_rows(quality_df.select("doc_id", "reason", "kept"), expected)


def test_compression_thresholds_depend_on_text_length(spark):
    bands = [CompressionBand(1_000, 0.0, 1.0), CompressionBand(10_000, 0.9, 1.0)]
    quality_df = evaluate_quality(
        documents(spark, (1, generate_text(1, 100)), (2, generate_text(1, 3_000))),
        bands,
        max_odd_chunks=1,
    )
    assert_rows(quality_df.select("doc_id", "reason"), [(1, None), (2, "repetitive")])


def test_fitted_floors_reject_noisy_text_despite_duplicates_and_mixed_scripts(spark):
    clean_texts = [generate_text(n, 150 + n) for n in range(900)]
    cyrillic_texts = [
        generate_text(n, 400, syllables=tuple("то на ст ен ов ни ра ко".split()))
        for n in range(5)
    ]
    # Synthetic data: duplicates that compress poorly for their size, and prose with injected symbol noise.
    duplicate_texts = [
        generate_text(1, 700, syllables=tuple("abcdefghijklmnopqrst"))
    ] * 500
    noisy_texts = [generate_text(n, 150 * n).replace(" ", "*** ") for n in (1, 2, 3)]
    texts = [*noisy_texts, *clean_texts, *cyrillic_texts, *duplicate_texts]
    docs_df = with_conflicting_columns(
        documents(spark, *enumerate(texts), (None, None), (None, "")),
        "per_mille",
        "floor",
    )

    floors = fit_compression_floors(docs_df)
    assert floors == fit_compression_floors(docs_df.repartition(5))
    assert_rows(evaluate_quality(docs_df).filter("band_failed"), [])
    rejected_df = evaluate_quality(docs_df, floors=floors).filter("band_failed")
    assert_rows(
        rejected_df.select("doc_id", "reason"), [(n, "repetitive") for n in range(3)]
    )


def test_no_floor_is_fitted_with_too_few_texts(spark):
    assert (
        fit_compression_floors(documents(spark))
        == fit_compression_floors(documents(spark, (1, None), (2, "")))
        == {}
    )
    assert set(
        fit_compression_floors(
            documents(
                spark, *[(1, generate_text(1))] * 50, (2, generate_text(2, 100_000))
            )
        ).values()
    ) == {0}


def test_keeps_all_high_quality_sample_documents_that_pass_base_rules(
    spark, small_sample, sample_texts
):
    quality_df = document_quality(spark, small_sample)
    assert_rows(
        quality_df.select(*BASE_COLUMNS),
        [
            (doc_id, *reference_base_metrics(text))
            for doc_id, text in sample_texts.items()
        ],
    )
    high_quality_df = quality_df.join(
        spark.read.parquet(f"{small_sample}/labels.parquet").filter("quality = 1"),
        "doc_id",
    )
    assert {(row.base_failed, row.kept) for row in high_quality_df.collect()} - {
        (True, False)
    } == {(False, True)}


def test_filter_preserves_extra_columns_and_evaluates_udf_once(spark):
    filtered_df = evaluate_quality(
        with_conflicting_columns(
            documents(spark, (1, generate_text(1))), "measures", "kept"
        )
    ).filter("kept")
    assert_rows(filtered_df.select("measures", "kept"), [("clutter", True)])
    assert physical_plan(filtered_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in physical_plan(filtered_df)
    assert_rows(evaluate_quality(documents(spark)), [])
