"""Text quality filters based on compression ratio.

Repeated boilerplate compresses far better than prose, and encoded blobs or noise far worse. Longer prose also
compresses better, so the allowed band of ratios depends on text length. Fixed-size chunks are checked too, because
a text that is half repetition and half noise has a normal overall ratio.

General-purpose bands have to be wide. Floors fitted to a corpus tighten their lower bounds, which also catches
partly repetitive texts, such as prose interspersed with the same few symbols.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from itertools import count, pairwise
from statistics import median
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from sessioncast.naming import deduplicate_names


class CompressionBand(NamedTuple):
    """The allowed range of compression ratios (compressed / uncompressed) for a text of ``size`` UTF-8 bytes."""

    size: int
    lowest: float
    highest: float


class TextBucket(NamedTuple):
    """Grouping key for texts that compress similarly: bytes per character and log-scale size (4 bins per doubling)."""

    bytes_per_char: int
    size_class: int

    @classmethod
    def of(cls, text: bytes) -> TextBucket:
        num_bytes = max(1, len(text))
        num_chars = max(1, len(text.decode(errors="replace")))
        return cls(round(num_bytes / num_chars), int(4 * math.log2(num_bytes)))


# At zstandard level 3, alphabetic prose is well within these bounds; base64-encoded random bytes exceed them.
PROSE_BANDS = (
    CompressionBand(64, 0.50, 1.20),
    CompressionBand(256, 0.35, 0.88),
    CompressionBand(1024, 0.26, 0.73),
    CompressionBand(4096, 0.21, 0.67),
    CompressionBand(16384, 0.17, 0.64),
    CompressionBand(65536, 0.14, 0.62),
)

_COMPRESSION_LEVEL = 3
_SYMBOLS = b"#*$%&|<>"
# ASCII whitespace and UTF-8 continuation bytes.
_IGNORED_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
_COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_bytes",
    "compressed_bytes",
]
_METRICS_TYPE = pa.struct(
    {
        **dict.fromkeys(_COUNT_COLUMNS, pa.int64()),
        "compressed_chunks": pa.list_(pa.int32()),
        "floor": pa.float64(),
    }
)
_RATIO_SCHEMA = pa.schema(
    {**dict.fromkeys(TextBucket._fields, pa.int32()), "per_mille": pa.int32()}
)
# Small-sample correction: a bucket with this many texts gets twice the margin below the median of a very large one.
_FEW_TEXTS = 8


def fit_compression_floors(
    docs: DataFrame, deviations: float = 4.0, min_margin: float = 0.08
) -> dict[TextBucket, float]:
    """Fit a lower bound on the compression ratio for each ``text`` bucket, using all rows of a corpus.

    Each floor is the given number of ``deviations`` below its bucket's median, with a relative margin of at least
    ``min_margin``. The deviation is estimated above the median, where repetitive texts do not inflate it. Floors are
    then smoothed with a rolling median over five size classes, so that a large group of duplicates cannot determine
    one. Buckets with few samples get lower floors.

    Only one row per bucket is collected (at most 500). Null and empty texts are skipped, duplicate rows all count,
    other columns are ignored, and empty input returns no floors.
    """

    def compute_ratios(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = _create_compressor().compress
        for batch in batches:
            texts = filter(None, (text.as_py() for text in batch["text"]))
            rows = [
                (*TextBucket.of(text), 1000 * len(compress(text)) // len(text))
                for text in texts
            ]
            yield pa.RecordBatch.from_struct_array(
                pa.array(rows, pa.struct(_RATIO_SCHEMA))
            )

    ratios = docs.select(F.col("text").cast("binary")).mapInArrow(
        compute_ratios, from_arrow_schema(_RATIO_SCHEMA)
    )
    # The rounded ratios have low cardinality, so these exact percentiles are merged from small histograms.
    bucket_stats = ratios.groupBy(*TextBucket._fields).agg(
        F.count("*"), F.percentile("per_mille", [0.5, 0.84])
    )
    raw_floors = {}
    for *bucket, num_texts, (p50, p84) in bucket_stats.collect():
        margin = max(deviations * (p84 - p50), min_margin * p50) * (
            1 + _FEW_TEXTS / num_texts
        )
        raw_floors[TextBucket(*bucket)] = max(0.0, p50 - margin) / 1000
    return {
        bucket: median(
            raw_floors.get((bucket.bytes_per_char, bucket.size_class + step), 0.0)
            for step in range(-2, 3)
        )
        for bucket in raw_floors
    }


def evaluate_quality(
    docs: DataFrame,
    bands: Sequence[CompressionBand] = PROSE_BANDS,
    chunk_bytes: int = 1024,
    max_odd_chunks: float = 0.3,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    floors: Mapping[TextBucket, float] | None = None,
) -> DataFrame:
    """Add quality metrics for ``text``, the first rejection ``reason`` (or null), and a ``kept`` flag.

    Words are split on ASCII whitespace. The count columns are ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words in repeated
    trigrams). ``base_failed`` is set if a text has too few words or too many repeated ones. ``band_failed`` is set if
    its ``compression_ratio`` is outside the band for its size, or if ``odd_chunk_share``, the fraction of chunks
    outside their band, exceeds ``max_odd_chunks``. Bounds are interpolated between ``bands`` by log size and held
    constant outside their range. The ``floors`` from ``fit_compression_floors`` can raise the lower bound for whole
    texts, but never reduce it. All bounds are inclusive.

    Null and empty texts have zero counts and a null ratio, and are rejected as ``too_short``. Texts are never
    truncated. Rows are evaluated independently, so duplicates get the same result, no shuffle is needed, and empty
    input returns an empty DataFrame. Input columns are preserved, except that any named like an output column are
    overwritten.
    """

    @F.arrow_udf(from_arrow_type(_METRICS_TYPE))
    def compute_metrics(texts: pa.Array) -> pa.Array:
        compressor = _create_compressor()
        rows = [
            _compute_text_metrics(
                text.as_py() or b"", compressor, chunk_bytes, floors or {}
            )
            for text in texts
        ]
        return pa.array(rows, _METRICS_TYPE)

    (temp_col,) = deduplicate_names(["measures"], docs.columns)
    metrics = F.col(temp_col)
    ratio = F.try_divide(metrics["compressed_bytes"], metrics["n_bytes"])
    chunks = metrics["compressed_chunks"]
    min_ratio, max_ratio = _compression_ratio_bounds(metrics["n_bytes"], bands)
    outlier_chunks = F.filter(
        chunks,
        lambda size: ~(size / chunk_bytes).between(
            *_compression_ratio_bounds(F.lit(chunk_bytes), bands)
        ),
    )
    outlier_fraction = F.size(outlier_chunks) / F.greatest(F.size(chunks), F.lit(1))

    too_short = metrics["n_words"] < min_words
    too_many_repeats = (
        100 * metrics["n_repeat_words"] > max_repeat_percent * metrics["n_words"]
    )
    band_reason = (
        F.when(ratio < F.greatest(min_ratio, metrics["floor"]), "repetitive")
        .when(ratio > max_ratio, "incompressible")
        .when(outlier_fraction > max_odd_chunks, "odd_chunks")
    )
    reason = (
        F.when(too_short, "too_short")
        .when(too_many_repeats, "repeated_words")
        .otherwise(band_reason)
    )
    output_cols = {name: metrics[name] for name in _COUNT_COLUMNS[:5]} | {
        "base_failed": too_short | too_many_repeats,
        "compression_ratio": ratio,
        "odd_chunk_share": outlier_fraction,
        "band_failed": band_reason.isNotNull(),
        "reason": reason,
        "kept": reason.isNull(),
    }
    # Mark the UDF as nondeterministic so that a downstream filter does not make Spark evaluate it twice.
    with_metrics = docs.withColumn(
        temp_col, compute_metrics.asNondeterministic()(F.col("text").cast("binary"))
    )
    return with_metrics.withColumns(output_cols).drop(temp_col)


def _compression_ratio_bounds(
    size: Column, bands: Sequence[CompressionBand]
) -> tuple[Column, Column]:
    bands = sorted(bands)
    min_ratio = F.lit(bands[0].lowest)
    max_ratio = F.lit(bands[0].highest)
    for band, next_band in pairwise(bands):
        clamped_size = F.least(
            F.greatest(size, F.lit(band.size)), F.lit(next_band.size)
        )
        weight = F.log(clamped_size / band.size) / math.log(next_band.size / band.size)
        min_ratio += weight * (next_band.lowest - band.lowest)
        max_ratio += weight * (next_band.highest - band.highest)
    return min_ratio, max_ratio


def _create_compressor() -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(_COMPRESSION_LEVEL, write_content_size=False)


def _compute_text_metrics(
    text: bytes,
    compressor: zstandard.ZstdCompressor,
    chunk_bytes: int,
    floors: Mapping[TextBucket, float],
) -> dict[str, float | list[int]]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    # The last chunk may overlap the previous one, so that all chunks are the same size and every byte is covered.
    last_start = len(text) - chunk_bytes
    starts = [*range(0, last_start, chunk_bytes), last_start] if last_start > 0 else []
    return {
        "n_words": len(words),
        "word_chars": len(text.translate(None, _IGNORED_BYTES)),
        "n_symbols": len(text) - len(text.translate(None, _SYMBOLS)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_bytes": len(text),
        "compressed_bytes": len(compressor.compress(text)),
        "compressed_chunks": [
            len(compressor.compress(text[start : start + chunk_bytes]))
            for start in starts
        ],
        "floor": floors.get(TextBucket.of(text), 0.0),
    }


def _count_repeated_words(words: list[bytes]) -> int:
    """Count the words that are part of a repeated trigram.

    Words and then bigrams get ids below the word count, so that each trigram fits in one integer without collisions.
    """
    if len(words) <= 3:
        return 0
    word_ids = np.fromiter(map({}.setdefault, words, count()), np.int64, len(words))
    _, bigram_ids = np.unique(
        word_ids[:-2] * len(words) + word_ids[1:-1], return_inverse=True
    )
    _, trigram_ids, counts = np.unique(
        bigram_ids * len(words) + word_ids[2:], return_inverse=True, return_counts=True
    )
    return int(np.count_nonzero(np.convolve(counts[trigram_ids] > 1, [1, 1, 1])))
