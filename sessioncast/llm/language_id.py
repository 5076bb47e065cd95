"""Language identification with error-correcting output codes (Dietterich and Bakiri, 1995).

Each language has a codeword, and each bit is predicted by a logistic classifier on hashed byte n-grams. Loss-weighted
decoding (Escalera et al., 2010) selects the language whose codeword has the lowest loss, weighting each bit by its
reliability for that language. Codewords are far apart in Hamming distance, so some classifier errors are tolerated.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from sessioncast.llm.batches import sanitize_utf8
from sessioncast.naming import deduplicate_names
from sessioncast.runtime import create_small_dataframe

UNDETERMINED = "und"
MAX_LANGUAGES = 500

_BUCKET_BITS = 14
_BUCKETS = 1 << _BUCKET_BITS
# (mask, odd multiplier) pairs for hashing n-grams of one to four bytes.
_GRAM_HASHES = (
    (0xFF, 0x9E3779B1),
    (0xFFFF, 0x85EBCA77),
    (0xFFFFFF, 0xC2B2AE3D),
    (0xFFFFFFFF, 0x27D4EB2F),
)
_LETTERS_ONLY = bytes(
    value if value >= 0x80 or chr(value).isalpha() else 0x20 for value in range(256)
)
_LETTER = r"\p{L}"
_FEATURE = np.dtype([("bucket", "<u2"), ("value", "<f2")])
_PREDICTION = pa.struct(
    {
        "lang_pred": pa.string(),
        "score": pa.float64(),
        "ambiguous": pa.bool_(),
        "accepted": pa.bool_(),
    }
)
_TEXTS_PER_BLOCK = 64
_MAX_EXHAUSTIVE_CODE_LANGUAGES = 6


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier.

    ``code`` (with values -1 and 1) and ``reliability`` have one row per language; ``weights`` has one per hash bucket.
    """

    languages: list[str]
    code: np.ndarray
    reliability: np.ndarray
    weights: np.ndarray

    def losses(self, margins: np.ndarray) -> np.ndarray:
        """Return the weighted mean log loss of each row of classifier margins against each language's codeword."""
        return (
            np.logaddexp(0, -margins[:, None, :] * self.code) * self.reliability
        ).sum(axis=2)

    def predict(
        self, texts: Sequence[str], min_score_gap: float, max_loss: float
    ) -> Iterator[tuple]:
        """Yield ``(lang_pred, score, ambiguous, accepted)`` for each text."""
        has_letter = regex.compile(_LETTER).search
        all_losses = self.losses(
            np.stack([_extract_features(text) for text in texts]) @ self.weights
        )
        for text, losses in zip(texts, all_losses, strict=True):
            if not self.languages or not has_letter(text):
                yield UNDETERMINED, 0.0, False, bool(has_letter(text))
                continue
            odds = np.exp((losses.min() - losses) * self.code.shape[1])
            *_, second_score, top_score = sorted([0.0, *(odds / odds.sum()).tolist()])
            ambiguous = bool(
                top_score - second_score < min_score_gap or losses.min() > max_loss
            )
            yield self.languages[losses.argmin()], top_score, ambiguous, not ambiguous


def fit_language_model(
    labelled: DataFrame, max_rows: int = 3000, seed: int = 0
) -> LanguageModel:
    """Train on a stratified sample of at most ``max_rows`` rows of ``text`` and ``lang``.

    Every language has the same quota. Rows are sampled by text hash, and only their n-gram features (at most 64 KB
    per row) are collected. Duplicate rows count once. Rows with a null language or no letters are dropped; if none
    remain, the model has no languages. Allow at least 100 rows per language.
    """
    sample = _sample_training_rows(
        labelled.select("lang", "text").dropna().where(F.col("text").rlike(_LETTER)),
        max_rows,
    )
    languages, labels = np.unique(
        np.array([lang for lang, _ in sample], object), return_inverse=True
    )
    rows = [np.frombuffer(features, _FEATURE) for _, features in sample]
    rng = np.random.default_rng(seed)
    code = build_output_code(len(languages), rng)
    if len(languages) < 2:
        return LanguageModel(
            languages.tolist(), code, code, np.zeros((_BUCKETS, 0), np.float32)
        )

    weights = _fit_bit_classifiers(rows, labels, code, rng)
    margins = np.vstack(
        [_dense(block) @ weights for block in batched(rows, _TEXTS_PER_BLOCK)]
    )
    # Add-one smoothing ensures that no language ends up with zero weight on every bit.
    num_correct = np.ones(code.shape)
    np.add.at(num_correct, labels, margins * code[labels] > 0)
    return LanguageModel(
        languages.tolist(),
        code,
        num_correct / num_correct.sum(axis=1, keepdims=True),
        weights,
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    min_score_gap: float = 0.1,
    max_loss: float = 0.55,
) -> DataFrame:
    """Predict the language of ``text``, adding ``lang_pred``, ``score`` (0 to 1), ``ambiguous`` and ``accepted``.

    A text is ambiguous if its top two scores differ by less than ``min_score_gap``, or if even the nearest codeword's
    per-bit loss exceeds ``max_loss`` (chance level is 0.69), as happens for languages unseen in training. Ties are
    broken by language name. A text is accepted if it contains a letter and is not ambiguous. Null texts and texts
    without letters get ``und`` and a score of 0, as do all texts if the model has no languages.

    Texts are never truncated. Duplicate rows get the same result, no shuffle is needed, and empty input returns an
    empty DataFrame. Input columns are preserved, except that any named like an output column are overwritten.
    """

    @F.arrow_udf(from_arrow_type(_PREDICTION))
    def predict_batch(texts: pa.Array) -> pa.Array:
        blocks = batched(
            (text.as_py() for text in sanitize_utf8(texts)), _TEXTS_PER_BLOCK
        )
        return pa.array(
            [
                row
                for block in blocks
                for row in model.predict(block, min_score_gap, max_loss)
            ],
            _PREDICTION,
        )

    (temp_col,) = deduplicate_names(["prediction"], docs.columns)
    # Mark the UDF as nondeterministic so that a downstream filter does not make Spark evaluate it twice.
    predicted = docs.withColumn(
        temp_col, predict_batch.asNondeterministic()(F.col("text").cast("string"))
    )
    return predicted.withColumns(
        {field: F.col(temp_col)[field] for field in _PREDICTION.names}
    ).drop(temp_col)


def build_output_code(num_languages: int, rng: np.random.Generator) -> np.ndarray:
    """Build one codeword per language: an exhaustive code for few languages, else the best of many random codes."""
    if num_languages <= _MAX_EXHAUSTIVE_CODE_LANGUAGES:
        splits = np.arange(1, 1 << max(0, num_languages - 1))
        return (splits >> np.arange(num_languages)[:, None] & 1) * 2.0 - 1
    balanced_code = np.tile(
        np.arange(num_languages)[:, None] % 2 * 2.0 - 1,
        math.ceil(10 * math.log2(num_languages)),
    )
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(200))
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(num_languages, 1)].max(),
    )


def _extract_features(text: str) -> np.ndarray:
    """Return the square roots of the hashed n-gram frequencies, which form a unit vector for any text length."""
    letters = b" " + text.lower().encode().translate(_LETTERS_ONLY) + b"   "
    windows = np.ndarray(len(letters) - 3, "<u4", letters, strides=(1,)).copy()
    hashes = np.concatenate(
        [(windows & mask) * np.uint32(multiplier) for mask, multiplier in _GRAM_HASHES]
    )
    counts = np.bincount(hashes >> 32 - _BUCKET_BITS, minlength=_BUCKETS).astype(
        np.float32
    )
    return np.sqrt(counts / np.float32(len(hashes)))


def _sample_training_rows(
    labelled: DataFrame, max_rows: int
) -> list[tuple[str, bytes]]:
    """Return the language and packed features of each row in a stratified sample."""
    labelled = labelled.select(
        F.col("lang").cast("string"), "text", F.xxhash64("text").alias("draw")
    )
    counts = (
        labelled.groupBy("lang")
        .agg(F.approx_count_distinct("draw"))
        .take(MAX_LANGUAGES + 1)
    )
    if len(counts) > min(MAX_LANGUAGES, max_rows):
        raise ValueError(
            f"There are more than {min(MAX_LANGUAGES, max_rows)} languages to learn"
        )
    if not counts:
        return []
    quota = max_rows // len(counts)
    one_row_per_language = F.broadcast(
        create_small_dataframe(labelled.sparkSession, counts, "lang string, texts long")
    )
    # Oversample by about 2x so that the quota is met even though the counts are approximate.
    candidates = (
        labelled.join(one_row_per_language, "lang")
        .where(F.pmod("draw", "texts") < 2 * quota)
        .distinct()
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    sample = candidates.withColumn("rank", rank).where(F.col("rank") <= quota)
    schema = pa.schema({"lang": pa.string(), "features": pa.binary()})

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [
                _pack_sparse_features(_extract_features(text.as_py()))
                for text in sanitize_utf8(batch["text"])
            ]
            yield pa.record_batch([batch["lang"], packed], schema)

    rows = (
        sample.select("lang", "text")
        .mapInArrow(featurize, from_arrow_schema(schema))
        .toArrow()
        .to_pydict()
    )
    return sorted(zip(rows["lang"], rows["features"], strict=True))


def _pack_sparse_features(features: np.ndarray) -> bytes:
    buckets = np.flatnonzero(features)
    return np.rec.fromarrays([buckets, features[buckets]], dtype=_FEATURE).tobytes()


def _dense(rows: Sequence[np.ndarray]) -> np.ndarray:
    matrix = np.zeros((len(rows), _BUCKETS), np.float32)
    for dense_row, sparse_row in zip(matrix, rows, strict=True):
        dense_row[sparse_row["bucket"]] = sparse_row["value"]
    return matrix


def _fit_bit_classifiers(
    rows: list[np.ndarray],
    labels: np.ndarray,
    code: np.ndarray,
    rng: np.random.Generator,
) -> np.ndarray:
    """Fit all bit classifiers at once with AdaGrad, using class-balanced mini-batch sampling."""
    batch_size = 32
    epochs = 4
    min_steps = 200
    learning_rate = 0.2
    sampling_probs = 1 / (np.bincount(labels)[labels] * len(code))
    num_steps = max(min_steps, epochs * len(rows) // batch_size)
    weights = np.zeros((_BUCKETS, code.shape[1]), np.float32)
    sum_squared_gradients = np.full_like(weights, 1e-4)
    for batch in rng.choice(len(rows), (num_steps, batch_size), p=sampling_probs):
        features = _dense([rows[index] for index in batch])
        targets = code[labels[batch]].astype(np.float32)
        neg_gradient = features.T @ (
            targets * np.exp(-np.logaddexp(0, targets * (features @ weights)))
        )
        sum_squared_gradients += neg_gradient**2
        weights += learning_rate * neg_gradient / np.sqrt(sum_squared_gradients)
    return weights
