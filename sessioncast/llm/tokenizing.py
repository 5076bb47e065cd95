"""Text tokenization using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import string
from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from sessioncast.llm.batches import broadcast_with_worker_cache, sanitize_utf8
from sessioncast.llm.words import ID, PUNCTUATION, WordCache

_BINARY = pa.large_binary()
_NON_SEPARATOR_CHARS = set(string.printable) - set(string.whitespace + PUNCTUATION)


def read_vocabulary(spark: SparkSession, path: str) -> bytes:
    """Read a vocabulary file from the local filesystem, or through Spark if the path has a URI scheme."""
    if "://" in path:
        return bytes(spark.read.format("binaryFile").load(path).first()["content"])
    with open(path, "rb") as file:
        return file.read()


def broadcast_encoder(
    spark: SparkSession, path: str, end_id: int
) -> Callable[[], DocumentEncoder]:
    """Broadcast a tokenizer so that executors do not need access to its file."""
    tokenizer_json = read_vocabulary(spark, path).decode()
    return broadcast_with_worker_cache(
        spark, tokenizer_json, lambda payload: DocumentEncoder(payload, end_id)
    )


class DocumentEncoder:
    """Encodes each text to the token ids of ``encode(text, add_special_tokens=False)``, followed by ``end_id``.

    As in ``tokenizers``, a special token that appears literally in the text maps to its own id. Invalid UTF-8 is
    replaced with U+FFFD. For a plain byte-level BPE, words are cached and only cache misses are tokenized, which
    is much faster.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end = np.array([end_id], ID).tobytes()
        self._words = None
        if _encodes_words_independently(json.loads(tokenizer_json)):
            # A byte-level vocabulary uses one character per byte, so string length equals byte length.
            vocabulary = self._tokenizer.get_vocab()
            token_lengths = np.bincount(
                list(vocabulary.values()), list(map(len, vocabulary))
            ).astype(np.int32)
            self._words = WordCache(self._all_ids, token_lengths)

    def encode(self, texts: pa.Array) -> pa.LargeBinaryArray:
        if self._words:
            ids = self._words.encode(texts)
        else:
            ids = pa.array(
                [
                    np.array(self._ids(text), ID).tobytes()
                    for text in sanitize_utf8(texts).to_pylist()
                ],
                _BINARY,
            )
        return pc.binary_join_element_wise(
            ids, pa.scalar(self._end, _BINARY), pa.scalar(b"", _BINARY)
        )

    def _all_ids(self, texts: list[str]) -> np.ndarray:
        return np.fromiter(chain.from_iterable(map(self._ids, texts)), ID)

    def _ids(self, text: str) -> list[int]:
        # Unlike ``encode``, ``encode_batch_fast`` skips computing token offsets.
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


def _encodes_words_independently(config: dict) -> bool:
    """Check whether a word, including its leading whitespace, encodes to the same ids regardless of context."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    is_plain_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
    )
    is_plain_bpe = model.get("type") == "BPE" and not any(
        model.get(option)
        for option in (
            "dropout",
            "unk_token",
            "continuing_subword_prefix",
            "end_of_word_suffix",
        )
    )
    added_tokens_are_safe = all(
        not (token["lstrip"] or token["rstrip"])
        and set(token["content"]) <= _NON_SEPARATOR_CHARS
        for token in config.get("added_tokens", [])
    )
    return (
        is_plain_byte_level
        and is_plain_bpe
        and added_tokens_are_safe
        and not config.get("normalizer")
    )
