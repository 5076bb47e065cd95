"""Byte-level BPE encoding and decoding from a rank file, with vectorized merges.

Texts are pre-tokenized into pieces, which are bucketed by length and padded into matrices of token ids. Each
iteration merges the leftmost lowest-rank pair in every row and compacts the row. A row is finished once it has
no mergeable pair.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField, StructType

from sessioncast.llm.batches import (
    slice_batches,
    concat_by_offsets,
    broadcast_with_worker_cache,
    unpack_binary_array,
)
from sessioncast.llm.tokenizing import read_vocabulary
from sessioncast.llm.words import ID, WordCache

# Pre-tokenization pattern used by the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_WIDTHS = (4, 6, 8, 10, 12, 16, 24, 32, 64, 128, 256, 512, 1024)
_NO_PAIR = np.iinfo(np.int32).max
# 2^64 divided by the golden ratio, the standard multiplier for Fibonacci hashing.
_GOLDEN_RATIO_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def encode_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encode each row's ``text``, returning ``doc_id`` and ``ids`` packed as little-endian 32-bit integers.

    Each line of the rank file holds a base64-encoded token and its rank. Special tokens are not recognized and
    are encoded as ordinary text. Null or empty text produces no ids, and texts and words are never truncated.
    Each input row produces one output row, regardless of its id or any duplicates. Other columns are ignored,
    and empty input produces empty output. No shuffle is required.
    """
    return _apply_codec(
        _select_texts(docs),
        ranks_path,
        ["ids"],
        lambda codec, texts: [codec.encode(texts)],
    )


def decode_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Decode each row's ``ids``, returning ``doc_id`` and the binary column ``decoded``.

    Null ids decode to empty bytes. An id missing from the rank file raises an error.
    """
    return _apply_codec(
        encoded.select("doc_id", "ids"),
        ranks_path,
        ["decoded"],
        lambda codec, ids: [codec.decode(ids)],
    )


def round_trip(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Like ``encode_documents``, but add ``decoded`` in the same pass to show that encoding is lossless."""

    def encode_and_decode(codec: BpeCodec, texts: pa.Array) -> list[pa.Array]:
        ids = codec.encode(texts)
        return [ids, codec.decode(ids)]

    return _apply_codec(
        _select_texts(docs), ranks_path, ["ids", "decoded"], encode_and_decode
    )


class BpeCodec:
    """BPE encoder and decoder for Arrow arrays, built from the contents of a rank file."""

    def __init__(self, rank_file: bytes):
        fields = rank_file.split()
        ranks = dict(
            zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2]), strict=True)
        )
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._padding = max(tokens_by_rank) + 1
        self._ranks = ranks
        self._tokens = pa.array(
            map(tokens_by_rank.get, range(self._padding)), pa.large_binary()
        )
        self._byte_ids = np.array(
            [ranks[bytes([value])] for value in range(256)], np.int32
        )
        self._pairs = PairTable(ranks)
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._words = WordCache(
            self._all_ids, pc.binary_length(self._tokens).fill_null(0).to_numpy()
        )

    def encode(self, texts: pa.Array) -> pa.LargeBinaryArray:
        return self._words.encode(texts)

    def decode(self, ids: pa.Array) -> pa.LargeBinaryArray:
        offsets, data = unpack_binary_array(ids)
        tokens = self._tokens.take(data.view(ID))
        if tokens.null_count:
            raise IndexError("An id is not in the rank file")
        return concat_by_offsets(tokens, offsets // ID.itemsize)

    def _all_ids(self, texts: list[str]) -> np.ndarray:
        """Encode texts into a flat array by writing each piece's ids at its byte offset, then dropping padding."""
        pieces = pa.array(
            [piece for text in texts for piece in self._split(text)], pa.large_binary()
        )
        offsets, data = unpack_binary_array(pieces)
        starts, lengths = offsets[:-1], np.diff(offsets)
        ids = np.full(len(data), self._padding, np.int32)

        # A piece in the vocabulary maps directly to its id, even if merges would not produce that token.
        vocab_ids = pc.index_in(pieces, self._tokens).fill_null(-1).to_numpy()
        ids[starts[vocab_ids >= 0]] = vocab_ids[vocab_ids >= 0]
        buckets = np.where(vocab_ids >= 0, -1, np.searchsorted(_WIDTHS, lengths))

        for bucket, width in enumerate(_WIDTHS):
            rows = np.flatnonzero(buckets == bucket)
            columns = np.arange(width + 1)
            valid_mask = columns < lengths[rows, None]
            positions = (starts[rows, None] + columns)[valid_mask]
            matrix = np.full(valid_mask.shape, self._padding, np.int32)
            matrix[valid_mask] = self._byte_ids[data[positions]]
            ids[positions] = self._merge_rows(matrix)[valid_mask]
        for row in np.flatnonzero(buckets == len(_WIDTHS)):
            merged = _merge_long_piece(pieces[row].as_py(), self._ranks)
            ids[starts[row] : starts[row] + len(merged)] = merged
        return ids[ids != self._padding]

    def _merge_rows(self, ids: np.ndarray) -> np.ndarray:
        """Apply all merges to each row. The last column is padding, so a merged token always has two neighbours."""
        result = np.full_like(ids, self._padding)
        source_rows = np.arange(len(ids))
        ranks = self._pairs.ranks(
            ids.ravel(), np.roll(ids, -1, axis=1).ravel()
        ).reshape(ids.shape)
        while len(ids):
            width, best = ids.shape[1], ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(ids)), best]
            active = min_ranks != _NO_PAIR
            result[source_rows[~active], :width] = ids[~active]

            keep_mask = active[:, None] & (np.arange(width) != best[:, None] + 1)
            ids = ids[keep_mask].reshape(-1, width - 1)
            ranks = ranks[keep_mask].reshape(-1, width - 1)
            source_rows = source_rows[active]
            best = best[active]
            merged = min_ranks[active]
            rows = np.arange(len(ids))
            ids[rows, best] = merged
            ranks[rows, best] = self._pairs.ranks(merged, ids[rows, best + 1])
            ranks[rows, best - 1] = self._pairs.ranks(ids[rows, best - 1], merged)
        return result


class PairTable:
    """An open-addressing hash table mapping a pair of token ids to the rank of their merged token."""

    def __init__(self, ranks: Mapping[bytes, int]):
        entries = [
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        keys, values = np.array(entries, np.int64).reshape(-1, 2).T.copy()
        self._bits = max(1, (4 * len(keys)).bit_length())
        self._keys = np.full(1 << self._bits, -1)
        self._ranks = np.full(1 << self._bits, _NO_PAIR, np.int32)
        slots = self._first_slots(keys)
        while len(keys):
            free = self._keys[slots] < 0
            self._keys[slots[free]] = keys[free]
            inserted = self._keys[slots] == keys
            self._ranks[slots[inserted]] = values[inserted]
            keys = keys[~inserted]
            values = values[~inserted]
            slots = (slots[~inserted] + 1) % len(self._keys)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        slots = self._first_slots(keys)
        probing = np.arange(len(keys))
        while len(probing):
            stored_keys = self._keys[slots[probing]]
            probing = probing[(stored_keys >= 0) & (stored_keys != keys[probing])]
            slots[probing] = (slots[probing] + 1) % len(self._keys)
        return self._ranks[slots]

    def _first_slots(self, keys: np.ndarray) -> np.ndarray:
        return (
            keys.view(np.uint64) * _GOLDEN_RATIO_MULTIPLIER
            >> np.uint64(64 - self._bits)
        ).view(np.int64)


def _merge_long_piece(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Apply BPE merges using a heap, avoiding the quadratic cost of matrix merging on long pieces."""
    size = len(piece)
    ends = list(range(1, size + 1))
    previous = list(range(-1, size))
    heap = []

    def push_candidate(start: int) -> None:
        if (
            start >= 0
            and ends[start] < size
            and (pair := piece[start : ends[ends[start]]]) in ranks
        ):
            heapq.heappush(heap, (ranks[pair], start, ends[start], ends[ends[start]]))

    for start in range(size):
        push_candidate(start)
    while heap:
        _, start, middle, end = heapq.heappop(heap)
        if ends[start] == middle and ends[middle] == end:
            ends[start], ends[middle], previous[end] = end, 0, start
            push_candidate(previous[start])
            push_candidate(start)
    return [ranks[piece[start:end]] for start, end in enumerate(ends) if end]


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.selectExpr("doc_id", "string(text) AS text")


def _apply_codec(
    df: DataFrame,
    ranks_path: str,
    output_columns: list[str],
    convert: Callable[[BpeCodec, pa.Array], list[pa.Array]],
) -> DataFrame:
    """Replace the column after ``doc_id`` with the binary columns that ``convert`` produces from it."""
    spark = df.sparkSession
    input_column = df.columns[1]
    get_codec = broadcast_with_worker_cache(
        spark, read_vocabulary(spark, ranks_path), BpeCodec
    )

    def convert_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, input_column):
            columns = [
                column.cast(pa.binary())
                for column in convert(get_codec(), batch[input_column])
            ]
            yield pa.record_batch(
                [batch.column(0), *columns], names=["doc_id", *output_columns]
            )

    schema = StructType(
        [df.schema[0], *(StructField(name, BinaryType()) for name in output_columns)]
    )
    return df.mapInArrow(convert_partition, schema)
