"""A word-level tokenization cache that avoids re-encoding repeated words.

A byte-level BPE pre-tokenizes text with a regex whose matches never extend from a visible character into the
following whitespace, or from a letter into punctuation. Splitting at those boundaries therefore leaves the token
ids unchanged, and most of the resulting words are duplicates.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sessioncast.llm.batches import (
    concat_by_offsets,
    sizes_to_offsets,
    pack_binary_array,
    sanitize_utf8,
    unpack_binary_array,
)

# Token ids are serialized in binary columns as little-endian unsigned 32-bit integers.
ID = np.dtype("<u4")
# Punctuation that is split from the preceding word.
PUNCTUATION = ".,"

# Non-ASCII Unicode whitespace code points.
_WIDE_SPACES = [
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
_WIDE_SPACE_ENDS = [int.from_bytes(chr(code).encode()[-2:]) for code in _WIDE_SPACES]
_WORDS_PER_TEXT = 256


class WordCache:
    """Encodes texts from cached per-word token ids, calling the slower ``encode`` function only on cache misses.

    ``encode`` returns the token ids of several texts as one flat array. ``token_lengths`` maps each token id to
    its length in bytes, and ``max_bytes`` limits the cache size.
    """

    def __init__(
        self,
        encode: Callable[[list[str]], np.ndarray],
        token_lengths: np.ndarray,
        max_bytes: int = 20 << 20,
    ):
        self._encode = encode
        self._token_bytes = token_lengths
        self._capacity = max_bytes
        self._words = self._ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> pa.LargeBinaryArray:
        offsets, data = unpack_binary_array(sanitize_utf8(texts))
        is_boundary = _find_word_boundaries(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pack_binary_array(boundaries, data).dictionary_encode()
        return concat_by_offsets(
            self._ids_of(words.dictionary).take(words.indices),
            np.searchsorted(boundaries, offsets),
        )

    def _ids_of(self, distinct_words: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        input_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1)
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices[input_indices[hits]] = hits
        new_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        words = pa.concat_arrays([self._words, new_words])
        ids = pa.concat_arrays([self._ids, self._learn(new_words)])

        self._words, self._ids = words, ids
        while (
            len(self._words) and self._words.nbytes + self._ids.nbytes > self._capacity
        ):
            # Frequent words tend to appear early, so evict the newest entries.
            num_retained = len(self._words) * 3 // 4
            self._words, self._ids = words[:num_retained], ids[:num_retained]
        return ids.take(cache_indices)

    def _learn(self, words: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        """Encode uncached words, concatenating them at safe boundaries to amortize the per-call overhead."""
        offsets, data = unpack_binary_array(words)
        needs_split = ~_find_word_boundaries(data)[offsets]
        needs_split[::_WORDS_PER_TEXT] = True
        ids = self._encode(
            pack_binary_array(offsets[needs_split], data)
            .cast(pa.large_string())
            .to_pylist()
        )
        return pack_binary_array(
            np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets),
            ids.astype(ID),
        )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask over UTF-8 byte offsets, including the end offset, marking safe split points between words."""
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & (data[:-1] > 0x20)
    non_ascii_ends = np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1
    trailing_bytes = (
        data[non_ascii_ends - 2].astype(np.int32) << 8 | data[non_ascii_ends - 1]
    )
    is_boundary[non_ascii_ends[np.isin(trailing_bytes, _WIDE_SPACE_ENDS)]] = False

    punct_offsets = (
        np.flatnonzero(
            np.logical_or.reduce([data[1:] == byte for byte in PUNCTUATION.encode()])
        )
        + 1
    )
    is_boundary[punct_offsets] = (data[punct_offsets - 1] >= ord("a")) & (
        data[punct_offsets - 1] <= ord("z")
    )
    return is_boundary
