"""Locality-sensitive hashing with the binary Golay code (23, 12, 7).

The code is perfect: every 23-bit word is within Hamming distance 3 of exactly one codeword. A word at distance 3
has five more codewords at distance 4. Two words that differ in at most two bits always share one of these codewords.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

WORD_BITS = 23
INDEX_BITS = 12

# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR = 0b110001110101
_CHECK_BITS = WORD_BITS - INDEX_BITS
_RADIUS = 4
_MAX_NEIGHBOURS = 6


def build_error_table() -> np.ndarray:
    """Build a lookup table from each syndrome to its error patterns of up to four bits, padded with -1."""
    error_patterns = bit_flip_masks(WORD_BITS, _RADIUS)
    table = np.full((1 << _CHECK_BITS, _MAX_NEIGHBOURS), -1)
    counts = np.zeros(len(table), int)
    for pattern, syndrome in zip(
        error_patterns, _compute_syndromes(error_patterns), strict=True
    ):
        table[syndrome, counts[syndrome]] = pattern
        counts[syndrome] += 1
    return table


def find_nearby_codewords(
    words: np.ndarray, error_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find the codewords within Hamming distance 4 of each word, as word positions and 12-bit codeword indices."""
    candidates = error_table[_compute_syndromes(words)]
    positions, columns = np.nonzero(candidates >= 0)
    return positions, (words[positions] ^ candidates[positions, columns]) >> _CHECK_BITS


def bit_flip_masks(num_bits: int, max_flips: int) -> np.ndarray:
    """Return all masks of width ``num_bits`` with at most ``max_flips`` bits set, as signed 64-bit integers."""
    bit_sets = (
        bits
        for count in range(max_flips + 1)
        for bits in combinations(range(num_bits), count)
    )
    return np.array(
        [sum(1 << bit for bit in bits) for bits in bit_sets], np.uint64
    ).view(np.int64)


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder after division by the generator polynomial."""
    for shift in reversed(range(INDEX_BITS)):
        words = words ^ (words >> (shift + _CHECK_BITS) & 1) * (_GENERATOR << shift)
    return words
