"""Fuzzy hashing of 23-bit words with the binary Golay code.

This is a perfect code: every word is within Hamming distance 3 of exactly one of its 4,096 codewords. For two words
at distance 2 or less, some intermediate word is within distance 1 of each, and its codeword is within distance 4 of
both. Using the codewords within distance 4 (one or six per word) as hash keys guarantees that such words share a key.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np

WORD_BITS = 23
CHECK_BITS = 11
INDEX_BITS = WORD_BITS - CHECK_BITS
GENERATOR = 0b110001110101


def nearby_codewords(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the input position and 12-bit codeword index for every codeword within Hamming distance 4 of a word."""
    errors = _errors_by_syndrome()[_syndromes(words)]
    word_idx, error_idx = np.nonzero(errors >= 0)
    return word_idx, (words[word_idx] ^ errors[word_idx, error_idx]) >> CHECK_BITS


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Compute each word's syndrome: its remainder after division by the generator polynomial."""
    for shift in reversed(range(INDEX_BITS)):
        words = words ^ (words >> (shift + CHECK_BITS) & 1) * (GENERATOR << shift)
    return words


@cache
def _errors_by_syndrome() -> np.ndarray:
    """Build a lookup table from syndrome to error patterns of weight at most 4, padded with -1."""
    error_positions = (
        bits for weight in range(5) for bits in combinations(range(WORD_BITS), weight)
    )
    errors = np.array([sum(1 << bit for bit in bits) for bits in error_positions])
    errors = errors[np.argsort(_syndromes(errors), kind="stable")]
    syndromes = _syndromes(errors)
    table = np.full((1 << CHECK_BITS, 6), -1, np.int32)
    table[syndromes, np.arange(len(errors)) - np.searchsorted(syndromes, syndromes)] = (
        errors
    )
    return table
