"""Exact integer inner product search, pruned with rotated binary quantization codes (based on Gao and Long, 2024).

A vector x is randomly rotated and quantized to its sign bits. With s the unit vector along those signs, x = a s + e,
where the alignment a is stored and the residual e is orthogonal to s. A query q gets the same rotation and is quantized
to a few bits, so <q, s> takes one popcount per bit. Then a <q, s> estimates the score, and by Cauchy-Schwarz the error
is at most |e| |q|, plus a times the norm of the quantization error. The bound always holds, so pruning is lossless.

A single code leaves a residual of 0.6 |x|, which prunes little unless the vectors are clustered. The residual is
therefore quantized the same way under a new rotation for several rounds, and the estimates are summed.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np

N_CODES = 4
QUERY_BITS = 6
WORD_BITS = 64

# Margin added to every error bound, relative to the two vector norms. Far exceeds double-precision rounding error.
_TOLERANCE = 1e-6
# Oversampling factor: this many rows per requested result are scored first to set the pruning threshold.
_SEEDS_PER_RESULT = 8


class Codes(NamedTuple):
    """Sign bits packed into 64-bit ``words``, and their ``alignment`` coefficient, per vector and code."""

    words: np.ndarray
    alignment: np.ndarray


def encode(vectors: np.ndarray, seed: int) -> Codes:
    """Quantize each row of a matrix into binary codes."""
    rotations = _rotations(vectors.shape[1], seed)
    words = []
    alignments = []
    padded_dim = rotations.shape[1]
    residuals = np.pad(vectors, [(0, 0), (0, padded_dim - vectors.shape[1])])
    for rotation in rotations:
        rotated = residuals @ rotation
        words.append(_pack_bits(rotated > 0))
        alignments.append(
            np.abs(rotated).sum(axis=1, keepdims=True) / np.sqrt(padded_dim)
        )
        residuals = (
            rotated
            - np.where(rotated > 0, 1, -1) * alignments[-1] / np.sqrt(padded_dim)
        ) @ rotation.T
    return Codes(np.stack(words, axis=1), np.hstack(alignments))


class CodedVectors:
    """Searchable integer vectors and their binary codes. Score ties are broken by the lower row index.

    Attributes:
        n_scored: total number of exact inner products computed across all searches.
    """

    def __init__(self, vectors: np.ndarray, codes: Codes, seed: int):
        self._vectors = vectors
        self._rotations = _rotations(vectors.shape[1], seed)[:, : vectors.shape[1]]
        self._words = np.moveaxis(codes.words, 0, -1).copy()
        self._alignment = codes.alignment.T.copy()
        squared_norms = np.einsum("ij,ij->i", vectors, vectors, dtype=np.float64)
        self._residuals = np.sqrt(
            np.maximum(squared_norms - (self._alignment**2).sum(axis=0), 0)
        ) + _TOLERANCE * np.sqrt(squared_norms)
        self._aligned_ones = self._alignment * np.bitwise_count(self._words).sum(axis=1)
        self.n_scored = 0

    def estimate(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the estimated score and its error bound for every row."""
        rotated = query @ self._rotations
        offsets = rotated.min(axis=1)
        scales = np.maximum(np.ptp(rotated, axis=1), _TOLERANCE) / (
            (1 << QUERY_BITS) - 1
        )
        quantized = np.rint((rotated - offsets[:, None]) / scales[:, None]).astype(
            np.int64
        )
        dequantized = offsets[:, None] + scales[:, None] * quantized
        bit_planes = _pack_bits(
            quantized[:, None] >> np.arange(QUERY_BITS)[:, None] & 1
        )
        estimates = (2 * offsets) @ self._aligned_ones - dequantized.sum(
            axis=1
        ) @ self._alignment
        for words, alignment, planes, scale in zip(
            self._words, self._alignment, bit_planes, scales, strict=True
        ):
            estimates += 2 * scale * alignment * _bitwise_inner_product(words, planes)
        quantization_error = (
            np.linalg.norm(rotated - dequantized, axis=1) @ self._alignment
        )
        return (
            estimates / np.sqrt(rotated.shape[1]),
            self._residuals * np.linalg.norm(rotated[0]) + quantization_error,
        )

    def search(
        self,
        query: np.ndarray,
        eligible_mask: np.ndarray,
        bands: Sequence[tuple[int, int]],
        k: int,
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the top ``k`` eligible rows and their scores for each inclusive ``(low, high)`` score band."""
        estimates, error_bounds = self.estimate(query)
        candidates = np.flatnonzero(
            eligible_mask & (estimates + error_bounds >= min(low for low, _ in bands))
        )
        estimates = estimates[candidates]
        error_bounds = error_bounds[candidates]
        lower = estimates - error_bounds
        upper = estimates + error_bounds

        def overlaps_any(ranges: Sequence[tuple[int, int]]) -> np.ndarray:
            return np.any(
                [(upper >= low) & (lower <= high) for low, high in ranges], axis=0
            )

        seed_indices = np.flatnonzero(overlaps_any(bands))
        if len(seed_indices) > (n_seeds := _SEEDS_PER_RESULT * k * len(bands)):
            target = min(max(high for _, high in bands), estimates[seed_indices].max())
            seed_indices = seed_indices[
                np.argpartition(np.abs(estimates[seed_indices] - target), n_seeds)[
                    :n_seeds
                ]
            ]
        rows = candidates[seed_indices]
        scores = self._score(rows, query)

        top_scores = (_select_top_k(rows, scores, band, k)[1] for band in bands)
        narrowed_bands = [
            (top_k[-1] if len(top_k) == k else low, high)
            for top_k, (low, high) in zip(top_scores, bands)
        ]
        needs_scoring = overlaps_any(narrowed_bands)
        needs_scoring[seed_indices] = False
        remaining_rows = candidates[needs_scoring]
        rows, scores = np.append(rows, remaining_rows), np.append(
            scores, self._score(remaining_rows, query)
        )
        return [_select_top_k(rows, scores, band, k) for band in narrowed_bands]

    def _score(self, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
        self.n_scored += len(rows)
        return np.einsum(
            "ij,j->i", self._vectors.take(rows, axis=0), query, dtype=np.int64
        )


def _select_top_k(
    rows: np.ndarray, scores: np.ndarray, band: tuple[int, int], k: int
) -> tuple[np.ndarray, np.ndarray]:
    in_band = np.flatnonzero((scores >= band[0]) & (scores <= band[1]))
    top_k = in_band[np.lexsort((rows[in_band], -scores[in_band]))[:k]]
    return rows[top_k], scores[top_k]


@lru_cache(maxsize=8)
def _rotations(length: int, seed: int) -> np.ndarray:
    """Generate one random orthogonal matrix per code, with the dimension padded to a multiple of ``WORD_BITS``."""
    padded_dim = WORD_BITS * max(-(-length // WORD_BITS), 1)
    q, r = np.linalg.qr(
        np.random.RandomState(seed).standard_normal((N_CODES, padded_dim, padded_dim))
    )
    return q * np.sign(r.diagonal(axis1=1, axis2=2))[:, None]


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(np.packbits(bits, axis=-1)).view(np.uint64)


def _bitwise_inner_product(words: np.ndarray, bit_planes: np.ndarray) -> np.ndarray:
    """For each row, sum the quantized query values at the set bits of its code. Each per-word sum fits in 16 bits."""
    total = np.zeros(words.shape[1], np.int32)
    for word, planes in zip(words, bit_planes.T, strict=True):
        word_sum = np.zeros(len(word), np.uint16)
        for plane in planes[::-1]:
            word_sum += word_sum
            word_sum += np.bitwise_count(word & plane)
        total += word_sum
    return total
