"""In-memory search for similar vector pairs by LSH collision counting on sorted projections (after Huang et al., 2015).

Unit vectors are projected onto random directions. Two vectors collide on a projection if one falls in the window
centred on the other. A window covers a fixed fraction of the vectors, so each pass sorts one projection within small
LSH cells, defined by the signs of additional projections, and only vectors in the window become candidates. Their
collisions are counted across all projections, and cosine similarity is computed for pairs with enough collisions.

For a pair at the cosine threshold, the probabilities of sharing a cell and of colliding are known. They determine the
number of passes and the collision threshold for the target recall. Each pair is emitted by the first pass to find it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np

from tokenloom.llm.words import enumerate_runs
from tokenloom.settings import require_positive

# Sentinel for vectors that do not belong to a clique.
NO_CLIQUE = np.iinfo(np.int32).max
CELL_VECTORS = 64

# Window half-width, as a multiple of the distance between unit vectors at the cosine threshold.
_WINDOW_RADIUS = 2.0
# Projections are quantized to integers, with this many steps per half-window.
WINDOW_STEPS = 64
_VALUES_PER_STEP = 1 << 21


@dataclass(frozen=True)
class CollisionSettings:
    """Similarity threshold and recall settings for the collision search.

    Attributes:
        min_cosine: minimum cosine similarity for a match, strictly between 0 and 1.
        recall: minimum probability of finding a pair exactly at ``min_cosine``, regardless of input size.
        n_lines: number of projections used to count collisions.
        block_vectors: roughly half the maximum number of vectors per task. Does not affect the result.
        seed: random seed for all projections.
    """

    min_cosine: float = 0.98
    recall: float = 0.99999
    n_lines: int = 32
    block_vectors: int = 8_192
    seed: int = 42

    def __post_init__(self) -> None:
        require_positive(n_lines=self.n_lines, block_vectors=self.block_vectors)
        if not (0 < self.min_cosine < 1 and 0 < self.recall < 1):
            raise ValueError("min_cosine and recall must lie between 0 and 1")

    @property
    def allowed_miss(self) -> float:
        """False negative rate allowed in each of the two phases: candidate generation and collision counting."""
        return (1 - self.recall) / 2

    @property
    def window(self) -> float:
        """Maximum distance between two projected values that counts as a collision."""
        return _WINDOW_RADIUS * math.sqrt(2 - 2 * self.min_cosine)

    @cached_property
    def min_collisions(self) -> int:
        """Highest collision threshold that a pair at ``min_cosine`` misses with probability at most ``allowed_miss``."""
        p_collision = math.erf(_WINDOW_RADIUS / math.sqrt(2))
        n = self.n_lines
        cdf = np.cumsum(
            [
                math.comb(n, k) * p_collision**k * (1 - p_collision) ** (n - k)
                for k in range(n)
            ]
        )
        return int(np.searchsorted(cdf, self.allowed_miss, "right"))

    def n_passes(self, n_bits: int) -> int:
        """Return the number of passes needed for the target recall when cells use ``n_bits`` sign bits."""
        p_candidate = (
            math.erf(_WINDOW_RADIUS / math.sqrt(2))
            * (1 - math.acos(self.min_cosine) / math.pi) ** n_bits
        )
        return math.ceil(math.log(self.allowed_miss) / math.log1p(-p_candidate))


class CollisionSearch:
    """Search for vector pairs that meet the cosine threshold, excluding pairs within the same clique.

    Attributes:
        n_candidates, n_verified: number of candidate pairs generated, and number whose cosine similarity was computed.
    """

    def __init__(
        self,
        vectors: np.ndarray,
        cliques: np.ndarray,
        n_bits: int,
        settings: CollisionSettings,
    ):
        self._vectors = vectors
        self._cliques = cliques
        self._settings = settings
        self._norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
        n_passes = settings.n_passes(n_bits)
        projected = vectors @ _random_projections(
            settings.seed, vectors.shape[1], max(settings.n_lines, n_passes)
        )
        self._steps = np.floor(
            projected / self._norms[:, None] * (WINDOW_STEPS / settings.window)
        ).astype(np.int32)
        self._cells = assign_lsh_cells(vectors, n_bits, n_passes, settings.seed)
        self.n_candidates = self.n_verified = 0

    def links(
        self, passes: Sequence[int], side: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the matching pairs first found in these passes. If ``side`` is nonzero, only pair opposite sides."""
        n_lines = self._settings.n_lines
        limit = _VALUES_PER_STEP // max(*self._steps.shape[1:], self._vectors.shape[1])
        for pass_idx in passes:
            for a, b in self._candidates(pass_idx, side, limit):
                collides = np.abs(self._steps[a] - self._steps[b]) <= WINDOW_STEPS
                enough_collisions = (
                    np.count_nonzero(collides[:, :n_lines], axis=1)
                    >= self._settings.min_collisions
                )
                a, b = a[enough_collisions], b[enough_collisions]
                is_new = ~(
                    collides[enough_collisions, :pass_idx]
                    & (self._cells[a, :pass_idx] == self._cells[b, :pass_idx])
                ).any(axis=1)
                a, b = a[is_new], b[is_new]
                self.n_verified += len(a)
                cosines = np.einsum("ij,ij->i", self._vectors[a], self._vectors[b]) / (
                    self._norms[a] * self._norms[b]
                )
                yield a[cosines >= self._settings.min_cosine], b[
                    cosines >= self._settings.min_cosine
                ]

    def _candidates(
        self, pass_idx: int, side: np.ndarray, limit: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        cell = np.unique(self._cells[:, pass_idx], return_inverse=True)[1]
        cliques = self._cliques
        if side.any():
            query_mask, point_mask = side < 0, side > 0
        else:
            # Skip queries from each cell's largest clique, since queries from the other vectors find its members.
            largest_clique = np.full(len(cell), NO_CLIQUE)
            np.minimum.at(largest_clique, cell, cliques)
            query_mask = (cliques == NO_CLIQUE) | (cliques != largest_clique[cell])
            point_mask = np.ones(len(cell), bool)
        for a, b in iter_candidate_pairs(
            (cell << 33) + self._steps[:, pass_idx], query_mask, point_mask, limit
        ):
            self.n_candidates += len(a)
            is_eligible = ((a < b) | ~query_mask[b]) & (
                (cliques[a] == NO_CLIQUE) | (cliques[a] != cliques[b])
            )
            yield a[is_eligible], b[is_eligible]


def iter_candidate_pairs(
    keys: np.ndarray, queries: np.ndarray, points: np.ndarray, limit: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair each selected query with the selected points within ``WINDOW_STEPS`` of its key, in batches of about ``limit``."""
    order = np.argsort(keys)
    queries = order[queries[order]]
    points = order[points[order]]
    start, end = np.searchsorted(
        keys[points], [keys[queries] - WINDOW_STEPS, keys[queries] + WINDOW_STEPS + 1]
    )
    split_indices = np.flatnonzero(np.diff(np.cumsum(end - start) // (limit + 1))) + 1
    for batch in np.split(np.arange(len(queries)), split_indices):
        query_idx, offset = enumerate_runs(end[batch] - start[batch])
        yield queries[batch[query_idx]], points[start[batch[query_idx]] + offset]


def assign_lsh_cells(
    vectors: np.ndarray, n_bits: int, n_passes: int, seed: int
) -> np.ndarray:
    """Compute each vector's cell id per pass by packing the signs of that pass's projections into bits."""
    sign_bits = (
        vectors @ _random_projections(seed + 1, vectors.shape[1], n_passes * n_bits) > 0
    )
    return sign_bits.reshape(len(vectors), n_passes, n_bits) @ (1 << np.arange(n_bits))


@lru_cache(maxsize=16)
def _random_projections(seed: int, length: int, n_lines: int) -> np.ndarray:
    return np.random.default_rng(seed).standard_normal((length, n_lines))
