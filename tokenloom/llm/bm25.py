"""A BM25 inverted index with score threshold search using block-max WAND (Ding and Suel, 2011).

Queries are processed as a vectorized batch: each iteration advances the cursors of every query.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tokenloom.llm.words import enumerate_runs

K1 = 1.2
B = 0.75

# Weights are stored as fixed-point integers at this scale, so their sums are exact in any order.
_FIXED_POINT_SCALE = 1 << 30


class CollectionStatistics(NamedTuple):
    """BM25 collection statistics: the non-empty entry count, total length, and document frequency of each term."""

    n_entries: int
    total_length: int
    terms: np.ndarray
    holders: np.ndarray

    @classmethod
    def of(cls, entries: np.ndarray, terms: np.ndarray) -> CollectionStatistics:
        """Compute statistics from term occurrences in the ``BM25Index`` input format. The vocabulary is sorted."""
        vocabulary, term_ids = np.unique(terms, return_inverse=True)
        doc_freqs = np.bincount(np.unique(entries << 32 | term_ids) & 0xFFFFFFFF)
        return cls(len(np.unique(entries)), len(terms), vocabulary, doc_freqs)


class BM25Index:
    """An inverted index that splits posting lists into blocks and stores the maximum weight per list and per block.

    Each entry's BM25 weights are normalized to sum to 1, so a query containing all of its terms scores 1 and
    a single threshold works for entries of any length.

    Args:
        entries, terms: parallel arrays with the entry id and term hash of every term occurrence.
        block_size: postings per block.
        whole: statistics of the full collection, if these entries are only a subset of it.
    """

    def __init__(
        self,
        entries: np.ndarray,
        terms: np.ndarray,
        block_size: int = 16,
        whole: CollectionStatistics | None = None,
    ):
        whole = whole or CollectionStatistics.of(entries, terms)
        self._vocabulary, terms = np.unique(terms, return_inverse=True)
        lengths = np.bincount(entries)
        n_terms = len(self._vocabulary)
        self._end = len(lengths)
        postings, term_freqs = np.unique(self._key(terms, entries), return_counts=True)
        terms, entries = np.divmod(postings, self._end + 1)
        doc_freqs = whole.holders[np.searchsorted(whole.terms, self._vocabulary)][terms]
        idf = np.log(1 + (whole.n_entries - doc_freqs + 0.5) / (doc_freqs + 0.5))
        relative_length = lengths[entries] * whole.n_entries / whole.total_length
        weights = (
            idf
            * term_freqs
            * (K1 + 1)
            / (term_freqs + K1 * (1 - B + B * relative_length))
        )
        weights = np.ceil(
            _FIXED_POINT_SCALE * weights / np.bincount(entries, weights)[entries]
        ).astype(np.int64)

        # Terminate every list with a zero-weight sentinel posting past the last entry, where exhausted cursors stop.
        sentinels = self._key(np.arange(n_terms), self._end)
        sentinel_indices = np.searchsorted(postings, sentinels)
        self._postings = np.insert(postings, sentinel_indices, sentinels)
        self._weights = np.insert(weights, sentinel_indices, 0)
        self._entries = self._postings % (self._end + 1)
        _, offset_in_list = enumerate_runs(np.bincount(terms) + 1)
        self._list_max = np.maximum.reduceat(
            self._weights, np.flatnonzero(offset_in_list == 0)
        )
        is_block_start = offset_in_list % block_size == 0
        self._block_of = np.cumsum(is_block_start, dtype=np.int32) - 1
        self._block_max = np.maximum.reduceat(
            self._weights, np.flatnonzero(is_block_start)
        )
        self._block_last = np.maximum.reduceat(
            self._entries, np.flatnonzero(is_block_start)
        )

    def term_numbers(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the hashes found in the vocabulary, and their term ids."""
        term_ids = np.searchsorted(self._vocabulary, hashes)
        matched_indices = np.flatnonzero(term_ids < len(self._vocabulary))
        matched_indices = matched_indices[
            self._vocabulary[term_ids[matched_indices]] == hashes[matched_indices]
        ]
        return matched_indices, term_ids[matched_indices]

    def search(
        self, query_ids: np.ndarray, term_ids: np.ndarray, threshold: float
    ) -> list[tuple[int, int, float]]:
        """Return every ``(query, entry, score)`` at or above a positive threshold, given paired query and term ids."""
        min_score, hits = max(1, int(threshold * _FIXED_POINT_SCALE)), []
        n_terms = max(1, len(self._vocabulary))
        pairs = np.sort(query_ids * n_terms + term_ids)
        query_ids, term_ids = np.divmod(pairs[np.diff(pairs, prepend=-1) != 0], n_terms)
        can_match = (
            np.bincount(query_ids, self._list_max[term_ids])[query_ids] >= min_score
        )
        query_ids = query_ids[can_match]
        term_ids = term_ids[can_match]
        cursors = self._seek(term_ids, 0)
        while len(cursors):
            order = np.argsort(self._key(query_ids, self._entries[cursors]))
            query_ids = query_ids[order]
            term_ids = term_ids[order]
            cursors = cursors[order]
            is_query_start = np.diff(query_ids, prepend=-1) != 0
            query_starts = np.flatnonzero(is_query_start)
            query_group = np.cumsum(is_query_start) - 1
            current_entries = self._entries[cursors]

            # The pivot is the first entry at which the cumulative upper bound of the lists reaches the threshold.
            upper_bounds = np.cumsum(self._list_max[term_ids])
            upper_bounds -= (upper_bounds - self._list_max[term_ids])[query_starts][
                query_group
            ]
            pivot = np.minimum.reduceat(
                np.where(upper_bounds >= min_score, current_entries, self._end),
                query_starts,
            )
            up_to_pivot = current_entries <= pivot[query_group]

            # Tighten the bound using the maximum weight of the block that would contain the pivot in each of those lists.
            blocks = self._block_of[self._seek(term_ids, pivot[query_group])]
            is_candidate = (
                np.add.reduceat(self._block_max[blocks] * up_to_pivot, query_starts)
                >= min_score
            )
            should_score = is_candidate & (current_entries[query_starts] == pivot)
            scores = np.add.reduceat(
                self._weights[cursors] * (up_to_pivot & should_score[query_group]),
                query_starts,
            )
            is_hit = scores >= min_score
            hits += zip(
                query_ids[query_starts][is_hit].tolist(),
                pivot[is_hit].tolist(),
                scores[is_hit].tolist(),
                strict=True,
            )

            skip_target = np.minimum.reduceat(
                np.where(up_to_pivot, self._block_last[blocks] + 1, current_entries),
                query_starts,
            )
            target = np.minimum(
                np.where(is_candidate, pivot + should_score, skip_target), self._end
            )
            cursors = np.maximum(cursors, self._seek(term_ids, target[query_group]))
            is_active = self._entries[cursors] < self._end
            query_ids = query_ids[is_active]
            term_ids = term_ids[is_active]
            cursors = cursors[is_active]
        return [
            (query, entry, min(score / _FIXED_POINT_SCALE, 1.0))
            for query, entry, score in hits
        ]

    def _key(self, major_key: np.ndarray, entries: np.ndarray | int) -> np.ndarray:
        return major_key * (self._end + 1) + entries

    def _seek(self, term_ids: np.ndarray, entries: np.ndarray | int) -> np.ndarray:
        """Return the index of the first posting at or after the given entry in each term's posting list."""
        return np.searchsorted(self._postings, self._key(term_ids, entries))
