"""Per-shard FM-index that computes matching statistics by backward search.

Based on Ferragina and Manzini (2000), with the search algorithm of Ohlebusch, Gog and Kügel (2010). Each step
is vectorized across all query sequences.
"""

from __future__ import annotations

import numpy as np

_FAN_OUT = 16
_LOW_BITS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class WaveletTree:
    """Wavelet tree stored as one packed bit vector per symbol bit, with the nodes of each level concatenated."""

    def __init__(self, symbols: np.ndarray, n_bits: int):
        self._levels = []
        for shift in range(n_bits):
            bits = (symbols >> shift & 1).astype(bool)
            blocks = np.packbits(
                np.pad(bits, (0, 64 - len(bits) % 64)), bitorder="little"
            ).view("<u8")
            popcounts = np.bitwise_count(blocks)
            self._levels.append(
                (
                    blocks,
                    np.cumsum(popcounts, dtype=np.int32) - popcounts,
                    len(bits) - int(popcounts.sum()),
                )
            )
            symbols = np.concatenate([symbols[~bits], symbols[bits]])

    def sorted_rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """For each symbol, count all smaller elements plus the equal elements before the given position."""
        for shift, (blocks, ones_before, n_zeros) in enumerate(self._levels):
            block = positions >> 6
            n_ones = ones_before.take(block) + np.bitwise_count(
                blocks.take(block) & _LOW_BITS.take(positions & 63)
            )
            positions = np.where(
                symbols >> shift & 1, n_zeros + n_ones, positions - n_ones
            )
        return positions


class MinTree:
    """Compact, high-fan-out tree of block minima over non-negative values, with zero sentinels at both ends."""

    def __init__(self, values: np.ndarray):
        downcast = values.astype(np.min_scalar_type(values.max(initial=0)))
        self._values = np.pad(downcast, (_FAN_OUT, _FAN_OUT + -len(values) % _FAN_OUT))
        self._runs = np.lib.stride_tricks.sliding_window_view(self._values, _FAN_OUT)
        self._minima = (
            MinTree(self._runs[::_FAN_OUT][1:-1].min(axis=1))
            if len(values) >= _FAN_OUT
            else None
        )

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return self._values[positions + _FAN_OUT]

    def nearest_below(
        self, positions: np.ndarray, bounds: np.ndarray, step: int
    ) -> np.ndarray:
        """Return the nearest index whose value is below each bound. Bounds must be positive.

        The search starts at each position, inclusive, and moves in the direction of ``step``.
        """
        nearest = self._scan(positions, bounds, step)
        if (not_found := self[nearest] >= bounds).any():
            blocks = self._minima.nearest_below(
                positions[not_found] // _FAN_OUT + step, bounds[not_found], step
            )
            nearest[not_found] = self._scan(
                blocks * _FAN_OUT + (_FAN_OUT - 1) * (step < 0), bounds[not_found], step
            )
        return nearest

    def _scan(self, positions: np.ndarray, bounds: np.ndarray, step: int) -> np.ndarray:
        """Search like ``nearest_below`` within one block length, returning the start position if nothing matches."""
        windows = self._runs[positions + (_FAN_OUT if step > 0 else 1)][:, ::step]
        return positions + step * (windows < bounds[:, None]).argmax(axis=1)


class FMIndex:
    """Substring index that stores neither the original sequences nor their suffix array.

    It stores the Burrows-Wheeler transform as a wavelet tree. For each sorted suffix, it also stores the document
    rank and the length of the longest common prefix (LCP) with the previous suffix, in the smallest integer types
    that fit. For a shard of words this takes about six bytes per word.

    Args:
        symbols, offsets: one or more concatenated sequences, and their start offsets plus the final end offset.
        doc_ids: the document id of each sequence.
        n_symbols: the alphabet size. All symbols, including those in queries, must be in ``[0, n_symbols)``.
    """

    def __init__(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        doc_ids: np.ndarray,
        n_symbols: int,
    ):
        text = np.insert(symbols + 1, offsets[1:], 0)
        suffixes, lcp = _build_suffix_and_lcp_arrays(text)
        self._n_rows = len(text)
        self._transform = WaveletTree(text[suffixes - 1], n_symbols.bit_length())
        self._owner_ids, doc_ranks = np.unique(doc_ids, return_inverse=True)
        # Both trees store their values plus one, so the zero sentinels terminate every search.
        self._owners = MinTree(np.repeat(doc_ranks + 1, np.diff(offsets) + 1)[suffixes])
        self._shared = MinTree(np.append(0, lcp + 1))

    def matching_statistics(
        self, symbols: np.ndarray, offsets: np.ndarray, doc_ids: np.ndarray
    ) -> np.ndarray:
        """Return the longest match length starting at each position, among indexed documents with a smaller id.

        Each sequence is scanned right to left, extending the match by one backward search step at a time. On a
        mismatch, the match is truncated on the right until its suffix interval widens, and the step is retried.
        """
        statistics = np.zeros(len(symbols), np.int32)
        bounds = np.searchsorted(self._owner_ids, doc_ids) + 1
        starts, positions = offsets[:-1], offsets[1:] - 1
        intervals, match_lengths = np.repeat(
            [[0], [self._n_rows]], len(positions), axis=1
        ), np.zeros(len(positions), np.int64)
        while (active := positions >= starts).any():
            starts, positions, bounds, match_lengths = (
                state[active] for state in (starts, positions, bounds, match_lengths)
            )
            intervals = intervals.compress(active, axis=1)
            extended = self._transform.sorted_rank(symbols[positions] + 1, intervals)
            can_extend = extended[0] < extended[1]
            can_extend[can_extend] = (
                self._owners.nearest_below(
                    extended[0, can_extend], bounds[can_extend], 1
                )
                < extended[1, can_extend]
            )
            intervals, match_lengths = (
                np.where(can_extend, extended, intervals),
                match_lengths + can_extend,
            )
            statistics[positions] = match_lengths
            needs_retry = ~can_extend & (match_lengths > 0)
            intervals[:, needs_retry], match_lengths[needs_retry] = self._enclosing(
                intervals[:, needs_retry]
            )
            positions = positions - ~needs_retry
        return statistics

    def _enclosing(self, intervals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the parent LCP intervals and the lengths of their common prefixes."""
        depth = self._shared[intervals].max(axis=0)
        parents = [
            self._shared.nearest_below(intervals[0], depth, -1),
            self._shared.nearest_below(intervals[1], depth, 1),
        ]
        return np.stack(parents), depth - 1


def _build_suffix_and_lcp_arrays(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and LCP array, treating each 0 as a unique terminator.

    Uses prefix doubling: suffixes that are still tied are re-sorted by the rank of the text after their prefix.
    """
    is_terminator = text == 0
    keys = np.where(
        is_terminator, np.cumsum(is_terminator), text + np.count_nonzero(is_terminator)
    )
    suffixes = np.arange(len(text))
    tied = np.arange(len(text))
    ranks = np.zeros(len(text), np.int32)
    ranks_by_level = []
    while len(tied):
        order = np.argsort(keys)
        suffixes[tied] = suffixes[tied][order]
        is_group_start = np.diff(keys[order], prepend=-1, append=-1) != 0
        ranks[suffixes[tied]] = np.maximum.accumulate(tied * is_group_start[:-1])
        tied = tied[~(is_group_start[:-1] & is_group_start[1:])]
        keys = (
            ranks[suffixes[tied]].astype(np.int64) << 32
            | ranks[suffixes[tied] + (1 << len(ranks_by_level))]
        )
        ranks_by_level.append(ranks.copy())

    lcp = np.zeros(len(text) - 1, np.int64)
    for level, ranks in reversed(list(enumerate(ranks_by_level))):
        lcp += (ranks[suffixes[:-1] + lcp] == ranks[suffixes[1:] + lcp]) * (1 << level)
    return suffixes, lcp
