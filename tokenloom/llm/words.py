"""Vectorized word splitting and hashing for batches of texts."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_SPACE = ord(" ")
_ASCII_LETTER_OR_DIGIT = np.array(
    [code < 128 and chr(code).isalnum() for code in range(256)]
)

# The multiplier must be odd to be invertible modulo 2^64.
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 1 << 64)


def not_white_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of all bytes except space, tab, line feed, vertical tab, form feed and carriage return."""
    return (data != _SPACE) & ((data < 0x09) | (data > 0x0D))


def letters_and_digits(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that encode Unicode letters, combining marks and digits."""
    mask = _ASCII_LETTER_OR_DIGIT.take(data)
    non_ascii_indices = np.flatnonzero(data >= 0x80)
    non_ascii_bytes = data[non_ascii_indices]
    offsets = np.append(np.flatnonzero(non_ascii_bytes >= 0xC0), len(non_ascii_bytes))
    characters = bytes_to_strings(non_ascii_bytes, offsets).dictionary_encode()
    is_word_char = pc.match_substring_regex(
        characters.dictionary, r"[\pL\pM\pN]"
    ).to_numpy(zero_copy_only=False)
    mask[non_ascii_indices] = np.repeat(
        is_word_char[characters.indices.to_numpy()], np.diff(offsets)
    )
    return mask


class Words:
    """Word boundaries for a batch of non-null texts. A word is a maximal run of bytes selected by ``word_mask_fn``.

    Attributes:
        data, text_offsets: the concatenated UTF-8 texts, each followed by a line feed, and their start offsets.
        starts, ends: the byte range of each word in ``data``.
        first: the index of each text's first word, followed by the total word count.
    """

    def __init__(
        self,
        texts: pa.Array,
        word_mask_fn: Callable[[np.ndarray], np.ndarray] = not_white_space,
    ):
        terminated = pc.binary_join_element_wise(
            texts, pa.scalar("", texts.type), pa.scalar("\n", texts.type)
        )
        self.data, self.text_offsets = strings_to_bytes(terminated)
        self._in_word = word_mask_fn(self.data)
        boundaries = np.flatnonzero(np.diff(self._in_word, prepend=False))
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.first = np.searchsorted(self.starts, self.text_offsets)

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.first)

    @cached_property
    def spaced(self) -> pa.Array:
        """Each word with one trailing space, so the array's buffer holds contiguous, space-separated words."""
        keep_mask = self._in_word.copy()
        keep_mask[self.ends] = True
        data = self.data[keep_mask]
        offsets = lengths_to_offsets(self.ends - self.starts + 1)
        data[offsets[1:] - 1] = _SPACE
        return bytes_to_strings(data, offsets)

    def hashes(self, ignore_case: bool = False) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        encoded = self.spaced.dictionary_encode()
        vocabulary = (
            pc.utf8_lower(encoded.dictionary) if ignore_case else encoded.dictionary
        )
        return hash_strings(vocabulary)[encoded.indices.to_numpy()]


class RollingHashes:
    """Constant-time rolling hashes of word n-grams. Equal n-grams have the same hash regardless of position."""

    def __init__(self, word_hashes: np.ndarray):
        powers = np.cumprod(np.full(len(word_hashes), _HASH_BASE, np.uint64))
        self._sums = np.append(np.uint64(0), np.cumsum(word_hashes * powers))
        self._inverse_powers = np.cumprod(
            np.full(len(self._sums), _HASH_BASE_INVERSE, np.uint64)
        )

    def between(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        """Return the hash of the words in each half-open range ``[start, end)``."""
        return (
            (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]
        ).view(np.int64)

    def sliding(self, window_size: int) -> np.ndarray:
        """Return the hash of every full sliding window of ``window_size`` words."""
        return self.between(
            slice(max(len(self._sums) - window_size, 0)), slice(window_size, None)
        )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def strings_to_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and boundary offsets of non-null strings."""
    strings = strings.cast(pa.large_string())
    _, offset_buffer, data_buffer = strings.buffers()
    if not len(strings):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def bytes_to_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from bytes and offsets. The inverse of ``strings_to_bytes``."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the end offset of the last run."""
    return np.append(0, np.cumsum(lengths, dtype=np.int64))


def enumerate_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within that run."""
    run_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        run_indices,
        np.arange(len(run_indices)) - lengths_to_offsets(lengths)[run_indices],
    )


def interval_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` that is true at positions covered by any interval."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, 1)
    np.add.at(deltas, ends, -1)
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0
