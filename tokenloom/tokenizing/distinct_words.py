"""Word-level caching for byte-level tokenizers, so that each distinct word is encoded only once.

Their pre-tokenization regex always splits between a non-whitespace character and a following space, and has no
lookbehind. Splitting a text there therefore leaves its token ids unchanged, and most of the resulting words repeat.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tokenloom.tokenizing.base import ID_LIST_TYPE

SPACE = ord(" ")
MAX_CACHE_BYTES = 32 << 20
WORDS_PER_CALL = 64


def splits_before_spaces(model) -> bool:
    """Return whether a ``tokenizers.Tokenizer`` is a plain byte-level one, for which per-word encoding is exact."""
    pre_tokenizer = model.pre_tokenizer
    added_tokens = model.get_added_tokens_decoder().values()
    return (
        model.normalizer is None
        and type(pre_tokenizer).__name__ == "ByteLevel"
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(
            token.lstrip or token.rstrip or " " in token.content
            for token in added_tokens
        )
    )


def get_token_byte_lengths(model) -> np.ndarray:
    """Return each token's byte length, indexed by id. Byte-level pieces use one character per byte."""
    lengths = {token_id: len(piece) for piece, token_id in model.get_vocab().items()}
    lengths |= {
        token_id: len(token.content.encode())
        for token_id, token in model.get_added_tokens_decoder().items()
    }
    return np.array([lengths.get(token_id, 0) for token_id in range(max(lengths) + 1)])


class WordCache:
    """Produces the same token ids as ``encode_fn``, calling it only for uncached words.

    Words are cached without eviction up to ``max_bytes``, by which point the frequent ones are covered.

    Args:
        token_byte_lengths: the byte length of each token's text, indexed by id.
    """

    def __init__(
        self,
        encode_fn: Callable[[pa.Array], pa.Array],
        token_byte_lengths: np.ndarray,
        max_bytes: int = MAX_CACHE_BYTES,
    ):
        self._encode = encode_fn
        self._token_bytes = token_byte_lengths
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], ID_LIST_TYPE)

    def encode(self, texts: pa.Array) -> pa.Array:
        words, text_offsets = _split_words(texts)
        dict_encoded = words.dictionary_encode()
        # Look up the cached words in this batch's smaller dictionary to avoid building a hash table of the cache.
        match_indices = (
            pc.index_in(self._words, dict_encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        cache_indices[match_indices[match_indices >= 0]] = np.flatnonzero(
            match_indices >= 0
        )
        new_words = dict_encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))

        ids = pa.concat_arrays([self._ids, self._encode_words(new_words)])
        if self._words.nbytes + new_words.nbytes + ids.nbytes <= self._max_bytes:
            self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
        word_ids = ids.take(cache_indices).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(
            word_ids.offsets.take(text_offsets), word_ids.values
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in concatenated chunks to amortize call overhead, then split the ids by byte offset."""
        data, word_offsets = _strings_to_buffers(words)
        is_chunk_start = ~_find_word_boundaries(data)[word_offsets]
        is_chunk_start[::WORDS_PER_CALL] = is_chunk_start[-1] = True
        ids = self._encode(
            _buffers_to_strings(data, word_offsets[is_chunk_start])
        ).flatten()
        token_offsets = np.append(0, np.cumsum(self._token_bytes[ids.to_numpy()]))
        if token_offsets[-1] != len(
            data
        ):  # These words contain a byte that is missing from the vocabulary.
            return self._encode(words)
        return pa.ListArray.from_arrays(
            np.searchsorted(token_offsets, word_offsets).astype(np.int32), ids
        )


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all words in order, with their leading whitespace, and each text's offset into that array."""
    data, text_offsets = _strings_to_buffers(texts)
    is_word_start = _find_word_boundaries(data)
    is_word_start[text_offsets] = True
    word_offsets = np.flatnonzero(is_word_start)
    return _buffers_to_strings(data, word_offsets), np.searchsorted(
        word_offsets, text_offsets
    )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask over offsets 0 to ``len(data)`` marking those between a non-whitespace character and a space."""
    return np.append(data == SPACE, False) & np.append(
        False, _ends_visible_character(data)
    )


def _strings_to_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    strings = pa.concat_arrays(
        [strings.cast(pa.large_string())]
    )  # Copy so the buffers start at the first string.
    offsets = np.frombuffer(strings.buffers()[1], np.int64, len(strings) + 1)
    return np.frombuffer(strings.buffers()[2] or b"", np.uint8, offsets[-1]), offsets


def _buffers_to_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def _ends_visible_character(data: np.ndarray) -> np.ndarray:
    """Return a mask that, at each UTF-8 character's last byte, is True if it is definitely not whitespace.

    All non-ASCII whitespace has the lead byte C2, E1, E2 or E3.
    """
    is_visible = data > SPACE
    is_visible[1:] &= data[:-1] != 0xC2
    is_visible[2:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    return is_visible
