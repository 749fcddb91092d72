"""Pretrained subword tokenizers: SentencePiece models, ``tokenizers`` JSON files and ``tiktoken`` rank files."""

from __future__ import annotations

import base64
import hashlib
import os
import posixpath
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tokenloom.settings import UNKNOWN_PIECE
from tokenloom.sources import filesystem
from tokenloom.tokenizing.base import (
    ID_LIST_TYPE,
    Tokenizer,
    decode_with_arrow,
    encode_with_arrow,
)
from tokenloom.tokenizing.distinct_words import (
    WordCache,
    splits_before_spaces,
    get_token_byte_lengths,
)

MODEL_DIR_ENV_VAR = "TOKENIZER_DIR"
MAX_MODEL_BYTES = 256 << 20

# Common EOS token strings. A tokenizer JSON file does not identify its EOS token.
EOS_TOKEN_CANDIDATES = ("<|endoftext|>", "<|end_of_text|>", "</s>", "<eos>", "[EOS]")

# Rank files contain only pieces, so use the standard byte-level pre-tokenization regex and EOS token.
# Whitespace is matched 100 characters at a time, because a very long run would otherwise overflow the regex engine.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|(?:\s{100}(?=\s\s))*\s+(?!\S)|\s+"""
BYTE_LEVEL_EOS = "<|endoftext|>"


class _SentencePieceModel:
    def __init__(self, content: bytes):
        import sentencepiece

        self._model = sentencepiece.SentencePieceProcessor(model_proto=content)
        self.vocab_size = self._model.vocab_size()
        self.eos_token_id = self._model.eos_id() if self._model.eos_id() >= 0 else None
        self.unknown_id = self._model.unk_id()

    def encode(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            self._model.encode_as_numpy(texts.to_pylist(), num_threads=1), ID_LIST_TYPE
        )

    def decode(self, ids: list[int]) -> str:
        return self._model.decode(ids) if ids else ""


class _HuggingFaceModel:
    def __init__(self, content: bytes):
        os.environ.setdefault(
            "TOKENIZERS_PARALLELISM", "false"
        )  # Spark already runs one task per core.
        import tokenizers

        self._model = tokenizers.Tokenizer.from_buffer(content)
        self._model.no_truncation()
        self._model.no_padding()
        self.vocab_size = self._model.get_vocab_size()
        candidate_ids = map(self._model.token_to_id, EOS_TOKEN_CANDIDATES)
        self.eos_token_id = next(
            (token_id for token_id in candidate_ids if token_id is not None), None
        )
        self.unknown_id = self._model.token_to_id(
            getattr(self._model.model, "unk_token", None) or UNKNOWN_PIECE
        )
        use_cache = splits_before_spaces(self._model)
        self.encode = (
            WordCache(self._encode, get_token_byte_lengths(self._model)).encode
            if use_cache
            else self._encode
        )

    def _encode(self, texts: pa.Array) -> pa.Array:
        encodings = self._model.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], ID_LIST_TYPE)

    def decode(self, ids: list[int]) -> str:
        return self._model.decode(ids, skip_special_tokens=False)


class _TiktokenModel:
    _CACHE_BYTES = (
        8 << 20
    )  # Re-encoding rare words is cheaper than scanning a larger cache.

    def __init__(self, content: bytes):
        import tiktoken

        ranks = {
            base64.b64decode(piece): int(rank)
            for piece, rank in map(bytes.split, content.splitlines())
        }
        self.eos_token_id = len(ranks)
        self.vocab_size = len(ranks) + 1
        self.unknown_id = None
        self._model = tiktoken.Encoding(
            "ranks",
            pat_str=BYTE_LEVEL_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={BYTE_LEVEL_EOS: len(ranks)},
        )
        token_byte_lengths = np.array(
            list(map(len, self._model.decode_tokens_bytes(range(self.vocab_size))))
        )
        self.encode = WordCache(
            self._encode, token_byte_lengths, self._CACHE_BYTES
        ).encode

    def _encode(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                self._model.encode(text, allowed_special="all")
                for text in texts.to_pylist()
            ],
            ID_LIST_TYPE,
        )

    def decode(self, ids: list[int]) -> str:
        return self._model.decode(ids)


_Model = _SentencePieceModel | _HuggingFaceModel | _TiktokenModel
_MODEL_TYPES = {
    ".model": _SentencePieceModel,
    ".json": _HuggingFaceModel,
    ".tiktoken": _TiktokenModel,
}

# Keyed by fingerprint. Python workers are reused across tasks, so each worker parses a model only once.
_model_cache: dict[str, _Model] = {}


class PretrainedTokenizer(Tokenizer):
    """Reads a model file once and broadcasts it, so executors do not need access to the file.

    Args:
        model_path: path to a ``.model``, ``.json`` or ``.tiktoken`` file, or a file name under ``TOKENIZER_DIR``.
        eos_token_id: required only if the EOS token cannot be inferred from the model.
    """

    def __init__(
        self, spark: SparkSession, model_path: str, eos_token_id: int | None = None
    ):
        name = posixpath.basename(model_path)
        self._suffix = posixpath.splitext(name)[1]
        if self._suffix not in _MODEL_TYPES:
            raise ValueError(
                f"{model_path} is neither a {' nor a '.join(_MODEL_TYPES)} file"
            )
        content = _read_model_bytes(spark, model_path)
        fingerprint = hashlib.sha256(content).hexdigest()
        loaded_model = _get_or_load_model(self._suffix, fingerprint, content)
        eos_token_id = (
            loaded_model.eos_token_id if eos_token_id is None else eos_token_id
        )
        if eos_token_id is None:
            raise ValueError(
                f"{model_path} has no known end-of-document token; pass eos_token_id"
            )
        super().__init__(name, loaded_model.vocab_size, eos_token_id, fingerprint)
        self._content = spark.sparkContext.broadcast(content)

    def encode(self, docs_df: DataFrame) -> DataFrame:
        suffix = self._suffix
        fingerprint = self.fingerprint
        content = self._content
        return encode_with_arrow(
            docs_df,
            lambda texts: _get_or_load_model(suffix, fingerprint, content.value).encode(
                texts
            ),
        )

    def decode(self, docs_df: DataFrame) -> DataFrame:
        suffix = self._suffix
        fingerprint = self.fingerprint
        content = self._content
        return decode_with_arrow(
            docs_df,
            lambda ids: _decode_batch(
                _get_or_load_model(suffix, fingerprint, content.value), ids
            ),
        )


def _decode_batch(model: _Model, id_lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the decoded texts and a mask of unknown ids.

    Out-of-vocabulary ids, which the libraries reject or drop, are decoded as the unknown piece.
    """

    def decode_ids(ids: np.ndarray) -> str:
        boundaries = [-1, *np.flatnonzero(ids >= model.vocab_size), len(ids)]
        return UNKNOWN_PIECE.join(
            model.decode(ids[prev + 1 : end].tolist())
            for prev, end in pairwise(boundaries)
        )

    token_ids = id_lists.values.to_numpy()
    texts = [
        decode_ids(token_ids[start:end])
        for start, end in pairwise(id_lists.offsets.to_pylist())
    ]
    return pa.array(texts, pa.string()), (token_ids >= model.vocab_size) | (
        token_ids == model.unknown_id
    )


def _get_or_load_model(suffix: str, fingerprint: str, content: bytes) -> _Model:
    if fingerprint not in _model_cache:
        _model_cache[fingerprint] = _MODEL_TYPES[suffix](content)
    return _model_cache[fingerprint]


def _read_model_bytes(spark: SparkSession, model_path: str) -> bytes:
    resolved_path = filesystem.qualify_path(spark, model_path)
    if "/" not in model_path and filesystem.describe(resolved_path) is None:
        if MODEL_DIR_ENV_VAR not in os.environ:
            raise FileNotFoundError(
                f"no tokenizer file {model_path}, and {MODEL_DIR_ENV_VAR} names no folder"
            )
        resolved_path = os.path.join(os.environ[MODEL_DIR_ENV_VAR], model_path)
    with filesystem.open_file(resolved_path) as file:
        if file.size() > MAX_MODEL_BYTES:
            raise ValueError(
                f"{model_path} has {file.size():,} bytes, too many for a tokenizer model"
            )
        return file.read()
