"""The tokenizer interface and shared encoding and decoding helpers."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenloom.functions.token_arrays import token_array_length
from tokenloom.session import ship_package

ID_LIST_TYPE = pa.list_(pa.int32())

# Target bytes of text per tokenizer call. Subword libraries need many times the input size in working memory.
CHUNK_BYTES = 4 << 20


class Tokenizer(ABC):
    """Encodes the ``text`` column of a DataFrame as token ids, without truncation, padding or normalization.

    Attributes:
        name, vocab_size, eos_token_id: metadata recorded in the manifest.
        fingerprint: distinguishes tokenizers with the same name, so a shard folder is not resumed with the wrong one.
        works_on_streams: whether it can encode a streaming DataFrame directly, rather than only micro-batches.
    """

    works_on_streams = True

    def __init__(
        self, name: str, vocab_size: int, eos_token_id: int, fingerprint: str = ""
    ):
        self.name = name
        self.vocab_size = vocab_size
        self.eos_token_id = eos_token_id
        self.fingerprint = fingerprint

    @abstractmethod
    def encode(self, docs_df: DataFrame) -> DataFrame:
        """Add ``ids``, an ``array<int>`` with no special tokens added. Null text yields null ``ids``."""

    def tokenize(self, docs_df: DataFrame) -> DataFrame:
        """Replace ``text`` with EOS-terminated ``ids`` and their count, ``n_tokens``."""
        return append_eos(self.encode(docs_df).drop("text"), self.eos_token_id)

    def count_tokens(self, docs_df: DataFrame) -> DataFrame:
        """Replace ``text`` with ``n_tokens``, which includes EOS."""
        return (
            self.encode(docs_df)
            .withColumn("n_tokens", token_array_length("ids") + 1)
            .drop("text", "ids")
        )

    def decode(self, docs_df: DataFrame) -> DataFrame:
        """Decode non-null ``ids`` into ``text``, counting unknown and out-of-vocabulary ids in ``n_unknown``."""
        raise ValueError(f"the tokenizer {self.name} cannot turn ids back into text")

    def facts(self) -> dict:
        """Return the tokenizer's manifest fields."""
        return {
            "tokenizer": self.name,
            "vocab_size": self.vocab_size,
            "eos_token_id": self.eos_token_id,
        }


class FunctionTokenizer(Tokenizer):
    """Wraps a picklable function that maps a list of texts to a list of token id lists."""

    def __init__(
        self,
        encode_fn: Callable[[list[str]], Sequence[Sequence[int]]],
        name: str,
        vocab_size: int,
        eos_token_id: int,
    ):
        super().__init__(name, vocab_size, eos_token_id)
        self._function = encode_fn

    def encode(self, docs_df: DataFrame) -> DataFrame:
        encode_fn = self._function
        return encode_with_arrow(
            docs_df, lambda texts: pa.array(encode_fn(texts.to_pylist()), ID_LIST_TYPE)
        )


def append_eos(encoded_df: DataFrame, eos_token_id: int) -> DataFrame:
    """Append one EOS to the ``ids`` of every document, including empty ones, and add their count as ``n_tokens``."""
    with_eos_df = encoded_df.withColumn(
        "ids", F.concat("ids", F.array(F.lit(eos_token_id)))
    )
    return with_eos_df.withColumn("n_tokens", token_array_length("ids"))


def encode_with_arrow(
    docs_df: DataFrame, encode_fn: Callable[[pa.Array], pa.Array]
) -> DataFrame:
    """Add ``ids`` by calling ``encode_fn`` on Arrow arrays of complete, non-null texts."""
    ship_package(docs_df.sparkSession)

    @F.arrow_udf("array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in _chunk_texts(batch):
                ids = encode_fn(texts.fill_null(""))
                yield (
                    pc.if_else(texts.is_valid(), ids, None) if texts.null_count else ids
                )

    return docs_df.withColumn("ids", encode_udf("text"))


def decode_with_arrow(
    docs_df: DataFrame, decode_fn: Callable[[pa.ListArray], tuple[pa.Array, np.ndarray]]
) -> DataFrame:
    """Add ``text`` and ``n_unknown`` using ``decode_fn``, which maps id lists to texts and a mask of unknown ids."""
    ship_package(docs_df.sparkSession)

    @F.arrow_udf("struct<text: string, n_unknown: bigint>")
    def decode_udf(ids: pa.Array) -> pa.Array:
        offsets = ids.offsets.to_numpy() - ids.offsets[0].as_py()
        texts, is_unknown = decode_fn(pa.ListArray.from_arrays(offsets, ids.flatten()))
        n_unknown = np.diff(np.append(0, np.cumsum(is_unknown))[offsets])
        return pa.StructArray.from_arrays(
            [texts.cast(pa.string()), n_unknown], ["text", "n_unknown"]
        )

    fields = {name: F.col("_decoded")[name] for name in ("text", "n_unknown")}
    return (
        docs_df.withColumn("_decoded", decode_udf("ids"))
        .withColumns(fields)
        .drop("_decoded")
    )


def _chunk_texts(texts: pa.Array) -> Iterator[pa.Array]:
    chunk_ids = (
        np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy()) // CHUNK_BYTES
    )
    boundaries = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(texts)]
    return (texts[start:end] for start, end in pairwise(boundaries))
