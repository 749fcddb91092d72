"""Tokenizers backed by a ``(piece, token)`` vocabulary table.

A word in the vocabulary maps to its token. An out-of-vocabulary (OOV) word falls back to one token per code point,
using the unknown token for OOV code points. Decoding joins the pieces with single spaces.
"""

from __future__ import annotations

import hashlib
import sys
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenloom.functions.token_arrays import collect_in_order
from tokenloom.operators.joins import lookup_join
from tokenloom.scratch import stage
from tokenloom.settings import EOS_TOKEN, UNKNOWN_PIECE, UNKNOWN_TOKEN
from tokenloom.tokenizing.base import Tokenizer, decode_with_arrow, encode_with_arrow

# Word separators in addition to the space. A non-breaking space is not a separator.
EXTRA_WORD_SEPARATORS = "\t\r\n"

MAX_BROADCAST_PIECES = 2_000_000


def split_words(text: Column | str) -> Column:
    """Split text into an ordered array of non-empty words."""
    for separator in EXTRA_WORD_SEPARATORS:
        text = F.replace(text, F.lit(separator), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def create_vocabulary_tokenizer(
    vocab: DataFrame,
    name: str = "vocab",
    max_broadcast_pieces: int = MAX_BROADCAST_PIECES,
) -> Tokenizer:
    """Return a broadcast tokenizer if the vocabulary is small enough, otherwise a join-based one."""
    vocab_head = (
        vocab.select("piece", "token").limit(max_broadcast_pieces + 1).toArrow()
    )
    if vocab_head.num_rows <= max_broadcast_pieces:
        return BroadcastVocabularyTokenizer(vocab.sparkSession, vocab_head, name)
    return JoinVocabularyTokenizer(vocab, name)


class BroadcastVocabularyTokenizer(Tokenizer):
    """Looks up words in a broadcast vocabulary. Requires no shuffle and supports streaming DataFrames."""

    def __init__(self, spark: SparkSession, vocab: pa.Table, name: str):
        vocab = vocab.sort_by("token")
        lookup = _PieceLookup(
            vocab["piece"].combine_chunks(), vocab["token"].to_numpy()
        )
        digest = hashlib.sha256(
            _join_strings(lookup.pieces, " ").encode() + lookup.tokens.tobytes()
        )
        super().__init__(name, vocab.num_rows, EOS_TOKEN, digest.hexdigest())
        self._lookup = spark.sparkContext.broadcast(lookup)

    def encode(self, docs_df: DataFrame) -> DataFrame:
        lookup = self._lookup
        return encode_with_arrow(docs_df, lambda texts: lookup.value.encode(texts))

    def decode(self, docs_df: DataFrame) -> DataFrame:
        lookup = self._lookup
        return decode_with_arrow(docs_df, lambda ids: lookup.value.decode(ids))


class JoinVocabularyTokenizer(Tokenizer):
    """Joins words against a vocabulary of any size. Supports batch data only and requires a ``doc_id`` column."""

    works_on_streams = False

    def __init__(self, vocab: DataFrame, name: str):
        vocab_size, digest = vocab.agg(
            F.count("*"), F.bit_xor(F.xxhash64("piece", "token"))
        ).first()
        super().__init__(name, vocab_size, EOS_TOKEN, str(digest))
        self._vocab = vocab.select("piece", "token")

    def encode(self, docs_df: DataFrame) -> DataFrame:
        word_key = ["doc_id", "word_no"]
        deduped_df = docs_df.dropDuplicates(["doc_id"])
        words_df = deduped_df.select(
            "doc_id", F.posexplode(split_words("text")).alias("word_no", "piece")
        )
        chars = F.regexp_extract_all("piece", F.lit("(?s)."), 0)
        word_pieces = F.when(F.isnull("token"), chars).otherwise(F.array("piece"))
        pieces_df = lookup_join(
            words_df, self._vocab, ["piece"], salt_by=word_key, how="left"
        ).select(*word_key, F.posexplode(word_pieces).alias("part_no", "piece"))
        token_id = F.coalesce("token", F.lit(UNKNOWN_TOKEN))
        encoded_df = (
            lookup_join(pieces_df, self._vocab, ["piece"], salt_by=word_key, how="left")
            .groupBy("doc_id")
            .agg(collect_in_order(token_id, "word_no", "part_no").alias("ids"))
        )
        ids = F.when(F.isnotnull("text"), F.coalesce("ids", F.array()))
        return docs_df.join(encoded_df, "doc_id", "left").withColumn("ids", ids)

    def decode(self, docs_df: DataFrame) -> DataFrame:
        indexed_df = stage(docs_df.withColumn("_row", F.monotonically_increasing_id()))
        tokens_df = indexed_df.select(
            "_row", F.posexplode("ids").alias("place", "token")
        )
        text = F.array_join(
            collect_in_order(F.coalesce("piece", F.lit(UNKNOWN_PIECE)), "place"), " "
        )
        n_unknown = F.count_if(F.isnull("piece") | (F.col("token") == UNKNOWN_TOKEN))
        decoded_df = (
            lookup_join(
                tokens_df, self._vocab, ["token"], salt_by=["_row", "place"], how="left"
            )
            .groupBy("_row")
            .agg(text.alias("text"), n_unknown.alias("n_unknown"))
        )
        return (
            indexed_df.join(decoded_df.hint("merge"), "_row", "left")
            .fillna({"text": "", "n_unknown": 0})
            .drop("_row")
        )


class _PieceLookup:
    """Encodes and decodes batches of texts with vectorized operations, avoiding a Python loop over words."""

    def __init__(self, pieces: pa.Array, tokens: np.ndarray):
        self.pieces = pieces
        self.tokens = tokens

    @cached_property
    def _token_of_code_point(self) -> np.ndarray:
        is_single_char = pc.utf8_length(self.pieces).to_numpy() == 1
        lookup_table = np.full(sys.maxunicode + 1, UNKNOWN_TOKEN, np.int32)
        lookup_table[_to_code_points(self.pieces.filter(is_single_char))] = self.tokens[
            is_single_char
        ]
        return lookup_table

    def encode(self, texts: pa.Array) -> pa.ListArray:
        for separator in EXTRA_WORD_SEPARATORS:
            texts = pc.replace_substring(texts, separator, " ")
        word_lists = pc.split_pattern(texts, " ")
        words = (
            word_lists.flatten()
        )  # Empty words are OOV and have no code points, so they produce no tokens.
        piece_indices = pc.index_in(words, self.pieces)
        is_oov = piece_indices.is_null().to_numpy(zero_copy_only=False)
        token_counts = np.where(is_oov, pc.utf8_length(words).to_numpy(), 1)

        is_char_fallback = np.repeat(is_oov, token_counts)
        ids = np.empty(len(is_char_fallback), np.int32)
        ids[is_char_fallback] = self._token_of_code_point[
            _to_code_points(words.filter(is_oov))
        ]
        ids[~is_char_fallback] = self.tokens[piece_indices.drop_null().to_numpy()]
        word_offsets = np.append(0, np.cumsum(token_counts))
        return pa.ListArray.from_arrays(
            word_offsets[word_lists.offsets.to_numpy()], ids
        )

    def decode(self, id_lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
        pieces = self.pieces.take(pc.index_in(id_lists.values, pa.array(self.tokens)))
        is_unknown = pieces.is_null().to_numpy(zero_copy_only=False) | (
            id_lists.values.to_numpy() == UNKNOWN_TOKEN
        )
        piece_lists = pa.ListArray.from_arrays(
            id_lists.offsets, pieces.fill_null(UNKNOWN_PIECE)
        )
        return pc.binary_join(piece_lists, pa.scalar(" ", pieces.type)), is_unknown


def _join_strings(strings: pa.Array, separator: str) -> str:
    list_array = pa.ListArray.from_arrays([0, len(strings)], strings)
    return pc.binary_join(list_array, pa.scalar(separator, strings.type))[0].as_py()


def _to_code_points(strings: pa.Array) -> np.ndarray:
    return np.frombuffer(_join_strings(strings, "").encode("utf-32-le"), "<u4")
