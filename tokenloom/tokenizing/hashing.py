"""A hashing tokenizer for trial runs that needs no model file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokenloom.functions.token_arrays import token_array_length
from tokenloom.settings import EOS_TOKEN, VOCAB_SIZE
from tokenloom.tokenizing.base import Tokenizer
from tokenloom.tokenizing.vocabulary import split_words

# Ids below this are reserved for special tokens.
FIRST_WORD_TOKEN = 4


class HashingTokenizer(Tokenizer):
    """Maps each word to a token id using the first 32 bits of its MD5 hash. Runs entirely in the JVM."""

    def __init__(self, vocab_size: int = VOCAB_SIZE):
        super().__init__("word-hash", vocab_size, EOS_TOKEN)

    def encode(self, docs_df: DataFrame) -> DataFrame:
        def encode_word(word: Column) -> Column:
            word_hash = F.conv(F.substring(F.md5(word), 1, 8), 16, 10).cast("bigint")
            return (
                FIRST_WORD_TOKEN + word_hash % (self.vocab_size - FIRST_WORD_TOKEN)
            ).cast("int")

        return docs_df.withColumn("ids", F.transform(split_words("text"), encode_word))

    def count_tokens(self, docs_df: DataFrame) -> DataFrame:
        return docs_df.withColumn(
            "n_tokens", token_array_length(split_words("text")) + 1
        ).drop("text")
