"""Shared inputs and settings for the built-in queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tokenloom.operators.blocks import (
    IndexedStreams,
    TokenStreams,
    block_sizes,
    stream_lengths,
)
from tokenloom.operators.corpus import deduplicate_documents, project_text
from tokenloom.operators.documents import document_lengths
from tokenloom.operators.stages import stage_ranges, with_progress
from tokenloom.scratch import checkpoint, stage
from tokenloom.settings import ShardSettings
from tokenloom.sources.block_table import open_block_table
from tokenloom.sources.corpus import Corpus
from tokenloom.sources.tables import read_table, read_tables, table_path
from tokenloom.tokenizing.base import Tokenizer
from tokenloom.tokenizing.vocabulary import create_vocabulary_tokenizer

SUBWORD_MODEL = "piece_bpe_32k.model"
BYTE_LEVEL_MODEL = "byte_bpe_50k.json"
SMALL_SHARDS = ShardSettings(tokens_per_shard=10_000)
SMALL_SHARDS_NO_BUDGET = ShardSettings(tokens_per_shard=10_000, budget=None)


def get_hindi_corpus(data_dir: str) -> Corpus:
    """Return the Hindi training split of ``corpus_docs``."""
    return Corpus(table_path(data_dir, "corpus_docs"), subset="hin_Deva", split="train")


def get_multilingual_corpus(data_dir: str) -> Corpus:
    """Return the training split of ``corpus_docs`` for all languages."""
    return Corpus(table_path(data_dir, "corpus_docs"), subset=None, split="train")


def load_vocab_tokenizer(spark: SparkSession, data_dir: str) -> Tokenizer:
    """Build a tokenizer from the ``vocab`` table."""
    return create_vocabulary_tokenizer(read_table(spark, data_dir, "vocab"))


def load_document_token_counts(
    spark: SparkSession, data_dir: str, corpus: Corpus, *columns: str
) -> DataFrame:
    """Count each document's tokens with the ``vocab`` tokenizer and materialize the result."""
    return checkpoint(
        document_lengths(
            corpus.read(spark), load_vocab_tokenizer(spark, data_dir), *columns
        )
    )


def load_tokenized_documents(
    spark: SparkSession, data_dir: str, corpus: Corpus
) -> DataFrame:
    """Tokenize the deduplicated documents with the ``vocab`` tokenizer and materialize the result."""
    documents = deduplicate_documents(project_text(corpus.read(spark), "subset"))
    return stage(load_vocab_tokenizer(spark, data_dir).tokenize(documents))


def load_token_streams(spark: SparkSession, data_dir: str) -> TokenStreams:
    """Load the token streams in ``shard_blocks``, using the table's index if it has one."""
    return open_block_table(spark, table_path(data_dir, "shard_blocks"))


def load_run_streams(spark: SparkSession, data_dir: str) -> TokenStreams:
    """Load the token streams for the datasets referenced in ``train_runs``."""
    return load_token_streams(spark, data_dir).only(
        read_table(spark, data_dir, "train_runs")
    )


def load_stream_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the token count of each dataset in ``shard_blocks``."""
    streams = load_token_streams(spark, data_dir)
    return (
        streams.lengths
        if isinstance(streams, IndexedStreams)
        else stream_lengths(block_sizes(streams.blocks))
    )


def load_stages_with_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stages of all runs in ``train_runs``, each with its step range and latest progress record."""
    runs, stages, progress = read_tables(
        spark, data_dir, "train_runs", "run_stages", "stage_progress"
    )
    return with_progress(stage_ranges(runs, stages), progress)
