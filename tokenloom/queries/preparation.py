"""Queries that split a corpus into shards and write them."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenloom.functions.paths import base_name
from tokenloom.functions.token_arrays import id_sum
from tokenloom.operators import shards
from tokenloom.operators.documents import (
    document_lengths,
    document_offsets,
    document_spans,
)
from tokenloom.plans.corpus_tables import write_shard_spans
from tokenloom.plans.preparation import ShardFolder, prepare_corpus
from tokenloom.plans.subsets import prepare_subsets
from tokenloom.plans.text_corpus import prepare_lines
from tokenloom.queries import sql_parts as sql
from tokenloom.queries.inputs import (
    SMALL_SHARDS,
    SMALL_SHARDS_NO_BUDGET,
    SUBWORD_MODEL,
    get_multilingual_corpus,
    load_document_token_counts,
    get_hindi_corpus,
    load_vocab_tokenizer,
    load_tokenized_documents,
)
from tokenloom.scratch import new_temp_path
from tokenloom.settings import DOCUMENT_BATCH_SIZE
from tokenloom.sources.manifests import MANIFEST_SCHEMA
from tokenloom.sources.tables import read_table, table_path
from tokenloom.tokenizing.pretrained import PretrainedTokenizer


def prepare_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard the Hindi corpus using a subword tokenizer and return metadata for each file written."""
    tokenizer = PretrainedTokenizer(spark, SUBWORD_MODEL)
    report = prepare_corpus(
        spark,
        get_hindi_corpus(data_dir),
        new_temp_path(spark, "shards"),
        tokenizer,
        SMALL_SHARDS,
    )
    return report.written.select(
        "shard_no",
        base_name("path").alias("file_name"),
        "n_tokens",
        "id_sum",
        "checksum",
    )


def prepare_text_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard text-only JSON Lines records in file and line order and return where each shard starts in the input."""
    lines = read_table(spark, data_dir, "corpus_lines")
    source_path = table_path(data_dir, "corpus_lines")
    tokenizer = PretrainedTokenizer(spark, SUBWORD_MODEL)
    _, shard_metadata = prepare_lines(
        lines, new_temp_path(spark, "shards"), tokenizer, SMALL_SHARDS, source_path
    )
    return shard_metadata


def prepare_whole_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write shards identical to those from single-machine preparation, which drops a final partial batch."""
    settings = replace(SMALL_SHARDS, document_batch=DOCUMENT_BATCH_SIZE)
    tokenizer = load_vocab_tokenizer(spark, data_dir)
    report = prepare_corpus(
        spark,
        get_hindi_corpus(data_dir),
        new_temp_path(spark, "shards"),
        tokenizer,
        settings,
    )
    return report.written.select("shard_no", "n_tokens", "checksum")


PREPARE_WHOLE_BATCHES_SQL = f"""
    WITH {sql.tokenized_ctes(sql.HINDI_FILTER)}
    SELECT pos // 10000 AS shard_no, count(*) AS n_tokens, sum(token * (pos % 10000 + 1))::BIGINT AS checksum
    FROM tokens SEMI JOIN (SELECT doc_id FROM docs WHERE ordinal < total_docs // 1000 * 1000) USING (doc_id)
    WHERE pos < 2000000000 GROUP BY 1 HAVING count(*) = 10000"""


def prepare_shards_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a restart: write half the shards, then resume using only the state persisted on disk."""
    corpus = get_hindi_corpus(data_dir)
    tokenizer = load_vocab_tokenizer(spark, data_dir)
    folder_args = (
        spark,
        new_temp_path(spark, "shards"),
        tokenizer,
        SMALL_SHARDS,
        corpus.source,
        "resume",
    )

    interrupted_folder = ShardFolder(*folder_args)
    interrupted_folder.plan(corpus.read(spark))
    interrupted_folder.write_shards(
        corpus.read(spark), below=interrupted_folder.num_shards // 2
    )

    resumed_folder = ShardFolder(*folder_args)
    resumed_folder.prepare(corpus.read(spark))
    return resumed_folder.describe_shards().select("shard_no", "n_tokens", "checksum")


PREPARE_SHARDS_RESTART_SQL = f"""
    WITH {sql.tokenized_ctes(sql.HINDI_FILTER)}
    SELECT pos // 10000 AS shard_no, count(*) AS n_tokens, sum(token * (pos % 10000 + 1))::BIGINT AS checksum
    FROM tokens WHERE pos < 2000000000 GROUP BY 1 HAVING count(*) = 10000"""


def extend_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard all earlier deliveries, then append the latest one; ``added`` flags the new shards."""
    corpus = get_hindi_corpus(data_dir)
    tokenizer = load_vocab_tokenizer(spark, data_dir)
    documents = corpus.read(spark)
    latest_delivery_no = corpus.scan(spark).agg(F.max("delivery_no")).first()[0]

    folder = ShardFolder(
        spark,
        new_temp_path(spark, "shards"),
        tokenizer,
        SMALL_SHARDS_NO_BUDGET,
        corpus.source,
    )
    initial_report = folder.prepare(
        documents.where(F.col("delivery_no") < latest_delivery_no)
    )
    folder.extend(documents.where(F.col("delivery_no") == latest_delivery_no))
    is_new_shard = (F.col("shard_no") >= initial_report.num_shards).alias("added")
    return folder.describe_shards().select(
        "shard_no", is_new_shard, "n_tokens", "checksum"
    )


_IS_LATEST_DELIVERY = "delivery_no = (SELECT max(delivery_no) FROM corpus_docs)"

EXTEND_SHARDS_SQL = f"""
    WITH {sql.tokenized_ctes(sql.HINDI_FILTER, order=f"{_IS_LATEST_DELIVERY}, doc_id")}
    SELECT pos // 10000 AS shard_no, bool_or({_IS_LATEST_DELIVERY}) AS added, count(*) AS n_tokens,
           sum(token * (pos % 10000 + 1))::BIGINT AS checksum
    FROM tokens GROUP BY 1 HAVING count(*) = 10000"""


def prepare_all_subsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard each language into its own folder in a single job and return the written manifests."""
    output_dir = new_temp_path(spark, "subsets")
    tokenizer = load_vocab_tokenizer(spark, data_dir)
    manifests = prepare_subsets(
        spark, get_multilingual_corpus(data_dir), output_dir, tokenizer, SMALL_SHARDS
    )
    return manifests.select("subset", *MANIFEST_SCHEMA.names)


def shard_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the Hindi shards as a table of document spans instead of array files."""
    tokenized_docs = load_tokenized_documents(
        spark, data_dir, get_hindi_corpus(data_dir)
    )
    return write_shard_spans(
        tokenized_docs, SMALL_SHARDS.tokens_per_shard, new_temp_path(spark, "spans")
    ).drop("subset")


SHARD_SPANS_SQL = f"""
    WITH {sql.tokenized_ctes(sql.HINDI_FILTER)}
    SELECT pos // 10000 AS shard_no, doc_id, min(pos) AS start, list(token ORDER BY pos) AS ids,
           shard_no < min(total) // 10000 AS full_shard
    FROM tokens GROUP BY 1, 2"""


def cut_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the shards each language's token stream would be split into, including the final partial shard."""
    spans = document_spans(
        load_tokenized_documents(spark, data_dir, get_multilingual_corpus(data_dir))
    )
    return (
        shards.cut_shards(spans, SMALL_SHARDS.tokens_per_shard)
        .groupBy("subset", "shard_no")
        .agg(
            F.count("*").alias("n_docs"),
            F.sum("n_tokens").alias("n_tokens"),
            F.sum(id_sum("ids")).alias("id_sum"),
        )
    )


CUT_SHARDS_SQL = f"""
    WITH {sql.tokenized_ctes(sql.ALL_LANGUAGES_FILTER)}
    SELECT subset, pos // 10000 AS shard_no, count(DISTINCT doc_id) AS n_docs, count(*) AS n_tokens,
           sum(token)::BIGINT AS id_sum
    FROM tokens GROUP BY ALL"""


def keep_full_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's document spans that belong to full shards within the token budget."""
    offsets = document_offsets(
        load_document_token_counts(spark, data_dir, get_multilingual_corpus(data_dir))
    )
    spans = shards.keep_full_shards(
        shards.cut_shards(offsets, SMALL_SHARDS.tokens_per_shard), SMALL_SHARDS
    )
    return spans.select("subset", "shard_no", "doc_id", "start", "n_tokens")


KEEP_FULL_SHARDS_SQL = f"""
    WITH {sql.tokenized_ctes(sql.ALL_LANGUAGES_FILTER)}
    SELECT subset, pos // 10000 AS shard_no, doc_id, min(pos) AS start, count(*) AS n_tokens
    FROM tokens WHERE pos < least(total // 10000 * 10000, 2000000000) GROUP BY ALL"""


def corpus_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the shards and tokens that preparation would write for each language, and the tokens it would drop."""
    lengths = document_lengths(
        get_multilingual_corpus(data_dir).read(spark),
        load_vocab_tokenizer(spark, data_dir),
    )
    return shards.stored_totals(lengths, ["subset"], SMALL_SHARDS)


CORPUS_TOTALS_SQL = f"""
    WITH {sql.tokenized_ctes(sql.ALL_LANGUAGES_FILTER)}
    SELECT subset, count(*) AS stream_tokens, least(count(*) // 10000 * 10000, 2000000000) AS total_tokens,
           total_tokens // 10000 AS num_shards, count(*) - total_tokens AS dropped_tokens
    FROM tokens GROUP BY subset"""
