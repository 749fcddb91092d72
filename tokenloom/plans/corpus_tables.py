"""Jobs that write a corpus as tables: parsed from JSON lines, tokenized, or split into shard spans."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenloom.functions.paths import safe_folder_name
from tokenloom.operators.corpus import (
    LINE_SCHEMA,
    deduplicate_documents,
    mark_duplicate_keys,
    parse_lines,
    project_text,
)
from tokenloom.operators.documents import document_spans
from tokenloom.operators.shards import cut_shards
from tokenloom.scratch import stage
from tokenloom.sources import filesystem
from tokenloom.sources.tables import write_table
from tokenloom.sources.text_files import read_corpus_folder
from tokenloom.tokenizing.base import Tokenizer

logger = logging.getLogger(__name__)

TOKENIZER_METADATA_FILE = "_tokenizer.json"


def ingest_lines(lines: DataFrame, output_path: str) -> DataFrame:
    """Parse rows with the ``corpus_lines`` schema into ``<output_path>/corpus`` and ``<output_path>/quarantine``.

    The corpus is partitioned by subset and split. Rejected lines are quarantined with the rejection reason.

    Returns:
        One row per line with its ``line_id``, ``status`` and document fields (null if it was rejected).
    """
    validated = mark_duplicate_keys(stage(parse_lines(lines)))
    is_valid = F.col("status") == "ok"
    partition_columns = {
        f"{name}_folder": safe_folder_name(F.col(name)) for name in ("subset", "split")
    }
    documents = (
        validated.where(is_valid)
        .select(*LINE_SCHEMA.names)
        .withColumns(partition_columns)
    )
    write_table(
        documents.hint("rebalance", *partition_columns),
        f"{output_path}/corpus",
        partition_by=list(partition_columns),
    )
    rejected = validated.where(~is_valid).select(
        "line_id", "file_name", "line", F.col("status").alias("reason")
    )
    write_table(rejected, f"{output_path}/quarantine")
    document_fields = (
        F.when(is_valid, F.col(name)).alias(name) for name in LINE_SCHEMA.names
    )
    return validated.select("line_id", "status", *document_fields)


def ingest_folder(spark: SparkSession, folder: str, output_path: str) -> DataFrame:
    """Run ``ingest_lines`` on all files under a folder, compressed or not.

    Lines from non-corpus files are quarantined.
    """
    return ingest_lines(read_corpus_folder(spark, folder), output_path)


def write_tokenized(
    corpus: DataFrame, tokenizer: Tokenizer, output_path: str
) -> DataFrame:
    """Write ``(doc_id, subset, split, ids, n_tokens)`` so the corpus can be sharded later without a tokenizer.

    ``_tokenizer.json`` in the table's folder records the tokenizer and the number of null texts skipped.
    """
    table = write_table(
        tokenizer.tokenize(
            deduplicate_documents(project_text(corpus, "subset", "split"))
        ),
        output_path,
    )
    n_null_texts = corpus.where(F.isnull("text")).select("doc_id").distinct().count()
    metadata_path = f"{filesystem.qualify_path(corpus.sparkSession, output_path)}/{TOKENIZER_METADATA_FILE}"
    filesystem.write_json(
        metadata_path, tokenizer.facts() | {"null_texts_skipped": n_null_texts}
    )
    logger.info(
        "tokenized into %s with %s; %d null texts skipped",
        output_path,
        tokenizer.name,
        n_null_texts,
    )
    return table


def write_shard_spans(
    tokenized: DataFrame, tokens_per_shard: int, output_path: str
) -> DataFrame:
    """Write shards as a table of document spans, preserving document ids and the final partial shard."""
    pieces = cut_shards(document_spans(tokenized), tokens_per_shard)
    is_full_shard = (F.col("shard_tokens") == tokens_per_shard).alias("full_shard")
    spans = pieces.select("subset", "shard_no", "doc_id", "start", "ids", is_full_shard)
    return write_table(
        spans.repartition("subset", "shard_no").sortWithinPartitions("subset", "start"),
        output_path,
    )
