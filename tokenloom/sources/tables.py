"""Schemas and readers for the standard tables, and a plain Parquet writer."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SCHEMAS = {
    "corpus_docs": (
        "doc_id bigint, subset string, split string, text string, host string, crawled_at timestamp_ntz, "
        "delivery_no int"
    ),
    "corpus_lines": "line_id bigint, file_name string, line string",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "vocab": "piece string, token int",
    "datasets": "dataset_id bigint, folder string, manifest string",
    "shard_blocks": "dataset_id bigint, shard_no bigint, block_no int, ids array<int>",
    "shard_uploads": (
        "upload_id bigint, dataset_id bigint, file_name string, uploaded_at timestamp_ntz, content binary"
    ),
    "read_requests": "request_id bigint, dataset_id bigint, kind string, idx bigint, length int",
    "train_runs": (
        "run_id bigint, run_name string, dataset_id bigint, tokenizer string, vocab_size int, eos_token int, "
        "sequence_length int, dp int, micro_batch_size int, accumulation int, train_steps bigint, "
        "shuffle_key bigint, checkpoint_interval int, checkpoints_path string, resumed_from bigint, "
        "resumed_step bigint"
    ),
    "run_stages": "run_id bigint, stage_no int, stage string, start_step bigint, shuffle_key bigint",
    "stage_progress": (
        "record_id bigint, run_id bigint, stage string, step bigint, consumed_samples bigint, "
        "saved_at timestamp_ntz"
    ),
    "log_lines": "run_id bigint, file_name string, line_no int, line string, shipped_at timestamp_ntz",
    "stored_files": "path string, is_dir boolean, size_bytes bigint, modified_at timestamp_ntz",
}

# Readers decode thousands of rows at once, up to a whole row group, and token arrays expand tenfold when decoded.
ROW_GROUP_BYTES = 32 << 20


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a standard table, which may be a single file or a folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a standard table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several standard tables."""
    return [read_table(spark, data_dir, name) for name in names]


def create_literal_df(
    spark: SparkSession, rows: Sequence[dict], schema: str
) -> DataFrame:
    """Create a small DataFrame of job arguments that can be read without starting Python workers."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema)), spark_schema
    )


def write_table(
    frame: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads it back. Fails if the path already exists."""
    writer = frame.write.option("parquet.block.size", ROW_GROUP_BYTES).partitionBy(
        *partition_by
    )
    writer.parquet(path, mode="errorifexists")
    written_df = frame.sparkSession.read.schema(frame.schema).parquet(path)
    return written_df.select(*frame.columns) if partition_by else written_df
