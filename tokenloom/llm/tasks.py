"""Helpers for running NumPy and Arrow code on size-bounded batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tokenloom.session import parallelism, ship_package

# Target bytes of text per chunk. Intermediate arrays are tens of times larger.
CHUNK_BYTES = 1 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Mapping[str, np.ndarray | pa.Array]


def configure_executors(spark: SparkSession) -> None:
    """Ship the package to the executors and limit the Arrow batch size to a few chunks, unless it is already set.

    Spark's default batches are tens of megabytes, and both the JVM and Python hold several copies of each.
    """
    ship_package(spark)
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(4 * CHUNK_BYTES))


def iter_chunk_slices(texts: pa.Array, n_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield row slices covering about ``n_bytes`` of text each, without splitting any text."""
    chunk_ids = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy()) // n_bytes
    boundaries = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(texts)]
    return (slice(start, end) for start, end in pairwise(boundaries))


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def apply_to_texts(
    spark: SparkSession,
    func: Callable[..., pa.Array],
    return_type: str,
    text_col: str,
    *other_cols: Column | str,
) -> Column:
    """Apply ``func`` as an Arrow UDF to chunks of ``text_col`` and ``other_cols``, producing one value per row.

    Null texts are passed as empty strings, and invalid UTF-8 bytes as replacement characters.
    """
    configure_executors(spark)

    @F.arrow_udf(return_type)
    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(*(column[chunk] for column in columns))
                for chunk in iter_chunk_slices(columns[0])
            ]
        )

    return apply_in_chunks(sanitize_text(text_col), *other_cols)


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], output_schema: str
) -> DataFrame:
    """Map ``func`` over Arrow chunks of ``df``, sanitizing ``text`` as in ``apply_to_texts``."""
    configure_executors(df.sparkSession)
    schema = arrow_schema(output_schema)

    def apply_in_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"]):
                yield pa.RecordBatch.from_pydict(func(batch[chunk]), schema)

    return df.withColumn("text", sanitize_text("text")).mapInArrow(
        apply_in_chunks, output_schema
    )


def map_shards(
    df: DataFrame,
    key: str,
    n_shards: int,
    func: Callable[[pa.RecordBatch], Columns],
    output_schema: str,
) -> DataFrame:
    """Hash-partition ``df`` by ``key`` into at least ``n_shards`` shards and pass each to ``func`` as one batch.

    The caller must limit the number of rows per key and choose ``n_shards`` to bound the shard size.
    """
    ship_package(df.sparkSession)
    schema = arrow_schema(output_schema)
    n_tasks = parallelism(df.sparkSession)

    def process_shard(shard: pa.Table) -> pa.Table:
        return pa.Table.from_pydict(
            func(shard.combine_chunks().to_batches()[0]), schema
        )

    sharded = df.withColumn(
        "_shard", F.pmod(F.xxhash64(key), F.lit(max(n_shards, n_tasks))).cast("int")
    )
    return (
        sharded.repartitionById(n_tasks, "_shard")
        .groupBy("_shard")
        .applyInArrow(process_shard, output_schema)
    )


def split_batches_by_key(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[tuple[object, pa.RecordBatch]]:
    """Split each batch wherever the ``key`` column changes, yielding (key value, batch slice) pairs."""
    for batch in batches:
        runs = pc.run_end_encode(batch[key])
        bounds = pairwise([0, *runs.run_ends.to_pylist()])
        yield from zip(
            runs.values.to_pylist(),
            (batch[start:end] for start, end in bounds),
            strict=True,
        )


def sanitize_text(text_col: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with replacement characters."""
    return F.make_valid_utf8(F.coalesce(F.col(text_col).cast("string"), F.lit("")))


def build_struct_lists(
    row_indices: np.ndarray, n_rows: int, **fields: np.ndarray | pa.Array
) -> pa.ListArray:
    """Group entries into ``n_rows`` lists of structs. Entries must be sorted by ``row_indices``."""
    offsets = np.searchsorted(row_indices, np.arange(n_rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(list(fields.values()), list(fields))
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct's fields into top-level columns, overwriting columns with the same names."""
    temp_col = unique_column_name(df, "fields")
    with_struct = df.withColumn(temp_col, struct)
    fields = {
        field: F.col(temp_col)[field]
        for field in with_struct.schema[temp_col].dataType.names
    }
    return with_struct.withColumns(fields).drop(temp_col)
