"""Helpers for running file I/O on the executors, with one row per file, folder or byte range."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tokenloom.scratch import checkpoint
from tokenloom.session import parallelism, ship_package

_ROWS_PER_BATCH = 4_096


def extend_schema(df: DataFrame, extra_fields: str) -> StructType:
    """Return the DataFrame's schema with the fields of a DDL string appended."""
    return StructType([*df.schema, *StructType.fromDDL(extra_fields)])


def repartition_files(files: DataFrame) -> DataFrame:
    """Repartition rows across all cores. The rows are tiny, so Spark would otherwise run all their I/O in one task."""
    return files.repartition(parallelism(files.sparkSession))


def flat_map_files(
    files: DataFrame, func: Callable[[dict], Iterable[dict]], extra_fields: str
) -> DataFrame:
    """Apply ``func`` to each row. For every dict it yields, emit the input row extended with ``extra_fields``."""
    ship_package(files.sparkSession)
    schema = extend_schema(files, extra_fields)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = (
            row | result
            for batch in batches
            for row in batch.to_pylist()
            for result in func(row)
        )
        while rows := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return files.mapInArrow(process_partition, schema)


def run_for_each_row(df: DataFrame, action: Callable[[dict], None]) -> DataFrame:
    """Eagerly run ``action`` on each row, then return the input rows. The action must be idempotent."""

    def apply_action(row: dict) -> Iterator[dict]:
        action(row)
        yield {"_done": True}

    return checkpoint(
        flat_map_files(repartition_files(df), apply_action, "_done boolean")
    ).drop("_done")
