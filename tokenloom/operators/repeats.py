"""Row deduplication for batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from tokenloom.session import ship_package


def drop_duplicate_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate rows by key, within a batch or over the lifetime of a stream.

    Duplicates are dropped before the shuffle so that a heavily duplicated row does not cause skew. Spark
    does this automatically for batch queries, but not before a stateful streaming operator.
    """
    return (deduplicate_locally(df) if df.isStreaming else df).dropDuplicates(
        list(keys)
    )


def deduplicate_locally(df: DataFrame) -> DataFrame:
    """Drop exact duplicates within each Arrow record batch, without a shuffle."""
    ship_package(df.sparkSession)
    return df.mapInArrow(_distinct_within_batches, df.schema)


def _distinct_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.column_names, use_threads=False
        ).aggregate([]).to_batches()
