"""Shared streaming utilities: checkpointed startup, running totals, and backfill from a table."""

from __future__ import annotations

import uuid
from abc import ABC, abstractmethod
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tokenloom.scratch import checkpoint
from tokenloom.session import (
    SHUFFLE_PARTITIONS_KEY,
    overridden,
    parallelism,
    ship_package,
    use_small_arrow_batches,
)
from tokenloom.sources import filesystem
from tokenloom.sources.keyed_table import KeyedTable
from tokenloom.sources.tables import create_literal_df

REPLAY_BATCHES = 3

# Without a watermark, state is never evicted and outgrows the heap, so default to the RocksDB state store.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# A stateful function's output is buffered until it fills an Arrow batch, which is sized in rows regardless of width.
SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": "1024"}


class StreamingJob(ABC):
    """Base class for streaming jobs that store their checkpoint and results under ``output``."""

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations to the stream and configure its sink."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last committed micro-batch."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query, resuming from the checkpoint if one exists.

        With a trigger ``interval`` such as ``"1 minute"``, the query runs indefinitely. Otherwise it stops after
        processing all available data.
        """
        ship_package(
            self.spark
        )  # Shipping inside a micro-batch would only affect that stream's session.
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.writer(stream_df)
            .option("checkpointLocation", f"{self.output}/checkpoint")
            .trigger(**trigger)
        )
        defaults = (
            ROCKSDB_STATE_CONF
            | SMALL_ARROW_BATCH_CONF
            | {SHUFFLE_PARTITIONS_KEY: str(parallelism(self.spark))}
        )
        missing_conf = {
            name: value
            for name, value in defaults.items()
            if self.spark.conf.get(name, None) is None
        }
        with overridden(self.spark, missing_conf), use_small_arrow_batches(
            self.spark
        ):  # The query copies the conf at startup.
            return writer.start()

    def replay(
        self, history_df: DataFrame, arrival_col: Column, n_loads: int = REPLAY_BATCHES
    ) -> DataFrame:
        """Backfill from historical data and return the result.

        The data is written to ``<output>/landing`` in batches, and the job runs to completion after each one.
        It can then continue with live files in the same directory.
        """
        landing_dir = f"{self.output}/landing"
        for batch_index, batch_df in enumerate(
            split_into_batches(history_df, arrival_col, n_loads)
        ):
            batch_df.write.parquet(f"{landing_dir}/load-{batch_index}")
            self.start(
                read_landing_stream(self.spark, landing_dir, history_df.schema)
            ).awaitTermination()
        return self.read()


def read_landing_stream(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType | str,
    max_bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that arrive under ``landing_dir``, oldest first.

    To keep rows in one micro-batch, such as a single delivery, publish them atomically by renaming a directory.
    ``max_bytes_per_batch`` limits the batch size when processing a backlog. It can split a directory but never a
    file, so a delivery whose order must be preserved, as for ``ShardStream``, should then be a single file.
    """
    rate_limit_options = (
        {}
        if max_bytes_per_batch is None
        else {"maxBytesPerTrigger": max_bytes_per_batch}
    )
    return (
        spark.readStream.schema(schema)
        .options(recursiveFileLookup=True, **rate_limit_options)
        .parquet(landing_dir)
    )


def merge_totals_idempotently(
    totals: KeyedTable,
    batch_df: DataFrame,
    batch_id: int,
    sums: Sequence[str],
    maxima: Sequence[str] = (),
    materialized: bool = False,
) -> None:
    """Merge a micro-batch into the running totals, tracking ``last_batch`` to avoid double counting on replay.

    The merge reads its input twice, so it is aggregated and checkpointed first unless already ``materialized``.
    """
    max_exprs = [F.max(name).alias(name) for name in maxima]
    deltas_df = batch_df.select(*totals.keys, *sums, *maxima)
    if not materialized:
        deltas_df = checkpoint(
            deltas_df.groupBy(*totals.keys).agg(
                *(F.sum(name).alias(name) for name in sums), *max_exprs
            )
        )

    def aggregate_totals(combined_df: DataFrame) -> DataFrame:
        is_replay = F.max("last_batch") == batch_id
        sum_exprs = (
            F.when(is_replay, F.max_by(name, "last_batch"))
            .otherwise(F.sum(name))
            .alias(name)
            for name in sums
        )
        return combined_df.groupBy(*totals.keys).agg(
            *sum_exprs, *max_exprs, F.lit(batch_id).alias("last_batch")
        )

    totals.merge(deltas_df.withColumn("last_batch", F.lit(None)), aggregate_totals)


def append_idempotently(
    batch_df: DataFrame, table_path: str, batch_id: int, keys: Sequence[str]
) -> None:
    """Append a micro-batch to a Parquet table. On replay, skip keys written by earlier attempts."""
    batch_dir = (
        f"{filesystem.qualify_path(batch_df.sparkSession, table_path)}/batch-{batch_id}"
    )
    if filesystem.describe(batch_dir):
        existing_keys_df = read_append_table(
            batch_df.sparkSession, batch_dir, batch_df.select(*keys).schema.toDDL()
        )
        batch_df = batch_df.join(
            existing_keys_df.hint("merge"), list(keys), "left_anti"
        )
    batch_df.write.parquet(f"{batch_dir}/{uuid.uuid4().hex}")


def read_append_table(spark: SparkSession, table_path: str, schema: str) -> DataFrame:
    """Read a table written by ``append_idempotently``, or return an empty DataFrame if it does not exist yet."""
    if filesystem.describe(filesystem.qualify_path(spark, table_path)) is None:
        return create_literal_df(spark, [], schema)
    return (
        spark.read.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(table_path)
    )


def split_into_batches(
    df: DataFrame, arrival_col: Column, n_loads: int = REPLAY_BATCHES
) -> list[DataFrame]:
    """Split ``df`` into at most ``n_loads`` batches of similar size, in ascending ``arrival_col`` order.

    ``arrival_col`` must be numeric and non-null. Rows with the same value stay in the same batch.
    """
    if n_loads == 1:
        return [df]
    quantiles = [i / n_loads for i in range(1, n_loads)]
    boundaries = sorted(
        set(df.agg(F.percentile_approx(arrival_col, quantiles, 100)).first()[0] or [])
    )
    cumulative_filters = [
        F.lit(False),
        *(arrival_col <= boundary for boundary in boundaries),
        F.lit(True),
    ]
    return [
        df.where(current & ~previous)
        for previous, current in pairwise(cumulative_filters)
    ]
