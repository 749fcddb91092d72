"""Streaming job that tracks shard file uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tokenloom.functions.arithmetic import div
from tokenloom.functions.paths import shard_number
from tokenloom.operators.blocks import SHARD_KEY
from tokenloom.plans.transfer import bad_name_status
from tokenloom.scratch import checkpoint, stage
from tokenloom.session import overridden
from tokenloom.sources.keyed_table import KeyedTable
from tokenloom.sources.shard_reader import decode_contents
from tokenloom.sources.tables import SCHEMAS
from tokenloom.streaming.runtime import StreamingJob, merge_totals_idempotently

_SUM_COLUMNS = ["n_uploads", "n_invalid", "n_shards", "n_tokens"]
_LATEST_UPLOAD_SCHEMA = "dataset_id bigint, shard_no bigint, uploaded_at timestamp_ntz, upload_id bigint, file_tokens bigint"


class ShardArrivalStream(StreamingJob):
    """Maintains usable token and sample counts per dataset as shard files arrive in any order.

    ``<output>/newest`` holds one narrow row per shard for its latest valid file. Each upload is compared with that
    row, and only the delta, positive or negative, is applied to ``<output>/totals``, so no file is read again.
    Invalid files go to ``<output>/quarantine``.
    """

    def __init__(self, spark: SparkSession, output: str, sequence_length: int):
        super().__init__(spark, output)
        self.sequence_length = sequence_length
        totals_schema = ", ".join(
            f"{name} bigint" for name in ("dataset_id", *_SUM_COLUMNS, "last_batch")
        )
        quarantine_schema = f"{SCHEMAS['shard_uploads']}, reason string"
        self.totals = KeyedTable(
            spark, f"{output}/totals", totals_schema, ["dataset_id"]
        )
        self._refused = KeyedTable(
            spark, f"{output}/quarantine", quarantine_schema, ["upload_id"]
        )
        self._newest = KeyedTable(
            spark, f"{output}/newest", _LATEST_UPLOAD_SCHEMA, SHARD_KEY
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        uploads_df = stream_df.withColumn("shard_no", shard_number("file_name"))
        is_valid = F.col("status") == "ok"
        validated_df = decode_contents(
            uploads_df, bad_name_status(), with_blocks=False
        ).select(
            *stream_df.columns,
            F.col("status").alias("reason"),
            is_valid.alias("valid"),
            F.when(is_valid, F.col("shard_no")).alias(
                "shard_no"
            ),  # Invalid files must not replace a valid shard.
            F.zeroifnull("n_tokens").alias("file_tokens"),
        )
        return validated_df.dropDuplicates(["upload_id"]).writeStream.foreachBatch(
            self._take_in
        )

    def read(self) -> DataFrame:
        return (
            self.totals.read()
            .drop("last_batch")
            .withColumn("n_samples", div("n_tokens", self.sequence_length + 1))
        )

    def quarantine(self) -> DataFrame:
        """Return the invalid uploads with their rejection ``reason``."""
        return self._refused.read()

    def _take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        # Even a small batch has one partition per state store, each becoming a file that every pass below must read.
        # AQE sizes the files by data volume instead, but Spark disables it for stateful streams.
        with overridden(batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}):
            uploads_df = stage(batch_df.hint("rebalance", "upload_id"))
        self._refused.upsert(uploads_df.where("NOT valid"))
        deltas_df = checkpoint(
            _compute_shard_deltas(self._newest.rows_for(uploads_df), uploads_df)
        )
        # Update totals first: until they include this batch, a replay needs the previous files to recompute deltas.
        merge_totals_idempotently(
            self.totals, deltas_df, batch_id, _SUM_COLUMNS, materialized=True
        )
        self._newest.upsert(deltas_df.where(F.isnotnull("shard_no")))


def _compute_shard_deltas(existing_df: DataFrame, uploads_df: DataFrame) -> DataFrame:
    """Return each shard's latest file and its deltas against ``existing_df``, the files already in the totals.

    A dataset's invalid files are aggregated into one row with a null ``shard_no``.
    """
    baseline_df = existing_df.withColumn("counted_tokens", F.col("file_tokens"))
    files_df = baseline_df.unionByName(
        uploads_df.select(*existing_df.columns, "valid"), allowMissingColumns=True
    )
    shards_df = files_df.groupBy(*SHARD_KEY).agg(
        F.max(F.struct("uploaded_at", "upload_id", "file_tokens")).alias("newest"),
        F.max("counted_tokens").alias("counted_tokens"),
        F.count_if(F.isnull("counted_tokens")).alias("n_uploads"),
        F.count_if(~F.col("valid")).alias("n_invalid"),
    )
    is_new = F.isnotnull("shard_no") & F.isnull("counted_tokens")
    token_delta = F.col("newest.file_tokens") - F.zeroifnull("counted_tokens")
    return shards_df.select(
        *SHARD_KEY,
        "newest.*",
        "n_uploads",
        "n_invalid",
        is_new.cast("int").alias("n_shards"),
        token_delta.alias("n_tokens"),
    )
