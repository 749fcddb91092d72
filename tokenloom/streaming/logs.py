"""Streaming jobs over log lines that may be late, out of order or duplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tokenloom.operators.logs import (
    LINE_KEY,
    LOG_KEY,
    TAIL_LINES,
    hourly_metrics,
    filter_launch_logs,
    tail_lines,
)
from tokenloom.sources.keyed_table import KeyedTable
from tokenloom.streaming.runtime import StreamingJob


class LogTailStream(StreamingJob):
    """Maintains the last ``n_lines`` lines of each log in ``<output>/tails``.

    The stored tails are the only state. Each micro-batch is reduced to its own tails before merging, and the
    merge is order-independent and idempotent.
    """

    SCHEMA = (
        "run_id bigint, file_name string, last_shipped_at timestamp_ntz, "
        "lines array<struct<line_no: int, line: string>>"
    )

    def __init__(self, spark: SparkSession, output: str, n_lines: int = TAIL_LINES):
        super().__init__(spark, output)
        self.n_lines = n_lines
        self.tails = KeyedTable(spark, f"{output}/tails", self.SCHEMA, LOG_KEY)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return filter_launch_logs(stream_df).writeStream.foreachBatch(
            lambda batch_df, _: self.take_in(batch_df)
        )

    def take_in(self, batch_df: DataFrame) -> None:
        """Merge a micro-batch of log lines into the stored tails."""
        last_shipped_df = batch_df.groupBy(*LOG_KEY).agg(
            F.max("shipped_at").alias("last_shipped_at")
        )
        tails_df = (
            tail_lines(batch_df.select(*LINE_KEY, "line"), self.n_lines)
            .groupBy(*LOG_KEY)
            .agg(F.collect_list(F.struct("line_no", "line")).alias("lines"))
        )
        self.tails.merge(last_shipped_df.join(tails_df, LOG_KEY), self._combine)

    def read(self) -> DataFrame:
        """Return ``last_line_no``, ``last_shipped_at`` and the ordered ``tail`` lines for each log."""
        last_line_no = F.element_at("lines.line_no", -1).alias("last_line_no")
        return self.tails.read().select(
            *LOG_KEY, last_line_no, "last_shipped_at", F.col("lines.line").alias("tail")
        )

    def _combine(self, tails_df: DataFrame) -> DataFrame:
        lines_desc = F.sort_array(
            F.array_distinct(F.flatten(F.collect_list("lines"))), asc=False
        )
        return tails_df.groupBy(*LOG_KEY).agg(
            F.max("last_shipped_at").alias("last_shipped_at"),
            F.reverse(F.slice(lines_desc, 1, self.n_lines)).alias("lines"),
        )


class TrainingMetricsStream(StreamingJob):
    """Maintains hourly step, loss and throughput metrics for each run in ``<output>/hours``.

    Late data is never dropped, so there is no watermark and the state store retains the key of every step line.
    """

    SCHEMA = (
        "run_id bigint, hour_start timestamp_ntz, n_steps bigint, n_nan bigint, max_step bigint, "
        "mean_loss double, mean_tokens_per_sec double"
    )

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.hours = KeyedTable(
            spark, f"{output}/hours", self.SCHEMA, ["run_id", "hour_start"]
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        metrics_writer = hourly_metrics(stream_df).writeStream.outputMode("update")
        return metrics_writer.foreachBatch(
            lambda batch_df, _: self.hours.upsert(batch_df)
        )

    def read(self) -> DataFrame:
        return self.hours.read()
