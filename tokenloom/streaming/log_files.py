"""Tail log files that running jobs are still writing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tokenloom.functions.log_lines import LOG_PREFIX, LOG_SUFFIX
from tokenloom.functions.token_arrays import collect_in_order
from tokenloom.operators.joins import lookup_join
from tokenloom.operators.logs import TAIL_LINES
from tokenloom.scratch import checkpoint, temporarily_staged
from tokenloom.sources.growing_files import CHUNK_BYTES, read_appended
from tokenloom.sources.keyed_table import KeyedTable
from tokenloom.streaming.runtime import (
    StreamingJob,
    append_idempotently,
    read_append_table,
)

_PIECE_COLUMNS = ["path", "line_index", "byte_offset", "content", "ended", "last_line"]


class LogFollower(StreamingJob):
    """Appends every complete line to ``<output>/lines`` and maintains each log's tail in ``<output>/logs``.

    A line's number is its position in its chunk plus the newline count of the preceding chunks, so the lines of a
    large log are neither shuffled nor routed through one task. Only lines that span chunk boundaries are reassembled.
    """

    LINE_SCHEMA = "path string, line_index bigint, byte_offset bigint, line string"
    LOG_SCHEMA = "path string, n_lines bigint, n_bytes bigint, unfinished binary, tail array<string>, last_batch bigint"

    def __init__(self, spark: SparkSession, output: str, n_lines: int = TAIL_LINES):
        super().__init__(spark, output)
        self.n_lines = n_lines
        self.logs = KeyedTable(spark, f"{output}/logs", self.LOG_SCHEMA, ["path"])

    def follow(
        self, folder: str, interval: str | None = None, chunk_bytes: int = CHUNK_BYTES
    ) -> StreamingQuery:
        """Start tailing all logs under a folder recursively, including logs created later."""
        return self.start(
            read_appended(
                self.spark, folder, f"{LOG_PREFIX}*{LOG_SUFFIX}", chunk_bytes
            ),
            interval,
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self._take_in)

    def read(self) -> DataFrame:
        """Return each complete ``line`` with its ``path``, 1-based ``line_index``, ``byte_offset`` and ``in_tail``."""
        lines_df = read_append_table(
            self.spark, f"{self.output}/lines", self.LINE_SCHEMA
        )
        joined_df = lookup_join(
            lines_df,
            self.logs.read().select("path", "n_lines"),
            ["path"],
            salt_by=["line_index"],
        )
        lines_after = F.col("n_lines") - F.col("line_index")
        return (
            joined_df.where(lines_after >= 0)
            .withColumn("in_tail", lines_after < self.n_lines)
            .drop("n_lines")
        )

    def tails(self) -> DataFrame:
        """Return each log's ``n_lines`` (complete lines), ``n_bytes`` read and ``tail``, including any partial line."""
        partial_line = F.array_compact(F.array(_decode_utf8("unfinished")))
        return self.logs.read().select(
            "path", "n_lines", "n_bytes", self._last("tail", partial_line).alias("tail")
        )

    def _take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch's complete lines, then commit the batch by atomically upserting the log state."""
        with temporarily_staged(batch_df) as fragments_df:
            state_df = checkpoint(self.logs.rows_for(fragments_df))
            if not state_df.where(F.col("last_batch") >= batch_id).isEmpty():
                return
            chunks_df = checkpoint(_compute_chunk_line_numbers(fragments_df, state_df))
            lines_df = _assemble_lines(fragments_df, chunks_df, state_df)
            complete_df = lines_df.where("ended").select(
                *_PIECE_COLUMNS[:3], _decode_utf8("content").alias("line")
            )
            append_idempotently(
                complete_df, f"{self.output}/lines", batch_id, ["path", "line_index"]
            )
            self.logs.upsert(
                self._advanced(state_df, chunks_df, lines_df).withColumn(
                    "last_batch", F.lit(batch_id)
                )
            )

    def _advanced(
        self, state_df: DataFrame, chunks_df: DataFrame, lines_df: DataFrame
    ) -> DataFrame:
        latest_lines = F.array_compact(
            collect_in_order(
                F.when(F.col("ended"), _decode_utf8("content")), "line_index"
            )
        )
        tails_df = (
            lines_df.where(F.col("line_index") > F.col("last_line") - self.n_lines)
            .groupBy("path")
            .agg(
                latest_lines.alias("newest"),
                F.max(F.when(~F.col("ended"), F.col("content"))).alias("unfinished"),
            )
        )
        sizes_df = chunks_df.groupBy("path").agg(
            F.max("last_line").alias("n_lines"), F.max("chunk_end").alias("n_bytes")
        )
        logs_df = sizes_df.join(tails_df.hint("merge"), "path").join(
            state_df.select("path", "tail").hint("merge"), "path", "left"
        )
        return logs_df.withColumn(
            "tail", self._last(F.coalesce("tail", F.array()), "newest")
        ).drop("newest")

    def _last(self, previous_lines: Column | str, new_lines: Column | str) -> Column:
        return F.reverse(
            F.slice(F.reverse(F.concat(previous_lines, new_lines)), 1, self.n_lines)
        )


def _compute_chunk_line_numbers(
    fragments_df: DataFrame, state_df: DataFrame
) -> DataFrame:
    """Compute each chunk's end offset, ``first_line`` number and ``last_line`` (its log's last complete line)."""
    end_offset = F.col("byte_offset") + F.length("content") + F.col("ended").cast("int")
    chunks_df = fragments_df.groupBy("path", "chunk_start").agg(
        F.count_if("ended").alias("n"), F.max(end_offset).alias("chunk_end")
    )
    log_window = Window.partitionBy("path")
    stored_line_count = F.zeroifnull("n_lines")
    position_columns = {
        "first_line": stored_line_count
        + F.sum("n").over(log_window.orderBy("chunk_start"))
        - F.col("n")
        + 1,
        "last_line": stored_line_count + F.sum("n").over(log_window),
        "resumes_at": F.min("chunk_start").over(log_window),
    }
    joined_df = chunks_df.join(
        state_df.select("path", "n_lines").hint("merge"), "path", "left"
    )
    return joined_df.withColumns(position_columns).drop("n", "n_lines")


def _assemble_lines(
    fragments_df: DataFrame, chunks_df: DataFrame, state_df: DataFrame
) -> DataFrame:
    """Assemble fragments into complete lines, plus each log's trailing partial line with ``ended`` set to false."""
    indexed_df = lookup_join(
        fragments_df, chunks_df, ["path", "chunk_start"], salt_by=["place"]
    )
    indexed_df = indexed_df.withColumn("line_index", F.expr("first_line + place"))
    is_interior = F.expr("place > 0 AND ended")
    resumed_df = state_df.join(
        chunks_df.where("chunk_start = resumes_at").hint("merge"), "path"
    ).where("resumes_at = n_bytes")
    carryover_df = resumed_df.where(F.isnotnull("unfinished")).selectExpr(
        "path",
        "first_line",
        "n_bytes - length(unfinished)",
        "unfinished",
        "false",
        "last_line",
    )
    content = F.aggregate(
        collect_in_order("content", "byte_offset"),
        F.lit(b""),
        lambda acc, x: F.concat(acc, x),
    )
    boundary_lines_df = (
        indexed_df.where(~is_interior)
        .select(*_PIECE_COLUMNS)
        .union(carryover_df)
        .groupBy("path", "line_index", "last_line")
        .agg(
            F.min("byte_offset").alias("byte_offset"),
            content.alias("content"),
            F.max("ended").alias("ended"),
        )
    )
    return (
        indexed_df.where(is_interior)
        .select(*_PIECE_COLUMNS)
        .unionByName(checkpoint(boundary_lines_df))
    )


def _decode_utf8(column_name: str) -> Column:
    return F.make_valid_utf8(F.col(column_name).cast("string"))
