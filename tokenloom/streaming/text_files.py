"""Streaming jobs that shard a growing corpus with no document key, in arrival order."""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tokenloom.functions.arithmetic import div
from tokenloom.plans.preparation import PreparationReport
from tokenloom.plans.text_corpus import TextFiles, read_documents, with_text
from tokenloom.scratch import temporarily_staged
from tokenloom.settings import ShardSettings
from tokenloom.sources.text_files import watch_files
from tokenloom.streaming.corpus import ShardStream
from tokenloom.tokenizing.base import Tokenizer


class _KeylessShardStream(ShardStream):
    """Uses each micro-batch id as the delivery number, which lets the shard folder detect replays."""

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self._add)

    def read(self) -> DataFrame:
        """Return ``published``, ``n_docs`` (documents ending in the shard), ``n_tokens`` and ``checksum`` per shard.

        Leftover tokens that do not yet fill a shard are reported as a final shard with no file.
        """
        folder = self._folder()
        end_shard_no = div(
            F.col("start") + F.col("n_tokens") - 1, self.settings.tokens_per_shard
        )
        doc_counts_df = (
            folder.document_index()
            .where("n_tokens > 0")
            .groupBy(end_shard_no.alias("shard_no"))
            .count()
        )
        pending_df = folder.describe_leftover()
        shards_df = (
            folder.describe_shards().select(*pending_df.columns).union(pending_df)
        )
        return shards_df.join(doc_counts_df.hint("merge"), "shard_no", "left").select(
            "shard_no",
            (F.col("shard_no") < folder.num_shards).alias("published"),
            F.zeroifnull("count").alias("n_docs"),
            "n_tokens",
            "checksum",
        )

    def report(self) -> PreparationReport:
        """Report the shards and tokens written so far. Lines that are not valid documents count as null texts."""
        return self._folder().report()

    def _add(self, batch_df: DataFrame, batch_id: int) -> None:
        folder = self._folder()
        if not folder.is_full:
            with temporarily_staged(
                self._documents(batch_df).select("doc_id", "text")
            ) as docs_df:
                folder.extend(docs_df.withColumn("delivery_no", F.lit(batch_id)))

    @abstractmethod
    def _documents(self, batch_df: DataFrame) -> DataFrame:
        """Return the micro-batch's ``text`` with a ``doc_id`` that defines its order and is stable across replays."""


class LineShardStream(_KeylessShardStream):
    """Writes shards to ``<output>/shards`` from a stream of JSON ``line`` rows that arrive in ``line_id`` order."""

    def _documents(self, batch_df: DataFrame) -> DataFrame:
        return with_text(batch_df.selectExpr("line_id AS doc_id", "line"))


class FileShardStream(_KeylessShardStream):
    """Writes shards to ``<output>/shards`` from text-only files that arrive atomically.

    New files are processed regardless of age, ordered by modification time and then path, with rows in file order.
    Only file paths are streamed, not contents, so no file is opened once the budget is reached.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        files: TextFiles,
        tokenizer: Tokenizer,
        settings: ShardSettings = ShardSettings(),
    ):
        super().__init__(spark, output, tokenizer, settings, files.folder)
        self.files = files

    def watch(
        self, interval: str | None = None, max_bytes_per_batch: int | None = None
    ) -> StreamingQuery:
        """Start the streaming query on the input directory. See ``start``.

        ``max_bytes_per_batch`` limits the batch size when processing a backlog. Spark assigns files to batches by
        modification time only, so files with identical timestamps may then be processed out of path order.
        """
        return self.start(
            watch_files(self.spark, self.files.folder, max_bytes_per_batch), interval
        )

    def _documents(self, batch_df: DataFrame) -> DataFrame:
        # Spark's readers take paths as arguments, so each batch's paths must pass through the driver.
        paths = (
            row.path
            for row in batch_df.orderBy("modified_at", "path").toLocalIterator()
        )
        return read_documents(self.spark, dict(enumerate(paths)), self.files.format)
