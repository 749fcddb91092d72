"""Streaming jobs for a continuously growing corpus.

Late documents are always accepted and duplicates can arrive at any time, so there is no watermark. The
deduplication state tracks every ``doc_id`` seen and is partitioned evenly by that id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tokenloom.operators.corpus import deduplicate_documents, project_text
from tokenloom.operators.spans import split_spans
from tokenloom.plans.preparation import ShardFolder
from tokenloom.scratch import stage
from tokenloom.settings import ShardSettings
from tokenloom.sources.keyed_table import KeyedTable
from tokenloom.streaming.runtime import StreamingJob, merge_totals_idempotently
from tokenloom.streaming.seen_ids import deduplicate_stream
from tokenloom.tokenizing.base import Tokenizer


class TokenizeStream(StreamingJob):
    """Tokenizes incoming documents and appends each exactly once to ``<output>/tokenized``.

    Seen ids are stored as runs of consecutive ids, with one state row per id range. A join-based tokenizer is
    applied to each micro-batch and its output is upserted, so replays are idempotent.
    """

    SCHEMA = "doc_id bigint, delivery_no int, ids array<int>, n_tokens bigint"

    def __init__(self, spark: SparkSession, output: str, tokenizer: Tokenizer):
        super().__init__(spark, output)
        self.tokenizer = tokenizer
        self._upserted = KeyedTable(
            spark, f"{output}/tokenized", self.SCHEMA, ["doc_id"]
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        docs_df = deduplicate_stream(project_text(stream_df, "delivery_no"))
        tokenize = self.tokenizer.tokenize
        if not self.tokenizer.works_on_streams:
            return docs_df.writeStream.foreachBatch(
                lambda batch_df, _: self._upserted.upsert(tokenize(stage(batch_df)))
            )
        return (
            tokenize(docs_df)
            .writeStream.format("parquet")
            .option("path", f"{self.output}/tokenized")
        )

    def read(self) -> DataFrame:
        if not self.tokenizer.works_on_streams:
            return self._upserted.read()
        return self.spark.read.schema(self.SCHEMA).parquet(f"{self.output}/tokenized")


class ShardStream(StreamingJob):
    """Writes a stream of deliveries as shards to ``<output>/shards``, in arrival order.

    The running token count is global, so keeping it as keyed state would route every token through one task.
    Instead, each micro-batch extends a ``ShardFolder`` using regular distributed stages. The folder's journal
    stores the offset, its leftover files store the remaining tokens, and its index identifies replayed documents.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        tokenizer: Tokenizer,
        settings: ShardSettings,
        source: str,
    ):
        super().__init__(spark, output)
        self.tokenizer = tokenizer
        self.settings = settings
        self.source = source

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        # Prune columns up front: every scan of a micro-batch reads all of its columns, even unused ones.
        docs_df = stream_df.select(
            "doc_id", "text", *({"delivery_no"} & set(stream_df.columns))
        )
        return docs_df.writeStream.foreachBatch(
            lambda batch_df, _: self._folder().extend(batch_df)
        )

    def read(self) -> DataFrame:
        """Return the published shards, each with its first (``opened_by``) and last (``closed_by``) delivery."""
        folder = self._folder()
        deliveries_df = (
            split_spans(
                folder.document_index(), self.settings.tokens_per_shard, "shard_no"
            )
            .groupBy("shard_no")
            .agg(
                F.min("delivery_no").alias("opened_by"),
                F.max("delivery_no").alias("closed_by"),
            )
        )
        return deliveries_df.join(folder.describe_shards().hint("merge"), "shard_no")

    def _folder(self) -> ShardFolder:
        return ShardFolder(
            self.spark,
            f"{self.output}/shards",
            self.tokenizer,
            self.settings,
            self.source,
            "resume",
        )


class TokenSupplyStream(StreamingJob):
    """Maintains document and token counts per subset and crawl date in ``<output>/totals``."""

    SCHEMA = "subset string, crawl_date date, n_docs bigint, n_tokens bigint, last_delivery int, last_batch bigint"

    def __init__(self, spark: SparkSession, output: str, tokenizer: Tokenizer):
        super().__init__(spark, output)
        self.tokenizer = tokenizer
        self.totals = KeyedTable(
            spark, f"{output}/totals", self.SCHEMA, ["subset", "crawl_date"]
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        docs_df = project_text(stream_df, "subset", "crawled_at", "delivery_no")
        if (
            self.tokenizer.works_on_streams
        ):  # Count first so that deduplication does not shuffle the text.
            docs_df = self.tokenizer.count_tokens(docs_df)
        return deduplicate_documents(docs_df).writeStream.foreachBatch(self._add)

    def read(self) -> DataFrame:
        return self.totals.read().drop("last_batch")

    def _add(self, batch_df: DataFrame, batch_id: int) -> None:
        counts_df = (
            batch_df
            if self.tokenizer.works_on_streams
            else self.tokenizer.count_tokens(stage(batch_df))
        )
        updates_df = counts_df.selectExpr(
            "subset",
            "date(crawled_at) AS crawl_date",
            "1 AS n_docs",
            "n_tokens",
            "delivery_no AS last_delivery",
        )
        merge_totals_idempotently(
            self.totals,
            updates_df,
            batch_id,
            sums=["n_docs", "n_tokens"],
            maxima=["last_delivery"],
        )
