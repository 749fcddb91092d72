"""End-to-end pipelines from text to training samples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenloom.functions.arithmetic import as_long
from tokenloom.functions.token_arrays import concatenate
from tokenloom.operators.corpus import select_documents_by_id
from tokenloom.operators.placement import (
    PLACEMENT_COLUMNS,
    place_samples,
    plan_runs,
    plan_single_run,
    single_run,
)
from tokenloom.operators.running import running_totals_by_any_key
from tokenloom.operators.samples import sample_width
from tokenloom.operators.shuffle import Order, hash_order
from tokenloom.operators.spans import locate, sample_ranges, slice_ids
from tokenloom.plans.folders import open_folders
from tokenloom.plans.loading import LoadResult, write_samples
from tokenloom.plans.preparation import prepare_corpus
from tokenloom.scratch import checkpoint
from tokenloom.settings import BatchSettings, ShardSettings
from tokenloom.sources.corpus import Corpus
from tokenloom.sources.listing import create_folder_table
from tokenloom.tokenizing.base import Tokenizer


def prepare_and_load(
    spark: SparkSession,
    corpus: Corpus,
    tokenizer: Tokenizer,
    shard_settings: ShardSettings,
    batch_settings: BatchSettings,
    output_path: str,
    order: Order = hash_order,
) -> LoadResult:
    """Write shard files to ``<output_path>/shards``, validate them, and write each rank's samples from them."""
    folder = f"{output_path}/shards"
    report = prepare_corpus(spark, corpus, folder, tokenizer, shard_settings)
    # A corpus too small to fill one shard does not fail the job; the plan reports that the run has no shards.
    streams = open_folders(
        create_folder_table(spark, [folder] if report.num_shards else []),
        shard_settings.prefix,
    )
    return write_samples(
        plan_runs(single_run(spark, batch_settings), streams.lengths),
        streams,
        output_path,
        order,
    )


def trial_run(
    texts: DataFrame,
    order_key: Sequence[str],
    tokenizer: Tokenizer,
    shard_settings: ShardSettings,
    batch_settings: BatchSettings,
    order: Order = hash_order,
) -> DataFrame:
    """Return the samples a short run would read if ``texts`` were prepared, without writing any shards.

    A short run reads only a small fraction of its corpus, so samples are placed using token counts alone
    and only the documents they overlap are encoded.

    Args:
        texts: any DataFrame with a ``text`` column; null texts are skipped.
        order_key: columns of any sortable type that uniquely identify a text and define the sort order.

    Returns:
        ``position``, ``sample_id``, ``rank``, ``slot``, ``micro_batch``, ``step`` and ``ids``.
    """
    doc_key = F.col(order_key[0]) if len(order_key) == 1 else F.struct(*order_key)
    documents = texts.where(F.isnotnull("text")).select(doc_key.alias("doc_id"), "text")
    lengths = checkpoint(
        tokenizer.count_tokens(documents)
        .distinct()
        .withColumn("dataset_id", as_long(0))
    )
    index = running_totals_by_any_key(
        lengths, group=["dataset_id"], order=["doc_id"], before={"start": "n_tokens"}
    )

    placements = place_samples(
        plan_single_run(lengths, shard_settings, batch_settings), order
    )
    spans = locate(sample_ranges(placements, sample_width()), index, ["dataset_id"])
    required_spans = checkpoint(
        spans.select(*PLACEMENT_COLUMNS, "doc_id", "start", "n_tokens", "span_offset")
    )

    tokenized = tokenizer.tokenize(
        select_documents_by_id(documents, required_spans.select("doc_id"))
    )
    pieces = slice_ids(
        tokenized.drop("n_tokens").join(required_spans.hint("merge"), "doc_id")
    )
    return pieces.groupBy(*PLACEMENT_COLUMNS).agg(concatenate("start").alias("ids"))
