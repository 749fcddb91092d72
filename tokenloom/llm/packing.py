"""Batch sequences with minimal padding, using optimal length buckets and a token budget per batch.

Documents longer than the model's context are split into multiple sequences, so no tokens are lost. Bucket
boundaries are computed by dynamic programming over the sequence length histogram, which has at most one row
per possible length regardless of corpus size.

Within a bucket, sequences are ordered by hash. Counts per hash prefix (cell) narrow each sequence down to a few
batches without a sort. Documents are therefore tokenized once, and tokens are shuffled once, to their batch's task.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tokenloom.functions.arithmetic import as_long, div
from tokenloom.llm.tasks import arrow_schema, configure_executors, split_batches_by_key
from tokenloom.llm.words import lengths_to_offsets
from tokenloom.operators.joins import explode_range
from tokenloom.operators.pruning import mark_probable_matches
from tokenloom.scratch import stage
from tokenloom.session import parallelism
from tokenloom.settings import require_positive
from tokenloom.sources.tables import create_literal_df
from tokenloom.tokenizing.base import Tokenizer

BATCH_SCHEMA = (
    "batch_id bigint, bucket int, padded_length int, doc_ids array<bigint>, starts array<bigint>, "
    "lengths array<bigint>, input_ids array<array<int>>"
)

# Target number of sequences per hash cell. The number of cells is capped so their counts can be broadcast.
_SEQUENCES_PER_CELL = 32
_MAX_CELLS = 1 << 20
_TOKENS_PER_TASK = 1 << 26


@dataclass(frozen=True)
class PackingSettings:
    """Settings for length bucketing and batching.

    Attributes:
        max_length: the maximum sequence length.
        n_buckets: the maximum number of distinct padded lengths.
        batch_tokens: the maximum number of tokens per batch, including padding.
        shuffle_key: the seed that determines the order of sequences within a bucket.
    """

    max_length: int = 2_048
    n_buckets: int = 16
    batch_tokens: int = 65_536
    shuffle_key: int = 42

    def __post_init__(self) -> None:
        require_positive(max_length=self.max_length, n_buckets=self.n_buckets)
        if self.batch_tokens < self.max_length:
            raise ValueError("a batch must hold the longest sequence")


def optimal_boundaries(histogram: Mapping[int, int], n_buckets: int) -> list[int]:
    """Return up to ``n_buckets`` padded lengths that minimize total padding for the length histogram."""
    lengths = np.array(sorted(histogram), np.int64)
    cum_counts = np.cumsum([0, *(histogram[length] for length in lengths)])
    # cost[j] is the minimum padded token count for the j shortest lengths, using the buckets allowed so far.
    cost = cum_counts * np.append(0, lengths)
    splits_by_bucket = [np.zeros(len(cum_counts), np.int64)]
    for _ in range(1, min(n_buckets, len(lengths))):
        prev_cost = cost
        cost = cost.copy()
        splits = np.zeros(len(cum_counts), np.int64)
        # Divide and conquer: the optimal last split is non-decreasing in j, so solving the midpoint bounds both halves.
        pending_ranges = [(1, len(lengths), 0, len(lengths) - 1)]
        while pending_ranges:
            low, high, min_split, max_split = pending_ranges.pop()
            if low <= high:
                j = (low + high) // 2
                candidates = slice(min_split, min(max_split + 1, j))
                costs = prev_cost[candidates] + lengths[j - 1] * (
                    cum_counts[j] - cum_counts[candidates]
                )
                cost[j], splits[j] = costs.min(), min_split + costs.argmin()
                pending_ranges += (low, j - 1, min_split, splits[j]), (
                    j + 1,
                    high,
                    splits[j],
                    max_split,
                )
        splits_by_bucket.append(splits)

    boundaries, j = [], len(lengths)
    while j:
        boundaries.append(int(lengths[j - 1]))
        j = splits_by_bucket.pop()[j]
    return boundaries[::-1]


def pack_batches(
    documents: DataFrame,
    tokenizer: Tokenizer,
    settings: PackingSettings = PackingSettings(),
    pad_token_id: int | None = None,
) -> DataFrame:
    """Return one row per batch, with ``input_ids`` padded to ``padded_length``. The pad token defaults to EOS.

    ``doc_ids``, ``starts`` and ``lengths`` give each sequence's document, token offset and token count. Batch ids
    are consecutive from 0, and only the last batch of a ``bucket`` may be partial.

    EOS is appended to every document, so an empty text produces a one-token sequence. A null text produces no
    sequences and a long text produces several. Duplicate rows and null ids are packed like any other row, with
    duplicates spread across batches. Ties between boundaries are broken in favour of the shorter ones. Empty input
    returns no rows, and other columns are ignored.
    """
    spark = documents.sparkSession
    token_dtype = np.uint16 if tokenizer.vocab_size <= 1 << 16 else np.int32
    configure_executors(spark)
    texts = documents.where(F.isnotnull("text")).select(
        as_long("doc_id").alias("doc_id"), "text"
    )
    encoded = tokenizer.encode(texts.withColumn("text_id", F.xxhash64("text")))
    sequences = _with_copy_numbers(
        stage(
            _split_into_sequences(
                encoded, tokenizer.eos_token_id, settings.max_length, token_dtype
            )
        )
    )

    histogram = dict(sequences.groupBy("n_tokens").count().collect())
    bucket_rows, n_batches = _buckets_by_length(histogram, settings)
    schema = "n_tokens bigint, bucket int, padded_length int, batch_size int, first_batch bigint"
    bucketed = sequences.join(
        F.broadcast(create_literal_df(spark, bucket_rows, schema)), "n_tokens"
    )
    n_cells = (
        min(sum(histogram.values()) // _SEQUENCES_PER_CELL, _MAX_CELLS // 2)
        // settings.n_buckets
    )
    batched = _assign_batch_ids(
        bucketed, max(n_cells.bit_length(), 1), n_batches, settings
    )
    return _collate(
        batched,
        token_dtype,
        tokenizer.eos_token_id if pad_token_id is None else pad_token_id,
    )


def _split_into_sequences(
    encoded: DataFrame, eos: int, max_length: int, token_dtype: type
) -> DataFrame:
    """Append EOS to each document's ``ids`` and split them into ``tokens``, packed as ``token_dtype`` bytes."""

    # Use the same UDF type as the tokenizer so both run in one Python worker and the ids never pass through the JVM.
    @F.arrow_udf("binary")
    def serialize_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            lengths = pc.list_value_length(ids).to_numpy()
            values = ids.flatten().cast(pa.from_numpy_dtype(token_dtype))
            tokens = np.insert(values.to_numpy(), np.cumsum(lengths), eos)
            buffers = [
                None,
                *map(
                    pa.py_buffer,
                    (lengths_to_offsets(lengths + 1) * tokens.itemsize, tokens),
                ),
            ]
            yield pa.Array.from_buffers(pa.large_binary(), len(ids), buffers).cast(
                pa.binary()
            )

    itemsize = np.dtype(token_dtype).itemsize
    doc_keys = ["doc_id", "text_id"]
    return (
        encoded.select(*doc_keys, serialize_tokens("ids").alias("whole"))
        .selectExpr(
            "*",
            f"explode_outer(sequence(0L, length(whole) DIV {itemsize} - 1, {max_length}L)) AS start",
        )
        .selectExpr(
            *doc_keys,
            "start",
            f"substring(whole, int({itemsize} * start + 1), {itemsize * max_length}) AS tokens",
        )
        .withColumn("n_tokens", div(F.length("tokens"), itemsize))
    )


def _with_copy_numbers(sequences: DataFrame) -> DataFrame:
    """Add a ``copy`` index that salts the sequences of duplicate rows, so heavy duplication does not cause skew."""
    key = F.xxhash64("doc_id", "text_id")
    duplicate_keys = stage(
        sequences.where("start = 0")
        .groupBy(key.alias("key"))
        .count()
        .where("count > 1")
        .select("key")
    )
    if duplicate_keys.isEmpty():
        return sequences.withColumn("copy", as_long(0))
    flagged = mark_probable_matches(sequences, key, duplicate_keys, "repeated")
    copies = explode_range(
        stage(flagged.where("repeated").groupBy(*sequences.columns).count()),
        0,
        "count",
        "copy",
    )
    return (
        flagged.where("NOT repeated")
        .select(*sequences.columns, as_long(0).alias("copy"))
        .union(copies.drop("count"))
    )


def _assign_batch_ids(
    sequences: DataFrame, cell_bits: int, n_batches: int, settings: PackingSettings
) -> DataFrame:
    """Add ``batch_id`` and repartition so that each partition holds consecutive batches in order.

    A hash cell that spans two partitions is replicated to both, and each keeps only the rows of its own batches.
    """
    sequence_keys = ["doc_id", "text_id", "start", "copy"]
    hashed = sequences.withColumn(
        "draw", F.xxhash64(F.lit(settings.shuffle_key), *sequence_keys)
    )
    hashed = hashed.withColumn("cell", F.shiftright("draw", 64 - cell_bits))
    running_count = F.sum("count").over(Window.partitionBy("bucket").orderBy("cell"))
    cell_offsets = (
        hashed.groupBy("bucket", "cell")
        .count()
        .withColumn("earlier", running_count - F.col("count"))
    )

    n_tasks = max(
        parallelism(sequences.sparkSession),
        n_batches * settings.batch_tokens // _TOKENS_PER_TASK,
    )
    batches_per_task = n_batches // n_tasks + 1

    def get_batch_id(position: Column) -> Column:
        return F.col("first_batch") + div(F.col("earlier") + position, "batch_size")

    task_bounds = (
        div(get_batch_id(position), batches_per_task).cast("int")
        for position in (F.lit(0), F.col("count") - 1)
    )
    replicated = hashed.join(F.broadcast(cell_offsets), ["bucket", "cell"]).withColumn(
        "task", F.explode(F.sequence(*task_bounds))
    )
    cell_keys = ["task", "bucket", "cell"]
    sort_keys = ["draw", *sequence_keys]
    batch_id = get_batch_id(
        F.row_number().over(Window.partitionBy(*cell_keys).orderBy(*sort_keys)) - 1
    )
    batched = replicated.repartitionById(n_tasks, "task").withColumn(
        "batch_id", batch_id
    )
    return batched.where(
        div("batch_id", batches_per_task) == F.col("task")
    ).sortWithinPartitions(*cell_keys, *sort_keys)


def _collate(sequences: DataFrame, token_dtype: type, pad_token_id: int) -> DataFrame:
    schema = arrow_schema(BATCH_SCHEMA)

    def collate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, chunks in groupby(
            split_batches_by_key(batches, "batch_id"), itemgetter(0)
        ):
            rows = (
                pa.Table.from_batches(map(itemgetter(1), chunks))
                .combine_chunks()
                .to_batches()[0]
            )
            padded_length = rows["padded_length"][0].as_py()
            ids = np.full((len(rows), padded_length), pad_token_id, np.int32)
            token_mask = np.arange(padded_length) < rows["n_tokens"].to_numpy()[:, None]
            ids[token_mask] = np.frombuffer(
                b"".join(rows["tokens"].to_pylist()), token_dtype
            )
            input_ids = pa.ListArray.from_arrays(
                np.arange(0, ids.size + 1, padded_length), ids.ravel()
            )
            sequence_cols = (rows["doc_id"], rows["start"], rows["n_tokens"], input_ids)
            batch_cols = (
                rows[name][:1] for name in ("batch_id", "bucket", "padded_length")
            )
            yield pa.record_batch(
                [
                    *batch_cols,
                    *(
                        pa.ListArray.from_arrays([0, len(rows)], col)
                        for col in sequence_cols
                    ),
                ],
                schema,
            )

    required_cols = [
        "batch_id",
        "bucket",
        "padded_length",
        "doc_id",
        "start",
        "n_tokens",
        "tokens",
    ]
    return sequences.select(*required_cols).mapInArrow(collate_partition, BATCH_SCHEMA)


def _buckets_by_length(
    histogram: Mapping[int, int], settings: PackingSettings
) -> tuple[list[dict], int]:
    """Return lookup rows mapping each sequence length to its bucket and batch shape, and the total batch count."""
    rows, first_batch, prev_boundary = [], 0, 0
    for bucket, boundary in enumerate(
        optimal_boundaries(histogram, settings.n_buckets)
    ):
        lengths = [length for length in histogram if prev_boundary < length <= boundary]
        batch_size = settings.batch_tokens // boundary
        bucket_spec = {
            "bucket": bucket,
            "padded_length": boundary,
            "batch_size": batch_size,
            "first_batch": first_batch,
        }
        rows += [{"n_tokens": length, **bucket_spec} for length in lengths]
        first_batch, prev_boundary = (
            first_batch - (-sum(map(histogram.get, lengths)) // batch_size),
            boundary,
        )
    return rows, first_batch
