"""Write long sequences of samples so that a trainer can read them in order.

A sequence is split into numbered segments with a bounded token count. The output is partitioned by segment
number, and each segment is a contiguous, sorted run of rows in one file. Unlike a global sort, this needs no
sampling pass over the tokens, and it balances tasks by token count rather than row count, which matters
because row lengths vary by 100x.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokenloom.functions.arithmetic import div
from tokenloom.functions.token_arrays import concatenate
from tokenloom.operators.blocks import TokenStreams
from tokenloom.operators.samples import shift_labels
from tokenloom.operators.shuffle import Order, hash_order, shuffled_positions
from tokenloom.operators.spans import sample_ranges
from tokenloom.session import parallelism
from tokenloom.settings import SHUFFLE_KEY
from tokenloom.sources.tables import write_table

SEGMENTS_PER_TASK = 16
MIN_SEGMENT_TOKENS = 1 << 18
MAX_SEGMENT_TOKENS = 1 << 26


def with_segment(df: DataFrame, token_offset: Column, output_tokens: int) -> DataFrame:
    """Add a ``segment`` column based on each row's token offset in its sequence and the total output size."""
    target_size = output_tokens // (SEGMENTS_PER_TASK * parallelism(df.sparkSession))
    return df.withColumn(
        "segment",
        div(
            token_offset, min(max(target_size, MIN_SEGMENT_TOKENS), MAX_SEGMENT_TOKENS)
        ),
    )


def write_segments(
    df: DataFrame, path: str, order: Sequence[str], folders: Sequence[str] = ()
) -> DataFrame:
    """Write a DataFrame already partitioned by sequence and ``segment``, and return the written rows."""
    folders = [*folders, "segment"]
    return write_table(df.sortWithinPartitions(*folders, *order), path, folders).drop(
        "segment"
    )


def write_shuffled(
    streams: TokenStreams,
    sequence_length: int,
    output: str,
    shuffle_key: int = SHUFFLE_KEY,
    order: Order = hash_order,
) -> DataFrame:
    """Write every dataset as shuffled pairs of ``input_ids`` and ``label_ids``, segmented by ``position``."""
    sample_length = sequence_length + 1
    stored_tokens = streams.lengths.agg(F.zeroifnull(F.sum("stream_tokens"))).first()[0]
    positions = shuffled_positions(streams, sequence_length, shuffle_key, order)
    ranges = sample_ranges(
        with_segment(positions, F.col("position") * sample_length, stored_tokens),
        sample_length,
    )
    samples = (
        streams.read(ranges, keep=["segment", "position", "sample_id"])
        .repartition(parallelism(ranges.sparkSession), "dataset_id", "segment")
        .groupBy("dataset_id", "segment", "position", "sample_id")
        .agg(concatenate("start").alias("ids"))
    )
    return write_segments(shift_labels(samples), output, ["dataset_id", "position"])
