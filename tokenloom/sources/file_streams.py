"""Token streams backed by shard files, reading only the requested token ranges."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Accumulator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokenloom.functions.arithmetic import as_long
from tokenloom.operators.blocks import (
    BLOCK_TOKENS,
    SHARD_KEY,
    IndexedStreams,
    shard_index,
)
from tokenloom.scratch import checkpoint
from tokenloom.session import parallelism
from tokenloom.sources import filesystem, npy
from tokenloom.sources.file_tasks import extend_schema
from tokenloom.sources.shard_reader import (
    RANGE_TOKENS,
    open_shard,
    read_blocks,
    read_values,
)

# Pieces within this gap are coalesced into one read. Tuned for disks; object store latency justifies a larger gap.
MAX_GAP_TOKENS = 1_024
# Concurrent requests per task to remote storage. A sample is only a few kilobytes, so reads are latency-bound.
REMOTE_REQUESTS = 16

_PIECES_PER_READ = RANGE_TOKENS // BLOCK_TOKENS


class FileStreams(IndexedStreams):
    """Token streams stored in shard files, with offsets derived from the token counts in the file headers.

    Requested pieces are range-partitioned and sorted by file and offset, so neither a large file nor a hot range
    requested by many runs causes task skew. Token data is never shuffled to join it to the pieces.

    Args:
        layouts: materialized rows for valid files, with the shard key, ``path`` and the ``read_layouts`` columns.
        max_gap: the maximum number of extra tokens to read in order to coalesce two pieces into one read.

    Attributes:
        bytes_read: accumulator for the number of bytes that ``read`` has fetched from storage.
    """

    def __init__(
        self,
        layouts: DataFrame,
        max_gap: int = MAX_GAP_TOKENS,
        bytes_read: Accumulator | None = None,
    ):
        address = F.struct("path", F.struct(*npy.Layout._fields).alias("layout"))
        shards = shard_index(
            layouts.select(*SHARD_KEY, "n_tokens", address.alias("_address"))
        )
        super().__init__(read_blocks(layouts, SHARD_KEY), checkpoint(shards))
        self._layouts, self._max_gap = layouts, max_gap
        self.bytes_read = bytes_read or layouts.sparkSession.sparkContext.accumulator(0)

    def where(self, datasets: Column) -> FileStreams:
        return FileStreams(
            self._layouts.where(datasets), self._max_gap, self.bytes_read
        )

    def _fetch(self, pieces: DataFrame) -> DataFrame:
        max_gap = self._max_gap
        bytes_read = self.bytes_read
        metadata_df = pieces.drop("_address")
        metadata_cols = metadata_df.columns
        sort_cols = [*SHARD_KEY, "_first"]

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in _split_batches_by_file(batches):
                address = batch["_address"][0].as_py()
                starts = batch["_first"]
                lengths = batch["n_tokens"]
                layout = npy.Layout(**address["layout"])
                ids, n_bytes = read_pieces(
                    address["path"],
                    layout,
                    starts.to_numpy(),
                    lengths.to_numpy(),
                    max_gap,
                )
                bytes_read.add(n_bytes)
                yield batch.select(metadata_cols).append_column("ids", ids)

        return (
            pieces.withColumn(
                "_first", as_long("block_no") * BLOCK_TOKENS + F.col("span_offset")
            )
            .repartitionByRange(
                parallelism(pieces.sparkSession), *sort_cols, F.xxhash64(*metadata_cols)
            )
            .sortWithinPartitions(*sort_cols)
            .mapInArrow(read_partition, extend_schema(metadata_df, "ids array<int>"))
        )


def read_pieces(
    path: str,
    layout: npy.Layout,
    firsts: np.ndarray,
    lengths: np.ndarray,
    max_gap: int = MAX_GAP_TOKENS,
) -> tuple[pa.ListArray, int]:
    """Read pieces of one file and return their token ids and the number of bytes read.

    Pieces must be sorted by start offset (``firsts``) and may overlap.
    """
    running_max_end = np.maximum.accumulate(firsts + lengths)
    is_range_start = np.append(True, firsts[1:] > running_max_end[:-1] + max_gap)
    starts = firsts[is_range_start]
    ends = running_max_end[np.roll(is_range_start, -1)]
    with open_shard(path, layout) as file, ThreadPoolExecutor(REMOTE_REQUESTS) as pool:
        map_fn = pool.map if filesystem.is_remote(path) else map
        values = np.concatenate(
            list(
                map_fn(
                    partial(read_values, file, layout), starts.tolist(), ends.tolist()
                )
            )
        )

    skipped_tokens = (ends - np.cumsum(ends - starts))[np.cumsum(is_range_start) - 1]
    offsets = np.append(0, np.cumsum(lengths))
    ids = values[
        np.arange(offsets[-1])
        + np.repeat(firsts - skipped_tokens - offsets[:-1], lengths)
    ]
    if not npy.are_token_ids(ids):
        raise ValueError(f"{path} holds an id outside [0, 2^31)")
    return pa.ListArray.from_arrays(offsets, ids.astype(np.int32)), values.nbytes


def _split_batches_by_file(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split batches at file boundaries and limit each slice to ``_PIECES_PER_READ`` rows."""
    for batch in batches:
        file_ends = pc.run_end_encode(
            batch["_address"].field("path")
        ).run_ends.to_pylist()
        boundaries = sorted({*file_ends, *range(0, len(batch), _PIECES_PER_READ)})
        yield from (batch[start:end] for start, end in pairwise(boundaries))
