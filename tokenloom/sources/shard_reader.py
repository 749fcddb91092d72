"""Read shard files from storage or from a binary column."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokenloom.operators.blocks import BLOCK_TOKENS
from tokenloom.session import ship_package
from tokenloom.sources import filesystem, npy
from tokenloom.sources.file_tasks import (
    extend_schema,
    flat_map_files,
    repartition_files,
)
from tokenloom.sources.shard_writer import RunningChecksum

# Tokens per read range. A production-size shard is split across about 25 tasks.
RANGE_TOKENS = 4_096 * BLOCK_TOKENS

_BLOCK_FIELDS = "block_no int, ids array<int>"
_VALIDATION_FIELDS = "content binary, status string, n_tokens bigint"


def file_layout(path: str) -> npy.Layout:
    """Parse a file's layout from its header without reading any tokens."""
    mtime_ns = _get_mtime_ns(path)
    with filesystem.open_file(path) as file:
        header = file.read(npy.OUTPUT_HEADER_BYTES)
        if (remaining_bytes := npy.parse_header_size(header) - len(header)) > 0:
            header += file.read(remaining_bytes)
        return npy.read_layout(header, file.size())._replace(written_ns=mtime_ns)


@contextmanager
def open_shard(path: str, layout: npy.Layout) -> Iterator[pa.NativeFile]:
    """Open a shard, and raise on exit if it has been modified since ``layout`` was read.

    Regenerating a folder produces shards with the same names and sizes, so without this check a job could
    silently mix tokens from two corpora.
    """
    with filesystem.open_file(path) as file:
        try:
            yield file
        finally:
            if _get_mtime_ns(path) != layout.written_ns:
                raise ValueError(f"{path} has changed since its folder was opened")


def read_values(
    file: pa.NativeFile, layout: npy.Layout, first: int, end: int
) -> np.ndarray:
    """Read the values in the index range ``[first, end)`` from an open file."""
    item_size = np.dtype(layout.dtype).itemsize
    content = file.read_at(
        (end - first) * item_size, layout.data_offset + first * item_size
    )
    return np.frombuffer(content, layout.dtype, end - first)


def read_layouts(files_df: DataFrame, check_ids: bool = False) -> DataFrame:
    """Add the ``npy.Layout`` fields parsed from the header of the file at each row's ``path``.

    If ``check_ids`` is set, also scan the values and mark a file as ``bad_id`` if any is outside [0, 2^31).
    """

    def inspect_file(row: dict) -> Iterator[dict]:
        layout = file_layout(row["path"])
        if check_ids and layout.status == "ok":
            if not all(map(npy.are_token_ids, _iter_ranges(row["path"], layout))):
                layout = npy.Layout("bad_id")
        yield layout._asdict()

    layout_fields = "status string, dtype string, n_tokens bigint, data_offset bigint, written_ns bigint"
    return flat_map_files(repartition_files(files_df), inspect_file, layout_fields)


def read_blocks(layouts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Read the tokens of the valid files in ``layouts_df`` as ``(*keys, block_no, ids)`` rows.

    Large files are split into ranges that are read in parallel. An empty file produces one empty block.
    """
    ship_package(layouts_df.sparkSession)
    last_token_index = F.greatest(F.col("n_tokens") - 1, F.lit(0))
    ranges_df = layouts_df.where("status = 'ok'").select(
        *keys,
        F.struct("path", F.struct(*npy.Layout._fields).alias("layout")).alias("file"),
        F.explode(F.sequence(F.lit(0), last_token_index, F.lit(RANGE_TOKENS))).alias(
            "first"
        ),
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, row in enumerate(batch.to_pylist()):
                file, first = row["file"], row["first"]
                values = _read_range(file["path"], npy.Layout(**file["layout"]), first)
                if not npy.are_token_ids(values):
                    raise ValueError(f"{file['path']} holds an id outside [0, 2^31)")
                yield _to_block_batch(
                    batch.select(list(keys)).slice(row_index, 1),
                    [values],
                    first // BLOCK_TOKENS,
                )

    schema = extend_schema(layouts_df.select(*keys), _BLOCK_FIELDS)
    return repartition_files(ranges_df).mapInArrow(read_partition, schema)


def compute_file_checksums(files_df: DataFrame) -> DataFrame:
    """Add ``n_tokens``, ``id_sum`` and ``checksum``, computed from the stored shard at each row's ``path``."""

    def compute_checksum(row: dict) -> Iterator[dict]:
        layout = file_layout(row["path"])
        checksum = RunningChecksum()
        if layout.status != "ok":
            raise ValueError(f"{row['path']} is damaged: {layout.status}")
        for values in _iter_ranges(row["path"], layout):
            checksum.add(values)
        yield asdict(checksum)

    return flat_map_files(
        repartition_files(files_df),
        compute_checksum,
        "n_tokens bigint, id_sum bigint, checksum bigint",
    )


def decode_contents(
    files_df: DataFrame, refusal: Column | None = None, with_blocks: bool = True
) -> DataFrame:
    """Decode the file in each row's binary ``content`` into rows of ``block_no`` and ``ids``.

    Adds the file's ``status`` and, if that is ``ok``, its ``n_tokens``. Every file has a block 0. For an
    invalid file, that block is empty and retains ``content`` so the file can be quarantined.

    Args:
        refusal: a rejection status for files to reject without decoding; null for the files to decode.
        with_blocks: if false, each file is still validated but produces one row without ``block_no`` and ``ids``.
            This is needed because Spark cannot push column pruning into a Python UDF.
    """
    ship_package(files_df.sparkSession)
    metadata_df = files_df.drop("content")
    metadata_columns = metadata_df.columns

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            statuses, id_arrays = zip(
                *map(_decode, batch["content"], batch["refusal"].to_pylist()),
                strict=True,
            )
            is_valid = np.array(statuses) == "ok"
            validated_batch = (
                batch.select(metadata_columns)
                .append_column("content", pc.if_else(is_valid, None, batch["content"]))
                .append_column("status", pa.array(statuses, batch["refusal"].type))
                .append_column(
                    "n_tokens",
                    pa.array(np.array(list(map(len, id_arrays))), mask=~is_valid),
                )
            )
            output_batch = (
                _to_block_batch(validated_batch, id_arrays)
                if with_blocks
                else validated_batch
            )
            yield from pa.table(output_batch).to_batches(RANGE_TOKENS // BLOCK_TOKENS)

    schema = extend_schema(
        metadata_df,
        f"{_VALIDATION_FIELDS}, {_BLOCK_FIELDS}" if with_blocks else _VALIDATION_FIELDS,
    )
    return files_df.withColumn("refusal", F.lit(refusal).cast("string")).mapInArrow(
        decode_partition, schema
    )


def _decode(content: pa.BinaryScalar, refusal: str | None) -> tuple[str, np.ndarray]:
    data = content.as_buffer()
    empty_ids = np.empty(0, np.int32)
    layout = npy.read_layout(bytes(memoryview(data)[: npy.MAX_HEADER_BYTES]), len(data))
    if refusal or layout.status != "ok":
        return refusal or layout.status, empty_ids
    values = np.frombuffer(data, layout.dtype, layout.n_tokens, layout.data_offset)
    return ("ok", values) if npy.are_token_ids(values) else ("bad_id", empty_ids)


def _to_block_batch(
    batch: pa.RecordBatch, id_arrays: Sequence[np.ndarray], first_block: int = 0
) -> pa.RecordBatch:
    """Explode each row into one row per block of its id array. An empty array produces one empty block."""
    lengths = np.array(list(map(len, id_arrays)))
    n_blocks = np.maximum(1, -(-lengths // BLOCK_TOKENS))
    row_indices = np.repeat(np.arange(len(id_arrays)), n_blocks)
    block_numbers = np.concatenate(list(map(np.arange, n_blocks)))
    offsets = (np.cumsum(lengths) - lengths)[row_indices] + block_numbers * BLOCK_TOKENS
    ids = pa.ListArray.from_arrays(
        np.append(offsets, lengths.sum()), np.concatenate(id_arrays, dtype=np.int32)
    )
    block_batch = batch.take(row_indices).append_column(
        "block_no", pa.array(first_block + block_numbers, pa.int32())
    )
    return block_batch.append_column("ids", ids)


def _get_mtime_ns(path: str) -> int | None:
    info = filesystem.describe(path)
    return info and info.mtime_ns


def _read_range(path: str, layout: npy.Layout, first: int) -> np.ndarray:
    with open_shard(path, layout) as file:
        return read_values(
            file, layout, first, min(first + RANGE_TOKENS, layout.n_tokens)
        )


def _iter_ranges(path: str, layout: npy.Layout) -> Iterator[np.ndarray]:
    return (
        _read_range(path, layout, first)
        for first in range(0, layout.n_tokens, RANGE_TOKENS)
    )
