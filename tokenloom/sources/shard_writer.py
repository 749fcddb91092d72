"""Write token spans to shard files."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass
from itertools import groupby, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from tokenloom.scratch import checkpoint
from tokenloom.session import parallelism, ship_package, use_small_arrow_batches
from tokenloom.sources import filesystem, npy
from tokenloom.sources.file_tasks import extend_schema

WRITE_RESULT_FIELDS = "path string, n_tokens bigint, id_sum bigint, checksum bigint, size_bytes bigint, file_md5 string"
_WRITE_RESULTS_PER_BATCH = 1_024


@dataclass
class RunningChecksum:
    """Incrementally computes the count, sum and checksum of a sequence of token ids.

    ``checksum`` is the sum of each id times its 1-based position. It wraps at 64 bits, which a production-size
    shard overflows.
    """

    n_tokens: int = 0
    id_sum: int = 0
    checksum: int = 0

    def add(self, ids: np.ndarray) -> None:
        values = ids.astype(np.int64)
        positions = np.arange(self.n_tokens + 1, self.n_tokens + len(ids) + 1)
        self.checksum = (
            self.checksum + int(values @ positions) + 2**63
        ) % 2**64 - 2**63
        self.id_sum += int(values.sum())
        self.n_tokens += len(ids)


def write_shard_files(
    pieces_df: DataFrame, keys: Sequence[str], path: Column, length: Column
) -> DataFrame:
    """Write one file per distinct value of ``keys`` and return a write result for each.

    Spark sorts each file's pieces by ``start``, spilling if needed, and a task streams their ``ids`` to
    storage, so a full shard is never held in memory. Task retries are idempotent: they write the same bytes.

    Args:
        pieces_df: token spans already split at file boundaries.
        keys: the columns that uniquely identify a file.
        path: the output file path for each piece.
        length: the number of tokens in that file, needed up front for the header. If the pieces do not add
            up to it, the job fails and the file is not published.

    Returns:
        ``keys`` and the ``WRITE_RESULT_FIELDS``. All files are published before the function returns.
    """
    sorted_df = partition_and_sort_pieces(pieces_df, keys, path, length)
    schema = extend_schema(sorted_df.select(*keys), WRITE_RESULT_FIELDS)
    arrow_schema = to_arrow_schema(schema)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        write_results = write_files(batches)
        while rows := list(islice(write_results, _WRITE_RESULTS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    with use_small_arrow_batches(pieces_df.sparkSession):
        return checkpoint(sorted_df.mapInArrow(write_partition, schema))


def partition_and_sort_pieces(
    pieces_df: DataFrame, keys: Sequence[str], path: Column, length: Column
) -> DataFrame:
    """Partition pieces by file and sort them for ``write_files``. See ``write_shard_files`` for the arguments."""
    ship_package(pieces_df.sparkSession)
    return (
        pieces_df.repartition(parallelism(pieces_df.sparkSession), *keys)
        .sortWithinPartitions(*keys, "start")
        .select(
            *keys, path.alias("path"), length.cast("bigint").alias("n_tokens"), "ids"
        )
    )


def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Write the files of one partition, yielding a write result for each."""
    parts_by_file = groupby(_iter_file_parts(batches), key=lambda part: part[0])
    return (
        _write_file(metadata, (ids for _, ids in parts))
        for metadata, parts in parts_by_file
    )


def _iter_file_parts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, np.ndarray]]:
    """Split each batch where the path changes, yielding each file's metadata and its ids in that batch."""
    for batch in batches:
        boundaries = [0, *pc.run_end_encode(batch["path"]).run_ends.to_pylist()]
        metadata_rows = batch.drop_columns("ids").take(boundaries[:-1]).to_pylist()
        for metadata, (start, end) in zip(
            metadata_rows, pairwise(boundaries), strict=True
        ):
            yield metadata, batch["ids"][start:end].flatten().to_numpy()


def _write_file(metadata: dict, parts: Iterable[np.ndarray]) -> dict:
    header = npy.header(metadata["n_tokens"])
    digest = hashlib.md5(header, usedforsecurity=False)
    checksum = RunningChecksum()
    with filesystem.publish(metadata["path"]) as stream:
        stream.write(header)
        for ids in parts:
            if not npy.are_token_ids(ids):
                raise ValueError(
                    f"{metadata['path']} would hold an id outside [0, 2^31)"
                )
            values = ids.astype(npy.OUTPUT_DTYPE)
            stream.write(values)
            digest.update(values)
            checksum.add(ids)
        if checksum.n_tokens != metadata["n_tokens"]:
            raise ValueError(
                f"{metadata['path']} needs {metadata['n_tokens']} tokens but got {checksum.n_tokens}"
            )
        size_bytes = stream.tell()
    return (
        metadata
        | asdict(checksum)
        | {"size_bytes": size_bytes, "file_md5": digest.hexdigest()}
    )
