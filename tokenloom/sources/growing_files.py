"""A streaming source and a tail reader for files that are still being appended to.

Spark's file source ingests each file only once, when it appears. This source tracks a byte offset per file instead,
so planning a micro-batch takes one listing, and its tasks read only the appended bytes.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator
from fnmatch import fnmatchcase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from tokenloom.session import register_source
from tokenloom.settings import require_positive
from tokenloom.sources import filesystem

CHUNK_BYTES = 16 << 20

_FILES_PER_TASK = 64
_INITIAL_TAIL_BYTES = 4_096


class Chunk(NamedTuple):
    """The byte range ``[start, end)`` of a file."""

    path: str
    start: int
    end: int


class GrowingFilesDataSource(DataSource):
    """Data source for the ``growing_files`` format; see ``read_appended``."""

    @classmethod
    def name(cls) -> str:
        return "growing_files"

    def schema(self) -> str:
        return "path string, chunk_start bigint, place bigint, byte_offset bigint, content binary, ended boolean"

    def streamReader(self, schema: object) -> AppendStreamReader:
        return AppendStreamReader(
            self.options["path"],
            self.options["pathGlobFilter"],
            int(self.options["chunkBytes"]),
        )


class AppendStreamReader(DataSourceStreamReader):
    """Stream reader whose offsets record every file's size, so a replayed micro-batch reads the same bytes."""

    def __init__(self, folder: str, pattern: str, chunk_bytes: int):
        self._folder = folder
        self._pattern = pattern
        self._chunk_bytes = chunk_bytes

    def initialOffset(self) -> dict[str, int]:
        return {}

    def latestOffset(self) -> dict[str, int]:
        sizes = sorted(filesystem.list_file_sizes(self._folder).items())
        return {
            path: size
            for path, size in sizes
            if fnmatchcase(posixpath.basename(path), self._pattern)
        }

    def partitions(
        self, start: dict[str, int], end: dict[str, int]
    ) -> list[InputPartition]:
        """Plan input partitions, splitting large appends across tasks and packing small ones together."""
        tasks, remaining_bytes = [[]], self._chunk_bytes
        for path, size in end.items():
            prev_size = start.get(path, 0)
            for offset in range(
                prev_size if prev_size <= size else 0, size, self._chunk_bytes
            ):
                length = min(self._chunk_bytes, size - offset)
                if length > remaining_bytes or len(tasks[-1]) == _FILES_PER_TASK:
                    tasks.append([])
                    remaining_bytes = self._chunk_bytes
                tasks[-1].append(Chunk(path, offset, offset + length))
                remaining_bytes -= length
        return list(map(InputPartition, tasks))

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        for path, start, end in partition.value:
            if filesystem.describe(
                f"{self._folder}/{path}"
            ):  # The file may have been deleted since it was listed.
                with filesystem.open_file(f"{self._folder}/{path}") as file:
                    content = file.read_at(end - start, start)
                if content:
                    yield _split_lines(path, start, content)


def read_appended(
    spark: SparkSession, folder: str, pattern: str = "*", chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Stream the bytes appended to files at any depth under a folder. The folder need not exist yet.

    New bytes are read in chunks, which may start or end mid-line or mid-character. Each row holds the ``content``
    from ``byte_offset`` to the next LF if ``ended`` is true, and to the end of its chunk otherwise. ``place`` is the
    zero-based row index within the chunk at ``chunk_start``, and ``path`` is relative to the folder. A file that has
    shrunk is treated as rewritten and is read again from the beginning.

    Args:
        pattern: glob pattern for the file names to follow.
    """
    require_positive(chunk_bytes=chunk_bytes)
    reader = spark.readStream.format(register_source(spark, GrowingFilesDataSource))
    return reader.options(pathGlobFilter=pattern, chunkBytes=chunk_bytes).load(
        filesystem.qualify_path(spark, folder)
    )


def read_last_lines(file: pa.NativeFile, n_lines: int) -> list[str]:
    """Return the last lines of an open file, including an unterminated one, reading backwards in doubling steps."""
    tail, offset = b"", file.size()
    while offset and tail.count(b"\n", 0, -1) < n_lines:
        length = min(offset, max(len(tail), _INITIAL_TAIL_BYTES))
        offset -= length
        tail = file.read_at(length, offset) + tail
    lines = tail.removesuffix(b"\n").split(b"\n")[-n_lines:] if tail else []
    return [line.decode(errors="replace") for line in lines]


def _split_lines(path: str, start: int, content: bytes) -> pa.RecordBatch:
    lines = pc.split_pattern(pa.array([content.removesuffix(b"\n")]), b"\n").flatten()
    line_sizes = pc.binary_length(lines).to_numpy().astype(np.int64) + 1
    n_lines = len(lines)
    line_ends = np.cumsum(line_sizes)
    columns = {
        "path": pa.repeat(path, n_lines),
        "chunk_start": np.full(n_lines, start),
        "place": np.arange(n_lines),
        "byte_offset": start + line_ends - line_sizes,
        "content": lines,
        "ended": line_ends <= len(content),
    }
    return pa.record_batch(columns)
