"""The ``token_shards`` Spark data source for a folder of shard files, with filter pushdown and a job-level commit."""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, datasource
from pyspark.sql import functions as F

from tokenloom.functions.arithmetic import as_long
from tokenloom.functions.paths import SHARD_SUFFIX, shard_name
from tokenloom.operators.blocks import BLOCK_TOKENS
from tokenloom.operators.shards import cut_shards
from tokenloom.scratch import stage
from tokenloom.session import overridden, register_source
from tokenloom.settings import (
    MANIFEST_NAME,
    PRODUCTION_SHARD_TOKENS,
    SHARD_PREFIX,
    require_positive,
)
from tokenloom.sources import commits, filesystem, npy
from tokenloom.sources.manifests import write_manifest
from tokenloom.sources.shard_reader import (
    RANGE_TOKENS,
    file_layout,
    open_shard,
    read_values,
)
from tokenloom.sources.shard_writer import partition_and_sort_pieces, write_files

PUSHDOWN_SETTING = "spark.sql.python.filterPushdown.enabled"

_HEADER_THREADS = 32
# Inclusive (lower, upper) integer bounds for each filter type, as offsets from the filter's value.
_BOUNDS = {
    datasource.EqualTo: (0, 0),
    datasource.GreaterThan: (1, math.inf),
    datasource.GreaterThanOrEqual: (0, math.inf),
    datasource.LessThan: (-math.inf, -1),
    datasource.LessThanOrEqual: (-math.inf, 0),
}


class TokenShardsDataSource(datasource.DataSource):
    """Data source with one row per block, covering positions ``[start, stop)`` of the token stream."""

    @classmethod
    def name(cls) -> str:
        return "token_shards"

    def schema(self) -> str:
        return (
            "shard_no bigint, block_no int, start bigint, stop bigint, ids array<int>"
        )

    def reader(self, schema: object) -> ShardReader:
        reader_class = (
            PushdownShardReader if self.options.get("pruned") == "true" else ShardReader
        )
        return reader_class(
            self.options["path"], self.options.get("prefix", SHARD_PREFIX)
        )

    def writer(self, schema: object, overwrite: bool) -> ShardWriter:
        return ShardWriter(self.options["path"], json.loads(self.options["manifest"]))


class _Shard(NamedTuple):
    number: int
    path: str
    n_tokens: int


class _RangePartition(NamedTuple):
    shard: _Shard
    shard_start: int
    first: int
    end: int


class ShardReader(datasource.DataSourceReader):
    """Reads shards with one input partition per file and token range.

    Partition planning opens no shards if the listed file sizes match the manifest, and otherwise falls back to
    reading the headers. In both cases, each task validates the header of its own file.
    """

    def __init__(self, folder: str, prefix: str):
        self._folder, self._prefix = folder, prefix
        self._least = dict.fromkeys(["shard_no", "start", "stop"], -math.inf)
        self._greatest = dict.fromkeys(self._least, math.inf)
        self._listed_numbers: list[set[int]] = []

    def partitions(self) -> list[datasource.InputPartition]:
        min_position = max(self._least["start"], self._least["stop"] - 1)
        max_position = min(self._greatest["start"], self._greatest["stop"] - 1)
        ranges, shard_start = [], 0
        for shard in self._shards():
            if (
                self._is_wanted(shard.number)
                and min_position < shard_start + shard.n_tokens
            ):
                start, end = max(min_position - shard_start, 0), min(
                    max_position - shard_start + 1, shard.n_tokens
                )
                start, end = start - start % BLOCK_TOKENS, min(
                    end + -end % BLOCK_TOKENS, shard.n_tokens
                )
                offsets = range(start, end, RANGE_TOKENS)
                ranges += (
                    _RangePartition(
                        shard, shard_start, offset, min(offset + RANGE_TOKENS, end)
                    )
                    for offset in offsets
                )
            shard_start += shard.n_tokens
        return list(map(datasource.InputPartition, ranges))

    def read(
        self, partition: datasource.InputPartition | None
    ) -> Iterator[pa.RecordBatch]:
        if (
            partition is None
        ):  # Spark runs one task even if there are no partitions to read.
            return
        (shard_no, path, n_tokens), shard_start, first, end = partition.value
        layout = file_layout(path)
        if layout.n_tokens != n_tokens:
            raise ValueError(
                f"{path} is damaged or has changed: it should hold {n_tokens} tokens"
            )
        with open_shard(path, layout) as file:
            values = read_values(file, layout, first, end)
        if not npy.are_token_ids(values):
            raise ValueError(f"{path} holds an id outside [0, 2^31)")
        boundaries = np.append(np.arange(first, end, BLOCK_TOKENS), end)
        columns = {
            "shard_no": np.full(len(boundaries) - 1, shard_no),
            "block_no": (boundaries[:-1] // BLOCK_TOKENS).astype(np.int32),
            "start": shard_start + boundaries[:-1],
            "stop": shard_start + boundaries[1:],
            "ids": pa.ListArray.from_arrays(
                boundaries - first, values.astype(np.int32)
            ),
        }
        yield pa.record_batch(columns)

    def _is_wanted(self, shard_no: int) -> bool:
        matches_in_filters = all(
            shard_no in allowed_numbers for allowed_numbers in self._listed_numbers
        )
        return (
            matches_in_filters
            and self._least["shard_no"] <= shard_no <= self._greatest["shard_no"]
        )

    def _shards(self) -> list[_Shard]:
        pattern = re.compile(
            f"{re.escape(self._prefix)}([0-9]{{1,18}}){re.escape(SHARD_SUFFIX)}"
        )
        listing = (
            entry for entry in filesystem.children(self._folder) if entry.is_file
        )
        entries = (
            (pattern.fullmatch(entry.base_name), entry.size) for entry in listing
        )
        files = sorted(
            (int(match[1]), f"{self._folder}/{match[0]}", size)
            for match, size in entries
            if match
        )
        manifest = _read_manifest_sizes(self._folder)
        shards = [
            _Shard(shard_no, path, npy.token_count_from_size(size))
            for shard_no, path, size in files
        ]
        if manifest and _matches_manifest(manifest, shards):
            if all(
                shard.n_tokens == manifest["tokens_per_shard"] for shard in shards[:-1]
            ):
                return shards

        with ThreadPoolExecutor(_HEADER_THREADS) as pool:
            shards = list(
                pool.map(
                    lambda shard: shard._replace(
                        n_tokens=file_layout(shard.path).n_tokens
                    ),
                    shards,
                )
            )
        if len({shard.number for shard in shards if shard.n_tokens is not None}) < len(
            shards
        ):
            raise ValueError(
                f"cannot load {self._folder}: a shard is damaged or repeated"
            )
        if manifest and not _matches_manifest(manifest, shards):
            raise ValueError(
                f"cannot load {self._folder}: its manifest differs from its shards"
            )
        return shards


def _read_manifest_sizes(folder: str) -> dict | None:
    """Read the manifest's shard and token counts. Return null counts if it is corrupt, or ``None`` if it is missing."""
    text = filesystem.read_text(f"{folder}/{MANIFEST_NAME}")
    if text is None:
        return None
    defaults = dict.fromkeys(["num_shards", "total_tokens", "tokens_per_shard"])
    try:
        return defaults | json.loads(text)
    except (ValueError, TypeError):
        return defaults


def _matches_manifest(manifest: dict, shards: list[_Shard]) -> bool:
    actual_counts = len(shards), sum(shard.n_tokens for shard in shards)
    is_contiguous = all(shard.number == index for index, shard in enumerate(shards))
    return is_contiguous and actual_counts == (
        manifest["num_shards"],
        manifest["total_tokens"],
    )


class PushdownShardReader(ShardReader):
    """Prunes partitions using ``IN`` filters on ``shard_no`` and comparisons on ``shard_no``, ``start`` or ``stop``."""

    def pushFilters(
        self, filters: list[datasource.Filter]
    ) -> Iterable[datasource.Filter]:
        for predicate in filters:
            if (
                type(predicate) in _BOUNDS
                and (column := predicate.attribute[0]) in self._least
            ):
                lower_offset, upper_offset = _BOUNDS[type(predicate)]
                self._least[column] = max(
                    self._least[column], predicate.value + lower_offset
                )
                self._greatest[column] = min(
                    self._greatest[column], predicate.value + upper_offset
                )
            elif isinstance(predicate, datasource.In) and predicate.attribute == (
                "shard_no",
            ):
                self._listed_numbers.append(set(predicate.value))
        return filters


@dataclass
class _ShardCommitMessage(datasource.WriterCommitMessage):
    num_shards: int = 0
    total_tokens: int = 0


class ShardWriter(datasource.DataSourceArrowWriter):
    """Writes shards directly to their final paths. The job commit validates task totals and writes only metadata."""

    def __init__(self, folder: str, manifest: dict):
        self._folder, self._manifest = folder, manifest

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _ShardCommitMessage:
        token_counts = [
            write_result["n_tokens"] for write_result in write_files(iterator)
        ]
        return _ShardCommitMessage(len(token_counts), sum(token_counts))

    def commit(self, messages: list[_ShardCommitMessage]) -> None:
        for field in ("num_shards", "total_tokens"):
            if (
                actual_count := sum(getattr(message, field) for message in messages)
            ) != self._manifest[field]:
                raise ValueError(
                    f"{field} of {self._folder} is {actual_count}, not {self._manifest[field]}"
                )
        write_manifest(self._folder, self._manifest)
        commits.write_job_marker(self._folder, commits.COMMITTED)

    def abort(self, messages: list[_ShardCommitMessage | None]) -> None:
        commits.write_job_marker(self._folder, commits.ABORTED)


def scan_shards(
    spark: SparkSession,
    folder: str,
    where: Column | str | None = None,
    prefix: str = SHARD_PREFIX,
) -> DataFrame:
    """Read a folder's token blocks, pushing down the optional ``where`` filter to skip non-matching file ranges.

    Filtered scans are materialized eagerly. Spark 4.1 caches the partitions of the last filter pushed down to a
    Python data source, so reusing such a scan with a different filter, or with none, would silently drop rows.
    """
    folder = filesystem.qualify_path(spark, folder)
    if filesystem.describe(folder) is None or commits.is_uncommitted(folder):
        raise ValueError(f"cannot load {folder}: it is missing or unfinished")
    reader = spark.read.format(register_source(spark, TokenShardsDataSource)).options(
        prefix=prefix, pruned=where is not None
    )
    blocks_df = reader.load(folder)
    if where is None:
        return blocks_df
    with overridden(spark, {PUSHDOWN_SETTING: "true"}):
        return stage(blocks_df.where(where))


def save_shards(
    spans_df: DataFrame,
    total_tokens: int,
    folder: str,
    provenance: Mapping,
    tokens_per_shard: int = PRODUCTION_SHARD_TOKENS,
    prefix: str = SHARD_PREFIX,
) -> None:
    """Write one token stream's spans as shards and a manifest to a folder that has already been claimed.

    A partial last shard is kept. The folder cannot be loaded until the job has committed.

    Args:
        provenance: the manifest's ``tokenizer``, ``vocab_size``, ``eos_token_id`` and ``source``.
    """
    require_positive(tokens_per_shard=tokens_per_shard)
    spark = spans_df.sparkSession
    num_shards = -(-total_tokens // tokens_per_shard)
    folder = filesystem.qualify_path(spark, folder)
    manifest = {
        **provenance,
        "total_tokens": total_tokens,
        "num_shards": num_shards,
        "tokens_per_shard": tokens_per_shard,
    }
    pieces_df = cut_shards(
        spans_df.withColumn("stream_tokens", as_long(total_tokens)), tokens_per_shard
    )
    path = F.concat(F.lit(f"{folder}/"), shard_name("shard_no", prefix))
    sorted_df = partition_and_sort_pieces(
        pieces_df, ["shard_no"], path, F.col("shard_tokens")
    )
    sorted_df.write.save(
        folder,
        register_source(spark, TokenShardsDataSource),
        "append",
        manifest=json.dumps(manifest),
    )
