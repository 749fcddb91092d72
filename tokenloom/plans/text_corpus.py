"""Prepare a corpus that has no document key, ordering documents by file and then by row."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tokenloom.functions.strict_json import parse_object
from tokenloom.operators.joins import lookup_join
from tokenloom.operators.running import (
    integer_buckets,
    running_totals,
    running_totals_by_any_key,
)
from tokenloom.operators.spans import split_spans
from tokenloom.plans.preparation import IfExists, PreparationReport, ShardFolder
from tokenloom.scratch import checkpoint, stage
from tokenloom.settings import ShardSettings
from tokenloom.sources.tables import create_literal_df
from tokenloom.sources.text_files import list_files, read_lines, read_text_rows
from tokenloom.tokenizing.base import Tokenizer

# A doc_id packs the file number into its high bits and the line number into this many low bits.
LINE_BITS = 36
# With a budget, files are read in batches of this many bytes until the budget is reached.
LOAD_BYTES = 16 << 30
# Each batch's paths are collected on the driver, so the file count is capped even without a budget.
LOAD_FILES = 100_000


@dataclass(frozen=True)
class TextFiles:
    """The files found recursively under ``<path>/<subset>/<split>``; no other folder is listed or read.

    Attributes:
        subset, split: ``None`` if the corpus does not have that folder level.
        format: ``parquet`` with a ``text`` column, or optionally compressed ``json`` lines with a ``text`` field.
    """

    path: str
    subset: str | None = None
    split: str | None = None
    format: Literal["parquet", "json"] = "parquet"

    def __post_init__(self) -> None:
        if self.format not in ("parquet", "json"):
            raise ValueError(
                f"files without a document key must be parquet or json, not {self.format}"
            )

    @property
    def folder(self) -> str:
        """Root folder of the selected files."""
        return "/".join(filter(None, (self.path, self.subset, self.split)))


def with_text(lines: DataFrame) -> DataFrame:
    """Parse ``text`` from each ``line``; it is null unless the line is one JSON object with a string ``text`` field."""
    return parse_object(lines, "line", StructType().add("text", StringType()))


def read_documents(
    spark: SparkSession, paths: Mapping[int, str], file_format: str
) -> DataFrame:
    """Read numbered files as one document per row, with the file and line number encoded in ``doc_id``."""
    file_rows = [{"path": path, "file_no": file_no} for file_no, path in paths.items()]
    file_lookup = create_literal_df(spark, file_rows, "path string, file_no int")
    files = list(paths.values())
    rows = (
        with_text(read_lines(spark, files))
        if file_format == "json"
        else read_text_rows(spark, files)
    )
    return _to_documents(lookup_join(rows, file_lookup, ["path"], salt_by=["line_no"]))


def prepare_files(
    spark: SparkSession,
    files: TextFiles,
    output: str,
    tokenizer: Tokenizer,
    settings: ShardSettings = ShardSettings(),
    if_exists: IfExists = "error",
    load_bytes: int = LOAD_BYTES,
    load_files: int = LOAD_FILES,
) -> PreparationReport:
    """Tokenize files in path and row order up to the budget, and write their shards and then the manifest.

    Invalid lines are reported as null texts. To resume or extend, previously read files must be unchanged and
    new files must sort after them. ``keep_partial`` and ``document_batch`` handle the end of the corpus
    specially, so with either setting all files are read in a single batch.
    """
    folder = ShardFolder(spark, output, tokenizer, settings, files.folder, if_exists)
    batch_limits = (math.inf if settings.budget is None else load_bytes), load_files
    if settings.keep_partial or settings.document_batch:
        batch_limits = math.inf, math.inf
    write_batch = folder.prepare if settings.keep_partial else folder.extend
    for paths in _batch_file_paths(
        list_files(spark, files.folder), *batch_limits, folder.last_delivery
    ):
        documents = read_documents(spark, paths, files.format)
        report = write_batch(stage(documents) if files.format == "json" else documents)
        if report.total_tokens == settings.token_limit:
            break
    return report


def prepare_lines(
    lines: DataFrame,
    output: str,
    tokenizer: Tokenizer,
    settings: ShardSettings,
    source: str,
) -> tuple[PreparationReport, DataFrame]:
    """Like ``prepare_files``, but for JSON lines in a table with the ``corpus_lines`` schema.

    Returns:
        The report, and one row per shard (including the final partial shard) with its ``written`` flag, the
        ``source_file`` and ``source_line`` where it starts, its ``n_tokens`` and its ``checksum``.
    """
    file_names = checkpoint(lines.select("file_name").distinct())
    files = checkpoint(
        running_totals_by_any_key(
            file_names, group=[], order=["file_name"], before={"file_no": 1}
        )
    )
    numbered_lines = running_totals(
        lines,
        group=["file_name"],
        order=["line_id"],
        buckets=integer_buckets("line_id"),
        before={"earlier": 1},
    )
    rows = with_text(numbered_lines.withColumn("line_no", F.col("earlier") + 1))
    folder = ShardFolder(lines.sparkSession, output, tokenizer, settings, source)
    report = folder.prepare(
        stage(
            _to_documents(lookup_join(rows, files, ["file_name"], salt_by=["line_no"]))
        )
    )

    shard_spans = split_spans(
        folder.document_index(), settings.tokens_per_shard, "shard_no"
    )
    shard_starts = shard_spans.where(
        F.col("start") % settings.tokens_per_shard == 0
    ).select(
        "shard_no",
        F.shiftright("doc_id", LINE_BITS).alias("file_no"),
        (F.col("doc_id") % (1 << LINE_BITS)).alias("source_line"),
    )
    shard_sources = lookup_join(shard_starts, files, ["file_no"], salt_by=["shard_no"])
    leftover = folder.describe_leftover()
    shards = (
        report.written.select(*leftover.columns)
        .union(leftover)
        .join(shard_sources.hint("merge"), "shard_no")
    )
    is_written = (F.col("shard_no") < report.num_shards).alias("written")
    source_file = F.col("file_name").alias("source_file")
    return report, shards.select(
        "shard_no", is_written, source_file, "source_line", "n_tokens", "checksum"
    )


def _batch_file_paths(
    files: DataFrame, load_bytes: float, load_files: float, resume_file_no: int | None
) -> Iterator[dict[int, str]]:
    """Yield ``{file_no: path}`` batches, starting with the one that contains ``resume_file_no``.

    Yields a single empty batch if there are no files.
    """
    batch, n_bytes = {}, 0
    for file_no, file in enumerate(files.orderBy("path").toLocalIterator()):
        if n_bytes >= load_bytes or len(batch) >= load_files:
            if file_no > (resume_file_no or 0):
                yield batch
            batch, n_bytes = {}, 0
        batch[file_no] = file.path
        n_bytes += file.size_bytes
    yield batch


def _to_documents(df: DataFrame) -> DataFrame:
    """Convert rows to documents, treating each file as a separate delivery."""
    doc_id = F.shiftleft(F.col("file_no").cast("bigint"), LINE_BITS) + F.col("line_no")
    return df.select(
        doc_id.alias("doc_id"),
        F.col("file_no").cast("int").alias("delivery_no"),
        "text",
    )
