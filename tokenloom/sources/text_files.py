"""Read files into numbered rows modeled on the ``log_lines`` and ``corpus_lines`` tables.

Spark's text source splits large files and handles decompression, but does not number lines. Lines are ordered
by file split, then by read order within each split. LF is the only line separator, so the CRs written by a
progress bar stay within one line.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tokenloom.functions.log_lines import LOG_PREFIX, LOG_SUFFIX, is_log
from tokenloom.functions.paths import base_name, parent_folder
from tokenloom.operators.joins import lookup_join
from tokenloom.operators.running import running_totals_by_any_key
from tokenloom.scratch import checkpoint, stage
from tokenloom.sources import filesystem
from tokenloom.sources.file_tasks import flat_map_files, repartition_files
from tokenloom.sources.growing_files import read_last_lines
from tokenloom.sources.listing import list_folders

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_LOCAL_SCHEME = r"\Afile:/*(?=/)"
_AUTHORITY = r"\A[a-z][a-z0-9+.-]*:(//[^/]*)?"


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list each file's ``path`` and ``size_bytes``, skipping empty files and names starting with . or _."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(_escape_glob(folder))
    )
    return files_df.select(
        F.regexp_replace("path", _LOCAL_SCHEME, "").alias("path"),
        F.col("length").alias("size_bytes"),
    )


def watch_files(
    spark: SparkSession, folder: str, max_bytes_per_batch: int | None = None
) -> DataFrame:
    """Like ``list_files``, but stream each new file's ``path`` and ``modified_at`` once, without opening it."""
    rate_limit_options = (
        {}
        if max_bytes_per_batch is None
        else {"maxBytesPerTrigger": max_bytes_per_batch}
    )
    # Moved files keep their modification time, and by default Spark skips files a week older than the newest one.
    reader = (
        spark.readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .option("maxFileAge", "36500d")
    )
    files_df = reader.options(recursiveFileLookup=True, **rate_limit_options).load(
        _escape_glob(folder)
    )
    return files_df.select(
        F.regexp_replace("path", _LOCAL_SCHEME, ""), "modificationTime"
    ).toDF("path", "modified_at")


def read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read every ``line`` and its ``path`` from the given files, or recursively from the given folders.

    ``line_no`` is 1-based within each file. ``line_id`` is 0-based across all files, ordered by path.
    """
    lines_df = stage(_scan(spark, paths, recursiveFileLookup=True))
    splits_df = lines_df.groupBy("path", "split_start").agg(
        F.count("*").alias("n_lines"), F.min("place").alias("first")
    )
    preceding_splits = (
        Window.partitionBy("path")
        .orderBy("split_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    splits_df = checkpoint(
        splits_df.withColumn(
            "in_file", F.zeroifnull(F.sum("n_lines").over(preceding_splits))
        )
    )
    splits_df = running_totals_by_any_key(
        splits_df, group=[], order=["path", "split_start"], before={"in_all": "n_lines"}
    )
    return lookup_join(
        lines_df, splits_df, ["path", "split_start"], salt_by=["place"]
    ).selectExpr(
        "path",
        "in_file + place - first + 1 AS line_no",
        "in_all + place - first AS line_id",
        "line",
    )


def read_text_rows(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read the ``text`` column of Parquet files, with each row's ``path`` and 1-based row number as ``line_no``."""
    text_df = spark.read.schema("text string").parquet(*map(_escape_glob, paths))
    return text_df.select(
        _decoded_file_path().alias("path"),
        (F.col("_metadata.row_index") + 1).alias("line_no"),
        "text",
    )


def read_corpus_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read files of any name under a folder as ``(line_id, file_name, line)``, with ``file_name`` relative to it."""
    folder = filesystem.qualify_path(spark, folder)
    relative_path = F.substr(
        F.regexp_replace("path", _AUTHORITY, ""),
        F.lit(len(re.sub(_AUTHORITY, "", folder)) + 2),
    )
    file_name = F.when(relative_path == "", base_name("path")).otherwise(relative_path)
    return read_lines(spark, [folder]).select(
        "line_id", file_name.alias("file_name"), "line"
    )


def read_log_tails(folders_df: DataFrame, n_lines: int) -> DataFrame:
    """Return ``(run_id, file_name, line_no, line)`` for the tail of every log in each run's ``folder``, if it exists.

    The lines come from ``read_log_ends``. Numbering them requires one count-only scan of the logs.
    """
    spark = folders_df.sparkSession
    # Spark's readers take paths as arguments, so the folders (one per run) are collected to the driver.
    folder_paths = (
        row.folder for row in folders_df.select("folder").distinct().toLocalIterator()
    )
    lines_df = _scan(
        spark,
        list(filter(filesystem.describe, folder_paths)),
        pathGlobFilter=f"{LOG_PREFIX}*{LOG_SUFFIX}",
    )

    # A folder URI may omit the default file system authority, which Spark includes in the paths it reports.
    folder = F.regexp_replace("folder", f"{_LOCAL_SCHEME}|/+\\z", "")
    log_folder = parent_folder("path")
    same_path = F.regexp_replace(folder, _AUTHORITY, "") == F.regexp_replace(
        log_folder, _AUTHORITY, ""
    )
    join_condition = same_path & ((folder == log_folder) | ~folder.rlike("://[^/]"))
    run_logs_df = (
        lines_df.groupBy("path").count().join(folders_df.hint("merge"), join_condition)
    )
    counts_df = run_logs_df.select(
        "run_id", base_name("path").alias("file_name"), "count"
    )
    tails_df = read_log_ends(folders_df, n_lines).join(
        counts_df.hint("merge"), ["run_id", "file_name"]
    )
    return tails_df.selectExpr(
        "run_id", "file_name", "int(count + line_no + 1) AS line_no", "line"
    )


def read_log_ends(folders_df: DataFrame, n_lines: int) -> DataFrame:
    """Like ``read_log_tails``, but read only the last bytes of each log, so ``line_no`` counts back from -1."""

    def read_tail(row: dict) -> Iterator[dict]:
        with filesystem.open_file(row["path"]) as file:
            lines = read_last_lines(file, n_lines)
        return (
            {"line_no": line_no, "line": line}
            for line_no, line in enumerate(lines, -len(lines))
        )

    files_df = (
        list_folders(repartition_files(folders_df))
        .where("NOT is_dir")
        .withColumn("file_name", base_name("path"))
    )
    logs_df = files_df.where(is_log(F.col("file_name"))).select(
        "run_id", "file_name", "path"
    )
    return flat_map_files(
        repartition_files(logs_df), read_tail, "line_no int, line string"
    ).drop("path")


def _scan(
    spark: SparkSession, paths: Sequence[str], **options: str | bool
) -> DataFrame:
    return spark.read.text(
        list(map(_escape_glob, paths)), lineSep="\n", **options
    ).select(
        _decoded_file_path().alias("path"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("place"),
        F.make_valid_utf8("value").alias("line"),
    )


def _decoded_file_path() -> Column:
    """Decode the path of each row's source file, which Spark reports URL-encoded."""
    decoded = F.url_decode(
        F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    )
    return F.regexp_replace(decoded, _LOCAL_SCHEME, "")


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)
