"""Status reports for runs and dataset folders, computed from tables or directly from the filesystem."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenloom.functions.token_arrays import collect_in_order
from tokenloom.operators.logs import (
    LINE_KEY,
    LOG_KEY,
    TAIL_LINES,
    tails_with_launch_time,
    tail_lines,
)
from tokenloom.operators.shard_files import (
    check_folders,
    compare_loader_stream,
    find_shards,
    order_shards,
)
from tokenloom.operators.storage import storage_usage
from tokenloom.scratch import checkpoint
from tokenloom.settings import SHARD_PREFIX
from tokenloom.sources.file_tasks import repartition_files
from tokenloom.sources.listing import list_folders, list_trees
from tokenloom.sources.text_files import read_log_ends, read_log_tails

logger = logging.getLogger(__name__)

_MAX_NAMES_IN_ERRORS = 5


class ShardListing(NamedTuple):
    """Ordered shard files, plus an error row for each dataset with no shards."""

    shards: DataFrame
    errors: DataFrame


def run_status(
    runs: DataFrame, lines: DataFrame, files: DataFrame, n_lines: int = TAIL_LINES
) -> DataFrame:
    """Return each run's log count, latest log tail, and checkpoint entry count and size in bytes.

    A run without logs or checkpoints gets zeros and an empty tail.
    """
    tails = (
        tail_lines(lines.select(*LINE_KEY, "line"), n_lines)
        .groupBy(*LOG_KEY)
        .agg(collect_in_order("line", "line_no").alias("tail"))
    )
    log_stats = tails.groupBy("run_id").agg(
        F.count("*").alias("n_logs"),
        F.max("file_name").alias("latest_log"),
        F.max_by("tail", "file_name").alias("tail"),
    )
    storage_stats = (
        storage_usage(runs, files)
        .groupBy("run_id")
        .agg(F.count("*").alias("n_entries"), F.sum("total_bytes").alias("total_bytes"))
    )
    status = (
        runs.select("run_id")
        .join(log_stats, "run_id", "left")
        .join(storage_stats, "run_id", "left")
    )
    return status.withColumn("tail", F.coalesce("tail", F.array())).fillna(
        0, ["n_logs", "n_entries", "total_bytes"]
    )


def run_status_on_disk(runs: DataFrame, n_lines: int = TAIL_LINES) -> DataFrame:
    """Compute ``run_status`` from the filesystem, given rows of ``(run_id, logs_path, checkpoints_path)``."""
    lines = read_log_ends(
        runs.select("run_id", F.col("logs_path").alias("folder")), n_lines
    )
    return run_status(
        runs,
        lines,
        list_trees(runs.select(F.col("checkpoints_path").alias("folder"))),
        n_lines,
    )


def log_tails_on_disk(runs: DataFrame, n_lines: int = TAIL_LINES) -> DataFrame:
    """Return the last lines of every log in each run's ``logs_path``. Numbering the lines requires a full scan."""
    return tails_with_launch_time(
        read_log_tails(
            runs.select("run_id", F.col("logs_path").alias("folder")), n_lines
        ),
        n_lines,
    )


def storage_usage_on_disk(runs: DataFrame) -> DataFrame:
    """Return the size of every entry in each run's ``checkpoints_path`` on disk."""
    return storage_usage(
        runs, list_trees(runs.select(F.col("checkpoints_path").alias("folder")))
    )


def check_folders_on_disk(datasets: DataFrame, prefix: str = SHARD_PREFIX) -> DataFrame:
    """Report whether each dataset's ``folder`` is missing, empty or present on disk, with shard and byte counts."""
    return check_folders(datasets, list_trees(datasets), prefix)


def compare_loader_stream_on_disk(
    datasets: DataFrame, prefix: str = SHARD_PREFIX
) -> DataFrame:
    """Run ``compare_loader_stream`` on a listing of each dataset's ``folder``, without opening any files."""
    return compare_loader_stream(
        datasets,
        list_folders(repartition_files(datasets.select("folder").distinct())),
        prefix,
    )


def shard_listing(
    datasets: DataFrame, files: DataFrame, prefix: str = SHARD_PREFIX
) -> ShardListing:
    """List each dataset's shard files in stream order. Datasets with no shards are logged and returned as errors."""
    shards = checkpoint(find_shards(datasets, files, prefix))
    errors = datasets.select("dataset_id", "folder").join(
        shards.select("dataset_id").distinct(), "dataset_id", "anti"
    )
    if sample_errors := errors.take(_MAX_NAMES_IN_ERRORS):
        logger.error(
            "some datasets have no shard files, such as %s",
            ", ".join(row.folder for row in sample_errors),
        )
    return ShardListing(order_shards(shards), errors)


def shard_listing_on_disk(
    datasets: DataFrame, prefix: str = SHARD_PREFIX
) -> ShardListing:
    """Run ``shard_listing`` on a listing of each dataset's ``folder``, without opening any files."""
    return shard_listing(
        datasets,
        list_folders(repartition_files(datasets.select("folder").distinct())),
        prefix,
    )
