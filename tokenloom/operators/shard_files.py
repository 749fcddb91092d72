"""Discover and validate dataset shard files in a file listing with the ``stored_files`` schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tokenloom.functions.arithmetic import div
from tokenloom.functions.paths import (
    base_name,
    looks_like_shard,
    parent_folder,
    shard_number,
)
from tokenloom.operators.blocks import SHARD_KEY
from tokenloom.operators.joins import lookup_join
from tokenloom.operators.running import (
    integer_buckets,
    running_totals,
    running_totals_by_any_key,
)
from tokenloom.operators.storage import folder_sizes
from tokenloom.scratch import checkpoint
from tokenloom.settings import SHARD_PREFIX
from tokenloom.sources.npy import OUTPUT_HEADER_BYTES, OUTPUT_TOKEN_BYTES


def numbered_shards(files: DataFrame, prefix: str = SHARD_PREFIX) -> DataFrame:
    """Return files named ``<prefix><digits>.npy``, with the digits parsed as ``shard_no``."""
    return loader_files(files, prefix).where(F.isnotnull("shard_no"))


def loader_files(files: DataFrame, prefix: str = SHARD_PREFIX) -> DataFrame:
    """Return files matching the loader glob ``<prefix>*.npy``; ``shard_no`` is null for unnumbered files."""
    matching = files.where(
        ~F.col("is_dir") & looks_like_shard(base_name("path"), prefix)
    )
    return matching.withColumn("shard_no", shard_number(base_name("path"), prefix))


def find_shards(
    datasets: DataFrame, files: DataFrame, prefix: str = SHARD_PREFIX
) -> DataFrame:
    """Return ``(dataset_id, path, shard_no, size_bytes)`` for shard files directly in each dataset's folder."""
    shards = numbered_shards(files, prefix).withColumn("folder", parent_folder("path"))
    dataset_shards = lookup_join(
        shards, datasets.select("dataset_id", "folder"), ["folder"], salt_by=["path"]
    )
    return dataset_shards.select("dataset_id", "path", "shard_no", "size_bytes")


def order_shards(shard_files: DataFrame) -> DataFrame:
    """Rank materialized shard files by shard number and by path, and count gaps in the numbering.

    ``ordinal`` and ``path_ordinal`` differ where a loader that sorts lexicographically would read out of order,
    as happens from shard 100,000 on. ``missing_before`` counts the numbers skipped since the previous file.
    """
    by_number = checkpoint(
        running_totals(
            shard_files,
            group=["dataset_id"],
            order=["shard_no", "path"],
            buckets=integer_buckets("shard_no"),
            before={"ordinal": 1},
        )
    )
    by_path = running_totals_by_any_key(
        shard_files.select("dataset_id", "path"),
        group=["dataset_id"],
        order=["path"],
        before={"path_ordinal": 1},
    )
    expected = by_number.select(
        "dataset_id",
        (F.col("ordinal") + 1).alias("ordinal"),
        (F.col("shard_no") + 1).alias("expected_no"),
    )
    n_missing = F.greatest(F.col("shard_no") - F.zeroifnull("expected_no"), F.lit(0))
    return (
        by_number.join(expected, ["dataset_id", "ordinal"], "left")
        .join(by_path, ["dataset_id", "path"])
        .select(
            *shard_files.columns,
            "ordinal",
            "path_ordinal",
            n_missing.alias("missing_before"),
        )
    )


def compare_loader_stream(
    datasets: DataFrame, files: DataFrame, prefix: str = SHARD_PREFIX
) -> DataFrame:
    """Compare each file's token offset in loader order (all matching files sorted by name) and shard number order.

    Token counts are derived from file sizes. ``problem`` is the first match among ``unnumbered``,
    ``repeated_number`` and ``moved`` (the offsets differ), or null.
    """
    n_tokens = div(
        F.greatest(F.col("size_bytes") - OUTPUT_HEADER_BYTES, F.lit(0)),
        OUTPUT_TOKEN_BYTES,
    )
    matching = loader_files(files, prefix).withColumn("folder", parent_folder("path"))
    dataset_files = lookup_join(
        matching, datasets.select("dataset_id", "folder"), ["folder"], salt_by=["path"]
    )
    lengths = checkpoint(
        dataset_files.select(
            "dataset_id", "path", "shard_no", n_tokens.alias("n_tokens")
        )
    )
    by_path = checkpoint(
        running_totals_by_any_key(
            lengths,
            group=["dataset_id"],
            order=["path"],
            before={"loader_start": "n_tokens"},
        )
    )
    by_number = running_totals(
        by_path.where(F.isnotnull("shard_no")),
        group=["dataset_id"],
        order=["shard_no", "path"],
        buckets=integer_buckets("shard_no"),
        before={"numbered_start": "n_tokens"},
    )
    n_files = F.count("*").over(
        Window.partitionBy(*SHARD_KEY)
    )  # Small window: names differ only in zero padding.
    problem = F.when(n_files > 1, "repeated_number").when(
        F.expr("loader_start <> numbered_start"), "moved"
    )
    numbered = by_number.select(
        *lengths.columns, "loader_start", "numbered_start", problem.alias("problem")
    )
    unnumbered = by_path.where(F.isnull("shard_no")).withColumn(
        "problem", F.lit("unnumbered")
    )
    return numbered.unionByName(unnumbered, allowMissingColumns=True)


def check_folders(
    datasets: DataFrame, files: DataFrame, prefix: str = SHARD_PREFIX
) -> DataFrame:
    """Report each dataset folder's size and status: ``missing``, ``empty`` (no shards) or ``present``."""
    by_folder = loader_files(files, prefix).groupBy(
        parent_folder("path").alias("folder")
    )
    shard_counts = by_folder.agg(F.count("*").alias("n_shards"))
    folder_stats = datasets.join(folder_sizes(files), "folder", "left").join(
        shard_counts, "folder", "left"
    )
    status = (
        F.when(F.col("n_shards") > 0, "present")
        .when(F.isnull("total_bytes"), "missing")
        .otherwise("empty")
    )
    report = folder_stats.select(
        "dataset_id", status.alias("status"), "n_shards", "total_bytes"
    )
    return report.fillna(0, ["n_shards", "total_bytes"])


def reconcile(shard_files: DataFrame, loaded_sizes: DataFrame) -> DataFrame:
    """Reconcile shard files with loaded shard sizes as ``ok``, ``size_differs``, ``no_file`` or ``not_loaded``."""
    file_sizes = shard_files.groupBy(*SHARD_KEY).agg(
        F.min_by("size_bytes", "path").alias("size_bytes")
    )
    status = (
        F.when(F.isnull("size_bytes"), "no_file")
        .when(F.isnull("n_tokens"), "not_loaded")
        .when(
            F.col("size_bytes")
            == OUTPUT_HEADER_BYTES + OUTPUT_TOKEN_BYTES * F.col("n_tokens"),
            "ok",
        )
        .otherwise("size_differs")
    )
    return file_sizes.join(loaded_sizes, SHARD_KEY, "full").withColumn("status", status)
