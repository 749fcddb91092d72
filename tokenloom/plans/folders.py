"""Prepare and commit output folders for shard files, and open existing shard folders."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenloom.functions.paths import base_name, looks_like_shard
from tokenloom.operators.shard_files import loader_files
from tokenloom.scratch import checkpoint
from tokenloom.settings import MANIFEST_NAME, SHARD_PREFIX
from tokenloom.sources import commits, filesystem
from tokenloom.sources.file_streams import MAX_GAP_TOKENS, FileStreams
from tokenloom.sources.file_tasks import (
    run_for_each_row,
    flat_map_files,
    repartition_files,
)
from tokenloom.sources.listing import create_folder_table, list_folders
from tokenloom.sources.manifests import fetch_manifests, parse_manifests
from tokenloom.sources.shard_reader import read_layouts

JOURNAL_NAME = "_preparation.json"
SUPERSEDED_FOLDER = "_superseded"


def claim_folders(folders: DataFrame, prefix: str, overwrite: bool) -> DataFrame:
    """Prepare each row's ``folder`` for writing, so that loaders cannot pick up stale shards.

    A non-empty folder is rejected unless ``overwrite`` is set. When overwriting, the manifests and then the
    old shards are moved in parallel to ``_superseded``, which loaders ignore. Nothing is deleted.
    A folder cannot be loaded until it has a manifest or ``commit_folders`` is called. Returns the input rows
    once all folders are claimed.
    """
    if not overwrite:
        return run_for_each_row(folders, lambda row: commits.begin(row["folder"]))
    archive_folder = f"{SUPERSEDED_FOLDER}/{uuid.uuid4().hex}"

    def archive_file(row: dict) -> None:
        folder, _, file_name = row["path"].rpartition("/")
        if filesystem.describe(
            row["path"]
        ):  # A previous task attempt may have already moved the file.
            filesystem.move(row["path"], f"{folder}/{archive_folder}/{file_name}.old")

    folders = run_for_each_row(
        folders, lambda row: commits.write_job_marker(row["folder"], commits.WRITING)
    )
    entries = checkpoint(list_folders(repartition_files(folders.select("folder"))))
    file_name = base_name("path")
    run_for_each_row(
        entries.where(file_name.isin(MANIFEST_NAME, JOURNAL_NAME)), archive_file
    )
    run_for_each_row(entries.where(looks_like_shard(file_name, prefix)), archive_file)
    return folders


def commit_folders(folders: DataFrame) -> None:
    """Mark each row's claimed ``folder`` as committed."""
    run_for_each_row(
        folders, lambda row: commits.write_job_marker(row["folder"], commits.COMMITTED)
    )


def claim_folder(
    spark: SparkSession, folder: str, prefix: str, overwrite: bool
) -> None:
    """Claim a single folder (see ``claim_folders``). Runs Spark jobs only when overwriting a non-empty folder."""
    if overwrite and filesystem.children(folder):
        claim_folders(create_folder_table(spark, [folder]), prefix, overwrite)
    else:
        commits.begin(folder)


def shard_layouts(folders: DataFrame, prefix: str = SHARD_PREFIX) -> DataFrame:
    """List the shard files, numbered or not, in each dataset's ``folder`` with their header metadata."""
    listing = list_folders(repartition_files(folders.select("dataset_id", "folder")))
    return checkpoint(read_layouts(loader_files(listing, prefix)))


def folder_inventory(folders: DataFrame, layouts: DataFrame) -> DataFrame:
    """Return each dataset folder's ``n_shards``, ``n_tokens`` and any ``problem`` that prevents loading it.

    The problem is ``no_shards``, ``unfinished`` (its job has not committed), ``unnumbered_file`` (which a
    glob-based loader would read), ``damaged_file``, ``repeated_number``, ``manifest_differs`` or null.
    The manifest is optional, but must match the files if present.
    """
    shard_stats = layouts.groupBy("dataset_id").agg(
        F.count("*").alias("n_shards"),
        F.sum("n_tokens").alias("n_tokens"),
        F.count_if(F.col("status") != "ok").alias("n_damaged"),
        F.count_if(F.isnull("shard_no")).alias("n_unnumbered"),
        F.count_distinct("shard_no").alias("n_numbers"),
        F.max("shard_no").alias("last_no"),
    )
    dataset_folders = repartition_files(folders.select("dataset_id", "folder"))
    commit_states = flat_map_files(
        dataset_folders,
        lambda row: [{"open": commits.is_uncommitted(row["folder"])}],
        "open boolean",
    )
    # Checkpoint between Python operators: within one task each needs its own worker, which lives until the job ends.
    manifests = parse_manifests(checkpoint(fetch_manifests(checkpoint(commit_states))))
    matches_manifest = F.expr(
        "num_shards <=> n_shards AND num_shards <=> last_no + 1 AND total_tokens <=> n_tokens"
    )
    problem = (
        F.when(F.isnull("n_shards"), "no_shards")
        .when(F.col("open"), "unfinished")
        .when(F.col("n_unnumbered") > 0, "unnumbered_file")
        .when(F.col("n_damaged") > 0, "damaged_file")
        .when(F.col("n_numbers") < F.col("n_shards"), "repeated_number")
        .when((F.col("status") != "absent") & ~matches_manifest, "manifest_differs")
    )
    validated = manifests.join(shard_stats, "dataset_id", "left").withColumn(
        "problem", problem
    )
    return validated.select(
        "dataset_id", "folder", "n_shards", "n_tokens", "problem"
    ).fillna(0)


def open_folders(
    folders: DataFrame, prefix: str = SHARD_PREFIX, max_gap: int = MAX_GAP_TOKENS
) -> FileStreams:
    """Open a token stream for each ``(dataset_id, folder)`` row, with shards ordered by shard number.

    The index is built from the file headers, and tokens are read only when a job requests them.

    Raises:
        ValueError: if ``folder_inventory`` finds a problem.
    """
    layouts = shard_layouts(folders, prefix)
    if (
        invalid_row := folder_inventory(folders, layouts)
        .where(F.isnotnull("problem"))
        .first()
    ):
        raise ValueError(f"cannot load {invalid_row.folder}: {invalid_row.problem}")
    return FileStreams(layouts, max_gap)
