"""Distributed folder listings with the schema of the ``stored_files`` table.

Spark's built-in file sources skip folders, hidden files and empty files, all of which the checks need,
and they hold the whole listing on the driver. This module lists each folder in a task and never opens a file.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import UTC
from functools import reduce

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenloom.scratch import checkpoint, stage
from tokenloom.sources import filesystem
from tokenloom.sources.file_tasks import flat_map_files, repartition_files
from tokenloom.sources.tables import create_literal_df

_ENTRY_FIELDS = "is_dir boolean, size_bytes bigint, modified_at timestamp_ntz"


def create_folder_table(
    spark: SparkSession, folders: Sequence[str], id_col: str = "dataset_id"
) -> DataFrame:
    """Create a DataFrame of ``(id_col, folder)`` rows, assigning the folders sequential ids from 0."""
    rows = [
        {id_col: i, "folder": filesystem.qualify_path(spark, path)}
        for i, path in enumerate(folders)
    ]
    return create_literal_df(spark, rows, f"{id_col} bigint, folder string")


def list_folders(folders: DataFrame) -> DataFrame:
    """List the direct children of each row's ``folder``, preserving the row's other columns."""
    entries = flat_map_files(folders, _list_children, f"name string, {_ENTRY_FIELDS}")
    return entries.withColumn("path", F.concat_ws("/", "folder", "name")).drop(
        "folder", "name"
    )


def list_trees(folders: DataFrame) -> DataFrame:
    """List every existing ``folder`` and its descendants breadth-first, deduplicated by path."""
    roots = folders.select(F.col("folder").alias("path")).distinct()
    levels = [
        checkpoint(flat_map_files(repartition_files(roots), _stat_path, _ENTRY_FIELDS))
    ]
    while not (pending_dirs := levels[-1].where("is_dir")).isEmpty():
        levels.append(
            checkpoint(
                list_folders(
                    repartition_files(
                        pending_dirs.select(F.col("path").alias("folder"))
                    )
                )
            )
        )
    # Stage the listing as Parquet so that Spark has size statistics for join planning.
    return stage(reduce(DataFrame.unionByName, levels).dropDuplicates(["path"]))


def _stat_path(row: dict) -> Iterator[dict]:
    if info := filesystem.describe(row["path"]):
        yield _to_entry(info)


def _list_children(row: dict) -> Iterator[dict]:
    for info in filesystem.children(row["folder"]):
        yield {"name": info.base_name, **_to_entry(info)}


def _to_entry(info: fs.FileInfo) -> dict:
    return {
        "is_dir": info.type == fs.FileType.Directory,
        "size_bytes": info.size or 0,
        "modified_at": info.mtime and info.mtime.astimezone(UTC).replace(tzinfo=None),
    }
