"""Materialize intermediate results in the cluster's shared folder so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tokenloom.session import is_local_mode, overridden
from tokenloom.sources.filesystem import qualify_path, temporary_folder
from tokenloom.sources.tables import write_table

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder set by ``spark.checkpoint.dir``, which may be unset only in local mode."""
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    if not folder:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="tokenloom-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return qualify_path(spark, folder)


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a narrow DataFrame to truncate its lineage."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def stage(frame: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize a DataFrame as Parquet so that later passes benefit from column pruning.

    The upstream shuffle files are no longer needed, so shuffle cleanup is enabled to free disk space immediately.
    """
    with overridden(frame.sparkSession, {SHUFFLE_CLEANUP_KEY: "true"}):
        return write_table(frame, path or new_temp_path(frame.sparkSession, "staged"))


@contextmanager
def temporarily_staged(frame: DataFrame) -> Iterator[DataFrame]:
    """Materialize a DataFrame with ``stage`` and delete the staged copy on exit."""
    with temporary_folder(get_shared_folder(frame.sparkSession)) as folder:
        yield stage(frame, f"{folder}/staged")
