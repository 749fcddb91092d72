"""Find the checkpoint that each run restarts from, using tables or checkpoint folders on disk.

A checkpoint is the folder ``<checkpoints_path>/<step>``. It is complete once it contains ``progress.json``::

    {"data_stages": [{"name": "stable", "consumed_train_samples": 6400}]}
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenloom.functions.paths import base_name, parent_folder
from tokenloom.operators.joins import salted_join
from tokenloom.operators.stages import stage_ranges, with_checkpoint
from tokenloom.operators.storage import CHECKPOINT_MARKER, choose_checkpoints
from tokenloom.scratch import checkpoint
from tokenloom.sources import filesystem
from tokenloom.sources.file_tasks import flat_map_files, repartition_files
from tokenloom.sources.listing import list_folders

logger = logging.getLogger(__name__)

_COUNTERS_SCHEMA = (
    "data_stages array<struct<name: string, consumed_train_samples: bigint>>"
)


class RestartPlan(NamedTuple):
    """Input for ``write_resumed_batches``: each run's ``checkpoint_step``, and its stages with their ``status``."""

    checkpoints: DataFrame
    stages: DataFrame


def find_restart(
    runs: DataFrame,
    stages: DataFrame,
    progress: DataFrame,
    files: DataFrame,
    step: int | None = None,
) -> RestartPlan:
    """Plan each run's restart from its latest complete checkpoint, or the one at ``step``, and log a summary."""
    checkpoints = checkpoint(choose_checkpoints(runs, progress, files, step))
    stage_status = checkpoint(
        with_checkpoint(stage_ranges(runs, stages), progress, checkpoints)
    )
    n_resumed, n_fresh = checkpoints.selectExpr(
        "count_if(checkpoint_step > 0)", "count_if(checkpoint_step = 0)"
    ).first()
    logger.info(
        "%d runs restart from a checkpoint, and %d start afresh", n_resumed, n_fresh
    )
    if n_rejected := stage_status.where("status NOT IN ('open', 'done')").count():
        logger.warning("%d stages have no usable counter; see their status", n_rejected)
    return RestartPlan(checkpoints, stage_status)


def find_restart_on_disk(
    runs: DataFrame, stages: DataFrame, step: int | None = None
) -> RestartPlan:
    """Run ``find_restart`` against each run's ``checkpoints_path`` on disk. Only marker files are opened."""
    entries = list_folders(
        repartition_files(
            runs.select(F.col("checkpoints_path").alias("folder")).distinct()
        )
    )
    child_entries = list_folders(
        repartition_files(entries.where("is_dir").select(F.col("path").alias("folder")))
    )
    markers = child_entries.where(
        ~F.col("is_dir") & (base_name("path") == CHECKPOINT_MARKER)
    )

    def read_marker(row: dict) -> Iterator[dict]:
        yield {"content": filesystem.read_text(row["path"])}

    files = checkpoint(flat_map_files(markers, read_marker, "content string"))
    parsed = files.select(
        parent_folder(parent_folder("path")).alias("checkpoints_path"),
        F.regexp_extract(base_name(parent_folder("path")), r"\A[1-9][0-9]*\z", 0)
        .try_cast("bigint")
        .alias("step"),
        F.col("modified_at").alias("saved_at"),
        F.posexplode_outer(F.from_json("content", _COUNTERS_SCHEMA).data_stages).alias(
            "record_id", "counter"
        ),
    )
    progress = salted_join(
        parsed,
        runs.select("run_id", "checkpoints_path"),
        ["checkpoints_path"],
        salt_by=["step"],
    )
    counters = {
        "stage": F.col("counter.name"),
        "consumed_samples": F.col("counter.consumed_train_samples"),
    }
    return find_restart(
        runs,
        stages,
        progress.withColumns(counters).drop("checkpoints_path", "counter"),
        files,
        step,
    )
