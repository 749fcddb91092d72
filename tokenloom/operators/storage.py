"""Storage usage and checkpoint audits over a file listing with the ``stored_files`` schema.

Folder containment is computed without a pairwise prefix join. Each path is exploded into its few ancestors,
which are aggregated map-side and then matched with an equi-join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokenloom.functions.arithmetic import div
from tokenloom.functions.paths import parent_folder
from tokenloom.operators.joins import explode_range, lookup_join
from tokenloom.scratch import checkpoint

# Completion marker: the last file a trainer writes to a checkpoint folder.
CHECKPOINT_MARKER = "progress.json"


def folder_sizes(files: DataFrame) -> DataFrame:
    """Return the ``depth`` and size of every folder, whether listed or implied by a path.

    ``n_files`` and ``total_bytes`` are recursive; ``own_bytes`` covers only files directly in the folder.
    The root folder has an empty name and depth 0.
    """
    folder_path = F.when(F.col("is_dir"), F.col("path")).otherwise(
        parent_folder("path")
    )
    direct_totals = files.groupBy(folder_path.alias("home")).agg(*_file_totals())
    ancestors = direct_totals.withColumn("names", F.split("home", "/")).select(
        "*", F.posexplode("names").alias("depth", "name")
    )
    return (
        ancestors.withColumn(
            "folder", F.array_join(F.slice("names", 1, F.col("depth") + 1), "/")
        )
        .groupBy("folder", "depth")
        .agg(
            F.sum("n_files").alias("n_files"),
            F.sum("total_bytes").alias("total_bytes"),
            F.sum(F.expr("if(folder = home, total_bytes, 0)")).alias("own_bytes"),
        )
    )


def storage_usage(runs: DataFrame, files: DataFrame) -> DataFrame:
    """Return recursive file and byte counts for each non-hidden ``entry`` in each run's checkpoint folder."""
    last_modified = F.max(F.when(~F.col("is_dir"), F.col("modified_at"))).alias(
        "last_modified"
    )
    entries = (
        _explode_ancestor_folders(files)
        .where(~F.col("entry").startswith("."))
        .groupBy("checkpoints_path", "entry")
        .agg(*_file_totals(), last_modified)
    )
    run_entries = lookup_join(
        entries,
        runs.select("run_id", "checkpoints_path"),
        ["checkpoints_path"],
        salt_by=["entry"],
    )
    return run_entries.select(
        "run_id", "entry", "n_files", "total_bytes", "last_modified"
    )


def checkpoint_audit(
    runs: DataFrame, progress: DataFrame, files: DataFrame
) -> DataFrame:
    """Classify each run's expected checkpoints as ``complete``, ``partial`` or ``missing``.

    ``resume_here`` flags the latest complete checkpoint of each run.
    """
    max_steps = progress.groupBy("run_id").agg(F.max("step").alias("reached"))
    n_expected = div(F.least("reached", "train_steps"), "checkpoint_interval")
    checkpoint_numbers = explode_range(
        runs.join(max_steps, "run_id"), 1, n_expected + 1, "number"
    )
    step = F.col("number") * F.col("checkpoint_interval")
    expected = checkpoint_numbers.select(
        "run_id",
        "checkpoints_path",
        step.alias("step"),
        step.cast("string").alias("entry"),
    )

    marker_path = F.concat_ws(
        "/", "checkpoints_path", "entry", F.lit(CHECKPOINT_MARKER)
    )
    actual = (
        _explode_ancestor_folders(files)
        .where(F.col("entry").rlike(r"\A[0-9]+\z"))
        .groupBy("checkpoints_path", "entry")
        .agg(
            F.bool_or(~F.col("is_dir") & (F.col("path") == marker_path)).alias(
                "complete"
            )
        )
    )
    audited = checkpoint(
        expected.join(actual, ["checkpoints_path", "entry"], "left").select(
            "run_id", "step", "complete"
        )
    )
    latest = (
        audited.where("complete")
        .groupBy("run_id")
        .agg(F.max("step").alias("step"), F.lit(True).alias("newest"))
    )
    status = (
        F.when(F.col("complete"), "complete")
        .when(~F.col("complete"), "partial")
        .otherwise("missing")
    )
    return audited.join(latest, ["run_id", "step"], "left").select(
        "run_id",
        "step",
        status.alias("status"),
        F.isnotnull("newest").alias("resume_here"),
    )


def choose_checkpoints(
    runs: DataFrame, progress: DataFrame, files: DataFrame, step: int | None = None
) -> DataFrame:
    """Return the ``checkpoint_step`` to resume each run from: its latest complete checkpoint, or 0 if none.

    If ``step`` is given, return that step instead, or null for runs where it is missing or partial.
    """
    is_selected = (
        F.col("resume_here")
        if step is None
        else (F.col("status") == "complete") & (F.col("step") == step)
    )
    selected = runs.select("run_id").join(
        checkpoint_audit(runs, progress, files).where(is_selected), "run_id", "left"
    )
    return selected.select(
        "run_id",
        (F.zeroifnull("step") if step is None else F.col("step")).alias(
            "checkpoint_step"
        ),
    )


def _explode_ancestor_folders(files: DataFrame) -> DataFrame:
    """Explode each path into one row per ancestor folder, with the next path component as ``entry``."""
    split_paths = files.withColumn("names", F.split("path", "/"))
    levels = split_paths.select(
        "*", F.posexplode("names").alias("depth", "entry")
    ).where("depth > 0")
    return levels.withColumn(
        "checkpoints_path", F.array_join(F.slice("names", 1, F.col("depth")), "/")
    )


def _file_totals() -> list[Column]:
    return [
        F.count_if(~F.col("is_dir")).alias("n_files"),
        F.sum(F.expr("if(is_dir, 0, size_bytes)")).alias("total_bytes"),
    ]
