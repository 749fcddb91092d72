"""Plan training runs with multiple data stages and resume them from checkpointed progress."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tokenloom.functions.arithmetic import div
from tokenloom.functions.token_arrays import concatenate, cast_ids_to_int64
from tokenloom.operators.blocks import TokenStreams
from tokenloom.operators.joins import salted_join
from tokenloom.operators.placement import (
    assign_ranks,
    keep_full_batches,
    sample_budget,
    step_samples,
    with_available_samples,
)
from tokenloom.operators.samples import sample_width
from tokenloom.operators.shuffle import explode_positions
from tokenloom.operators.spans import sample_ranges
from tokenloom.scratch import checkpoint

PROGRESS_KEY = ["run_id", "stage"]


def stage_ranges(runs: DataFrame, stages: DataFrame) -> DataFrame:
    """Inner join stages to their run's settings, keeping each stage's own ``shuffle_key``.

    A stage lasts until ``next_start``, capped at the run's last step. Also adds ``last_step``,
    ``n_steps`` (possibly 0) and ``repeated_name``, which flags runs with duplicate stage names.
    """
    run_window = Window.partitionBy(
        "run_id"
    )  # Small window: a run's settings file lists only a few stages.
    is_duplicate = (
        F.lag("stage").over(run_window.orderBy("stage")).eqNullSafe(F.col("stage"))
    )
    ordered = stages.withColumns(
        {
            "next_start": F.lead("start_step").over(
                run_window.orderBy("start_step", "stage_no")
            ),
            "repeated_name": is_duplicate,
        }
    ).withColumn("repeated_name", F.max("repeated_name").over(run_window))
    last_step = F.least(F.col("next_start") - 1, "train_steps")
    return ordered.join(runs.drop("shuffle_key"), "run_id").withColumns(
        {
            "last_step": last_step,
            "n_steps": F.greatest(last_step - F.col("start_step") + 1, F.lit(0)),
        }
    )


def latest_progress(progress: DataFrame) -> DataFrame:
    """Return the latest record per run and stage name, by ``(step, saved_at, record_id)``."""
    latest = F.max(F.struct("step", "saved_at", "record_id", "consumed_samples")).alias(
        "newest"
    )
    return progress.groupBy(*PROGRESS_KEY).agg(latest).select(*PROGRESS_KEY, "newest.*")


def with_progress(ranges: DataFrame, progress: DataFrame) -> DataFrame:
    """Add ``saved_step``, ``consumed_samples``, ``remaining_steps`` and a ``status`` to stage ranges.

    The status is the first match among ``repeated_name`` (progress is keyed by name, so it would be
    ambiguous), ``no_progress``, ``negative``, ``uneven`` (not a whole number of steps), ``done`` and ``open``.
    """
    latest = latest_progress(progress).select(
        *PROGRESS_KEY, F.col("step").alias("saved_step"), "consumed_samples"
    )
    last_completed_step = F.greatest(F.col("start_step") - 1, "saved_step")
    consumed = F.col("consumed_samples")
    status = (
        F.when(F.col("repeated_name"), "repeated_name")
        .when(consumed.isNull(), "no_progress")
        .when(consumed < 0, "negative")
        .when(consumed % step_samples() != 0, "uneven")
        .when(F.col("remaining_steps") == 0, "done")
        .otherwise("open")
    )
    return (
        ranges.join(latest, PROGRESS_KEY, "left")
        .withColumn(
            "remaining_steps",
            F.greatest(F.col("last_step") - last_completed_step, F.lit(0)),
        )
        .withColumn("status", status)
    )


def with_checkpoint(
    ranges: DataFrame, progress: DataFrame, checkpoints: DataFrame
) -> DataFrame:
    """Apply ``with_progress`` for a restart, using the counters saved at each run's ``checkpoint_step``.

    A run at step 0 starts from scratch. ``start_step`` is shifted so that a stage's first remaining step resumes
    right after ``consumed_samples``, even if that counter is inconsistent with the completed steps.
    """
    restarted = ranges.join(checkpoints, "run_id")
    checkpoint_steps = checkpoints.select(
        "run_id", F.col("checkpoint_step").alias("step")
    )
    saved = progress.join(checkpoint_steps.where("step > 0"), ["run_id", "step"])
    initial = restarted.where("checkpoint_step = 0").selectExpr(
        *PROGRESS_KEY, "0L AS step", "0L AS consumed_samples"
    )
    stage_progress = with_progress(
        restarted, saved.unionByName(initial, allowMissingColumns=True)
    )
    resume_step = F.col("last_step") - F.col("remaining_steps") + 1
    adjusted_start = F.when(
        F.col("status") == "open", resume_step - div("consumed_samples", step_samples())
    )
    return stage_progress.withColumn(
        "start_step", F.coalesce(adjusted_start, "start_step")
    )


def plan_stages(ranges: DataFrame, lengths: DataFrame) -> DataFrame:
    """Plan each stage's position range for a new run, setting ``error`` for runs with duplicate stage names."""
    plans = keep_full_batches(
        sample_budget(with_available_samples(ranges, lengths), "n_steps")
    )
    return plans.withColumn("error", F.when(F.col("repeated_name"), "repeated_name"))


def plan_resume(progressed: DataFrame, lengths: DataFrame) -> DataFrame:
    """Plan each stage's unconsumed positions, setting ``error`` if it lacks valid progress or shards."""
    plans = sample_budget(
        with_available_samples(progressed, lengths),
        "remaining_steps",
        consumed="consumed_samples",
    )
    return keep_full_batches(plans).withColumn("error", _error_unless("open", "done"))


def plan_resume_without_skip(progressed: DataFrame, lengths: DataFrame) -> DataFrame:
    """Plan the remaining steps from position 0, without skipping samples that were already consumed."""
    plans = keep_full_batches(
        sample_budget(with_available_samples(progressed, lengths), "remaining_steps")
    )
    resume_step = F.col("last_step") - F.col("remaining_steps") + 1
    return plans.withColumns(
        {"start_step": resume_step, "error": _error_unless("open", "done", "uneven")}
    )


def stage_overlap(plans: DataFrame) -> DataFrame:
    """For each pair of stages in a run, count the samples used by each stage and by both.

    Samples are first counted by the set of stages that use them. Stage pairs are then generated from those
    aggregates, so the sample-level work stays linear.
    """
    multi_stage = plans.withColumn(
        "n_stages", F.count("*").over(Window.partitionBy("run_id"))
    ).where("n_stages > 1")
    overlap_counts = (
        explode_positions(multi_stage)
        .groupBy("run_id", "sample_id")
        .agg(F.sort_array(F.collect_list("stage_no")).alias("stages"))
        .where(F.size("stages") > 1)
        .groupBy("run_id", "stages")
        .count()
        .withColumn("stage_a", F.explode("stages"))
        .withColumn(
            "stage_b",
            F.explode(F.filter("stages", lambda stage: stage > F.col("stage_a"))),
        )
        .groupBy("run_id", "stage_a", "stage_b")
        .agg(F.sum("count").alias("shared"))
    )
    following_window = (
        Window.partitionBy("run_id")
        .orderBy("stage_no")
        .rowsBetween(1, Window.unboundedFollowing)
    )
    other_stage = F.struct(
        F.col("stage_no").alias("stage_b"), F.col("end_position").alias("samples_b")
    )
    pairs = multi_stage.withColumn(
        "later", F.collect_list(other_stage).over(following_window)
    ).select(
        "run_id",
        F.col("stage_no").alias("stage_a"),
        F.col("end_position").alias("samples_a"),
        F.inline("later"),
    )
    return pairs.join(
        overlap_counts.hint("merge"), ["run_id", "stage_a", "stage_b"], "left"
    ).fillna(0, ["shared"])


def samples_for_steps(
    steps: DataFrame, ranges: DataFrame, streams: TokenStreams
) -> DataFrame:
    """Return the samples and tokens that each ``(run_id, step)`` trained on, using the stage active at that step."""
    step = F.col("step")
    step_stages = salted_join(
        steps,
        with_available_samples(ranges, streams.lengths),
        ["run_id"],
        salt_by=["step"],
    ).where(
        (step >= F.col("start_step"))
        & (F.isnull("next_start") | (step < F.col("next_start")))
    )
    consumed_samples = (step - F.col("start_step")) * step_samples()
    plans = checkpoint(
        keep_full_batches(
            sample_budget(step_stages, steps=1, consumed=consumed_samples)
        )
    )
    sample_cols = ["run_id", "step", "position", "sample_id", "rank"]
    sample_spans = streams.read(
        sample_ranges(assign_ranks(explode_positions(plans)), sample_width()),
        keep=sample_cols,
    )
    return sample_spans.groupBy(*sample_cols).agg(
        cast_ids_to_int64(concatenate("start")).alias("input_ids")
    )


def _error_unless(*valid_statuses: str) -> Column:
    return F.when(~F.col("status").isin(*valid_statuses), F.col("status")).when(
        F.isnull("stream_tokens"), "no_shards"
    )
