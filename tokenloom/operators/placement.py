"""Select the shuffled positions a run uses, and assign each to a rank, micro-batch and step.

A plan is a row describing a run or one stage, with the ``BatchSettings`` columns plus ``run_id`` and ``dataset_id``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenloom.functions.arithmetic import Number, as_long, div, round_down
from tokenloom.functions.token_arrays import concatenate, cast_ids_to_int64
from tokenloom.operators.joins import salted_join
from tokenloom.operators.samples import sample_width
from tokenloom.operators.shards import stored_totals
from tokenloom.operators.shuffle import Order, hash_order, explode_positions
from tokenloom.scratch import checkpoint
from tokenloom.settings import BatchSettings, ShardSettings
from tokenloom.sources.tables import SCHEMAS, create_literal_df

PLACEMENT_COLUMNS = ["position", "sample_id", "rank", "slot", "micro_batch", "step"]


def micro_batch_samples() -> Column:
    """Return the number of samples in one micro-batch across all ranks."""
    return as_long("dp") * F.col("micro_batch_size")


def step_samples() -> Column:
    """Return the number of samples in one training step (the global batch size)."""
    return micro_batch_samples() * F.col("accumulation")


def single_run(spark: SparkSession, settings: BatchSettings) -> DataFrame:
    """Build a ``train_runs`` table from ``settings``, containing run 0 on dataset 0."""
    return create_literal_df(
        spark,
        [{"run_id": 0, "dataset_id": 0, **asdict(settings)}],
        SCHEMAS["train_runs"],
    )


def with_available_samples(plans: DataFrame, lengths: DataFrame) -> DataFrame:
    """Add the dataset's ``stream_tokens`` (null if it has no shards) and the resulting ``n_samples``."""
    plans_with_lengths = salted_join(
        plans, lengths, ["dataset_id"], salt_by=["run_id"], how="left"
    )
    return plans_with_lengths.withColumn(
        "n_samples", div(F.zeroifnull("stream_tokens"), sample_width())
    )


def sample_budget(plans: DataFrame, steps: Number, consumed: Number = 0) -> DataFrame:
    """Add the ``first_position`` and ``end_position`` of ``steps`` steps after ``consumed`` samples.

    Samples are never repeated, so the range is capped at ``n_samples`` regardless of the steps requested.
    """
    requested_end = F.try_add(
        as_long(consumed), F.try_multiply(step_samples(), as_long(steps))
    )
    return plans.withColumns(
        {
            "first_position": as_long(consumed),
            "end_position": F.least(requested_end, "n_samples"),
        }
    )


def keep_full_batches(plans: DataFrame) -> DataFrame:
    """Round ``end_position`` down so that every rank has the same number of full micro-batches."""
    return plans.withColumn(
        "end_position", round_down("end_position", micro_batch_samples())
    )


def plan_runs(runs: DataFrame, lengths: DataFrame) -> DataFrame:
    """Compute each run's position range as a single stage, setting ``error`` if its dataset has no shards."""
    plans = keep_full_batches(
        sample_budget(with_available_samples(runs, lengths), "train_steps")
    )
    return plans.withColumns(
        {
            "start_step": as_long(1),
            "error": F.when(F.isnull("stream_tokens"), "no_shards"),
        }
    )


def plan_single_run(
    lengths: DataFrame, shard_settings: ShardSettings, batch_settings: BatchSettings
) -> DataFrame:
    """Materialize the plan for one run over the shards that documents with these ``n_tokens`` would produce."""
    totals = stored_totals(lengths, [], shard_settings).selectExpr(
        "0L AS dataset_id", "total_tokens AS stream_tokens"
    )
    return checkpoint(
        plan_runs(single_run(lengths.sparkSession, batch_settings), totals)
    )


def assign_ranks(positions: DataFrame) -> DataFrame:
    """Assign positions to ranks round-robin."""
    return positions.withColumn("rank", (F.col("position") % F.col("dp")).cast("int"))


def assign_steps(positions: DataFrame) -> DataFrame:
    """Add each position's ``slot`` in its rank's ``micro_batch``, and its training ``step``."""
    return positions.withColumns(
        {
            "slot": (div("position", "dp") % F.col("micro_batch_size")).cast("int"),
            "micro_batch": div("position", micro_batch_samples()),
            "step": F.col("start_step") + div("position", step_samples()),
        }
    )


def place_samples(
    plans: DataFrame, order: Order = hash_order, sort_by: Sequence[str] = ()
) -> DataFrame:
    """Explode each plan without an ``error`` into one row per position, with the ``PLACEMENT_COLUMNS``."""
    return assign_steps(
        assign_ranks(explode_positions(plans.where(F.isnull("error")), order, sort_by))
    )


def assemble_micro_batches(
    pieces: DataFrame, plan_key: Sequence[str] = ("run_id",)
) -> DataFrame:
    """Concatenate the samples of each rank's micro-batch into ``ids``.

    Input rows may be arbitrary pieces of placed samples. Aggregating directly by micro-batch avoids the
    extra shuffle needed to assemble individual samples first.
    """
    batches = pieces.groupBy(
        *plan_key, "rank", "micro_batch", "step", "sequence_length"
    )
    return batches.agg(concatenate("position", "start").alias("ids"))


def stack_samples(batches: DataFrame) -> DataFrame:
    """Replace each micro-batch's ``ids`` with 2D int64 ``input_ids`` and ``label_ids``, one inner array per sample."""
    length = F.col("sequence_length")
    sample_starts = F.sequence(F.lit(1), F.size("ids"), length + 1)
    stacked = {
        "input_ids": F.transform(
            sample_starts, lambda start: F.slice("ids", start, length)
        ),
        "label_ids": F.transform(
            sample_starts, lambda start: F.slice("ids", start + 1, length)
        ),
    }
    return (
        batches.withColumn("ids", cast_ids_to_int64(F.col("ids")))
        .withColumns(stacked)
        .drop("ids", "sequence_length")
    )


def collate_micro_batches(pieces: DataFrame) -> DataFrame:
    """Collate pieces of placed samples into the ``input_ids`` and ``label_ids`` of each rank's micro-batches."""
    return stack_samples(assemble_micro_batches(pieces))
