"""Loading jobs that turn stored tokens into training data for each rank and step.

The jobs take plans from ``plan_runs``, ``plan_stages`` or ``plan_resume``, and write two tables under
``output_path``. ``plans`` has one row per run or stage with its ``total_tokens``, ``available_samples``,
``used_samples`` and, if it was rejected, an ``error``. The second table holds the output for the valid plans.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenloom.functions.token_arrays import concatenate
from tokenloom.operators.blocks import TokenStreams
from tokenloom.operators.placement import (
    PLACEMENT_COLUMNS,
    assemble_micro_batches,
    place_samples,
    stack_samples,
)
from tokenloom.operators.samples import sample_width, shift_labels
from tokenloom.operators.shuffle import Order, hash_order
from tokenloom.operators.spans import sample_ranges
from tokenloom.operators.stages import plan_resume, plan_resume_without_skip
from tokenloom.operators.twister import flag_invalid_shuffle_keys
from tokenloom.plans.segments import with_segment, write_segments
from tokenloom.session import parallelism
from tokenloom.sources.tables import write_table

logger = logging.getLogger(__name__)

PLAN_LABELS = ("stage_no", "skip_consumed")


class LoadResult(NamedTuple):
    """The two tables written by a loading job."""

    plans: DataFrame
    rows: DataFrame


def write_batches(
    plans: DataFrame, streams: TokenStreams, output_path: str, order: Order = hash_order
) -> LoadResult:
    """Write micro-batches to ``<output_path>/batches``, partitioned by rank, and return their inputs and labels.

    Each token is stored once: ``ids`` concatenates a batch's samples of ``sequence_length + 1`` tokens.
    Plans of the same run are distinguished by whichever ``PLAN_LABELS`` columns are present.
    """
    label_columns = [name for name in PLAN_LABELS if name in plans.columns]
    plans, pieces = _read_for_ranks(
        plans, streams, output_path, order, keep=[*label_columns, "sequence_length"]
    )
    batches = assemble_micro_batches(pieces, ["run_id", *label_columns, "segment"])
    written = write_segments(
        batches, f"{output_path}/batches", ["run_id", "step", "micro_batch"], ["rank"]
    )
    return LoadResult(plans, stack_samples(written))


def write_samples(
    plans: DataFrame, streams: TokenStreams, output_path: str, order: Order = hash_order
) -> LoadResult:
    """Like ``write_batches``, but write one row per sample for trainers that do their own collation."""
    plans, pieces = _read_for_ranks(
        plans, streams, output_path, order, keep=["sample_id", "slot"]
    )
    samples = pieces.groupBy("run_id", "segment", *PLACEMENT_COLUMNS).agg(
        concatenate("start").alias("ids")
    )
    written = write_segments(
        samples, f"{output_path}/batches", ["run_id", "step", "position"], ["rank"]
    )
    return LoadResult(plans, shift_labels(written))


def write_resumed_batches(
    stage_progress: DataFrame,
    streams: TokenStreams,
    output_path: str,
    skip_consumed: bool = True,
    order: Order = hash_order,
) -> LoadResult:
    """Run ``write_batches`` for the remaining steps of stages from ``with_progress`` or ``with_checkpoint``.

    Args:
        skip_consumed: if true, resume after a stage's consumed samples; otherwise restart from its first sample.
    """
    plans = (plan_resume if skip_consumed else plan_resume_without_skip)(
        stage_progress, streams.lengths
    )
    return write_batches(plans, streams, output_path, order)


def read_rank(
    spark: SparkSession, output_path: str, run_id: int, rank: int
) -> DataFrame:
    """Read the ``input_ids`` and ``label_ids`` for one rank of a run, in training order."""
    rows = (
        spark.read.parquet(f"{output_path}/batches/rank={rank}")
        .where(F.col("run_id") == run_id)
        .drop("segment")
    )
    if "position" in rows.columns:
        return shift_labels(rows.orderBy("step", "position"))
    return stack_samples(rows.orderBy("step", "micro_batch"))


def write_placements(
    plans: DataFrame, output_path: str, order: Order = hash_order
) -> LoadResult:
    """Write each stage's sample placements, without tokens, to ``<output_path>/placements``. Each file is sorted."""
    plans, _ = _write_plans(plans, output_path, order)
    placements = place_samples(plans, order, sort_by=["run_id", "stage_no"])
    return LoadResult(
        plans,
        write_table(
            placements.select("run_id", "stage_no", "stage", *PLACEMENT_COLUMNS),
            f"{output_path}/placements",
        ),
    )


def _read_for_ranks(
    plans: DataFrame,
    streams: TokenStreams,
    output_path: str,
    order: Order,
    keep: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Write the plans and return them with their sample pieces, repartitioned to match the output layout."""
    plans, used_tokens = _write_plans(plans, output_path, order)
    token_offset = (
        (F.col("step") - 1)
        * F.col("accumulation")
        * F.col("micro_batch_size")
        * sample_width()
    )
    placements = with_segment(place_samples(plans, order), token_offset, used_tokens)
    segment_key = ["run_id", "rank", "segment"]
    pieces = streams.read(
        sample_ranges(placements, sample_width()),
        [*segment_key, "step", "micro_batch", "position", *keep],
    )
    return plans, pieces.repartition(parallelism(plans.sparkSession), *segment_key)


def _write_plans(
    plans: DataFrame, output_path: str, order: Order
) -> tuple[DataFrame, int]:
    """Write the plans and return them with the total token count of the samples they use."""
    plans = flag_invalid_shuffle_keys(plans, order)
    used_samples = F.when(
        F.isnull("error"), F.greatest(F.expr("end_position - first_position"), F.lit(0))
    ).otherwise(0)
    metrics = {
        "total_tokens": F.zeroifnull("stream_tokens"),
        "available_samples": F.col("n_samples"),
        "used_samples": used_samples,
    }
    path = f"{output_path}/plans"
    plans = write_table(plans.withColumns(metrics), path)
    n_rejected, used_tokens = plans.agg(
        F.count("error"), F.sum(F.col("used_samples") * sample_width())
    ).first()
    if n_rejected:
        logger.warning(
            "%d runs or stages were rejected; see the column error of %s",
            n_rejected,
            path,
        )
    return plans, used_tokens or 0
