"""Train all runs together on their staged batches, saving checkpoints at regular intervals.

This simulates a launch on exactly the samples and steps that the accelerators will receive, and shows whether
the data contains a learnable signal.

```
counts/<launch>/   incremental counts for each run and checkpoint in that launch
history/           one row per checkpoint, written last; counts without a matching row are ignored
```
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tokenloom.functions.arithmetic import ceil_div, div, round_down
from tokenloom.operators.blocks import TokenStreams
from tokenloom.operators.joins import lookup_join
from tokenloom.operators.pair_counts import assemble_samples, part_count
from tokenloom.operators.placement import place_samples, step_samples
from tokenloom.operators.samples import sample_width
from tokenloom.operators.spans import sample_ranges
from tokenloom.operators.stages import plan_stages, stage_ranges
from tokenloom.scratch import checkpoint
from tokenloom.session import use_small_arrow_batches
from tokenloom.sources import filesystem
from tokenloom.sources.tables import create_literal_df, write_table
from tokenloom.training.model import COUNTS_SCHEMA, count_pairs, compute_step_losses

_HISTORY_SCHEMA = "run_id bigint, step bigint, n_samples bigint, n_tokens bigint, mean_loss double, launch string"


class Trainer:
    """Trains runs and stores their checkpoints under ``path``. Only one launch may write to it at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = filesystem.qualify_path(spark, path)

    def launch(
        self,
        runs: DataFrame,
        stages: DataFrame,
        streams: TokenStreams,
        stops: DataFrame | None = None,
    ) -> None:
        """Train each run from its latest checkpoint until its steps or samples are exhausted.

        A run saves a checkpoint at every multiple of its ``checkpoint_interval`` that has new samples, and after
        its last step. As in data loading, runs with no stages or with duplicate stage names are skipped.

        Args:
            stops: ``(run_id, stop_step)`` rows. Each listed run pauses at its last checkpoint at or before that step.
        """
        runs_with_stops = (
            runs.withColumn("stop_step", F.lit(None))
            if stops is None
            else runs.join(stops, "run_id", "left")
        )
        n_stage_pairs = (F.col("end_position") - F.col("first_position")) * F.col(
            "sequence_length"
        )
        n_parts = part_count(F.sum(n_stage_pairs).over(Window.partitionBy("run_id")))
        remaining_stages = self._remaining(
            plan_stages(stage_ranges(runs_with_stops, stages), streams.lengths)
        )
        plans = checkpoint(remaining_stages.withColumn("n_parts", n_parts))
        n_pairs = plans.agg(F.zeroifnull(F.sum(n_stage_pairs))).first()[0]
        checkpoint_step = F.least(
            ceil_div("step", "checkpoint_interval") * F.col("checkpoint_interval"),
            "final_step",
        )
        placements = place_samples(plans).withColumns(
            {"step": checkpoint_step, "model_id": F.col("run_id")}
        )
        sample_cols = ["stage_no", "position", "sequence_length", "vocab_size"]
        fragments = streams.read(
            sample_ranges(placements, sample_width()),
            keep=["model_id", "n_parts", "step", *sample_cols],
        )
        samples = assemble_samples(
            fragments, sample_cols, F.col("position") * sample_width(), n_pairs
        )

        launch_id = uuid.uuid4().hex
        prior_counts = self._saved_counts().withColumn("step", F.lit(0))
        with use_small_arrow_batches(self.spark):
            counts = count_pairs(samples, n_pairs).withColumn(
                "launch", F.lit(launch_id)
            )
            counts = write_table(counts, f"{self.path}/counts/{launch_id}")
            losses = (
                compute_step_losses(counts.unionByName(prior_counts), runs)
                .where("step > 0")
                .join(runs, "run_id")
            )
        n_samples = div("n_tokens", "sequence_length").alias("n_samples")
        history = losses.select(
            "run_id",
            "step",
            n_samples,
            "n_tokens",
            "mean_loss",
            F.lit(launch_id).alias("launch"),
        )
        # Write all of a run's checkpoints to the same file so that an interrupted write leaves no gaps in its history.
        history.repartition("run_id").write.parquet(
            f"{self.path}/history", mode="append"
        )

    def history(self) -> DataFrame:
        """Return each checkpoint's ``step``, with sample and token counts and ``mean_loss`` since the previous one.

        The samples are scored using the previous checkpoint, so within a stage this is a held-out loss.
        """
        return self._read("history", _HISTORY_SCHEMA).drop("launch")

    def model(self, step: int | None = None) -> DataFrame:
        """Return the count ``n`` per ``input`` and ``label`` as of each run's latest checkpoint at or before ``step``."""
        return (
            self._saved_counts(step)
            .groupBy("run_id", "input", "label")
            .agg(F.sum("n").alias("n"))
        )

    def _saved_counts(self, step: int | None = None) -> DataFrame:
        """Return the incremental counts of committed checkpoints, optionally only those at or before ``step``."""
        join_keys = ["run_id", "step", "launch"]
        checkpoints = self._read("history", _HISTORY_SCHEMA).select(*join_keys)
        if step is not None:
            checkpoints = checkpoints.where(F.col("step") <= step)
        counts = self._read("counts", f"{COUNTS_SCHEMA}, launch string")
        return lookup_join(counts, checkpoints, join_keys, salt_by=["input", "label"])

    def _read(self, table: str, schema: str) -> DataFrame:
        if filesystem.describe(f"{self.path}/{table}") is None:
            return create_literal_df(self.spark, [], schema)
        return (
            self.spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(f"{self.path}/{table}")
        )

    def _remaining(self, stage_plans: DataFrame) -> DataFrame:
        """Restrict the stage plans to this launch's steps and add ``final_step``, each run's last step with samples."""

        def count_samples_through(step: Column) -> Column:
            return F.try_multiply(
                F.greatest(step - F.col("start_step") + 1, F.lit(0)), step_samples()
            )

        latest_checkpoints = (
            self.history().groupBy("run_id").agg(F.max("step").alias("saved_step"))
        )
        last_step = F.col("start_step") + div(F.col("end_position") - 1, step_samples())
        pause_step = F.when(
            F.col("stop_step") < F.col("final_step"),
            round_down("stop_step", "checkpoint_interval"),
        )
        return (
            stage_plans.where("error IS NULL AND end_position > 0")
            .withColumn(
                "final_step", F.max(last_step).over(Window.partitionBy("run_id"))
            )
            .join(latest_checkpoints, "run_id", "left")
            .withColumn(
                "first_position", count_samples_through(F.zeroifnull("saved_step"))
            )
            .withColumn(
                "end_position",
                F.least(
                    "end_position",
                    count_samples_through(F.coalesce(pause_step, "final_step")),
                ),
            )
            .where("first_position < end_position")
        )
