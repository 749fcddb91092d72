"""Reports on the data requirements, consumption and lineage of training runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenloom.functions.arithmetic import div
from tokenloom.functions.token_arrays import count_token
from tokenloom.operators.blocks import TokenStreams, shard_sizes
from tokenloom.operators.chains import resolve_chains
from tokenloom.operators.joins import salted_join
from tokenloom.operators.placement import place_samples, plan_runs, step_samples
from tokenloom.operators.samples import sample_width
from tokenloom.operators.spans import sample_ranges
from tokenloom.operators.stages import latest_progress
from tokenloom.scratch import checkpoint


def data_shortfall(runs: DataFrame, lengths: DataFrame) -> DataFrame:
    """Compare each run's required and available samples, and report how many tokens are missing."""
    needed_samples = step_samples() * F.col("train_steps")
    return plan_runs(runs, lengths).select(
        "run_id",
        needed_samples.alias("needed_samples"),
        F.col("n_samples").alias("available_samples"),
        F.col("end_position").alias("used_samples"),
        div("end_position", step_samples()).alias("complete_steps"),
        F.greatest(
            needed_samples * sample_width() - F.zeroifnull("stream_tokens"), F.lit(0)
        ).alias("missing_tokens"),
        F.try_divide(needed_samples, "n_samples").alias("demand_ratio"),
    )


def step_summary(runs: DataFrame, streams: TokenStreams) -> DataFrame:
    """Count samples, input tokens, EOS labels and shards read per run and step, and flag complete steps."""
    is_sample_start = F.col("start") == F.col("range_start")
    first_input_is_eos = is_sample_start & (F.col("ids")[0] == F.col("eos_token"))
    eos_labels = count_token("ids", F.col("eos_token")) - first_input_is_eos.cast("int")
    step_cols = ["run_id", "step", "sequence_length", "step_samples"]
    used_ranges = _used_ranges(runs, streams).withColumn("step_samples", step_samples())
    per_shard = (
        streams.read(used_ranges, keep=[*step_cols, "eos_token", "range_start"])
        .groupBy(*step_cols, "shard_no")
        .agg(
            F.count_if(is_sample_start).alias("n_samples"),
            F.sum(eos_labels).alias("eos_labels"),
        )
    )
    n_samples = F.sum("n_samples")
    summary = per_shard.groupBy(*step_cols).agg(
        n_samples.alias("n_samples"),
        (n_samples == F.col("step_samples")).alias("complete"),
        (n_samples * F.col("sequence_length")).alias("input_tokens"),
        F.sum("eos_labels").alias("eos_labels"),
        F.count("*").alias("n_shards"),
    )
    return summary.drop("sequence_length", "step_samples")


def shard_consumption(runs: DataFrame, streams: TokenStreams) -> DataFrame:
    """Report the tokens and samples each run reads from each shard of its dataset, and the first step to read it."""
    usage = (
        streams.locate(_used_ranges(runs, streams))
        .groupBy("run_id", "shard_no")
        .agg(
            F.sum("n_tokens").alias("used_tokens"),
            F.count_distinct("sample_id").alias("n_samples"),
            F.min("step").alias("first_step"),
        )
    )
    dataset_runs = runs.select("dataset_id", "run_id")
    run_shards = salted_join(
        shard_sizes(streams.sizes), dataset_runs, ["dataset_id"], salt_by=["shard_no"]
    )
    report = run_shards.select("run_id", "shard_no", "n_tokens").join(
        usage, ["run_id", "shard_no"], "left"
    )
    return report.fillna(0, ["used_tokens", "n_samples"])


def consumption_stats(
    datasets: DataFrame, runs: DataFrame, progress: DataFrame
) -> DataFrame:
    """Count each dataset's runs, and the samples and input tokens consumed as of their latest checkpoints."""
    consumed_per_run = (
        latest_progress(progress)
        .groupBy("run_id")
        .agg(F.sum(F.greatest("consumed_samples", F.lit(0))).alias("samples"))
    )
    per_dataset = (
        runs.join(consumed_per_run, "run_id", "left")
        .groupBy("dataset_id")
        .agg(
            F.count("*").alias("n_runs"),
            F.sum("samples").alias("samples"),
            F.sum(F.col("samples") * F.col("sequence_length")).alias("tokens"),
        )
    )
    report = datasets.select("dataset_id", "folder").join(
        per_dataset, "dataset_id", "left"
    )
    return report.fillna(0, ["n_runs", "samples", "tokens"])


def resume_lineage(runs: DataFrame) -> DataFrame:
    """Follow ``resumed_from`` to each run's root, and sum the training tokens inherited from its ancestors.

    ``status`` is ``rooted``, ``broken`` (an ancestor is unknown) or ``cycle``; metrics are null unless rooted.
    """
    parents = runs.select(
        F.col("run_id").alias("parent"),
        (step_samples() * F.col("sequence_length")).alias("step_tokens"),
    )
    children = runs.select(
        "run_id", "resumed_step", F.coalesce("resumed_from", "run_id").alias("parent")
    )
    has_parent = F.expr("parent <> run_id AND step_tokens IS NOT NULL")
    inherited_tokens = F.try_multiply(
        F.greatest("resumed_step", F.lit(0)), "step_tokens"
    )
    edges = salted_join(
        children, parents, ["parent"], salt_by=["run_id"], how="left"
    ).select(
        F.col("run_id").alias("node"),
        F.when(has_parent, F.col("parent")).alias("next"),
        has_parent.cast("bigint").alias("depth"),
        F.when(has_parent, inherited_tokens).otherwise(0).alias("tokens"),
    )
    chain_ends = resolve_chains(edges, sums=["depth", "tokens"]).withColumn(
        "parent", F.coalesce("end", "node")
    )
    roots = children.where("parent = run_id").select(
        "parent", F.col("run_id").alias("root_run_id")
    )
    has_root = F.isnotnull("root_run_id")
    return salted_join(
        chain_ends, roots, ["parent"], salt_by=["node"], how="left"
    ).select(
        F.col("node").alias("run_id"),
        F.when(has_root, "rooted")
        .when(F.isnull("end"), "cycle")
        .otherwise("broken")
        .alias("status"),
        "root_run_id",
        F.when(has_root, F.col("depth").cast("int")).alias("depth"),
        F.when(has_root, F.col("tokens")).alias("inherited_tokens"),
    )


def _used_ranges(runs: DataFrame, streams: TokenStreams) -> DataFrame:
    return sample_ranges(
        place_samples(checkpoint(plan_runs(runs, streams.lengths))), sample_width()
    )
