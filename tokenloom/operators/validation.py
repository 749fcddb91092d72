"""Validate stored tokens against manifests and run settings before training starts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StringType, StructField, StructType

from tokenloom.functions.strict_json import parse_object
from tokenloom.functions.token_arrays import token_array_length
from tokenloom.operators.blocks import BLOCK_KEY, SHARD_KEY, block_offsets
from tokenloom.operators.joins import broadcast_if_small, lookup_join, salted_join
from tokenloom.operators.placement import micro_batch_samples, with_available_samples
from tokenloom.scratch import checkpoint

_MANIFEST_COLUMNS = ["num_shards", "tokens_per_shard", "total_tokens", "vocab_size"]
_AUDIT_COLUMNS = ["n_stale", "n_missing", "n_wrong_size", "n_bad_ids", "token_surplus"]


def audit_datasets(datasets: DataFrame, blocks: DataFrame) -> DataFrame:
    """Reconcile each dataset's shards against its manifest.

    Counts stale shards (``shard_no >= num_shards``), missing and incorrectly sized shards, out-of-vocabulary
    ids and surplus tokens. The ``verdict`` is ``ok``, ``damaged`` or ``no_manifest``.
    """
    parsed = parse_object(
        datasets,
        "manifest",
        StructType([StructField(name, LongType()) for name in _MANIFEST_COLUMNS]),
    )
    has_valid_manifest = F.expr(
        " AND ".join(f"{name} >= 0" for name in _MANIFEST_COLUMNS)
    )
    expected = parsed.select(
        "dataset_id", *_MANIFEST_COLUMNS, has_valid_manifest.alias("usable")
    )

    n_invalid_ids = token_array_length(
        F.filter("ids", lambda token: token >= F.col("vocab_size"))
    )
    actual = (
        lookup_join(blocks, expected, ["dataset_id"], salt_by=BLOCK_KEY)
        .groupBy(*SHARD_KEY, "num_shards", "tokens_per_shard")
        .agg(
            F.sum(token_array_length("ids")).alias("n_tokens"),
            F.sum(n_invalid_ids).alias("n_bad_ids"),
        )
        .groupBy("dataset_id")
        .agg(
            F.count("*").alias("n_shards"),
            F.sum("n_tokens").alias("n_tokens"),
            F.count_if(F.expr("shard_no >= num_shards")).alias("n_stale"),
            F.count_if(F.expr("n_tokens <> tokens_per_shard")).alias("n_wrong_size"),
            F.sum("n_bad_ids").alias("n_bad_ids"),
        )
    )
    audited = (
        expected.join(actual, "dataset_id", "left")
        .fillna(0, actual.drop("dataset_id").columns)
        .withColumn("n_missing", F.expr("try_subtract(num_shards, n_shards - n_stale)"))
        .withColumn("token_surplus", F.try_subtract("n_tokens", "total_tokens"))
    )
    matches_manifest = F.expr(" AND ".join(f"{name} = 0" for name in _AUDIT_COLUMNS))
    verdict = F.when(
        F.col("usable"), F.when(matches_manifest, "ok").otherwise("damaged")
    ).otherwise("no_manifest")
    audit_metrics = [
        F.when(F.col("usable"), F.col(name)).alias(name) for name in _AUDIT_COLUMNS
    ]
    return audited.select(
        "dataset_id", "n_shards", "n_tokens", *audit_metrics, verdict.alias("verdict")
    )


def launch_checks(
    runs: DataFrame, stages: DataFrame, datasets: DataFrame, lengths: DataFrame
) -> DataFrame:
    """Return one row per run and ``problem`` with its dataset, stages or tokenizer. Valid runs produce no rows."""
    manifest_schema = (
        StructType()
        .add("tokenizer", StringType())
        .add("eos_token_id", DecimalType(38))
        .add("vocab_size", DecimalType(38))
    )
    manifests = parse_object(datasets, "manifest", manifest_schema).select(
        "dataset_id", F.struct(*manifest_schema.names).alias("manifest")
    )
    stage_stats = stages.groupBy("run_id").agg(
        F.min("start_step").alias("first_start"),
        (F.count_distinct("stage") < F.count("*")).alias("repeated_name"),
    )
    enriched_runs = (
        with_available_samples(runs, lengths)
        .join(manifests, "dataset_id", "left")
        .join(stage_stats, "run_id", "left")
    )
    checks = {
        "unknown_dataset": F.isnull("manifest"),
        "no_shards": F.isnull("stream_tokens"),
        "too_little_data": F.isnotnull("stream_tokens")
        & (F.col("n_samples") < micro_batch_samples()),
        "no_stages": F.isnull("first_start"),
        "repeated_stage_name": F.col("repeated_name"),
        "late_first_stage": F.col("first_start") > 1,
        "tokenizer_differs": F.col("tokenizer") != F.col("manifest.tokenizer"),
        "eos_differs": F.col("eos_token") != F.col("manifest.eos_token_id"),
        "vocab_too_small": F.col("vocab_size") < F.col("manifest.vocab_size"),
    }
    problems = F.array_compact(
        F.array(*(F.when(failed, name) for name, failed in checks.items()))
    )
    return enriched_runs.select("run_id", F.explode(problems).alias("problem"))


def vocab_range_check(runs: DataFrame, blocks: DataFrame) -> DataFrame:
    """Count the out-of-vocabulary ids in each run's dataset and find the position of the first.

    Most blocks are pruned by their maximum id. Runs with the same dataset and vocabulary size share one check.
    """
    block_stats = checkpoint(
        blocks.select(
            *BLOCK_KEY,
            token_array_length("ids").alias("n_tokens"),
            F.array_max("ids").alias("max_id"),
        )
    )
    vocab_key = ["dataset_id", "vocab_size"]
    vocab_limits = runs.select(*vocab_key).distinct()
    candidate_blocks = lookup_join(
        block_offsets(block_stats), vocab_limits, ["dataset_id"], BLOCK_KEY
    ).where("max_id >= vocab_size")
    violations = (
        blocks.join(broadcast_if_small(checkpoint(candidate_blocks)), BLOCK_KEY)
        .select(
            *vocab_key, "shard_no", "start", F.posexplode("ids").alias("place", "token")
        )
        .where("token >= vocab_size")
        .groupBy(*vocab_key)
        .agg(
            F.count("*").alias("n_bad"),
            F.count_distinct("shard_no").alias("n_bad_shards"),
            F.min(F.col("start") + F.col("place")).alias("first_bad_position"),
        )
    )
    totals = block_stats.groupBy("dataset_id").agg(
        F.sum("n_tokens").alias("n_tokens"), F.max("max_id").alias("max_id")
    )
    vocab_stats = vocab_limits.join(totals, "dataset_id", "left").join(
        violations, vocab_key, "left"
    )
    return (
        salted_join(runs, vocab_stats, vocab_key, salt_by=["run_id"])
        .select(
            "run_id",
            "n_tokens",
            "max_id",
            "n_bad",
            "n_bad_shards",
            "first_bad_position",
        )
        .fillna(0, ["n_tokens", "n_bad", "n_bad_shards"])
    )
