"""Queries that validate, plan and report on training runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenloom.operators import run_reports, stages, validation
from tokenloom.plans.progress import ProgressTable
from tokenloom.queries import sql_parts as sql
from tokenloom.queries.inputs import (
    load_stages_with_progress,
    load_stream_lengths,
    load_run_streams,
)
from tokenloom.scratch import checkpoint, new_temp_path
from tokenloom.sources.tables import read_table, read_tables
from tokenloom.streaming.runtime import split_into_batches


def launch_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each run's settings, stages and dataset before training and return any problems found."""
    tables = read_tables(spark, data_dir, "train_runs", "run_stages", "datasets")
    return validation.launch_checks(*tables, load_stream_lengths(spark, data_dir))


LAUNCH_CHECKS_SQL = f"""
    WITH {sql.RUNS},
    described AS (SELECT *, {sql.json_object("manifest")} AS j FROM runs JOIN datasets USING (dataset_id)),
    staged AS (SELECT * FROM run_stages WHERE run_id IN (SELECT run_id FROM runs))
    SELECT run_id, 'unknown_dataset' AS problem FROM runs ANTI JOIN datasets USING (dataset_id)
    UNION SELECT run_id, 'no_shards' FROM runs WHERE total IS NULL
    UNION SELECT run_id, 'too_little_data' FROM runs WHERE total < w * b
    UNION SELECT run_id, 'no_stages' FROM runs ANTI JOIN run_stages USING (run_id)
    UNION SELECT run_id, 'repeated_stage_name' FROM staged GROUP BY run_id, stage HAVING count(*) > 1
    UNION SELECT run_id, 'late_first_stage' FROM staged GROUP BY run_id HAVING min(start_step) > 1
    UNION SELECT run_id, 'tokenizer_differs' FROM described
          WHERE tokenizer <> {sql.json_member("tokenizer", "VARCHAR")}
    UNION SELECT run_id, 'eos_differs' FROM described WHERE eos_token <> {sql.json_member("eos_token_id", "HUGEINT")}
    UNION SELECT run_id, 'vocab_too_small' FROM described
          WHERE vocab_size < {sql.json_member("vocab_size", "HUGEINT")}"""


def vocab_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count token IDs outside the model's vocabulary in each run's dataset and return the position of the first."""
    return validation.vocab_range_check(
        *read_tables(spark, data_dir, "train_runs", "shard_blocks")
    )


VOCAB_RANGE_CHECK_SQL = f"""
    WITH {sql.STREAM}
    SELECT run_id, count(token) AS n_tokens, max(token) AS max_id, count(*) FILTER (token >= vocab_size) AS n_bad,
           count(DISTINCT shard_no) FILTER (token >= vocab_size) AS n_bad_shards,
           min(pos) FILTER (token >= vocab_size) AS first_bad_position
    FROM train_runs LEFT JOIN stream USING (dataset_id) GROUP BY run_id"""


def training_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plan shown at launch: each stage's steps, consumed samples, remaining steps and status."""
    return load_stages_with_progress(spark, data_dir).select(
        "run_id",
        "stage_no",
        "stage",
        "n_steps",
        "saved_step",
        "consumed_samples",
        "remaining_steps",
        "status",
    )


TRAINING_PLAN_SQL = f"""
    WITH {sql.STAGES}
    SELECT run_id, stage_no, stage, n_steps, saved_step, c AS consumed_samples, r AS remaining_steps,
           CASE WHEN repeats THEN 'repeated_name' WHEN c IS NULL THEN 'no_progress' WHEN c < 0 THEN 'negative'
                WHEN c % g <> 0 THEN 'uneven' WHEN r = 0 THEN 'done' ELSE 'open' END AS status
    FROM stages"""


def data_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's required and available samples and report how many more tokens must be prepared."""
    return run_reports.data_shortfall(
        read_table(spark, data_dir, "train_runs"), load_stream_lengths(spark, data_dir)
    )


DATA_SHORTFALL_SQL = f"""
    WITH {sql.RUNS}
    SELECT run_id, g * train_steps AS needed_samples, m AS available_samples,
           least(m, needed_samples) // b * b AS used_samples, used_samples // g AS complete_steps,
           greatest(0, needed_samples * w - coalesce(total, 0)) AS missing_tokens,
           needed_samples / nullif(m, 0) AS demand_ratio
    FROM runs"""


def step_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the data each training step will consume, flagging an incomplete final step."""
    return run_reports.step_summary(
        read_table(spark, data_dir, "train_runs"), load_run_streams(spark, data_dir)
    )


_USED_TOKENS = f"""{sql.STREAM}, {sql.RUN_POSITIONS},
    used_tokens AS (
        SELECT * FROM (SELECT *, sample_id * w + unnest(range(w)) AS pos FROM used)
        JOIN stream USING (dataset_id, pos))"""

STEP_SUMMARY_SQL = f"""
    WITH {_USED_TOKENS}
    SELECT run_id, 1 + p // g AS step, count(DISTINCT p) AS n_samples, n_samples = min(g) AS complete,
           count(*) FILTER (pos % w > 0) AS input_tokens,
           count(*) FILTER (pos % w > 0 AND token = eos_token) AS eos_labels, count(DISTINCT shard_no) AS n_shards
    FROM used_tokens GROUP BY 1, 2"""


def shard_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each shard a run reads and at which step it starts, to assess a corrupt shard's impact."""
    return run_reports.shard_consumption(
        read_table(spark, data_dir, "train_runs"), load_run_streams(spark, data_dir)
    )


SHARD_CONSUMPTION_SQL = f"""
    WITH {_USED_TOKENS}, {sql.SHARDS}
    SELECT run_id, shard_no, n_tokens, count(p) AS used_tokens, count(DISTINCT p) AS n_samples,
           min(1 + p // g) AS first_step
    FROM train_runs JOIN shards USING (dataset_id) LEFT JOIN used_tokens USING (run_id, shard_no) GROUP BY ALL"""


def consumption_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the samples and tokens that training has consumed from each dataset folder so far."""
    return run_reports.consumption_stats(
        *read_tables(spark, data_dir, "datasets", "train_runs", "stage_progress")
    )


CONSUMPTION_STATS_SQL = f"""
    WITH {sql.STAGES}
    SELECT dataset_id, folder, count(DISTINCT run_id) AS n_runs, sum(greatest(c, 0))::BIGINT AS samples,
           sum(if(c > 0, c * sequence_length, 0))::BIGINT AS tokens
    FROM datasets LEFT JOIN train_runs USING (dataset_id) LEFT JOIN newest USING (run_id) GROUP BY ALL"""


def stage_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the samples shared by each pair of a run's stages, which can overlap because they read the same dataset."""
    ranges = stages.stage_ranges(
        *read_tables(spark, data_dir, "train_runs", "run_stages")
    )
    overlap = stages.stage_overlap(
        checkpoint(stages.plan_stages(ranges, load_stream_lengths(spark, data_dir)))
    )
    return overlap.select(
        "run_id", "stage_a", "stage_b", "samples_a", "samples_b", "shared"
    )


STAGE_OVERLAP_SQL = f"""
    WITH {sql.STAGE_POSITIONS},
    kept AS (
        SELECT run_id, stage_no, list(sample_id) AS ids FROM shuffled
        WHERE p < least(m, g::HUGEINT * n_steps) // b * b GROUP BY ALL),
    sets AS (SELECT run_id, stage_no, coalesce(ids, []) AS ids FROM stages LEFT JOIN kept USING (run_id, stage_no))
    SELECT run_id, a.stage_no AS stage_a, b.stage_no AS stage_b, len(a.ids) AS samples_a, len(b.ids) AS samples_b,
           len(list_intersect(a.ids, b.ids)) AS shared
    FROM sets a JOIN sets b USING (run_id) WHERE a.stage_no < b.stage_no"""


def upsert_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert checkpoint records into the current progress table in two batches, in arrival order."""
    table = ProgressTable(spark, new_temp_path(spark, "progress"))
    for batch in split_into_batches(
        read_table(spark, data_dir, "stage_progress"), F.col("record_id"), n_loads=2
    ):
        table.merge(batch)
    return table.current.read().select(
        "run_id", "stage", "record_id", "step", "consumed_samples", "saved_at"
    )


UPSERT_PROGRESS_SQL = """
    SELECT run_id, stage, record_id, step, consumed_samples, saved_at FROM stage_progress WHERE consumed_samples >= 0
    QUALIFY row_number() OVER (PARTITION BY run_id, stage ORDER BY step DESC, saved_at DESC, record_id DESC) = 1"""


def resume_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each run's resume lineage to its root run and count the tokens it inherits."""
    return run_reports.resume_lineage(read_table(spark, data_dir, "train_runs"))


RESUME_LINEAGE_SQL = """
    WITH RECURSIVE descent AS (
        SELECT run_id, coalesce(resumed_from, run_id) = run_id AS rooted, run_id AS root, 0 AS depth,
               0::BIGINT AS tokens
        FROM train_runs
        WHERE coalesce(resumed_from, run_id) = run_id OR resumed_from NOT IN (SELECT run_id FROM train_runs)
        UNION ALL
        SELECT c.run_id, rooted, root, depth + 1,
               tokens + greatest(c.resumed_step, 0) * p.dp * p.micro_batch_size * p.accumulation * p.sequence_length
        FROM descent JOIN train_runs p USING (run_id)
        JOIN train_runs c ON c.resumed_from = p.run_id AND c.run_id <> p.run_id)
    SELECT run_id, CASE WHEN rooted THEN 'rooted' WHEN NOT rooted THEN 'broken' ELSE 'cycle' END AS status,
           if(rooted, root, NULL) AS root_run_id, if(rooted, depth, NULL) AS depth,
           if(rooted, tokens, NULL) AS inherited_tokens
    FROM train_runs LEFT JOIN descent USING (run_id)"""
