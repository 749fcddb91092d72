"""Queries that assign training samples to each rank of each run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenloom.functions.token_arrays import collect_in_order, ids_md5
from tokenloom.operators import placement
from tokenloom.operators.samples import sample_width
from tokenloom.operators.shuffle import ORDER_KEY, explode_positions
from tokenloom.operators.spans import sample_ranges
from tokenloom.operators.stages import (
    plan_resume,
    plan_resume_without_skip,
    plan_stages,
    stage_ranges,
)
from tokenloom.operators.twister import twister_order
from tokenloom.plans.end_to_end import prepare_and_load, trial_run
from tokenloom.plans.extracts import extract_ranges, write_extract
from tokenloom.plans.loading import write_batches, write_placements
from tokenloom.plans.restarts import find_restart
from tokenloom.queries import sql_parts as sql
from tokenloom.queries.inputs import (
    SMALL_SHARDS,
    SMALL_SHARDS_NO_BUDGET,
    SUBWORD_MODEL,
    get_hindi_corpus,
    load_stages_with_progress,
    load_stream_lengths,
    load_token_streams,
    load_run_streams,
)
from tokenloom.scratch import checkpoint, new_temp_path
from tokenloom.settings import FULL_RUN, TRIAL_RUN
from tokenloom.sources.order_table import write_orders
from tokenloom.sources.tables import read_table, read_tables
from tokenloom.tokenizing.hashing import HashingTokenizer
from tokenloom.tokenizing.pretrained import PretrainedTokenizer


def training_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full data loading job: write each run's shuffled micro-batches of inputs and labels, by rank."""
    runs = read_table(spark, data_dir, "train_runs")
    streams = load_run_streams(spark, data_dir)
    batches = write_batches(
        placement.plan_runs(runs, streams.lengths),
        streams,
        new_temp_path(spark, "batches"),
    ).rows
    return batches.select(
        "run_id", "rank", "micro_batch", "step", "input_ids", "label_ids"
    )


TRAINING_BATCHES_SQL = f"""
    WITH {sql.STREAM}, {sql.RUN_POSITIONS},
    samples AS (
        SELECT run_id, pos // w AS sample_id, list(token::BIGINT ORDER BY pos) AS ids
        FROM runs JOIN stream USING (dataset_id) GROUP BY ALL)
    SELECT run_id, (p % dp)::INT AS rank, p // b AS micro_batch, 1 + p // g AS step,
           list(ids[:-2] ORDER BY p) AS input_ids, list(ids[2:] ORDER BY p) AS label_ids
    FROM used JOIN samples USING (run_id, sample_id) GROUP BY ALL"""


def stage_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write sample placements for runs with multiple data stages, each with its own sample order and step range."""
    stages = stage_ranges(*read_tables(spark, data_dir, "train_runs", "run_stages"))
    placements = write_placements(
        plan_stages(stages, load_stream_lengths(spark, data_dir)),
        new_temp_path(spark, "stages"),
    ).rows
    return placements.select(
        "run_id",
        "stage_no",
        "position",
        "stage",
        "sample_id",
        "rank",
        "slot",
        "micro_batch",
        "step",
    )


STAGE_SAMPLES_SQL = f"""
    WITH {sql.STAGE_POSITIONS}
    SELECT run_id, stage_no, p AS position, stage, sample_id, (p % dp)::INT AS rank,
           (p // dp % micro_batch_size)::INT AS slot, p // b AS micro_batch, start_step + p // g AS step
    FROM shuffled WHERE NOT repeats AND p < least(m, g::HUGEINT * n_steps) // b * b"""


def extract_run_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write only the tokens that each run's stages will use, and return their contiguous ranges within each shard."""
    runs, stages = read_tables(spark, data_dir, "train_runs", "run_stages")
    extract = write_extract(
        runs,
        stages,
        load_token_streams(spark, data_dir),
        new_temp_path(spark, "extract"),
    )
    return extract_ranges(extract.tokens)


EXTRACT_RUN_TOKENS_SQL = f"""
    WITH {sql.STREAM}, {sql.STAGE_POSITIONS},
    used AS (
        SELECT DISTINCT run_id, dataset_id, sample_id, w FROM shuffled
        WHERE p < least(m, g::HUGEINT * n_steps) // b * b),
    wanted AS (SELECT run_id, dataset_id, unnest(range(sample_id * w, sample_id * w + w)) AS pos FROM used),
    placed AS (SELECT *, pos - min(pos) OVER (PARTITION BY dataset_id, shard_no) AS place FROM stream),
    islands AS (
        SELECT *, place - row_number() OVER (PARTITION BY run_id, shard_no ORDER BY place) AS island
        FROM wanted JOIN placed USING (dataset_id, pos)),
    ranges AS (SELECT *, min(place) OVER (PARTITION BY run_id, shard_no, island) AS local_start FROM islands)
    SELECT run_id, shard_no, local_start, count(*) AS n_tokens,
           sum(token * (place - local_start + 1))::BIGINT AS checksum
    FROM ranges GROUP BY ALL"""


def staged_batches_twister(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each stage's micro-batches in NumPy's shuffle order, exactly matching a single-machine data loader."""
    stages = stage_ranges(*read_tables(spark, data_dir, "train_runs", "run_stages"))
    streams = load_run_streams(spark, data_dir)
    plans = plan_stages(stages, streams.lengths)
    batches = write_batches(
        plans, streams, new_temp_path(spark, "batches"), twister_order
    ).rows
    return batches.select(
        "run_id", "step", "rank", "micro_batch", "input_ids", "label_ids"
    )


def resume_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write sample placements for resumed runs, assigning each stage exactly its unconsumed samples."""
    plans = plan_resume(
        load_stages_with_progress(spark, data_dir), load_stream_lengths(spark, data_dir)
    )
    placements = write_placements(plans, new_temp_path(spark, "resumed")).rows
    return placements.select(
        "run_id", "stage_no", "position", "sample_id", "rank", "step"
    )


RESUME_SAMPLES_SQL = f"""
    WITH {sql.STAGE_POSITIONS}
    SELECT run_id, stage_no, p AS position, sample_id, (p % dp)::INT AS rank, start_step + p // g AS step
    FROM shuffled
    WHERE NOT repeats AND c >= 0 AND c % g = 0 AND p >= c AND p < least(m, c + g::HUGEINT * r) // b * b"""


def store_sample_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each distinct sample order used by a stage, then read back and return all of its positions."""
    stages = stage_ranges(*read_tables(spark, data_dir, "train_runs", "run_stages"))
    plans = plan_stages(stages, load_stream_lengths(spark, data_dir)).where(
        F.isnull("error")
    )
    stored_orders = write_orders(plans, new_temp_path(spark, "orders"))
    full_ranges = stored_orders.index.selectExpr(
        *ORDER_KEY, "0L AS first_position", "n_samples AS end_position"
    )
    return explode_positions(full_ranges, stored_orders).select(
        *ORDER_KEY, "position", "sample_id"
    )


STORE_SAMPLE_ORDERS_SQL = f"""
    WITH {sql.STAGE_POSITIONS}
    SELECT DISTINCT dataset_id, shuffle_key, m::BIGINT AS n_samples, p AS position, sample_id
    FROM shuffled WHERE NOT repeats"""


def resume_from_stored_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the sample orders of unfinished stages and use them to write placements for the unconsumed samples."""
    plans = checkpoint(
        plan_resume(
            load_stages_with_progress(spark, data_dir),
            load_stream_lengths(spark, data_dir),
        )
    )
    stored_orders = write_orders(
        plans.where("error IS NULL AND first_position < end_position"),
        new_temp_path(spark, "orders"),
    )
    placements = write_placements(
        plans, new_temp_path(spark, "resumed"), stored_orders
    ).rows
    return placements.select(
        "run_id", "stage_no", "position", "sample_id", "rank", "step"
    )


RESUME_FROM_STORED_ORDERS_SQL = RESUME_SAMPLES_SQL


def resume_without_skip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return placements for a restart from the first sample, flagging samples that were already consumed."""
    plans = plan_resume_without_skip(
        load_stages_with_progress(spark, data_dir), load_stream_lengths(spark, data_dir)
    )
    return placement.place_samples(checkpoint(plans)).selectExpr(
        "run_id",
        "stage_no",
        "position",
        "sample_id",
        "step",
        "position < consumed_samples AS seen_before",
    )


RESUME_WITHOUT_SKIP_SQL = f"""
    WITH {sql.STAGE_POSITIONS}
    SELECT run_id, stage_no, p AS position, sample_id, greatest(start_step, saved_step + 1) + p // g AS step,
           p < c AS seen_before
    FROM shuffled WHERE NOT repeats AND c >= 0 AND p < least(m, g::HUGEINT * r) // b * b"""


def resumed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the remaining micro-batches of interrupted runs, both with and without skipping consumed samples."""
    stages = checkpoint(load_stages_with_progress(spark, data_dir))
    streams = load_run_streams(spark, data_dir)
    skip_plans = plan_resume(stages, streams.lengths).withColumn(
        "skip_consumed", F.lit(True)
    )
    replay_plans = plan_resume_without_skip(stages, streams.lengths).withColumn(
        "skip_consumed", F.lit(False)
    )
    batches = write_batches(
        skip_plans.unionByName(replay_plans), streams, new_temp_path(spark, "resumed")
    ).rows
    plan_key = ["run_id", "stage_no", "skip_consumed"]
    return batches.select(
        *plan_key, "rank", "micro_batch", "step", "input_ids", "label_ids"
    )


RESUMED_BATCHES_SQL = f"""
    WITH {sql.STREAM}, {sql.STAGE_POSITIONS},
    samples AS (
        SELECT run_id, pos // w AS sample_id, list(token::BIGINT ORDER BY pos) AS ids
        FROM runs JOIN stream USING (dataset_id) GROUP BY ALL),
    restarts AS (
        SELECT *, true AS skip_consumed, c AS a, start_step AS s FROM shuffled WHERE c % g = 0
        UNION ALL SELECT *, false, 0, greatest(start_step, saved_step + 1) FROM shuffled)
    SELECT run_id, stage_no, skip_consumed, (p % dp)::INT AS rank, p // b AS micro_batch, s + p // g AS step,
           list(ids[:-2] ORDER BY p) AS input_ids, list(ids[2:] ORDER BY p) AS label_ids
    FROM restarts JOIN samples USING (run_id, sample_id)
    WHERE NOT repeats AND c >= 0 AND p >= a AND p < least(a + g::HUGEINT * r, m // b * b) GROUP BY ALL"""


def resume_from_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the samples per remaining step, starting each run from its latest complete checkpoint or from scratch."""
    restart = find_restart(
        *read_tables(
            spark,
            data_dir,
            "train_runs",
            "run_stages",
            "stage_progress",
            "stored_files",
        )
    )
    placements = placement.place_samples(
        checkpoint(plan_resume(restart.stages, load_stream_lengths(spark, data_dir)))
    )
    grouped_by_step = placements.groupBy(
        "run_id", "step", "checkpoint_step", "stage_no"
    )
    return grouped_by_step.agg(
        collect_in_order("sample_id", "position").alias("sample_ids")
    )


RESUME_FROM_CHECKPOINT_SQL = f"""
    WITH {sql.STAGE_POSITIONS},
    due AS (
        SELECT run_id, checkpoints_path,
               unnest(generate_series(checkpoint_interval, least(train_steps, reached), checkpoint_interval)) AS step
        FROM train_runs JOIN (SELECT run_id, max(step) AS reached FROM stage_progress GROUP BY ALL) USING (run_id)),
    chosen AS (
        SELECT run_id, max(step) AS step
        FROM due JOIN stored_files ON path = checkpoints_path || '/' || step || '/progress.json' AND NOT is_dir
        GROUP BY ALL),
    counters AS (
        SELECT run_id, stage, consumed_samples FROM stage_progress JOIN chosen USING (run_id, step)
        QUALIFY row_number() OVER (PARTITION BY run_id, stage ORDER BY saved_at DESC, record_id DESC) = 1),
    restarted AS (
        SELECT shuffled.*, coalesce(step, 0) AS checkpoint_step, if(step IS NULL, 0, consumed_samples) AS a,
               greatest(start_step, checkpoint_step + 1) AS s
        FROM shuffled LEFT JOIN chosen USING (run_id) LEFT JOIN counters USING (run_id, stage))
    SELECT run_id, s + (p - a) // g AS step, checkpoint_step, stage_no, list(sample_id ORDER BY p) AS sample_ids
    FROM restarted
    WHERE NOT repeats AND a >= 0 AND a % g = 0
      AND p >= a AND p < least(a + g::HUGEINT * (last_step - s + 1), m // b * b)
    GROUP BY ALL"""


def corpus_to_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the corpus into shard files and load them as per-rank samples, using the full training settings."""
    tokenizer = PretrainedTokenizer(spark, SUBWORD_MODEL)
    output_path = new_temp_path(spark, "end-to-end")
    load_result = prepare_and_load(
        spark,
        get_hindi_corpus(data_dir),
        tokenizer,
        SMALL_SHARDS,
        FULL_RUN,
        output_path,
    )
    return load_result.rows.drop("run_id")


def smoke_run_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample's rank, step and token hash for the 200-step trial run on the ``documents`` table."""
    documents = read_table(spark, data_dir, "documents")
    samples = trial_run(
        documents, ["doc_id"], HashingTokenizer(), SMALL_SHARDS_NO_BUDGET, TRIAL_RUN
    )
    return samples.select(
        "position",
        "sample_id",
        "rank",
        "micro_batch",
        "step",
        ids_md5("ids").alias("ids_md5"),
    )


SMOKE_RUN_BATCHES_SQL = f"""
    WITH docs AS (SELECT doc_id, list_append({sql.HASHED_WORDS}, 3) AS ids FROM documents WHERE text IS NOT NULL),
    tokens AS (
        SELECT token, row_number() OVER (ORDER BY doc_id, place) - 1 AS pos,
               count(*) OVER () // 10000 * 10000 // 257 AS m
        FROM (SELECT doc_id, unnest(ids) AS token, generate_subscripts(ids, 1) AS place FROM docs)),
    samples AS (
        SELECT m, pos // 257 AS sample_id, md5(string_agg(token::VARCHAR, ',' ORDER BY pos)) AS ids_md5,
               row_number() OVER (ORDER BY md5('42:' || sample_id)) - 1 AS p
        FROM tokens WHERE pos // 257 < m GROUP BY 1, 2)
    SELECT p AS position, sample_id, (p % 8)::INT AS rank, p // 8 AS micro_batch, 1 + p // 32 AS step, ids_md5
    FROM samples WHERE p < least(m, 6400) // 8 * 8"""


def sample_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shuffled samples that each run requests, capped at the number available in its dataset."""
    runs_with_capacity = placement.with_available_samples(
        read_table(spark, data_dir, "train_runs"), load_stream_lengths(spark, data_dir)
    )
    positions = explode_positions(
        checkpoint(placement.sample_budget(runs_with_capacity, "train_steps"))
    )
    return positions.select("run_id", "position", "sample_id")


SAMPLE_BUDGET_SQL = f"""
    WITH {sql.RUN_POSITIONS} SELECT run_id, p AS position, sample_id FROM shuffled WHERE p < g::HUGEINT * train_steps"""


def keep_full_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's budgeted samples, dropping trailing samples that do not fill a micro-batch on every rank."""
    return explode_positions(_build_run_plans(spark, data_dir)).select(
        "run_id", "position", "sample_id"
    )


KEEP_FULL_BATCHES_SQL = (
    f"WITH {sql.RUN_POSITIONS} SELECT run_id, p AS position, sample_id FROM used"
)


def assign_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each run's samples to data-parallel ranks."""
    rank_assignments = placement.assign_ranks(
        explode_positions(_build_run_plans(spark, data_dir))
    )
    return rank_assignments.select("run_id", "position", "sample_id", "rank")


ASSIGN_RANKS_SQL = f"WITH {sql.RUN_POSITIONS} SELECT run_id, p AS position, sample_id, (p % dp)::INT AS rank FROM used"


def assign_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's full schedule without token data: every sample's rank, slot, micro-batch and step."""
    return placement.place_samples(_build_run_plans(spark, data_dir)).select(
        "run_id", *placement.PLACEMENT_COLUMNS
    )


ASSIGN_STEPS_SQL = f"""
    WITH {sql.RUN_POSITIONS}
    SELECT run_id, p AS position, sample_id, (p % dp)::INT AS rank, (p // dp % micro_batch_size)::INT AS slot,
           p // b AS micro_batch, 1 + p // g AS step
    FROM used"""


def collate_micro_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collate each run's micro-batches for downstream use in Spark, without writing or sorting the result."""
    runs = read_table(spark, data_dir, "train_runs")
    streams = load_run_streams(spark, data_dir)
    placements = placement.place_samples(
        checkpoint(placement.plan_runs(runs, streams.lengths))
    )
    passthrough_columns = [
        "run_id",
        "rank",
        "micro_batch",
        "step",
        "position",
        "sequence_length",
    ]
    return placement.collate_micro_batches(
        streams.read(sample_ranges(placements, sample_width()), passthrough_columns)
    )


COLLATE_MICRO_BATCHES_SQL = TRAINING_BATCHES_SQL


def _build_run_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    return checkpoint(
        placement.plan_runs(
            read_table(spark, data_dir, "train_runs"),
            load_stream_lengths(spark, data_dir),
        )
    )
