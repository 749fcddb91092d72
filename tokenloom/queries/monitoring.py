"""Queries that monitor training runs using their logs and checkpoints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tokenloom.operators import logs, storage
from tokenloom.operators.stages import samples_for_steps, stage_ranges
from tokenloom.plans.monitoring import run_status
from tokenloom.queries import sql_parts as sql
from tokenloom.queries.inputs import load_stream_lengths, load_token_streams
from tokenloom.scratch import new_temp_path
from tokenloom.sources.tables import read_table, read_tables, write_table


def monitor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a status snapshot with each run's latest log tail and checkpoint storage usage."""
    return run_status(
        *read_tables(spark, data_dir, "train_runs", "log_lines", "stored_files")
    )


MONITOR_RUNS_SQL = f"""
    WITH {sql.LOG_TAILS}, {sql.CHECKPOINT_ENTRIES},
    latest AS (
        SELECT run_id, count(*) OVER (PARTITION BY run_id) AS n, file_name, list(line ORDER BY line_no) AS lines
        FROM tails GROUP BY run_id, file_name QUALIFY file_name = max(file_name) OVER (PARTITION BY run_id)),
    sizes AS (SELECT run_id, count(*) AS n, sum(total_bytes)::BIGINT AS bytes FROM entries GROUP BY run_id)
    SELECT run_id, coalesce(latest.n, 0) AS n_logs, file_name AS latest_log, coalesce(lines, []) AS tail,
           coalesce(sizes.n, 0) AS n_entries, coalesce(bytes, 0) AS total_bytes
    FROM train_runs LEFT JOIN latest USING (run_id) LEFT JOIN sizes USING (run_id)"""


def launch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each launch's outcome, its first error, and how much training a later launch repeated."""
    return logs.launch_outcomes(
        *read_tables(spark, data_dir, "log_lines", "train_runs")
    )


LAUNCH_OUTCOMES_SQL = r"""
    WITH lines AS (
        SELECT *, TRY_CAST(regexp_extract(line, ' step=(\d{1,9}) loss=', 1) AS BIGINT) AS step FROM log_lines
        WHERE regexp_full_match(file_name, 'training_\d{8}_\d{6}\.log')
          AND year(try_strptime(file_name, 'training_%Y%m%d_%H%M%S.log')) > 0),
    marked AS (
        SELECT *, file_name < max(file_name) OVER (PARTITION BY run_id) AS followed,
               file_name < max(file_name) OVER (PARTITION BY run_id, step) AS redone
        FROM lines),
    logs AS (
        SELECT run_id, file_name, followed, count(DISTINCT step) AS n_steps, min(step) AS first_step,
               max(step) AS last_step, count(DISTINCT step) FILTER (redone) AS redone_steps,
               arg_min(regexp_extract(line, '(?s) ERROR rank=\d+ (.*)', 1), line_no)
                   FILTER (regexp_matches(line, ' ERROR rank=\d+ ')) AS error
        FROM marked GROUP BY ALL)
    SELECT run_id, file_name, n_steps, first_step, last_step, error,
           CASE WHEN last_step >= train_steps THEN 'finished' WHEN error IS NOT NULL THEN 'failed'
                WHEN followed THEN 'abandoned' ELSE 'open' END AS outcome, redone_steps,
           TRY_CAST(redone_steps::HUGEINT * dp * micro_batch_size * accumulation * sequence_length AS BIGINT)
               AS wasted_tokens
    FROM logs JOIN train_runs USING (run_id)"""


def log_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last 30 lines of each launch's log, with the launch time parsed from the file name."""
    return logs.tails_with_launch_time(read_table(spark, data_dir, "log_lines"))


LOG_TAIL_SQL = rf"""
    WITH {sql.LOG_TAILS}
    SELECT run_id, file_name, line_no, line,
           try_strptime(regexp_extract(file_name, '^training_(\d{{8}}_\d{{6}})\.log$', 1), '%Y%m%d_%H%M%S')
               AS started_at
    FROM tails"""


def storage_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each checkpoint for each run."""
    return storage.storage_usage(
        *read_tables(spark, data_dir, "train_runs", "stored_files")
    )


STORAGE_USAGE_SQL = f"WITH {sql.CHECKPOINT_ENTRIES} SELECT * FROM entries"


def folder_tree_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up file sizes at every level of the directory tree to break down disk usage."""
    return storage.folder_sizes(read_table(spark, data_dir, "stored_files")).where(
        "depth > 0"
    )


FOLDER_TREE_SIZES_SQL = """
    WITH split AS (SELECT *, string_split(path, '/') AS parts FROM stored_files),
    levels AS (SELECT *, unnest(range(1, len(parts) - if(is_dir, 0, 1))) AS level FROM split)
    SELECT array_to_string(parts[:level + 1], '/') AS folder, level::INT AS depth,
           count(*) FILTER (NOT is_dir) AS n_files, sum(if(is_dir, 0, size_bytes))::BIGINT AS total_bytes,
           sum(if(NOT is_dir AND level = len(parts) - 2, size_bytes, 0))::BIGINT AS own_bytes
    FROM levels GROUP BY ALL"""


def checkpoint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each run's expected checkpoints for completeness and flag the one to resume from."""
    return storage.checkpoint_audit(
        *read_tables(spark, data_dir, "train_runs", "stage_progress", "stored_files")
    )


CHECKPOINT_AUDIT_SQL = """
    WITH due AS (
        SELECT run_id, checkpoints_path,
               unnest(generate_series(checkpoint_interval, least(train_steps, reached), checkpoint_interval)) AS step
        FROM train_runs JOIN (SELECT run_id, max(step) AS reached FROM stage_progress GROUP BY 1) USING (run_id)),
    checked AS (
        SELECT run_id, step, CASE WHEN bool_or(path = folder || '/progress.json' AND NOT is_dir) THEN 'complete'
                                  WHEN count(path) > 0 THEN 'partial' ELSE 'missing' END AS status
        FROM (SELECT *, checkpoints_path || '/' || step AS folder FROM due)
        LEFT JOIN stored_files ON starts_with(path || '/', folder || '/') GROUP BY run_id, step)
    SELECT *, step IS NOT DISTINCT FROM max(step) FILTER (status = 'complete') OVER (PARTITION BY run_id) AS resume_here
    FROM checked"""


def log_step_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a table of per-step loss and throughput parsed from the logs, keeping the latest attempt."""
    return write_table(
        logs.step_metrics(read_table(spark, data_dir, "log_lines")),
        new_temp_path(spark, "metrics"),
    )


LOG_STEP_METRICS_SQL = f"""
    WITH {sql.STEP_LINES}
    SELECT run_id, step, count(*) OVER (PARTITION BY run_id, step) AS attempts, file_name, logged_at, loss,
           tokens_per_sec
    FROM steps QUALIFY row_number() OVER (PARTITION BY run_id, step ORDER BY file_name DESC, line_no DESC) = 1"""


def loss_spike_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training samples for each step where a run's loss spiked."""
    log_lines, runs, stages = read_tables(
        spark, data_dir, "log_lines", "train_runs", "run_stages"
    )
    spikes = logs.loss_spikes(logs.loss_reports(log_lines))
    return samples_for_steps(
        spikes, stage_ranges(runs, stages), load_token_streams(spark, data_dir)
    )


LOSS_SPIKE_SAMPLES_SQL = f"""
    WITH {sql.LOSSES}, {sql.STREAM}, {sql.STAGE_POSITIONS},
    spikes AS (
        SELECT run_id, now.step, arg_max(stage_no, (start_step, stage_no)) AS stage_no
        FROM losses now JOIN losses earlier USING (run_id) JOIN run_stages USING (run_id)
        WHERE earlier.step = now.step - 1 AND now.loss > 1.5 * earlier.loss AND start_step <= now.step GROUP BY 1, 2),
    places AS (
        SELECT *, sample_id * w + unnest(range(w)) AS pos
        FROM spikes JOIN shuffled USING (run_id, stage_no) WHERE p // g = step - start_step AND p < m // b * b)
    SELECT run_id, step, p AS position, sample_id, (p % dp)::INT AS rank, list(token::BIGINT ORDER BY pos) AS input_ids
    FROM places JOIN stream USING (dataset_id, pos) GROUP BY ALL"""


def loss_curve_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a power law to each run's logged losses and predict the loss at the final training step."""
    log_lines, runs = read_tables(spark, data_dir, "log_lines", "train_runs")
    return logs.fit_loss_curves(logs.loss_reports(log_lines), runs)


LOSS_CURVE_FIT_SQL = f"""
    WITH {sql.LOSSES},
    fits AS (
        SELECT run_id, count(*) AS n_points, regr_intercept(ln(loss), ln(step)) AS a,
               regr_slope(ln(loss), ln(step)) AS b
        FROM losses WHERE step > 0 AND loss > 0 GROUP BY run_id HAVING count(*) >= 2)
    SELECT run_id, n_points, exp(a) AS initial_loss, 2 ^ b AS doubling_factor,
           exp(a + b * ln(train_steps)) AS final_loss
    FROM fits JOIN train_runs USING (run_id)"""


def dataset_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each launch's logged dataset size with the current size; a change would reshuffle samples on restart."""
    log_lines, runs = read_tables(spark, data_dir, "log_lines", "train_runs")
    return logs.dataset_drift(log_lines, runs, load_stream_lengths(spark, data_dir))


DATASET_DRIFT_SQL = rf"""
    WITH {sql.RUNS},
    reported AS (
        SELECT *, regexp_extract(
            line, 'loader tokens=(\d{{1,3}}(?:,\d{{3}}){{0,5}}) samples=(\d{{1,3}}(?:,\d{{3}}){{0,5}})$',
            ['t', 's']) AS f
        FROM log_lines WHERE {sql.IS_LOG}),
    earliest AS (SELECT run_id, file_name, arg_min(f, line_no) AS f FROM reported WHERE f.t <> '' GROUP BY ALL)
    SELECT run_id, file_name, replace(f.t, ',', '')::BIGINT AS logged_tokens,
           replace(f.s, ',', '')::BIGINT AS logged_samples, coalesce(total, 0) AS stored_tokens,
           m AS stored_samples, logged_samples = m AS same_order
    FROM earliest JOIN runs USING (run_id)"""
