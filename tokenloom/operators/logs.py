"""Log tails, metrics and loss curves from DataFrames with the ``log_lines`` schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tokenloom.functions.evaluation import once
from tokenloom.functions.log_lines import (
    ERROR_PATTERN,
    LOADER_PATTERN,
    LOSS_PATTERN,
    STEP_LINE_PATTERN,
    STEP_PATTERN,
    parse_timestamp_ntz,
    extract_field_value,
    is_log,
    parse_launch_time,
)
from tokenloom.operators.joins import join_skewed_groups, row_count, salted_join
from tokenloom.operators.placement import step_samples, with_available_samples
from tokenloom.operators.repeats import drop_duplicate_rows
from tokenloom.scratch import checkpoint

LOG_KEY = ["run_id", "file_name"]
LINE_KEY = [*LOG_KEY, "line_no"]
TAIL_LINES = 30
SPIKE_FACTOR = 1.5


def filter_launch_logs(lines: DataFrame) -> DataFrame:
    """Keep only lines from launch log files."""
    return lines.where(is_log(F.col("file_name")))


def tail_lines(lines: DataFrame, n_lines: int = TAIL_LINES) -> DataFrame:
    """Return the last ``n_lines`` lines of each log, deduplicated.

    Each input partition is first reduced to its own last lines, which Spark does before the shuffle. This
    keeps a very long log or a heavily duplicated line from landing in a single task.
    """

    def keep_last_lines(df: DataFrame, keys: list[str]) -> DataFrame:
        line_rank = F.dense_rank().over(
            Window.partitionBy(*keys).orderBy(F.desc("line_no"))
        )
        return (
            df.withColumn("_place", line_rank)
            .where(F.col("_place") <= n_lines)
            .drop("_place")
            .distinct()
        )

    local_tails = keep_last_lines(
        filter_launch_logs(lines).withColumn("_part", F.spark_partition_id()),
        [*LOG_KEY, "_part"],
    )
    return keep_last_lines(local_tails.drop("_part"), LOG_KEY)


def tails_with_launch_time(lines: DataFrame, n_lines: int = TAIL_LINES) -> DataFrame:
    """Return the last lines of each log with ``started_at``, the launch time parsed from the file name."""
    tails = tail_lines(lines.select(*LINE_KEY, "line"), n_lines)
    return tails.withColumn("started_at", parse_launch_time(F.col("file_name")))


def parse_step_lines(lines: DataFrame) -> DataFrame:
    """Parse well-formed step lines into ``logged_at``, ``step``, ``loss`` and ``tokens_per_sec``, and deduplicate.

    A loss of ``nan`` becomes null. Also supports streaming DataFrames.
    """
    line = F.col("line")
    parsed = (
        filter_launch_logs(lines)
        .where(line.rlike(STEP_LINE_PATTERN))
        .select(
            *LINE_KEY,
            parse_timestamp_ntz(F.substring_index(line, " ", 2)).alias("logged_at"),
            extract_field_value(line, "step").try_cast("bigint").alias("step"),
            F.nullif(extract_field_value(line, "loss"), F.lit("nan"))
            .try_cast("double")
            .alias("loss"),
            extract_field_value(line, "tokens_per_sec")
            .try_cast("bigint")
            .alias("tokens_per_sec"),
        )
    )
    return drop_duplicate_rows(parsed.where(F.isnotnull("logged_at")), LINE_KEY)


def step_metrics(lines: DataFrame) -> DataFrame:
    """Return the number of logged ``attempts`` and the latest attempt's metrics for each run and step."""
    latest = F.max(
        F.struct("file_name", "line_no", "logged_at", "loss", "tokens_per_sec")
    ).alias("latest")
    steps = (
        parse_step_lines(lines)
        .groupBy("run_id", "step")
        .agg(F.count("*").alias("attempts"), latest)
    )
    return steps.select("run_id", "step", "attempts", "latest.*").drop("line_no")


def launch_outcomes(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Summarize each timestamped log of a known run: steps, first error, outcome and steps rerun by later launches.

    ``outcome`` is the first match among ``finished``, ``failed`` (the log has an error), ``abandoned`` (the
    run has a later log) and ``open``.
    """
    line = F.col("line")
    is_error = F.col("line").contains(" ERROR rank=") & F.col("line").rlike(
        ERROR_PATTERN
    )
    step = F.regexp_extract(line, STEP_PATTERN, 1).try_cast("bigint").alias("step")
    error = F.when(
        is_error,
        F.struct("line_no", F.regexp_extract(line, ERROR_PATTERN, 1).alias("text")),
    )
    has_launch_time = F.isnotnull(parse_launch_time(F.col("file_name")))
    reports = checkpoint(
        filter_launch_logs(lines)
        .groupBy(*LOG_KEY, step)
        .agg(F.min(error).alias("error"))
        .where(has_launch_time)
    )

    steps = reports.where(F.isnotnull("step")).drop("error")
    latest_log = F.max("file_name").alias("latest")
    duplicate_steps = checkpoint(
        steps.groupBy("run_id", "step").agg(latest_log, row_count()).where("n_rows > 1")
    )
    rerun_steps = join_skewed_groups(
        steps, duplicate_steps, ["run_id", "step"], ["file_name"]
    ).where("file_name < latest")
    logs = reports.groupBy(*LOG_KEY).agg(
        F.count("step").alias("n_steps"),
        F.min("step").alias("first_step"),
        F.max("step").alias("last_step"),
        F.min("error").text.alias("error"),
    )
    log_stats = logs.join(
        rerun_steps.groupBy(*LOG_KEY).agg(F.count("*").alias("redone_steps")),
        LOG_KEY,
        "left",
    )
    launched_runs = runs.join(reports.groupBy("run_id").agg(latest_log), "run_id")
    outcome = (
        F.when(F.col("last_step") >= F.col("train_steps"), "finished")
        .when(F.isnotnull("error"), "failed")
        .when(F.col("file_name") < F.col("latest"), "abandoned")
        .otherwise("open")
    )
    wasted_tokens = F.try_multiply(
        F.col("redone_steps") * F.col("sequence_length"), step_samples()
    )
    return salted_join(
        log_stats.fillna(0, ["redone_steps"]),
        launched_runs,
        ["run_id"],
        salt_by=["file_name"],
    ).select(
        *logs.columns,
        outcome.alias("outcome"),
        "redone_steps",
        wasted_tokens.alias("wasted_tokens"),
    )


def hourly_metrics(lines: DataFrame) -> DataFrame:
    """Aggregate steps, loss and throughput by run and event-time hour. Also supports streaming DataFrames."""
    hour_start = F.expr(
        "timestampadd(HOUR, hour(logged_at), CAST(CAST(logged_at AS DATE) AS TIMESTAMP_NTZ))"
    )
    return (
        parse_step_lines(lines)
        .groupBy("run_id", hour_start.alias("hour_start"))
        .agg(
            F.count("*").alias("n_steps"),
            F.count_if(F.isnull("loss")).alias("n_nan"),
            F.max("step").alias("max_step"),
            F.avg("loss").alias("mean_loss"),
            F.avg("tokens_per_sec").alias("mean_tokens_per_sec"),
        )
    )


def loss_reports(lines: DataFrame) -> DataFrame:
    """Return the latest numeric ``loss`` reported on any line for each run and ``step``."""
    report = F.col("report")
    return (
        filter_launch_logs(lines)
        .withColumn("report", once(F.regexp_extract("line", LOSS_PATTERN, 0)))
        .where(report != "")
        .withColumn("loss", extract_field_value(report, "loss").try_cast("double"))
        .groupBy(
            "run_id",
            extract_field_value(report, "step").try_cast("bigint").alias("step"),
        )
        .agg(F.max_by("loss", F.struct("file_name", "line_no")).alias("loss"))
    )


def loss_spikes(reports: DataFrame, factor: float = SPIKE_FACTOR) -> DataFrame:
    """Return each ``(run_id, step)`` whose loss exceeds ``factor`` times the previous step's loss.

    Each loss is also emitted under the next step, so consecutive steps are compared without a window over a whole run.
    """
    step = F.col("step")
    loss = F.col("loss")
    null = F.lit(None)
    stacked_losses = F.stack(F.lit(2), step, loss, null, step + 1, null, loss).alias(
        "step", "loss", "previous"
    )
    return (
        reports.select("run_id", stacked_losses)
        .groupBy("run_id", "step")
        .agg((F.max("loss") > factor * F.max("previous")).alias("spike"))
        .where("spike")
        .drop("spike")
    )


def fit_loss_curves(reports: DataFrame, runs: DataFrame) -> DataFrame:
    """Fit a power law to each run's losses by log-log least squares, and forecast the loss at the final step."""
    x, y = F.log("step"), F.log("loss")
    fits = (
        reports.where("step > 0 AND loss > 0")
        .groupBy("run_id")
        .agg(
            F.count("*").alias("n_points"),
            F.regr_intercept(y, x).alias("a"),
            F.regr_slope(y, x).alias("b"),
        )
        .where("n_points >= 2")
    )
    return fits.join(runs, "run_id").selectExpr(
        "run_id",
        "n_points",
        "exp(a) AS initial_loss",
        "power(2, b) AS doubling_factor",
        "exp(a + b * ln(train_steps)) AS final_loss",
    )


def dataset_drift(lines: DataFrame, runs: DataFrame, lengths: DataFrame) -> DataFrame:
    """Compare the dataset size logged by each launch with the current size.

    Sample order depends on the sample count, so ``same_order`` indicates whether a restart would preserve it.
    """

    def parse_logged_count(field_name: str) -> Column:
        return F.replace(
            extract_field_value(F.col("report"), field_name), F.lit(",")
        ).cast("bigint")

    reports = (
        filter_launch_logs(lines)
        .where(F.col("line").contains("loader tokens="))
        .withColumn("report", F.regexp_extract("line", LOADER_PATTERN, 0))
        .where("report <> ''")
        .groupBy(*LOG_KEY)
        .agg(F.min_by("report", "line_no").alias("report"))
    )
    current_sizes = with_available_samples(runs, lengths).select(
        "run_id", "stream_tokens", "n_samples"
    )
    return salted_join(
        reports, current_sizes, ["run_id"], salt_by=["file_name"]
    ).select(
        *LOG_KEY,
        parse_logged_count("tokens").alias("logged_tokens"),
        parse_logged_count("samples").alias("logged_samples"),
        F.zeroifnull("stream_tokens").alias("stored_tokens"),
        F.col("n_samples").alias("stored_samples"),
        (parse_logged_count("samples") == F.col("n_samples")).alias("same_order"),
    )
