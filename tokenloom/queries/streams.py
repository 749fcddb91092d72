"""Queries that backfill the streaming jobs from the stored tables.

Each table is replayed in several batches. The job is stopped after each batch and restarted from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenloom.queries import sql_parts as sql
from tokenloom.queries.inputs import (
    SMALL_SHARDS,
    SUBWORD_MODEL,
    get_multilingual_corpus,
    get_hindi_corpus,
    load_vocab_tokenizer,
)
from tokenloom.scratch import new_temp_path
from tokenloom.settings import TRIAL_RUN
from tokenloom.sources.tables import read_table, table_path
from tokenloom.streaming.corpus import ShardStream, TokenizeStream, TokenSupplyStream
from tokenloom.streaming.logs import LogTailStream, TrainingMetricsStream
from tokenloom.streaming.text_files import LineShardStream
from tokenloom.streaming.uploads import ShardArrivalStream
from tokenloom.tokenizing.pretrained import PretrainedTokenizer


def stream_tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize Hindi documents as they arrive and append them to a table exactly once."""
    job = TokenizeStream(
        spark, new_temp_path(spark, "stream"), load_vocab_tokenizer(spark, data_dir)
    )
    return job.replay(get_hindi_corpus(data_dir).read(spark), F.col("delivery_no"))


STREAM_TOKENIZE_SQL = f"WITH {sql.tokenized_ctes(sql.HINDI_FILTER)} SELECT doc_id, delivery_no, ids, n_tokens FROM docs"


def stream_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard a growing corpus incrementally, carrying leftover tokens over to the next delivery."""
    corpus = get_hindi_corpus(data_dir)
    tokenizer = load_vocab_tokenizer(spark, data_dir)
    job = ShardStream(
        spark, new_temp_path(spark, "stream"), tokenizer, SMALL_SHARDS, corpus.source
    )
    shards = job.replay(corpus.read(spark), F.col("delivery_no"))
    return shards.select("shard_no", "opened_by", "closed_by", "n_tokens", "checksum")


STREAM_SHARDS_SQL = f"""
    WITH {sql.tokenized_ctes(sql.HINDI_FILTER, order="delivery_no, doc_id")}
    SELECT pos // 10000 AS shard_no, arg_min(delivery_no, pos) AS opened_by, arg_max(delivery_no, pos) AS closed_by,
           count(*) AS n_tokens, sum(token * (pos % 10000 + 1))::BIGINT AS checksum
    FROM tokens WHERE pos < 2000000000 GROUP BY 1 HAVING count(*) = 10000"""


def stream_text_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard text-only JSON lines in arrival order, and return the shards and the buffered remainder."""
    tokenizer = PretrainedTokenizer(spark, SUBWORD_MODEL)
    source = table_path(data_dir, "corpus_lines")
    job = LineShardStream(
        spark, new_temp_path(spark, "stream"), tokenizer, SMALL_SHARDS, source
    )
    return job.replay(
        read_table(spark, data_dir, "corpus_lines").select("line_id", "line"),
        F.col("line_id"),
    )


def stream_token_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain token counts per language and crawl date as documents arrive."""
    job = TokenSupplyStream(
        spark, new_temp_path(spark, "stream"), load_vocab_tokenizer(spark, data_dir)
    )
    return job.replay(
        get_multilingual_corpus(data_dir).read(spark), F.col("delivery_no")
    )


STREAM_TOKEN_SUPPLY_SQL = f"""
    WITH {sql.tokenized_ctes(sql.ALL_LANGUAGES_FILTER)}
    SELECT subset, crawled_at::DATE AS crawl_date, count(*) AS n_docs, sum(n_tokens)::BIGINT AS n_tokens,
           max(delivery_no) AS last_delivery
    FROM docs GROUP BY ALL"""


def stream_shard_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain usable token and sample counts per dataset as shard files arrive."""
    job = ShardArrivalStream(
        spark, new_temp_path(spark, "stream"), TRIAL_RUN.sequence_length
    )
    return job.replay(read_table(spark, data_dir, "shard_uploads"), F.col("upload_id"))


def stream_log_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the last 30 lines of each log, handling late, out-of-order and duplicate lines."""
    job = LogTailStream(spark, new_temp_path(spark, "stream"))
    return job.replay(read_table(spark, data_dir, "log_lines"), _shipped_at_seconds())


STREAM_LOG_TAIL_SQL = f"""
    WITH {sql.LOG_TAILS}
    SELECT run_id, file_name, max(line_no) AS last_line_no, last_shipped_at, list(line ORDER BY line_no) AS tail
    FROM tails JOIN (SELECT run_id, file_name, max(shipped_at) AS last_shipped_at FROM log GROUP BY ALL)
    USING (run_id, file_name) GROUP BY ALL"""


def stream_training_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate steps, loss and throughput per run and hour from the log stream."""
    job = TrainingMetricsStream(spark, new_temp_path(spark, "stream"))
    return job.replay(read_table(spark, data_dir, "log_lines"), _shipped_at_seconds())


STREAM_TRAINING_METRICS_SQL = f"""
    WITH {sql.STEP_LINES}
    SELECT run_id, date_trunc('hour', logged_at) AS hour_start, count(*) AS n_steps,
           count(*) - count(loss) AS n_nan, max(step) AS max_step, avg(loss) AS mean_loss,
           avg(tokens_per_sec) AS mean_tokens_per_sec
    FROM steps GROUP BY 1, 2"""


def _shipped_at_seconds() -> Column:
    return F.expr(
        "timestampdiff(SECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', shipped_at)"
    )
