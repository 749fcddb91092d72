"""Queries that split stored datasets into samples, shuffle them and serve random-access reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenloom.functions.token_arrays import cast_ids_to_int64
from tokenloom.operators import lookups, samples, shuffle
from tokenloom.operators.twister import twister_order
from tokenloom.plans.segments import write_shuffled
from tokenloom.queries import sql_parts as sql
from tokenloom.queries.inputs import load_token_streams
from tokenloom.scratch import new_temp_path
from tokenloom.settings import FULL_RUN, TEST_RUN, TRIAL_RUN
from tokenloom.sources.block_table import write_block_table
from tokenloom.sources.tables import read_table, write_table


def cut_samples(
    spark: SparkSession, data_dir: str, sequence_length: int = FULL_RUN.sequence_length
) -> DataFrame:
    """Write each dataset as full-length samples that may span document and shard boundaries."""
    samples_df = samples.cut_samples(
        load_token_streams(spark, data_dir), sequence_length
    )
    output_df = samples_df.select(
        "dataset_id",
        "sample_id",
        cast_ids_to_int64(F.col("ids")).alias("input_ids"),
        "first_shard",
        "last_shard",
    )
    return write_table(output_df, new_temp_path(spark, "samples"))


CUT_SAMPLES_SQL = f"""
    WITH {sql.samples(2049)} SELECT dataset_id, sample_id, ids AS input_ids, first_shard, last_shard FROM samples"""


def shift_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inputs, next-token labels and masks for each sample at the test run's sequence length."""
    samples_df = samples.cut_samples(
        load_token_streams(spark, data_dir), TEST_RUN.sequence_length
    )
    return samples.with_masks(
        samples.shift_labels(samples_df.select("dataset_id", "sample_id", "ids"))
    )


SHIFT_LABELS_SQL = f"""
    WITH {sql.samples(1025)}
    SELECT dataset_id, sample_id, ids[1:1024] AS input_ids, ids[2:1025] AS label_ids,
           repeat([true], 1024) AS input_mask, input_mask AS label_mask
    FROM samples"""


def shuffle_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each dataset as deterministically shuffled input and label pairs, usable with any number of ranks."""
    return write_shuffled(
        load_token_streams(spark, data_dir),
        TRIAL_RUN.sequence_length,
        new_temp_path(spark, "shuffled"),
    )


SHUFFLE_SAMPLES_SQL = f"""
    WITH {sql.samples(257)}
    SELECT dataset_id, position, sample_id, ids[1:256] AS input_ids, ids[2:257] AS label_ids FROM samples"""


def shuffle_samples_twister(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle each dataset's samples into NumPy's seeded order, to reproduce or resume a single-machine run."""
    shuffled_df = shuffle.shuffle_samples(
        load_token_streams(spark, data_dir),
        TRIAL_RUN.sequence_length,
        order=twister_order,
    )
    return shuffled_df.select(
        "dataset_id",
        "position",
        "sample_id",
        cast_ids_to_int64(F.col("ids")).alias("input_ids"),
    )


def eos_per_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of EOS tokens per sample for each dataset and standard sequence length."""
    return samples.eos_histogram(load_token_streams(spark, data_dir))


EOS_PER_SAMPLE_SQL = f"""
    WITH {sql.STREAM},
    counted AS (
        SELECT dataset_id, sequence_length, (count(*) FILTER (token = 3))::INT AS n_eos
        FROM (SELECT *, unnest([256, 1024, 2048]) AS sequence_length FROM stream)
        GROUP BY dataset_id, sequence_length, pos // (sequence_length + 1) HAVING count(*) = sequence_length + 1)
    SELECT *, count(*) AS n_samples FROM counted GROUP BY ALL"""


def token_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the shard, the offset within it and the token for each requested stream position."""
    return lookups.token_at(
        _requests(spark, data_dir, "token"), load_token_streams(spark, data_dir)
    )


TOKEN_AT_SQL = f"""
    WITH {sql.STREAM},
    placed AS (SELECT *, pos - min(pos) OVER (PARTITION BY dataset_id, shard_no) AS local_index FROM stream)
    SELECT DISTINCT request_id, shard_no, local_index, token
    FROM read_requests r LEFT JOIN placed s ON r.dataset_id = s.dataset_id AND idx = pos WHERE kind = 'token'"""


def token_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each requested token range, crossing shard boundaries and wrapping around at the end of the stream."""
    return lookups.token_range(
        _requests(spark, data_dir, "range"), load_token_streams(spark, data_dir)
    )


TOKEN_RANGE_SQL = f"""
    WITH {sql.STREAM}, {sql.LENGTHS},
    requests AS (
        SELECT DISTINCT *, idx IS NOT NULL AND length >= 0 AND total > 0 AS servable
        FROM read_requests LEFT JOIN lengths USING (dataset_id) WHERE kind = 'range'),
    places AS (SELECT *, unnest(range(length)) AS i FROM requests WHERE servable),
    found AS (
        SELECT request_id, list(token::BIGINT ORDER BY i) AS tokens
        FROM places p JOIN stream s
          ON p.dataset_id = s.dataset_id AND pos = ((idx % total + total + i) % total)
        GROUP BY 1)
    SELECT request_id, if(servable, coalesce(tokens, []), NULL) AS ids
    FROM requests LEFT JOIN found USING (request_id)"""


def fetch_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shuffled sample for each requested data loader index."""
    requests = _requests(spark, data_dir, "sample")
    return lookups.fetch_samples(
        requests, load_token_streams(spark, data_dir), TRIAL_RUN.sequence_length
    )


FETCH_SAMPLES_SQL = f"""
    WITH {sql.samples(257)}
    SELECT DISTINCT request_id, position, sample_id, ids AS input_ids
    FROM (SELECT * FROM read_requests WHERE kind = 'sample') r
    LEFT JOIN samples s ON r.dataset_id = s.dataset_id AND position = (idx % m + m) % m"""


def fetch_indexed_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the requested datasets to an indexed table and fetch samples by data loader index with a pruned scan."""
    requests = _requests(spark, data_dir, "sample")
    indexed_streams = write_block_table(
        load_token_streams(spark, data_dir).only(requests),
        new_temp_path(spark, "indexed"),
    )
    return lookups.fetch_samples(requests, indexed_streams, TRIAL_RUN.sequence_length)


FETCH_INDEXED_SAMPLES_SQL = FETCH_SAMPLES_SQL


def _requests(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return (
        read_table(spark, data_dir, "read_requests")
        .where(F.col("kind") == kind)
        .drop("kind")
        .distinct()
    )
