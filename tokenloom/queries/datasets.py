"""Queries that index, audit and profile stored datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tokenloom.operators import blocks, recovery, samples, token_stats, validation
from tokenloom.operators.shard_files import check_folders
from tokenloom.plans.transfer import index_new_uploads, write_resharded
from tokenloom.queries import sql_parts as sql
from tokenloom.queries.inputs import (
    SMALL_SHARDS,
    load_stream_lengths,
    load_token_streams,
    load_vocab_tokenizer,
)
from tokenloom.queries.shard_files import CHECK_DATA_FOLDERS_SQL
from tokenloom.scratch import new_temp_path
from tokenloom.settings import TRIAL_RUN
from tokenloom.sources.block_table import open_block_table, write_block_table
from tokenloom.sources.tables import read_table, read_tables, write_table


def shard_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the offsets that map variable-length shards onto one contiguous token sequence per dataset."""
    return blocks.shard_offsets(
        blocks.shard_sizes(load_token_streams(spark, data_dir).sizes)
    )


SHARD_OFFSETS_SQL = f"""
    WITH {sql.SHARDS}
    SELECT *, (sum(n_tokens) OVER earlier - n_tokens)::BIGINT AS start_offset,
           (sum(n_tokens) OVER earlier)::BIGINT AS end_offset
    FROM shards WINDOW earlier AS (PARTITION BY dataset_id ORDER BY shard_no)"""


def index_shard_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an indexed block table for efficient random access and return the index with stored shard checksums."""
    return _with_checksums(
        write_block_table(
            load_token_streams(spark, data_dir), new_temp_path(spark, "indexed")
        )
    )


def _with_checksums(indexed_streams: blocks.TokenStreams) -> DataFrame:
    checksums = blocks.shard_checksums(indexed_streams.blocks).drop("n_tokens")
    shard_index = indexed_streams.shards.withColumn("n_blocks", blocks.block_count())
    return shard_index.join(checksums.hint("merge"), blocks.SHARD_KEY, "left").fillna(
        0, ["checksum"]
    )


INDEX_SHARD_BLOCKS_SQL = f"""
    WITH {sql.STREAM}, {sql.SHARDS},
    placed AS (
        SELECT *, (sum(n_tokens) OVER (PARTITION BY dataset_id ORDER BY shard_no) - n_tokens)::BIGINT AS start,
               (sum(n_tokens) OVER (PARTITION BY dataset_id))::BIGINT AS stream_tokens,
               greatest(1, (n_tokens + 1023) // 1024) AS n_blocks
        FROM shards)
    SELECT placed.*, coalesce(sum(token * (pos - start + 1)), 0)::BIGINT AS checksum
    FROM placed LEFT JOIN stream USING (dataset_id, shard_no) GROUP BY ALL"""


def index_shard_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an indexed block table, incrementally append uploads with new shard keys, and return the updated index."""
    path = new_temp_path(spark, "indexed")
    write_block_table(load_token_streams(spark, data_dir), path)
    added_shards = index_new_uploads(read_table(spark, data_dir, "shard_uploads"), path)
    added_flags = added_shards.selectExpr(*blocks.SHARD_KEY, "true AS added").hint(
        "merge"
    )
    return (
        _with_checksums(open_block_table(spark, path))
        .join(added_flags, blocks.SHARD_KEY, "left")
        .fillna(False)
    )


def recover_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detokenize every dataset into a document table, for inspection when the source corpus is unavailable."""
    documents = recovery.recover_documents(
        load_token_streams(spark, data_dir), load_vocab_tokenizer(spark, data_dir)
    )
    return write_table(documents, new_temp_path(spark, "recovered"))


RECOVER_DOCUMENTS_SQL = f"""
    WITH {sql.STREAM},
    numbered AS (
        SELECT *, (sum((token = 3)::INT) OVER (PARTITION BY dataset_id ORDER BY pos) - (token = 3)::INT)::BIGINT AS n
        FROM stream LEFT JOIN vocab USING (token))
    SELECT dataset_id, n AS doc_no, min(pos) AS start, count(*) AS n_tokens, bool_or(token = 3) AS complete,
           coalesce(string_agg(coalesce(piece, '<unk>'), ' ' ORDER BY pos) FILTER (token <> 3), '') AS text,
           count(*) FILTER (token <> 3 AND (token = 1 OR piece IS NULL)) AS n_unknown
    FROM numbered GROUP BY 1, 2"""


def sample_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the samples available in each dataset at each standard sequence length."""
    return samples.sample_capacity(
        read_table(spark, data_dir, "datasets"), load_stream_lengths(spark, data_dir)
    )


SAMPLE_CAPACITY_SQL = f"""
    WITH {sql.LENGTHS}
    SELECT dataset_id, sequence_length, coalesce(total, 0) AS total_tokens,
           total_tokens // (sequence_length + 1) AS max_samples, total_tokens % (sequence_length + 1) AS unused_tokens
    FROM (SELECT dataset_id, unnest([256, 1024, 2048]) AS sequence_length FROM datasets)
    LEFT JOIN lengths USING (dataset_id)"""


def reshard_datasets(
    spark: SparkSession,
    data_dir: str,
    tokens_per_shard: int = SMALL_SHARDS.tokens_per_shard,
) -> DataFrame:
    """Reshard into fixed-size, consecutively numbered shards, preserving each stream, and summarize the new shards."""
    return write_resharded(
        load_token_streams(spark, data_dir),
        tokens_per_shard,
        new_temp_path(spark, "resharded"),
    )


RESHARD_DATASETS_SQL = f"""
    WITH {sql.STREAM}
    SELECT dataset_id, pos // 10000 AS shard_no, count(*) AS n_tokens, count(*) = 10000 AS full_shard,
           min(stream.shard_no) AS first_source, max(stream.shard_no) AS last_source,
           sum(token * (pos % 10000 + 1))::BIGINT AS checksum
    FROM stream GROUP BY 1, 2"""


def audit_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each dataset against its manifest for stale, missing or wrongly sized shards and invalid token IDs."""
    return validation.audit_datasets(
        *read_tables(spark, data_dir, "datasets", "shard_blocks")
    )


AUDIT_DATASETS_SQL = f"""
    WITH {sql.STREAM}, {sql.SHARDS},
    claims AS (
        SELECT dataset_id, {sql.json_member("num_shards", "BIGINT")} AS k,
               {sql.json_member("tokens_per_shard", "BIGINT")} AS s,
               {sql.json_member("total_tokens", "BIGINT")} AS t, {sql.json_member("vocab_size", "BIGINT")} AS v
        FROM (SELECT dataset_id, {sql.json_object("manifest")} AS j FROM datasets)
        WHERE k >= 0 AND s >= 0 AND t >= 0 AND v >= 0),
    bad AS (
        SELECT dataset_id, count(*) FILTER (token >= v) AS n
        FROM claims LEFT JOIN stream USING (dataset_id) GROUP BY 1),
    findings AS (
        SELECT dataset_id, count(*) FILTER (shard_no >= k) AS n_stale, k - count(*) FILTER (shard_no < k) AS n_missing,
               count(*) FILTER (n_tokens <> s) AS n_wrong_size, n AS n_bad_ids,
               (coalesce(sum(n_tokens), 0) - t)::BIGINT AS token_surplus
        FROM claims JOIN bad USING (dataset_id) LEFT JOIN shards USING (dataset_id) GROUP BY dataset_id, k, t, n),
    stored AS (
        SELECT dataset_id, count(shard_no) AS n_shards, coalesce(sum(n_tokens), 0)::BIGINT AS n_tokens
        FROM datasets LEFT JOIN shards USING (dataset_id) GROUP BY 1)
    SELECT *, CASE WHEN n_stale IS NULL THEN 'no_manifest'
                   WHEN [n_stale, n_missing, n_wrong_size, n_bad_ids, token_surplus] = [0, 0, 0, 0, 0] THEN 'ok'
                   ELSE 'damaged' END AS verdict
    FROM stored LEFT JOIN findings USING (dataset_id)"""


def shard_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per dataset, joining its folder status with the audit results for its loaded tokens."""
    datasets, files, shard_blocks = read_tables(
        spark, data_dir, "datasets", "stored_files", "shard_blocks"
    )
    folders = check_folders(datasets, files).withColumnRenamed("n_shards", "n_files")
    audit = validation.audit_datasets(datasets, shard_blocks)
    return folders.join(
        audit.select("dataset_id", "n_shards", "n_tokens", "n_bad_ids", "verdict"),
        "dataset_id",
    )


SHARD_INVENTORY_SQL = f"""
    SELECT dataset_id, status, f.n_shards AS n_files, total_bytes, a.n_shards, n_tokens, n_bad_ids, verdict
    FROM ({CHECK_DATA_FOLDERS_SQL}) f JOIN ({AUDIT_DATASETS_SQL}) a USING (dataset_id)"""


def vocab_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute token ID frequencies, showing unused vocabulary entries and the coverage of a smaller vocabulary."""
    return token_stats.vocab_usage(
        *read_tables(spark, data_dir, "shard_blocks", "vocab")
    )


VOCAB_USAGE_SQL = f"""
    WITH {sql.STREAM}
    SELECT token, piece, count(pos) AS n_occurrences, count(DISTINCT dataset_id) AS n_datasets,
           sum(count(pos)) OVER (ORDER BY token) / nullif(sum(count(pos)) OVER (), 0) AS covered_share
    FROM vocab FULL JOIN stream USING (token) GROUP BY token, piece"""


def distinct_tokens_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct token IDs per dataset, to size a vocabulary or detect a tokenizer mismatch."""
    return token_stats.distinct_tokens(read_table(spark, data_dir, "shard_blocks"))


def next_token_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute held-out unigram and bigram losses per dataset, as baselines that a training run should beat."""
    return token_stats.next_token_baseline(
        load_token_streams(spark, data_dir), TRIAL_RUN.sequence_length
    )


NEXT_TOKEN_BASELINE_SQL = f"""
    WITH {sql.samples(257)},
    pairs AS (
        SELECT dataset_id, position < m // 2 AS learn, m // 2 * 256 AS n, unnest(ids[1:256]) AS x,
               unnest(ids[2:257]) AS y
        FROM samples WHERE m >= 2),
    scored AS (
        SELECT *, (count(*) FILTER (learn) OVER (PARTITION BY dataset_id, y) + 1) / (n + 64014) AS u,
               count(*) FILTER (learn) OVER (PARTITION BY dataset_id, x, y) AS cxy,
               count(*) FILTER (learn) OVER (PARTITION BY dataset_id, x) AS cx
        FROM pairs QUALIFY NOT learn)
    SELECT dataset_id, n AS learned_pairs, count(*) AS scored_pairs, avg(-ln(u)) AS unigram_loss,
           avg(-ln((cxy + 100 * u) / (cx + 100))) AS bigram_loss
    FROM scored GROUP BY ALL"""
