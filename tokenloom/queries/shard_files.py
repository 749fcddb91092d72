"""Queries that find, read and write shard files and their manifests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenloom.functions.paths import base_name
from tokenloom.functions.token_arrays import concatenate, id_sum, token_array_length
from tokenloom.operators.blocks import (
    SHARD_KEY,
    block_sizes,
    shard_checksums,
    shard_sizes,
)
from tokenloom.operators.shard_files import (
    check_folders,
    compare_loader_stream,
    find_shards,
    reconcile,
)
from tokenloom.plans import transfer
from tokenloom.plans.monitoring import shard_listing
from tokenloom.plans.transfer import (
    ShardTable,
    export_datasets,
    import_contents,
    rebuild_manifests,
)
from tokenloom.queries import sql_parts as sql
from tokenloom.queries.inputs import (
    SMALL_SHARDS,
    load_token_streams,
    load_vocab_tokenizer,
)
from tokenloom.scratch import new_temp_path
from tokenloom.settings import SHARD_PREFIX
from tokenloom.sources.manifests import MANIFEST_SCHEMA, parse_manifests
from tokenloom.sources.tables import read_table, read_tables, table_path, write_table
from tokenloom.sources.token_shards import scan_shards


def check_data_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each dataset folder's status (missing, empty or present) and size before training."""
    return check_folders(*read_tables(spark, data_dir, "datasets", "stored_files"))


CHECK_DATA_FOLDERS_SQL = r"""
    WITH found AS (
        SELECT dataset_id, count(path) AS n_entries,
               count(*) FILTER (NOT is_dir AND regexp_full_match(path[length(folder) + 2:], 'hindi_shard_[^/]*\.npy'))
                   AS n_shards,
               coalesce(sum(size_bytes) FILTER (NOT is_dir), 0)::BIGINT AS total_bytes
        FROM datasets LEFT JOIN stored_files ON starts_with(path, folder || '/') OR (path = folder AND is_dir)
        GROUP BY ALL)
    SELECT dataset_id, CASE WHEN n_shards > 0 THEN 'present' WHEN n_entries > 0 THEN 'empty' ELSE 'missing' END
               AS status, n_shards, total_bytes
    FROM found"""


def list_shards(
    spark: SparkSession, data_dir: str, prefix: str = SHARD_PREFIX
) -> DataFrame:
    """List each dataset's shard files in stream order, showing numbering gaps and where lexicographic order differs."""
    return shard_listing(
        *read_tables(spark, data_dir, "datasets", "stored_files"), prefix
    ).shards


LIST_SHARDS_SQL = f"""
    WITH {sql.SHARD_FILES}
    SELECT dataset_id, path, shard_no, size_bytes, row_number() OVER by_number - 1 AS ordinal,
           row_number() OVER (PARTITION BY dataset_id ORDER BY path) - 1 AS path_ordinal,
           greatest(0, shard_no - lag(shard_no, 1, -1) OVER by_number - 1) AS missing_before
    FROM shard_files WINDOW by_number AS (PARTITION BY dataset_id ORDER BY shard_no, path)"""


def check_loader_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag unexpected or misordered files that would make a glob-based data loader read a different token stream."""
    return compare_loader_stream(
        *read_tables(spark, data_dir, "datasets", "stored_files")
    )


CHECK_LOADER_STREAM_SQL = r"""
    WITH files AS (
        SELECT dataset_id, path, path[length(folder) + 2:] AS name, greatest(0, size_bytes - 128) // 4 AS n_tokens,
               TRY_CAST(regexp_extract(name, '^hindi_shard_([0-9]{1,18})\.npy$', 1) AS BIGINT) AS shard_no
        FROM datasets JOIN stored_files ON starts_with(path, folder || '/')
        WHERE NOT is_dir AND regexp_full_match(name, 'hindi_shard_[^/]*\.npy'))
    SELECT dataset_id, path, shard_no, n_tokens,
           (sum(n_tokens) OVER (PARTITION BY dataset_id ORDER BY path) - n_tokens)::BIGINT AS loader_start,
           if(shard_no IS NULL, NULL, sum(n_tokens) OVER (PARTITION BY dataset_id ORDER BY shard_no NULLS LAST, path)
              - n_tokens)::BIGINT AS numbered_start,
           CASE WHEN shard_no IS NULL THEN 'unnumbered'
                WHEN count(*) OVER (PARTITION BY dataset_id, shard_no) > 1 THEN 'repeated_number'
                WHEN loader_start <> numbered_start THEN 'moved' END AS problem
    FROM files"""


def reconcile_shard_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile shard files in storage with the loaded shards to find deleted, truncated and not yet loaded files."""
    datasets, files, blocks = read_tables(
        spark, data_dir, "datasets", "stored_files", "shard_blocks"
    )
    loaded_shards = shard_sizes(block_sizes(blocks)).join(
        datasets.select("dataset_id"), "dataset_id"
    )
    return reconcile(find_shards(datasets, files), loaded_shards)


RECONCILE_SHARD_FILES_SQL = f"""
    WITH {sql.SHARD_FILES}, {sql.SHARDS},
    files AS (SELECT dataset_id, shard_no, arg_min(size_bytes, path) AS size_bytes FROM shard_files GROUP BY ALL)
    SELECT dataset_id, shard_no, size_bytes, n_tokens,
           CASE WHEN size_bytes IS NULL THEN 'no_file' WHEN n_tokens IS NULL THEN 'not_loaded'
                WHEN size_bytes = 128 + 4 * n_tokens THEN 'ok' ELSE 'size_differs' END AS status
    FROM files FULL JOIN shards USING (dataset_id, shard_no) WHERE dataset_id IN (SELECT dataset_id FROM datasets)"""


def import_shard_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode uploaded files into a block table, quarantine invalid ones and return the result for each file."""
    blocks, quarantine = import_contents(
        read_table(spark, data_dir, "shard_uploads"), new_temp_path(spark, "imported")
    )
    valid_uploads = blocks.groupBy("upload_id").agg(
        F.lit("ok").alias("status"),
        F.max("n_tokens").alias("n_tokens"),
        concatenate("block_no").alias("ids"),
    )
    return valid_uploads.unionByName(
        quarantine.selectExpr("upload_id", "reason AS status"), allowMissingColumns=True
    )


def export_shard_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each stored dataset as production-size shard files that the trainer's data loader can read directly."""
    written_shards = export_datasets(
        load_token_streams(spark, data_dir), new_temp_path(spark, "exported")
    )
    return written_shards.select(
        *SHARD_KEY,
        base_name("path").alias("file_name"),
        "n_tokens",
        "size_bytes",
        "file_md5",
    )


EXPORT_SHARD_FILES_SQL = f"""
    WITH {sql.STREAM},
    files AS (
        SELECT dataset_id, pos // 100000000 AS shard_no, count(*) AS n_tokens,
               string_agg(printf('%02x%02x%02x%02x', token % 256, token // 256 % 256, token // 65536 % 256,
                                 token // 16777216), '' ORDER BY pos) AS body
        FROM stream GROUP BY 1, 2)
    SELECT dataset_id, shard_no, printf('hindi_shard_%05d.npy', shard_no) AS file_name, n_tokens,
           128 + 4 * n_tokens AS size_bytes,
           md5(unhex('93' || hex('NUMPY') || '01007600' || hex(rpad(
               '{{''descr'': ''<u4'', ''fortran_order'': False, ''shape'': (' || n_tokens || ',), }}', 117, ' '))
               || '0a' || body)) AS file_md5
    FROM files"""


def write_token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each stored dataset as small, fixed-size shard files and return metadata for each file."""
    output_dir = new_temp_path(spark, "exported")
    written_shards = export_datasets(
        load_token_streams(spark, data_dir), output_dir, SMALL_SHARDS.tokens_per_shard
    )
    return written_shards.select(
        *SHARD_KEY, "n_tokens", "size_bytes", "id_sum", "checksum"
    )


WRITE_TOKEN_SHARDS_SQL = f"""
    WITH {sql.STREAM}
    SELECT dataset_id, pos // 10000 AS shard_no, count(*) AS n_tokens, 128 + 4 * count(*) AS size_bytes,
           sum(token)::BIGINT AS id_sum, sum(token * (pos % 10000 + 1))::BIGINT AS checksum
    FROM stream GROUP BY 1, 2"""


def concatenate_datasets(
    spark: SparkSession, data_dir: str, tokens_per_shard: int = 100_000
) -> DataFrame:
    """Concatenate all stored datasets for a trainer that reads a single folder, then checksum the written files."""
    provenance = load_vocab_tokenizer(spark, data_dir).facts() | {
        "source": table_path(data_dir, "shard_blocks")
    }
    output_dir = new_temp_path(spark, "concatenated")
    transfer.concatenate_datasets(
        load_token_streams(spark, data_dir), output_dir, provenance, tokens_per_shard
    )
    return shard_checksums(
        scan_shards(spark, output_dir).withColumn("dataset_id", F.lit(0))
    ).drop("dataset_id")


CONCATENATE_DATASETS_SQL = f"""
    WITH {sql.STREAM}, whole AS (SELECT token, row_number() OVER (ORDER BY dataset_id, pos) - 1 AS pos FROM stream)
    SELECT pos // 100000 AS shard_no, count(*) AS n_tokens,
           ((sum(token * (pos % 100000 + 1)) + {2**63}) % {2**64} - {2**63})::BIGINT AS checksum
    FROM whole GROUP BY 1"""


def merge_shard_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert uploaded shard files into a copy of the stored datasets and summarize every shard after the merge."""
    blocks, uploads = read_tables(spark, data_dir, "shard_blocks", "shard_uploads")
    table = ShardTable(spark, new_temp_path(spark, "merged"))
    table.load(blocks)
    table.merge(uploads)
    return (
        table.blocks.read()
        .groupBy(*SHARD_KEY, "action", "upload_id")
        .agg(
            F.sum(token_array_length("ids")).alias("n_tokens"),
            F.sum(id_sum("ids")).alias("id_sum"),
        )
    )


def read_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a catalog of all dataset manifests, flagging missing and invalid ones."""
    manifests = parse_manifests(read_table(spark, data_dir, "datasets"))
    return write_table(manifests, new_temp_path(spark, "catalogue")).drop("folder")


READ_MANIFESTS_SQL = f"""
    WITH members AS (
        SELECT *, {sql.json_member("tokenizer", "VARCHAR")} AS tokenizer,
               {sql.json_member("vocab_size", "INT")} AS vocab_size,
               {sql.json_member("eos_token_id", "INT")} AS eos_token_id,
               {sql.json_member("total_tokens", "BIGINT")} AS total_tokens,
               {sql.json_member("num_shards", "BIGINT")} AS num_shards,
               {sql.json_member("tokens_per_shard", "BIGINT")} AS tokens_per_shard,
               {sql.json_member("source", "VARCHAR")} AS source
        FROM (SELECT dataset_id, manifest, {sql.json_object("manifest")} AS j FROM datasets))
    SELECT dataset_id,
           CASE WHEN manifest IS NULL THEN 'absent' WHEN j IS NULL THEN 'malformed'
                WHEN {" OR ".join(f"{name} IS NULL" for name in MANIFEST_SCHEMA.names)} THEN 'incomplete'
                WHEN total_tokens <> num_shards::HUGEINT * tokens_per_shard THEN 'inconsistent'
                ELSE 'ok' END AS status,
           * EXCLUDE (dataset_id, manifest, j)
    FROM members"""


def write_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a manifest for each stored dataset with contiguous, equal-size shards; report why others were skipped."""
    datasets, blocks = read_tables(spark, data_dir, "datasets", "shard_blocks")
    return rebuild_manifests(
        datasets, shard_sizes(block_sizes(blocks)), new_temp_path(spark, "manifests")
    )


WRITE_MANIFEST_SQL = f"""
    WITH {sql.SHARDS},
    totals AS (
        SELECT dataset_id, sum(n_tokens)::BIGINT AS total, count(*) AS n, max(shard_no) AS last_no,
               if(count(DISTINCT n_tokens) = 1, max(n_tokens), NULL) AS size
        FROM shards GROUP BY ALL)
    SELECT dataset_id,
           CASE WHEN n IS NULL THEN 'no_shards' WHEN last_no + 1 <> n THEN 'gappy' WHEN size IS NULL THEN 'uneven'
                WHEN old.status IS NULL THEN 'unlisted'
                WHEN tokenizer || vocab_size || eos_token_id || source IS NULL THEN 'unknown_origin'
                ELSE 'ok' END AS status,
           tokenizer, vocab_size, eos_token_id, total AS total_tokens, n AS num_shards, size AS tokens_per_shard, source
    FROM totals FULL JOIN ({READ_MANIFESTS_SQL}) old USING (dataset_id)"""
