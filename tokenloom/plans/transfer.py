"""Import, export and merge token data between shard files and block tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenloom.functions.paths import SHARD_SUFFIX, base_name, shard_name, shard_number
from tokenloom.operators.blocks import (
    SHARD_KEY,
    TokenStreams,
    reshard,
    reshard_sources,
    shard_checksums,
)
from tokenloom.operators.joins import lookup_join
from tokenloom.operators.running import running_totals_by_any_key
from tokenloom.operators.shards import cut_shards
from tokenloom.plans.folders import claim_folder, claim_folders, commit_folders
from tokenloom.scratch import checkpoint, new_temp_path
from tokenloom.settings import PRODUCTION_SHARD_TOKENS, SHARD_PREFIX, require_positive
from tokenloom.sources.block_table import extend_block_table, open_block_table
from tokenloom.sources.filesystem import qualify_path
from tokenloom.sources.keyed_table import KeyedTable
from tokenloom.sources.listing import create_folder_table, list_folders
from tokenloom.sources.manifests import (
    MANIFEST_SCHEMA,
    fetch_manifests,
    parse_manifests,
    write_manifests,
)
from tokenloom.sources.shard_reader import decode_contents, read_blocks, read_layouts
from tokenloom.sources.shard_writer import write_shard_files
from tokenloom.sources.tables import SCHEMAS, write_table
from tokenloom.sources.token_shards import save_shards


class ImportResult(NamedTuple):
    """Output tables of an import: token blocks from valid files, and quarantined files with a ``reason``."""

    blocks: DataFrame
    quarantine: DataFrame


def import_contents(
    files: DataFrame, output_path: str, rejection_reason: Column | None = None
) -> ImportResult:
    """Decode the binary ``content`` column into bounded-size blocks and quarantine invalid files in a single pass.

    The results are written to the ``outcome=blocks`` and ``outcome=quarantine`` partitions of ``output_path``.
    """
    outcome = F.when(F.col("status") == "ok", "blocks").otherwise("quarantine")
    stored = write_table(
        decode_contents(files, rejection_reason).withColumn("outcome", outcome),
        output_path,
        ["outcome"],
    )
    blocks = stored.where("outcome = 'blocks'").drop("outcome", "status", "content")
    rejected = stored.where("outcome = 'quarantine'").drop(
        "outcome", "block_no", "n_tokens", "ids"
    )
    return ImportResult(blocks, rejected.withColumnRenamed("status", "reason"))


def import_folders(
    spark: SparkSession,
    folders: Sequence[str],
    output_path: str,
    prefix: str = SHARD_PREFIX,
) -> ImportResult:
    """Import ``.npy`` files of any size into ``<output_path>/blocks`` and ``<output_path>/quarantine``.

    The folders are assigned dataset IDs 0, 1, ... in a table with the ``shard_blocks`` schema.
    """
    listing = list_folders(create_folder_table(spark, folders))
    npy_files = listing.where(~F.col("is_dir") & F.col("path").endswith(SHARD_SUFFIX))
    files = npy_files.select(
        "dataset_id", "path", shard_number(base_name("path"), prefix).alias("shard_no")
    )
    layouts = checkpoint(
        read_layouts(files, check_ids=True).withColumn(
            "status", F.coalesce(bad_name_status(), "status")
        )
    )
    rejected = layouts.where("status <> 'ok'").select(
        "dataset_id", "path", F.col("status").alias("reason")
    )
    return ImportResult(
        write_table(read_blocks(layouts, SHARD_KEY), f"{output_path}/blocks"),
        write_table(rejected, f"{output_path}/quarantine"),
    )


def bad_name_status() -> Column:
    """Return the status ``bad_name`` if no ``shard_no`` was parsed from the file name, otherwise null."""
    return F.when(F.isnull("shard_no"), "bad_name")


def get_latest_upload_streams(
    uploads: DataFrame, prefix: str = SHARD_PREFIX
) -> TokenStreams:
    """Return token streams for the latest valid upload of each shard, given rows with the ``shard_uploads`` schema."""
    numbered_uploads = uploads.withColumn("shard_no", shard_number("file_name", prefix))
    valid_blocks = import_contents(
        numbered_uploads,
        new_temp_path(uploads.sparkSession, "uploads"),
        bad_name_status(),
    ).blocks
    latest = valid_blocks.groupBy(*SHARD_KEY).agg(
        F.max(F.struct("uploaded_at", "upload_id")).alias("newest")
    )
    return TokenStreams(
        lookup_join(
            valid_blocks,
            latest.select("newest.upload_id"),
            ["upload_id"],
            salt_by=["block_no"],
        )
    )


def index_new_uploads(
    uploads: DataFrame, path: str, prefix: str = SHARD_PREFIX
) -> DataFrame:
    """Append the latest valid upload of each shard missing from the indexed table. See ``extend_block_table``."""
    existing_keys = open_block_table(uploads.sparkSession, path).shards.select(
        *SHARD_KEY, F.lit(True).alias("known")
    )
    blocks = lookup_join(
        get_latest_upload_streams(uploads, prefix).blocks,
        existing_keys,
        SHARD_KEY,
        salt_by=["block_no"],
        how="left",
    )
    return extend_block_table(TokenStreams(blocks.where(F.isnull("known"))), path)


def export_datasets(
    streams: TokenStreams,
    output_path: str,
    tokens_per_shard: int = PRODUCTION_SHARD_TOKENS,
    prefix: str = SHARD_PREFIX,
    overwrite: bool = False,
) -> DataFrame:
    """Write each stream as shard files to ``<output_path>/<dataset_id>``, keeping a partial final shard.

    Returns the write results from ``write_shard_files``.
    """
    require_positive(tokens_per_shard=tokens_per_shard)
    folder = F.concat_ws(
        "/", F.lit(qualify_path(streams.blocks.sparkSession, output_path)), "dataset_id"
    )
    claimed_folders = claim_folders(
        streams.lengths.select(folder.alias("folder")), prefix, overwrite
    )
    shard_slices = cut_shards(
        streams.spans().drop("shard_no", "block_no"), tokens_per_shard
    )
    path = F.concat_ws("/", folder, shard_name("shard_no", prefix))
    write_results = write_shard_files(
        shard_slices, SHARD_KEY, path, length=F.col("shard_tokens")
    )
    commit_folders(claimed_folders)
    return write_results


def concatenate_datasets(
    streams: TokenStreams,
    folder: str,
    provenance: Mapping,
    tokens_per_shard: int = PRODUCTION_SHARD_TOKENS,
    prefix: str = SHARD_PREFIX,
    overwrite: bool = False,
) -> DataFrame:
    """Concatenate all streams in ``dataset_id`` order into one folder, for trainers that read a single folder.

    Returns each dataset's ``stream_tokens`` and ``dataset_start`` in the combined stream. See ``save_shards``.
    """
    spark = streams.blocks.sparkSession
    lengths = checkpoint(streams.lengths)
    claim_folder(spark, qualify_path(spark, folder), prefix, overwrite)
    offset_columns = {"dataset_start": "stream_tokens"}
    offsets = checkpoint(
        running_totals_by_any_key(
            lengths, group=[], order=["dataset_id"], before=offset_columns
        )
    )
    index_with_offsets = lookup_join(
        streams.index.drop("stream_tokens"), offsets, ["dataset_id"], salt_by=["start"]
    )
    spans = streams.spans(index_with_offsets).selectExpr(
        "dataset_start + start AS start", "n_tokens", "ids"
    )
    total_tokens = lengths.agg(F.zeroifnull(F.sum("stream_tokens"))).first()[0]
    save_shards(spans, total_tokens, folder, provenance, tokens_per_shard, prefix)
    return offsets


def rebuild_manifests(
    datasets: DataFrame, shards: DataFrame, output_path: str
) -> DataFrame:
    """Write ``<output_path>/<dataset_id>/metadata.json`` for every dataset that passes validation.

    The totals come from the sizes in ``shards``, and the tokenizer and source from the existing manifest.

    Returns:
        One row per dataset in either table, with the manifest fields and a ``status``. The status is ``ok`` if the
        manifest was written and read back. Otherwise it is the first failed check: ``no_shards``, ``gappy`` (missing
        shard numbers), ``uneven`` (shard lengths differ), ``unlisted`` (not in ``datasets``) or ``unknown_origin``
        (the existing manifest lacks tokenizer or source metadata).
    """
    totals = shards.groupBy("dataset_id").agg(
        F.sum("n_tokens").alias("total_tokens"),
        F.count("*").alias("num_shards"),
        F.when(F.min("n_tokens") == F.max("n_tokens"), F.max("n_tokens")).alias(
            "tokens_per_shard"
        ),
        F.max("shard_no").alias("last_no"),
    )
    provenance_columns = ["tokenizer", "vocab_size", "eos_token_id", "source"]
    manifests = parse_manifests(datasets).select(
        "dataset_id", "folder", *provenance_columns
    )
    rejection_reason = (
        F.when(F.isnull("num_shards"), "no_shards")
        .when(F.col("last_no") >= F.col("num_shards"), "gappy")
        .when(F.isnull("tokens_per_shard"), "uneven")
        .when(F.isnull("folder"), "unlisted")
        .when(
            F.expr(" OR ".join(f"{name} IS NULL" for name in provenance_columns)),
            "unknown_origin",
        )
    )
    columns = ["dataset_id", "status", *MANIFEST_SCHEMA.names]
    validated = checkpoint(
        totals.join(manifests, "dataset_id", "full")
        .withColumn("status", rejection_reason)
        .select(*columns)
    )
    folder = F.concat_ws(
        "/", F.lit(qualify_path(datasets.sparkSession, output_path)), "dataset_id"
    )
    written = write_manifests(
        validated.where(F.isnull("status")).withColumn("folder", folder)
    )
    read_back = parse_manifests(fetch_manifests(written.select("dataset_id", "folder")))
    return read_back.select(*columns).union(validated.where(F.isnotnull("status")))


def write_resharded(
    streams: TokenStreams, tokens_per_shard: int, output_path: str
) -> DataFrame:
    """Write the streams as fixed-size shards with the ``shard_blocks`` schema and return a summary of each shard."""
    checksums = shard_checksums(
        write_table(reshard(streams, tokens_per_shard), output_path)
    )
    is_full = (F.col("n_tokens") == tokens_per_shard).alias("full_shard")
    summary = checksums.join(
        reshard_sources(streams, tokens_per_shard).hint("merge"), SHARD_KEY
    )
    return summary.select(
        *SHARD_KEY, "n_tokens", is_full, "first_source", "last_source", "checksum"
    )


class ShardTable:
    """A persistent block table that supports upserting uploaded shard files.

    In addition to the ``shard_blocks`` columns, each row records the ``action`` (``kept``, ``replaced`` or
    ``inserted``) and the upload that last wrote its shard.
    """

    def __init__(self, spark: SparkSession, path: str):
        block_schema = f"{SCHEMAS['shard_blocks']}, action string, upload_id bigint, uploaded_at timestamp_ntz"
        self.blocks = KeyedTable(spark, f"{path}/blocks", block_schema, SHARD_KEY)
        quarantine_schema = f"{SCHEMAS['shard_uploads']}, reason string"
        self.quarantine = KeyedTable(
            spark, f"{path}/quarantine", quarantine_schema, ["upload_id"]
        )

    def load(self, blocks: DataFrame) -> None:
        """Upsert shards that have no associated upload, with the action ``kept``."""
        self.blocks.upsert(blocks.withColumn("action", F.lit("kept")))

    def merge(self, uploads: DataFrame, prefix: str = SHARD_PREFIX) -> None:
        """Upsert the latest valid upload of each shard, replacing all its blocks, and quarantine invalid uploads.

        Uploads that are not newer than the stored shard are ignored, so duplicate and late-arriving uploads are safe.
        Only the changed shards are written.
        """
        numbered_uploads = uploads.withColumn(
            "shard_no", shard_number("file_name", prefix)
        )
        valid_blocks, rejected = import_contents(
            numbered_uploads,
            new_temp_path(uploads.sparkSession, "uploads"),
            bad_name_status(),
        )
        self.quarantine.upsert(rejected)

        latest_version = F.max(F.struct("uploaded_at", "upload_id"))
        incoming_versions = valid_blocks.groupBy(*SHARD_KEY).agg(
            latest_version.alias("offered")
        )
        stored_versions = (
            self.blocks.read().groupBy(*SHARD_KEY).agg(latest_version.alias("stored"))
        )
        changes = (
            incoming_versions.join(stored_versions, SHARD_KEY, "left")
            .where("stored IS NULL OR offered > stored")
            .select(
                "offered.upload_id",
                F.expr("if(stored IS NULL, 'inserted', 'replaced') AS action"),
            )
        )
        self.blocks.upsert(
            lookup_join(valid_blocks, changes, ["upload_id"], salt_by=["block_no"])
        )
