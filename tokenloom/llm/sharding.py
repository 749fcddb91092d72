"""Size-bounded sharding using extendible hashing (Fagin, Nievergelt, Pippenger and Strong, 1979).

A shard contains the documents whose id hash starts with its bit prefix. It is split on the next bit only when it
exceeds the size limit, so other shards are unaffected as the corpus grows, and the id alone determines a
document's shard. Documents with a null id fall back to the hash of their text.

    <folder>/shards/<shard_id>/   immutable Parquet files
    <folder>/versions/<name>/     the tables ``directory``, ``files`` (active files) and ``placed`` (newly written rows)
    <folder>/_current.json        pointer to the current version, written last

Tasks write and read the file paths recorded in these tables, so shard folders never need to be listed.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tokenloom.functions.arithmetic import Number, as_long
from tokenloom.llm.repeated_rows import SkewSalts
from tokenloom.llm.tasks import (
    configure_executors,
    split_batches_by_key,
    unique_column_name,
)
from tokenloom.operators.joins import fits_broadcast
from tokenloom.scratch import stage, temporarily_staged
from tokenloom.session import parallelism
from tokenloom.settings import require_positive
from tokenloom.sources import filesystem
from tokenloom.sources.file_tasks import extend_schema, repartition_files
from tokenloom.sources.tables import write_table

HASH_BITS = 62
DEFAULT_SHARD_BYTES = 256 << 20

_ROWS_PER_READ = 1_024


class ShardWriteResult(NamedTuple):
    """The ``doc_id``, ``n_bytes``, ``shard_id`` and ``file`` of each row a job wrote, and the full shard directory."""

    placed: DataFrame
    directory: DataFrame


def build_directory(
    documents: DataFrame,
    max_bytes: int = DEFAULT_SHARD_BYTES,
    unchanged_shards: DataFrame | None = None,
) -> DataFrame:
    """Return one row per shard: ``shard_id``, local ``depth``, ``n_docs``, ``n_bytes`` of text, and ``oversized``.

    A shard id is its hash prefix with a leading 1 bit, so the children of shard s are 2s and 2s + 1. Every hash
    maps to exactly one shard, which may be empty; empty input yields a single empty shard with id 1. Null text
    counts as zero bytes, and ``max_bytes`` is inclusive. Rows with the same ``doc_id``, or with a null id and the
    same text, cannot be split across shards: if they exceed the limit on their own, as a single very long text
    can, they get a dedicated shard flagged as ``oversized``.

    Only sizes are staged, not the text. Each histogram over longer prefixes determines several levels of splits.

    Args:
        unchanged_shards: shards from a previous directory with the same limit that receive none of ``documents``.
    """
    require_positive(max_bytes=max_bytes)
    sizes = stage(
        documents.select(_address(documents).alias("address"), _text_size_bytes())
    ).withColumn("n_docs", as_long(1))
    if (
        unchanged_shards is not None
    ):  # Treat each unchanged shard as a single unsplittable document.
        non_empty_shards = unchanged_shards.where("n_docs > 0")
        sizes = sizes.union(
            non_empty_shards.selectExpr(
                f"shiftleft(shard_id, {HASH_BITS} - depth)", "n_bytes", "n_docs"
            )
        )
    sizes = sizes.withColumns({"lowest": F.col("address"), "highest": F.col("address")})
    agg_exprs = [
        *(
            F.zeroifnull(F.sum(column)).alias(column)
            for column in ("n_docs", "n_bytes")
        ),
        F.min("lowest").alias("lowest"),
        F.max("highest").alias("highest"),
    ]
    must_split = (F.col("n_bytes") > max_bytes) & (F.col("lowest") < F.col("highest"))

    depth = 0
    levels = [stage(sizes.agg(as_long(1).alias("shard_id"), *agg_exprs))]
    while True:
        shards_to_split = levels[-1].where(
            must_split & (F.col("shard_id") >= 1 << depth)
        )
        largest_shard_bytes = shards_to_split.agg(F.max("n_bytes")).first()[0]
        if largest_shard_bytes is None:
            break
        n_bits = min(
            (largest_shard_bytes // max_bytes).bit_length() + 2, HASH_BITS - depth
        )
        histogram = sizes.groupBy(_prefix("address", depth + n_bits).alias("cell")).agg(
            *agg_exprs
        )
        histogram = histogram.join(
            shards_to_split.hint("merge"),
            F.shiftright("cell", n_bits) == F.col("shard_id"),
            "left_semi",
        )
        ancestors = F.explode(
            F.array(*(F.shiftright("cell", shift) for shift in range(n_bits)))
        )
        buckets = (
            histogram.withColumn("shard_id", ancestors)
            .groupBy("shard_id")
            .agg(*agg_exprs)
        )
        depth += n_bits
        parents = shards_to_split.unionByName(
            buckets.where(must_split & (F.col("shard_id") < 1 << depth))
        )
        children = parents.selectExpr(
            "explode(array(2 * shard_id, 2 * shard_id + 1)) AS shard_id"
        )
        levels.append(
            stage(children.join(buckets.hint("merge"), "shard_id", "left").fillna(0))
        )

    shards = reduce(DataFrame.unionByName, levels).where(~must_split)
    local_depth = F.length(F.bin("shard_id")) - 1
    is_oversized = F.col("n_bytes") > max_bytes
    return shards.select(
        "shard_id",
        local_depth.alias("depth"),
        "n_docs",
        "n_bytes",
        is_oversized.alias("oversized"),
    )


def assign_shards(df: DataFrame, directory: DataFrame) -> DataFrame:
    """Add the ``shard_id`` for each row's ``doc_id``, replacing any column of that name and preserving the others.

    The directory is indexed by a fixed number of leading hash bits, so a shallower shard spans several slots.
    The bit count stays close to the logarithm of the shard count: the few shards split deeper because of very
    long texts share a slot and are distinguished by their remaining bits. If the directory is too large to
    broadcast, the join salts the slots of skewed ids.
    """
    global_depth, n_shards = directory.agg(F.max("depth"), F.count("*")).first()
    index_bits = min(global_depth, n_shards.bit_length() + 1)
    min_address = F.call_function(
        "shiftleft", F.col("shard_id"), HASH_BITS - F.col("depth")
    )
    max_address = min_address + (
        F.call_function("shiftleft", as_long(1), HASH_BITS - F.col("depth")) - 1
    )
    slot = F.explode(
        F.sequence(_prefix(min_address, index_bits), _prefix(max_address, index_bits))
    )
    slots = stage(directory.select("shard_id", "depth", slot.alias("slot")))
    address = _address(df)

    can_broadcast = fits_broadcast(slots)
    salt_counts = {} if can_broadcast else SkewSalts.measure(df, address).by_value
    salts = SkewSalts(
        {
            key >> HASH_BITS - index_bits: salt_counts[key]
            for key in sorted(salt_counts, key=salt_counts.get)
        }
    )
    entry_col = unique_column_name(df, "entry")
    salt_col = unique_column_name(df, "salt")
    entries = slots.withColumn("salt", salts.explode(F.col("slot"))).select(
        F.struct("*").alias(entry_col)
    )
    entry = F.col(entry_col)
    row_slot = _prefix(address, index_bits)
    join_cond = (
        (row_slot == entry.slot)
        & (F.col(salt_col) == entry.salt)
        & (_prefix(address, entry.depth) == entry.shard_id)
    )
    joined = df.withColumn(salt_col, salts.draw(row_slot)).join(
        entries.hint("broadcast" if can_broadcast else "merge"), join_cond
    )
    return joined.withColumn("shard_id", entry.shard_id).drop(entry_col, salt_col)


def write_shards(
    documents: DataFrame, folder: str, max_bytes: int = DEFAULT_SHARD_BYTES
) -> ShardWriteResult:
    """Write all rows and columns of ``documents`` to a new sharded dataset in ``folder``.

    Each shard is a single file. Skewed ids are spread across write tasks only if duplicate ids make a shard oversized.
    """
    folder = filesystem.qualify_path(documents.sparkSession, folder)
    if filesystem.describe(f"{folder}/_current.json"):
        raise FileExistsError(f"{folder} already holds shards")
    return _write_dataset_version(
        documents, build_directory(documents, max_bytes), folder, max_bytes
    )


def add_documents(documents: DataFrame, folder: str) -> ShardWriteResult:
    """Append rows that match the dataset's schema, rewriting only the affected shards.

    The resulting shard directory is identical to a full rebuild over all rows. A failed job leaves the current
    version unchanged. Concurrent writers are not supported.
    """
    spark = documents.sparkSession
    folder = filesystem.qualify_path(spark, folder)
    state = _read_current_state(folder)
    directory, files = (
        spark.read.parquet(f"{folder}/{state['version']}/{table}")
        for table in ("directory", "files")
    )
    affected_shards = stage(
        assign_shards(documents, directory).select("shard_id").distinct()
    ).hint("merge")
    existing_df = _read_files(
        files.join(affected_shards, "shard_id"), folder, state["schema"]
    ).select("row.*")
    with temporarily_staged(existing_df.unionByName(documents)) as df:
        new_directory = build_directory(
            df,
            state["max_bytes"],
            directory.join(affected_shards, "shard_id", "left_anti"),
        )
        return _write_dataset_version(
            df,
            new_directory,
            folder,
            state["max_bytes"],
            files.join(affected_shards, "shard_id", "left_anti"),
        )


def read_shards(
    spark: SparkSession, folder: str, wanted: DataFrame | None = None
) -> DataFrame:
    """Read all shards, or only those listed in ``wanted``, adding or replacing the ``shard_id`` column."""
    folder = filesystem.qualify_path(spark, folder)
    state = _read_current_state(folder)
    files = spark.read.parquet(f"{folder}/{state['version']}/files")
    if wanted is not None:
        files = files.join(
            wanted.select("shard_id").distinct().hint("merge"), "shard_id"
        )
    shard_rows = _read_files(files, folder, state["schema"])
    return shard_rows.select(
        F.col("row").withField("shard_id", F.col("shard_id")).alias("row")
    ).select("row.*")


def _read_current_state(folder: str) -> dict:
    if (state := filesystem.read_json(f"{folder}/_current.json")) is None:
        raise FileNotFoundError(f"{folder} holds no shards")
    return state


def _write_dataset_version(
    df: DataFrame,
    directory: DataFrame,
    folder: str,
    max_bytes: int,
    retained_files: DataFrame | None = None,
) -> ShardWriteResult:
    version_id = uuid.uuid4().hex
    version_path = f"versions/{version_id}"
    address = _address(df)
    directory = write_table(directory, f"{folder}/{version_path}/directory")
    n_shards, has_skew = directory.selectExpr(
        "count(*)", "any(oversized AND n_docs > 1)"
    ).first()
    salts = SkewSalts.measure(df, address) if has_skew else SkewSalts()
    n_tasks = max(
        parallelism(df.sparkSession),
        (n_shards - (retained_files.count() if retained_files else 0)) // 4,
    )
    # Shard ids at the same depth are consecutive, so modulo partitioning balances tasks better than hash partitioning.
    partition_id = (
        ((F.col("shard_id") + salts.draw(address)) % n_tasks).cast("int").alias("task")
    )
    assigned = assign_shards(
        df.select(F.struct("*").alias("row"), "doc_id", "text"), directory
    )
    partitioned = assigned.select(
        "row", "doc_id", _text_size_bytes(), "shard_id", partition_id
    ).repartitionById(n_tasks, "task")

    written_rows = write_table(
        _write_files(partitioned, folder, version_id), f"{folder}/{version_path}/placed"
    )
    files = written_rows.select("shard_id", "file").distinct()
    write_table(
        files.union(retained_files) if retained_files else files,
        f"{folder}/{version_path}/files",
    )
    state = {
        "version": version_path,
        "max_bytes": max_bytes,
        "schema": df.schema.toNullable().toDDL(),
    }
    filesystem.write_json(f"{folder}/_current.json", state)
    return ShardWriteResult(written_rows, directory)


def _write_files(df: DataFrame, folder: str, version_id: str) -> DataFrame:
    """Write one Parquet file per shard in each partition, and return the location of each written row.

    Within a version, file names depend only on the partition id, so a task retry overwrites the previous attempt.
    """
    configure_executors(df.sparkSession)
    schema = to_arrow_schema(df.schema["row"].dataType.toNullable())
    metadata_cols = ["doc_id", "n_bytes", "shard_id"]

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_id, shard_batches in groupby(
            split_batches_by_key(batches, "shard_id"), itemgetter(0)
        ):
            file_path = f"shards/{shard_id}/{version_id}-{TaskContext.get().partitionId()}.parquet"
            with filesystem.publish(
                f"{folder}/{file_path}"
            ) as stream, pq.ParquetWriter(stream, schema) as writer:
                for _, batch in shard_batches:
                    writer.write_batch(
                        pa.RecordBatch.from_struct_array(batch["row"]).cast(schema)
                    )
                    yield batch.select(metadata_cols).append_column(
                        "file", pa.repeat(file_path, len(batch))
                    )

    return df.sortWithinPartitions("shard_id").mapInArrow(
        write_partition, extend_schema(df[metadata_cols], "file string")
    )


def _read_files(files: DataFrame, folder: str, schema: str) -> DataFrame:
    configure_executors(files.sparkSession)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_entry in (row for batch in batches for row in batch.to_pylist()):
            with filesystem.open_file(f"{folder}/{file_entry['file']}") as file:
                for data_batch in pq.ParquetFile(file).iter_batches(_ROWS_PER_READ):
                    shard_ids = pa.repeat(file_entry["shard_id"], len(data_batch))
                    yield pa.record_batch(
                        {"shard_id": shard_ids, "row": data_batch.to_struct_array()}
                    )

    return repartition_files(files).mapInArrow(
        read_partition, f"shard_id bigint, row struct<{schema}>"
    )


def _text_size_bytes() -> Column:
    return F.zeroifnull(F.octet_length("text")).cast("bigint").alias("n_bytes")


def _address(df: DataFrame) -> Column:
    """Return the hash bits of ``doc_id`` with a leading 1 bit. Null ids use the hash of ``text`` if that column exists."""
    key = (
        F.coalesce(as_long("doc_id"), F.xxhash64("text"))
        if "text" in df.columns
        else as_long("doc_id")
    )
    return F.shiftrightunsigned(F.xxhash64(key), 64 - HASH_BITS) + (1 << HASH_BITS)


def _prefix(address: Number, depth: Column | int) -> Column:
    return F.call_function("shiftright", as_long(address), F.lit(HASH_BITS - depth))
