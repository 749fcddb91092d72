"""An indexed table of token blocks that supports efficient selective reads.

    <table>/extent=N/             Parquet partition with the ``shard_blocks`` columns plus ``slot``
    <table>/_index/shards-*/      one row per shard: its length, stream offset and first slot
    <table>/_index/current.json   the current index version and the extents it covers

Each block has ``BLOCK_TOKENS`` ids, except the last block of a shard. A slot is a block's sequence number in key
order, and an extent is a partition with a fixed number of slots. Small datasets therefore share a file, while a large
one spans many. Appending shards creates new extents and a new index without rewriting existing data.

Any reader can treat the folder as a plain ``shard_blocks`` table. After an interrupted append, it must read only
the extents listed in ``current.json``.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenloom.functions.arithmetic import as_long, div
from tokenloom.functions.token_arrays import concatenate
from tokenloom.operators.blocks import (
    BLOCK_KEY,
    BLOCK_TOKENS,
    SHARD_KEY,
    IndexedStreams,
    TokenStreams,
    block_count,
    shard_index,
)
from tokenloom.operators.joins import lookup_join
from tokenloom.operators.pruning import pruned_join
from tokenloom.operators.running import running_totals_by_any_key
from tokenloom.operators.spans import split_spans, slice_ids
from tokenloom.scratch import checkpoint
from tokenloom.session import parallelism
from tokenloom.settings import require_positive
from tokenloom.sources import filesystem
from tokenloom.sources.tables import ROW_GROUP_BYTES, SCHEMAS, write_table

INDEX_FOLDER = "_index"
VERSION_FILE = f"{INDEX_FOLDER}/current.json"
INDEX_SCHEMA = (
    "dataset_id bigint, shard_no bigint, n_tokens bigint, start bigint, stream_tokens bigint, first_slot bigint, "
    "extent_slots bigint"
)

MIN_EXTENT_SLOTS = 1 << 8
MAX_EXTENT_SLOTS = 1 << 17
# Maximum blocks per Parquet page, the smallest unit a scan can read.
PAGE_SLOTS = 100
_EXTENTS_PER_TASK = 2


class _Version(NamedTuple):
    """Metadata for a table version. ``extents`` lists half-open ``[start, end)`` ranges of extent numbers."""

    index: str
    extent_slots: int
    extents: list[list[int]]

    def with_extents(self, start: int, end: int) -> _Version:
        ranges = list(self.extents)
        if ranges and ranges[-1][1] == start:
            start = ranges.pop()[0]
        return _Version(
            f"shards-{uuid.uuid4().hex}", self.extent_slots, [*ranges, [start, end]]
        )


class TableStreams(IndexedStreams):
    """Token streams backed by an indexed table.

    Dynamic partition pruning limits the scan to the extents of the requested slices. Within a file,
    the requested slots are used to skip row groups and pages.
    """

    def __init__(self, table: DataFrame, index: DataFrame):
        super().__init__(
            table, index.withColumn("_address", F.struct("first_slot", "extent_slots"))
        )
        self._table, self._index = table, index

    def where(self, dataset_filter: Column) -> TableStreams:
        return TableStreams(
            self._table.where(dataset_filter), self._index.where(dataset_filter)
        )

    def _fetch(self, slices: DataFrame) -> DataFrame:
        slot = F.col("_address.first_slot") + F.col("block_no")
        extent = div(slot, "_address.extent_slots").cast("int")
        requests = slices.withColumns({"_slot": slot, "_extent": extent}).drop(
            "_address"
        )
        # At most one row per partition. Dynamic partition pruning requires a filter on this side of the join.
        extents = F.broadcast(
            requests.where("n_tokens > 0").select("_extent").distinct()
        )
        stored_blocks = self._table.selectExpr(
            "slot AS _slot", "extent AS _extent", "ids"
        )
        blocks = stored_blocks.join(extents, "_extent", "left_semi").drop("_extent")
        return slice_ids(
            pruned_join(blocks, requests, ["_slot"], stored_by=["_slot"]).drop(
                "_slot", "_extent"
            )
        )


def open_block_table(spark: SparkSession, path: str) -> TokenStreams:
    """Open the streams in a Parquet table with the ``shard_blocks`` schema, with or without an index.

    The result is a snapshot and is unaffected by later appends.
    """
    table = spark.read.schema(f"{SCHEMAS['shard_blocks']}, slot bigint").parquet(path)
    if "extent" not in table.columns:
        return TokenStreams(table)
    version = _read_current_version(filesystem.qualify_path(spark, path))
    extent_filter = " OR ".join(
        f"extent >= {start} AND extent < {end}" for start, end in version.extents
    )
    return TableStreams(table.where(extent_filter), _read_index(spark, path, version))


def write_block_table(
    streams: TokenStreams, path: str, extent_slots: int | None = None
) -> TokenStreams:
    """Write streams to a new indexed table and open it, preserving shard numbers, tokens and empty shards.

    The index is written last, and the table cannot be opened without it.

    Args:
        extent_slots: blocks per extent. The default gives each task a few extents, capped at ``MAX_EXTENT_SLOTS``
            blocks each. It also applies to later appends, so set it explicitly for a table that starts small.
    """
    require_positive(extent_slots=extent_slots)
    spark = streams.blocks.sparkSession
    shards = checkpoint(streams.shards)
    path = filesystem.qualify_path(spark, path)
    n_slots = shards.agg(F.zeroifnull(F.sum(block_count()))).first()[0]
    target_extent_slots = n_slots // (_EXTENTS_PER_TASK * parallelism(spark)) + 1
    extent_slots = extent_slots or min(
        max(target_extent_slots, MIN_EXTENT_SLOTS), MAX_EXTENT_SLOTS
    )

    index = _with_slots(shards, 0, extent_slots)
    _write_extents(streams.spans(), index, path, extent_slots, mode="errorifexists")
    _commit_version(
        index,
        path,
        _Version("", extent_slots, []).with_extents(0, -(-n_slots // extent_slots)),
    )
    return open_block_table(spark, path)


def extend_block_table(streams: TokenStreams, path: str) -> DataFrame:
    """Append the shards of ``streams`` that are missing from an indexed table, and return their key and ``n_tokens``.

    Only the new shards' tokens are read and written. A new shard may fill a gap in the numbering, which increases the
    offsets of later shards in its stream. Existing shards are skipped, so the call is idempotent and safe to retry
    after an interruption. New shards become visible atomically. Concurrent writers are not supported.

    Raises:
        ValueError: if the table has no index, or already contains one of the shards with a different length.
    """
    spark = streams.blocks.sparkSession
    path = filesystem.qualify_path(spark, path)
    version = _read_current_version(path)
    stored_shards = _read_index(spark, path, version).select(
        *SHARD_KEY, "n_tokens", "first_slot", "extent_slots"
    )
    stored_lengths = stored_shards.selectExpr(*SHARD_KEY, "n_tokens AS stored_tokens")
    incoming_shards = checkpoint(
        streams.shards.join(stored_lengths.hint("merge"), SHARD_KEY, "left")
    )
    conflict, n_slots = incoming_shards.agg(
        F.min(
            F.when(F.col("n_tokens") != F.col("stored_tokens"), F.struct(*SHARD_KEY))
        ),
        F.sum(F.when(F.isnull("stored_tokens"), block_count())),
    ).first()
    if conflict:
        raise ValueError(
            f"{path} has shard {conflict.shard_no} of dataset {conflict.dataset_id} with another length"
        )

    new_shards = incoming_shards.where(F.isnull("stored_tokens"))
    if n_slots:
        first_extent = _find_next_extent(path)
        extent_slots = version.extent_slots
        new_entries = _with_slots(new_shards, first_extent, extent_slots)
        _write_extents(
            streams.read_shards(new_entries),
            new_entries,
            path,
            extent_slots,
            mode="append",
        )
        index = shard_index(
            checkpoint(stored_shards.union(new_entries.select(*stored_shards.columns)))
        )
        _commit_version(
            index,
            path,
            version.with_extents(
                first_extent, first_extent - (-n_slots // extent_slots)
            ),
        )
    return new_shards.select(*SHARD_KEY, "n_tokens")


def _read_index(spark: SparkSession, path: str, version: _Version) -> DataFrame:
    return spark.read.schema(INDEX_SCHEMA).parquet(
        f"{path}/{INDEX_FOLDER}/{version.index}"
    )


def _read_current_version(path: str) -> _Version:
    fields = filesystem.read_json(f"{path}/{VERSION_FILE}")
    if fields is None:
        raise ValueError(f"{path} has no index")
    return _Version(**fields)


def _commit_version(index: DataFrame, path: str, version: _Version) -> None:
    write_table(
        index.sortWithinPartitions(*SHARD_KEY), f"{path}/{INDEX_FOLDER}/{version.index}"
    )
    filesystem.write_json(f"{path}/{VERSION_FILE}", version._asdict())


def _find_next_extent(path: str) -> int:
    """Return the next unused extent number, skipping any orphaned extents from a failed append."""
    name_parts = (entry.base_name.partition("=") for entry in filesystem.children(path))
    return max(
        (int(value) + 1 for column, _, value in name_parts if column == "extent"),
        default=0,
    )


def _with_slots(shards: DataFrame, first_extent: int, extent_slots: int) -> DataFrame:
    slot_offsets = running_totals_by_any_key(
        shards, group=[], order=SHARD_KEY, before={"first_slot": block_count()}
    )
    first_slot = F.col("first_slot") + first_extent * extent_slots
    return checkpoint(
        slot_offsets.withColumns(
            {"first_slot": first_slot, "extent_slots": as_long(extent_slots)}
        )
    )


def _write_extents(
    spans: DataFrame, index: DataFrame, path: str, extent_slots: int, mode: str
) -> None:
    blocks = (
        _split_spans_by_slot(spans, index)
        .withColumn("extent", div("slot", extent_slots).cast("int"))
        .repartitionById(parallelism(spans.sparkSession), "extent")
        .groupBy(*BLOCK_KEY, "slot", "extent")
        .agg(concatenate("start").alias("ids"))
        .sortWithinPartitions("extent", "slot")
    )
    parquet_options = {
        "parquet.block.size": ROW_GROUP_BYTES,
        "parquet.page.row.count.limit": PAGE_SLOTS,
    }
    blocks.write.options(**parquet_options).partitionBy("extent").parquet(
        path, mode=mode
    )


def _split_spans_by_slot(spans: DataFrame, index: DataFrame) -> DataFrame:
    """Split the source spans at the target block boundaries and assign each slice its slot."""
    shard_offsets = index.select(
        *SHARD_KEY, "first_slot", F.col("start").alias("shard_start")
    )
    spans = lookup_join(spans, shard_offsets, SHARD_KEY, salt_by=["block_no"])
    relative_spans = spans.select(
        *SHARD_KEY,
        "first_slot",
        F.expr("start - shard_start AS start"),
        "n_tokens",
        "ids",
    )
    empty_blocks = index.where("n_tokens = 0").selectExpr(
        *SHARD_KEY, "first_slot", "0L AS block_no", "array() AS ids"
    )
    slices = split_spans(relative_spans, BLOCK_TOKENS, "block_no").unionByName(
        empty_blocks, allowMissingColumns=True
    )
    return slices.selectExpr(
        *SHARD_KEY,
        "int(block_no) AS block_no",
        "first_slot + block_no AS slot",
        "start",
        "ids",
    )
