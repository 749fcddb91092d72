"""Access stored datasets as token streams: blocks of ``ids`` ordered by ``(shard_no, block_no)``."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokenloom.functions.arithmetic import as_long, ceil_div
from tokenloom.functions.token_arrays import (
    concatenate,
    token_array_length,
    wrap_to_int64,
)
from tokenloom.operators.joins import broadcast_if_small, explode_range, lookup_join
from tokenloom.operators.pruning import pruned_join, build_pushdown_filter
from tokenloom.operators.running import BUCKET_BITS, integer_buckets, running_totals
from tokenloom.operators.spans import split_spans, locate, slice_ids
from tokenloom.scratch import checkpoint
from tokenloom.settings import require_positive

SHARD_KEY = ["dataset_id", "shard_no"]
BLOCK_KEY = [*SHARD_KEY, "block_no"]
# Columns that locate a piece (a slice of a block) within its stream and its block.
PIECE_COLUMNS = ["start", "n_tokens", "span_offset"]

# Block length used on write. Reads support blocks of any length.
BLOCK_TOKENS = 1_024


def block_sizes(blocks: DataFrame) -> DataFrame:
    """Return the key and ``n_tokens`` of each block."""
    return blocks.select(*BLOCK_KEY, token_array_length("ids").alias("n_tokens"))


def shard_sizes(sizes: DataFrame) -> DataFrame:
    """Sum ``n_tokens`` per shard, including empty shards."""
    return sizes.groupBy(*SHARD_KEY).agg(F.sum("n_tokens").alias("n_tokens"))


def stream_lengths(sizes: DataFrame) -> DataFrame:
    """Return ``stream_tokens`` for each dataset with at least one block."""
    return sizes.groupBy("dataset_id").agg(F.sum("n_tokens").alias("stream_tokens"))


def shard_offsets(shards: DataFrame) -> DataFrame:
    """Add each shard's ``start_offset`` and exclusive ``end_offset``. Gaps in ``shard_no`` do not affect offsets."""
    with_start = running_totals(
        shards,
        group=["dataset_id"],
        order=["shard_no"],
        buckets=integer_buckets("shard_no"),
        before={"start_offset": "n_tokens"},
    )
    with_end = with_start.withColumn(
        "end_offset", F.col("start_offset") + F.col("n_tokens")
    )
    return with_end.select(*shards.columns, "start_offset", "end_offset")


def block_offsets(sizes: DataFrame, **prefix_sums: str) -> DataFrame:
    """Add each block's ``start`` and its dataset's ``stream_tokens`` to materialized block sizes.

    Args:
        prefix_sums: maps each additional output column to the input column to sum over preceding blocks.
    """
    return running_totals(
        sizes,
        group=["dataset_id"],
        order=["shard_no", "block_no"],
        buckets=[
            *integer_buckets("shard_no"),
            F.struct("shard_no", F.shiftright("block_no", BUCKET_BITS)),
        ],
        before={"start": "n_tokens", **prefix_sums},
        totals={"stream_tokens": "start"},
    )


def shard_index(shards: DataFrame) -> DataFrame:
    """Add each shard's ``start`` and its dataset's ``stream_tokens`` to shard sizes."""
    return running_totals(
        shards,
        group=["dataset_id"],
        order=["shard_no"],
        buckets=integer_buckets("shard_no"),
        before={"start": "n_tokens"},
        totals={"stream_tokens": "start"},
    )


def block_count() -> Column:
    """Return the number of ``BLOCK_TOKENS``-sized blocks for ``n_tokens``. An empty shard has one empty block."""
    return F.greatest(ceil_div("n_tokens", BLOCK_TOKENS), F.lit(1))


def _explode_blocks(shards: DataFrame) -> DataFrame:
    """Explode shards into one row per block, with the block's ``start`` and ``n_tokens``."""
    block_offset = F.col("block_no") * BLOCK_TOKENS
    return explode_range(shards, 0, block_count(), "block_no").withColumns(
        {
            "block_no": F.col("block_no").cast("int"),
            "start": F.col("start") + block_offset,
            "n_tokens": F.least(F.col("n_tokens") - block_offset, F.lit(BLOCK_TOKENS)),
        }
    )


class TokenStreams:
    """A view of a block table as one token sequence per dataset.

    Positions are computed on a narrow block index, and token ids are joined last, scanning only the requested
    shards. If the requested pieces can be broadcast, the ids are not shuffled. Otherwise the join shuffles on the
    block key, which avoids skew even for the largest dataset or shard.

    A plain table does not store block lengths, so building the index requires a scan of the ids.
    ``IndexedStreams`` avoids that scan.

    Args:
        blocks: rows with the ``shard_blocks`` schema.
    """

    def __init__(self, blocks: DataFrame):
        self.blocks = blocks.select(*BLOCK_KEY, "ids")

    def only(self, datasets: DataFrame) -> TokenStreams:
        """Prune the scan to the ``dataset_id`` values in ``datasets``. The result may include extra streams."""
        return self.where(build_pushdown_filter(datasets, ["dataset_id"])[0])

    def where(self, condition: Column) -> TokenStreams:
        """Filter the streams by a condition on ``dataset_id``."""
        return TokenStreams(self.blocks.where(condition))

    @cached_property
    def sizes(self) -> DataFrame:
        """Key and ``n_tokens`` of every block."""
        return checkpoint(block_sizes(self.blocks))

    @cached_property
    def lengths(self) -> DataFrame:
        """``stream_tokens`` per dataset."""
        return stream_lengths(self.sizes)

    @cached_property
    def shards(self) -> DataFrame:
        """Key, ``n_tokens``, ``start`` and ``stream_tokens`` of every shard."""
        return shard_index(shard_sizes(self.sizes))

    @cached_property
    def index(self) -> DataFrame:
        """Key, ``n_tokens``, ``start`` and ``stream_tokens`` of every block."""
        return block_offsets(self.sizes)

    def spans(self, index: DataFrame | None = None) -> DataFrame:
        """Join ``ids`` to the block index, or to another table with one row per block."""
        return self.blocks.join(
            broadcast_if_small(checkpoint(self.index if index is None else index)),
            BLOCK_KEY,
        )

    def locate(self, ranges: DataFrame) -> DataFrame:
        """Return the block pieces that cover each ``(range_start, range_tokens)`` range, without token ids."""
        return locate(ranges, self.index.drop("stream_tokens"), ["dataset_id"])

    def read(self, ranges: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Read each range's pieces with their block key, ``start``, ``ids`` and the range columns in ``keep``."""
        pieces = checkpoint(
            self.locate(ranges).select(*BLOCK_KEY, *keep, *PIECE_COLUMNS)
        )
        return slice_ids(
            pruned_join(self.blocks, pieces, BLOCK_KEY, stored_by=SHARD_KEY)
        )

    def read_shards(self, shards: DataFrame) -> DataFrame:
        """Read the key, ``start``, ``n_tokens`` and ``ids`` of non-empty blocks in the given distinct shards."""
        matched = lookup_join(
            self.index.where("n_tokens > 0"),
            shards.select(*SHARD_KEY),
            SHARD_KEY,
            ["block_no"],
        )
        requested_blocks = checkpoint(matched.select(*BLOCK_KEY, "start", "n_tokens"))
        return pruned_join(
            self.blocks, requested_blocks, BLOCK_KEY, stored_by=SHARD_KEY
        )

    def with_local_starts(self, pieces: DataFrame) -> DataFrame:
        """Add ``local_start``, each row's ``start`` relative to the start of its shard."""
        shard_starts = self.shards.select(
            *SHARD_KEY, F.col("start").alias("local_start")
        )
        joined = lookup_join(pieces, shard_starts, SHARD_KEY, salt_by=["start"])
        return joined.withColumn("local_start", F.col("start") - F.col("local_start"))


class IndexedStreams(TokenStreams, ABC):
    """Token streams whose shards have known lengths and are split into blocks of ``BLOCK_TOKENS``.

    Ranges are mapped to shards through a shard-level index, then to blocks by integer division. Read cost
    therefore scales with the requested ranges rather than with dataset size.

    Args:
        shards: the materialized ``shard_index``, plus the ``_address`` that a subclass uses to fetch each shard.
    """

    def __init__(self, blocks: DataFrame, shards: DataFrame):
        super().__init__(blocks)
        self._addressed = shards.select(
            *SHARD_KEY, "n_tokens", "start", "stream_tokens", "_address"
        )

    @cached_property
    def sizes(self) -> DataFrame:
        return self.index.select(*BLOCK_KEY, "n_tokens")

    @cached_property
    def lengths(self) -> DataFrame:
        return stream_lengths(self.shards)

    @cached_property
    def shards(self) -> DataFrame:
        return self._addressed.drop("_address")

    @cached_property
    def index(self) -> DataFrame:
        return _explode_blocks(self.shards)

    def locate(self, ranges: DataFrame) -> DataFrame:
        shards = self._addressed.drop("stream_tokens")
        salted_lookup = partial(lookup_join, salt_by=["range_start"])
        shard_pieces = locate(
            ranges, shards, ["dataset_id"], self._mean_shard_tokens, salted_lookup
        )
        start = F.col("start")
        offset = F.col("span_offset")
        rebased = shard_pieces.withColumns(
            {"_shard_start": start - offset, "start": offset}
        )
        pieces = split_spans(rebased, BLOCK_TOKENS, "block_no").withColumn(
            "block_no", F.col("block_no").cast("int")
        )
        offset_columns = {
            "start": F.col("_shard_start") + start,
            "span_offset": start % BLOCK_TOKENS,
        }
        return pieces.withColumns(offset_columns).drop("_shard_start")

    def read(self, ranges: DataFrame, keep: Sequence[str]) -> DataFrame:
        return self._fetch(
            checkpoint(
                self.locate(ranges).select(
                    *BLOCK_KEY, *keep, *PIECE_COLUMNS, "_address"
                )
            )
        )

    def read_shards(self, shards: DataFrame) -> DataFrame:
        matched = self._addressed.where("n_tokens > 0").join(
            shards.hint("merge"), SHARD_KEY, "left_semi"
        )
        pieces = _explode_blocks(matched).withColumn("span_offset", as_long(0))
        return self._fetch(
            checkpoint(pieces.select(*BLOCK_KEY, *PIECE_COLUMNS, "_address"))
        )

    @cached_property
    def _mean_shard_tokens(self) -> int:
        return max(
            int(self.shards.agg(F.avg("n_tokens")).first()[0] or 0), BLOCK_TOKENS
        )

    @abstractmethod
    def _fetch(self, pieces: DataFrame) -> DataFrame:
        """Fetch the ``ids`` of materialized pieces, replacing their ``_address`` column."""


def reshard(streams: TokenStreams, tokens_per_shard: int) -> DataFrame:
    """Split each stream into equal-sized shards numbered from 0, keeping a partial last shard. Return the blocks."""
    require_positive(tokens_per_shard=tokens_per_shard)
    pieces = split_spans(
        streams.spans().drop("shard_no", "block_no"), tokens_per_shard, "shard_no"
    )
    return (
        split_spans(
            pieces.withColumn("start", F.col("start") % tokens_per_shard),
            BLOCK_TOKENS,
            "block_no",
        )
        .groupBy(*SHARD_KEY, F.col("block_no").cast("int").alias("block_no"))
        .agg(concatenate("start").alias("ids"))
    )


def reshard_sources(streams: TokenStreams, tokens_per_shard: int) -> DataFrame:
    """Return the source shard range, ``first_source`` to ``last_source``, of each shard produced by ``reshard``."""
    return (
        split_spans(
            streams.index.withColumnRenamed("shard_no", "source"),
            tokens_per_shard,
            "shard_no",
        )
        .groupBy(*SHARD_KEY)
        .agg(
            F.min("source").alias("first_source"), F.max("source").alias("last_source")
        )
    )


def shard_checksums(blocks: DataFrame) -> DataFrame:
    """Compute each shard file's ``n_tokens`` and wrapping int64 ``checksum``. Assumes blocks of ``BLOCK_TOKENS``."""
    per_block = (
        blocks.select(*BLOCK_KEY, F.posexplode("ids").alias("place", "token"))
        .groupBy(*BLOCK_KEY)
        .agg(
            F.count("*").alias("n_tokens"),
            F.sum("token").cast("decimal(19)").alias("id_sum"),
            F.expr("sum(token * (place + 1L)) AS checksum"),
        )
    )
    checksum = wrap_to_int64(
        F.expr(f"sum(checksum + id_sum * block_no * {BLOCK_TOKENS})")
    )
    return per_block.groupBy(*SHARD_KEY).agg(
        F.sum("n_tokens").alias("n_tokens"), checksum.alias("checksum")
    )
