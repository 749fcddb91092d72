"""Extracts store only the tokens a run will train on, so its batches can be built without the source dataset.

    <output_path>/runs     one row per run: its dataset's ``total_tokens``, the ``wanted_tokens`` and any ``error``
    <output_path>/tokens   sample pieces, each with its ``shard_no``, ``local_start`` and stream offset ``start``

Pieces of consecutive samples share a ``stretch`` id.
"""

from __future__ import annotations

import logging
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenloom.functions.token_arrays import wrap_to_int64
from tokenloom.operators.blocks import BLOCK_KEY, SHARD_KEY, TokenStreams
from tokenloom.operators.placement import with_available_samples
from tokenloom.operators.running import integer_buckets, running_totals
from tokenloom.operators.samples import sample_width
from tokenloom.operators.shuffle import Order, hash_order, explode_positions
from tokenloom.operators.spans import sample_ranges
from tokenloom.operators.stages import plan_stages, stage_ranges
from tokenloom.operators.twister import flag_invalid_shuffle_keys
from tokenloom.scratch import checkpoint
from tokenloom.sources.tables import write_table

logger = logging.getLogger(__name__)

_PIECE_COLUMNS = [
    "run_id",
    *SHARD_KEY,
    "stretch",
    "local_start",
    "start",
    "n_tokens",
    "ids",
]


class Extract(NamedTuple):
    """The two tables of an extract."""

    runs: DataFrame
    tokens: DataFrame


def write_extract(
    runs: DataFrame,
    stages: DataFrame,
    streams: TokenStreams,
    output_path: str,
    order: Order = hash_order,
) -> Extract:
    """Write the samples required by each run's stages, deduplicated per run, along with their offsets.

    Stage names are ignored, and a run without stages requires no samples. A run whose dataset has no shards
    gets the ``error`` ``no_shards``. The runs table is written last.
    """
    streams = streams.only(runs)
    plans = plan_stages(stage_ranges(runs, stages), streams.lengths).withColumn(
        "error", F.lit(None).cast("string")
    )
    plans = checkpoint(flag_invalid_shuffle_keys(plans, order))
    positions = explode_positions(plans.where(F.isnull("error")), order)
    required_samples = checkpoint(
        positions.select(
            "run_id", "dataset_id", "sequence_length", "sample_id"
        ).distinct()
    )
    ranked = running_totals(
        required_samples,
        group=["run_id"],
        order=["sample_id"],
        buckets=integer_buckets("sample_id"),
        before={"rank": 1},
    )
    # Gaps and islands: sample_id - rank is constant within each group of consecutive sample ids.
    ranges = sample_ranges(
        ranked.withColumn("stretch", F.col("sample_id") - F.col("rank")), sample_width()
    )
    pieces = streams.with_local_starts(streams.read(ranges, keep=["run_id", "stretch"]))
    tokens = write_table(
        pieces.select(*_PIECE_COLUMNS).sortWithinPartitions("run_id", "start"),
        f"{output_path}/tokens",
    )

    report = write_table(
        _build_report(runs, plans, streams.lengths, tokens), f"{output_path}/runs"
    )
    n_errors, n_extracted, n_total = report.agg(
        F.count("error"), F.sum("wanted_tokens"), F.sum("total_tokens")
    ).first()
    logger.info(
        "%s holds %d of the %d tokens in its runs' datasets",
        output_path,
        n_extracted or 0,
        n_total or 0,
    )
    if n_errors:
        logger.error(
            "%d runs cannot be served; see the column error of %s/runs",
            n_errors,
            output_path,
        )
    return Extract(report, tokens)


def extract_ranges(tokens: DataFrame) -> DataFrame:
    """Return maximal contiguous token ranges per run and shard: ``local_start``, ``n_tokens`` and ``checksum``."""
    range_key = ["run_id", "shard_no", "stretch"]
    piece_stats = (
        tokens.select(
            *range_key, "local_start", F.posexplode("ids").alias("place", "token")
        )
        .groupBy(*range_key, "local_start")
        .agg(
            F.count("*").alias("n_tokens"),
            F.sum("token").cast("decimal(19)").alias("id_sum"),
            F.expr("sum(token * (place + 1L)) AS checksum"),
        )
    )
    checksum = wrap_to_int64(
        F.expr("sum(checksum + id_sum * local_start) - sum(id_sum) * min(local_start)")
    )
    ranges = piece_stats.groupBy(*range_key).agg(
        F.min("local_start").alias("local_start"),
        F.sum("n_tokens").alias("n_tokens"),
        checksum.alias("checksum"),
    )
    return ranges.drop("stretch")


def open_extract(spark: SparkSession, path: str, run_id: int) -> TokenStreams:
    """Open a run's extract as token streams. Loading jobs produce the same batches as from the full dataset."""
    runs, tokens = (
        spark.read.parquet(f"{path}/{name}").where(F.col("run_id") == run_id)
        for name in Extract._fields
    )
    return _ExtractStreams(runs.where("NOT error <=> 'no_shards'"), tokens)


class _ExtractStreams(TokenStreams):
    """Sparse token streams that treat each stored piece as a block."""

    def __init__(self, runs: DataFrame, tokens: DataFrame):
        self._runs = runs
        self._tokens = tokens.withColumn("block_no", F.col("local_start"))
        super().__init__(self._tokens)

    @cached_property
    def lengths(self) -> DataFrame:
        return self._runs.select(
            "dataset_id", F.col("total_tokens").alias("stream_tokens")
        )

    @cached_property
    def shards(self) -> DataFrame:
        raise ValueError("an extract does not hold whole shards")

    @cached_property
    def index(self) -> DataFrame:
        return self._tokens.select(*BLOCK_KEY, "n_tokens", "start")

    def spans(self, index: DataFrame | None = None) -> DataFrame:
        raise ValueError("an extract does not hold whole streams")

    def locate(self, ranges: DataFrame) -> DataFrame:
        ranges = checkpoint(ranges)
        pieces = checkpoint(super().locate(ranges))
        signed_counts = ranges.select("range_tokens").union(
            pieces.select(-F.col("n_tokens"))
        )
        if n_missing := signed_counts.agg(F.sum("range_tokens")).first()[0]:
            raise ValueError(
                f"the extract lacks {n_missing:,} of the tokens asked for; it was made for other settings"
            )
        return pieces

    def where(self, dataset_filter: Column) -> TokenStreams:
        return _ExtractStreams(
            self._runs.where(dataset_filter), self._tokens.where(dataset_filter)
        )


def _build_report(
    runs: DataFrame, plans: DataFrame, lengths: DataFrame, tokens: DataFrame
) -> DataFrame:
    outcomes = plans.selectExpr("run_id", "0L AS n_tokens", "error").unionByName(
        tokens.select("run_id", "n_tokens"), allowMissingColumns=True
    )
    totals = outcomes.groupBy("run_id").agg(
        F.sum("n_tokens").alias("n_tokens"), F.max("error").alias("error")
    )
    enriched_runs = with_available_samples(runs, lengths).join(
        totals.hint("merge"), "run_id", "left"
    )
    return enriched_runs.selectExpr(
        "run_id",
        "dataset_id",
        "zeroifnull(stream_tokens) AS total_tokens",
        "zeroifnull(n_tokens) AS wanted_tokens",
        "if(stream_tokens IS NULL, 'no_shards', error) AS error",
    )
