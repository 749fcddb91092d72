"""Deterministic sample ordering. Only sample ids are shuffled; tokens are fetched afterwards."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tokenloom.functions.arithmetic import as_long, ceil_div, div
from tokenloom.functions.evaluation import once
from tokenloom.functions.token_arrays import concatenate, token_array_length
from tokenloom.operators.blocks import TokenStreams
from tokenloom.operators.joins import explode_range, lookup_join
from tokenloom.operators.running import integer_buckets, running_totals
from tokenloom.operators.spans import (
    clip_spans,
    split_spans,
    locate,
    sample_ranges,
    slice_ids,
)
from tokenloom.scratch import checkpoint
from tokenloom.session import parallelism
from tokenloom.settings import SHUFFLE_KEY

# Columns that identify a sample order. Runs and stages with the same key share the same order.
ORDER_KEY = ["dataset_id", "shuffle_key", "n_samples"]

# Takes materialized rows with ORDER_KEY, end_position and optionally first_position. Returns each distinct order
# as spans covering at least that range: arrays of sample_ids for consecutive positions beginning at start.
Order = Callable[[DataFrame], DataFrame]

# Maximum number of samples to sort as a single array, without a shuffle.
MAX_ARRAY_SAMPLES = 1 << 15
CELL_POSITIONS = 1_024
SEGMENT_POSITIONS = 16 * CELL_POSITIONS

# Maximum number of leading hex digits used to bucket digests in a histogram.
HISTOGRAM_DIGITS = 4
# Use a histogram lookup when less than this fraction of the positions up to the last requested one is needed.
SPARSE_SHARE = 0.25


def hash_order(
    orders: DataFrame,
    max_array_samples: int = MAX_ARRAY_SAMPLES,
    histograms: DataFrame | None = None,
) -> DataFrame:
    """Order samples by the hex MD5 of ``<shuffle_key>:<sample_id>``.

    Args:
        histograms: precomputed ``digest_histograms`` output. Saves one hashing pass for the orders it covers.
    """
    if "first_position" not in orders.columns:
        orders = orders.withColumn("first_position", as_long(0))
    max_end = F.max("end_position")
    n_requested = F.sum(F.col("end_position") - F.col("first_position"))
    agg_exprs = max_end.alias("wanted"), (n_requested < SPARSE_SHARE * max_end).alias(
        "sparse"
    )
    distinct_orders = orders.where("n_samples > 0").groupBy(*ORDER_KEY).agg(*agg_exprs)
    fits_in_array = F.col("n_samples") <= max_array_samples
    hashed = F.transform(F.sequence(as_long(0), F.col("n_samples") - 1), _with_digest)
    array_spans = (
        distinct_orders.where(fits_in_array)
        .repartition(parallelism(orders.sparkSession))
        .select(
            *ORDER_KEY,
            as_long(0).alias("start"),
            F.sort_array(hashed)["sample_id"].alias("sample_ids"),
        )
    )
    if orders.where(~fits_in_array).isEmpty():
        return array_spans
    large_orders = checkpoint(distinct_orders.where(~fits_in_array))
    spans = array_spans.unionByName(_sort_in_buckets(large_orders.where("NOT sparse")))
    sparse = large_orders.where("sparse")[ORDER_KEY]
    return (
        spans
        if sparse.isEmpty()
        else spans.unionByName(_select_buckets(orders, sparse, histograms))
    )


def digest_histograms(orders: DataFrame) -> DataFrame:
    """Return the ``start`` position and ``n_positions`` of each digest prefix ``bucket`` in each hash order."""
    counts = checkpoint(
        _bucket_samples(orders.select(*ORDER_KEY).distinct())
        .groupBy(*ORDER_KEY, "bucket")
        .count()
    )
    sizes = counts.withColumnRenamed("count", "n_positions")
    max_buckets = 16**HISTOGRAM_DIGITS
    sum_cols = {"start": "n_positions"}
    return running_totals(
        sizes,
        group=ORDER_KEY,
        order=["bucket"],
        buckets=[],
        before=sum_cols,
        n_rows=max_buckets,
    )


def split_into_cells(spans: DataFrame) -> DataFrame:
    """Split order spans at ``cell`` boundaries, returning their sample ids as ``ids``."""
    spans = spans.select(*ORDER_KEY, "start", once(F.col("sample_ids")).alias("ids"))
    return split_spans(
        spans.withColumn("n_tokens", token_array_length("ids")), CELL_POSITIONS, "cell"
    )


def explode_positions(
    plans: DataFrame, order: Order = hash_order, sort_by: Sequence[str] = ()
) -> DataFrame:
    """Explode each plan into one row per ``position`` in ``[first_position, end_position)``, with its ``sample_id``.

    Plans are joined to orders on position cells and only then exploded into samples. With ``sort_by``,
    each partition is sorted by those columns and the position, which only requires sorting the cells.
    """
    first = F.col("first_position")
    end = F.col("end_position")
    plans = plans.where(first < end)
    cells = explode_range(
        plans, div(first, CELL_POSITIONS), ceil_div(end, CELL_POSITIONS), "cell"
    )
    matched = cells.join(
        split_into_cells(order(plans)).hint("merge"), [*ORDER_KEY, "cell"]
    )
    clipped = slice_ids(clip_spans(matched, first, end).where("n_tokens > 0"))
    plan_spans = clipped.select(
        *plans.columns, "start", F.col("ids").alias("sample_ids")
    )
    n_partitions = parallelism(plans.sparkSession)
    if not sort_by:
        return _explode_samples(plan_spans.repartition(n_partitions))
    segments = plan_spans.repartition(
        n_partitions, *sort_by, div("start", SEGMENT_POSITIONS)
    )
    return _explode_samples(segments.sortWithinPartitions(*sort_by, "start"))


def dataset_orders(
    streams: TokenStreams, sequence_length: int, shuffle_key: int = SHUFFLE_KEY
) -> DataFrame:
    """Return the ``ORDER_KEY`` of every dataset with at least one sample."""
    n_samples = div("stream_tokens", sequence_length + 1).alias("n_samples")
    orders = streams.lengths.select(
        "dataset_id", as_long(shuffle_key).alias("shuffle_key"), n_samples
    )
    return orders.where("n_samples > 0")


def shuffled_positions(
    streams: TokenStreams,
    sequence_length: int,
    shuffle_key: int = SHUFFLE_KEY,
    order: Order = hash_order,
) -> DataFrame:
    """Return the shuffled ``position`` of every ``sample_id`` in each dataset."""
    orders = dataset_orders(streams, sequence_length, shuffle_key)
    return _explode_samples(
        order(orders.withColumn("end_position", F.col("n_samples")))
    )


def shuffle_samples(
    streams: TokenStreams,
    sequence_length: int,
    shuffle_key: int = SHUFFLE_KEY,
    order: Order = hash_order,
) -> DataFrame:
    """Shuffle each dataset, returning one ``(dataset_id, position, sample_id, ids)`` row per sample."""
    positions = shuffled_positions(streams, sequence_length, shuffle_key, order)
    sample_spans = streams.read(
        sample_ranges(positions, sequence_length + 1), keep=["position", "sample_id"]
    )
    return sample_spans.groupBy("dataset_id", "position", "sample_id").agg(
        concatenate("start").alias("ids")
    )


def _with_digest(sample_id: Column) -> Column:
    return F.struct(
        F.md5(F.concat_ws(":", "shuffle_key", sample_id)).alias("digest"),
        sample_id.alias("sample_id"),
    )


def _prefix_digits() -> Column:
    """Return the prefix length: three hex digits fewer than ``n_samples``, giving 256 to 4,096 samples per prefix."""
    return F.greatest(F.length(F.hex("n_samples")) - 3, F.lit(1))


def _bucket_samples(orders: DataFrame) -> DataFrame:
    """Return one row per sample with its ``hashed`` struct, digest ``prefix`` and histogram ``bucket``."""
    shift_bits = 4 * F.greatest(F.col("digits") - HISTOGRAM_DIGITS, F.lit(0))
    return (
        explode_range(
            orders.withColumn("digits", _prefix_digits()), 0, "n_samples", "sample_id"
        )
        .withColumn("hashed", once(_with_digest(F.col("sample_id"))))
        .withColumn(
            "prefix", F.conv(F.left("hashed.digest", "digits"), 16, 10).cast("bigint")
        )
        .withColumn(
            "bucket", F.call_function("shiftright", F.col("prefix"), shift_bits)
        )
    )


def _select_buckets(
    plans: DataFrame, orders: DataFrame, stored: DataFrame | None
) -> DataFrame:
    """Use radix selection on the histogram to shuffle only the buckets that contain requested positions."""
    if stored is None:
        histograms = digest_histograms(orders)
    else:
        missing_orders = orders.join(
            stored.select(*ORDER_KEY).distinct(), ORDER_KEY, "left_anti"
        )
        histograms = stored.join(orders, ORDER_KEY, "left_semi").unionByName(
            digest_histograms(missing_orders)
        )
    ranges = plans.selectExpr(
        *ORDER_KEY,
        "first_position AS range_start",
        "end_position - range_start AS range_tokens",
    )
    index = histograms.selectExpr(
        *ORDER_KEY, "bucket", "start AS base", "start", "n_positions AS n_tokens"
    )
    matched_buckets = (
        locate(ranges.distinct(), index, ORDER_KEY)
        .select(*ORDER_KEY, "bucket", "base")
        .distinct()
    )
    prefixes = (
        lookup_join(
            _bucket_samples(orders),
            matched_buckets,
            [*ORDER_KEY, "bucket"],
            salt_by=["prefix"],
        )
        .groupBy(*ORDER_KEY, "base", "prefix")
        .agg(F.sort_array(F.collect_list("hashed"))["sample_id"].alias("sample_ids"))
    )
    bucket_window = Window.partitionBy(*ORDER_KEY, "base").orderBy("prefix")
    length = token_array_length("sample_ids")
    start = F.col("base") + F.sum(length).over(bucket_window) - length
    return prefixes.select(*ORDER_KEY, start.alias("start"), "sample_ids")


def _sort_in_buckets(orders: DataFrame) -> DataFrame:
    """Bucket-sort large hash orders into one span per digest prefix.

    Digests are uniform, so a short run needs only the lowest prefixes, and the rest are filtered out before the
    shuffle. The safety margin keeps the probability of retaining too few samples, which fails the job, below 1e-40.
    """
    keep_fraction = (F.col("wanted") + 15 * F.sqrt("wanted") + 250) / F.col("n_samples")
    buckets = checkpoint(
        _bucket_samples(
            orders.withColumn(
                "n_prefixes", F.ceil(keep_fraction * F.pow(16, _prefix_digits()))
            )
        )
        .where("prefix < n_prefixes")
        .groupBy(*ORDER_KEY, "wanted", "prefix")
        .agg(F.sort_array(F.collect_list("hashed"))["sample_id"].alias("sample_ids"))
    )
    with_offsets = running_totals(
        buckets,
        group=ORDER_KEY,
        order=["prefix"],
        buckets=integer_buckets("prefix"),
        before={"start": token_array_length("sample_ids")},
        totals={"kept": "start"},
    )
    start = F.when(F.expr("kept >= wanted"), F.col("start")).otherwise(
        F.raise_error("too few samples were kept")
    )
    return with_offsets.select(*ORDER_KEY, start.alias("start"), "sample_ids")


def _explode_samples(spans: DataFrame) -> DataFrame:
    # Spans are never empty; posexplode_outer only prevents Spark from adding a filter that recomputes the array.
    samples = spans.select(
        "*", F.posexplode_outer("sample_ids").alias("position", "sample_id")
    )
    return samples.withColumn("position", F.col("start") + F.col("position")).drop(
        "start", "sample_ids"
    )
