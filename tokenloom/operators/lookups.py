"""Batched random-access lookups on stored datasets.

Requests have a unique ``request_id``, a ``dataset_id`` and an ``idx``. Every request produces one row, with
nulls if it cannot be served. Requests may be heavily skewed toward one position, so each requested position is
counted and read once, then joined back with salting proportional to its request count. Datasets that no
request references are not read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenloom.functions.arithmetic import as_long
from tokenloom.functions.token_arrays import concatenate, cast_ids_to_int64
from tokenloom.operators.blocks import TokenStreams
from tokenloom.operators.joins import join_skewed_groups, row_count, salted_join
from tokenloom.operators.pruning import build_pushdown_filter
from tokenloom.operators.running import fits_one_window
from tokenloom.operators.shuffle import (
    ORDER_KEY,
    Order,
    dataset_orders,
    hash_order,
    explode_positions,
)
from tokenloom.operators.spans import CELL_TOKENS, split_spans, sample_ranges, slice_ids
from tokenloom.scratch import checkpoint, stage
from tokenloom.settings import SHUFFLE_KEY


def token_at(requests: DataFrame, streams: TokenStreams) -> DataFrame:
    """Look up the ``shard_no``, ``local_index`` within that shard and ``token`` at stream position ``idx``."""
    join_keys = ["dataset_id", "range_start"]
    keyed_requests = requests.select(
        "request_id", "dataset_id", F.coalesce("idx", F.lit(-1)).alias("range_start")
    )
    positions = checkpoint(keyed_requests.groupBy(*join_keys).agg(row_count()))
    candidate_positions = positions.where(
        "range_start >= 0 AND try_add(range_start, 1) IS NOT NULL"
    )
    streams = streams.only(candidate_positions)
    tokens = streams.read(
        candidate_positions.withColumn("range_tokens", as_long(1)), keep=["range_start"]
    )
    matches = streams.with_local_starts(tokens).select(
        *join_keys,
        "shard_no",
        F.col("local_start").alias("local_index"),
        F.col("ids")[0].alias("token"),
    )
    results = checkpoint(positions.join(matches.hint("merge"), join_keys, "left"))
    return join_skewed_groups(
        keyed_requests, results, join_keys, ["request_id"]
    ).select("request_id", "shard_no", "local_index", "token")


def token_range(requests: DataFrame, streams: TokenStreams) -> DataFrame:
    """Read ``length`` tokens starting at ``idx`` into ``ids``, wrapping around at the end of the stream.

    If a range is longer than its stream, the stream is read once, in at most two parts, and then repeated.
    """
    max_pieces = F.expr(f"greatest(length, 0) DIV {CELL_TOKENS} + 3")
    dataset_filter, n_pieces = build_pushdown_filter(
        requests, ["dataset_id"], max_pieces
    )
    streams = streams.where(dataset_filter)
    fits_one_task = fits_one_window(requests, n_pieces)
    if (
        fits_one_task
    ):  # A single task could serve every request, so skew is not a concern.
        sized_requests = requests.join(streams.lengths, ["dataset_id"], "left")
    else:
        sized_requests = checkpoint(
            salted_join(
                requests, streams.lengths, ["dataset_id"], ["request_id"], "left"
            )
        )

    is_valid = "idx IS NOT NULL AND length >= 0 AND stream_tokens > 0"
    request_cols = ["request_id", "length"]
    ranges = (
        sized_requests.where(is_valid)
        .selectExpr(
            "*",
            "pmod(idx, stream_tokens) AS first",
            "least(length, stream_tokens) AS once_around",
        )
        .selectExpr("*", "least(once_around, stream_tokens - first) AS to_the_end")
        .selectExpr(
            *request_cols,
            "dataset_id",
            "stack(2, 0, first, to_the_end, 1, 0L, once_around - to_the_end) AS (part, range_start, range_tokens)",
        )
    )
    pieces = (
        streams.read(ranges, keep=[*request_cols, "part"])
        if fits_one_task
        else _read_by_cell(ranges, streams)
    )
    repeated_ids = F.expr(
        "slice(flatten(array_repeat(ids, int((length - 1) DIV size(ids) + 1))), 1, length)"
    )
    results = pieces.groupBy(*request_cols).agg(
        concatenate("part", "start").alias("ids")
    )
    skipped = sized_requests.where(f"({is_valid} AND length > 0) IS NOT TRUE")
    empty_or_null = F.expr(f"if({is_valid}, array(), NULL)")
    return results.select(
        "request_id", cast_ids_to_int64(repeated_ids).alias("ids")
    ).union(skipped.select("request_id", empty_or_null))


def fetch_samples(
    requests: DataFrame,
    streams: TokenStreams,
    sequence_length: int,
    shuffle_key: int = SHUFFLE_KEY,
    order: Order = hash_order,
) -> DataFrame:
    """Fetch the ``position``, ``sample_id`` and ``input_ids`` for loader index ``idx``, modulo the sample count."""
    streams = streams.only(requests)
    orders = dataset_orders(streams, sequence_length, shuffle_key)
    request_indices = requests.select("request_id", "dataset_id", "idx")
    sized_requests = salted_join(
        request_indices, orders, ["dataset_id"], salt_by=["request_id"], how="left"
    )
    request_positions = checkpoint(
        sized_requests.withColumn("position", F.pmod("idx", "n_samples"))
    )
    valid_requests = request_positions.where(F.isnotnull("position"))
    positions = valid_requests.groupBy(
        *ORDER_KEY, F.col("position").alias("first_position")
    ).agg(row_count())
    samples = explode_positions(
        checkpoint(positions.withColumn("end_position", F.col("first_position") + 1)),
        order,
    )

    sample_cols = ["position", "sample_id", "n_rows"]
    pieces = streams.read(sample_ranges(samples, sequence_length + 1), keep=sample_cols)
    sample_tokens = stage(
        pieces.groupBy("dataset_id", *sample_cols).agg(
            concatenate("start").alias("ids")
        )
    )
    results = join_skewed_groups(
        valid_requests, sample_tokens, ["dataset_id", "position"], ["request_id"]
    ).select(
        "request_id",
        "position",
        "sample_id",
        cast_ids_to_int64(F.col("ids")).alias("input_ids"),
    )
    return results.unionByName(
        request_positions.where(F.isnull("position")).select("request_id"),
        allowMissingColumns=True,
    )


def _read_by_cell(ranges: DataFrame, streams: TokenStreams) -> DataFrame:
    """Split arbitrarily overlapping request ranges into pieces with ``ids``, reading each cell only once."""
    spans = ranges.withColumnsRenamed(
        {"range_start": "start", "range_tokens": "n_tokens"}
    )
    cell_key = ["dataset_id", "cell"]
    pieces = split_spans(spans, CELL_TOKENS, "cell")
    start = F.min("start")
    end = F.max(F.col("start") + F.col("n_tokens"))
    cell_ranges = pieces.groupBy(*cell_key).agg(
        row_count(), start.alias("range_start"), (end - start).alias("range_tokens")
    )
    cell_cols = ["cell", "n_rows", "range_start"]
    cells = (
        streams.read(cell_ranges, keep=cell_cols)
        .groupBy("dataset_id", *cell_cols)
        .agg(concatenate("start").alias("ids"))
    )
    joined = join_skewed_groups(pieces, checkpoint(cells), cell_key, ["request_id"])
    return slice_ids(
        joined.withColumn("span_offset", F.col("start") - F.col("range_start"))
    )
