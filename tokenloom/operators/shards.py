"""Split token streams into shards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokenloom.functions.arithmetic import Number, as_long, ceil_div, round_down
from tokenloom.operators.spans import split_spans
from tokenloom.settings import ShardSettings


def stored_tokens(stream_tokens: Number, settings: ShardSettings) -> Column:
    """Return the number of leading tokens written to shards for a stream of the given length."""
    n_tokens = (
        as_long(stream_tokens)
        if settings.keep_partial
        else round_down(stream_tokens, settings.tokens_per_shard)
    )
    return (
        n_tokens
        if settings.token_limit is None
        else F.least(n_tokens, as_long(settings.token_limit))
    )


def cut_shards(spans: DataFrame, tokens_per_shard: int) -> DataFrame:
    """Split spans at shard boundaries, which may fall mid-document.

    ``spans`` must include ``stream_tokens``. Each output row has its ``shard_no`` and that shard's
    length, ``shard_tokens``. Only the last shard can be shorter than ``tokens_per_shard``.
    """
    remaining_tokens = F.col("stream_tokens") - F.col("shard_no") * tokens_per_shard
    shard_spans = split_spans(spans, tokens_per_shard, "shard_no")
    return shard_spans.withColumn(
        "shard_tokens", F.least(remaining_tokens, as_long(tokens_per_shard))
    )


def keep_full_shards(shard_spans: DataFrame, settings: ShardSettings) -> DataFrame:
    """Drop spans beyond the token limit and, unless ``keep_partial`` is set, those in a partial shard."""
    return shard_spans.where(F.col("start") < stored_tokens("stream_tokens", settings))


def stored_totals(
    lengths: DataFrame, stream_cols: Sequence[str], settings: ShardSettings
) -> DataFrame:
    """Return each stream's input ``stream_tokens``, stored ``total_tokens``, ``num_shards`` and ``dropped_tokens``."""
    stream_totals = lengths.groupBy(*stream_cols).agg(
        F.zeroifnull(F.sum("n_tokens")).alias("stream_tokens")
    )
    n_stored = stored_tokens("stream_tokens", settings)
    return stream_totals.withColumns(
        {
            "total_tokens": n_stored,
            "num_shards": ceil_div(n_stored, settings.tokens_per_shard),
            "dropped_tokens": F.col("stream_tokens") - n_stored,
        }
    )
