"""Spans: rows that cover ``n_tokens`` positions of a token stream from ``start``, optionally with ``ids``.

Documents, blocks, shards and samples are different ways to split a stream into spans. Operating on spans
keeps the row count proportional to the number of boundaries rather than the number of tokens.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokenloom.functions.arithmetic import Number, as_long, div

# Grid cell width (bin size) used to turn an interval join into an equi-join.
CELL_TOKENS = 1_024


def split_spans(spans: DataFrame, width: Number, unit_col: str) -> DataFrame:
    """Split spans at every multiple of ``width``, dropping empty spans.

    Each output span has its own ``start``, ``n_tokens`` and, if present, ``ids``. The new column named by
    ``unit_col`` is ``start div width``, and ``span_offset`` is the offset within the original span.
    """
    start = F.col("start")
    length = F.col("n_tokens")
    width = as_long(width)
    exploded = spans.where(length > 0).withColumn(
        unit_col, _explode_overlapping_units(start, length, width)
    )
    clipped = clip_spans(
        exploded, F.col(unit_col) * width, (F.col(unit_col) + 1) * width
    )
    return slice_ids(clipped) if "ids" in spans.columns else clipped


def merge_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join with a sort-merge hint, since Spark underestimates exploded inputs and would broadcast them."""
    return left.join(right.hint("merge"), list(keys))


def locate(
    ranges: DataFrame,
    index: DataFrame,
    stream: Sequence[str],
    cell_tokens: int = CELL_TOKENS,
    join_fn: Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame] = merge_join,
) -> DataFrame:
    """Interval-join ranges to spans of the same stream, returning one row per overlapping pair.

    Args:
        ranges: ``stream`` columns, ``range_start``, ``range_tokens`` and any passthrough columns.
        index: ``stream`` columns, ``start``, ``n_tokens`` and the columns that identify a span.
        cell_tokens: the grid cell width, ideally close to the typical span length.
        join_fn: joins the ranges to the index by stream and grid cell.

    Returns:
        The columns of both inputs, with ``start`` and ``n_tokens`` clipped to the overlap, and the overlap's
        ``span_offset`` within the span.
    """

    def explode_cells(df: DataFrame, start_col: str, length_col: str) -> DataFrame:
        cells = _explode_overlapping_units(
            F.col(start_col), F.col(length_col), as_long(cell_tokens)
        )
        return df.where(F.col(length_col) > 0).withColumn("_cell", cells)

    join_keys = [*stream, "_cell"]
    candidates = join_fn(
        explode_cells(ranges, "range_start", "range_tokens"),
        explode_cells(index, "start", "n_tokens"),
        join_keys,
    )
    overlaps = clip_spans(
        candidates, F.col("range_start"), F.col("range_start") + F.col("range_tokens")
    )
    is_first_shared_cell = div("start", cell_tokens) == F.col("_cell")
    return overlaps.where((F.col("n_tokens") > 0) & is_first_shared_cell).drop("_cell")


def sample_ranges(samples: DataFrame, width: Number) -> DataFrame:
    """Add the ``range_start`` and ``range_tokens`` of each row's ``sample_id``, for use with ``locate``."""
    return samples.withColumns(
        {
            "range_start": F.col("sample_id") * as_long(width),
            "range_tokens": as_long(width),
        }
    )


def clip_spans(spans: DataFrame, low: Column, high: Column) -> DataFrame:
    """Clip ``start`` and ``n_tokens`` to ``[low, high)`` and add ``span_offset``, leaving ``ids`` unchanged."""
    start = F.col("start")
    new_start = F.greatest(start, low)
    new_end = F.least(start + F.col("n_tokens"), high)
    return spans.withColumns(
        {
            "start": new_start,
            "n_tokens": new_end - new_start,
            "span_offset": new_start - start,
        }
    )


def slice_ids(spans: DataFrame) -> DataFrame:
    """Slice each span's ``ids`` to ``n_tokens`` elements starting at ``span_offset``."""
    start = (F.col("span_offset") + 1).cast("int")
    length = F.col("n_tokens").cast("int")
    return spans.withColumn("ids", F.slice("ids", start, length))


def _explode_overlapping_units(start: Column, length: Column, width: Column) -> Column:
    return F.explode(F.sequence(div(start, width), div(start + length - 1, width)))
