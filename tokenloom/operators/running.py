"""Running totals (prefix sums) over groups of any size.

Token offsets, document ordinals and shuffled positions are all running totals. A window over a whole
group would put an entire language or dataset in one task. Instead, rows are summed per bucket of adjacent keys
and the much smaller table of bucket sums is processed recursively, so each window spans only one bucket.
Bucketing is skipped when the row count is small enough for one window, as is common for micro-batches.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tokenloom.functions.arithmetic import Number, as_long
from tokenloom.scratch import checkpoint

WINDOW_LIMIT_SETTING = "spark.tokenloom.maxUnbucketedRows"
DEFAULT_WINDOW_LIMIT = 1 << 16
BUCKET_BITS = 14


def integer_buckets(key: Column | str) -> list[Column]:
    """Return bucket expressions for a 64-bit key. With distinct keys, no window ever exceeds 2^25 narrow rows."""
    return [F.shiftright(key, BUCKET_BITS + 25), F.shiftright(key, BUCKET_BITS)]


def running_totals(
    df: DataFrame,
    *,
    group: Sequence[str],
    order: Sequence[str],
    buckets: Sequence[Column],
    before: Mapping[str, Number],
    totals: Mapping[str, str] | None = None,
    n_rows: int | None = None,
) -> DataFrame:
    """Add exclusive prefix sums: for each row, the sums over the preceding rows of its group.

    ``df`` is scanned several times, so it should be narrow and either cheap to recompute or materialized.

    Args:
        group: non-null grouping columns.
        order: columns that order the rows of a group without ties.
        buckets: bucket expressions over ``order``, coarsest first; their sort order must agree with ``order``.
        before: maps each prefix sum column to the value to sum.
        totals: maps each group total column to the ``before`` entry to sum over the whole group.
        n_rows: an upper bound on the rows per group, if known. Avoids a count.
    """
    if fits_one_window(df, n_rows):
        buckets = []
    totals = totals or {}
    weights = {name: f"_weight_{name}" for name in before}
    levels = {f"_bucket_{depth}": bucket for depth, bucket in enumerate(buckets)}

    def add_prefix_sums(
        level_df: DataFrame, bucket_cols: list[str], order_cols: Sequence[str]
    ) -> DataFrame:
        keys = [*group, *bucket_cols]
        window = Window.partitionBy(*keys).orderBy(*order_cols)
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        local_sums = {
            name: F.sum(weight).over(running_window) - F.col(weight)
            for name, weight in weights.items()
        }
        if not bucket_cols:
            full_window = window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
            return level_df.withColumns(
                local_sums
                | {
                    name: F.sum(weights[src]).over(full_window)
                    for name, src in totals.items()
                }
            )
        bucket_sums = level_df.groupBy(*keys).agg(
            *(F.sum(weight).alias(weight) for weight in weights.values())
        )
        bucket_offsets = add_prefix_sums(
            bucket_sums, bucket_cols[:-1], bucket_cols[-1:]
        ).drop(*weights.values())
        # The window already requires a shuffle by bucket, so the join shares that shuffle.
        with_offsets = level_df.join(bucket_offsets.hint("shuffle_hash"), keys)
        return with_offsets.withColumns(
            {name: F.col(name) + local_sums[name] for name in before}
        )

    weighted = df.withColumns(
        levels | {weights[name]: as_long(value) for name, value in before.items()}
    )
    return add_prefix_sums(weighted, list(levels), order).drop(
        *levels, *weights.values()
    )


def running_totals_by_any_key(
    df: DataFrame,
    *,
    group: Sequence[str],
    order: Sequence[str],
    before: Mapping[str, Number],
    totals: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute ``running_totals`` for sort keys without arithmetic buckets, such as strings or composite keys.

    Spark's range partitions serve as buckets. Their boundaries are sampled, so the partitioning is
    checkpointed before use; the result does not depend on the boundaries chosen.
    """
    n_rows = df.count()
    if not fits_one_window(df, n_rows):
        df = checkpoint(
            df.repartitionByRange(*group, *order).withColumn(
                "_range", F.spark_partition_id()
            )
        )
    with_totals = running_totals(
        df,
        group=group,
        order=order,
        buckets=[F.col("_range")],
        before=before,
        totals=totals,
        n_rows=n_rows,
    )
    return with_totals.drop("_range")


def fits_one_window(df: DataFrame, n_rows: int | None) -> bool:
    """Return whether ``df`` is small enough for one task. Triggers a count unless ``n_rows`` is given."""
    limit = int(
        df.sparkSession.conf.get(WINDOW_LIMIT_SETTING, str(DEFAULT_WINDOW_LIMIT))
    )
    return (df.count() if n_rows is None else n_rows) <= limit
