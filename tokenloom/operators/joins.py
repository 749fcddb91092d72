"""Skew-resistant joins and range expansion.

Spark estimates the output of an ``explode`` at the size of its input, and an array at the size of one
element, so it can auto-broadcast DataFrames that grow with the data. These joins therefore either
measure their small side explicitly or use a hint that prevents a broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, NumericType, StructField

from tokenloom.functions.arithmetic import Number, as_long, ceil_div
from tokenloom.scratch import checkpoint
from tokenloom.session import parallelism

BROADCAST_LIMIT_SETTING = "spark.tokenloom.maxBroadcastBytes"
DEFAULT_BROADCAST_LIMIT = 64 << 20
SALTS = 16
MAX_SKEWED_GROUPS = 4_096
ROWS_PER_SALT = 64
EXPANSION_CHUNK = 1 << 15


def row_bytes(df: DataFrame) -> Column:
    """Estimate row size as eight bytes per column plus the size of variable-length values."""
    lengths = (_length_in_bytes(field) for field in df.schema)
    return sum(
        (length for length in lengths if length is not None),
        as_long(8 * len(df.columns)),
    )


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum broadcast size, measured in total ``row_bytes``."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether a materialized DataFrame is within the broadcast limit."""
    return df.agg(F.zeroifnull(F.sum(row_bytes(df)))).first()[0] <= broadcast_limit(
        df.sparkSession
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if the materialized DataFrame fits the limit, or a sort-merge join otherwise."""
    return df.hint("broadcast" if fits_broadcast(df) else "merge")


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Inner- or left-join potentially skewed ``rows`` to a lookup table with few rows per key.

    Each key is salted with a hash of ``salt_by``, and adaptive query execution can split it further.
    Without the salt, Spark would also keep a hot key in a single task for every downstream aggregation
    whose grouping columns start with the join keys.
    """
    salted_rows = rows.withColumn("_salt", F.pmod(F.hash(*salt_by), F.lit(SALTS)))
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))
    )
    return salted_rows.join(
        replicated_lookup.hint("merge"), [*keys, "_salt"], how
    ).drop("_salt")


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Broadcast ``lookup`` if it fits, to avoid shuffling large or wide ``rows``; otherwise use ``salted_join``."""
    lookup = checkpoint(lookup)
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), list(keys), how)
    return salted_join(rows, lookup, keys, salt_by, how)


def row_count() -> Column:
    """Return the ``n_rows`` aggregate required by ``join_skewed_groups``."""
    return F.count("*").alias("n_rows")


def join_skewed_groups(
    rows: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Inner- or left-join ``rows`` to materialized ``groups``, which has one row per key with its ``n_rows``.

    The largest groups are salted in proportion to their size, using a hash of ``spread_by``. Only their keys
    are broadcast, at most ``MAX_SKEWED_GROUPS``; any group beyond that limit holds less than
    ``1 / MAX_SKEWED_GROUPS`` of the rows.
    """
    salts_per_group = F.least(
        ceil_div("n_rows", ROWS_PER_SALT), F.lit(4 * parallelism(rows.sparkSession))
    )
    largest = (
        groups.where(F.col("n_rows") > ROWS_PER_SALT)
        .orderBy(F.desc("n_rows"), *keys)
        .limit(MAX_SKEWED_GROUPS)
    )
    skewed_keys = F.broadcast(largest.select(*keys, salts_per_group.alias("_salts")))
    n_salts = F.coalesce("_salts", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(skewed_keys, list(keys), "left")
            .withColumn("_salt", salt)
            .drop("_salts")
        )

    replicated_groups = add_salt(groups, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    salted_rows = add_salt(rows, F.pmod(F.xxhash64(*spread_by), n_salts))
    return salted_rows.join(
        replicated_groups.hint("shuffle_hash"), [*keys, "_salt"], how
    ).drop("_salt")


def explode_range(
    rows: DataFrame, start: Number, end: Number, output_col: str
) -> DataFrame:
    """Explode each row into one row per integer in ``[start, end)``, stored in ``output_col``.

    Ranges are chunked and repartitioned first, so that generating billions of values is spread across tasks.
    """
    start = as_long(start)
    end = as_long(end)
    chunk_start = F.col("_chunk")
    chunks = rows.where(start < end).withColumn(
        "_chunk", F.explode(F.sequence(start, end - 1, F.lit(EXPANSION_CHUNK)))
    )
    values = F.sequence(chunk_start, F.least(chunk_start + EXPANSION_CHUNK, end) - 1)
    return (
        chunks.repartition(parallelism(rows.sparkSession))
        .withColumn(output_col, F.explode(values))
        .drop("_chunk")
    )


def _length_in_bytes(field: StructField) -> Column | None:
    match field.dataType:
        case NumericType() | BooleanType():
            return None
        case ArrayType(elementType=NumericType()):
            return F.zeroifnull(8 * F.array_size(field.name))
    return F.zeroifnull(F.octet_length(F.col(field.name).cast("string")))
