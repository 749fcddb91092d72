"""Column expressions for arrays of token ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def token_array_length(ids: Column | str) -> Column:
    """Return the token count as ``bigint``, or null for a null array regardless of the session's ANSI mode."""
    return F.array_size(ids).cast("bigint")


def count_token(ids: Column | str, token: Column | int) -> Column:
    """Count the occurrences of a token."""
    return token_array_length(ids) - token_array_length(F.array_remove(ids, token))


def id_sum(ids: Column | str) -> Column:
    """Sum the token ids."""
    return F.aggregate(ids, F.lit(0).cast("bigint"), lambda acc, token: acc + token)


def wrap_to_int64(checksum: Column) -> Column:
    """Convert a non-negative decimal to a signed 64-bit integer, wrapping on overflow."""
    offset = F.expr(f"{2**63}")
    modulus = F.expr(f"{2**64}")
    return ((checksum + offset) % modulus - offset).cast("bigint")


def ids_md5(ids: str) -> Column:
    """Return an order-sensitive digest: the hex MD5 of the comma-separated decimal ids."""
    return F.md5(F.array_join(F.col(ids).cast("array<string>"), ","))


def cast_ids_to_int64(ids: Column) -> Column:
    """Cast the ids to the 64-bit integers that trainers expect. Upstream steps keep them as 32-bit integers."""
    return ids.cast("array<bigint>")


def collect_in_order(value: Column | str, *sort_cols: Column | str) -> Column:
    """Aggregate a group's values into an array ordered by ``sort_cols``. The group size must be bounded."""
    value = F.col(value) if isinstance(value, str) else value
    return F.sort_array(
        F.collect_list(F.struct(*sort_cols, value.alias("value")))
    ).getField("value")


def concatenate(*sort_cols: Column | str) -> Column:
    """Concatenate a group's ``ids`` arrays, ordered by ``sort_cols``. The group size must be bounded."""
    return F.flatten(collect_in_order("ids", *sort_cols))
