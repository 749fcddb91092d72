"""Integer arithmetic on 64-bit columns. Token offsets quickly exceed 2^31, and ``/`` would return doubles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

Number = Column | str | int


def as_long(value: Number) -> Column:
    """Cast a column, column name or literal to ``bigint``."""
    return (F.col(value) if isinstance(value, str) else F.lit(value)).cast("bigint")


def div(dividend: Number, divisor: Number) -> Column:
    """Return the integer quotient of two non-negative numbers."""
    return F.call_function("div", as_long(dividend), as_long(divisor))


def ceil_div(dividend: Number, divisor: Number) -> Column:
    """Return the quotient of two non-negative numbers, rounded up."""
    return div(as_long(dividend) + as_long(divisor) - 1, divisor)


def round_down(value: Number, multiple: Number) -> Column:
    """Round a non-negative value down to the nearest multiple of ``multiple``."""
    return as_long(value) - as_long(value) % as_long(multiple)


def unit_hash(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic pseudorandom number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)
