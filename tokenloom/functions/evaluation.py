"""Helpers that control how often Spark evaluates an expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def once(expr: Column) -> Column:
    """Wrap an expensive ``select`` expression so it is evaluated once per row, even if downstream filters use it.

    Predicate pushdown inlines a projected expression into the filter, which evaluates it again. Spark
    cannot inline a generator, even one that yields a single row.
    """
    return F.explode(F.array(expr))
