"""Resolve chains of linked rows by pointer doubling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenloom.operators.joins import salted_join
from tokenloom.scratch import checkpoint


def resolve_chains(edges: DataFrame, sums: Sequence[str] = ()) -> DataFrame:
    """Find each chain's terminal node. Every iteration doubles the path length, so length n takes log n joins.

    Args:
        edges: a unique ``node`` and its successor ``next``, which is another row's node, or null for a terminal node.
        sums: columns to sum along the path from each node to its terminal node, inclusive.

    Returns:
        ``node``, ``end`` and the summed columns. The end and sums are null for chains that lead into a cycle.
    """
    terminal_node = F.when(F.isnull("next"), F.col("node"))
    paths = checkpoint(edges.select("node", "next", terminal_node.alias("end"), *sums))
    prev_unresolved = None
    # Each iteration resolves at least one terminating path, so an unchanged count means the rest lead into cycles.
    while (n_unresolved := paths.where(F.isnotnull("next")).count()) not in (
        0,
        prev_unresolved,
    ):
        prev_unresolved = n_unresolved
        # Resolved paths join to themselves to avoid skew on a null join key.
        keyed_paths = paths.withColumn("via", F.coalesce("next", "node"))
        successors = paths.select(
            F.col("node").alias("via"), F.struct("next", "end", *sums).alias("ahead")
        )
        updated_sums = [
            F.when(F.isnull("next"), F.col(name))
            .otherwise(F.try_add(name, f"ahead.{name}"))
            .alias(name)
            for name in sums
        ]
        joined = salted_join(
            keyed_paths, successors, ["via"], salt_by=["node"]
        )  # Chains may converge on a hot key.
        paths = checkpoint(
            joined.select("node", "ahead.next", "ahead.end", *updated_sums)
        )
    return paths.select(
        "node",
        "end",
        *(F.when(F.isnotnull("end"), F.col(name)).alias(name) for name in sums),
    )
