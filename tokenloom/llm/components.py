"""Connected components for graphs of any size, computed by iterative contraction."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tokenloom.operators.joins import join_skewed_groups, row_count
from tokenloom.scratch import stage
from tokenloom.session import ship_package

EDGES_PER_TASK_SETTING = "spark.tokenloom.maxEdgesPerTask"
DEFAULT_EDGES_PER_TASK = 1 << 20


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list (``a``, ``b``) with its ``component``, the smallest reachable node id.

    Each task takes a bounded partition of the edges and contracts every local component to its smallest node. Nodes
    that appear in multiple partitions connect these local components, forming a smaller graph that is solved
    recursively until its edge count fits in a single task.
    """
    edges = stage(edges.where(F.col("a") != F.col("b")).select("a", "b").distinct())
    edges_per_task = int(
        edges.sparkSession.conf.get(EDGES_PER_TASK_SETTING, str(DEFAULT_EDGES_PER_TASK))
    )
    n_edges = edges.count()
    if n_edges <= edges_per_task:
        return stage(
            _contract_partitions(edges.coalesce(1)).withColumnRenamed(
                "root", "component"
            )
        )

    # Co-locate edges by one endpoint, reselected at each recursion level. Range partitioning, unlike hash
    # partitioning, can split the edges of a high-degree node across tasks.
    hashes = [F.xxhash64(F.lit(n_edges), endpoint) for endpoint in ("a", "b")]
    local_roots = _contract_partitions(
        edges.repartitionByRange(
            n_edges // edges_per_task + 1, F.least(*hashes), F.greatest(*hashes)
        )
    )
    # A node has at most one row per task, regardless of its degree.
    local_roots = stage(
        local_roots.withColumn("parent", F.min("root").over(Window.partitionBy("node")))
    )
    root_components = connected_components(
        local_roots.select(F.col("root").alias("a"), F.col("parent").alias("b"))
    )
    nodes = local_roots.select("node", "parent").distinct()
    parent_counts = nodes.groupBy("parent").agg(row_count())
    parent_components = stage(
        parent_counts.join(
            root_components.withColumnRenamed("node", "parent").hint("shuffle_hash"),
            "parent",
        )
    )
    labelled = join_skewed_groups(
        nodes, parent_components, ["parent"], ["node"], "left"
    )
    return stage(
        labelled.select("node", F.coalesce("component", "parent").alias("component"))
    )


def local_components(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of an in-memory edge list and the smallest node reachable from each."""
    nodes, endpoints = np.unique(np.stack([a, b]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[parent]


def _contract_partitions(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a partition to its ``root``, the smallest node reachable within that partition."""
    ship_package(edges.sparkSession)

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if partition_batches := list(batches):
            table = pa.Table.from_batches(partition_batches)
            nodes, roots = local_components(
                table["a"].to_numpy(), table["b"].to_numpy()
            )
            yield pa.record_batch({"node": nodes, "root": roots})

    return edges.mapInArrow(contract, "node bigint, root bigint")
