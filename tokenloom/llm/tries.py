"""Assign exact trie node ids for a vocabulary of any size without building the trie.

In sorted order, words with a common prefix are adjacent, so each word reuses its predecessor's nodes for their
common prefix and adds new nodes for the rest. Words are range-partitioned across tasks. Any node shared by several
ranges lies on the path of some range's first word, so these few boundary words are assigned ids first, and each task
reuses the paths of its two boundary words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tokenloom.llm.words import strings_to_bytes, enumerate_runs, lengths_to_offsets
from tokenloom.scratch import stage
from tokenloom.session import parallelism, ship_package

RANGE_LETTERS = 1 << 20

# Node and word ids encode the range in the high bits and a range-local id in this many low bits.
_LOCAL_BITS = 36
_MIN_RANGE_LETTERS = 1 << 14
_PATHS_SCHEMA = (
    "word string, word_no bigint, nodes array<bigint>, doubled array<boolean>"
)


def trie_paths(words: DataFrame, letters_per_range: int = RANGE_LETTERS) -> DataFrame:
    """Return the path from the trie root for each ``word`` in a materialized DataFrame of distinct, non-empty words.

    Returns:
        ``word``; ``word_no``, which increases in code-point order; ``nodes``, where element k is the node id of the
        prefix of k code points; and ``doubled``, where element k is true if code point k repeats the previous one.
        A path may be truncated where the word diverges from all others, which keeps long words cheap.
    """
    spark = words.sparkSession
    ship_package(spark)
    n_letters = words.agg(F.zeroifnull(F.sum(F.length("word")))).first()[0]
    n_ranges = (
        max(
            n_letters // letters_per_range,
            min(n_letters // _MIN_RANGE_LETTERS, parallelism(spark) - 1),
        )
        + 1
    )
    partitioned = stage(
        words.repartitionByRange(n_ranges, "word").select(
            "word", F.spark_partition_id().alias("range")
        )
    )

    boundary_words = partitioned.groupBy("range").agg(F.min("word").alias("word"))
    null_nodes = F.lit(None).cast("array<bigint>").alias("nodes")
    boundary_paths = (
        boundary_words.select(F.lit(-1).alias("range"), "word", null_nodes)
        .groupBy("range")
        .applyInArrow(_build_range_paths, _PATHS_SCHEMA)
    )
    adjacent_ranges = F.array_compact(
        F.array("range", F.lag("range").over(Window.orderBy("range")))
    )
    range_bounds = boundary_words.withColumn("range", adjacent_ranges).withColumn(
        "range", F.explode("range")
    )
    bounds_with_paths = range_bounds.join(boundary_paths, "word").select(
        "range", "word", "nodes"
    )
    members = partitioned.select("range", "word", null_nodes).union(bounds_with_paths)
    return (
        members.repartitionById(n_ranges, "range")
        .groupBy("range")
        .applyInArrow(_build_range_paths, _PATHS_SCHEMA)
    )


def _build_range_paths(members: pa.Table) -> pa.Table:
    """Build paths for the words in one range that have none yet. Boundary paths (range -1) are never truncated."""
    members = members.sort_by("word").combine_chunks().to_batches()[0]
    base_id = (members["range"][0].as_py() + 1) << _LOCAL_BITS
    code_points = np.frombuffer(
        strings_to_bytes(members["word"])[0].tobytes().decode().encode("utf-32-le"),
        "<u4",
    )
    lengths = pc.utf8_length(members["word"]).to_numpy().astype(np.int64)
    (word_idx, depth), starts = (
        enumerate_runs(lengths),
        lengths_to_offsets(lengths)[:-1],
    )

    prev_word_positions = np.arange(len(code_points)) - lengths[word_idx - 1]
    is_mismatch = (
        (word_idx == 0)
        | (depth >= lengths[word_idx - 1])
        | (code_points != code_points[prev_word_positions])
    )
    common_prefix_lengths = np.minimum.reduceat(
        np.where(is_mismatch, depth, lengths[word_idx]), starts
    )
    depth_order = np.argsort(depth, kind="stable")
    local_ids = np.empty(len(code_points), np.int64)
    local_ids[depth_order] = np.cumsum(
        (depth >= common_prefix_lengths[word_idx])[depth_order]
    )

    needs_path = members["nodes"].is_null().to_numpy(zero_copy_only=False)
    node_ids = base_id + np.arange(local_ids.max() + 1)
    boundary_node_ids = members["nodes"].flatten().to_numpy()
    node_ids[local_ids[~needs_path[word_idx]]] = boundary_node_ids[
        boundary_node_ids > 0
    ]

    # Boundary words represent the other ranges, so adjacent words are enough to find the longest shared prefix.
    path_depths = (
        np.maximum(common_prefix_lengths, np.append(common_prefix_lengths[1:], 0))
        if base_id
        else lengths
    )
    path_idx, node_depth = enumerate_runs(path_depths[needs_path] + 1)
    positions = starts[needs_path][path_idx] + node_depth
    offsets = lengths_to_offsets(path_depths[needs_path] + 1).astype(np.int32)
    is_doubled = np.append(
        (depth > 0) & (code_points == np.roll(code_points, 1)), False
    )
    paths = {
        "word": members["word"].filter(needs_path),
        "word_no": base_id + np.flatnonzero(needs_path),
        "nodes": pa.ListArray.from_arrays(
            offsets, np.where(node_depth > 0, node_ids[local_ids[positions - 1]], 0)
        ),
        "doubled": pa.ListArray.from_arrays(offsets, is_doubled[positions]),
    }
    return pa.table(paths)
