"""Distributed near-duplicate detection for embeddings, using LSH collision counting from ``collisions``.

Vectors with the same label and length form a search space. A small space is handled by a single task that runs all
passes. A large space is partitioned once per pass into regions of whole LSH cells, and oversized regions are split
into tiles. Both paths produce the same candidates. Tasks emit counts and a spanning forest, never the matching pairs.

A dense cluster would saturate every search window. Vectors within half the threshold angle of a centroid form a
clique, so their internal links are computed from the clique size and only links leaving the clique are searched.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tokenloom.functions.arithmetic import as_long, ceil_div
from tokenloom.llm.collisions import (
    CELL_VECTORS,
    NO_CLIQUE,
    CollisionSearch,
    CollisionSettings,
    assign_lsh_cells,
)
from tokenloom.llm.components import connected_components, local_components
from tokenloom.operators.joins import join_skewed_groups, lookup_join, row_count
from tokenloom.scratch import stage
from tokenloom.session import parallelism, ship_package

# Clique centroids come from the largest LSH cells of _DENSE_CELL_BITS sign bits. Smaller cells use the regular search.
MAX_CLIQUES = 1_024
_DENSE_CELL_BITS = 24
_DENSE_CELL_VECTORS = 32

_SEARCH_SPACE_KEYS = ["label", "length"]


def embedding_groups(
    embeddings: DataFrame, settings: CollisionSettings = CollisionSettings()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` (the component's smallest id) and ``kept`` for each row.

    Two rows are linked if they share a ``label`` and the double-precision cosine similarity of their ``embedding``
    is at least the threshold. Identical vectors are searched once and are always linked; duplicate rows count as
    identical vectors with the same id. Vectors of different lengths are never linked. A row has no links if its id,
    label or vector is null, or its vector is empty, zero or has a null or non-finite component. For a null id,
    ``component_id`` is null and ``kept`` is false. Empty input returns no rows, and other columns are ignored.
    """
    vector = F.col("embedding")
    is_valid = (
        F.isnotnull("vec_id")
        & F.isnotnull("label")
        & F.forall(vector, lambda value: F.abs(value) < math.inf)
        & F.exists(vector, lambda value: value != 0)
    )
    copy_key = F.struct(
        *(
            F.xxhash64(F.lit(salt), "label", vector).alias(salt)
            for salt in ("low", "high")
        )
    )
    rows = embeddings.select(
        as_long("vec_id").alias("vec_id"),
        "label",
        "embedding",
        F.when(is_valid, copy_key).alias("copy_key"),
    )
    valid_rows = rows.where("copy_key IS NOT NULL")
    distinct = stage(
        valid_rows.groupBy("copy_key", "label", "embedding").agg(
            F.min("vec_id").alias("node"), row_count()
        )
    )

    ship_package(distinct.sparkSession)
    vectors = _with_cliques(
        distinct.drop("copy_key").withColumn("length", F.array_size("embedding")),
        settings,
    )
    links = stage(
        _search_tiles(
            _assign_tiles(_assign_regions(vectors, settings), settings), settings
        ).union(_intra_clique_links(vectors))
    )
    components = connected_components(
        links.select(F.col("node").alias("a"), F.col("root").alias("b"))
    )
    neighbour_counts = links.groupBy("node").agg(
        F.sum("n_neighbours").alias("n_neighbours")
    )
    connected = neighbour_counts.join(components.hint("merge"), "node")
    duplicate_groups = distinct.drop("label", "embedding").join(
        connected.hint("merge"), "node", "left"
    )
    linked_rows = join_skewed_groups(
        valid_rows.select("vec_id", "copy_key"),
        stage(duplicate_groups),
        ["copy_key"],
        ["vec_id"],
    ).selectExpr(
        "vec_id",
        "n_rows - 1 + zeroifnull(n_neighbours) AS n_links",
        "coalesce(component, node) AS component_id",
    )
    invalid_rows = rows.where("copy_key IS NULL").select("vec_id", as_long(0), "vec_id")
    return linked_rows.union(invalid_rows).withColumn(
        "kept", F.expr("coalesce(vec_id = component_id, false)")
    )


def _with_cliques(vectors: DataFrame, settings: CollisionSettings) -> DataFrame:
    """Add ``clique``: the index of the first centroid within half the threshold angle, largest cells first."""

    @F.arrow_udf("bigint")
    def compute_signatures(embeddings: pa.Array, lengths: pa.Array) -> pa.Array:
        signatures = np.zeros(len(embeddings), np.int64)
        for _, mask in _group_row_indices(lengths):
            signatures[mask] = assign_lsh_cells(
                _rescale_vectors(embeddings.filter(mask)),
                _DENSE_CELL_BITS,
                1,
                settings.seed,
            )[:, 0]
        return pa.array(signatures)

    space_hash = F.xxhash64(*_SEARCH_SPACE_KEYS)
    cell_keys = ["space", "signature"]
    hashed = vectors.withColumns(
        {"space": space_hash, "signature": compute_signatures("embedding", "length")}
    )
    cell_sizes = (
        hashed.groupBy(*cell_keys).count().where(F.col("count") >= _DENSE_CELL_VECTORS)
    )
    dense_cells = stage(
        cell_sizes.orderBy(F.desc("count"), *cell_keys).limit(MAX_CLIQUES)
    )
    if dense_cells.isEmpty():
        return vectors.withColumn("clique", F.lit(NO_CLIQUE))

    def compute_centroid(members: pa.Table) -> pa.Table:
        centroid = _l2_normalize(
            _l2_normalize(_rescale_vectors(members["embedding"].combine_chunks())).sum(
                axis=0, keepdims=True
            )
        )
        return (
            members.select([*cell_keys, "count"])
            .slice(0, 1)
            .append_column("centre", pa.array(list(centroid)))
        )

    sample_rank = F.row_number().over(
        Window.partitionBy(*cell_keys).orderBy(F.xxhash64("node"))
    )
    sampled = (
        hashed.join(F.broadcast(dense_cells), cell_keys)
        .withColumn("place", sample_rank)
        .where(F.col("place") <= _DENSE_CELL_VECTORS)
    )
    output_schema = "space bigint, signature bigint, count bigint, centre array<double>"
    centroid_rows = (
        sampled.groupBy(*cell_keys)
        .applyInArrow(compute_centroid, output_schema)
        .orderBy(F.desc("count"), *cell_keys)
        .take(MAX_CLIQUES)
    )
    spaces = np.array([row.space for row in centroid_rows])
    centroids = [np.array(row.centre) for row in centroid_rows]
    min_cosine = math.cos(math.acos(settings.min_cosine) / 2) + 1e-9

    @F.arrow_udf("int")
    def assign_cliques(embeddings: pa.Array, row_spaces: pa.Array) -> pa.Array:
        cliques = np.full(len(embeddings), NO_CLIQUE, np.int32)
        for space in np.intersect1d(spaces, row_spaces):
            mask, clique_ids = row_spaces.to_numpy() == space, np.flatnonzero(
                spaces == space
            )
            is_near = (
                _l2_normalize(_rescale_vectors(embeddings.filter(mask)))
                @ np.stack([centroids[i] for i in clique_ids]).T
                >= min_cosine
            )
            cliques[mask] = np.where(
                is_near.any(axis=1), clique_ids[is_near.argmax(axis=1)], NO_CLIQUE
            )
        return pa.array(cliques)

    return stage(vectors.withColumn("clique", assign_cliques("embedding", space_hash)))


def _intra_clique_links(vectors: DataFrame) -> DataFrame:
    """Compute the ``_search_tile`` output for links within cliques. There are at most ``MAX_CLIQUES`` cliques."""
    members = vectors.where(F.col("clique") != NO_CLIQUE)
    cliques = members.groupBy(*_SEARCH_SPACE_KEYS, "clique").agg(
        F.min("node").alias("root"), F.sum("n_rows").alias("size")
    )
    return members.join(
        F.broadcast(cliques), [*_SEARCH_SPACE_KEYS, "clique"]
    ).selectExpr("node", "root", "size - n_rows")


def _assign_regions(vectors: DataFrame, settings: CollisionSettings) -> DataFrame:
    """Add ``regions`` (one per pass, or null in a small search space) and drop single-vector spaces."""
    n_vectors = F.count("*")
    n_signs = F.greatest(F.ceil(F.log2(n_vectors / CELL_VECTORS)), F.lit(0))
    region_signs = F.least(F.ceil(F.log2(n_vectors / settings.block_vectors)), n_signs)
    region_signs = F.when(
        n_vectors > 2 * settings.block_vectors, region_signs
    ).otherwise(-1)
    spaces = vectors.groupBy(*_SEARCH_SPACE_KEYS).agg(
        n_signs.alias("n_signs"), region_signs.alias("region_signs"), row_count()
    )

    @F.arrow_udf("array<bigint>")
    def compute_regions(embeddings: pa.Array, *lsh_params: pa.Array) -> pa.Array:
        regions = np.full(len(embeddings), None)
        for (_, cell_bits, region_bits), mask in _group_row_indices(*lsh_params):
            if region_bits >= 0:
                cells = assign_lsh_cells(
                    _rescale_vectors(embeddings.filter(mask)),
                    cell_bits,
                    settings.n_passes(cell_bits),
                    settings.seed,
                )
                regions[mask] = np.fromiter(cells >> cell_bits - region_bits, object)
        return pa.array(regions, pa.list_(pa.int64()))

    joined = lookup_join(
        vectors, spaces.where("n_rows > 1").drop("n_rows"), _SEARCH_SPACE_KEYS, ["node"]
    )
    return stage(
        joined.withColumn(
            "regions", compute_regions("embedding", "length", "n_signs", "region_signs")
        )
    )


def _assign_tiles(vectors: DataFrame, settings: CollisionSettings) -> DataFrame:
    """Replicate each vector to every tile (pair of blocks) that includes its ``block``, in each of its regions.

    The largest clique of a tiled region occupies the last blocks, which are not paired with each other.
    """
    region_keys = [*_SEARCH_SPACE_KEYS, "pass_no", "region"]
    n_vectors = F.sum("count")
    members = vectors.select(
        "*", F.posexplode_outer("regions").alias("pass_no", "region")
    ).fillna(-1, region_keys[2:])
    leading_clique_size = F.when(
        F.min("clique") < NO_CLIQUE, F.min_by("count", "clique")
    ).otherwise(0)
    block_counts = (
        members.groupBy(*region_keys, "clique")
        .count()
        .groupBy(*region_keys)
        .agg(
            F.nullif(F.min("clique"), F.lit(NO_CLIQUE)).alias("leading"),
            ceil_div(n_vectors - leading_clique_size, settings.block_vectors).alias(
                "n_open"
            ),
            ceil_div(leading_clique_size, settings.block_vectors).alias("n_closed"),
        )
    )
    members = lookup_join(
        members,
        block_counts.where("n_open + n_closed > 2"),
        region_keys,
        ["node"],
        "left",
    )
    paired = (
        members.fillna({"n_open": 1, "n_closed": 0})
        .selectExpr("*", "clique <=> leading AS closed", "xxhash64(node) AS draw")
        .where("n_open > 0")
        .withColumn(
            "block",
            F.expr("if(closed, n_open + pmod(draw, n_closed), pmod(draw, n_open))"),
        )
        .withColumn(
            "partner",
            F.expr("explode(sequence(0L, n_open + if(closed, 0, n_closed) - 1))"),
        )
    )
    tile_expr = (
        "least(block, partner) * (n_open + n_closed) + greatest(block, partner) AS tile"
    )
    side_expr = "tinyint(signum(block - partner)) AS side"
    return paired.selectExpr(
        *region_keys,
        tile_expr,
        side_expr,
        "n_signs",
        "clique",
        "node",
        "n_rows",
        "embedding",
    )


def _search_tiles(tiles: DataFrame, settings: CollisionSettings) -> DataFrame:
    tile_keys = [*_SEARCH_SPACE_KEYS, "pass_no", "region", "tile"]
    output_schema = "node bigint, root bigint, n_neighbours bigint"
    partitioned = tiles.repartition(parallelism(tiles.sparkSession), *tile_keys)
    return partitioned.groupBy(*tile_keys).applyInArrow(
        lambda tile: _search_tile(tile, settings), output_schema
    )


def _search_tile(tile: pa.Table, settings: CollisionSettings) -> pa.Table:
    """Return the neighbour count and local component root of each node that has links in the tile."""
    n_signs = tile["n_signs"][0].as_py()
    pass_no = tile["pass_no"][0].as_py()
    search = CollisionSearch(
        _rescale_vectors(tile["embedding"].combine_chunks()),
        tile["clique"].to_numpy(),
        n_signs,
        settings,
    )
    nodes = tile["node"].to_numpy()
    n_rows = tile["n_rows"].to_numpy()
    roots = np.arange(len(tile))
    n_neighbours = np.zeros(len(tile), np.int64)
    for a, b in search.links(
        [pass_no] if pass_no >= 0 else range(settings.n_passes(n_signs)),
        tile["side"].to_numpy(),
    ):
        np.add.at(n_neighbours, np.append(a, b), n_rows[np.append(b, a)])
        old_roots, new_roots = local_components(roots[a], roots[b])
        root_map = np.arange(len(tile))
        root_map[old_roots] = new_roots
        roots = root_map[roots]
    return pa.table(
        {"node": nodes, "root": nodes[roots], "n_neighbours": n_neighbours}
    ).filter(n_neighbours > 0)


def _group_row_indices(*columns: pa.Array) -> Iterator[tuple[list[int], np.ndarray]]:
    """Yield each distinct combination of values in the integer columns, with a boolean mask of its rows."""
    keys, group_ids = np.unique(np.column_stack(columns), axis=0, return_inverse=True)
    return (
        (key, group_ids.ravel() == group_id)
        for group_id, key in enumerate(keys.tolist())
    )


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _rescale_vectors(vectors: pa.Array) -> np.ndarray:
    """Convert equal-length vectors to float64, scaling each by a power of two to keep its squares in range."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
