"""Tests for embedding deduplication by LSH collision counting, checked against all-pairs cosine similarity."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tests.helpers import read_rows, collect_sorted_tuples
from tests.llm.corpora import reference_components, with_conflicting_columns
from tokenloom.llm import queries
from tokenloom.llm.collisions import (
    NO_CLIQUE,
    WINDOW_STEPS,
    CollisionSearch,
    CollisionSettings,
    iter_candidate_pairs,
)
from tokenloom.llm.embeddings import embedding_groups
from tokenloom.sources.tables import create_literal_df


def embeddings(spark, rows):
    rows = [
        {"vec_id": vec_id, "label": label, "embedding": vector}
        for vec_id, label, vector in rows
    ]
    return create_literal_df(
        spark, rows, "vec_id bigint, label int, embedding array<double>"
    )


def brute_force_groups(rows):
    ids, labels, vectors = (np.array(column) for column in zip(*rows, strict=True))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & (ids[:, None] != ids)
    )
    components = reference_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    link_counts = zip(ids.tolist(), adjacency.sum(axis=1).tolist(), strict=True)
    return sorted(
        (vec_id, n, components[vec_id], components[vec_id] == vec_id)
        for vec_id, n in link_counts
    )


def test_candidate_pairs_match_points_within_query_window():
    keys = np.random.default_rng(0).integers(-500, 500, 296)
    is_query = np.arange(296) < 40
    pairs = [
        pair
        for a, b in iter_candidate_pairs(keys, is_query, ~is_query, limit=50)
        for pair in zip(a, b, strict=True)
    ]
    in_window = (
        (abs(keys[:, None] - keys) <= WINDOW_STEPS) & is_query[:, None] & ~is_query
    )
    assert sorted(pairs) == list(map(tuple, np.argwhere(in_window)))


@pytest.mark.parametrize("recall", [0.9, CollisionSettings.recall])
def test_search_meets_recall_at_threshold_with_few_candidates(recall):
    rng = np.random.default_rng(3)
    settings = CollisionSettings(recall=recall)
    bases = np.linalg.qr(rng.standard_normal((8_192, 64, 2)))[0]
    vectors = np.vstack([bases[:, :, 0], bases @ [0.98001, math.sqrt(1 - 0.98001**2)]])
    search = CollisionSearch(vectors, np.full(len(vectors), NO_CLIQUE), 8, settings)
    a, b = np.hstack(
        list(search.links(range(settings.n_passes(8)), np.zeros(len(vectors))))
    )
    assert (b - a == 8_192).all() and len(set(a)) == len(a) >= recall * 8_192
    assert (
        search.n_candidates < 0.025 * len(vectors) ** 2
        and search.n_verified < 1.1 * 8_192
    )


@pytest.mark.parametrize("block_vectors", [32_768, 2_000])
def test_counts_dense_cluster_links_without_enumerating_pairs(spark, block_vectors):
    """The cluster's 30,000 vectors form 450 million pairs, and nearby outliers link to some of its members."""
    rng = np.random.default_rng(4)
    noise_scales = np.append(np.full(30_000, 0.02), np.linspace(0.1, 0.3, 60))[:, None]
    vectors = 1 + noise_scales * rng.standard_normal((len(noise_scales), 32))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    outlier_links = unit_vectors[30_000:] @ unit_vectors.T >= 0.98
    expected = np.append(
        29_999 + outlier_links[:, :30_000].sum(axis=0), outlier_links.sum(axis=1) - 1
    )
    df = embeddings(
        spark, [(vec_id, 0, vector) for vec_id, vector in enumerate(vectors.tolist())]
    )
    result_df = embedding_groups(df, CollisionSettings(block_vectors=block_vectors))
    assert collect_sorted_tuples(result_df.select("vec_id", "n_links")) == list(
        enumerate(expected)
    )


def test_min_collisions_is_calibrated_to_recall():
    settings = CollisionSettings(recall=0.98)
    rng = np.random.default_rng(0)

    def estimate_pass_rate(cosine, threshold):
        projection_diffs = rng.standard_normal((20_000, settings.n_lines)) * math.sqrt(
            2 - 2 * cosine
        )
        return (
            (abs(projection_diffs) <= settings.window).sum(axis=1) >= threshold
        ).mean()

    min_collisions = settings.min_collisions
    assert (
        estimate_pass_rate(0.98, min_collisions)
        >= 0.99
        > estimate_pass_rate(0.98, min_collisions + 1)
    )
    assert estimate_pass_rate(0.5, min_collisions) < 0.001


@pytest.mark.parametrize("block_vectors", [1_024, 40])
def test_clusters_near_threshold_match_brute_force(spark, block_vectors):
    rng = np.random.default_rng(1)
    centroids = rng.standard_normal((80, 24))[
        [0] * 200 + rng.integers(80, size=400).tolist()
    ]
    vectors = (centroids + 0.14 * rng.standard_normal(centroids.shape)).tolist()
    rows = [
        (vec_id, int(vec_id % 5 == 0), vector)
        for vec_id, vector in enumerate(vectors + vectors[190:230])
    ]
    result_df = embedding_groups(
        embeddings(spark, rows), CollisionSettings(block_vectors=block_vectors)
    )
    assert collect_sorted_tuples(result_df) == brute_force_groups(rows)


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        (1, 0, [3.0, 4.0]),
        (1, 0, [3.0, 4.0]),
        (2, 0, [3e200, 4e200]),
        (3, 0, [3e-200, 4e-200]),
    ]
    rows += [
        (4, 1, [3.0, 4.0]),
        (5, None, [3.0, 4.0]),
        (6, None, [3.0, 4.0]),
        (7, 0, [3.0, 4.0, 0.0]),
    ]
    rows += [
        (8, 0, [-3.0, -4.0]),
        (None, 0, [3.0, 4.0]),
        *((n, 0, v) for n, v in enumerate(invalid_vectors * 2, 9)),
    ]
    expected = [
        (None, 0, None, False),
        (1, 3, 1, True),
        (1, 3, 1, True),
        (2, 3, 1, False),
        (3, 3, 1, False),
    ]
    expected += [(vec_id, 0, vec_id, True) for vec_id in range(4, 21)]
    assert (
        collect_sorted_tuples(
            embedding_groups(
                with_conflicting_columns(
                    embeddings(spark, rows), "node", "copy_key", "kept"
                )
            )
        )
        == expected
    )


def test_cosine_threshold_is_inclusive(spark):
    rows = [
        (1, 0, [1.0, 0.0, 0.0, 0.0]),
        (2, 0, [49.0, 9.0, 3.0, 3.0]),
        (3, 0, [49.0, -9.000001, -3.0, -3.0]),
    ]
    assert collect_sorted_tuples(embedding_groups(embeddings(spark, rows))) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 0, 3, True),
    ]


def test_handles_empty_input(spark):
    assert embedding_groups(embeddings(spark, [])).collect() == []


def test_query_matches_brute_force(spark, data_root):
    rows = [
        (row["vec_id"], row["label"], row["embedding"])
        for row in read_rows(data_root / "sf0.1", "embeddings")
    ]
    assert collect_sorted_tuples(
        queries.embedding_dedup(spark, str(data_root / "sf0.1"))
    ) == brute_force_groups(rows)
