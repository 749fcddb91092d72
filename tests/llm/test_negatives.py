"""Tests for hard negative mining, checked against brute force, and for one-bit quantization error bounds."""

from __future__ import annotations

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.helpers import collect_sorted_tuples
from tests.llm.corpora import with_conflicting_columns
from tokenloom.llm.bit_codes import CodedVectors, encode
from tokenloom.llm.negatives import MAX_SCORE, MiningSettings, mine_negatives
from tokenloom.sources.tables import create_literal_df


def embeddings(spark, rows):
    records = [
        dict(zip(("vec_id", "label", "embedding"), row, strict=True)) for row in rows
    ]
    return create_literal_df(
        spark, records, "vec_id bigint, label string, embedding array<double>"
    )


def brute_force_negatives(rows, is_anchor):
    scaled_rows = [
        (vec_id, label, [math.floor(256 * x) for x in vector])
        for vec_id, label, vector in rows
    ]
    for anchor_id, anchor_label, anchor_vector in (
        row for row in scaled_rows if is_anchor(row[0])
    ):
        candidates = (
            row
            for row in scaled_rows
            if row[0] != anchor_id and len(row[2]) == len(anchor_vector)
        )
        ranked = sorted(
            (-math.sumprod(anchor_vector, vector), vec_id, label)
            for vec_id, label, vector in candidates
        )
        for pos_score, pos_id in [
            (-score, vec_id) for score, vec_id, label in ranked if label == anchor_label
        ][:5]:
            negatives = [
                (n, -s)
                for s, n, label in ranked
                if label != anchor_label
                and 80 * pos_score <= -100 * s <= 100 * pos_score
            ]
            yield from (
                (anchor_id, pos_id, rank, n, pos_score, score)
                for rank, (n, score) in enumerate(negatives[:5], 1)
            )


@settings(deadline=None, max_examples=60)
@given(
    st.sampled_from([0, 1, 2, 63, 64, 130]),
    st.sampled_from([1, 300, 2**26]),
    st.integers(0, 99),
)
def test_score_estimates_are_within_error_bounds(n_dims, max_magnitude, seed):
    vectors = np.random.default_rng(seed).integers(
        -max_magnitude, max_magnitude + 1, (50, n_dims)
    )
    vectors[0], vectors[1] = 0, -vectors[2]
    block = CodedVectors(vectors, encode(vectors, 7), 7)
    for query in vectors[:5]:
        estimates, error_bounds = block.estimate(query)
        assert (np.abs(vectors @ query - estimates) <= error_bounds).all()


@pytest.mark.parametrize(
    ("noise", "share"), [(6, 0.05), (600, 0.25)], ids=["clustered", "without clusters"]
)
def test_search_prunes_most_vectors_before_exact_scoring(noise, share):
    rng = np.random.default_rng(0)
    vectors = rng.normal(
        np.repeat(rng.normal(0, 30, (100, 128)), 30, axis=0), noise
    ).astype(int)
    block = CodedVectors(vectors, encode(vectors, 7), 7)
    for query in vectors[::100]:
        ((top_indices, _),) = block.search(
            query, np.ones(3_000, bool), [(-MAX_SCORE, MAX_SCORE)], 5
        )
        assert (
            top_indices.tolist()
            == np.argsort(-vectors @ query, kind="stable")[:5].tolist()
        )
    assert block.n_scored < share * 30 * 3_000


@pytest.mark.parametrize("block_values", [1 << 22, 600])
def test_mining_matches_brute_force(spark, as_if_large, block_values):
    rng = np.random.default_rng(1)
    vectors = rng.normal(0, 0.2, (20, 24))[rng.integers(0, 20, 900)] + rng.normal(
        0, 0.08, (900, 24)
    )
    vectors[600:] = vectors[
        3
    ]  # Make a third of the vectors duplicates so that their scores tie.
    rows = [
        (7 * n - 700, "aabc"[n % 4], vector.tolist())
        for n, vector in enumerate(vectors)
    ]
    negatives_df = mine_negatives(
        embeddings(spark, rows),
        F.col("vec_id") % 9 == 0,
        MiningSettings(block_values=block_values),
    )
    expected = sorted(brute_force_negatives(rows, lambda vec_id: vec_id % 9 == 0))
    assert collect_sorted_tuples(negatives_df) == expected and len(expected) > 2_000


def test_handles_edge_case_rows(spark):
    step = 1 / 256
    boundary_rows = [
        (n, "b", [score * step]) for n, score in enumerate([79, 80, 100, 101], 2)
    ]
    valid_rows = [
        (0, "a", [step]),
        (1, "a", [100 * step]),
        *boundary_rows,
        (6, "a", [-step]),
        (7, "alone", [0.0]),
    ]
    valid_rows += [(10 + n, "aab"[n], []) for n in range(3)] + [
        (20 + n, "aab"[n], [4e6, -4e6]) for n in range(3)
    ]
    invalid_vectors = [None, [None], [math.nan], [math.inf], [-1e300], [1e7]]
    invalid_rows = [(30 + n, "b", vector) for n, vector in enumerate(invalid_vectors)]
    invalid_rows += (None, "b", [0.35]), (40, None, [0.35]), (1, "z", [1.0])
    df = with_conflicting_columns(
        embeddings(spark, valid_rows + invalid_rows + valid_rows),
        "vector",
        "length",
        "code",
        "bands",
        "row",
        "task",
    )
    actual = collect_sorted_tuples(mine_negatives(df, F.lit(True)))
    assert actual == sorted(brute_force_negatives(valid_rows, lambda vec_id: True))
    assert [row for row in actual if row[0] == 0] == [
        (0, 1, 1, 4, 100, 100),
        (0, 1, 2, 3, 100, 80),
    ]


@pytest.mark.parametrize("rows", [[], [(1, "a", [1.0])]], ids=["no rows", "no anchors"])
def test_returns_no_negatives_without_anchors(spark, rows):
    assert mine_negatives(embeddings(spark, rows), F.col("vec_id") == 0).collect() == []
