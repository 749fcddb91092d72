"""Tests for Golay blocking keys, SimHash fingerprints and near-duplicate groups, checked against brute force."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.helpers import sort_rows, read_rows, collect_sorted_tuples
from tests.llm.corpora import (
    documents,
    generate_text,
    reference_components,
    with_conflicting_columns,
)
from tokenloom.llm import golay, queries
from tokenloom.llm.simhash import (
    SimHashSettings,
    drop_near_duplicates,
    build_fingerprint_edges,
    simhash_groups,
)
from tokenloom.sources.tables import create_literal_df

ORIGINAL = generate_text("original", 600)
EDGE_CASE_ROWS = [
    (1, ORIGINAL),
    (1, ORIGINAL),
    (2, ORIGINAL.upper().replace(" ", "\t\n")),
    (3, f"{ORIGINAL} more"),
    (4, None),
    (5, ""),
    (6, " \n"),
    (7, "one"),
    (8, "two words"),
    (9, "É"),
    (10, "é"),
    (11, "a tie of shingles"),
    (12, generate_text("long", 30_000)),
    (None, ORIGINAL),
]


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_components(fingerprints, max_distance=2):
    pairs = combinations(fingerprints, 2)
    edges = (
        pair
        for pair in pairs
        if (fingerprints[pair[0]] ^ fingerprints[pair[1]]).bit_count() <= max_distance
    )
    return reference_components(fingerprints, edges)


def test_words_within_hamming_distance_two_share_a_codeword():
    flip_masks = [
        sum(1 << bit for bit in bits)
        for n in range(3)
        for bits in combinations(range(golay.WORD_BITS), n)
    ]
    for base_word in [0, 1, *random.Random(0).sample(range(1 << golay.WORD_BITS), 200)]:
        word_indices, codewords = golay.nearby_codewords(
            base_word ^ np.array(flip_masks)
        )
        assert (
            set(np.bincount(word_indices)) <= {1, 6}
            and codewords.max() < 1 << golay.INDEX_BITS
        )
        assert set(
            word_indices[np.isin(codewords, codewords[word_indices == 0])]
        ) == set(range(len(flip_masks)))


@pytest.mark.parametrize(("max_distance", "crowd"), [(2, 256), (2, 3), (5, 256)])
def test_fingerprint_edges_yield_same_components_as_brute_force(
    spark, max_distance, crowd
):
    rng, values = random.Random(max_distance), set()
    for _ in range(40):
        value = rng.getrandbits(64)
        for _ in range(12):
            value ^= sum(
                1 << bit
                for bit in rng.sample(range(64), rng.randint(1, max_distance + 1))
            )
            values.add(value)
    fingerprints = dict(enumerate(values))
    rows = [
        {"node": node, "fingerprint": value - (value >> 63 << 64)}
        for node, value in fingerprints.items()
    ]
    df = create_literal_df(spark, rows, "node bigint, fingerprint bigint")
    edges = collect_sorted_tuples(
        build_fingerprint_edges(
            df, SimHashSettings(max_distance=max_distance, crowd=crowd)
        )
    )
    assert reference_components(fingerprints, edges) == brute_force_components(
        fingerprints, max_distance
    )


def test_handles_edge_case_rows(spark):
    components = brute_force_components(
        {doc_id: fingerprint(text) for doc_id, text in EDGE_CASE_ROWS if doc_id}
    )
    assert [components[doc_id] for doc_id in (2, 3, 5, 6, 10)] == [1, 1, 4, 4, 10]
    actual = collect_sorted_tuples(
        simhash_groups(
            with_conflicting_columns(
                documents(spark, EDGE_CASE_ROWS), "fingerprint", "node"
            )
        )
    )
    expected = (
        (doc_id, fingerprint(text), components.get(doc_id))
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert [
        (doc_id, value % 2**64, component) for doc_id, value, component in actual
    ] == sort_rows(expected)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    df = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS), "component_id")
    deduped_df = drop_near_duplicates(df)
    assert deduped_df.columns == df.columns
    assert [row[0] for row in collect_sorted_tuples(deduped_df)] == [
        None,
        1,
        4,
        7,
        8,
        9,
        10,
        11,
        12,
    ]


def test_handles_empty_input(spark):
    assert simhash_groups(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, data_root):
    fingerprints = {
        row["doc_id"]: fingerprint(row["text"])
        for row in read_rows(data_root / "sf0.01", "documents")
    }
    components = brute_force_components(fingerprints)
    expected = sorted(
        (doc_id, f"{value:016x}", components[doc_id])
        for doc_id, value in fingerprints.items()
    )
    assert (
        collect_sorted_tuples(queries.simhash_dedup(spark, str(data_root / "sf0.01")))
        == expected
    )
