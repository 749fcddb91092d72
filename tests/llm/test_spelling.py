"""Tests for spelling variant grouping, checked against brute-force edit enumeration, and for trie node IDs."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.helpers import collect_sorted_tuples
from tests.llm.corpora import documents, with_conflicting_columns
from tokenloom.llm.spelling import (
    VariantSettings,
    group_variants,
    extract_word_occurrences,
)
from tokenloom.llm.tries import trie_paths
from tokenloom.sources.tables import create_literal_df


def occurrences(spark, counts):
    counts_df = create_literal_df(
        spark,
        [{"word": word, "n": n} for word, n in counts.items()],
        "word string, n int",
    )
    return counts_df.withColumn("n", F.explode(F.sequence(F.lit(1), "n")))


def generate_word_counts(n_words):
    rng = random.Random(2)
    words = (
        "".join(rng.choices("aaé￮😀", k=rng.randint(1, 7))) for _ in range(n_words)
    )
    return {word: rng.choice([1, 2, 2, 2, 3, 10, 10, 50, 250]) for word in words}


def brute_force_corrections(counts, settings=VariantSettings()):
    counts = {
        word: n
        for word, n in counts.items()
        if len(word) >= settings.min_length and n >= settings.min_count
    }
    letters = ["", *set("".join(counts))]
    corrections = {}
    n_neighbors = {}
    for word, n in counts.items():
        splits = [
            (word[:pos], word[pos + n_deleted :])
            for pos in range(len(word) + 1)
            for n_deleted in (0, 1)
        ]
        neighbors = (
            {
                prefix + letter + suffix
                for prefix, suffix in splits
                for letter in letters
            }
            & counts.keys()
        ) - {word}
        best = min(
            neighbors, key=lambda neighbor: (-counts[neighbor], neighbor), default=None
        )
        corrections[word], n_neighbors[word] = (
            best if best and counts[best] >= settings.min_ratio * n else None
        ), len(neighbors)

    def find_root(word):
        return find_root(corrections[word]) if corrections[word] else word

    return sorted(
        (w, correction, find_root(w), counts[w], n_neighbors[w], counts.get(correction))
        for w, correction in corrections.items()
    )


def test_trie_node_ids_map_one_to_one_to_prefixes_across_ranges(spark):
    words = generate_word_counts(600)
    paths = trie_paths(
        create_literal_df(spark, [{"word": word} for word in words], "word string"), 150
    ).collect()
    prefix_nodes = {
        (row.word[:depth], node)
        for row in paths
        for depth, node in enumerate(row.nodes)
    }
    assert (
        len(prefix_nodes)
        == len(dict(prefix_nodes))
        == len({node for _, node in prefix_nodes})
    )
    prefix_counts = Counter(
        word[:depth] for word in words for depth in range(len(word) + 1)
    )
    assert all(
        len(row.nodes) > len(row.word) or prefix_counts[row.word[: len(row.nodes)]] == 1
        for row in paths
    )
    assert [row.word for row in sorted(paths, key=lambda row: row.word_no)] == sorted(
        words
    )


@pytest.mark.parametrize("range_letters", [1 << 20, 400])
def test_variant_groups_match_brute_force(spark, range_letters):
    counts = generate_word_counts(1_500)
    settings = VariantSettings(min_length=2, min_count=2, range_letters=range_letters)
    expected = brute_force_corrections(counts, settings)
    assert (
        collect_sorted_tuples(group_variants(occurrences(spark, counts), settings))
        == expected
    )
    assert any(correction not in (None, root) for _, correction, root, *_ in expected)


def test_handles_edge_case_words(spark):
    long_word = "a" * 50_000
    counts = {
        None: 9,
        "": 9,
        "short": 99,
        "rarely": 4,
        long_word: 25,
        long_word[1:]: 5,
        "tiedbb": 5,
        "tiedbz": 25,
        "tiedab": 25,
    }
    df = with_conflicting_columns(
        occurrences(spark, counts | {"almost": 5, "almosts": 24}),
        "form",
        "root",
        "nodes",
        "range",
    )
    assert collect_sorted_tuples(group_variants(df)) == [
        (long_word[1:], long_word, long_word, 5, 1, 25),
        (long_word, None, long_word, 25, 1, None),
        ("almost", None, "almost", 5, 1, None),
        ("almosts", None, "almosts", 24, 1, None),
        ("tiedab", None, "tiedab", 25, 1, None),
        ("tiedbb", "tiedab", "tiedab", 5, 2, 25),
        ("tiedbz", None, "tiedbz", 25, 1, None),
    ]


def test_extracts_letter_sequences_and_lowercases_only_ascii(spark):
    rows = [
        (1, "ÉCOLE, naïve2go ×ā"),
        (2, None),
        (3, ""),
        (None, "Hi"),
        (None, "Hi"),
        (4, "w" * 100_000),
    ]
    actual = collect_sorted_tuples(
        extract_word_occurrences(
            with_conflicting_columns(documents(spark, rows), "word", "run")
        )
    )
    assert actual == [
        (None, "hi"),
        (None, "hi"),
        (1, "go"),
        (1, "naïve"),
        (1, "École"),
        (1, "×"),
        rows[-1],
    ]


def test_handles_empty_input(spark):
    assert (
        group_variants(extract_word_occurrences(documents(spark, []))).collect() == []
    )
