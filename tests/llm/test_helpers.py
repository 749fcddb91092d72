"""Tests for word tokenization, rolling hashes and connected components."""

from __future__ import annotations

import random
from itertools import pairwise

import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import session_settings, collect_sorted_tuples
from tests.llm.corpora import reference_components, split_words
from tokenloom.llm.components import EDGES_PER_TASK_SETTING, connected_components
from tokenloom.llm.words import RollingHashes, Words, letters_and_digits
from tokenloom.sources.tables import create_literal_df

TEXTS = st.lists(st.text("ab Z9.\t\n\x0b\r\x1c\xa0é—क़ि。😀"), min_size=1, max_size=5)


def split(words: Words) -> list[list[str]]:
    padded_words = words.spaced.to_pylist()
    return [
        [word[:-1] for word in padded_words[start:end]]
        for start, end in pairwise(words.first)
    ]


@settings(deadline=None)
@given(TEXTS)
def test_tokenization_matches_regex(texts):
    sliced_array = pa.array(["skipped text", *texts])[1:]
    assert split(Words(sliced_array)) == [split_words(text) for text in texts]
    assert split(Words(sliced_array, letters_and_digits)) == [
        regex.findall(r"[\pL\pM\pN]+", text) for text in texts
    ]


def test_ngram_hashes_are_position_independent():
    hashes = (
        RollingHashes(Words(pa.array(["a b c a", "b c b a"])).hashes())
        .sliding(2)
        .tolist()
    )
    assert [hashes.index(value) for value in hashes] == [0, 1, 2, 0, 1, 5, 6]


@pytest.mark.parametrize("edges_per_task", [400, 10_000])
def test_connected_components_on_chain_star_and_random_graphs(spark, edges_per_task):
    rng = random.Random(1)
    edges = [
        *pairwise(range(600)),
        *((2_000, leaf) for leaf in range(1_500, 1_900)),
        (7, 7),
        (5, 4),
    ]
    edges += [(rng.randrange(-400, 0), rng.randrange(-400, 0)) for _ in range(250)]
    edges_df = create_literal_df(
        spark, [{"a": a, "b": b} for a, b in edges], "a bigint, b bigint"
    )
    with session_settings(spark, {EDGES_PER_TASK_SETTING: str(edges_per_task)}):
        actual = collect_sorted_tuples(connected_components(edges_df))
    non_loop_edges = [edge for edge in edges if edge[0] != edge[1]]
    assert actual == sorted(
        reference_components(
            {node for edge in non_loop_edges for node in edge}, non_loop_edges
        ).items()
    )
