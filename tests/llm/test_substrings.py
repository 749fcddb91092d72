"""Tests for the FM-index and substring deduplication against brute-force references."""

from __future__ import annotations

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import assert_matches_sql, sort_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tokenloom.llm import queries
from tokenloom.llm.fm_index import FMIndex, MinTree
from tokenloom.llm.substrings import SubstringSettings, remove_duplicate_substrings
from tokenloom.llm.words import lengths_to_offsets

SEQUENCES = st.lists(
    st.tuples(st.integers(-2, 4), st.text("abc", max_size=30)), min_size=1, max_size=6
)


def as_arrays(sequences):
    symbols = np.array(
        [ord(char) - ord("a") for _, text in sequences for char in text], np.int32
    )
    return (
        symbols,
        lengths_to_offsets([len(text) for _, text in sequences]),
        np.array([doc_id for doc_id, _ in sequences]),
    )


def brute_force_dedup(rows, window):
    """Yield the document ID, word count, removed word count and remaining words for each row."""
    min_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        words = split_words(text)
        for start in range(len(words) - window + 1):
            min_doc_ids.setdefault(tuple(words[start : start + window]), doc_id)
    for doc_id, text in rows:
        words, removed = split_words(text), set()
        for start in range(len(words) - window + 1 if doc_id is not None else 0):
            if min_doc_ids[tuple(words[start : start + window])] < doc_id:
                removed.update(range(start, start + window))
        yield doc_id, len(words), len(removed), [
            word for pos, word in enumerate(words) if pos not in removed
        ]


def assert_matches_brute_force(result, rows, window):
    actual = (
        (row["doc_id"], row["n_words"], row["n_removed"], split_words(row["text"]))
        for row in result
    )
    assert sort_rows(actual) == sort_rows(brute_force_dedup(rows, window))


@settings(deadline=None, max_examples=200)
@given(SEQUENCES, SEQUENCES)
def test_matching_statistics_return_longest_match_in_earlier_documents(
    indexed_docs, query_docs
):
    def longest_match_length(doc_id, suffix):
        earlier_texts = [text for other_id, text in indexed_docs if other_id < doc_id]
        return max(
            (
                n
                for n in range(len(suffix) + 1)
                if any(suffix[:n] in text for text in earlier_texts)
            ),
            default=0,
        )

    statistics = FMIndex(*as_arrays(indexed_docs), n_symbols=3).matching_statistics(
        *as_arrays(query_docs)
    )
    assert statistics.tolist() == [
        longest_match_length(doc_id, text[pos:])
        for doc_id, text in query_docs
        for pos in range(len(text))
    ]


@pytest.mark.parametrize("size", [1, 15, 16, 256, 5_000])
def test_min_tree_finds_nearest_smaller_value_at_any_distance(size):
    rng = np.random.default_rng(size)
    values = rng.integers(1, 2_000, size)
    positions = rng.integers(size + 1, size=300)
    bounds = 2 ** rng.integers(11, size=300)
    candidates = [[-1, *np.flatnonzero(values < bound), size] for bound in bounds]
    for step, nearest in ((1, min), (-1, max)):
        expected = [
            nearest(i for i in indices if step * (i - pos) >= 0)
            for pos, indices in zip(positions, candidates, strict=True)
        ]
        assert (
            MinTree(values).nearest_below(positions, bounds, step).tolist() == expected
        )


def test_deduplicates_edge_case_rows(spark):
    passage = generate_text("passage", 50)
    short_text = generate_text("short", 49)
    long_text = generate_text("long", 200_000)
    rows = [
        (-5, f"{passage} {short_text}"),
        (1, f"Head\tline\n{passage}\n\nTail\xa0end "),
        (2, f"x {short_text} y"),
        (3, f"{generate_text(3, 60)} {generate_text(3, 60)}"),
        (4, None),
        (5, ""),
        (6, " \r\n"),
        (7, generate_text(7, 80)),
        (7, generate_text(7, 80)),
        (7, passage),
        (None, passage),
        (None, generate_text("unowned", 70)),
        (8, generate_text("unowned", 70)),
        (9, passage.upper()),
        (10, long_text),
        (11, f"{long_text[-4_000:]} fresh"),
        (12, "la " * 300),
        (13, "la " * 51 + "di"),
        (2**62, generate_text(7, 80).replace(" ", "\x0b")),
    ]
    result = (
        remove_duplicate_substrings(
            with_conflicting_columns(documents(spark, rows), "n_words")
        )
        .toArrow()
        .to_pylist()
    )
    assert_matches_brute_force(result, rows, 50)
    by_id = {row["doc_id"]: row for row in result}
    assert (by_id[1]["text"], by_id[1]["removed"]) == (
        "Head\tline\nTail\xa0end ",
        [{"start": 2, "end": 52}],
    )
    assert [by_id[doc_id]["text"] for doc_id in (4, 5, 6)] == [None, "", " \r\n"]
    assert {row[name] for row in result for name in CONFLICTING_COLUMNS} == {"theirs"}


def test_skewed_anchors_and_small_shards_do_not_affect_results(spark):
    rows = [
        (doc_id, generate_text(doc_id % 90, 5 + doc_id % 90, vocabulary=3))
        for doc_id in range(120)
    ]
    rows += [
        (
            doc_id,
            f"{generate_text(doc_id, 9)} {generate_text('common', 12)} {generate_text(doc_id % 7, 5)}",
        )
        for doc_id in range(200, 260)
    ]
    small_settings = SubstringSettings(
        window=8, anchor_words=3, crowd=20, shard_words=500
    )
    assert_matches_brute_force(
        remove_duplicate_substrings(
            documents(spark, rows).repartition(5), small_settings
        ).collect(),
        rows,
        8,
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, data_root, tmp_path):
    base_df = queries.read(spark, str(data_root / "sf0.001"), "documents").select(
        "doc_id", "text"
    )
    edge_case_df = documents(spark, [(-1, None), (-2, ""), (-3, " a \x0b\r\nb\xa0c\t")])
    pq.write_table(
        base_df.union(edge_case_df).toArrow(), tmp_path / "documents.parquet"
    )
    assert_matches_sql(
        queries.substring_dedup(spark, str(tmp_path)),
        queries.SUBSTRING_DEDUP_SQL,
        tmp_path,
    )
