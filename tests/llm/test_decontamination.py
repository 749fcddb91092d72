"""Tests for block-max WAND search and benchmark leak detection, checked against brute force and injected leaks."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from tests.helpers import read_rows, collect_sorted_tuples
from tests.llm.corpora import documents, generate_text, with_conflicting_columns
from tokenloom.llm import bm25, queries
from tokenloom.llm.decontamination import LeakSettings, drop_leaks, mark_leaks
from tokenloom.sources.tables import create_literal_df

# Synthetic benchmark items.
QUESTION = "Which river runs through the old town of Ardel?"
ANSWER = "the slow green Miren"
ITEMS = [
    (1, QUESTION, ANSWER),
    (1, QUESTION, ANSWER),
    (2, generate_text("long question", 300), generate_text("long answer", 40)),
    (3, "How many moons has the planet Osk in the tale?", "17"),
    (4, generate_text("no answer", 30), None),
    (5, None, None),
    (6, "word", ""),
    (None, generate_text("no id", 20), generate_text("no id answer", 5)),
]


def items_table(spark, items=ITEMS):
    rows = [
        dict(zip(("item_id", "question", "answer"), item, strict=True))
        for item in items
    ]
    return create_literal_df(
        spark, rows, "item_id bigint, question string, answer string"
    )


@pytest.mark.parametrize(
    ("block_size", "threshold"), [(1, 0.2), (4, 0.35), (16, 0.6), (1_000, 0.9)]
)
def test_search_matches_exhaustive_scoring(block_size, threshold):
    rng = random.Random(block_size)
    entries = [
        [int(rng.paretovariate(0.4)) % 300 for _ in range(rng.randint(1, 25))]
        for _ in range(150)
    ]
    query_terms = [
        {int(rng.paretovariate(0.3)) % 400 for _ in range(rng.randint(0, 80))}
        for _ in range(100)
    ]
    query_terms += map(set, entries[:20])
    doc_freqs = Counter(term for entry in entries for term in set(entry))
    mean_length = np.mean(list(map(len, entries)))

    def compute_score(query, entry):
        length_norm = bm25.K1 * (1 - bm25.B + bm25.B * len(entry) / mean_length)
        idf = {
            term: math.log(
                1 + (len(entries) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5)
            )
            for term in entry
        }
        weights = {
            term: idf[term] * n * (bm25.K1 + 1) / (n + length_norm)
            for term, n in Counter(entry).items()
        }
        return sum(weight for term, weight in weights.items() if term in query) / sum(
            weights.values()
        )

    def flatten(term_lists):
        return np.array(
            [(i, term) for i, terms in enumerate(term_lists) for term in terms]
        ).T

    index = bm25.BM25Index(*flatten(entries), block_size)
    in_vocab, terms = index.term_numbers(flatten(query_terms)[1])
    hits = index.search(flatten(query_terms)[0][in_vocab], terms, threshold)
    scores = {
        (q, e): compute_score(query, entry)
        for q, query in enumerate(query_terms)
        for e, entry in enumerate(entries)
    }
    expected = {pair: score for pair, score in scores.items() if score >= threshold}
    assert len(hits) == len(expected) and {
        hit[:2]: hit[2] for hit in hits
    } == pytest.approx(expected)


@pytest.mark.parametrize("index_bytes", [1 << 20, 1_000])
def test_detects_injected_leaks_and_handles_edge_case_rows(spark, index_bytes):
    edited_words = ITEMS[2][1].split()
    edited_words[::25] = ["changed"] * 12
    cases = [
        (f"{generate_text(1, 61)} {QUESTION} {ANSWER} {generate_text(2, 90)}", [1]),
        (f"Q: {QUESTION.upper()}\nA: “{ANSWER.title()}”!", [1]),
        (f"{generate_text(3, 150_000)} {QUESTION} {ANSWER}", [1]),
        (f"{QUESTION} Nobody knows.", []),
        (f"They sailed down {ANSWER}.", []),
        (f"{QUESTION} {generate_text(4, 900)} {ANSWER}", []),
        (" ".join(reversed(f"{QUESTION} {ANSWER}".split())), []),
        (
            f"{generate_text(5, 33)} {' '.join(edited_words)} {ITEMS[2][2]} {ITEMS[4][1]}",
            [2, 4],
        ),
        (f"{ITEMS[3][1]} The answer is 17.", [3]),
        (f"{ITEMS[3][1]} The answer is 12.", []),
        (" ".join(ITEMS[-1][1:]), [None]),
        ("word", []),
        ("", []),
        (None, []),
    ]
    rows = [
        *enumerate(text for text, _ in cases),
        (0, cases[0][0]),
        (None, cases[0][0]),
    ]
    df = with_conflicting_columns(documents(spark, rows), "leaks", "digest")
    settings = LeakSettings(index_bytes=index_bytes)
    marked_rows = mark_leaks(
        df, with_conflicting_columns(items_table(spark), "text"), settings
    ).collect()
    assert len(marked_rows) == len(rows)
    for row in marked_rows:
        assert [leak.item_id for leak in row.leaks] == cases[row.doc_id or 0][1]


def brute_force_leaks(items, text):
    """Find leaks by scoring every passage against every item chunk, then checking word overlap around each hit."""
    items, words = {
        item_id: (question.split(), answer.split())
        for item_id, question, answer in items
    }, text.split()
    chunks = [
        (item_id, Counter(pairwise((question + answer)[: offset + 64][-64:])))
        for item_id, (question, answer) in items.items()
        for offset in range(0, len(question + answer), 64)
    ]
    doc_freqs = Counter(term for _, terms in chunks for term in terms)
    idf = {
        term: math.log(1 + (len(chunks) - n + 0.5) / (n + 0.5))
        for term, n in doc_freqs.items()
    }
    mean_length = np.mean([terms.total() for _, terms in chunks])
    best_matches = {}
    for item_id, terms in chunks:
        length_norm, (question, answer) = (
            bm25.K1 * (1 - bm25.B + bm25.B * terms.total() / mean_length),
            items[item_id],
        )
        weights, item_words = {
            term: idf[term] * n / (n + length_norm) for term, n in terms.items()
        }, question + answer
        for start in range(0, len(words), 64):
            query_terms = set(pairwise(words[start : start + 129]))
            score = sum(weights[term] for term in query_terms & weights.keys()) / sum(
                weights.values()
            )
            if score >= 0.3:
                context = f" {' '.join(words[max(start - len(item_words), 0) : start + 128 + len(item_words)])} "
                trigram_starts = [
                    i
                    for i in range(len(item_words) - 2)
                    if f" {' '.join(item_words[i : i + 3])} " in context
                ]
                is_matched = [
                    any(i <= pos < i + 3 for i in trigram_starts)
                    for pos in range(len(item_words))
                ]
                overlaps = np.mean(is_matched[: len(question)]), np.mean(
                    is_matched[len(question) :]
                )
                if min(overlaps) >= 0.5:
                    best_matches[item_id] = max(
                        best_matches.get(item_id, ()), (round(score, 9), *overlaps)
                    )
    return [
        (item_id, *map(pytest.approx, best_matches[item_id]))
        for item_id in sorted(best_matches)
    ]


@pytest.mark.parametrize("index_bytes", [1 << 20, 4_000, 300])
def test_leaks_match_brute_force_regardless_of_index_partitioning(spark, index_bytes):
    template = generate_text("template", 30)
    rng = random.Random(5)
    items = [
        (n, f"{template} {generate_text(n, 20)}", "none of the above")
        for n in range(40)
    ]
    items += [
        (n, generate_text(n, rng.randint(10, 150), 40), generate_text(-n, 8, 40))
        for n in range(40, 80)
    ]
    texts = [f"{template} none of the above"]
    for _, question, answer in items[::3]:
        edited_words = (
            word if rng.random() > 0.15 else "other"
            for word in f"{question} {answer}".split()
        )
        texts.append(
            f"{generate_text(question, rng.randint(0, 200), 40)} {' '.join(edited_words)} {generate_text(answer, 70, 40)}"
        )
    settings = LeakSettings(index_bytes=index_bytes)
    marked_df = mark_leaks(
        documents(spark, enumerate(texts)), items_table(spark, items), settings
    )
    expected = [brute_force_leaks(items, text) for text in texts]
    assert [
        list(map(tuple, row.leaks)) for row in sorted(marked_df.collect())
    ] == expected
    assert expected[0] == [] and sum(map(bool, expected)) > 15


def test_detects_item_in_unsegmented_cjk_text(spark):
    item = (1, "阿德尔老城里流过的是哪一条河", "缓慢的绿色米伦河")
    rows = [
        (1, f"他昨天问我{item[1]}我说是{item[2]}然后就走了"),
        (2, "他昨天问我老城里的河是什么颜色"),
    ]
    assert (
        collect_sorted_tuples(
            drop_leaks(documents(spark, rows), items_table(spark, [item]))
        )
        == rows[1:]
    )


def test_score_and_overlap_thresholds_are_inclusive(spark):
    items_df = items_table(spark, [(1, "a b c d e f", "g h i j k l")])
    settings = LeakSettings(min_score=4 / 11)
    (leak,) = (
        mark_leaks(documents(spark, [(1, "a b c x j k l")]), items_df, settings)
        .first()
        .leaks
    )
    assert tuple(leak) == (1, pytest.approx(4 / 11), 0.5, 0.5)


def test_drop_leaks_preserves_clean_rows(spark):
    df = with_conflicting_columns(
        documents(spark, [(1, f"{QUESTION} {ANSWER}"), (2, "clean"), (3, None)]),
        "leaks",
    )
    assert (
        drop_leaks(df, items_table(spark)).collect() == df.where("doc_id > 1").collect()
    )


def test_handles_empty_input(spark):
    assert mark_leaks(documents(spark, []), items_table(spark)).collect() == []
    assert (
        mark_leaks(documents(spark, [(1, QUESTION)]), items_table(spark, []))
        .first()
        .leaks
        == []
    )


def test_query_flags_documents_containing_benchmark_items(spark, data_root):
    data_dir = data_root / "sf0.01"
    items = [row["text"] for row in read_rows(data_dir, "benchmark")]
    texts = {row["doc_id"]: row["text"] for row in read_rows(data_dir, "documents")}
    exact_match_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    result = queries.benchmark_leaks(spark, str(data_dir)).collect()
    flagged_ids = {row.doc_id for row in result if row.contaminated}
    assert (
        len(result) == len(texts) and exact_match_ids and exact_match_ids <= flagged_ids
    )
    assert len(flagged_ids) <= 1.2 * len(exact_match_ids)
