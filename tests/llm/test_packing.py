"""Tests for optimal length bucket boundaries, checked against brute force, and for lossless batch packing."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.helpers import (
    LARGE_DATA_CONF,
    EOS,
    byte_level_ids,
    make_numeric_tokenizer,
    read_rows,
    collect_sorted_tuples,
)
from tests.llm.corpora import documents, unpack_batches, with_conflicting_columns
from tokenloom.llm import packing, queries
from tokenloom.llm.packing import PackingSettings, optimal_boundaries, pack_batches
from tokenloom.scratch import stage
from tokenloom.session import SHUFFLE_PARTITIONS_KEY, overridden

SMALL_SETTINGS = PackingSettings(max_length=32, n_buckets=4, batch_tokens=100)
PAD = 0


def total_padding(histogram, boundaries):
    return sum(
        n * (min(b for b in boundaries if b >= length) - length)
        for length, n in histogram.items()
    )


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 10**9), min_size=1, max_size=11),
    st.integers(1, 5),
)
def test_optimal_boundaries_minimize_padding(histogram, n_buckets):
    *shorter_lengths, max_length = sorted(histogram)
    min_padding = min(
        total_padding(histogram, (*splits, max_length))
        for n in range(n_buckets)
        for splits in combinations(shorter_lengths, n)
    )
    boundaries = optimal_boundaries(histogram, n_buckets)
    assert (
        len(boundaries) <= n_buckets
        and total_padding(histogram, boundaries) == min_padding
    )


def test_tie_break_prefers_smaller_boundary():
    assert optimal_boundaries({1: 1, 2: 1, 3: 1}, 2) == [1, 3]


def test_batches_contain_every_token_exactly_once(spark):
    tokens = [(n, list(range(10, 10 + n * 7 % 50))) for n in range(150)]
    tokens += [
        (150, [5] * 3_000),
        (151, []),
        (None, [6, 7]),
        (None, [8]),
        tokens[3],
        (3, [9]),
    ]
    rows = [(doc_id, " ".join(map(str, ids))) for doc_id, ids in tokens] + [(152, None)]
    df = with_conflicting_columns(documents(spark, rows), "n_tokens", "ids", "bucket")
    batches = sorted(
        pack_batches(df, make_numeric_tokenizer(), SMALL_SETTINGS, PAD).collect()
    )

    sequences = [
        seq
        for batch in batches
        for seq in zip(batch.doc_ids, batch.lengths, batch.input_ids, strict=True)
    ]
    expected_chunks = (
        (doc_id, (*ids, EOS)[start : start + 32])
        for doc_id, ids in tokens
        for start in range(0, len(ids) + 1, 32)
    )
    assert Counter(
        (doc_id, tuple(ids[:length])) for doc_id, length, ids in sequences
    ) == Counter(expected_chunks)
    histogram = Counter(length for _, length, _ in sequences)
    assert sum(ids.count(PAD) for _, _, ids in sequences) == total_padding(
        histogram, optimal_boundaries(histogram, 4)
    )

    assert [batch.batch_id for batch in batches] == list(range(len(batches)))
    last_batch_by_bucket = {batch.bucket: batch for batch in batches}
    for batch in batches:
        assert set(map(len, batch.input_ids)) == {batch.padded_length}
        free_capacity = (
            SMALL_SETTINGS.batch_tokens - len(batch.input_ids) * batch.padded_length
        )
        assert free_capacity >= 0 and (
            free_capacity < batch.padded_length
            or batch is last_batch_by_bucket[batch.bucket]
        )

    partitioning_conf = {
        SHUFFLE_PARTITIONS_KEY: "23",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "5",
    }
    with overridden(spark, LARGE_DATA_CONF | partitioning_conf):
        assert (
            sorted(
                pack_batches(
                    df.repartition(3), make_numeric_tokenizer(), SMALL_SETTINGS, PAD
                ).collect()
            )
            == batches
        )


def test_balances_skewed_rows_and_supports_large_token_ids(spark):
    skewed_df = spark.range(6_000).selectExpr(
        "least(id, 10) AS doc_id", "'70000 5' AS text"
    )
    tokenizer = make_numeric_tokenizer()
    tokenizer.vocab_size = 100_000
    batches_df = pack_batches(skewed_df, tokenizer, SMALL_SETTINGS).withColumn(
        "task", F.spark_partition_id()
    )
    counts = collect_sorted_tuples(
        batches_df.select("task", F.explode("input_ids")).groupBy("col", "task").count()
    )
    assert {tuple(ids) for ids, *_ in counts} == {(70_000, 5, EOS)}
    assert sum(n for *_, n in counts) == 6_000 and max(n for *_, n in counts) < 2_000


def test_tokenization_and_chunking_share_one_python_worker(spark, monkeypatch, capsys):
    monkeypatch.setattr(packing, "stage", lambda df: df.explain() or stage(df))
    pack_batches(documents(spark, [(1, "5")]), make_numeric_tokenizer())
    assert capsys.readouterr().out.count("Python") == 1


def test_handles_empty_input(spark):
    assert pack_batches(documents(spark, []), make_numeric_tokenizer()).collect() == []


def test_rejects_batch_tokens_below_max_length():
    with pytest.raises(ValueError, match="longest"):
        PackingSettings(max_length=10, batch_tokens=9)


def test_query_batches_all_tokens(spark, data_root):
    batches_df = queries.length_batches(spark, str(data_root / "sf0.001"))
    rows = read_rows(data_root / "sf0.001", "documents")
    assert unpack_batches(batches_df) == {
        row["doc_id"]: [*byte_level_ids(row["text"]), 50_256] for row in rows
    }
