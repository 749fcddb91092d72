"""Tests that check counts and losses computed from packed token pairs against dense count matrices."""

from __future__ import annotations

import numpy as np
import pytest

from tests.helpers import executed_nodes, hash_permutation, table, collect_sorted_tuples
from tokenloom.operators import pair_counts, token_stats
from tokenloom.operators.blocks import TokenStreams
from tokenloom.scratch import checkpoint
from tokenloom.sources.tables import create_literal_df
from tokenloom.training.model import (
    DISCOUNT,
    PRIOR_PAIR_COUNT,
    count_pairs,
    compute_step_losses,
)

VOCAB = 2_000


def dense_counts(samples: np.ndarray) -> np.ndarray:
    pairs = VOCAB * samples[:, :-1] + samples[:, 1:]
    return np.bincount(pairs.ravel(), minlength=VOCAB**2).reshape(VOCAB, VOCAB)


def get_metric_values(dfs, name: str) -> list[int]:
    metrics = (node.metrics() for df in dfs for node in executed_nodes(df))
    return [
        node_metrics.apply(name).value()
        for node_metrics in metrics
        if node_metrics.contains(name)
    ]


def test_step_losses_are_exact_across_partitions_and_chunks_with_bounded_shuffle_size(
    spark,
):
    steps = np.random.default_rng(0).integers(
        VOCAB, size=(3, 300, 1_001), dtype=np.int32
    )
    assert 300_000 > pair_counts.CHUNK_PAIRS and 800_000 > pair_counts.PART_PAIRS
    rows = [
        {"step": step, "ids": ids}
        for step, samples in enumerate(steps, 1)
        for ids in samples
    ]
    run_exprs = "1L AS model_id", "1L AS n_parts", f"{VOCAB} AS vocab_size"
    counts_df = count_pairs(
        create_literal_df(spark, rows, "step bigint, ids array<int>").selectExpr(
            "*", *run_exprs
        ),
        900_000,
    )
    losses_df = compute_step_losses(
        checkpoint(counts_df),
        table(spark, "train_runs", [{"run_id": 1, "vocab_size": VOCAB}]),
    )

    cumulative_counts = np.zeros((VOCAB, VOCAB))
    expected = []
    for step, counts in enumerate(map(dense_counts, steps), 1):
        seen_mask = cumulative_counts > 0
        context_totals = cumulative_counts.sum(axis=1, keepdims=True)
        backoff_probs = (seen_mask.sum(axis=0) + PRIOR_PAIR_COUNT / VOCAB) / (
            seen_mask.sum() + PRIOR_PAIR_COUNT
        )
        smoothed_counts = (
            np.maximum(cumulative_counts - DISCOUNT, 0)
            + DISCOUNT * seen_mask.sum(axis=1, keepdims=True) * backoff_probs
        )
        probs = np.where(
            context_totals > 0,
            smoothed_counts / np.maximum(context_totals, 1),
            backoff_probs,
        )
        expected.append(
            (
                1,
                step,
                300_000,
                pytest.approx(-(counts * np.log(probs)).sum() / 300_000, rel=1e-9),
            )
        )
        cumulative_counts += counts
    assert collect_sorted_tuples(losses_df) == expected
    assert 0 < sum(get_metric_values([counts_df], "shuffleBytesWritten")) < 3 * 900_000


def test_baseline_scales_partitions_with_dataset_size_without_exploding_pairs(
    spark, monkeypatch
):
    checkpointed_dfs = []
    monkeypatch.setattr(pair_counts, "PART_PAIRS", 8_000)
    monkeypatch.setattr(pair_counts, "TASK_PAIRS", 4_000)
    monkeypatch.setattr(
        token_stats,
        "checkpoint",
        lambda df: checkpointed_dfs.append(df) or checkpoint(df),
    )
    samples = np.random.default_rng(0).zipf(1.2, (200, 257)) % VOCAB
    blocks = enumerate(samples.reshape(100, -1).tolist())
    rows = (
        {"dataset_id": 1, "shard_no": 0, "block_no": block_no, "ids": ids}
        for block_no, ids in blocks
    )
    baseline = token_stats.next_token_baseline(
        TokenStreams(table(spark, "shard_blocks", rows)), 256, VOCAB
    )

    train_counts, eval_counts = map(
        dense_counts, np.split(samples[hash_permutation(42, 200)], 2)
    )
    unigram = (train_counts.sum(axis=0) + 1) / (25_600 + VOCAB)
    bigram = (train_counts + 100 * unigram) / (
        train_counts.sum(axis=1, keepdims=True) + 100
    )
    expected = (
        pytest.approx(-(eval_counts * np.log(probs)).sum() / 25_600, rel=1e-9)
        for probs in (unigram, bigram)
    )
    assert list(map(tuple, baseline.collect())) == [(1, 25_600, 25_600, *expected)]
    assert (
        max(get_metric_values([*checkpointed_dfs, baseline], "numOutputRows")) < 5_000
    )
    assert max(get_metric_values(checkpointed_dfs, "numPartitions")) >= 51_200 / 4_000
