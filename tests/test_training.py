"""Tests that compare the trainer with a pure-Python reference loop over the same batches."""

from __future__ import annotations

import math
import random
from collections import Counter
from dataclasses import asdict
from itertools import pairwise

import pytest

from tests.helpers import (
    hash_permutation,
    read_rows,
    split_full_chunks,
    table,
    collect_sorted_tuples,
)
from tokenloom.operators.blocks import TokenStreams
from tokenloom.queries import loading, training
from tokenloom.settings import TRIAL_RUN
from tokenloom.training.model import DISCOUNT, PRIOR_PAIR_COUNT
from tokenloom.training.trainer import Trainer

VOCAB = 60_000
RUN = {
    "run_id": 1,
    "dataset_id": 1,
    "vocab_size": VOCAB,
    "checkpoint_interval": 50,
    **asdict(TRIAL_RUN),
}
RUN["sequence_length"] = 4


def generate_token_stream() -> list[int]:
    """Generate a Markov chain over 200 tokens with two successors each, so a bigram model beats a unigram model."""
    rng, state, stream = random.Random(0), 0, []
    for _ in range(25_000):
        state = (7 * state + rng.randrange(2)) % 200
        stream.append(256 * state)
    return stream


STREAM = generate_token_stream()


@pytest.fixture
def launch_inputs(spark):
    start_steps = enumerate([1, 121])
    stages = [
        {
            "run_id": 1,
            "stage_no": n,
            "stage": str(n),
            "start_step": step,
            "shuffle_key": n,
        }
        for n, step in start_steps
    ]
    shards = enumerate(split_full_chunks(STREAM, 1_000))
    blocks = (
        {"dataset_id": 1, "shard_no": n, "block_no": 0, "ids": ids} for n, ids in shards
    )
    streams = TokenStreams(table(spark, "shard_blocks", blocks))
    return (
        table(spark, "train_runs", [RUN]),
        table(spark, "run_stages", stages),
        streams,
    )


def run_uninterrupted_training() -> tuple[list[float], Counter]:
    samples = split_full_chunks(STREAM, 5)
    bigram_counts = Counter()
    mean_losses = []
    sample_order = (
        hash_permutation(0, len(samples))[: 120 * 32]
        + hash_permutation(1, len(samples))[: 80 * 32]
    )
    for sample_ids in split_full_chunks(sample_order, 50 * 32):
        bigrams = [
            bigram
            for sample_id in sample_ids
            for bigram in pairwise(samples[sample_id])
        ]
        context_counts = Counter(x for x, _ in bigram_counts.elements())
        n_successors = Counter(x for x, _ in bigram_counts)
        n_predecessors = Counter(y for _, y in bigram_counts)
        loss = 0.0
        for x, y in bigrams:
            prob = (n_predecessors[y] + PRIOR_PAIR_COUNT / VOCAB) / (
                len(bigram_counts) + PRIOR_PAIR_COUNT
            )
            if context_counts[x]:
                prob = (
                    max(bigram_counts[x, y] - DISCOUNT, 0)
                    + DISCOUNT * n_successors[x] * prob
                ) / context_counts[x]
            loss -= math.log(prob)
        mean_losses.append(loss / len(bigrams))
        bigram_counts.update(bigrams)
    return mean_losses, bigram_counts


def test_resumed_run_on_eight_ranks_matches_uninterrupted_reference(
    spark, launch_inputs, tmp_path
):
    Trainer(spark, str(tmp_path)).launch(
        *launch_inputs, spark.sql("SELECT 1L AS run_id, 133L AS stop_step")
    )
    resumed_trainer = Trainer(spark, str(tmp_path))
    checkpointed_model = collect_sorted_tuples(resumed_trainer.model())
    assert collect_sorted_tuples(resumed_trainer.history().select("step")) == [
        (50,),
        (100,),
    ]
    resumed_trainer.launch(*launch_inputs)

    mean_losses, bigram_counts = run_uninterrupted_training()
    expected = [
        (1, 50 * n, 1_600, 6_400, pytest.approx(loss))
        for n, loss in enumerate(mean_losses, 1)
    ]
    assert collect_sorted_tuples(resumed_trainer.history()) == expected
    assert collect_sorted_tuples(resumed_trainer.model()) == sorted(
        (1, *bigram, n) for bigram, n in bigram_counts.items()
    )
    assert collect_sorted_tuples(resumed_trainer.model(step=100)) == checkpointed_model
    assert mean_losses[0] == pytest.approx(math.log(VOCAB)) and mean_losses[
        -1
    ] < 1.1 * math.log(2)


def test_trains_on_each_stage_sample_once_and_reduces_loss(spark, awkward_dir):
    expected_counts = Counter(
        run_id
        for run_id, *_ in collect_sorted_tuples(
            loading.stage_samples(spark, awkward_dir)
        )
    )
    vocab_sizes = {
        run["run_id"]: max(run["vocab_size"], 1)
        for run in read_rows(awkward_dir, "train_runs")
    }
    trained_counts, loss_reductions = Counter(), []
    for run_id, _, n_samples, n_tokens, mean_loss in collect_sorted_tuples(
        training.train_language_model(spark, awkward_dir)
    ):
        if trained_counts[run_id] * n_tokens / n_samples > 10_000:
            loss_reductions.append(math.log(vocab_sizes[run_id]) - mean_loss)
        trained_counts[run_id] += n_samples
    assert trained_counts == expected_counts
    assert loss_reductions and min(loss_reductions) > 1
