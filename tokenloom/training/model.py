"""An interpolated Kneser-Ney bigram model (Chen and Goodman, 1999), parameterized by a table of counts.

The probability of a label y given an input x is::

    max(c(x, y) - D, 0) / c(x)  +  D * labels(x) / c(x)  *  (inputs(y) + P / V) / (pairs + P)

c is the occurrence count, labels(x) and inputs(y) are the numbers of distinct pairs with input x and label y,
respectively, and pairs is the total number of distinct pairs. For an unseen input, the model backs off to the
last factor alone, so an untrained model is uniform.

Counts are additive, so the per-rank counts for a step merge exactly, in any order and without averaging. The
model at each checkpoint is a cumulative sum of the per-checkpoint counts.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tokenloom.operators.joins import lookup_join, row_count
from tokenloom.operators.pair_counts import (
    PriorCounts,
    sum_pair_counts,
    mean_losses,
    pack_counts,
    pack_samples,
    part_count,
    with_label_counts,
)
from tokenloom.scratch import checkpoint, temporarily_staged
from tokenloom.settings import UNKNOWN_TOKEN

# D and P in the formula above.
DISCOUNT = 0.9
PRIOR_PAIR_COUNT = 1_000.0

COUNTS_SCHEMA = "run_id bigint, step bigint, input int, label int, n bigint"


def count_pairs(samples: DataFrame, n_pairs: int) -> DataFrame:
    """Count each (input, label) pair per ``run_id`` and ``step`` in the output of ``assemble_samples``.

    Token IDs beyond the run's ``vocab_size`` are mapped to the unknown token.
    """
    return sum_pair_counts(
        pack_samples(samples, UNKNOWN_TOKEN), n_pairs
    ).withColumnRenamed("model_id", "run_id")


def compute_step_losses(counts: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute ``n_tokens`` and ``mean_loss`` per run and step, using the model trained on all earlier steps.

    ``counts`` is read twice and may contain multiple rows of partial counts for the same pair.
    """
    counts = counts.withColumnRenamed("run_id", "model_id")
    step_keys = ["model_id", "step"]
    row_counts = checkpoint(counts.groupBy("model_id").agg(row_count()))
    n_pairs = row_counts.agg(F.zeroifnull(F.sum("n_rows"))).first()[0]
    partition_counts = row_counts.select(
        "model_id", part_count("n_rows").alias("n_parts")
    )
    packed_counts = pack_counts(
        lookup_join(counts, partition_counts, ["model_id"], salt_by=["input", "label"])
    )
    with temporarily_staged(with_label_counts(packed_counts, n_pairs)) as staged_counts:
        n_prior_pairs = F.sum("new").over(
            Window.partitionBy("model_id").orderBy("step")
        ) - F.col("new")
        step_totals = (
            staged_counts.groupBy(*step_keys)
            .agg(F.sum("n_new").alias("new"))
            .select(*step_keys, n_prior_pairs.alias("n_pairs"))
        )
        step_totals = step_totals.join(
            runs.selectExpr("run_id AS model_id", "vocab_size"), "model_id"
        )
        losses = mean_losses(
            lookup_join(staged_counts, step_totals, step_keys, salt_by=["part"]),
            n_pairs,
            mean_loss=_compute_probabilities,
        )
        return checkpoint(losses.withColumnRenamed("model_id", "run_id"))


def _compute_probabilities(earlier: PriorCounts, step: dict) -> np.ndarray:
    backoff_prob = (
        earlier.n_inputs + PRIOR_PAIR_COUNT / max(step["vocab_size"] or 1, 1)
    ) / (step["n_pairs"] + PRIOR_PAIR_COUNT)
    smoothed_counts = (
        np.maximum(earlier.pair_seen - DISCOUNT, 0)
        + DISCOUNT * earlier.n_labels * backoff_prob
    )
    return np.divide(
        smoothed_counts,
        earlier.input_seen,
        out=backoff_prob,
        where=earlier.input_seen > 0,
    )
