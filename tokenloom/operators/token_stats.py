"""Token id statistics and next-token baseline losses for stored datasets."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenloom.functions.arithmetic import div
from tokenloom.operators.blocks import TokenStreams
from tokenloom.operators.joins import lookup_join
from tokenloom.operators.pair_counts import (
    PriorCounts,
    assemble_samples,
    mean_losses,
    pack_samples,
    part_count,
    with_label_counts,
)
from tokenloom.operators.running import BUCKET_BITS, running_totals
from tokenloom.operators.shuffle import dataset_orders, shuffled_positions
from tokenloom.operators.spans import sample_ranges
from tokenloom.scratch import checkpoint
from tokenloom.session import use_small_arrow_batches
from tokenloom.settings import VOCAB_SIZE

# Weight of the unigram prior in the bigram estimate, as a pseudo-count of observed pairs.
UNIGRAM_WEIGHT = 100


def vocab_usage(blocks: DataFrame, vocab: DataFrame) -> DataFrame:
    """Return each token id's piece, occurrence count, dataset count and cumulative share of tokens in id order."""
    counts = (
        blocks.select("dataset_id", F.explode("ids").alias("token"))
        .groupBy("token")
        .agg(
            F.count("*").alias("n_occurrences"),
            F.count_distinct("dataset_id").alias("n_datasets"),
        )
    )
    usage = checkpoint(
        vocab.join(counts, "token", "full").fillna(0, ["n_occurrences", "n_datasets"])
    )
    cumulative = running_totals(
        usage,
        group=[],
        order=["token"],
        buckets=[
            F.shiftright("token", BUCKET_BITS)
        ],  # Ids are 32-bit, so there are at most 2^18 buckets.
        before={"below": "n_occurrences"},
        totals={"stored": "below"},
    )
    covered_share = F.try_divide(F.col("below") + F.col("n_occurrences"), "stored")
    return cumulative.select(
        "token",
        "piece",
        "n_occurrences",
        "n_datasets",
        covered_share.alias("covered_share"),
    )


def distinct_tokens(blocks: DataFrame) -> DataFrame:
    """Return the token count, maximum id and distinct id count of each non-empty dataset.

    Ids are aggregated into a bitmap of 64-bit words. At vocabulary scale it is as compact as a HyperLogLog
    sketch and also supports map-side aggregation, but gives exact counts.
    """
    tokens = blocks.select("dataset_id", F.explode("ids").alias("token"))
    bitmap_words = tokens.groupBy("dataset_id", F.shiftright("token", 6)).agg(
        F.count("*").alias("n_tokens"),
        F.max("token").alias("max_id"),
        F.expr("bit_or(shiftleft(1L, token & 63)) AS seen"),
    )
    return bitmap_words.groupBy("dataset_id").agg(
        F.sum("n_tokens").alias("n_tokens"),
        F.max("max_id").alias("max_id"),
        F.sum(F.bit_count("seen")).alias("distinct_ids"),
    )


def next_token_baseline(
    streams: TokenStreams, sequence_length: int, vocab_size: int = VOCAB_SIZE
) -> DataFrame:
    """Compute held-out smoothed unigram and bigram losses per dataset, as baselines for a trained model.

    The first half of the shuffled samples is the training split and the rest is held out. With training counts c,
    add-one unigram probability u and prior weight w, the bigram estimate is (c(x,y) + w u(y)) / (c(x) + w).
    The splits are steps 0 and 1 of ``pair_counts``, so a larger dataset adds tasks instead of enlarging them.
    """

    def estimate_unigram(prior: PriorCounts, step: dict) -> np.ndarray:
        return (prior.label_seen + 1) / (step["learned_pairs"] + vocab_size)

    def estimate_bigram(prior: PriorCounts, step: dict) -> np.ndarray:
        return (prior.pair_seen + UNIGRAM_WEIGHT * estimate_unigram(prior, step)) / (
            prior.input_seen + UNIGRAM_WEIGHT
        )

    n_train = div("n_samples", 2)
    dataset_pairs = F.col("n_samples") * sequence_length
    model_id = F.col("dataset_id")
    orders = dataset_orders(streams, sequence_length).where(n_train > 0)
    sizes = checkpoint(
        orders.withColumns(
            {"model_id": model_id, "learned_pairs": n_train * sequence_length}
        )
    )
    n_pairs = sizes.agg(F.zeroifnull(F.sum(dataset_pairs))).first()[0]
    train_sizes = sizes.select("model_id", "learned_pairs")

    step_columns = {
        "model_id": model_id,
        "n_parts": part_count(dataset_pairs),
        "step": (F.col("position") >= n_train).cast("bigint"),
    }
    split_positions = (
        shuffled_positions(streams, sequence_length)
        .where(n_train > 0)
        .withColumns(step_columns)
    )
    pieces = streams.read(
        sample_ranges(split_positions, sequence_length + 1),
        keep=[*step_columns, "sample_id"],
    )
    samples = assemble_samples(
        pieces, ["sample_id"], F.col("sample_id") * sequence_length, n_pairs
    )
    enriched = lookup_join(
        with_label_counts(pack_samples(samples), n_pairs),
        train_sizes,
        ["model_id"],
        salt_by=["part"],
    )
    with use_small_arrow_batches(enriched.sparkSession):
        losses = checkpoint(
            mean_losses(
                enriched,
                n_pairs,
                unigram_loss=estimate_unigram,
                bigram_loss=estimate_bigram,
            ).where("step = 1")
        )
    return losses.join(train_sizes, "model_id").selectExpr(
        "model_id AS dataset_id",
        "learned_pairs",
        "n_tokens AS scored_pairs",
        "unigram_loss",
        "bigram_loss",
    )
