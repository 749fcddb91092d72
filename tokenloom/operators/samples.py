"""Training samples: consecutive slices of ``sequence_length + 1`` tokens, ignoring document and shard boundaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokenloom.functions.arithmetic import div
from tokenloom.functions.token_arrays import concatenate, count_token, cast_ids_to_int64
from tokenloom.operators.blocks import TokenStreams
from tokenloom.operators.spans import split_spans
from tokenloom.settings import EOS_TOKEN, SEQUENCE_LENGTHS, require_positive


def sample_width() -> Column:
    """Return the tokens per sample: ``sequence_length`` inputs plus one for the final label."""
    return F.col("sequence_length").cast("bigint") + 1


def sample_pieces(spans: DataFrame, width: Column | int) -> DataFrame:
    """Split spans at sample boundaries and drop the trailing partial sample."""
    return split_spans(spans, width, "sample_id").where(
        F.col("sample_id") < div("stream_tokens", width)
    )


def cut_samples(streams: TokenStreams, sequence_length: int) -> DataFrame:
    """Split each dataset into samples with ``sample_id``, ``ids``, ``first_shard`` and ``last_shard``."""
    require_positive(sequence_length=sequence_length)
    return (
        sample_pieces(streams.spans(), sequence_length + 1)
        .groupBy("dataset_id", "sample_id")
        .agg(
            concatenate("start").alias("ids"),
            F.min("shard_no").alias("first_shard"),
            F.max("shard_no").alias("last_shard"),
        )
    )


def shift_labels(samples: DataFrame) -> DataFrame:
    """Replace ``ids`` with ``input_ids`` and ``label_ids``, shifted by one for next-token prediction."""
    length = F.size("ids") - 1
    token_cols = {
        "input_ids": cast_ids_to_int64(F.slice("ids", 1, length)),
        "label_ids": cast_ids_to_int64(F.slice("ids", 2, length)),
    }
    return samples.withColumns(token_cols).drop("ids")


def with_masks(samples: DataFrame) -> DataFrame:
    """Add the ``input_mask`` and ``label_mask`` that some trainers expect. Both are all true (no padding)."""
    mask = F.array_repeat(F.lit(True), F.size("input_ids"))
    return samples.withColumns({"input_mask": mask, "label_mask": mask})


def sample_capacity(
    datasets: DataFrame,
    lengths: DataFrame,
    sequence_lengths: Sequence[int] = SEQUENCE_LENGTHS,
) -> DataFrame:
    """Count the available samples and unused tokens per dataset and sequence length."""
    dataset_sizes = datasets.join(lengths, "dataset_id", "left").select(
        "dataset_id",
        F.explode(F.lit(list(sequence_lengths))).alias("sequence_length"),
        F.zeroifnull("stream_tokens").alias("total_tokens"),
    )
    total = F.col("total_tokens")
    return dataset_sizes.withColumns(
        {
            "max_samples": div(total, sample_width()),
            "unused_tokens": total % sample_width(),
        }
    )


def eos_histogram(
    streams: TokenStreams,
    sequence_lengths: Sequence[int] = SEQUENCE_LENGTHS,
    eos_token: int = EOS_TOKEN,
) -> DataFrame:
    """Count samples by dataset, sequence length and number of EOS tokens (``n_eos``)."""
    spans = streams.spans().withColumn(
        "sequence_length", F.explode(F.lit(list(sequence_lengths)))
    )
    return (
        sample_pieces(spans, sample_width())
        .groupBy("dataset_id", "sequence_length", "sample_id")
        .agg(F.sum(count_token("ids", eos_token)).cast("int").alias("n_eos"))
        .groupBy("dataset_id", "sequence_length", "n_eos")
        .agg(F.count("*").alias("n_samples"))
    )
