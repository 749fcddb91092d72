"""Reconstruct documents from token streams, where a trailing EOS token is the only document delimiter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenloom.functions.evaluation import once
from tokenloom.functions.token_arrays import (
    concatenate,
    count_token,
    token_array_length,
)
from tokenloom.operators.blocks import BLOCK_KEY, TokenStreams, block_offsets
from tokenloom.scratch import checkpoint
from tokenloom.session import parallelism
from tokenloom.tokenizing.base import Tokenizer

# Approximate maximum document length whose decoded text fits in a single column value.
MAX_DOCUMENT_TOKENS = 1 << 27


def split_documents(
    streams: TokenStreams, eos_token: int, max_tokens: int = MAX_DOCUMENT_TOKENS
) -> DataFrame:
    """Split token streams on EOS into one row per dataset and ``doc_no``.

    Each row has ``start``, ``n_tokens``, ``complete`` (whether it ends with EOS) and ``ids`` (excluding EOS).
    Document numbers come from a running total of per-block EOS counts, so tokens are shuffled once, by document.

    Raises:
        ValueError: if the interior blocks of a document contain more than ``max_tokens`` tokens, which usually
            means the dataset uses a different EOS token. Raised before any tokens are shuffled.
    """
    counts = token_array_length("ids").alias("n_tokens"), count_token(
        "ids", eos_token
    ).alias("n_ends")
    index = checkpoint(
        block_offsets(
            checkpoint(streams.blocks.select(*BLOCK_KEY, *counts)), first_doc="n_ends"
        )
    )
    interior = (
        index.where("n_ends = 0")
        .groupBy("dataset_id", "first_doc")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    if oversized := interior.where(F.col("n_tokens") > max_tokens).first():
        raise ValueError(
            f"dataset {oversized.dataset_id} has no EOS {eos_token} in {oversized.n_tokens:,} tokens on end"
        )

    after_eos = F.transform(
        "ids", lambda token, i: F.when(token == eos_token, i + 1).otherwise(0)
    )
    boundaries = F.array_distinct(
        F.concat(
            F.array(F.lit(0)), F.array_remove(after_eos, 0), F.array(F.size("ids"))
        )
    )
    blocks = streams.spans(index.where("n_tokens > 0")).select(
        "*", once(boundaries).alias("edges")
    )
    parts = blocks.selectExpr(
        "*", "posexplode(slice(edges, 2, size(edges))) AS (part, stop)"
    ).selectExpr(
        "dataset_id",
        "first_doc + part AS doc_no",
        "start + edges[part] AS start",
        f"ids[stop - 1] = {eos_token} AS complete",
        "slice(ids, edges[part] + 1, stop - edges[part] - int(complete)) AS ids",
    )
    documents = (
        parts.repartition(parallelism(parts.sparkSession), "dataset_id", "doc_no")
        .groupBy("dataset_id", "doc_no")
        .agg(
            F.min("start").alias("start"),
            F.max("complete").alias("complete"),
            concatenate("start").alias("ids"),
        )
    )
    return documents.withColumn(
        "n_tokens", token_array_length("ids") + F.col("complete").cast("int")
    )


def recover_documents(
    streams: TokenStreams, tokenizer: Tokenizer, eos_token: int | None = None
) -> DataFrame:
    """Split streams into documents and decode them, replacing ``ids`` with ``text`` and ``n_unknown``.

    Args:
        eos_token: the document delimiter. Defaults to the tokenizer's EOS token.
    """
    documents = split_documents(
        streams, tokenizer.eos_token_id if eos_token is None else eos_token
    )
    metadata_cols = ["dataset_id", "doc_no", "start", "n_tokens", "complete"]
    return tokenizer.decode(documents).select(*metadata_cols, "text", "n_unknown")
