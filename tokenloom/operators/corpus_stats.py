"""Corpus token statistics for choosing a tokenizer, token budget and sequence length."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenloom.functions.arithmetic import div, unit_hash
from tokenloom.functions.token_arrays import count_token, token_array_length
from tokenloom.operators.corpus import (
    deduplicate_documents,
    select_documents_by_id,
    project_text,
)
from tokenloom.operators.documents import document_lengths
from tokenloom.operators.joins import lookup_join
from tokenloom.scratch import checkpoint
from tokenloom.settings import UNKNOWN_TOKEN
from tokenloom.tokenizing.base import Tokenizer

QUANTILE_PERCENTS = (10, 50, 90, 99)
QUANTILE_ACCURACY = 2_000
INITIAL_SAMPLE_DOCUMENTS = 1_500
ESTIMATE_TOLERANCE = 0.05
STANDARD_ERRORS = 4


def token_yield_by_host(
    corpus: DataFrame, tokenizer: Tokenizer, unknown_token: int = UNKNOWN_TOKEN
) -> DataFrame:
    """Count documents, tokens and unknown tokens per subset and host, with the host's share of the subset's tokens."""
    tokenized = tokenizer.tokenize(project_text(corpus, "subset", "host"))
    per_document = (
        tokenized.withColumn("n_unknown", count_token("ids", unknown_token))
        .drop("ids")
        .distinct()
    )
    host_totals = checkpoint(
        per_document.groupBy("subset", "host").agg(
            F.count("*").alias("n_docs"),
            F.sum("n_tokens").alias("n_tokens"),
            F.sum("n_unknown").alias("n_unknown"),
        )
    )
    subset_totals = host_totals.groupBy("subset").agg(
        F.sum("n_tokens").alias("subset_tokens")
    )
    joined = lookup_join(host_totals, subset_totals, ["subset"], salt_by=["host"])
    return joined.select(
        *host_totals.columns,
        (F.col("n_tokens") / F.col("subset_tokens")).alias("token_share"),
    )


def compare_tokenizers(
    corpus: DataFrame, tokenizers: Sequence[Tokenizer], sequence_length: int
) -> DataFrame:
    """Compare tokenizers per subset in one pass: tokens, characters per token, over-length documents and samples."""
    documents = deduplicate_documents(project_text(corpus, "subset"))
    stack_args = []
    for i, tokenizer in enumerate(tokenizers):
        documents = (
            tokenizer.encode(documents)
            .withColumn(f"n_{i}", token_array_length("ids") + 1)
            .drop("ids")
        )
        stack_args += [F.lit(tokenizer.name), F.col(f"n_{i}")]
    per_document = documents.select(
        "subset",
        F.length("text").alias("n_chars"),
        F.stack(F.lit(len(tokenizers)), *stack_args).alias("tokenizer", "n_tokens"),
    )
    return per_document.groupBy("subset", "tokenizer").agg(
        F.count("*").alias("n_docs"),
        F.sum("n_chars").alias("n_chars"),
        F.sum("n_tokens").alias("n_tokens"),
        (F.sum("n_chars") / F.sum("n_tokens")).alias("chars_per_token"),
        F.count_if(F.col("n_tokens") > sequence_length).alias("n_long_docs"),
        div(F.sum("n_tokens"), sequence_length + 1).alias("n_samples"),
    )


def estimate_tokens(
    corpus: DataFrame, tokenizer: Tokenizer, tolerance: float = ESTIMATE_TOLERANCE
) -> DataFrame:
    """Estimate each subset's token count to within ``tolerance`` by sampling. Small subsets are counted exactly.

    Documents are sampled with probability proportional to size, so very large ones, which would otherwise
    dominate the error, are always included and counted exactly. The rest of the sample estimates the mean and
    variance of tokens per byte for the remaining bytes. The sample, selected by a hash of ``doc_id``, grows
    until four standard errors are within the tolerance. No document is tokenized twice.
    """
    documents = project_text(corpus, "subset")
    # The weight adds one byte for the start-of-text token that even the shortest text can produce.
    sizes = checkpoint(
        documents.select(
            "doc_id", "subset", F.octet_length("text").alias("bytes")
        ).distinct()
    )
    sizes = sizes.withColumn("weight", F.expr("if(bytes = 0, 0, bytes + 1)"))
    totals = sizes.groupBy("subset").agg(
        F.count("*").alias("n_docs"),
        F.sum("bytes").alias("n_bytes"),
        F.sum("weight").alias("total_weight"),
    )
    # A document's inclusion probability is its weight times the subset's sampling rate (``intensity``).
    initial_rate = F.when(
        F.col("n_docs") > INITIAL_SAMPLE_DOCUMENTS,
        F.try_divide(F.lit(INITIAL_SAMPLE_DOCUMENTS), "total_weight"),
    )
    pending = checkpoint(
        totals.withColumns(
            {"drawn_to": F.lit(0.0), "intensity": F.coalesce(initial_rate, F.lit(1.0))}
        )
    )
    samples, estimates = [], []
    while not estimates or not pending.isEmpty():
        sample_key = unit_hash("doc_id") / F.col("weight")
        candidates = lookup_join(
            sizes.where("weight > 0"), pending, ["subset"], salt_by=["doc_id"]
        )
        selected = candidates.where(
            (F.col("drawn_to") <= sample_key) & (sample_key < F.col("intensity"))
        )
        sampled_docs = select_documents_by_id(
            documents, checkpoint(selected.select("doc_id", "weight")), "inner"
        )
        samples.append(checkpoint(tokenizer.count_tokens(sampled_docs)))
        stats = checkpoint(
            _estimate_from_sample(
                reduce(DataFrame.unionByName, samples), pending, tolerance
            )
        )
        estimates.append(
            stats.where("shortfall <= 1").select(
                "subset", "n_docs", "n_bytes", "estimated_tokens"
            )
        )
        next_bounds = {
            "drawn_to": F.col("intensity"),
            "intensity": F.expr("intensity * shortfall * 1.2D"),
        }
        pending = (
            stats.where("shortfall > 1")
            .withColumns(next_bounds)
            .select(*pending.columns)
        )
    return reduce(DataFrame.union, estimates)


def _estimate_from_sample(
    sample: DataFrame, subsets: DataFrame, tolerance: float
) -> DataFrame:
    """Add ``estimated_tokens`` and ``shortfall``, the factor by which the sample must grow to meet ``tolerance``."""
    sample_rates = lookup_join(
        sample, subsets.select("subset", "intensity"), ["subset"], salt_by=["doc_id"]
    ).withColumns(
        {
            "chance": F.expr("least(1, intensity * weight)"),
            "rate": F.expr("(n_tokens - 1) / weight"),
        }
    )
    subset_rates = sample_rates.groupBy("subset").agg(
        F.expr("sum(if(chance = 1, n_tokens - 1, 0)) AS certain_tokens"),
        F.expr("sum(if(chance = 1, weight, 0)) AS certain_weight"),
        F.expr("avg(rate) FILTER (WHERE chance < 1) AS rate"),
        F.expr(
            "try_divide(var_samp(rate) FILTER (WHERE chance < 1), count_if(chance < 1)) AS rate_variance"
        ),
    )
    remaining_weight = F.expr("double(total_weight - certain_weight)")
    rate = F.expr("coalesce(rate, certain_tokens / certain_weight)")
    estimate = F.col("n_docs") + F.zeroifnull(
        F.col("certain_tokens") + F.round(remaining_weight * rate).cast("bigint")
    )
    growth = F.zeroifnull(
        F.col("rate_variance")
        * (STANDARD_ERRORS * remaining_weight / (tolerance * estimate)) ** 2
    )
    return subsets.join(subset_rates, "subset", "left").withColumns(
        {"estimated_tokens": estimate, "shortfall": growth}
    )


def length_quantiles(
    lengths: DataFrame, percentiles: Sequence[int] = QUANTILE_PERCENTS
) -> DataFrame:
    """Approximate document length percentiles per subset, using a mergeable sketch with 0.05% rank error."""
    quantiles = F.percentile_approx(
        "n_tokens", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    per_subset = lengths.groupBy("subset").agg(
        F.count("*").alias("n_docs"),
        F.lit(list(percentiles)).alias("percent"),
        quantiles.alias("n_tokens"),
    )
    exploded = per_subset.select(
        "subset", "n_docs", F.inline(F.arrays_zip("percent", "n_tokens"))
    )
    return exploded.select("subset", "percent", "n_docs", "n_tokens")


def fit_token_count_model(corpus: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Fit a least-squares regression of document token count on byte length per subset, and report its r2."""
    lengths = document_lengths(
        corpus.withColumn("bytes", F.octet_length("text")), tokenizer, "bytes"
    )
    x, y = F.col("bytes"), F.col("n_tokens")
    x_varies = F.min(x) < F.max(x)
    y_varies = F.min(y) < F.max(y)
    r_squared = F.try_divide(F.covar_pop(y, x) ** 2, F.var_pop(x) * F.var_pop(y))
    return lengths.groupBy("subset").agg(
        F.count("*").alias("n_docs"),
        F.when(x_varies, F.regr_slope(y, x)).alias("tokens_per_byte"),
        F.when(x_varies, F.regr_intercept(y, x)).alias("intercept"),
        F.when(x_varies & y_varies, r_squared).alias("r2"),
    )
