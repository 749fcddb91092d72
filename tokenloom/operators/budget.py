"""Tokenize only as much of a corpus as a token budget requires.

A filter on the running token count cannot be pushed below the tokenizer, so Spark would otherwise
tokenize a whole crawl to keep its first few billion tokens. Instead, the corpus is processed in stream
order in batches, each sized from the token counts of earlier batches, until every subset meets the budget.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tokenloom.functions.arithmetic import unit_hash
from tokenloom.operators.corpus import deduplicate_documents
from tokenloom.operators.joins import broadcast_if_small
from tokenloom.scratch import checkpoint, stage
from tokenloom.session import use_small_arrow_batches

# Document length assumed when sizing the first batch, chosen so that it rarely overshoots the budget.
ASSUMED_DOCUMENT_TOKENS = 1_024
# Later batches pad the forecast by this margin and grow the cumulative document count by a clamped factor.
SAFETY_MARGIN = 1.2
MIN_GROWTH, MAX_GROWTH = 1.2, 32
BOUNDARY_SAMPLE_SIZE = 100_000


class CorpusKeyStats(NamedTuple):
    """Key statistics, available without a scan, for a single-subset corpus with no null ``doc_id``.

    Attributes:
        n_rows: an upper bound on the row count.
        doc_ids: ascending keys that split the corpus into ranges with roughly equal row counts.
        last_delivery: an upper bound on the delivery number.
    """

    n_rows: int
    doc_ids: Sequence[int]
    last_delivery: int


class CountingTokenize:
    """A ``tokenize`` wrapper for ``tokenize_to_budget`` that counts documents during staging to avoid a scan."""

    def __init__(self, tokenize: Callable[[DataFrame], DataFrame]):
        self._tokenize = tokenize
        self._waves: list[Observation] = []

    def __call__(self, documents: DataFrame) -> DataFrame:
        self._waves.append(Observation())
        return self._tokenize(documents).observe(
            self._waves[-1], F.count("*").alias("n_documents")
        )

    @property
    def n_documents(self) -> int:
        """The number of rows returned by ``tokenize_to_budget``."""
        return sum(observation.get["n_documents"] for observation in self._waves)


def tokenize_to_budget(
    corpus: DataFrame,
    tokenize: Callable[[DataFrame], DataFrame],
    token_budget: int | None,
    order_by: Sequence[str] = ("doc_id",),
    key_stats: CorpusKeyStats | None = None,
    n_rows: int | None = None,
) -> DataFrame:
    """Tokenize each subset's documents in order until it reaches ``token_budget`` or runs out of documents.

    Args:
        corpus: ``doc_id``, a non-null ``subset``, ``text`` and any other columns; duplicate rows count once.
            Do not filter out null texts, so that batch sizing can skip the text column; they get a null length.
        tokenize: ``Tokenizer.tokenize`` or ``Tokenizer.count_tokens``.
        token_budget: the target token count per subset, or ``None`` to tokenize everything.
        order_by: the columns that define the stream order.
        key_stats: avoids the full key scans otherwise needed to size batches. Only used when ordering by ``doc_id``.
        n_rows: the row count, if the caller has computed it and verified that no ``doc_id`` is null.

    Returns:
        A materialized DataFrame. The overshoot depends on batch sizes, so callers truncate it by exact offsets.
    """

    def tokenize_batch(batch: DataFrame, n_rows: int | None = None) -> DataFrame:
        with use_small_arrow_batches(batch.sparkSession):
            return stage(tokenize(deduplicate_documents(batch, n_rows)))

    key_stats = key_stats if list(order_by) == ["doc_id"] else None
    if n_rows is None:
        n_rows = key_stats.n_rows if key_stats else _count_keyed_rows(corpus)
    target_rows = (
        n_rows
        if token_budget is None
        else math.ceil(token_budget / ASSUMED_DOCUMENT_TOKENS)
    )
    if n_rows <= target_rows:
        return tokenize_batch(corpus, n_rows)

    if key_stats:
        n_subsets = 1
        fraction = len(key_stats.doc_ids) / n_rows
        boundaries = [{"doc_id": doc_id} for doc_id in key_stats.doc_ids]
    else:
        n_subsets = corpus.select("subset").distinct().count()
        fraction = min(1.0, BOUNDARY_SAMPLE_SIZE / n_rows)
        boundaries = _sample_keys(corpus, order_by, fraction)
    batches = []
    batch_totals = []
    pending = corpus
    boundary_index = math.ceil(target_rows * fraction)
    while boundary_index < len(boundaries):
        in_batch = _sorts_before(boundaries[boundary_index])
        batches.append(tokenize_batch(pending.where(in_batch)))
        batch_totals.append(checkpoint(_tokens_per_subset(batches[-1])))
        subset_totals = _tokens_per_subset(reduce(DataFrame.union, batch_totals))
        budget_met = F.col("n_tokens") >= token_budget
        n_complete, max_pending_tokens = subset_totals.agg(
            F.count_if(budget_met), F.max(F.when(~budget_met, F.col("n_tokens")))
        ).first()
        if n_complete == n_subsets:
            return reduce(DataFrame.union, batches)
        pending = corpus.where(~in_batch)
        if n_complete:
            complete_subsets = broadcast_if_small(
                checkpoint(subset_totals.where(budget_met).select("subset"))
            )
            pending = pending.join(complete_subsets, "subset", "left_anti").select(
                *corpus.columns
            )
        growth_factor = SAFETY_MARGIN * token_budget / (max_pending_tokens or 1)
        boundary_index = math.ceil(
            boundary_index * min(max(growth_factor, MIN_GROWTH), MAX_GROWTH)
        )
    return reduce(DataFrame.union, [*batches, tokenize_batch(pending)])


def _count_keyed_rows(corpus: DataFrame) -> int:
    n_rows, n_keyed = corpus.agg(F.count("*"), F.count("doc_id")).first()
    if n_keyed < n_rows:
        raise ValueError(
            f"{n_rows - n_keyed} rows have no doc_id, and so no place in the token stream"
        )
    return n_rows


def _tokens_per_subset(df: DataFrame) -> DataFrame:
    return df.groupBy("subset").agg(F.sum("n_tokens").alias("n_tokens"))


def _sample_keys(
    corpus: DataFrame, order_by: Sequence[str], fraction: float
) -> list[dict]:
    """Collect a bounded, sorted sample of the sort keys. It affects batch boundaries, never the final result."""
    keys = corpus.select(*order_by).where(unit_hash("doc_id") < fraction).distinct()
    return keys.orderBy(*order_by).limit(2 * BOUNDARY_SAMPLE_SIZE).toArrow().to_pylist()


def _sorts_before(key: dict) -> Column:
    """Build a predicate for rows that sort before ``key``, using simple comparisons that allow file skipping."""
    (name, value), *rest = key.items()
    is_less = F.col(name) < value
    return (
        is_less | ((F.col(name) == value) & _sorts_before(dict(rest)))
        if rest
        else is_less
    )
