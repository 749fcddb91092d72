"""Documents in their token stream. Every ``subset`` has a stream of its own, in ``doc_id`` order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenloom.functions.arithmetic import div, round_down
from tokenloom.operators.corpus import select_documents_by_id, project_text
from tokenloom.operators.joins import broadcast_if_small
from tokenloom.operators.running import fits_one_window, integer_buckets, running_totals
from tokenloom.operators.shards import stored_tokens
from tokenloom.operators.spans import split_spans, locate, sample_ranges
from tokenloom.scratch import checkpoint
from tokenloom.settings import DOCUMENT_BATCH_SIZE, ShardSettings
from tokenloom.tokenizing.base import Tokenizer


def document_lengths(
    corpus: DataFrame, tokenizer: Tokenizer, *columns: str
) -> DataFrame:
    """``(doc_id, subset, *columns, n_tokens)`` for every document with a text.

    Tokens are counted where the text is read and repeats are dropped afterwards, so no text is shuffled.
    """
    return tokenizer.count_tokens(project_text(corpus, "subset", *columns)).distinct()


def document_offsets(
    lengths: DataFrame, by_delivery: bool = False, n_rows: int | None = None
) -> DataFrame:
    """Add each document's ``ordinal`` and ``start``, and its stream's ``stream_docs`` and ``stream_tokens``.

    Args:
        lengths: a materialized frame with one row per document.
        by_delivery: order by ``delivery_no`` first, so that late documents are appended, not inserted.
        n_rows: the number of documents, if it is known.
    """
    order, (coarse, fine) = ["doc_id"], integer_buckets("doc_id")
    if by_delivery:
        order = ["delivery_no", "doc_id"]
        coarse = F.struct("delivery_no", coarse)
    return running_totals(
        lengths,
        group=["subset"],
        order=order,
        buckets=[coarse, fine],
        before={"ordinal": 1, "start": "n_tokens"},
        totals={"stream_docs": "ordinal", "stream_tokens": "start"},
        n_rows=n_rows,
    )


def offsets_in_one_scan(tokenized: DataFrame, n_rows: int) -> DataFrame:
    """``document_offsets`` of at most ``n_rows`` staged documents, of which none lacks a ``doc_id`` or ``subset``.

    The shuffle that the windows need is made first, so that the sums per bucket read it too and not the table.
    """
    lengths = tokenized.select("doc_id", "subset", "n_tokens")
    if not fits_one_window(lengths, n_rows):
        coarse, fine = integer_buckets("doc_id")
        # The joins imply this filter for only some readers of the shuffle, and they share it only if all have it.
        lengths = lengths.where(F.isnotnull(coarse) & F.isnotnull(fine)).repartition(
            "subset", coarse, fine
        )
    return document_offsets(lengths, n_rows=n_rows)


def document_spans(tokenized: DataFrame, offsets: DataFrame | None = None) -> DataFrame:
    """Add ``start`` and ``stream_tokens`` to staged, tokenized documents.

    Unless materialized ``offsets`` are given, they are worked out on the lengths alone; the ids move at most once,
    to meet them.
    """
    columns = ["doc_id", "start", "stream_tokens"]
    if offsets is None:
        offsets = checkpoint(
            document_offsets(tokenized.select("doc_id", "subset", "n_tokens")).select(
                columns
            )
        )
    return tokenized.join(broadcast_if_small(offsets.select(columns)), "doc_id")


def token_rows(spans: DataFrame) -> DataFrame:
    """One row per token, with its stream ``position``, its document and whether it ends that document."""
    tokens = spans.select(
        "doc_id", "start", "n_tokens", F.posexplode("ids").alias("doc_index", "token")
    )
    return tokens.select(
        (F.col("start") + F.col("doc_index")).alias("position"),
        "doc_id",
        F.col("doc_index").cast("bigint"),
        "token",
        (F.col("doc_index") == F.col("n_tokens") - 1).alias("is_last"),
    )


def document_batches(offsets: DataFrame, size: int = DOCUMENT_BATCH_SIZE) -> DataFrame:
    """One row per batch of ``size`` consecutive documents; only full batches are ``kept``."""
    return offsets.groupBy("subset", div("ordinal", size).alias("batch_no")).agg(
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
        F.count("*").alias("n_docs"),
        F.sum("n_tokens").alias("n_tokens"),
        (F.count("*") == size).alias("kept"),
    )


def keep_full_doc_batches(
    corpus: DataFrame, size: int = DOCUMENT_BATCH_SIZE
) -> DataFrame:
    """Each document once, without the last ones of a subset that do not fill a batch of ``size``."""
    keys = checkpoint(
        corpus.where(F.isnotnull("text")).select("doc_id", "subset").distinct()
    )
    numbered = document_offsets(keys.withColumn("n_tokens", F.lit(0)))
    left_over = checkpoint(
        numbered.where(F.col("ordinal") >= round_down("stream_docs", size)).select(
            "doc_id"
        )
    )
    return select_documents_by_id(corpus, left_over, "left_anti")


def kept_documents(offsets: DataFrame, settings: ShardSettings) -> DataFrame:
    """The documents that reach into stored shards, with their ``kept_tokens``."""
    kept = F.least(
        "n_tokens", stored_tokens("stream_tokens", settings) - F.col("start")
    )
    return offsets.withColumn("kept_tokens", kept).where("kept_tokens > 0")


def dropped_token_counts(
    offsets: DataFrame, settings: ShardSettings, sequence_length: int
) -> DataFrame:
    """Per subset, the tokens lost to an unfinished document batch, shard or budget, and sample."""
    unbatched = F.col("ordinal") >= round_down(
        "stream_docs", settings.document_batch or 1
    )
    totals = offsets.groupBy("subset").agg(
        F.count("*").alias("n_docs"),
        F.sum("n_tokens").alias("corpus_tokens"),
        F.sum(F.when(unbatched, F.col("n_tokens")).otherwise(0)).alias("batch_loss"),
    )
    batched = F.col("corpus_tokens") - F.col("batch_loss")
    stored = stored_tokens(batched, settings)
    width = sequence_length + 1
    return totals.withColumns(
        {
            "shard_loss": batched - stored,
            "sample_loss": stored % width,
            "n_samples": div(stored, width),
        }
    )


def sample_provenance(
    offsets: DataFrame, settings: ShardSettings, sequence_length: int
) -> DataFrame:
    """One row per sample and document that share tokens, with ``sample_offset`` and ``doc_offset``."""
    width = sequence_length + 1
    pieces = split_spans(offsets, width, "sample_id")
    return pieces.where(
        F.col("sample_id") < div(stored_tokens("stream_tokens", settings), width)
    ).withColumns(
        {
            "sample_offset": (F.col("start") % width).cast("int"),
            "doc_offset": F.col("span_offset"),
            "n_tokens": F.col("n_tokens").cast("int"),
        }
    )


def document_exposure(offsets: DataFrame, placements: DataFrame) -> DataFrame:
    """Per document of one stream, how many of its tokens the placed samples hold, and at which steps."""
    index = checkpoint(offsets.select("doc_id", "start", "n_tokens"))
    ranges = sample_ranges(placements, F.col("sequence_length") + 1).select(
        "step", "range_start", "range_tokens"
    )
    seen = (
        locate(ranges, index, stream=[])
        .groupBy("doc_id")
        .agg(
            F.sum("n_tokens").alias("used_tokens"),
            F.min("step").alias("first_step"),
            F.max("step").alias("last_step"),
        )
    )
    return index.drop("start").join(seen, "doc_id", "left").fillna(0, ["used_tokens"])
