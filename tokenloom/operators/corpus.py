"""Filter, deduplicate, parse and profile the documents of a corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from tokenloom.functions.strict_json import parse_object
from tokenloom.operators.joins import broadcast_if_small, fits_broadcast
from tokenloom.operators.repeats import drop_duplicate_rows
from tokenloom.operators.running import fits_one_window
from tokenloom.scratch import checkpoint

LINE_SCHEMA = (
    StructType()
    .add("doc_id", LongType())
    .add("subset", StringType())
    .add("split", StringType())
    .add("text", StringType())
)


def select_subset(
    corpus: DataFrame, subset: str | None, split: str = "train"
) -> DataFrame:
    """Filter to one split of a subset, or of every non-null subset if ``subset`` is ``None``."""
    subset_filter = (
        F.isnotnull("subset") if subset is None else F.col("subset") == subset
    )
    return corpus.where(subset_filter & (F.col("split") == split))


def project_text(corpus: DataFrame, *columns: str) -> DataFrame:
    """Select ``doc_id``, the given columns and the unmodified ``text`` from rows with non-null text."""
    return corpus.where(F.isnotnull("text")).select("doc_id", *columns, "text")


def deduplicate_documents(df: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Deduplicate identical rows by ``doc_id``. ``n_rows`` is an optional upper bound on the input row count.

    Large inputs shuffle only the ids to find duplicates, then shuffle the text of just those documents. Small
    inputs are shuffled in full, which also distributes them across all cores.
    """
    if df.isStreaming or fits_one_window(df, n_rows):
        return drop_duplicate_rows(df, ["doc_id"])
    duplicate_ids = checkpoint(
        df.groupBy("doc_id").count().where("count > 1").select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return df
    if not fits_broadcast(duplicate_ids):
        return drop_duplicate_rows(df, ["doc_id"])
    unique, duplicates = (
        df.join(F.broadcast(duplicate_ids), "doc_id", how)
        for how in ("left_anti", "left_semi")
    )
    return unique.union(drop_duplicate_rows(duplicates, ["doc_id"])).select(*df.columns)


def select_documents_by_id(
    corpus: DataFrame, doc_ids: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Join a corpus to a materialized DataFrame of ``doc_id`` values and deduplicate the documents.

    If the ids can be broadcast, the corpus is filtered before any text is shuffled. Otherwise it is deduplicated first.
    """
    if fits_broadcast(doc_ids):
        return drop_duplicate_rows(
            corpus.join(F.broadcast(doc_ids), "doc_id", how), ["doc_id"]
        )
    return drop_duplicate_rows(corpus, ["doc_id"]).join(
        doc_ids.hint("merge"), "doc_id", how
    )


def profile_corpus(corpus: DataFrame) -> DataFrame:
    """Compute row counts, document counts and text sizes per subset and split, without shuffling the text."""
    text_stats = corpus.select(
        "subset",
        "split",
        "doc_id",
        F.length("text").alias("chars"),
        F.octet_length("text").alias("bytes"),
        ((F.ascii("text") <= ord(" ")) & ~F.col("text").rlike(r"[^ \t\r\n]")).alias(
            "blank"
        ),
    )
    documents = text_stats.groupBy(*text_stats.columns).agg(
        F.count("*").alias("copies")
    )
    return documents.groupBy("subset", "split").agg(
        F.sum("copies").alias("n_rows"),
        F.count("*").alias("n_docs"),
        F.count_if(F.isnull("chars")).alias("n_null_text"),
        F.count_if("blank").alias("n_blank_text"),
        F.sum(F.zeroifnull("chars")).alias("n_chars"),
        F.sum(F.zeroifnull("bytes")).alias("n_bytes"),
        F.max(F.zeroifnull("chars")).cast("bigint").alias("max_chars"),
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each JSON ``line``, adding the ``LINE_SCHEMA`` fields and a row-level validation ``status``.

    The status is ``blank``, ``malformed``, ``bad_key`` (no 64-bit integer ``doc_id``), ``bad_text`` (no
    string ``text``) or ``ok``.
    """
    status = (
        F.when(
            ~F.col("well_formed"),
            F.when(F.col("line").rlike(r"[^ \t]"), "malformed").otherwise("blank"),
        )
        .when(F.isnull("doc_id"), "bad_key")
        .when(F.isnull("text"), "bad_text")
        .otherwise("ok")
    )
    return (
        parse_object(lines, "line", LINE_SCHEMA)
        .withColumn("status", status)
        .drop("well_formed")
    )


def mark_duplicate_keys(parsed: DataFrame) -> DataFrame:
    """Change the status from ``ok`` to ``repeated_key`` on all but the first valid line of each ``doc_id``."""
    valid = parsed.where("status = 'ok'")
    first_lines = valid.groupBy("doc_id").agg(F.min("line_id").alias("line_id"))
    duplicates = valid.join(first_lines, "line_id", "left_anti").select(
        "line_id", F.lit("repeated_key").alias("repeat")
    )
    flagged = parsed.join(broadcast_if_small(checkpoint(duplicates)), "line_id", "left")
    return flagged.withColumn("status", F.coalesce("repeat", "status")).drop("repeat")
