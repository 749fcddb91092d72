"""Predefined queries that run the curation operators on a directory of the standard tables with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenloom.llm.decontamination import mark_leaks
from tokenloom.llm.embeddings import embedding_groups
from tokenloom.llm.packing import pack_batches
from tokenloom.llm.pii import BASE_KINDS, find_personal_data
from tokenloom.llm.sharding import write_shards
from tokenloom.llm.simhash import simhash_groups
from tokenloom.llm.substrings import remove_duplicate_substrings
from tokenloom.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from tokenloom.llm.urls import ALLOW, BLOCK, UrlRule, classify_urls
from tokenloom.llm.warc import fetch_records, write_archive
from tokenloom.operators.joins import broadcast_if_small
from tokenloom.scratch import new_temp_path
from tokenloom.sources.tables import table_path
from tokenloom.tokenizing.base import Tokenizer
from tokenloom.tokenizing.pretrained import PretrainedTokenizer

PACKING_MODEL = "byte_bpe_50k.tiktoken"
SHARD_BYTES = 16 << 20
SITE_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the raw ``documents``, ``labels``, ``benchmark``, ``embeddings`` or ``pages`` table."""
    return spark.read.parquet(table_path(data_dir, table_name))


def held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout set, whose labels are never used for training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def build_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labelled documents, excluding the holdout set."""
    return train_toxicity(
        read(spark, data_dir, "documents"),
        read(spark, data_dir, "labels").where(~held_out()),
    )


def load_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the items from the ``benchmark`` table, with one text per item."""
    return read(spark, data_dir, "benchmark").select("item_id", "text")


def load_packing_tokenizer(spark: SparkSession) -> Tokenizer:
    """Load the pretrained byte-level tokenizer used to count tokens for batch packing."""
    return PretrainedTokenizer(spark, PACKING_MODEL)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 50-word sequence that occurs in an earlier document, and return a digest of the remaining words."""
    whitespace_pattern = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), whitespace_pattern, " ")
    )
    deduplicated = remove_duplicate_substrings(
        read(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


SUBSTRING_DEDUP_SQL = r"""
WITH split AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT doc_id, place, count(*) OVER ahead AS n, md5(string_agg(word, ' ') OVER ahead) AS content, word
    FROM placed WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
),
judged AS (SELECT *, n = 50 AND min(doc_id) OVER (PARTITION BY content) < doc_id AS repeated FROM windows),
marked AS (SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS gone FROM judged)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM split LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document is contaminated with benchmark items, and how closely the best one matches."""
    flagged = mark_leaks(
        read(spark, data_dir, "documents"), load_benchmark_items(spark, data_dir)
    )
    n_items = F.array_size("leaks")
    return flagged.select(
        "doc_id", (n_items > 0).alias("contaminated"), n_items.alias("n_items"), "leaks"
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash and transitively group fingerprints within a Hamming distance of 2."""
    groups = simhash_groups(read(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def hash_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write documents to shards of at most 16 MiB of text, and return the assignments reported by the write tasks."""
    assignments, directory = write_shards(
        read(spark, data_dir, "documents"), new_temp_path(spark, "shards"), SHARD_BYTES
    )
    shards = directory.selectExpr(
        "shard_id", "depth", "n_bytes AS shard_bytes", "oversized"
    )
    return assignments.join(broadcast_if_small(shards), "shard_id").selectExpr(
        "doc_id",
        "n_bytes",
        "shard_id",
        "substr(bin(shard_id), 2) AS prefix",
        "depth",
        "shard_bytes",
        "oversized",
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transitively group each label's vectors at a cosine similarity threshold of 0.98, keeping the first per group."""
    return embedding_groups(read(spark, data_dir, "embeddings"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and locate its toxic sentences, with 20% of documents held out from training."""
    scored = score_toxicity(
        read(spark, data_dir, "documents"), build_toxicity_model(spark, data_dir)
    )
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", "predicted", "offending"
    )


def length_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents, as sequences of up to 2,048 tokens, into padded 65,536-token batches using 16 length buckets."""
    return pack_batches(
        read(spark, data_dir, "documents"), load_packing_tokenizer(spark)
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages as WARC with deduplicated payloads, then fetch each record by offset and return its metadata."""
    archive_dir = new_temp_path(spark, "archive")
    records = fetch_records(
        write_archive(read(spark, data_dir, "pages"), archive_dir),
        archive_dir,
        with_payloads=False,
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


WARC_ROUND_TRIP_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest,
        min(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
    if(payload_bytes >= 100 AND original < page_id, 'revisit', 'response') AS record_type,
    if(record_type = 'revisit', original, NULL) AS refers_to
FROM payloads
"""


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list the PII spans in each document, with a digest of its email, IP, card and phone spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_personal_data(read(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.array_size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(serialize_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
        F.array_size("spans").cast("bigint").alias("n_spans"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the site rules, falling back to the terms in its URL when no rule matches."""
    return classify_urls(read(spark, data_dir, "pages"), SITE_RULES).select(
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
        F.array_size("strict_hits").alias("n_strict"),
        F.array_size("soft_hits").alias("n_soft"),
        "soft_weight",
    )
