"""Queries that tokenize documents and compute their offsets in the token stream."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tokenloom.functions.token_arrays import count_token
from tokenloom.operators import documents
from tokenloom.operators.budget import tokenize_to_budget
from tokenloom.operators.corpus import deduplicate_documents, project_text
from tokenloom.operators.placement import place_samples, plan_single_run
from tokenloom.plans.corpus_tables import write_tokenized
from tokenloom.queries import sql_parts as sql
from tokenloom.queries.inputs import (
    BYTE_LEVEL_MODEL,
    SMALL_SHARDS,
    SMALL_SHARDS_NO_BUDGET,
    SUBWORD_MODEL,
    get_multilingual_corpus,
    load_document_token_counts,
    get_hindi_corpus,
    load_vocab_tokenizer,
    load_tokenized_documents,
)
from tokenloom.scratch import new_temp_path
from tokenloom.settings import DOCUMENT_BATCH_SIZE, FULL_RUN, UNKNOWN_TOKEN
from tokenloom.sources.tables import read_table
from tokenloom.tokenizing.hashing import HashingTokenizer
from tokenloom.tokenizing.pretrained import PretrainedTokenizer

BUDGET_TOKENS_PER_DOCUMENT = 50


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each Hindi document with the model-free hashing tokenizer, without appending EOS."""
    texts = deduplicate_documents(project_text(get_hindi_corpus(data_dir).read(spark)))
    return HashingTokenizer().encode(texts).drop("text")


TOKENIZE_SQL = f"""
    SELECT DISTINCT doc_id, {sql.HASHED_WORDS} AS ids FROM corpus_docs WHERE text IS NOT NULL AND {sql.HINDI_FILTER}"""


def append_eos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each Hindi document with the hashing tokenizer and append one EOS, even if the document is empty."""
    return HashingTokenizer().tokenize(
        deduplicate_documents(project_text(get_hindi_corpus(data_dir).read(spark)))
    )


APPEND_EOS_SQL = f"SELECT doc_id, list_append(t.ids, 3) AS ids, len(t.ids) + 1 AS n_tokens FROM ({TOKENIZE_SQL}) t"


def tokenize_corpus(
    spark: SparkSession, data_dir: str, model: str = SUBWORD_MODEL
) -> DataFrame:
    """Tokenize the whole corpus once with a pretrained model and store the ids for later sharding."""
    corpus = read_table(spark, data_dir, "corpus_docs")
    table = write_tokenized(
        corpus, PretrainedTokenizer(spark, model), new_temp_path(spark, "tokenized")
    )
    return table.select("doc_id", "ids", "n_tokens")


def tokenize_byte_level(
    spark: SparkSession, data_dir: str, model: str = BYTE_LEVEL_MODEL
) -> DataFrame:
    """Tokenize Hindi documents with a byte-level tokenizer and count the literal EOS tokens in their text."""
    tokenizer = PretrainedTokenizer(spark, model)
    tokenized = tokenizer.tokenize(
        deduplicate_documents(project_text(get_hindi_corpus(data_dir).read(spark)))
    )
    return tokenized.withColumn(
        "n_inner_eos", count_token("ids", tokenizer.eos_token_id) - 1
    )


def tokenize_with_vocab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the whole corpus with the ``vocab`` table and count the unknown tokens in each document."""
    texts = deduplicate_documents(
        project_text(read_table(spark, data_dir, "corpus_docs"))
    )
    tokenized = load_vocab_tokenizer(spark, data_dir).tokenize(texts)
    return tokenized.withColumn("n_unknown", count_token("ids", UNKNOWN_TOKEN))


TOKENIZE_WITH_VOCAB_SQL = f"""
    WITH {sql.tokenized_ctes("true")}
    SELECT doc_id, ids, n_tokens, len(list_filter(ids, lambda t: t = 1)) AS n_unknown FROM docs"""


def document_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's offset in its language's token stream. Shards do not store these offsets."""
    offsets = documents.document_offsets(
        load_document_token_counts(spark, data_dir, get_multilingual_corpus(data_dir))
    )
    return offsets.select("doc_id", "subset", "ordinal", "n_tokens", "start")


DOCUMENT_OFFSETS_SQL = f"""
    WITH {sql.tokenized_ctes(sql.ALL_LANGUAGES_FILTER)} SELECT doc_id, subset, ordinal, n_tokens, start FROM docs"""


def token_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the Hindi token stream into one row per token, with its position and document."""
    tokenized = load_tokenized_documents(spark, data_dir, get_hindi_corpus(data_dir))
    return documents.token_rows(documents.document_spans(tokenized))


TOKEN_STREAM_SQL = f"""
    WITH {sql.tokenized_ctes(sql.HINDI_FILTER)}
    SELECT pos AS position, doc_id, doc_index, token, doc_index = n_tokens - 1 AS is_last FROM tokens"""


def document_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each language's tokenizer batches, flagging the partial last batch that full-batch preparation drops."""
    token_counts = load_document_token_counts(
        spark, data_dir, get_multilingual_corpus(data_dir)
    )
    return documents.document_batches(documents.document_offsets(token_counts))


DOCUMENT_BATCHES_SQL = f"""
    WITH {sql.tokenized_ctes(sql.ALL_LANGUAGES_FILTER)}
    SELECT subset, ordinal // 1000 AS batch_no, min(doc_id) AS first_doc_id, max(doc_id) AS last_doc_id,
           count(*) AS n_docs, sum(n_tokens)::BIGINT AS n_tokens, count(*) = 1000 AS kept
    FROM docs GROUP BY 1, 2"""


def keep_full_doc_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents of each language that full-batch preparation would tokenize."""
    texts = project_text(get_multilingual_corpus(data_dir).read(spark), "subset")
    return documents.keep_full_doc_batches(texts).select("doc_id", "subset")


KEEP_FULL_DOC_BATCHES_SQL = f"""
    WITH {sql.tokenized_ctes(sql.ALL_LANGUAGES_FILTER)} SELECT doc_id, subset FROM docs WHERE ordinal < total_docs // 1000 * 1000"""


def token_budget(
    spark: SparkSession, data_dir: str, budget: int | None = None
) -> DataFrame:
    """Select the leading Hindi documents that fill a token budget, tokenizing few documents beyond it.

    The default budget is 50 tokens per document in the corpus.
    """
    texts = get_hindi_corpus(data_dir).read(spark).select("doc_id", "subset", "text")
    if budget is None:
        budget = max(
            1,
            BUDGET_TOKENS_PER_DOCUMENT
            * project_text(texts).select("doc_id").distinct().count(),
        )
    settings = replace(SMALL_SHARDS, budget=budget)
    token_counts = tokenize_to_budget(
        texts, load_vocab_tokenizer(spark, data_dir).count_tokens, settings.token_limit
    )
    selected_docs = documents.kept_documents(
        documents.document_offsets(token_counts.where("n_tokens IS NOT NULL")), settings
    )
    return selected_docs.select("doc_id", "start", "n_tokens", "kept_tokens")


TOKEN_BUDGET_SQL = f"""
    WITH {sql.tokenized_ctes(sql.HINDI_FILTER)}
    SELECT doc_id, start, n_tokens, count(*) AS kept_tokens FROM tokens
    WHERE pos // 10000 < least(total // 10000, ceil((SELECT 50 * count(*) FROM docs) / 10000)) GROUP BY ALL"""


def preparation_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens that full-batch preparation and loading would silently drop, per language and cause."""
    offsets = documents.document_offsets(
        load_document_token_counts(spark, data_dir, get_multilingual_corpus(data_dir))
    )
    settings = replace(SMALL_SHARDS, document_batch=DOCUMENT_BATCH_SIZE)
    return documents.dropped_token_counts(offsets, settings, FULL_RUN.sequence_length)


PREPARATION_LOSSES_SQL = f"""
    WITH {sql.tokenized_ctes(sql.ALL_LANGUAGES_FILTER)},
    totals AS (
        SELECT subset, count(*) AS n_docs, min(total) AS corpus_tokens,
               sum(if(ordinal >= total_docs // 1000 * 1000, n_tokens, 0))::BIGINT AS batch_loss,
               least((corpus_tokens - batch_loss) // 10000 * 10000, 2000000000) AS stored
        FROM docs GROUP BY subset)
    SELECT * EXCLUDE (stored), corpus_tokens - batch_loss - stored AS shard_loss, stored % 2049 AS sample_loss,
           stored // 2049 AS n_samples
    FROM totals"""


def sample_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each full-length Hindi sample to its source documents and the offsets within them."""
    offsets = documents.document_offsets(
        load_document_token_counts(spark, data_dir, get_hindi_corpus(data_dir), "host")
    )
    provenance = documents.sample_provenance(
        offsets, SMALL_SHARDS_NO_BUDGET, FULL_RUN.sequence_length
    )
    return provenance.select(
        "sample_id", "doc_id", "host", "sample_offset", "doc_offset", "n_tokens"
    )


SAMPLE_PROVENANCE_SQL = f"""
    WITH {sql.tokenized_ctes(sql.HINDI_FILTER)}
    SELECT pos // 2049 AS sample_id, doc_id, host, min(pos % 2049)::INT AS sample_offset,
           min(doc_index) AS doc_offset, count(*)::INT AS n_tokens
    FROM tokens WHERE pos // 2049 < total // 10000 * 10000 // 2049 GROUP BY ALL"""


def document_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many tokens of each Hindi document the full training run consumes, and at which steps."""
    token_counts = load_document_token_counts(
        spark, data_dir, get_hindi_corpus(data_dir)
    )
    placements = place_samples(plan_single_run(token_counts, SMALL_SHARDS, FULL_RUN))
    return documents.document_exposure(
        documents.document_offsets(token_counts), placements
    )


DOCUMENT_EXPOSURE_SQL = f"""
    WITH {sql.tokenized_ctes(sql.HINDI_FILTER)},
    supply AS (SELECT least(count(*) // 10000 * 10000, 2000000000) // 2049 AS m FROM tokens),
    used AS (
        SELECT sample_id, row_number() OVER (ORDER BY md5('42:' || sample_id)) - 1 AS p
        FROM (SELECT m, unnest(range(m)) AS sample_id FROM supply)
        QUALIFY p < least(m, 256 * 19073) // 32 * 32)
    SELECT doc_id, n_tokens, count(p) AS used_tokens, 1 + min(p) // 256 AS first_step,
           1 + max(p) // 256 AS last_step
    FROM tokens LEFT JOIN used ON sample_id = pos // 2049 GROUP BY ALL"""
