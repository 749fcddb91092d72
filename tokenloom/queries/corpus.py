"""Queries that read, parse and profile a corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tokenloom.operators import corpus, corpus_stats
from tokenloom.operators.documents import document_lengths
from tokenloom.plans.corpus_tables import ingest_lines
from tokenloom.queries import sql_parts as sql
from tokenloom.queries.inputs import (
    BYTE_LEVEL_MODEL,
    SUBWORD_MODEL,
    get_multilingual_corpus,
    get_hindi_corpus,
    load_vocab_tokenizer,
)
from tokenloom.scratch import new_temp_path
from tokenloom.settings import FULL_RUN
from tokenloom.sources.tables import read_table
from tokenloom.tokenizing.pretrained import PretrainedTokenizer


def scan_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full corpus with the declared schema and deduplicate its documents."""
    return corpus.deduplicate_documents(get_multilingual_corpus(data_dir).scan(spark))


SCAN_CORPUS_SQL = "SELECT DISTINCT * FROM corpus_docs"


def select_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated Hindi training split, the default input for data preparation."""
    return corpus.deduplicate_documents(get_hindi_corpus(data_dir).read(spark))


SELECT_SUBSET_SQL = f"SELECT DISTINCT * FROM corpus_docs WHERE {sql.HINDI_FILTER}"


def project_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tokenizer input: the sort key and unmodified text of each distinct document with non-null text."""
    return corpus.deduplicate_documents(
        corpus.project_text(read_table(spark, data_dir, "corpus_docs"))
    )


PROJECT_TEXT_SQL = (
    "SELECT DISTINCT doc_id, text FROM corpus_docs WHERE text IS NOT NULL"
)


def ingest_corpus_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw JSON lines into corpus and quarantine tables, and return each line's validation status."""
    return ingest_lines(
        read_table(spark, data_dir, "corpus_lines"), new_temp_path(spark, "ingested")
    )


INGEST_CORPUS_LINES_SQL = f"""
    WITH members AS (
        SELECT *, {sql.json_member("doc_id", "BIGINT")} AS doc_id, {sql.json_member("text", "VARCHAR")} AS text,
               {sql.json_member("subset", "VARCHAR")} AS subset, {sql.json_member("split", "VARCHAR")} AS split
        FROM (SELECT line_id, line, {sql.json_object("line")} AS j FROM corpus_lines)),
    checked AS (
        SELECT *, CASE WHEN trim(line, ' ' || chr(9)) = '' THEN 'blank' WHEN j IS NULL THEN 'malformed'
                       WHEN doc_id IS NULL THEN 'bad_key' WHEN text IS NULL THEN 'bad_text'
                       WHEN count(text) OVER (PARTITION BY doc_id ORDER BY line_id) > 1 THEN 'repeated_key'
                       ELSE 'ok' END AS status
        FROM members)
    SELECT line_id, status, doc_id, subset, split, text FROM checked WHERE status = 'ok'
    UNION ALL SELECT line_id, status, NULL, NULL, NULL, NULL FROM checked WHERE status <> 'ok'"""


def corpus_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute size statistics per language and split, to help choose which data to prepare."""
    return corpus.profile_corpus(read_table(spark, data_dir, "corpus_docs"))


CORPUS_CENSUS_SQL = r"""
    SELECT subset, split, sum(copies)::BIGINT AS n_rows, count(*) AS n_docs,
           count(*) FILTER (text IS NULL) AS n_null_text,
           count(*) FILTER (regexp_full_match(text, '[ \t\r\n]*')) AS n_blank_text,
           coalesce(sum(length(text)), 0)::BIGINT AS n_chars, coalesce(sum(strlen(text)), 0)::BIGINT AS n_bytes,
           coalesce(max(length(text)), 0) AS max_chars
    FROM (SELECT *, count(*) AS copies FROM corpus_docs GROUP BY ALL) GROUP BY ALL"""


def token_yield_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute token counts, token share and out-of-vocabulary counts per language and host."""
    return corpus_stats.token_yield_by_host(
        get_multilingual_corpus(data_dir).read(spark),
        load_vocab_tokenizer(spark, data_dir),
    )


TOKEN_YIELD_BY_HOST_SQL = f"""
    WITH {sql.tokenized_ctes(sql.ALL_LANGUAGES_FILTER)}
    SELECT subset, host, count(DISTINCT doc_id) AS n_docs, count(*) AS n_tokens,
           count(*) FILTER (token = 1) AS n_unknown, count(*) / min(total) AS token_share
    FROM tokens GROUP BY ALL"""


def compare_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare subword and byte-level tokenizers by their token and full-length sample counts per language."""
    tokenizers = [
        PretrainedTokenizer(spark, model) for model in (SUBWORD_MODEL, BYTE_LEVEL_MODEL)
    ]
    return corpus_stats.compare_tokenizers(
        get_multilingual_corpus(data_dir).read(spark),
        tokenizers,
        FULL_RUN.sequence_length,
    )


def estimate_corpus_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate subword token counts per language from a small sample, avoiding the cost of full tokenization."""
    return corpus_stats.estimate_tokens(
        get_multilingual_corpus(data_dir).read(spark),
        PretrainedTokenizer(spark, SUBWORD_MODEL),
    )


def document_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate document length percentiles per language, to help choose a sequence length."""
    lengths = document_lengths(
        get_multilingual_corpus(data_dir).read(spark),
        load_vocab_tokenizer(spark, data_dir),
    )
    return corpus_stats.length_quantiles(lengths)


def token_count_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress token count on text size per language, to estimate how much text a token budget requires."""
    return corpus_stats.fit_token_count_model(
        get_multilingual_corpus(data_dir).read(spark),
        load_vocab_tokenizer(spark, data_dir),
    )


TOKEN_COUNT_MODEL_SQL = f"""
    WITH {sql.tokenized_ctes(sql.ALL_LANGUAGES_FILTER)}
    SELECT subset, count(*) AS n_docs,
           if(count(DISTINCT x) > 1, regr_slope(y, x), NULL) AS tokens_per_byte,
           if(count(DISTINCT x) > 1, regr_intercept(y, x), NULL) AS intercept,
           if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, corr(y, x) ^ 2, NULL) AS r2
    FROM (SELECT subset, strlen(text) AS x, n_tokens AS y FROM docs) GROUP BY ALL"""
