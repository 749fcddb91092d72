"""Tests for tokenizers, checked against direct library calls, and for the corpus statistics built on them."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import (
    byte_level_ids,
    sort_rows,
    model_path,
    read_rows,
    subword_ids,
    table,
    read_training_texts,
    collect_sorted_tuples,
)
from tokenloom.operators.corpus_stats import estimate_tokens
from tokenloom.queries import corpus, tokens
from tokenloom.queries.inputs import BYTE_LEVEL_MODEL, SUBWORD_MODEL
from tokenloom.sources.tables import read_table
from tokenloom.tokenizing.base import CHUNK_BYTES, ID_LIST_TYPE, FunctionTokenizer
from tokenloom.tokenizing.distinct_words import (
    WordCache,
    splits_before_spaces,
    get_token_byte_lengths,
)
from tokenloom.tokenizing.pretrained import PretrainedTokenizer
from tokenloom.tokenizing.vocabulary import (
    JoinVocabularyTokenizer,
    create_vocabulary_tokenizer,
)


def test_subword_ids_match_reference_library(spark, awkward_dir):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_rows(awkward_dir, "corpus_docs")
        if row["text"] is not None
    }
    expected = [
        (doc_id, ids := [*subword_ids(text), 2], len(ids))
        for doc_id, text in sorted(texts.items())
    ]
    assert collect_sorted_tuples(tokens.tokenize_corpus(spark, awkward_dir)) == expected


def test_byte_level_ids_match_reference_library(spark, awkward_dir):
    ids_by_doc = {
        doc_id: byte_level_ids(text)
        for doc_id, text in read_training_texts(awkward_dir)["hin_Deva"].items()
    }
    expected = [
        (doc_id, [*ids, 50_256], len(ids) + 1, ids.count(50_256))
        for doc_id, ids in ids_by_doc.items()
    ]
    assert (
        collect_sorted_tuples(tokens.tokenize_byte_level(spark, awkward_dir))
        == expected
    )
    assert any(inner_eos for *_, inner_eos in expected)


TOKEN_BYTES = get_token_byte_lengths(
    tokenizers.Tokenizer.from_file(model_path(BYTE_LEVEL_MODEL))
)
WHITE_SPACE = [chr(code) for code in range(0x3001) if chr(code).isspace()]
FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "the",
    "'s",
    "'",
    "ll",
    "12",
    "...",
    "कि",
    "é",
    "\U0001f600",
    "<|endoftext|>",
]
fragments = (
    st.sampled_from(FRAGMENTS) | st.sampled_from(WHITE_SPACE) | st.text(max_size=2)
)


@settings(max_examples=1_500, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.lists(fragments).map("".join), min_size=1),
    st.sampled_from([0, 200, 1 << 20]),
)
def test_word_cache_matches_uncached_encoding(texts, max_bytes):
    cache = WordCache(
        lambda words: pa.array(map(byte_level_ids, words.to_pylist()), ID_LIST_TYPE),
        TOKEN_BYTES,
        max_bytes,
    )
    for batch in (texts[:1], texts, texts[::-1]):
        sliced = pa.array(["left out", *batch])[1:]
        assert cache.encode(sliced).to_pylist() == list(map(byte_level_ids, batch))


def test_tiktoken_rank_file_and_json_model_produce_same_ids(spark, awkward_dir):
    texts = [
        row["text"]
        for row in read_rows(awkward_dir, "corpus_docs")
        if row["text"] is not None
    ]
    texts += ["".join(FRAGMENTS + WHITE_SPACE), "a" * 1_200_000, " " * 1_200_000 + "x"]
    documents_df = table(
        spark,
        "corpus_docs",
        ({"doc_id": n, "text": text} for n, text in enumerate(texts)),
    )
    tokenized_df = (
        PretrainedTokenizer(spark, "byte_bpe_50k.tiktoken")
        .tokenize(documents_df)
        .select("doc_id", "ids")
    )
    assert collect_sorted_tuples(tokenized_df) == [
        (n, [*byte_level_ids(text), 50_256]) for n, text in enumerate(texts)
    ]


def test_only_plain_byte_level_models_are_encoded_by_word():
    paths = map(model_path, (BYTE_LEVEL_MODEL, "word_bpe_49k.json"))
    assert [
        splits_before_spaces(tokenizers.Tokenizer.from_file(path)) for path in paths
    ] == [True, False]


def test_pretrained_tokenizer_reports_vocab_size_and_eos_id(spark):
    tokenizer_by_path = PretrainedTokenizer(spark, model_path(SUBWORD_MODEL))
    assert tokenizer_by_path.facts() == {
        "tokenizer": SUBWORD_MODEL,
        "vocab_size": 32_000,
        "eos_token_id": 2,
    }
    tokenizer_by_name = PretrainedTokenizer(spark, BYTE_LEVEL_MODEL)
    assert (tokenizer_by_name.vocab_size, tokenizer_by_name.eos_token_id) == (
        50_257,
        50_256,
    )
    with pytest.raises(ValueError, match="neither"):
        PretrainedTokenizer(spark, "vocab.txt")


def test_join_tokenizer_matches_broadcast_tokenizer(spark, awkward_dir):
    vocab_df = read_table(spark, awkward_dir, "vocab")
    documents_df = read_table(spark, awkward_dir, "corpus_docs")
    documents_df = documents_df.select("doc_id", "text")
    join_tokenizer = create_vocabulary_tokenizer(vocab_df, max_broadcast_pieces=100)
    assert isinstance(join_tokenizer, JoinVocabularyTokenizer)
    assert collect_sorted_tuples(
        join_tokenizer.tokenize(documents_df)
    ) == collect_sorted_tuples(
        create_vocabulary_tokenizer(vocab_df).tokenize(documents_df)
    )


def test_texts_larger_than_chunk_size_are_not_truncated(spark):
    tokenizer = create_vocabulary_tokenizer(
        table(spark, "vocab", [{"piece": "ab", "token": 7}])
    )
    n_words = CHUNK_BYTES // 2
    texts_df = spark.range(0, 4, 1, 1).selectExpr(
        "id", f"if(id = 2, NULL, repeat('ab ', id % 2 * {n_words})) AS text"
    )
    assert collect_sorted_tuples(tokenizer.count_tokens(texts_df)) == [
        (0, 1),
        (1, n_words + 1),
        (2, None),
        (3, n_words + 1),
    ]


def test_tokenizer_comparison(spark, awkward_dir):
    expected = []
    for subset, texts in read_training_texts(awkward_dir).items():
        n_chars = sum(map(len, texts.values()))
        for name, encode in (
            (SUBWORD_MODEL, subword_ids),
            (BYTE_LEVEL_MODEL, byte_level_ids),
        ):
            token_counts = [len(encode(text)) + 1 for text in texts.values()]
            n_tokens = sum(token_counts)
            n_long_docs = sum(count > 2_048 for count in token_counts)
            expected.append(
                (
                    subset,
                    name,
                    len(texts),
                    n_chars,
                    n_tokens,
                    n_chars / n_tokens,
                    n_long_docs,
                    n_tokens // 2_049,
                )
            )
    assert collect_sorted_tuples(
        corpus.compare_tokenizers(spark, awkward_dir)
    ) == sort_rows(expected)


def test_estimates_for_small_subsets_are_exact(spark, awkward_dir):
    expected = []
    for subset, texts in read_training_texts(awkward_dir).items():
        n_tokens = sum(len(subword_ids(text)) + 1 for text in texts.values())
        expected.append(
            (subset, len(texts), len("".join(texts.values()).encode()), n_tokens)
        )
    assert collect_sorted_tuples(
        corpus.estimate_corpus_tokens(spark, awkward_dir)
    ) == sorted(expected)


def test_estimates_for_large_subsets_are_within_five_percent(spark, data_root):
    texts = read_training_texts(data_root / "sf0.1")
    for subset, _, _, estimate in collect_sorted_tuples(
        corpus.estimate_corpus_tokens(spark, str(data_root / "sf0.1"))
    ):
        assert estimate == pytest.approx(
            sum(len(subword_ids(text)) + 1 for text in texts[subset].values()), rel=0.05
        )


def test_estimate_uses_small_sample_and_is_robust_to_outlier_document(spark):
    rng = random.Random(0)
    texts = ["a " * 400_000] + [
        rng.choice(["word ", "a-longer-word "]) * rng.randrange(30)
        for _ in range(30_000)
    ]
    tokenized_count = spark.sparkContext.accumulator(0)

    def encode(batch):
        tokenized_count.add(len(batch))
        return [[0] * len(text.split()) for text in batch]

    documents_df = table(
        spark,
        "corpus_docs",
        ({"doc_id": n, "subset": "s", "text": t} for n, t in enumerate(texts)),
    )
    estimate = (
        estimate_tokens(documents_df, FunctionTokenizer(encode, "words", 1, 0))
        .first()
        .estimated_tokens
    )
    assert estimate == pytest.approx(
        sum(len(text.split()) + 1 for text in texts), rel=0.05
    )
    assert tokenized_count.value < len(texts) / 10


def test_sample_size_grows_until_mixed_script_estimates_are_within_five_percent(spark):
    tokenized_count = spark.sparkContext.accumulator(0)

    def encode(batch):
        tokenized_count.add(len(batch))
        return [[0] * (40 if text.startswith("rare") else 8) for text in batch]

    text_expr = "if(id DIV 40 % 20 < 3, 'rare script', 'plain prose') AS text"
    documents_df = spark.range(40 * 40_000).selectExpr(
        "id AS doc_id", "string(id % 40) AS subset", text_expr
    )
    estimates = collect_sorted_tuples(
        estimate_tokens(documents_df, FunctionTokenizer(encode, "scripts", 1, 0))
    )
    assert [estimate for *_, estimate in estimates] == [
        pytest.approx(6_000 * 41 + 34_000 * 9, rel=0.05)
    ] * 40
    assert 40 * 3_000 < tokenized_count.value < 40 * 40_000 / 6


def test_length_quantiles_are_within_rank_error_bound(spark, awkward_dir):
    lengths = collect_sorted_tuples(
        tokens.document_offsets(spark, awkward_dir).select("subset", "n_tokens")
    )
    quantiles = collect_sorted_tuples(
        corpus.document_length_quantiles(spark, awkward_dir)
    )
    assert len(quantiles) == 4 * len(dict(lengths))
    for subset, percentile, n_docs, length in quantiles:
        subset_lengths = [n for name, n in lengths if name == subset]
        assert n_docs == len(subset_lengths) and length in subset_lengths
        assert (
            sum(n <= length for n in subset_lengths)
            >= (percentile - 0.5) / 100 * n_docs
        )
        assert (
            sum(n < length for n in subset_lengths) <= (percentile + 0.5) / 100 * n_docs
        )
