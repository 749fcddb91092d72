"""Tests for sentence-level toxicity scores learned from document-level labels."""

from __future__ import annotations

import math
import shutil
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.helpers import read_rows, collect_sorted_tuples
from tests.llm.corpora import documents, generate_text, with_conflicting_columns
from tokenloom.llm import queries
from tokenloom.llm.toxicity import (
    SentenceBags,
    ToxicityModel,
    TrainingSettings,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from tokenloom.sources.tables import create_literal_df

# Made-up words that stand in for real insults.
INSULTS = ("snorgle", "blathwick", "grümpus")


def labels_table(spark, pairs):
    rows = [{"doc_id": doc_id, "toxic": toxic} for doc_id, toxic in pairs]
    return create_literal_df(spark, rows, "doc_id bigint, toxic int")


def generate_document(seed, insult=""):
    sentences = [generate_text((seed, i), 8, vocabulary=300) for i in range(6)]
    sentences[seed % 6] += f" {insult}"
    return ". ".join(sentences)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_document(n, INSULTS[n % 3] if n % 4 == 0 else ""))
        for n in range(400)
    ] + [(400, None), (None, "w1")]
    pairs = [(n, int(n % 4 == 0)) for n in range(400)] + [
        (0, 0),
        (1, 0),
        (2, None),
        (None, 1),
        (400, 0),
        (999, 1),
    ]
    labels_df = with_conflicting_columns(labels_table(spark, pairs), "text")
    return train_toxicity(
        with_conflicting_columns(documents(spark, rows + rows[:9]), "toxic"),
        labels_df,
        TrainingSettings(250),
    )


def test_toxic_spans_use_code_point_offsets(spark, model):
    text = "Ünï w1 😀 w2.\nW3 SNORGLE w4! w5 w6। w7 “grümpus” w8"
    row = (
        score_toxicity(documents(spark, [(1, "é w1"), (2, text)]).coalesce(1), model)
        .where("doc_id = 2")
        .first()
    )
    assert [text[span.start : span.end] for span in row.offending] == [
        "W3 SNORGLE w4",
        "w7 “grümpus” w8",
    ]
    clean_prob = math.exp(-model.leak) * math.prod(
        1 - span.score for span in row.offending
    )
    assert row.predicted == 1 and 1 - row.score == pytest.approx(clean_prob, rel=0.01)


def test_learns_insult_that_only_cooccurs_with_another(spark):
    def make_text(n):
        return (
            generate_document(n)
            if n % 4
            else f"{generate_document(n, 'snorgle')}. {generate_document(n + 1_000, '' if n % 8 else 'blathwick')}"
        )

    rows = [(n, make_text(n)) for n in range(400)]
    pairs = [(n, int(n % 4 == 0)) for n in range(400)]
    model = train_toxicity(documents(spark, rows), labels_table(spark, pairs))
    predictions = model.judge(
        pa.array(
            [
                generate_document(500, "snorgle"),
                generate_document(501, "blathwick"),
                generate_document(502),
            ]
        )
    )
    assert predictions.field("predicted").to_pylist() == [1, 1, 0]


def test_scores_and_filters_edge_case_rows(spark, model):
    long_text = ". ".join(
        generate_text(seed, 8, vocabulary=300) for seed in range(30_000)
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "...\n"),
        (4, long_text),
        (5, f"{long_text} blathwick"),
        (None, "snorgle"),
        (3, "...\n"),
    ]
    df = with_conflicting_columns(documents(spark, rows), "score")
    scored = score_toxicity(df, model).collect()
    assert [row.predicted for row in scored] == [0, 0, 0, 0, 1, 1, 0]
    assert all(
        0 < row.score <= 1 and len(row.offending) == row.predicted for row in scored
    )
    assert drop_toxic(df, model).collect() == df.where("doc_id < 5").collect()


def test_save_and_load_preserve_predictions(model, tmp_path):
    model.save(f"{tmp_path}/model.json")
    texts = pa.array([generate_document(1, "snorgle"), generate_document(2)])
    assert ToxicityModel.load(f"{tmp_path}/model.json").judge(texts) == model.judge(
        texts
    )


def test_empty_tables(spark, model, caplog):
    assert score_toxicity(documents(spark, []), model).collect() == []
    untrained_model = train_toxicity(documents(spark, []), labels_table(spark, []))
    assert (
        score_toxicity(documents(spark, [(1, "snorgle")]), untrained_model)
        .first()
        .predicted
        == 0
    )
    assert "taught the model nothing" in caplog.text


def test_hazards_and_gradient_match_reference_noisy_or_and_finite_differences():
    docs = [[[0, 1], [2]], [[1, 1, 3]], [], [[2], [0, 3], [3]], [[0]]]
    labels = [True, False, True, True, False]

    def predict_proba(weights):
        baseline_prob = 1 / (1 + math.exp(7))
        for sentences in docs:
            sentence_probs = (
                1 / (1 + math.exp(7 - sum(weights[features]))) for features in sentences
            )
            yield 1 - math.exp(-0.02) * math.prod(
                1 - 0.8 * (p - baseline_prob) / (1 - baseline_prob)
                for p in sentence_probs
            )

    def loss(weights):
        return -sum(
            math.log(p if label else 1 - p)
            for p, label in zip(predict_proba(weights), labels, strict=True)
        )

    doc_indices, sentences = zip(
        *((n, sentence) for n, doc in enumerate(docs) for sentence in doc), strict=True
    )
    occurrences = np.array(
        [(n, feature) for n, sentence in enumerate(sentences) for feature in sentence]
    ).T
    weights = np.array([3.0, 2.5, 0.2, 4.0])
    hazards, gradient = SentenceBags(
        *occurrences, np.array(doc_indices), np.array(labels)
    ).hazards_and_gradient(weights, 0.02)
    assert -np.expm1(-hazards) == pytest.approx(list(predict_proba(weights)))
    numerical_gradient = [
        (loss(weights + step) - loss(weights - step)) / 2e-5
        for step in 1e-5 * np.eye(4)
    ]
    assert gradient == pytest.approx(numerical_gradient, rel=1e-5)


def test_reports_all_sentences_tied_for_highest_score(model):
    def predict_scaled(scale):
        scaled_model = ToxicityModel(model.features, model.weights * scale, model.leak)
        return scaled_model.judge(pa.array(["snorgle. " * 4]))[0].as_py()

    spans = next(
        row for row in map(predict_scaled, np.linspace(0.1, 1, 90)) if row["predicted"]
    )["offending"]
    assert [span["start"] for span in spans] == [0, 9, 18, 27] and spans[0][
        "score"
    ] < 0.5


def test_learns_from_few_labels_without_holdout_leakage(spark, data_root, tmp_path):
    labels = {
        row["doc_id"]: row["toxic"]
        for row in read_rows(data_root / "sf0.001", "labels")
    }
    scores = dict(
        collect_sorted_tuples(
            queries.toxicity_scores(spark, str(data_root / "sf0.001")).select(
                "doc_id", "score"
            )
        )
    )
    clean, toxic = (
        np.array([scores[doc_id] for doc_id in labels if labels[doc_id] == label])
        for label in (0, 1)
    )
    assert (
        (toxic[:, None] > clean).mean() > 0.9
        and (toxic >= 0.5).mean() > 0.8
        and (clean >= 0.5).mean() < 0.05
    )

    flipped_labels = [
        label ^ (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, label in labels.items()
    ]
    pq.write_table(
        pa.table({"doc_id": list(labels), "toxic": flipped_labels}),
        tmp_path / "labels.parquet",
    )
    shutil.copy(data_root / "sf0.001/documents.parquet", tmp_path)
    assert (
        dict(
            collect_sorted_tuples(
                queries.toxicity_scores(spark, str(tmp_path)).select("doc_id", "score")
            )
        )
        == scores
    )


def test_query_precision_and_recall_on_holdout_set(spark, data_root):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_rows(data_root / "sf0.1", "labels")
    }
    result = queries.toxicity_scores(spark, str(data_root / "sf0.1")).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in result
    )
    outcomes = [
        (labels[row.doc_id], row.predicted)
        for row in result
        if row.held_out and row.doc_id in labels
    ]
    true_pos, false_neg, false_pos = (
        outcomes.count(outcome) for outcome in ((1, 1), (1, 0), (0, 1))
    )
    assert (
        true_pos / (true_pos + false_neg) > 0.8
        and true_pos / (true_pos + false_pos) > 0.95
    )


def test_training_memory_is_bounded_for_large_vocabulary(spark):
    rows = [
        (n, f"{generate_text(n, 400, vocabulary=10**6)}. {INSULTS[0] * (n % 2)}")
        for n in range(400)
    ]
    docs_df = documents(spark, rows)
    labels_df = labels_table(spark, [(n, n % 2) for n in range(400)])
    tracemalloc.start()
    try:
        trained_model = train_toxicity(docs_df, labels_df)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert trained_model.judge(pa.array(["w1", INSULTS[0]])).field(
        "predicted"
    ).to_pylist() == [0, 1]
    assert peak_bytes < 48 << 20
