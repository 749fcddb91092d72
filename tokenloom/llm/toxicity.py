"""Toxicity classification with multiple-instance learning: sentence scores are learned from document labels.

A sentence's log-odds are linear in its hashed word and byte n-gram features. A document is toxic if any of
its sentences is, so its probability is their noisy-or, and training maximizes the resulting likelihood of the
document labels. The same sentence scores then locate the toxic spans in a document.

Weights are non-negative and a sentence with no weighted feature has probability 0. Benign text of any length
therefore neither lowers nor raises the score; a constant leak term covers labels that no sentence explains.

Sentence probabilities are capped below 1, since an annotator may miss a toxic sentence. Otherwise the most
common insults would explain all labels, and those that only co-occur with them would never be learned.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tokenloom.functions.arithmetic import as_long
from tokenloom.llm.tasks import (
    apply_to_texts,
    iter_chunk_slices,
    build_struct_lists,
    sanitize_text,
    with_struct_fields,
)
from tokenloom.llm.words import (
    RollingHashes,
    Words,
    strings_to_bytes,
    enumerate_runs,
    letters_and_digits,
    lengths_to_offsets,
)
from tokenloom.scratch import temporarily_staged
from tokenloom.settings import require_positive
from tokenloom.sources import filesystem

logger = logging.getLogger(__name__)

THRESHOLD = 0.5

# Full stop, exclamation mark, question mark, line feed, danda and ideographic full stop.
SENTENCE_ENDS = (".", "!", "?", "\n", "।", "。")
NGRAM_BYTES = (4, 5, 6)
FEATURE_BITS = 22

_BASELINE_LOG_ODDS = -7.0
# Probability that a definitely toxic sentence gets its document labelled toxic.
_DETECTION_RATE = 0.8
# G-test threshold, reached by chance by about one in 50,000 unrelated features.
_MIN_EVIDENCE = 18.0
# With few labels no feature passes the G-test, so this many top features are exempt if no clean example has them.
_MIN_FEATURES = 256
# Training runs on the Spark driver, so text and feature buckets are processed in small batches to limit memory.
_FIT_CHUNK_BYTES = 128 << 10
_BUCKETS_PER_BLOCK = 1 << 16
_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)
_PREDICTION_SCHEMA = "struct<score: double, predicted: int, offending: array<struct<start: int, end: int, score: double>>>"


@dataclass(frozen=True)
class TrainingSettings:
    """Sample limits and training hyperparameters. Documents are sampled by a hash of their ids.

    Attributes:
        max_documents, max_bytes: maximum number of documents and bytes of text per class. The byte limit may be
            exceeded by one document.
        max_features: maximum number of features to select, ranked by association with toxic documents.
        penalty: L2 regularization strength; each weight adds ``penalty * weight**2 / 2`` to the loss.
        n_steps: number of gradient descent steps.
    """

    max_documents: int = 4_000
    max_bytes: int = 12 << 20
    max_features: int = 16_384
    penalty: float = 0.1
    n_steps: int = 400

    def __post_init__(self) -> None:
        require_positive(
            max_documents=self.max_documents,
            max_bytes=self.max_bytes,
            n_steps=self.n_steps,
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A trained model: the sorted hashes of its ``features``, their ``weights`` and the baseline hazard ``leak``."""

    features: np.ndarray
    weights: np.ndarray
    leak: float

    def save(self, path: str) -> None:
        """Write the model as a small JSON file."""
        params = {
            "features": self.features.tolist(),
            "weights": self.weights.tolist(),
            "leak": self.leak,
        }
        filesystem.write_json(path, params)

    @classmethod
    def load(cls, path: str) -> ToxicityModel:
        """Load a saved model so it can be applied to another corpus."""
        if (params := filesystem.read_json(path)) is None:
            raise FileNotFoundError(f"no toxicity model at {path}")
        return cls(
            np.array(params["features"], np.int64),
            np.array(params["weights"]),
            params["leak"],
        )

    def judge(self, texts: pa.Array) -> pa.StructArray:
        """Return the score, predicted label and toxic sentence spans for each text."""
        sentences = _Sentences(texts)
        sentence_idx, feature_idx = sentences.occurrences(self.features)
        candidates, sentence_idx = np.unique(sentence_idx, return_inverse=True)
        sentence_scores = _sentence_probabilities(
            np.bincount(sentence_idx, self.weights[feature_idx])
        )
        text_idx = sentences.text_of(candidates)
        scores = -np.expm1(
            -self.leak - _noisy_or_hazards(sentence_scores, text_idx, len(texts))
        )

        max_scores = np.zeros(len(texts))
        np.maximum.at(max_scores, text_idx, sentence_scores)
        is_offending = (scores[text_idx] >= THRESHOLD) & (
            (sentence_scores >= THRESHOLD) | (sentence_scores == max_scores[text_idx])
        )
        start, end = sentences.code_points(candidates[is_offending])
        offending = build_struct_lists(
            text_idx[is_offending],
            len(texts),
            start=start,
            end=end,
            score=sentence_scores[is_offending],
        )
        predicted = (scores >= THRESHOLD).astype(np.int32)
        return pa.StructArray.from_arrays(
            [scores, predicted, offending], ["score", "predicted", "offending"]
        )


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    settings: TrainingSettings = TrainingSettings(),
) -> ToxicityModel:
    """Fit a model to the ``text`` of a bounded sample of the documents whose ``toxic`` label is 0 or 1.

    Labels with a null id or value are ignored, and conflicting labels resolve to 1. Texts are deduplicated within
    each class, and null text is treated as empty. A few toxic examples are enough to learn the insults they contain;
    with none, the model predicts nothing as toxic and a warning is logged. If the sample limits are reached, scores
    are calibrated to the class balance of the sample rather than that of the corpus.
    """
    model = _train_model(_sample_training_data(documents, labels, settings), settings)
    pa.default_memory_pool().release_unused()
    return model


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 if the score is at least 0.5) and the ``offending`` sentences.

    For a document predicted toxic, ``offending`` lists the sentences scoring at least 0.5 or, if there are none,
    those tied for the highest score. Each has a ``start`` and exclusive ``end`` in code points and its own ``score``.
    Scoring depends only on the full ``text``, so duplicate rows and null ids get no special handling. Null or empty
    text is scored from the leak term alone, which is below 0.5. Empty input returns no rows. The added columns
    overwrite existing columns of the same name; all other columns are preserved.
    """
    return with_struct_fields(documents, _prediction_column(documents, model))


def drop_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the rows for which ``score_toxicity`` predicts 0, preserving all input columns."""
    return documents.where(_prediction_column(documents, model).predicted == 0)


class _Sentences:
    """Sentence boundaries and hashed word features for a batch of texts. Sentence indices span the whole batch."""

    def __init__(self, texts: pa.Array):
        self._words = Words(texts, letters_and_digits)
        encoded = self._words.spaced.dictionary_encode()
        self._codes = encoded.indices.to_numpy()
        lowercased = pc.utf8_lower(encoded.dictionary)
        data, offsets = strings_to_bytes(pc.utf8_replace_slice(lowercased, 0, 0, " "))

        hashes = RollingHashes(data.astype(np.uint64))
        lengths = np.diff(offsets)
        whole_word_codes = np.flatnonzero(~np.isin(lengths, NGRAM_BYTES))
        word_codes = [whole_word_codes]
        features = [
            hashes.between(offsets[whole_word_codes], offsets[whole_word_codes + 1])
        ]
        word_idx, byte_idx = enumerate_runs(lengths)
        remaining_bytes = lengths[word_idx] - byte_idx
        for length in NGRAM_BYTES:
            starts = np.flatnonzero(remaining_bytes >= length)
            word_codes.append(word_idx[starts])
            features.append(hashes.sliding(length)[starts])
        self._code_of_feature = np.concatenate(word_codes)
        self._features = np.concatenate(features)

    def features_by_text(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (text index, feature bucket) pairs as two arrays."""
        pairs = _distinct(
            np.repeat(np.arange(len(self._words.counts)), self._words.counts) << 32
            | self._codes
        )
        pair_idx, buckets = _join_on_codes(
            pairs & 0xFFFFFFFF, self._code_of_feature, _hash_to_buckets(self._features)
        )
        return np.divmod(
            _distinct(pairs[pair_idx] >> 32 << FEATURE_BITS | buckets),
            1 << FEATURE_BITS,
        )

    def features_in(self, bucket_mask: np.ndarray) -> np.ndarray:
        """Return the feature hashes in the selected buckets, repeated once per occurrence."""
        is_selected = bucket_mask[_hash_to_buckets(self._features)]
        return np.repeat(
            self._features[is_selected],
            np.bincount(self._codes)[self._code_of_feature[is_selected]],
        )

    def occurrences(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sentence index and feature index of every occurrence of ``features``, which must be sorted."""
        bucket_mask = np.zeros(1 << FEATURE_BITS, bool)
        bucket_mask[_hash_to_buckets(features)] = True
        matches = np.flatnonzero(bucket_mask[_hash_to_buckets(self._features)])
        matches = matches[np.isin(self._features[matches], features)]
        feature_idx = np.searchsorted(features, self._features[matches])
        word_idx, feature_idx = _join_on_codes(
            self._codes, self._code_of_feature[matches], feature_idx
        )
        return (
            np.searchsorted(self._ends, self._words.starts[word_idx], "right"),
            feature_idx,
        )

    def text_of(self, sentence_idx: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each sentence."""
        return np.searchsorted(self._words.text_offsets, self._ends[sentence_idx]) - 1

    def code_points(self, sentence_idx: np.ndarray) -> np.ndarray:
        """Return each sentence's span from first word to last, as code point offsets within its text."""
        words = self._words
        ends = np.append(0, self._ends)
        start_word, stop_word = np.searchsorted(
            words.starts, [ends[sentence_idx], ends[sentence_idx + 1]]
        )
        offsets = np.stack(
            [
                words.starts[start_word],
                words.ends[stop_word - 1],
                words.text_offsets[self.text_of(sentence_idx)],
            ]
        )
        offsets -= np.searchsorted(np.flatnonzero(words.data & 0xC0 == 0x80), offsets)
        return (offsets[:2] - offsets[2]).astype(np.int32)

    @cached_property
    def _ends(self) -> np.ndarray:
        """Exclusive end byte offset of each sentence. Every text ends in a line feed, so no sentence spans texts."""
        data = self._words.data
        is_end = np.zeros(len(data) + 1, bool)
        for delimiter in map(str.encode, SENTENCE_ENDS):
            matches = np.flatnonzero(data == delimiter[0])
            for offset, byte in enumerate(delimiter):
                matches = matches[data[matches + offset] == byte]
            is_end[matches + len(delimiter)] = True
        return np.flatnonzero(is_end)


def _prediction_column(documents: DataFrame, model: ToxicityModel) -> Column:
    return apply_to_texts(
        documents.sparkSession, model.judge, _PREDICTION_SCHEMA, "text"
    )


def _sample_training_data(
    documents: DataFrame, labels: DataFrame, settings: TrainingSettings
) -> pa.Table:
    doc_id = as_long("doc_id").alias("doc_id")
    sample_key = F.xxhash64("doc_id")
    valid_labels = labels.select(doc_id, as_long("toxic").alias("toxic")).where(
        "doc_id IS NOT NULL AND toxic IN (0, 1)"
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    clean, toxic = (
        valid_labels.where(f"toxic = {label}")
        .orderBy(sample_key)
        .limit(settings.max_documents)
        for label in (0, 1)
    )
    sampled_docs = documents.select(doc_id, sanitize_text("text").alias("text")).join(
        F.broadcast(clean.union(toxic)), "doc_id"
    )
    deduplicated = (
        sampled_docs.groupBy("toxic", "text")
        .agg(F.min(sample_key).alias("draw"))
        .withColumn("text_id", F.xxhash64("text"))
    )
    preceding_rows = (
        Window.partitionBy("toxic")
        .orderBy("draw", "text_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = F.zeroifnull(F.sum(F.octet_length("text")).over(preceding_rows)).alias(
        "offset"
    )
    with temporarily_staged(
        deduplicated
    ) as texts:  # Only the text lengths are needed to apply the byte limit.
        within_limit = texts.select("toxic", "text_id", offset).where(
            F.col("offset") < settings.max_bytes
        )
        sample = texts.join(F.broadcast(within_limit), ["toxic", "text_id"]).toArrow()
    return sample.sort_by(
        [("toxic", "ascending"), ("offset", "ascending"), ("draw", "ascending")]
    )


def _train_model(sample: pa.Table, settings: TrainingSettings) -> ToxicityModel:
    pa.default_memory_pool().release_unused()  # Free the copies left over from collecting and sorting the sample.
    texts = sample["text"]
    is_toxic = sample["toxic"].to_numpy().astype(bool)
    features = _select_toxic_features(texts, is_toxic, settings.max_features)

    bag_chunks, n_sentences = [], 0
    for chunk_start, sentences in _iter_sentence_chunks(texts):
        sentence_idx, feature_idx = sentences.occurrences(features)
        candidates, sentence_idx = np.unique(sentence_idx, return_inverse=True)
        bag_chunks.append(
            (
                n_sentences + sentence_idx,
                feature_idx,
                chunk_start + sentences.text_of(candidates),
            )
        )
        n_sentences += len(candidates)
    weights, leak = _fit_weights(
        SentenceBags(*map(np.concatenate, zip(*bag_chunks, strict=True)), is_toxic),
        len(features),
        settings,
    )
    if not weights.any():
        logger.warning(
            "%d toxic examples taught the model nothing, so it will find nothing toxic",
            is_toxic.sum(),
        )
    return ToxicityModel(features[weights > 0], weights[weights > 0], leak)


def _iter_sentence_chunks(texts: pa.ChunkedArray) -> Iterator[tuple[int, _Sentences]]:
    return (
        (chunk.start, _Sentences(texts[chunk].combine_chunks()))
        for chunk in iter_chunk_slices(texts, _FIT_CHUNK_BYTES)
    )


def _select_top_buckets(
    texts: pa.ChunkedArray, is_toxic: np.ndarray, max_features: int
) -> np.ndarray:
    """Return the buckets with the highest G statistic, breaking ties by lowest bucket index."""
    doc_freqs = np.zeros((2, 1 << FEATURE_BITS), np.min_scalar_type(len(is_toxic)))
    for chunk_start, sentences in _iter_sentence_chunks(texts):
        text_idx, buckets = sentences.features_by_text()
        np.add.at(
            doc_freqs.reshape(-1),
            is_toxic[chunk_start + text_idx] * (1 << FEATURE_BITS) + buckets,
            doc_freqs.dtype.type(1),
        )

    class_priors = (doc_freqs.sum(axis=1, keepdims=True) + 1) / (doc_freqs.sum() + 2)
    top_buckets = np.empty(0, np.int64)
    g_stats = np.empty(0)
    for block_start in range(0, 1 << FEATURE_BITS, _BUCKETS_PER_BLOCK):
        candidates = block_start + np.flatnonzero(
            doc_freqs[1, block_start : block_start + _BUCKETS_PER_BLOCK]
        )
        counts = doc_freqs[:, candidates].astype(np.int64)
        ratios = counts / (class_priors * counts.sum(axis=0))
        block_g_stats = (
            2
            * (counts * np.log(np.maximum(ratios, 1e-9))).sum(axis=0)
            * (ratios[1] > 2 * ratios[0])
        )
        top_buckets = np.append(top_buckets, candidates)
        g_stats = np.append(g_stats, block_g_stats)
        top_idx = np.argsort(-g_stats, kind="stable")[:max_features]
        top_buckets = top_buckets[top_idx]
        g_stats = g_stats[top_idx]
    thresholds = np.where(
        (np.arange(len(top_buckets)) < _MIN_FEATURES)
        & (doc_freqs[0, top_buckets] == 0),
        0,
        _MIN_EVIDENCE,
    )
    return top_buckets[g_stats > thresholds]


def _select_toxic_features(
    texts: pa.ChunkedArray, is_toxic: np.ndarray, max_features: int
) -> np.ndarray:
    """Return the features that are strongly overrepresented in toxic documents, given their share of the text."""
    bucket_mask = np.zeros(1 << FEATURE_BITS, bool)
    bucket_mask[_select_top_buckets(texts, is_toxic, max_features)] = True

    # Resolve bucket collisions by keeping the most frequent feature, which is the one driving the bucket's score.
    feature_chunks = [
        sentences.features_in(bucket_mask)
        for _, sentences in _iter_sentence_chunks(texts.filter(is_toxic))
    ]
    features, frequencies = np.unique(
        np.concatenate(feature_chunks), return_counts=True
    )
    features = features[np.argsort(-frequencies, kind="stable")]
    return np.sort(
        features[np.unique(_hash_to_buckets(features), return_index=True)[1]]
    )


class SentenceBags(NamedTuple):
    """Labelled texts as bags of sentences: sentence and feature indices per occurrence, text index per sentence."""

    sentence: np.ndarray
    feature: np.ndarray
    text_of_sentence: np.ndarray
    toxic: np.ndarray

    def hazards_and_gradient(
        self, weights: np.ndarray, leak: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hazard of each text and the gradient of the labels' negative log-likelihood."""
        weight_sums = np.bincount(
            self.sentence, weights[self.feature], len(self.text_of_sentence)
        )
        probs = _sentence_probabilities(weight_sums)
        hazards = leak + _noisy_or_hazards(
            probs, self.text_of_sentence, len(self.toxic)
        )
        grad_hazards = np.where(self.toxic, np.exp(-hazards) / np.expm1(-hazards), 1)
        grad_probs = grad_hazards[self.text_of_sentence] / (1 - probs)
        grad_weight_sums = (
            grad_probs
            * (_DETECTION_RATE - probs)
            / (1 + np.exp(-_BASELINE_LOG_ODDS - weight_sums))
        )
        return hazards, np.bincount(
            self.feature, grad_weight_sums[self.sentence], len(weights)
        )


def _fit_weights(
    bags: SentenceBags, n_features: int, settings: TrainingSettings
) -> tuple[np.ndarray, float]:
    """Fit the weights with projected Adam, re-estimating the leak from the toxic documents they do not explain."""
    weights = np.full(n_features, 0.1)
    first_moment = np.zeros(n_features)
    second_moment = np.zeros(n_features)
    leak, is_toxic = 0.01, bags.toxic
    for step in range(1, settings.n_steps + 1):
        hazards, gradient = bags.hazards_and_gradient(weights, leak)
        gradient = gradient + settings.penalty * weights
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        update = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        weights = np.maximum(weights - 0.2 * (1 - step / settings.n_steps) * update, 0)
        unexplained = (leak / -np.expm1(-hazards[is_toxic])).sum()
        leak = min((unexplained + 0.5) / (len(is_toxic) + 50), 0.5)
    return weights, float(leak)


def _sentence_probabilities(weight_sums: np.ndarray) -> np.ndarray:
    """Convert each sentence's summed feature weights to the probability that it makes its document toxic."""
    return -_DETECTION_RATE * np.expm1(
        np.logaddexp(0, _BASELINE_LOG_ODDS)
        - np.logaddexp(0, _BASELINE_LOG_ODDS + weight_sums)
    )


def _noisy_or_hazards(
    probs: np.ndarray, text_idx: np.ndarray, n_texts: int
) -> np.ndarray:
    """Return each text's noisy-or hazard: the negative log-probability that no sentence makes it toxic."""
    return -np.bincount(text_idx, np.log1p(-probs), n_texts)


def _hash_to_buckets(features: np.ndarray) -> np.ndarray:
    return (
        features.view(np.uint64) * _HASH_MULTIPLIER >> np.uint64(64 - FEATURE_BITS)
    ).view(np.int64)


def _join_on_codes(
    codes: np.ndarray, value_codes: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Inner join ``codes`` to ``value_codes``, returning the index into ``codes`` and the value for each match."""
    n_values = np.bincount(value_codes, minlength=codes.max(initial=0) + 1)
    code_idx, match_idx = enumerate_runs(n_values[codes])
    return (
        code_idx,
        values[np.argsort(value_codes, kind="stable")][
            lengths_to_offsets(n_values)[codes[code_idx]] + match_idx
        ],
    )


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.diff(values, prepend=-1) != 0]
