"""Detect benchmark contamination in a training corpus using BM25 retrieval and question and answer overlap checks.

Benchmark items are indexed as segments of bounded length. Each document is split into passages of twice that
length with 50% overlap, so a copied segment is fully contained in at least one passage. Each passage is a query, and
block-max WAND retrieves every segment above the threshold. Retrieval only generates candidates: an item has leaked if
the text around the passage also has enough n-gram overlap with both its question and its answer.

Documents are scanned once and never shuffled. A small index is broadcast. A large index is built by tasks as shards,
all weighted by the global benchmark statistics, and written to shared storage; each task buffers tens of megabytes
of documents and searches them against one shard at a time.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tokenloom.functions.arithmetic import as_long, div
from tokenloom.llm.bm25 import BM25Index, CollectionStatistics
from tokenloom.llm.tasks import (
    iter_chunk_slices,
    configure_executors,
    sanitize_text,
    unique_column_name,
)
from tokenloom.llm.words import (
    RollingHashes,
    Words,
    strings_to_bytes,
    interval_mask,
    enumerate_runs,
    letters_and_digits,
)
from tokenloom.operators.running import integer_buckets, running_totals
from tokenloom.scratch import new_temp_path, stage
from tokenloom.settings import require_positive
from tokenloom.sources import filesystem

# Scripts written without spaces between words, where each character is treated as a word.
UNSPACED_SCRIPTS = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)
# Bytes of document text to buffer. Each stored index shard is loaded once per buffer.
SWEEP_BYTES = 64 << 20

_LEAKS_SCHEMA = "array<struct<item_id: bigint, score: double, question_overlap: double, answer_overlap: double>>"
_SCORE_FIELDS = dict.fromkeys(
    ["score", "question_overlap", "answer_overlap"], pa.float64()
)
_LEAKS_ARROW_TYPE = pa.list_(pa.struct({"item_id": pa.int64(), **_SCORE_FIELDS}))


@dataclass(frozen=True)
class LeakSettings:
    """Indexing options and thresholds for leak detection.

    Attributes:
        term_words: n-gram size of an index term, in words.
        piece_words: maximum words per item segment. Passages are twice this length.
        min_score: retrieval threshold, as a fraction of a segment's BM25 score against itself.
        run_words: n-gram size for the overlap check. A word of an item matches if it is part of a shared n-gram.
        min_overlap: minimum fraction of words that must match, in both the question and the answer.
        answer_share: trailing fraction of words treated as the answer when an item is given as a single text.
        index_bytes: maximum bytes of item text per index shard. Does not affect the result.
    """

    term_words: int = 2
    piece_words: int = 64
    min_score: float = 0.3
    run_words: int = 3
    min_overlap: float = 0.5
    answer_share: float = 0.25
    index_bytes: int = 8 << 20

    def __post_init__(self) -> None:
        require_positive(
            term_words=self.term_words,
            run_words=self.run_words,
            index_bytes=self.index_bytes,
        )
        if self.piece_words < self.term_words:
            raise ValueError("a piece must hold at least one term")


def mark_leaks(
    documents: DataFrame, items: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Add a ``leaks`` column with the ``item_id``, ``score`` and overlaps of each item found in ``text``, sorted by id.

    ``items`` must have ``item_id`` and either ``question`` and ``answer`` or a single ``text``. Words are
    case-insensitive sequences of letters and digits, or single characters in ``UNSPACED_SCRIPTS``. Null text is treated
    as empty: an empty document has no leaks, and an empty question or answer requires no overlap. Items shorter than
    one term never match. Items are deduplicated, and an item with a null id is reported with that id and sorted last.
    An empty benchmark produces no leaks. Score and overlap thresholds are inclusive, and when multiple passages match,
    the best is reported.

    The output has one row per document row, regardless of id or length, so empty input produces no rows. An existing
    ``leaks`` column is replaced, and other columns are preserved.
    """
    return documents.withColumn("leaks", _build_leaks_column(items, settings))


def drop_leaks(
    documents: DataFrame, items: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Drop the rows in which ``mark_leaks`` finds a leak, preserving all input columns."""
    temp_col = unique_column_name(documents, "leaks")
    return (
        documents.withColumn(temp_col, _build_leaks_column(items, settings))
        .where(F.array_size(temp_col) == 0)
        .drop(temp_col)
    )


class HashedTexts(NamedTuple):
    """Word hashes for a batch of texts, with the offset of each text's ``first`` word."""

    first: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> HashedTexts:
        """Split non-null texts into words and hash them."""
        if strings_to_bytes(texts)[0].max(initial=0) >= 0xE0:
            texts = pc.replace_substring_regex(texts, UNSPACED_SCRIPTS, r" \0 ")
        words = Words(texts, letters_and_digits)
        return cls(words.first, words.hashes(ignore_case=True))


class Benchmark:
    """In-memory benchmark items: their word hashes and, once built, the BM25 index of their segments."""

    def __init__(self, items: pa.Table, settings: LeakSettings):
        self._settings = settings
        self._ids = items["item_id"].to_pylist()
        questions = items["question"].combine_chunks()
        words = HashedTexts.of(questions)
        self._question_words = np.diff(words.first)
        if "answer" in items.column_names:
            words = HashedTexts.of(
                pc.binary_join_element_wise(
                    questions, items["answer"].combine_chunks(), " "
                )
            )
        else:
            self._question_words -= (
                self._question_words * settings.answer_share
            ).astype(np.int64)
        self._first = words.first
        self._hashes = RollingHashes(words.hashes)
        self._item_of_piece, self._piece_in_item = enumerate_runs(
            -(-np.diff(words.first) // settings.piece_words)
        )
        self._index: BM25Index | None = None

    def occurrences(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the segment index and term hash of every term occurrence."""
        segment_words = self._settings.piece_words
        term_words = self._settings.term_words
        n_words = np.diff(self._first)[self._item_of_piece]
        length = np.minimum(n_words, segment_words)
        # The last segment of a long item overlaps the previous one to avoid a short trailing segment.
        start = self._first[self._item_of_piece] + np.minimum(
            self._piece_in_item * segment_words, n_words - length
        )
        segment_idx, offset = enumerate_runs(np.maximum(length - term_words + 1, 0))
        return (
            segment_idx,
            self._hashes.sliding(term_words)[start[segment_idx] + offset],
        )

    def indexed(self, global_stats: CollectionStatistics | None = None) -> Benchmark:
        """Build the index, using ``global_stats`` if these items are a shard of a larger benchmark."""
        self._index = BM25Index(*self.occurrences(), whole=global_stats)
        return self

    def leaks_in(self, words: HashedTexts) -> Iterator[tuple[int, tuple]]:
        """Yield a ``(text index, leak)`` pair for every leak in the texts."""
        hashes = RollingHashes(words.hashes)
        best_matches = {}
        for text_idx, start, item_idx, score in self._retrieve(words, hashes):
            end = start + 2 * self._settings.piece_words
            item_length = self._first[item_idx + 1] - self._first[item_idx]
            context_bounds = np.clip(
                [start - item_length, end + item_length],
                *words.first[text_idx : text_idx + 2],
            )
            overlaps = self._overlaps(item_idx, hashes, *context_bounds)
            if min(overlaps) >= self._settings.min_overlap:
                best_matches[text_idx, item_idx] = max(
                    (score, *overlaps), best_matches.get((text_idx, item_idx), ())
                )
        return (
            (text_idx, (self._ids[item_idx], *scores))
            for (text_idx, item_idx), scores in best_matches.items()
        )

    def _retrieve(
        self, words: HashedTexts, hashes: RollingHashes
    ) -> Iterator[tuple[int, int, int, float]]:
        """Yield the text index, passage start offset, item index and score of every BM25 hit."""
        stride = self._settings.piece_words
        term_words = self._settings.term_words
        position, terms = self._index.term_numbers(hashes.sliding(term_words))
        text_idx = np.searchsorted(words.first, position, "right") - 1
        in_bounds = position + term_words <= words.first[text_idx + 1]
        position = position[in_bounds]
        terms = terms[in_bounds]
        text_start = words.first[text_idx[in_bounds]]
        start = position - (position - text_start) % stride
        in_overlap = start > text_start
        passages = np.append(start, start[in_overlap] - stride)
        terms = np.append(terms, terms[in_overlap])
        for passage, segment_idx, score in self._index.search(
            passages, terms, self._settings.min_score
        ):
            yield np.searchsorted(
                words.first, passage, "right"
            ) - 1, passage, self._item_of_piece[segment_idx], score

    def _overlaps(
        self, item_idx: int, hashes: RollingHashes, start: int, end: int
    ) -> tuple[float, float]:
        """Return the fractions of an item's question and answer matched by the words from ``start`` to ``end``."""
        item_start = self._first[item_idx]
        n_words = self._first[item_idx + 1] - self._first[item_idx]
        ngram_size = min(self._settings.run_words, n_words)
        item_pos = item_start + np.arange(n_words - ngram_size + 1)
        text_pos = np.arange(start, end - ngram_size + 1)
        matches = np.flatnonzero(
            np.isin(
                self._hashes.between(item_pos, item_pos + ngram_size),
                hashes.between(text_pos, text_pos + ngram_size),
            )
        )
        question, answer = np.split(
            interval_mask(matches, matches + ngram_size, n_words),
            [self._question_words[item_idx]],
        )
        if 0 < len(answer) < ngram_size:
            # Match a short answer separately: it forms no full n-gram and may not directly follow its question.
            text_pos = np.arange(start, end - len(answer) + 1)
            answer_bounds = item_start + np.array([len(question), n_words])
            answer |= self._hashes.between(answer_bounds[:1], answer_bounds[1:])[
                0
            ] in hashes.between(text_pos, text_pos + len(answer))
        return tuple(
            float(mask.mean()) if len(mask) else 1.0 for mask in (question, answer)
        )


def _build_leaks_column(items: DataFrame, settings: LeakSettings) -> Column:
    spark = items.sparkSession
    has_qa_columns = {"question", "answer"} <= set(items.columns)
    configure_executors(spark)
    source_cols = (
        {"question": "question", "answer": "answer"}
        if has_qa_columns
        else {"question": "text"}
    )
    text_cols = {name: sanitize_text(source) for name, source in source_cols.items()}
    items = (
        items.withColumns({"item_id": as_long("item_id"), **text_cols})
        .select("item_id", *text_cols)
        .distinct()
    )
    n_bytes = sum(map(F.octet_length, text_cols), F.lit(8))
    if items.agg(F.zeroifnull(F.sum(n_bytes))).first()[0] <= settings.index_bytes:
        benchmark = spark.sparkContext.broadcast(
            Benchmark(items.toArrow(), settings).indexed()
        )
        return _search_index_parts(lambda: [benchmark.value], sweep_bytes=0)

    keyed = stage(items.withColumn("key", F.xxhash64(*items.columns)))
    with_offsets = running_totals(
        keyed,
        group=[],
        order=["key"],
        buckets=integer_buckets("key"),
        before={"offset": n_bytes},
    )
    sharded_items = stage(
        with_offsets.select(
            *items.columns, div("offset", settings.index_bytes).alias("part")
        )
    )
    paths = _write_index_parts(sharded_items, settings)
    return _search_index_parts(lambda: map(_load_index_part, paths), SWEEP_BYTES)


def _write_index_parts(items: DataFrame, settings: LeakSettings) -> list[str]:
    """Aggregate global term statistics, use them to write one index shard per ``part``, and return the paths."""
    index_dir = new_temp_path(items.sparkSession, "benchmark")

    def count_terms(shard: pa.Table) -> pa.Table:
        stats = CollectionStatistics.of(*Benchmark(shard, settings).occurrences())
        is_first = np.arange(len(stats.terms)) == 0
        totals = {
            "n_entries": is_first * stats.n_entries,
            "total_length": is_first * stats.total_length,
        }
        shard_ids = np.full(len(stats.terms), shard["part"][0].as_py())
        return pa.table(
            {"part": shard_ids, "term": stats.terms, "holders": stats.holders, **totals}
        )

    counts_schema = "part bigint, term bigint, holders bigint, n_entries bigint, total_length bigint"
    counts = stage(items.groupBy("part").applyInArrow(count_terms, counts_schema))
    n_entries, total_length = counts.agg(
        F.zeroifnull(F.sum("n_entries")), F.zeroifnull(F.sum("total_length"))
    ).first()
    # A term has at most one row per shard, regardless of its frequency.
    doc_freqs = counts.select(
        "part",
        "term",
        F.sum("holders").over(Window.partitionBy("term")).alias("holders"),
    )

    def write_shard(shard: pa.Table, shard_terms: pa.Table) -> pa.Table:
        shard_terms = shard_terms.sort_by("term")
        path = f"{index_dir}/part-{shard['part'][0]}"
        global_stats = CollectionStatistics(
            n_entries,
            total_length,
            shard_terms["term"].to_numpy(),
            shard_terms["holders"].to_numpy(),
        )
        filesystem.write_bytes(
            path, pickle.dumps(Benchmark(shard, settings).indexed(global_stats))
        )
        return pa.table({"path": [path]})

    shard_paths = (
        items.groupBy("part")
        .cogroup(doc_freqs.groupBy("part"))
        .applyInArrow(write_shard, "path string")
    )
    return [row.path for row in shard_paths.collect()]


def _load_index_part(path: str) -> Benchmark:
    with filesystem.open_file(path) as file:
        return pickle.loads(file.read_buffer())


def _search_index_parts(
    load_shards: Callable[[], Iterable[Benchmark]], sweep_bytes: int
) -> Column:
    """Find the leaks in each ``text``. Texts are split into words once and buffered until they reach ``sweep_bytes``."""

    @F.arrow_udf(_LEAKS_SCHEMA)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        buffer, n_bytes = [], 0
        for texts in (
            batch[chunk] for batch in batches for chunk in iter_chunk_slices(batch)
        ):
            buffer.append(HashedTexts.of(texts))
            if (n_bytes := n_bytes + texts.nbytes) >= sweep_bytes:
                yield from _search_chunks(buffer, load_shards())
                buffer, n_bytes = [], 0
        yield from _search_chunks(buffer, load_shards() if buffer else ())

    return search(sanitize_text("text"))


def _search_chunks(
    chunks: list[HashedTexts], shards: Iterable[Benchmark]
) -> Iterator[pa.Array]:
    leaks_by_chunk = [[[] for _ in chunk.first[1:]] for chunk in chunks]
    for shard in shards:
        for chunk, chunk_leaks in zip(chunks, leaks_by_chunk, strict=True):
            for text_idx, leak in shard.leaks_in(chunk):
                chunk_leaks[text_idx].append(leak)
    for chunk_leaks in leaks_by_chunk:
        yield pa.array(
            [
                sorted(leaks, key=lambda leak: (leak[0] is None, leak))
                for leaks in chunk_leaks
            ],
            _LEAKS_ARROW_TYPE,
        )
