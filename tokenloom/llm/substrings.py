"""Exact substring deduplication: remove long word spans found in an earlier document, using an FM-index per shard.

Querying every shard with every document would take quadratic time, so data is sharded by content.
A window's anchor (minimizer) is the minimum hash of its word n-grams, so equal windows have equal anchors.
Documents are split into passages of consecutive windows sharing an anchor, which determines the only shard
that can contain a match. Each shard indexes its passages and queries the index for their matching
statistics; matches at least one window long are the intervals to remove.

Three optimizations keep shards small. Passages whose anchor occurs in only one document are filtered out.
Duplicate passages are identified by hash, and only the first and last occurrences are searched; those in between
reuse the result of the last. Passages with a hot anchor are split into single windows, each its own anchor.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenloom.functions.arithmetic import as_long, div
from tokenloom.llm.fm_index import FMIndex
from tokenloom.llm.repeated_rows import RepeatedRows, split_likely_matches
from tokenloom.llm.tasks import (
    Columns,
    apply_to_texts,
    map_shards,
    map_texts,
    build_struct_lists,
    unique_column_name,
    with_struct_fields,
)
from tokenloom.llm.words import (
    RollingHashes,
    Words,
    strings_to_bytes,
    interval_mask,
    enumerate_runs,
    lengths_to_offsets,
    bytes_to_strings,
)
from tokenloom.operators.joins import join_skewed_groups, row_count
from tokenloom.scratch import stage
from tokenloom.settings import require_positive

_INTERVALS_SCHEMA = "array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class SubstringSettings:
    """Substring deduplication settings. Only ``window`` affects the result.

    Attributes:
        window: minimum number of consecutive words that count as a duplicate.
        anchor_words: size of the word n-grams from which a window's anchor is chosen.
        crowd: hot anchor threshold; an anchor with more passages than this is split into single windows.
        shard_words: target number of words per shard.
    """

    window: int = 50
    anchor_words: int = 10
    crowd: int = 256
    shard_words: int = 1 << 19

    def __post_init__(self) -> None:
        require_positive(**vars(self))


def remove_duplicate_substrings(
    documents: DataFrame, settings: SubstringSettings = SubstringSettings()
) -> DataFrame:
    """Remove from ``text`` every window of words that also occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalization. Windows are matched against the original
    input. Each word is removed with its trailing whitespace; all other text is preserved. Adds ``n_words`` (before
    removal), ``n_removed`` and ``removed`` (half-open word intervals), overwriting columns with the same names.
    Other columns are preserved.

    Returns one row per input row, so empty input returns no rows. Null and empty texts have no words and are
    unchanged; long texts are never truncated. Repetition within a document is not removed. Rows with equal ids,
    including duplicate rows, are not matched against each other, and rows with a null id are never matched.
    """
    rows = RepeatedRows(documents)
    doc_id = as_long("doc_id")
    text_id = F.xxhash64("text")
    texts = (
        rows.thinned()
        .select(doc_id.alias("doc_id"), text_id.alias("text_id"), "text")
        .where("doc_id IS NOT NULL")
    )
    intervals = _find_duplicate_intervals(
        texts,
        replace(settings, anchor_words=min(settings.anchor_words, settings.window)),
    )

    temp_col = unique_column_name(documents, "repeats")
    intervals_by_text = intervals.groupBy("doc_id", "text_id").agg(
        F.collect_set(F.struct("start", "end")).alias("intervals")
    )
    joined = rows.with_entries(stage(intervals_by_text), temp_col)
    return_type = f"struct<text: string, n_words: bigint, n_removed: bigint, removed: {_INTERVALS_SCHEMA}>"
    cleaned = apply_to_texts(
        documents.sparkSession,
        _remove_intervals,
        return_type,
        "text",
        F.col(temp_col).intervals,
        F.isnull("text"),
    )
    return with_struct_fields(joined, cleaned).drop(temp_col)


def _find_duplicate_intervals(
    texts: DataFrame, settings: SubstringSettings
) -> DataFrame:
    """Find the possibly overlapping word intervals that each (``doc_id``, ``text_id``) shares with earlier documents."""
    occurrences = stage(_passages_with_shared_anchors(texts, settings))
    location = F.struct("doc_id", "text_id", "start", "end")
    passages = occurrences.groupBy("anchor", "digest", "crowded").agg(
        F.min(location).alias("first"), F.max(location).alias("last"), row_count()
    )
    passages = stage(passages.withColumn("passage_id", F.monotonically_increasing_id()))

    matches = _search_probes(stage(_fetch_probes(texts, passages)), settings)
    matches_by_passage = matches.groupBy(div("text_id", 2).alias("passage_id")).agg(
        F.collect_list(
            F.struct((F.col("text_id") % 2 == 0).alias("in_first"), "start", "end")
        ).alias("matches")
    )
    matched = passages.join(matches_by_passage.hint("shuffle_hash"), "passage_id")
    matched = stage(
        matched.select(
            "anchor",
            "digest",
            "n_rows",
            F.col("first.doc_id").alias("first_doc"),
            "matches",
        )
    )
    return (
        join_skewed_groups(
            occurrences, matched, ["anchor", "digest"], ["doc_id", "start"]
        )
        .withColumn("match", F.explode("matches"))
        .where(F.col("match.in_first") == (F.col("doc_id") == F.col("first_doc")))
        .selectExpr(
            "doc_id",
            "text_id",
            "start + match.start AS start",
            "start + match.end AS end",
        )
    )


def _passages_with_shared_anchors(
    texts: DataFrame, settings: SubstringSettings
) -> DataFrame:
    output_schema = "doc_id bigint, text_id bigint, start int, end int, anchor bigint, digest bigint"
    passages = stage(
        map_texts(texts, partial(_split_passages, settings=settings), output_schema)
    )
    anchors = passages.groupBy("anchor").agg(
        row_count(), (F.min("doc_id") < F.max("doc_id")).alias("shared")
    )
    shared = join_skewed_groups(
        passages,
        stage(anchors.where("shared").drop("shared")),
        ["anchor"],
        ["doc_id", "start"],
    )
    can_split = F.lit(settings.anchor_words < settings.window)
    return shared.withColumn(
        "crowded", can_split & (F.col("n_rows") > settings.crowd)
    ).drop("n_rows")


def _fetch_probes(texts: DataFrame, passages: DataFrame) -> DataFrame:
    """Fetch the words of each passage's first and last occurrence.

    The output ``text_id`` is ``2 * passage_id`` for the first and ``2 * passage_id + 1`` for the last.
    Texts known to contain no probe are filtered out before the shuffle.
    """
    probes = passages.select(
        "*", F.posexplode(F.array("first", "last")).alias("is_last", "place")
    )
    probes = probes.where(
        (F.col("is_last") == 0) | (F.col("first.doc_id") < F.col("last.doc_id"))
    )
    probe_id = (2 * F.col("passage_id") + F.col("is_last")).alias("text_id")
    probes_by_text = probes.groupBy("place.doc_id", "place.text_id").agg(
        F.collect_list(
            F.struct(probe_id, "anchor", "crowded", "place.start", "place.end")
        ).alias("probes")
    )
    source_hashes = probes.select(
        F.xxhash64("place.doc_id", "place.text_id").alias("holder")
    )
    candidates, _ = split_likely_matches(
        texts, F.xxhash64("doc_id", "text_id"), source_hashes
    )
    source_texts = candidates.join(
        probes_by_text.hint("shuffle_hash"), ["doc_id", "text_id"]
    ).dropDuplicates(["doc_id", "text_id"])
    output_schema = "doc_id bigint, text_id bigint, anchor bigint, crowded boolean, n_words int, text string"
    return map_texts(source_texts, _extract_probes, output_schema)


def _search_probes(probes: DataFrame, settings: SubstringSettings) -> DataFrame:
    """Find the intervals of each probe that also occur in an earlier document."""
    n_words = dict(probes.groupBy("crowded").agg(F.sum("n_words")).collect())
    n_shards = n_words.get(False, 0) // settings.shard_words + 1
    search = partial(_search_shard, window=settings.window)
    matches = map_shards(
        probes.where("NOT crowded"),
        "anchor",
        n_shards,
        search,
        "text_id bigint, start int, end int",
    )
    if True not in n_words:
        return matches
    hot_anchor_probes = probes.where("crowded").select("doc_id", "text_id", "text")
    window_matches = _find_duplicate_intervals(
        hot_anchor_probes, replace(settings, anchor_words=settings.window)
    )
    return matches.unionByName(window_matches.drop("doc_id"))


def _split_passages(texts: pa.RecordBatch, settings: SubstringSettings) -> Columns:
    words = Words(texts["text"])
    hashes = RollingHashes(words.hashes())
    ngrams_per_window = settings.window - settings.anchor_words + 1
    text_idx, start = enumerate_runs(np.maximum(words.counts - settings.window + 1, 0))
    anchors = _sliding_minimum(
        hashes.sliding(settings.anchor_words), ngrams_per_window
    )[words.first[text_idx] + start]

    # Periodic text can keep one anchor indefinitely, so cap passages at the normal maximum number of windows.
    run_starts = np.flatnonzero((start == 0) | (anchors != np.roll(anchors, 1)))
    _, position = enumerate_runs(np.diff(run_starts, append=len(start)))
    first_window = np.flatnonzero(position % ngrams_per_window == 0)
    end = (
        start[first_window]
        + np.diff(first_window, append=len(start))
        + settings.window
        - 1
    )
    text_idx = text_idx[first_window]
    start = start[first_window]
    return {
        "doc_id": texts["doc_id"].take(text_idx),
        "text_id": texts["text_id"].take(text_idx),
        "start": start,
        "end": end,
        "anchor": anchors[first_window],
        "digest": hashes.between(
            words.first[text_idx] + start, words.first[text_idx] + end
        ),
    }


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while step := min(current_width, width - current_width):
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _extract_probes(holders: pa.RecordBatch) -> Columns:
    words = Words(holders["text"])
    probes = holders["probes"].flatten()
    text_idx = pc.list_parent_indices(holders["probes"]).to_numpy()
    start = probes.field("start").to_numpy()
    n_words = probes.field("end").to_numpy() - start
    probe_idx, position = enumerate_runs(n_words)
    data, offsets = strings_to_bytes(
        words.spaced.take((words.first[text_idx] + start)[probe_idx] + position)
    )
    return {
        "doc_id": holders["doc_id"].take(text_idx),
        **{name: probes.field(name) for name in ("text_id", "anchor", "crowded")},
        "n_words": n_words,
        "text": bytes_to_strings(data, offsets[lengths_to_offsets(n_words)]),
    }


def _search_shard(shard: pa.RecordBatch, window: int) -> Columns:
    """Index the first occurrences, then query with every probe that is not from its anchor's earliest document."""
    words = Words(shard["text"])
    doc_ids = shard["doc_id"].to_numpy()
    text_ids = shard["text_id"].to_numpy()
    vocabulary = words.spaced.dictionary_encode()

    def select_sequences(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        symbols = vocabulary.indices.to_numpy()[np.repeat(mask, words.counts)]
        return symbols, lengths_to_offsets(words.counts[mask]), doc_ids[mask]

    anchor_idx = shard["anchor"].dictionary_encode().indices.to_numpy()
    min_doc_ids = np.full(len(anchor_idx), doc_ids.max())
    np.minimum.at(min_doc_ids, anchor_idx, doc_ids)
    is_query = doc_ids > min_doc_ids[anchor_idx]

    index = FMIndex(
        *select_sequences(text_ids % 2 == 0), n_symbols=len(vocabulary.dictionary)
    )
    lengths = index.matching_statistics(*select_sequences(is_query))
    is_maximal = (lengths >= window) & (np.diff(lengths, prepend=0) >= 0)
    probe_idx, start = (
        values[is_maximal] for values in enumerate_runs(words.counts[is_query])
    )
    return {
        "text_id": text_ids[is_query][probe_idx],
        "start": start,
        "end": start + lengths[is_maximal],
    }


def _remove_intervals(
    texts: pa.Array, intervals: pa.Array, is_null: pa.Array
) -> pa.StructArray:
    words, spans = Words(texts), intervals.flatten()
    # Pad each text by one position so that intervals from adjacent texts are not merged.
    padded_offsets = words.first + np.arange(len(texts) + 1)
    base_offset = np.repeat(
        padded_offsets[:-1], pc.list_value_length(intervals).fill_null(0).to_numpy()
    )
    remove_mask = interval_mask(
        base_offset + spans.field("start").to_numpy(),
        base_offset + spans.field("end").to_numpy(),
        padded_offsets[-1],
    )
    boundaries = np.flatnonzero(np.diff(remove_mask, prepend=False))
    text_idx = np.searchsorted(padded_offsets, boundaries[0::2], "right") - 1
    start = boundaries[0::2] - padded_offsets[text_idx]
    end = boundaries[1::2] - padded_offsets[text_idx]

    newline_offsets = words.text_offsets[1:] - 1
    byte_start = words.starts[words.first[text_idx] + start]
    byte_end = np.minimum(
        np.append(words.starts, len(words.data))[words.first[text_idx] + end],
        newline_offsets[text_idx],
    )
    keep_mask = ~interval_mask(byte_start, byte_end, len(words.data))
    keep_mask[newline_offsets] = False
    n_bytes = (
        newline_offsets
        - words.text_offsets[:-1]
        - np.bincount(text_idx, byte_end - byte_start, len(texts)).astype(np.int64)
    )
    fields = {
        "text": pc.if_else(
            is_null,
            None,
            bytes_to_strings(words.data[keep_mask], lengths_to_offsets(n_bytes)).cast(
                pa.string()
            ),
        ),
        "n_words": words.counts,
        "n_removed": np.bincount(text_idx, end - start, len(texts)).astype(np.int64),
        "removed": build_struct_lists(
            text_idx, len(texts), start=start.astype(np.int32), end=end.astype(np.int32)
        ),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
