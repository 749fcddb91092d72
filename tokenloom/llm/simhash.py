"""Near-duplicate document detection using SimHash, with Golay-code fuzzy hashing for candidate generation.

Each fingerprint is split into three segments. If two fingerprints differ in at most 2 bits, one segment is equal
and the next differs in at most 2, so it decodes to a common codeword (see ``golay``). A blocking key therefore
combines one raw segment with a nearby codeword of the next. For up to 5 bits, two segments differ in at most 2
each, and both are decoded. Fingerprints are joined on the blocking keys, then verified by Hamming distance.

Identical fingerprints are deduplicated first. Hot keys are split by applying the pigeonhole principle again, and
tasks emit only a spanning forest of their edges, so no step scales quadratically with group size.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import combinations, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tokenloom.functions.arithmetic import as_long
from tokenloom.llm import golay
from tokenloom.llm.components import connected_components, local_components
from tokenloom.llm.repeated_rows import RepeatedRows, split_likely_matches
from tokenloom.llm.tasks import Columns, apply_to_texts, map_shards, unique_column_name
from tokenloom.llm.words import Words, strings_to_bytes, enumerate_runs
from tokenloom.operators.joins import join_skewed_groups, row_count
from tokenloom.scratch import stage
from tokenloom.session import ship_package
from tokenloom.settings import require_positive

HASH_SEED = 42

# Bit offset and width of each segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))
_BYTE_LSB_MASK = 0x0101010101010101
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


@dataclass(frozen=True)
class SimHashSettings:
    """SimHash deduplication settings. Only ``shingle_words`` and ``max_distance`` affect the result.

    Attributes:
        shingle_words: number of words per shingle.
        max_distance: maximum Hamming distance between matching fingerprints, from 0 to 5.
        crowd: hot key threshold; a blocking key with more distinct fingerprints than this is split.
        shard_keys: target number of blocking keys that a task joins at once.
    """

    shingle_words: int = 3
    max_distance: int = 2
    crowd: int = 256
    shard_keys: int = 1 << 19

    def __post_init__(self) -> None:
        require_positive(
            shingle_words=self.shingle_words,
            crowd=self.crowd,
            shard_keys=self.shard_keys,
        )
        if not 0 <= self.max_distance <= 5:
            raise ValueError(
                f"max_distance must be from 0 to 5, not {self.max_distance}"
            )


def simhash_groups(
    documents: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Cluster near-duplicates, returning each row's ``doc_id``, 64-bit ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest id in the row's connected component.

    Text is split on ASCII whitespace, with A-Z lowercased. A fingerprint bit is set if it is set in the XXH64
    of more than half of the full text's shingles, counting duplicates, so a tie gives 0. A text shorter than
    a shingle is treated as a single shingle.

    Null, empty and blank texts have fingerprint 0, which is matched like any other. Empty input returns no rows.
    Duplicate rows produce duplicate results; an id that is the minimum for two fingerprints merges their components.
    Rows with a null id create no edges and have a null component. Other columns are ignored.
    """
    return _with_components(_fingerprint_documents(documents, settings), settings).drop(
        "text_id"
    )


def drop_near_duplicates(
    documents: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep the row with the smallest id in each ``simhash_groups`` component, preserving all columns.

    If several rows share that id, one with the smallest text hash is kept. Rows with a null id are always kept.
    Only rows whose id may have a row to drop are shuffled.
    """
    docs_with_id = RepeatedRows(documents.where(F.isnotnull("doc_id"))).thinned()
    clustered = stage(
        _with_components(_fingerprint_documents(docs_with_id, settings), settings)
    )
    canonical = (
        clustered.where("doc_id = component_id")
        .groupBy("doc_id")
        .agg(F.min("text_id").alias("text_id"), row_count())
    )
    canonical = stage(canonical)
    key_col = unique_column_name(documents, "first")
    duplicate_ids = canonical.where("n_rows > 1")
    id_hash = F.xxhash64(as_long("doc_id")).alias("id_hash")
    affected_id_hashes = (
        clustered.where("doc_id <> component_id")
        .select(id_hash)
        .union(clustered.groupBy("doc_id").count().where("count > 1").select(id_hash))
    )
    candidates, unaffected = split_likely_matches(
        docs_with_id, id_hash, stage(affected_id_hashes)
    )

    def filter_candidates(keys: DataFrame) -> DataFrame:
        condition = (as_long("doc_id") == F.col(key_col).doc_id) & (
            F.xxhash64("text") == F.col(key_col).text_id
        )
        return candidates.join(
            keys.select(F.struct("*").alias(key_col)).hint("shuffle_hash"),
            condition,
            "left_semi",
        )

    retained = unaffected.union(filter_candidates(canonical.where("n_rows = 1"))).union(
        documents.where(F.isnull("doc_id"))
    )
    return (
        retained
        if duplicate_ids.isEmpty()
        else retained.union(filter_candidates(duplicate_ids).dropDuplicates(["doc_id"]))
    )


def build_fingerprint_edges(
    fingerprints: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as the full near-duplicate graph.

    The input must be materialized, with one row per distinct ``fingerprint`` and its representative ``node``.
    """
    ship_package(fingerprints.sparkSession)
    decode_both = settings.max_distance > 2

    @F.arrow_udf("array<bigint>")
    def blocking_keys_udf(values: pa.Array) -> pa.Array:
        return _compute_blocking_keys(values.to_numpy(), decode_both)

    keyed = fingerprints.select(
        "node",
        "fingerprint",
        F.explode_outer(blocking_keys_udf("fingerprint")).alias("key"),
    )
    hot_keys = stage(
        keyed.groupBy("key").agg(row_count()).where(F.col("n_rows") > settings.crowd)
    )
    n_keys = fingerprints.count() * len(_SEGMENTS) * (36 if decode_both else 6)
    if n_hot_rows := hot_keys.agg(F.sum("n_rows")).first()[0]:
        masks = _build_block_masks(settings.max_distance)
        keyed = (
            join_skewed_groups(keyed, hot_keys, ["key"], ["fingerprint"], "left")
            .withColumn(
                "mask",
                F.explode(
                    F.when(F.isnull("n_rows"), F.lit([0])).otherwise(F.lit(masks))
                ),
            )
            .withColumn(
                "key",
                F.xxhash64(
                    "key", "mask", F.col("fingerprint").bitwiseAND(F.col("mask"))
                ),
            )
            .select("node", "fingerprint", "key")
        )
        n_keys += n_hot_rows * len(masks)
    verify = partial(_join_and_verify, max_distance=settings.max_distance)
    return map_shards(
        keyed, "key", n_keys // settings.shard_keys + 1, verify, "a bigint, b bigint"
    )


def _fingerprint_documents(
    documents: DataFrame, settings: SimHashSettings
) -> DataFrame:
    compute_fingerprints = partial(
        _compute_fingerprints, shingle_words=settings.shingle_words
    )
    fingerprint = apply_to_texts(
        documents.sparkSession, compute_fingerprints, "bigint", "text"
    ).alias("fingerprint")
    return stage(
        documents.select(
            as_long("doc_id").alias("doc_id"),
            F.xxhash64("text").alias("text_id"),
            fingerprint,
        )
    )


def _with_components(df: DataFrame, settings: SimHashSettings) -> DataFrame:
    docs_with_id = df.where("doc_id IS NOT NULL")
    fingerprints = stage(
        docs_with_id.groupBy("fingerprint").agg(
            F.min("doc_id").alias("node"), row_count()
        )
    )
    components = connected_components(build_fingerprint_edges(fingerprints, settings))
    component_lookup = stage(
        fingerprints.join(components.hint("shuffle_hash"), "node", "left")
    )
    members = join_skewed_groups(
        docs_with_id, component_lookup, ["fingerprint"], ["doc_id"]
    )
    members = members.withColumn(
        "component_id", F.coalesce("component", "node")
    ).select(*df.columns, "component_id")
    return members.unionByName(df.where("doc_id IS NULL"), allowMissingColumns=True)


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = Words(pc.ascii_lower(texts))
    n_shingles = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    text_idx, position = enumerate_runs(n_shingles)
    first_word = words.first[text_idx] + position
    data, offsets = strings_to_bytes(words.spaced)
    buffer = data.tobytes()
    ends = (
        offsets[np.minimum(first_word + shingle_words, words.first[text_idx + 1])] - 1
    )
    ranges = zip(offsets[first_word].data, ends.data, strict=True)
    hashes = np.fromiter(
        (xxh64_intdigest(buffer[start:end], HASH_SEED) for start, end in ranges),
        "<u8",
        len(text_idx),
    )

    majority_bits = []
    for byte in hashes.view(np.uint8).reshape(-1, 8).T:
        bit_counts = (
            np.bincount(text_idx * 256 + byte, minlength=len(texts) * 256).reshape(
                -1, 256
            )
            @ _BYTE_TO_BITS
        )
        majority_bits.append(2 * bit_counts > n_shingles[:, None])
    return pa.array(
        np.packbits(np.hstack(majority_bits), bitorder="little").view("<i8")
    )


def _compute_blocking_keys(fingerprints: np.ndarray, decode_both: bool) -> pa.Array:
    segments = [
        fingerprints >> bit_offset & (1 << width) - 1 for bit_offset, width in _SEGMENTS
    ]
    row_indices, keys = [], []
    for segment_idx, segment in enumerate(segments):
        row_idx, prefix = (
            golay.nearby_codewords(segment)
            if decode_both
            else (np.arange(len(segment)), segment)
        )
        prefix_idx, codeword = golay.nearby_codewords(
            segments[(segment_idx + 1) % len(segments)][row_idx]
        )
        row_indices.append(row_idx[prefix_idx])
        keys.append(
            (segment_idx << golay.WORD_BITS | prefix[prefix_idx]) << golay.INDEX_BITS
            | codeword
        )
    row_indices = np.concatenate(row_indices)
    keys = np.concatenate(keys)
    order = np.argsort(row_indices, kind="stable")
    offsets = np.searchsorted(row_indices[order], np.arange(len(fingerprints) + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), keys[order])


def _build_block_masks(max_distance: int) -> list[int]:
    """Return bitmasks that each clear ``max_distance`` of eight interleaved blocks.

    Any two fingerprints within ``max_distance`` are equal under at least one mask.
    """
    cleared_bits = (
        sum(_BYTE_LSB_MASK << block for block in blocks)
        for blocks in combinations(range(8), max_distance)
    )
    return (~np.fromiter(cleared_bits, np.uint64)).view(np.int64).tolist()


def _join_and_verify(shard: pa.RecordBatch, max_distance: int) -> Columns:
    shard = shard.sort_by("key")
    nodes = shard["node"].to_numpy()
    keys = shard["key"].to_numpy()
    fingerprints = shard["fingerprint"].to_numpy().view(np.uint64)
    group_ends = np.searchsorted(keys, keys, "right")
    rows = np.arange(len(keys))
    src = nodes[:0]
    dst = nodes[:0]
    for offset in count(1):
        rows = rows[rows + offset < group_ends[rows]]
        matches = rows[
            np.bitwise_count(fingerprints[rows] ^ fingerprints[rows + offset])
            <= max_distance
        ]
        src = np.append(src, nodes[matches])
        dst = np.append(dst, nodes[matches + offset])
        if len(src) > 2 * len(keys) or not len(rows):
            src, dst = local_components(src, dst)
        if not len(rows):
            return {"a": src[src != dst], "b": dst[src != dst]}
