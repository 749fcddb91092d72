"""Count (input, next token) bigrams and score each step of a model using the counts from earlier steps.

There are nearly as many distinct pairs as tokens, and per-row shuffle overhead is many times the size of a pair. Pairs
are therefore shuffled in packs: rows holding the compressed entries of one ``step`` in one hash bucket (``part``) of a
model. ``n_parts`` scales with model size, and entries are bucketed by label or, in a later pass, by input.

Spark sorts the packs so that a task processes each bucket in step order. A task holds one chunk of entries and
the bucket's distinct pairs in memory; even the most frequent token adds at most one pair per vocabulary entry.
Evaluate these DataFrames under ``use_small_arrow_batches``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tokenloom.functions.arithmetic import Number, as_long, ceil_div, div
from tokenloom.functions.token_arrays import concatenate
from tokenloom.session import parallelism, ship_package

PART_PAIRS = 1 << 19
TASK_PAIRS = 1 << 22
# Number of entries processed at a time.
CHUNK_PAIRS = 1 << 18

_STEP = ["model_id", "n_parts", "step"]
_PACKS = "model_id bigint, n_parts bigint, step bigint, part bigint, n_entries bigint, n_new bigint, entries binary"
_PACKS_PER_BATCH = 1_024
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class PriorCounts(NamedTuple):
    """Counts accumulated over all earlier steps, for each pair in a step.

    Attributes:
        pair_seen, label_seen, input_seen: prior occurrences of the pair, its label and its input.
        n_inputs, n_labels: number of distinct prior pairs with the same label and the same input, respectively.
    """

    pair_seen: np.ndarray
    label_seen: np.ndarray
    n_inputs: np.ndarray
    input_seen: np.ndarray
    n_labels: np.ndarray


def part_count(n_pairs: Number) -> Column:
    """Return the number of hash buckets (``n_parts``) for a model with ``n_pairs`` pairs."""
    return F.greatest(ceil_div(n_pairs, PART_PAIRS), as_long(1))


def assemble_samples(
    pieces: DataFrame, sample: list[str], place: Column, n_pairs: int
) -> DataFrame:
    """Concatenate the ``ids`` of each sample, using the total ``n_pairs`` to bound task size.

    Args:
        pieces: rows with ``model_id``, ``n_parts``, ``step``, ``start``, ``ids`` and the ``sample`` key columns.
        place: the sample's token offset, in any ordering. Adjacent samples in a step are co-located to fill the packs.
    """
    chunk_key = [*_STEP, "chunk"]
    chunked = pieces.withColumn("chunk", div(place, CHUNK_PAIRS))
    repartitioned = chunked.repartition(
        _task_count(pieces.sparkSession, n_pairs), *chunk_key
    )
    return repartitioned.groupBy(*chunk_key, *sample).agg(
        concatenate("start").alias("ids")
    )


def pack_samples(samples: DataFrame, unknown_token: int | None = None) -> DataFrame:
    """Count and pack the pairs in rows with ``model_id``, ``n_parts``, ``step`` and ``ids``.

    If given, ``unknown_token`` replaces every id at or above the row's ``vocab_size``.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for step, rows in _steps(batches):
            lengths = pc.list_value_length(rows["ids"]).to_numpy()
            ids = pc.list_flatten(rows["ids"]).to_numpy()
            if unknown_token is not None:
                ids = np.where(
                    ids < np.repeat(rows["vocab_size"].to_numpy(), lengths),
                    ids,
                    unknown_token,
                )
            in_same_sample = ~_is_group_start(
                np.repeat(np.arange(len(lengths)), lengths)
            )[1:]
            pairs, n = np.unique(
                _encode_pairs(ids[:-1], ids[1:])[in_same_sample], return_counts=True
            )
            yield from _pack_by_part(step, np.stack([pairs, n]), _decode_labels(pairs))

    vocab_cols = [] if unknown_token is None else ["vocab_size"]
    return _map_rows(samples.select(*_STEP, "ids", *vocab_cols), pack_partition, _PACKS)


def pack_counts(counts: DataFrame) -> DataFrame:
    """Pack rows with ``model_id``, ``n_parts``, ``step``, ``input``, ``label`` and count ``n``."""

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for step, rows in _steps(batches):
            inputs, labels, n = (
                rows[name].to_numpy() for name in ("input", "label", "n")
            )
            yield from _pack_by_part(
                step, np.stack([_encode_pairs(inputs, labels), n]), labels
            )

    return _map_rows(
        counts.select(*_STEP, "input", "label", "n"), pack_partition, _PACKS
    )


def sum_pair_counts(packs: DataFrame, n_pairs: int) -> DataFrame:
    """Sum the count ``n`` by ``model_id``, ``step``, ``input`` and ``label`` over packs totalling about ``n_pairs``."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for part in _parts(batches):
            for steps, (step_indices, pairs, n) in _iter_step_chunks(
                part, 2, _merge_counts
            ):
                for step, rows in zip(steps, _runs(step_indices), strict=True):
                    columns = {
                        "input": _decode_inputs(pairs[rows]),
                        "label": _decode_labels(pairs[rows]),
                        "n": n[rows],
                    }
                    yield step | columns | {"n_entries": rows.stop - rows.start}

    output_schema = "model_id bigint, step bigint, input array<int>, label array<int>, n array<bigint>"
    totals = _map_rows(
        _repartition_by_part(packs, n_pairs), sum_partition, output_schema
    )
    return totals.select(
        "model_id", "step", F.inline(F.arrays_zip("input", "label", "n"))
    )


def with_label_counts(packs: DataFrame, n_pairs: int) -> DataFrame:
    """Annotate each pair with its pair and label counts from earlier steps, then repack by input.

    ``n_new`` is the number of pairs in a pack that occur in no earlier step.
    """

    def annotate_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for part in _parts(batches):
            pair_sums = _RunningSums(1)
            label_sums = _RunningSums(2)
            for steps, (step_indices, pairs, n) in _iter_step_chunks(
                part, 2, _merge_counts
            ):
                (pair_seen,) = pair_sums.before(pairs, step_indices, n)
                entries = np.stack(
                    [
                        _decode_inputs(pairs),
                        n,
                        pair_seen,
                        *label_sums.before(
                            _decode_labels(pairs), step_indices, n, pair_seen == 0
                        ),
                    ]
                )
                for step, rows in zip(steps, _runs(step_indices), strict=True):
                    yield from _pack_by_part(
                        step, entries[:, rows], entries[0, rows], pair_seen[rows] == 0
                    )

    return _map_rows(_repartition_by_part(packs, n_pairs), annotate_partition, _PACKS)


def mean_losses(
    packs: DataFrame, n_pairs: int, **models: Callable[[PriorCounts, dict], np.ndarray]
) -> DataFrame:
    """Compute ``n_tokens`` and each named mean loss per ``model_id`` and ``step`` from ``with_label_counts`` output.

    Args:
        models: functions that return the probabilities of a step's pairs, given the prior counts and any one pack
            of that step. They can therefore read extra columns added to the packs.
    """

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for part in _parts(batches):
            input_sums = _RunningSums(2)
            for steps, (step_indices, inputs, n, *prior_counts) in _iter_step_chunks(
                part, 5, np.hstack
            ):
                prior_counts += input_sums.before(
                    inputs, step_indices, n, prior_counts[0] == 0
                )
                for step, rows in zip(steps, _runs(step_indices), strict=True):
                    prior = PriorCounts(*(counts[rows] for counts in prior_counts))
                    loss_sums = {
                        name: -(n[rows] * np.log(model(prior, step))).sum()
                        for name, model in models.items()
                    }
                    yield step | loss_sums | {"n_tokens": n[rows].sum()}

    output_schema = ", ".join(
        [
            "model_id bigint, step bigint, n_tokens bigint",
            *(f"{name} double" for name in models),
        ]
    )
    means = ((F.sum(name) / F.sum("n_tokens")).alias(name) for name in models)
    scored = _map_rows(
        _repartition_by_part(packs, n_pairs), score_partition, output_schema
    )
    return scored.groupBy("model_id", "step").agg(
        F.sum("n_tokens").alias("n_tokens"), *means
    )


class _RunningSums:
    """Per-key running sums of non-negative values. Steps must arrive complete and in ascending order."""

    def __init__(self, n_values: int):
        self._keys = np.empty(0, np.int64)
        self._sums = [np.empty(0, np.int64)] * n_values

    def before(
        self, keys: np.ndarray, steps: np.ndarray, *values: np.ndarray
    ) -> list[np.ndarray]:
        """Accumulate entries sorted by step and return, for each entry, its key's sums over all earlier steps."""
        n_prior_keys = len(self._keys)
        keys = np.append(self._keys, keys)
        order = np.argsort(keys, kind="stable")
        is_key_start = _is_group_start(keys[order])
        is_step_start = is_key_start | _is_group_start(
            np.append(np.full(n_prior_keys, -1), steps)[order]
        )
        self._keys, prior_sums = keys[order[is_key_start]], []
        for i, new_values in enumerate(values):
            sorted_values = np.append(self._sums[i], new_values)[order]
            self._sums[i] = np.add.reduceat(sorted_values, np.flatnonzero(is_key_start))
            prefix_sums = np.cumsum(sorted_values) - sorted_values
            sums = np.empty_like(prefix_sums)
            sums[order] = np.maximum.accumulate(
                prefix_sums * is_step_start
            ) - np.maximum.accumulate(prefix_sums * is_key_start)
            prior_sums.append(sums[n_prior_keys:])
        return prior_sums


def _task_count(spark: SparkSession, n_pairs: int) -> int:
    return max(parallelism(spark), -(-n_pairs // TASK_PAIRS))


def _repartition_by_part(packs: DataFrame, n_pairs: int) -> DataFrame:
    repartitioned = packs.repartition(
        _task_count(packs.sparkSession, n_pairs), "model_id", "part"
    )
    return repartitioned.sortWithinPartitions("model_id", "part", "step")


def _map_rows(
    df: DataFrame, func: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]], ddl: str
) -> DataFrame:
    """Apply ``func`` to each partition, flushing its output rows whenever their ``n_entries`` fill a chunk."""
    ship_package(df.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_entries = [], 0
        for row in func(batches):
            buffer.append(row)
            n_entries += row["n_entries"]
            if n_entries >= CHUNK_PAIRS or len(buffer) >= _PACKS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(buffer, schema)
                buffer, n_entries = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, schema)

    return df.mapInArrow(map_partition, ddl)


def _steps(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, pa.Table]]:
    """Yield ``(step, rows)`` for consecutive rows with the same model and step, about one chunk at a time."""
    runs = (
        batch[rows]
        for batch in batches
        for rows in _runs(batch["model_id"].to_numpy(), batch["step"].to_numpy())
    )
    for step, step_batches in groupby(
        runs, lambda run: {name: run[name][0].as_py() for name in _STEP}
    ):
        buffer, n_entries = [], 0
        for rows in step_batches:
            if n_entries >= CHUNK_PAIRS:
                yield step, pa.Table.from_batches(buffer)
                buffer, n_entries = [], 0
            buffer.append(rows)
            n_entries += len(
                rows["ids"].flatten() if "ids" in rows.column_names else rows
            )
        yield step, pa.Table.from_batches(buffer)


def _pack_by_part(
    step: dict,
    entries: np.ndarray,
    tokens: np.ndarray,
    is_new: np.ndarray | None = None,
) -> Iterator[dict]:
    """Bucket the columns of ``entries`` by a hash of ``tokens`` and yield one pack per bucket."""
    parts = (tokens.astype(np.uint64) * _HASH_MULTIPLIER >> np.uint64(32)) % np.uint64(
        step["n_parts"]
    )
    order = np.argsort(parts.astype(np.min_scalar_type(step["n_parts"])), kind="stable")
    for rows in _runs(parts[order]):
        indices = order[rows]
        sizes = {
            "n_entries": len(indices),
            "n_new": None if is_new is None else int(is_new[indices].sum()),
        }
        yield step | sizes | {
            "part": int(parts[indices[0]]),
            "entries": _compress(entries.take(indices, axis=1)),
        }


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterator[dict]]:
    packs = (pack for batch in batches for pack in batch.to_pylist())
    return map(itemgetter(1), groupby(packs, itemgetter("model_id", "part")))


def _iter_step_chunks(
    part: Iterable[dict],
    n_fields: int,
    combine: Callable[[list[np.ndarray]], np.ndarray],
) -> Iterator[tuple[list[dict], np.ndarray]]:
    """Yield a bucket in chunks of complete steps.

    Each chunk is a list of one pack per step, plus the combined entries prefixed with their step's index in that list.
    """
    steps, buffer, n_entries = [], [], 0
    for _, packs in groupby(part, itemgetter("step")):
        n_unmerged = 0
        for pack in packs:
            entries = _decompress(pack["entries"], n_fields, pack["n_entries"])
            buffer.append(np.vstack([np.full(pack["n_entries"], len(steps)), entries]))
            n_entries = n_entries + pack["n_entries"]
            n_unmerged = n_unmerged + pack["n_entries"]
            if n_unmerged >= CHUNK_PAIRS:
                buffer, n_unmerged = [combine(buffer)], 0
        steps.append(pack)
        if n_entries >= CHUNK_PAIRS:
            buffer = [combine(buffer)]
            yield steps, buffer.pop()
            steps, n_entries = [], 0
    if steps:
        yield steps, combine(buffer)


def _merge_counts(held: list[np.ndarray]) -> np.ndarray:
    """Sort buffered (step, pair, count) entries and sum the counts by step and pair."""
    entries = np.hstack(held)
    steps, pairs, n = entries.take(np.lexsort((entries[1], entries[0])), axis=1)
    group_starts = np.flatnonzero(_is_group_start(steps) | _is_group_start(pairs))
    return np.stack(
        [steps[group_starts], pairs[group_starts], np.add.reduceat(n, group_starts)]
    )


def _compress(entries: np.ndarray) -> bytes:
    """Compress with zstd, splitting into byte planes first because most high-order bytes are zero."""
    planes = np.ascontiguousarray(entries, "<i8").view(np.uint8).reshape(-1, 8).T
    return pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _decompress(content: bytes, n_fields: int, n_entries: int) -> np.ndarray:
    planes = np.frombuffer(
        pa.decompress(content, 8 * n_fields * n_entries, "zstd"), np.uint8
    ).reshape(8, -1)
    return np.stack(planes, axis=1).view("<i8").reshape(n_fields, n_entries)


def _encode_pairs(inputs: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return labels.astype(np.int64) << 32 | inputs.astype(np.uint32)


def _decode_inputs(pairs: np.ndarray) -> np.ndarray:
    return pairs.astype(np.int32)


def _decode_labels(pairs: np.ndarray) -> np.ndarray:
    return (pairs >> 32).astype(np.int32)


def _is_group_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first value and each value that differs from the previous one."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def _runs(*columns: np.ndarray) -> Iterator[slice]:
    """Return a slice for each run of consecutive rows that are equal in all columns."""
    run_starts = np.flatnonzero(
        np.any([_is_group_start(column) for column in columns], axis=0)
    )
    return (
        slice(start, end)
        for start, end in pairwise([*run_starts.tolist(), len(columns[0])])
    )
