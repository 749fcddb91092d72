"""Reproduce the sample order of ``numpy.random.RandomState(key).permutation(n)`` for any ``n``.

This order is required to reproduce or resume runs that started on a single-machine loader. It is a
Fisher-Yates shuffle: step i, counting down from n-1, swaps entry i with a random target index <= i.

Small permutations take one NumPy call. Large ones stay distributed, because the swaps do not have to be
executed (Shun et al., "Sequential random permutation, list contraction and tree contraction are highly
parallel", 2015). The final value at position i is the value of its target at step i. If no earlier step
had the same target, that is the target index itself. Otherwise it is the value written by the most recent
such step k: the value of entry k at step k, which is resolved recursively from the steps that targeted k.
These dependency chains have logarithmic length and are resolved with joins.
"""

from __future__ import annotations

import inspect
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tokenloom.operators.chains import resolve_chains
from tokenloom.operators.shuffle import ORDER_KEY, Order
from tokenloom.scratch import checkpoint
from tokenloom.session import parallelism, ship_package

# Maximum number of samples that a single task permutes in memory, at four bytes per sample.
MAX_TASK_SAMPLES = 1 << 25
CHUNK_ROWS = 1 << 20

_ORDER_FIELDS = ", ".join(f"{name} bigint" for name in ORDER_KEY)


def twister_order(
    orders: DataFrame, max_task_samples: int = MAX_TASK_SAMPLES
) -> DataFrame:
    """Return a sample order (see ``shuffle.Order``) that matches NumPy's. Shuffle keys must be in [0, 2^32)."""
    spark = orders.sparkSession
    ship_package(spark)
    distinct_orders = (
        orders.where("n_samples > 0")
        .select(*ORDER_KEY)
        .distinct()
        .repartition(parallelism(spark))
    )
    fits_in_task = F.col("n_samples") <= max_task_samples
    small_orders = distinct_orders.where(fits_in_task).mapInArrow(
        _permute, f"{_ORDER_FIELDS}, start bigint, sample_ids array<bigint>"
    )
    if orders.where(~fits_in_task).isEmpty():
        return small_orders
    swaps = _draw_swaps(
        distinct_orders.where(~fits_in_task), chunk=min(CHUNK_ROWS, max_task_samples)
    )
    return small_orders.unionByName(_resolve_swaps(swaps))


def flag_invalid_shuffle_keys(
    plans: DataFrame, order: Order = twister_order
) -> DataFrame:
    """Set ``error`` to ``bad_shuffle_key`` on plans whose shuffle key is not a valid NumPy seed.

    Applies only if ``order`` is or wraps ``twister_order``. Existing errors are preserved.
    """
    if inspect.unwrap(order) is not twister_order:
        return plans
    is_invalid_key = ~F.col("shuffle_key").between(0, 2**32 - 1)
    return plans.withColumn(
        "error", F.coalesce("error", F.when(is_invalid_key, "bad_shuffle_key"))
    )


def _permute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rng = np.random.RandomState()
    for order in _iter_rows(batches):
        rng.seed(order["shuffle_key"])
        sample_ids = np.arange(order["n_samples"], dtype=np.int32)
        rng.shuffle(sample_ids)
        for start in range(0, len(sample_ids), CHUNK_ROWS):
            yield _build_record_batch(
                order,
                start=[start],
                sample_ids=[sample_ids[start : start + CHUNK_ROWS].astype(np.int64)],
            )


def _draw_swaps(orders: DataFrame, chunk: int) -> DataFrame:
    """Generate the ``(step, target)`` swap for every step of every order.

    NumPy uses rejection sampling, so the RNG state at a given step can only be found by advancing the RNG
    to that step. One sequential pass per order does this and saves just a 2.5 kB state per chunk; the rows
    are then generated from those states in parallel.
    """

    def draw_targets(
        rng: np.random.RandomState, max_step: int
    ) -> tuple[np.ndarray, np.ndarray]:
        steps = np.arange(max_step, max(max_step - chunk, -1), -1)
        return steps, rng.randint(0, steps + 1)

    def snapshot_rng_states(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for order in _iter_rows(batches):
            rng = np.random.RandomState(order["shuffle_key"])
            for max_step in range(order["n_samples"] - 1, -1, -chunk):
                _, state_words, state_pos, *_ = rng.get_state()
                yield _build_record_batch(
                    order,
                    top=[max_step],
                    words=[state_words.tobytes()],
                    cursor=[state_pos],
                )
                draw_targets(rng, max_step)

    def generate_swap_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rng = np.random.RandomState()
        for state in _iter_rows(batches):
            rng.set_state(
                ("MT19937", np.frombuffer(state["words"], np.uint32), state["cursor"])
            )
            steps, targets = draw_targets(rng, state["top"])
            yield _build_record_batch(state, step=steps, target=targets)

    states = orders.mapInArrow(
        snapshot_rng_states, f"{_ORDER_FIELDS}, top bigint, words binary, cursor bigint"
    )
    repartitioned = checkpoint(states).repartition(parallelism(orders.sparkSession))
    return repartitioned.mapInArrow(
        generate_swap_chunks, f"{_ORDER_FIELDS}, step bigint, target bigint"
    )


def _resolve_swaps(swaps: DataFrame) -> DataFrame:
    target_window = Window.partitionBy(*ORDER_KEY, "target").orderBy("step")
    swaps = checkpoint(swaps.withColumn("previous", F.lead("step").over(target_window)))
    last_writes = (
        swaps.where("target < step")
        .groupBy(*ORDER_KEY, "target")
        .agg(F.min("step").alias("filled_by"))
        .withColumnRenamed("target", "step")
    )
    edges = swaps.join(last_writes.hint("merge"), [*ORDER_KEY, "step"], "left").select(
        F.struct(*ORDER_KEY, "step").alias("node"),
        F.when(
            F.isnotnull("filled_by"),
            F.struct(*ORDER_KEY, F.col("filled_by").alias("step")),
        ).alias("next"),
    )
    source_node = F.struct(*ORDER_KEY, F.coalesce("previous", "step").alias("step"))
    resolved = swaps.withColumn("node", source_node).join(
        resolve_chains(edges).hint("merge"), "node"
    )
    sample_id = F.when(F.isnull("previous"), F.col("target")).otherwise(
        F.col("end.step")
    )
    return resolved.select(
        *ORDER_KEY, F.col("step").alias("start"), F.array(sample_id).alias("sample_ids")
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _build_record_batch(order: dict, **columns) -> pa.RecordBatch:
    n_rows = len(next(iter(columns.values())))
    return pa.record_batch(
        {name: np.full(n_rows, order[name]) for name in ORDER_KEY} | columns
    )
