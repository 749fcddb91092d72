"""Tests that stored sample orders match reference permutations and that reads scan only the requested ranges."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from tests.helpers import (
    hash_permutation,
    sum_plan_metric,
    table,
    collect_sorted_tuples,
)
from tokenloom.operators.blocks import TokenStreams
from tokenloom.operators.lookups import fetch_samples
from tokenloom.operators.placement import plan_runs, single_run
from tokenloom.operators.shuffle import CELL_POSITIONS, explode_positions
from tokenloom.plans.loading import write_batches
from tokenloom.settings import BatchSettings
from tokenloom.sources import order_table
from tokenloom.sources.order_table import PAGE_CELLS, StoredOrders, write_orders
from tokenloom.sources.tables import create_literal_df

PLAN_COLUMNS = ["shuffle_key", "n_samples", "first_position", "end_position"]
PERMUTATIONS = {
    "hash": hash_permutation,
    "numpy": lambda key, n: np.random.RandomState(key).permutation(n).tolist(),
}


def plans(spark, *rows):
    records = [
        {"dataset_id": 0, **dict(zip(PLAN_COLUMNS, row, strict=True))} for row in rows
    ]
    return create_literal_df(
        spark,
        records,
        ", ".join(f"{name} bigint" for name in ["dataset_id", *PLAN_COLUMNS]),
    )


def collect_positions(spark, order, *rows):
    return collect_sorted_tuples(
        explode_positions(plans(spark, *rows), order)[
            "shuffle_key", "n_samples", "position", "sample_id"
        ]
    )


def expected_positions(kind, *rows):
    slices = (
        (key, n, list(enumerate(PERMUTATIONS[kind](key, n)))[start:end])
        for key, n, start, end in rows
    )
    return sorted((key, n, *entry) for key, n, entries in slices for entry in entries)


def make_sequential_streams(spark):
    block = {"dataset_id": 0, "shard_no": 0, "block_no": 0, "ids": list(range(100))}
    return TokenStreams(table(spark, "shard_blocks", [block]))


@pytest.mark.parametrize("kind", PERMUTATIONS)
def test_reads_any_range_without_recomputing_order(
    spark, as_if_large, tmp_path, monkeypatch, kind
):
    full_ranges = [
        (7, n, 0, n) for n in (0, 1, CELL_POSITIONS, CELL_POSITIONS + 1, 40_000)
    ]
    write_orders(
        plans(spark, *full_ranges, *full_ranges, (None, 5, 0, 5)),
        f"{tmp_path}/orders",
        kind,
    )
    monkeypatch.setitem(order_table.ORDER_FUNCTIONS, kind, None)
    requested_ranges = [
        *full_ranges,
        (7, 40_000, 1_000, 3_000),
        (7, 40_000, 2_048, 2_049),
        (7, 40_000, 39_999, 50_000),
        (7, 1, 1, 1),
    ]
    assert collect_positions(
        spark, StoredOrders(spark, f"{tmp_path}/orders"), *requested_ranges
    ) == expected_positions(kind, *requested_ranges)


def test_large_order_is_written_in_parallel_and_point_lookup_scans_one_page(
    spark, tmp_path
):
    lookup_range = (42, 400_000, 390_000, 390_001)
    spans = write_orders(plans(spark, lookup_range), f"{tmp_path}/orders")(
        plans(spark, lookup_range)
    )
    [cell] = spans.collect()
    assert (
        cell.sample_ids[390_000 - cell.start] == hash_permutation(42, 400_000)[390_000]
    )
    assert (
        0
        < sum_plan_metric([spans], "Scan parquet", "sample_ids", "numOutputRows")
        <= PAGE_CELLS
    )
    file_sizes = [
        path.stat().st_size for path in tmp_path.glob("orders/cells/*.parquet")
    ]
    assert max(file_sizes) < sum(file_sizes) / 6 and sum(file_sizes) < 8 * 400_000


def test_recomputes_order_with_same_algorithm_when_dataset_grows(
    spark, tmp_path, caplog
):
    original_plan = (7, 50, 10, 50)
    extended_plan = (7, 60, 10, 60)
    stored_orders = write_orders(
        plans(spark, original_plan), f"{tmp_path}/orders", "numpy"
    )
    assert collect_positions(
        spark, stored_orders, original_plan, extended_plan
    ) == expected_positions("numpy", original_plan, extended_plan)
    assert "lacks some orders" in caplog.text


def test_fetch_samples_resolves_indices_from_stored_order(spark, tmp_path):
    stored_orders = write_orders(plans(spark, (42, 50, 0, 50)), f"{tmp_path}/orders")
    requests = table(
        spark, "read_requests", [{"request_id": 1, "dataset_id": 0, "idx": -1}]
    )
    sample_id = hash_permutation(42, 50)[49]
    fetched_df = fetch_samples(
        requests, make_sequential_streams(spark), sequence_length=1, order=stored_orders
    )
    assert collect_sorted_tuples(fetched_df) == [
        (1, 49, sample_id, [2 * sample_id, 2 * sample_id + 1])
    ]


def test_empty_numpy_order_table_rejects_invalid_shuffle_key(spark, tmp_path):
    stored_orders = write_orders(plans(spark), f"{tmp_path}/orders", "numpy")
    streams = make_sequential_streams(spark)
    run = single_run(spark, BatchSettings(1, 1, 1, 1, train_steps=2)).replace(
        42, -1, "shuffle_key"
    )
    result = write_batches(
        plan_runs(run, streams.lengths), streams, f"{tmp_path}/out", stored_orders
    )
    assert (
        collect_sorted_tuples(result.plans.select("error")) == [("bad_shuffle_key",)]
        and result.rows.isEmpty()
    )


def test_partially_written_table_cannot_be_opened_or_overwritten(
    spark, tmp_path, monkeypatch
):
    orders = plans(spark, (7, 5, 0, 5))
    path = f"{tmp_path}/orders"
    with pytest.raises(ValueError, match="hash, numpy"):
        write_orders(orders, path, "sorted")
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setitem(
            order_table.ORDER_FUNCTIONS, "hash", None
        )  # Fail the job after the index is written.
        write_orders(orders, path)
    with pytest.raises(ValueError, match="unfinished"):
        StoredOrders(spark, path)
    with pytest.raises(AnalysisException, match="already exists"):
        write_orders(orders, path)
