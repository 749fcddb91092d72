"""Tests that plain tables, indexed tables and shard files read and shuffle only the requested tokens."""

from __future__ import annotations

import os
from functools import partial
from threading import Barrier

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.helpers import (
    executed_nodes,
    hash_permutation,
    sum_plan_metric,
    npy_bytes,
    table,
    collect_sorted_tuples,
)
from tokenloom.operators import lookups, pruning
from tokenloom.operators.blocks import BLOCK_TOKENS, TokenStreams
from tokenloom.operators.lookups import fetch_samples, token_at, token_range
from tokenloom.operators.placement import plan_runs, single_run
from tokenloom.plans.folders import open_folders
from tokenloom.plans.loading import write_batches
from tokenloom.settings import BatchSettings
from tokenloom.sources import file_streams, filesystem
from tokenloom.sources.block_table import (
    PAGE_SLOTS,
    open_block_table,
    write_block_table,
)
from tokenloom.sources.file_streams import read_pieces
from tokenloom.sources.listing import create_folder_table
from tokenloom.sources.shard_reader import file_layout, read_values

N_DATASETS = 10
N_SHARDS = 10
N_BLOCKS = 20
WIDTH = 1_000
LOOKUPS = {
    "token": token_at,
    "range": token_range,
    "sample": partial(fetch_samples, sequence_length=99),
}
# Token counts by shard number: empty, less than one block, exactly one block, and multiple blocks.
UNEVEN_SHARD_SIZES = {
    0: 0,
    1: 5,
    2: BLOCK_TOKENS,
    7: 0,
    8: 3 * BLOCK_TOKENS + 1,
    100_000: 700,
    100_001: 0,
}


@pytest.fixture(scope="module")
def plain_path(tmp_path_factory) -> str:
    """Write datasets in which each token equals its position, with one row group per shard."""
    path = tmp_path_factory.mktemp("plain") / "blocks"
    keys = np.indices((N_DATASETS, N_SHARDS, N_BLOCKS))
    tokens = np.tile(np.arange(N_SHARDS * N_BLOCKS * WIDTH, dtype=np.int32), N_DATASETS)
    ids = pa.ListArray.from_arrays(np.arange(0, len(tokens) + 1, WIDTH), tokens)
    columns = [keys[0].ravel(), keys[1].ravel(), keys[2].ravel().astype(np.int32), ids]
    pq.write_table(
        pa.table(columns, ["dataset_id", "shard_no", "block_no", "ids"]),
        path,
        row_group_size=N_BLOCKS,
    )
    return str(path)


@pytest.fixture(scope="module")
def indexed(spark, plain_path):
    return write_block_table(
        open_block_table(spark, plain_path), f"{plain_path}-indexed", extent_slots=500
    )


@pytest.fixture
def checkpointed(spark, monkeypatch):
    """Record checkpointed DataFrames so tests can inspect their plan metrics."""
    df_class, dfs = type(spark.range(0)), []
    checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: dfs.append(df) or checkpoint(df)
    )
    monkeypatch.setattr(
        lookups, "stage", lookups.checkpoint
    )  # A write's plan is not exposed on the DataFrame.
    return dfs


def make_single_request(spark):
    return table(
        spark,
        "read_requests",
        [{"request_id": 1, "dataset_id": 4, "idx": 50_010, "length": 3}],
    )


def expected_answer(kind):
    sample = hash_permutation(42, 2_000)[10]
    sample_row = (1, 10, sample, list(range(100 * sample, 100 * sample + 100)))
    return {
        "token": (1, 2, 10_010, 50_010),
        "range": (1, [50_010, 50_011, 50_012]),
        "sample": sample_row,
    }[kind]


@pytest.mark.parametrize("kind", LOOKUPS)
def test_plain_table_lookup_scans_one_dataset_for_sizes_and_one_shard_for_tokens(
    spark, plain_path, checkpointed, kind
):
    result_df = LOOKUPS[kind](
        make_single_request(spark), open_block_table(spark, plain_path)
    )
    assert result_df.collect() == [expected_answer(kind)]
    assert (
        sum_plan_metric(
            [*checkpointed, result_df], "Scan parquet", "ids", "numOutputRows"
        )
        == (N_SHARDS + 1) * N_BLOCKS
    )


@pytest.mark.parametrize("kind", LOOKUPS)
def test_indexed_table_lookup_reads_one_page(spark, indexed, checkpointed, kind):
    result_df = LOOKUPS[kind](make_single_request(spark), indexed)
    assert result_df.collect() == [expected_answer(kind)]
    dfs = [*checkpointed, result_df]
    assert sum_plan_metric(dfs, "Scan parquet", "ids", "numFiles") == 1
    assert (
        0 < sum_plan_metric(dfs, "Scan parquet", "ids", "numOutputRows") <= PAGE_SLOTS
    )
    scans = [
        node
        for df in dfs
        for node in executed_nodes(df)
        if node.nodeName().startswith("Scan parquet")
    ]
    assert any("dynamicpruning" in scan.partitionFilters().toString() for scan in scans)


def test_lengths_are_read_from_index_only(indexed, capsys):
    assert collect_sorted_tuples(indexed.lengths) == [
        (dataset, N_SHARDS * N_BLOCKS * WIDTH) for dataset in range(N_DATASETS)
    ]
    for metadata_df in (indexed.lengths, indexed.sizes, indexed.shards):
        metadata_df.explain("formatted")
        assert "ids:array" not in capsys.readouterr().out


def test_large_request_shuffles_only_requested_blocks(spark, as_if_large, plain_path):
    streams = open_block_table(spark, plain_path)

    def measure_shuffle_bytes(n_blocks: int) -> int:
        ranges_df = spark.range(n_blocks).selectExpr(
            "id % 10 AS dataset_id", "id DIV 10 * 21 % 200 * 1000 AS range_start"
        )
        slices_df = streams.read(
            ranges_df.withColumn("range_tokens", F.lit(2)), keep=[]
        )
        assert [
            row.ids == [row.start, row.start + 1] for row in slices_df.collect()
        ] == [True] * n_blocks
        assert (
            n_blocks
            <= sum_plan_metric([slices_df], "Exchange", "ids", "shuffleRecordsWritten")
            <= n_blocks + 40
        )
        return sum_plan_metric([slices_df], "Exchange", "ids", "shuffleBytesWritten")

    assert measure_shuffle_bytes(100) < 0.07 * measure_shuffle_bytes(2_000)


@pytest.mark.parametrize(
    ("max_words", "most_passed"), [(pruning.MAX_FILTER_WORDS, 11_000), (500, 50_000)]
)
def test_bloom_filter_has_no_false_negatives_at_any_size(
    spark, monkeypatch, max_words, most_passed
):
    monkeypatch.setattr(pruning, "MAX_FILTER_WORDS", max_words)
    key_hashes_df = spark.range(0, 100_000, 10).select(F.xxhash64("id").alias("hash"))
    candidates_df = pruning.mark_probable_matches(
        spark.range(100_000), F.xxhash64("id"), key_hashes_df, "likely"
    ).where("likely")
    n_true_positives, n_candidates = candidates_df.selectExpr(
        "count_if(id % 10 = 0)", "count(*)"
    ).first()
    assert n_true_positives == 10_000 and n_candidates < most_passed


def test_pushdown_filter_falls_back_to_ranges_split_at_largest_gaps(spark, monkeypatch):
    monkeypatch.setattr(pruning, "MAX_LISTED_KEYS", 2)
    monkeypatch.setattr(pruning, "MAX_KEY_RANGES", 2)

    def get_matching_ids(*keys):
        keys_df = spark.createDataFrame(pa.table({"id": pa.array(keys, pa.int64())}))
        return [
            row.id
            for row in spark.range(9)
            .where(pruning.build_pushdown_filter(keys_df, ["id"])[0])
            .collect()
        ]

    assert (
        get_matching_ids(None),
        get_matching_ids(-(2**63), 5, 5, None),
        get_matching_ids(2, 3, 4),
    ) == ([], [5], [2, 3, 4])
    assert get_matching_ids(0, 2, 6, 7) == [0, 1, 2, 6, 7]
    assert get_matching_ids(-(2**63), 5, 2**63 - 1) == [5, 6, 7, 8]


def test_pruned_join_skips_row_groups_between_key_ranges(spark, tmp_path):
    pq.write_table(
        pa.table({"key": np.arange(100_000)}), tmp_path / "keys", row_group_size=1_000
    )
    keys_df = spark.range(-3_000, 3_000).selectExpr("pmod(id, 100000) AS key")
    joined_df = pruning.pruned_join(
        spark.read.parquet(f"{tmp_path}/keys"), keys_df, ["key"], stored_by=["key"]
    )
    assert (
        len(joined_df.collect())
        == sum_plan_metric([joined_df], "Scan parquet", "key", "numOutputRows")
        == 6_000
    )


def test_run_using_one_percent_of_folder_has_low_read_amplification(spark, tmp_path):
    for shard_no, ids in enumerate(np.split(np.arange(1_028_000), 4)):
        (tmp_path / f"hindi_shard_{shard_no:05d}.npy").write_bytes(npy_bytes(ids))
    streams = open_folders(create_folder_table(spark, [str(tmp_path)]))
    batch_settings = BatchSettings(256, 2, 1, 1, train_steps=20)
    batches = write_batches(
        plan_runs(single_run(spark, batch_settings), streams.lengths),
        streams,
        f"{tmp_path}/out",
    ).rows

    samples = enumerate(hash_permutation(42, 4_000)[:40])
    expected = [
        (position // 2, position % 2, [list(range(257 * n + 1, 257 * n + 257))])
        for position, n in samples
    ]
    assert (
        collect_sorted_tuples(batches.select("micro_batch", "rank", "label_ids"))
        == expected
    )
    assert 0.01 <= streams.bytes_read.value / (4 * 1_028_000) < 0.012


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 90), st.integers(1, 10)), min_size=1),
    st.integers(0, 20),
)
def test_read_pieces_handles_overlapping_ranges(tmp_path_factory, ranges, max_gap):
    path = tmp_path_factory.getbasetemp() / "counting.npy"
    path.write_bytes(npy_bytes(range(100), "<u2"))
    ids, n_bytes = read_pieces(
        str(path), file_layout(str(path)), *np.array(sorted(ranges)).T, max_gap
    )
    expected = [list(range(start, start + length)) for start, length in sorted(ranges)]
    assert ids.to_pylist() == expected
    assert n_bytes <= 2 * (len(set().union(*expected)) + max_gap * (len(ranges) - 1))


def test_remote_reads_run_concurrently(tmp_path, monkeypatch):
    barrier = Barrier(file_streams.REMOTE_REQUESTS, timeout=30)

    def read_after_barrier(*args):
        barrier.wait()
        return read_values(*args)

    monkeypatch.setattr(filesystem, "is_remote", lambda path: True)
    monkeypatch.setattr(file_streams, "read_values", read_after_barrier)
    (path := tmp_path / "shard.npy").write_bytes(npy_bytes(range(1_000)))
    starts = 10 * np.arange(3 * barrier.parties)
    ids, _ = read_pieces(
        str(path), file_layout(str(path)), starts, np.full(len(starts), 2), max_gap=0
    )
    assert ids.to_pylist() == [[start, start + 1] for start in starts]


def test_read_fails_if_shard_changes_after_opening(spark, tmp_path):
    (path := tmp_path / "hindi_shard_00000.npy").write_bytes(npy_bytes([1, 2, 3]))
    os.utime(path, (1, 1))
    streams = open_folders(create_folder_table(spark, [str(tmp_path)]))
    path.write_bytes(npy_bytes([4, 5, 6]))
    for blocks in (streams.blocks, streams.read_shards(streams.shards)):
        with pytest.raises(Exception, match="has changed since"):
            blocks.collect()


def test_out_of_range_token_id_raises_only_when_requested(tmp_path):
    (path := tmp_path / "shard.npy").write_bytes(npy_bytes([1, 2**31, 3]))
    read = partial(read_pieces, str(path), file_layout(str(path)))
    assert read(np.array([0, 2]), np.array([1, 1]))[0].to_pylist() == [[1], [3]]
    with pytest.raises(ValueError, match="outside"):
        read(np.array([0]), np.array([2]))


@pytest.mark.parametrize("storage", ["files", "indexed table"])
def test_uneven_shards_read_as_one_contiguous_sequence(
    spark, as_if_large, tmp_path, storage
):
    total_tokens = sum(UNEVEN_SHARD_SIZES.values())
    shards = dict(
        zip(
            UNEVEN_SHARD_SIZES,
            np.split(
                np.arange(total_tokens),
                np.cumsum(list(UNEVEN_SHARD_SIZES.values()))[:-1],
            ),
            strict=True,
        )
    )
    if storage == "files":
        for shard_no, ids in shards.items():
            (tmp_path / f"hindi_shard_{shard_no}.npy").write_bytes(
                npy_bytes(ids, "<i8" if shard_no % 2 else "<u2")
            )
        streams = open_folders(create_folder_table(spark, [str(tmp_path)]))
    else:
        blocks = [
            (n, position, block)
            for n, ids in shards.items()
            for position, block in enumerate(np.array_split(ids, 2))
        ]
        rows = (
            {"dataset_id": 0, "shard_no": n, "block_no": 3 * position, "ids": block}
            for n, position, block in blocks
        )
        streams = write_block_table(
            TokenStreams(table(spark, "shard_blocks", rows)), f"{tmp_path}/table", 3
        )
        plain_streams = TokenStreams(spark.read.parquet(f"{tmp_path}/table"))
        assert collect_sorted_tuples(plain_streams.sizes) == collect_sorted_tuples(
            streams.sizes
        )

    requests = spark.range(total_tokens).selectExpr(
        "id AS request_id", "0L AS dataset_id", "id AS idx", "1100 AS length"
    )
    expected_tokens = [
        (token, shard_no, position, token)
        for shard_no, ids in shards.items()
        for position, token in enumerate(ids)
    ]
    assert collect_sorted_tuples(token_at(requests, streams)) == expected_tokens
    expected_ranges = [
        (start, [(start + n) % total_tokens for n in range(1_100)])
        for start in range(0, total_tokens, 343)
    ]
    assert (
        collect_sorted_tuples(token_range(requests.where("idx % 343 = 0"), streams))
        == expected_ranges
    )


def test_write_block_table_allows_empty_input_and_rejects_existing_path(
    spark, tmp_path
):
    empty_streams = TokenStreams(table(spark, "shard_blocks", []))
    assert write_block_table(empty_streams, f"{tmp_path}/table").lengths.collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        write_block_table(empty_streams, f"{tmp_path}/table")
