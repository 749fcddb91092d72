"""Tests for incrementally appending shards to an indexed block table."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from tests.helpers import (
    checksum,
    npy_bytes,
    read_rows,
    table,
    collect_sorted_tuples,
    read_valid_uploads,
)
from tokenloom.operators.blocks import BLOCK_TOKENS, TokenStreams
from tokenloom.operators.lookups import token_range
from tokenloom.plans.folders import open_folders
from tokenloom.queries.datasets import index_shard_uploads
from tokenloom.sources import filesystem
from tokenloom.sources.block_table import (
    extend_block_table,
    open_block_table,
    write_block_table,
)
from tokenloom.sources.listing import create_folder_table


def make_token_streams(spark, shards: dict[int, list[int]]) -> TokenStreams:
    rows = (
        {"dataset_id": 0, "shard_no": shard_no, "block_no": 0, "ids": ids}
        for shard_no, ids in shards.items()
    )
    return TokenStreams(table(spark, "shard_blocks", rows))


def read_full_stream(spark, streams: TokenStreams) -> list[int]:
    request = {
        "request_id": 0,
        "dataset_id": 0,
        "idx": 0,
        "length": streams.lengths.first().stream_tokens,
    }
    return token_range(table(spark, "read_requests", [request]), streams).first()[1]


def test_only_new_shards_are_read_and_written(spark, tmp_path):
    def add_shards_and_open(shards):
        for shard_no, ids in shards.items():
            (tmp_path / f"hindi_shard_{shard_no:05d}.npy").write_bytes(npy_bytes(ids))
        return open_folders(create_folder_table(spark, [str(tmp_path)]))

    def snapshot_files():
        return {
            (file, file.stat().st_mtime_ns)
            for file in tmp_path.glob("table/extent=*/*.parquet")
        }

    path = f"{tmp_path}/table"
    before = write_block_table(
        add_shards_and_open({0: range(3_000), 2: range(4_500, 9_000)}),
        path,
        extent_slots=3,
    )
    old_files = snapshot_files()
    updated_source = add_shards_and_open(
        {1: range(3_000, 4_500), 3: [], 4: range(9_000, 12_000)}
    )
    assert collect_sorted_tuples(extend_block_table(updated_source, path)) == [
        (0, 1, 1_500),
        (0, 3, 0),
        (0, 4, 3_000),
    ]
    assert updated_source.bytes_read.value == 4 * 4_500 and old_files < snapshot_files()

    after = open_block_table(spark, path)
    assert read_full_stream(spark, after) == list(range(12_000))
    assert collect_sorted_tuples(after.shards) == collect_sorted_tuples(
        updated_source.shards
    )
    assert collect_sorted_tuples(
        TokenStreams(spark.read.parquet(path)).blocks
    ) == collect_sorted_tuples(updated_source.blocks)
    assert read_full_stream(spark, before) == [*range(3_000), *range(4_500, 9_000)]

    all_files = snapshot_files()
    assert (
        extend_block_table(updated_source, path).isEmpty()
        and snapshot_files() == all_files
    )


def test_interrupted_append_is_not_visible_and_can_be_retried(
    spark, as_if_large, tmp_path, monkeypatch
):
    def raise_connection_error(*_):
        raise ConnectionError

    path = f"{tmp_path}/table"
    write_block_table(make_token_streams(spark, {0: [1, 2]}), path)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(filesystem, "write_json", raise_connection_error)
        extend_block_table(make_token_streams(spark, {2: [5]}), path)
    assert collect_sorted_tuples(open_block_table(spark, path).blocks) == [
        (0, 0, 0, [1, 2])
    ]

    extend_block_table(make_token_streams(spark, {1: [3, 4], 2: [5]}), path)
    after_retry = open_block_table(spark, path)
    assert collect_sorted_tuples(after_retry.blocks) == [
        (0, 0, 0, [1, 2]),
        (0, 1, 0, [3, 4]),
        (0, 2, 0, [5]),
    ]
    assert read_full_stream(spark, after_retry) == [1, 2, 3, 4, 5]


def test_extends_empty_table_but_rejects_resized_shard(spark, tmp_path):
    path = f"{tmp_path}/table"
    with pytest.raises(ValueError, match="no index"):
        extend_block_table(make_token_streams(spark, {7: [1]}), path)
    write_block_table(make_token_streams(spark, {}), path)
    extend_block_table(
        write_block_table(make_token_streams(spark, {7: [1]}), f"{tmp_path}/other"),
        path,
    )
    with pytest.raises(ValueError, match="shard 7 of dataset 0 with another length"):
        extend_block_table(make_token_streams(spark, {7: [1, 2], 8: [3]}), path)
    assert collect_sorted_tuples(open_block_table(spark, path).blocks) == [
        (0, 7, 0, [1])
    ]


def test_indexes_uploads_with_new_shard_numbers(spark, awkward_dir):
    existing_shards = defaultdict(list)
    for block in sorted(
        read_rows(awkward_dir, "shard_blocks"), key=lambda block: block["block_no"]
    ):
        existing_shards[block["dataset_id"], block["shard_no"]] += block["ids"]
    shards = {
        (upload["dataset_id"], upload["shard_no"]): upload["ids"]
        for upload in read_valid_uploads(awkward_dir)
    } | existing_shards
    totals, offsets = Counter(), {}
    for key, ids in sorted(shards.items()):
        offsets[key] = totals[key[0]]
        totals[key[0]] += len(ids)

    def build_expected_row(key, ids):
        n_blocks = max(-(-len(ids) // BLOCK_TOKENS), 1)
        return (
            *key,
            len(ids),
            offsets[key],
            totals[key[0]],
            n_blocks,
            checksum(ids),
            key not in existing_shards,
        )

    assert collect_sorted_tuples(index_shard_uploads(spark, awkward_dir)) == [
        build_expected_row(*shard) for shard in sorted(shards.items())
    ]
    assert len(shards) > len(existing_shards)
