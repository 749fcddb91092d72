"""Tests for the ``token_shards`` data source and its commit behavior when a job fails."""

from __future__ import annotations

import io
import json
from types import SimpleNamespace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import datasource

from tests.helpers import (
    npy_bytes,
    make_numeric_corpus,
    make_numeric_tokenizer,
    load_shard_tokens,
    split_full_chunks,
    table,
    collect_sorted_tuples,
)
from tokenloom.operators.blocks import TokenStreams
from tokenloom.plans.folders import open_folders
from tokenloom.plans.preparation import ShardFolder
from tokenloom.plans.transfer import concatenate_datasets
from tokenloom.settings import ShardSettings
from tokenloom.sources import commits, filesystem, token_shards
from tokenloom.sources.listing import create_folder_table
from tokenloom.sources.token_shards import PushdownShardReader, ShardReader, scan_shards

SOURCE_METADATA = {
    "tokenizer": "numbers",
    "vocab_size": 1_000,
    "eos_token_id": 3,
    "source": "made up",
}
COMPARISONS = {
    datasource.EqualTo: np.equal,
    datasource.GreaterThan: np.greater,
    datasource.GreaterThanOrEqual: np.greater_equal,
    datasource.LessThan: np.less,
    datasource.LessThanOrEqual: np.less_equal,
}


def write_shards(folder, stream, split_points):
    for shard_no, ids in enumerate(np.split(stream, split_points)):
        (folder / f"hindi_shard_{shard_no:05d}.npy").write_bytes(npy_bytes(ids))
    return str(folder)


def test_filter_pushdown_prunes_blocks(spark, tmp_path):
    stream = np.full(
        9_000, 2**31
    )  # Out-of-range token ID, so any read outside the valid range set below fails.
    stream[2_048:4_024] = np.arange(2_048, 4_024)
    folder = write_shards(tmp_path, stream, [3_000, 3_000, 6_000])
    blocks_df = scan_shards(spark, folder, "stop > 2500 AND start < 3500")
    expected = [
        (0, 2, 2_048, 3_000, list(range(2_048, 3_000))),
        (2, 0, 3_000, 4_024, list(range(3_000, 4_024))),
    ]
    assert (
        collect_sorted_tuples(
            blocks_df.where("shard_no = 0").union(blocks_df.where("shard_no = 2"))
        )
        == collect_sorted_tuples(blocks_df)
        == expected
    )
    assert scan_shards(spark, folder, "shard_no = 7").collect() == []
    with pytest.raises(Exception, match="outside"):
        scan_shards(spark, folder).collect()


def test_in_filter_prunes_shards(spark, tmp_path):
    folder = write_shards(tmp_path, np.array([4, 2**31, 2**31, 5]), [1, 2, 3])
    assert collect_sorted_tuples(
        scan_shards(spark, folder, "shard_no IN (0, 3, 9)")
    ) == [(0, 0, 0, 1, [4]), (3, 0, 3, 4, [5])]


@pytest.fixture
def vouched_folder(tmp_path):
    (tmp_path / "metadata.json").write_text(
        json.dumps({"num_shards": 3, "total_tokens": 10, "tokens_per_shard": 4})
    )
    write_shards(tmp_path, np.arange(10), [4, 8])
    return tmp_path


def test_manifest_defers_header_reads_to_tasks(vouched_folder, monkeypatch):
    reader = ShardReader(str(vouched_folder), "hindi_shard_")
    last_shard = vouched_folder / "hindi_shard_00002.npy"
    last_shard.write_bytes(
        b"?" + last_shard.read_bytes()[1:]
    )  # Corrupt the header without changing the file size.
    with monkeypatch.context() as patch:
        patch.delattr(token_shards, "file_layout")
        *valid_partitions, corrupt_partition = reader.partitions()
    assert [
        batch["ids"][0].as_py()
        for partition in valid_partitions
        for batch in reader.read(partition)
    ] == split_full_chunks(range(8), 4)
    with pytest.raises(ValueError, match="damaged"):
        next(reader.read(corrupt_partition))


def test_reads_shard_lengths_from_headers_for_other_dtypes(vouched_folder):
    (vouched_folder / "hindi_shard_00000.npy").write_bytes(npy_bytes(range(4), "<u2"))
    reader = ShardReader(str(vouched_folder), "hindi_shard_")
    assert [
        batch["start"][0].as_py()
        for partition in reader.partitions()
        for batch in reader.read(partition)
    ] == [0, 4, 8]


def test_missing_shard_raises_instead_of_shifting_offsets(vouched_folder):
    (vouched_folder / "hindi_shard_00001.npy").unlink()
    with pytest.raises(ValueError, match="manifest differs"):
        ShardReader(str(vouched_folder), "hindi_shard_").partitions()


@pytest.fixture(scope="module")
def counting_folder(tmp_path_factory):
    return write_shards(
        tmp_path_factory.mktemp("counting"), np.arange(6_000), [2_048, 2_048, 2_050]
    )


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(list(COMPARISONS)),
            st.sampled_from(["shard_no", "block_no", "start", "stop"]),
            st.sampled_from(
                [-1, 0, 2, 1_023, 1_024, 1_025, 2_048, 2_050, 3_074, 6_000]
            ),
        ),
        max_size=3,
    )
)
def test_pruning_preserves_all_matching_blocks(counting_folder, predicates):
    def read_matching_rows(reader):
        rows = (
            row
            for partition in reader.partitions()
            for batch in reader.read(partition)
            for row in batch.to_pylist()
        )
        return [
            row
            for row in rows
            if all(
                COMPARISONS[filter_cls](row[column], value)
                for filter_cls, column, value in predicates
            )
        ]

    pushdown_reader = PushdownShardReader(counting_folder, "hindi_shard_")
    pushdown_reader.pushFilters(
        [filter_cls((column,), value) for filter_cls, column, value in predicates]
    )
    assert read_matching_rows(pushdown_reader) == read_matching_rows(
        ShardReader(counting_folder, "hindi_shard_")
    )


def test_failed_job_commits_nothing_and_can_be_retried(spark, tmp_path):
    def make_streams(last_id):
        blocks = {2: [*range(30, 39), last_id], 1: list(range(30))}
        rows = (
            {"dataset_id": dataset_id, "shard_no": 0, "block_no": 0, "ids": ids}
            for dataset_id, ids in blocks.items()
        )
        return TokenStreams(table(spark, "shard_blocks", rows))

    with pytest.raises(Exception, match="outside"):
        concatenate_datasets(
            make_streams(-1), str(tmp_path), SOURCE_METADATA, tokens_per_shard=4
        )
    assert json.loads((tmp_path / commits.MARKER_NAME).read_text()) == {
        "state": commits.ABORTED
    }
    with pytest.raises(ValueError, match="unfinished"):
        scan_shards(spark, str(tmp_path))

    offsets_df = concatenate_datasets(
        make_streams(39),
        str(tmp_path),
        SOURCE_METADATA,
        tokens_per_shard=5,
        overwrite=True,
    )
    assert collect_sorted_tuples(offsets_df) == [
        (1, 30, 0),
        (2, 10, 30),
    ] and load_shard_tokens(tmp_path) == split_full_chunks(range(40), 5)
    sizes = {"total_tokens": 40, "num_shards": 8, "tokens_per_shard": 5}
    assert (
        json.loads((tmp_path / "metadata.json").read_text()) == SOURCE_METADATA | sizes
    )


def test_interrupted_preparation_is_unreadable_until_completed(spark, tmp_path):
    corpus = make_numeric_corpus(spark, [[7]] * 6)
    folders_df = create_folder_table(spark, [str(tmp_path)])
    args = spark, str(tmp_path), make_numeric_tokenizer(), ShardSettings(4), "made up"
    partial_folder = ShardFolder(*args)
    partial_folder.plan(corpus)
    partial_folder.write_shards(corpus, below=2)
    with pytest.raises(ValueError, match="unfinished"):
        open_folders(folders_df)
    assert ShardFolder(*args, "resume").prepare(corpus).written.count() == 1
    assert collect_sorted_tuples(open_folders(folders_df).lengths) == [(0, 12)]


def test_object_store_upload_is_atomic_without_rename(monkeypatch):
    objects = {}

    class FakeUpload(io.BytesIO):
        """In-memory upload that becomes visible in the store when closed."""

        def __init__(self, path, compression):
            self.path = path

        def close(self):
            objects[self.path] = self.getvalue()

    store = SimpleNamespace(type_name="s3", open_output_stream=FakeUpload)
    monkeypatch.setattr(filesystem, "_mount", lambda scheme, bucket: (store, bucket))
    filesystem.write_bytes("s3a://made-up/shard", b"whole")
    with pytest.raises(RuntimeError), filesystem.publish(
        "s3a://made-up/shard"
    ) as upload:
        upload.write(b"wh")
        raise RuntimeError("a second attempt that fails")
    del upload
    assert objects == {"made-up/shard": b"whole"}
