"""Tests for importing, exporting, opening and merging shard files."""

from __future__ import annotations

import json
from collections import defaultdict
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.awkward_tables import UPLOAD_CASES
from tests.helpers import (
    checksum,
    load_ids,
    npy_bytes,
    read_rows,
    load_shard_tokens,
    read_token_streams,
    table,
    collect_sorted_tuples,
    read_valid_uploads,
)
from tokenloom.functions.paths import parent_folder
from tokenloom.operators.blocks import BLOCK_TOKENS, TokenStreams
from tokenloom.plans.folders import folder_inventory, open_folders, shard_layouts
from tokenloom.plans.transfer import (
    ShardTable,
    export_datasets,
    import_contents,
    import_folders,
    write_resharded,
)
from tokenloom.queries import shard_files
from tokenloom.sources.listing import create_folder_table
from tokenloom.sources.shard_reader import RANGE_TOKENS
from tokenloom.sources.shard_writer import RunningChecksum, write_shard_files
from tokenloom.sources.tables import read_table


def make_upload(
    upload_id: int, content: bytes, file_name: str = "hindi_shard_0.npy", day: int = 1
) -> dict:
    metadata = {"dataset_id": 1, "uploaded_at": datetime(2025, 3, day)}
    return {
        "upload_id": upload_id,
        "file_name": file_name,
        "content": content,
    } | metadata


def write_folder(folder, files: dict) -> str:
    folder.mkdir()
    for name, content in files.items():
        (folder / (name if "." in name else f"hindi_shard_{name}.npy")).write_bytes(
            content
        )
    return str(folder)


def test_import_splits_valid_uploads_into_blocks_and_quarantines_invalid(
    spark, tmp_path
):
    uploads_df = table(
        spark,
        "shard_uploads",
        (make_upload(n, content) for n, (content, _) in enumerate(UPLOAD_CASES)),
    )
    blocks_df, quarantine_df = import_contents(uploads_df, str(tmp_path / "out"))
    expected_rejects = [
        (n, content, status)
        for n, (content, status) in enumerate(UPLOAD_CASES)
        if status != "ok"
    ]
    assert (
        collect_sorted_tuples(quarantine_df.select("upload_id", "content", "reason"))
        == expected_rejects
    )
    assert collect_sorted_tuples(
        blocks_df.where("upload_id = 0").select("block_no", F.size("ids"))
    ) == [(0, 1_024), (1, 1_024), (2, 952)]


def test_imported_ids_match_numpy_load(spark, awkward_dir):
    expected_ids = sorted(
        (row["upload_id"], load_ids(row["content"]))
        for row in read_rows(awkward_dir, "shard_uploads")
    )
    imported_df = shard_files.import_shard_files(spark, awkward_dir).withColumn(
        "status", F.expr("status = 'ok'")
    )
    assert collect_sorted_tuples(imported_df) == [
        (n, ids is not None, None if ids is None else len(ids), ids)
        for n, ids in expected_ids
    ]


def test_folder_import_applies_same_validation_as_uploads(spark, tmp_path):
    files = {str(n): content for n, (content, _) in enumerate(UPLOAD_CASES)} | {
        "copy": npy_bytes([1])
    }
    folder = write_folder(tmp_path / "in", files)
    blocks_df, quarantine_df = import_folders(spark, [folder], str(tmp_path / "out"))
    expected_rejects = [
        (str(n), status) for n, (_, status) in enumerate(UPLOAD_CASES) if status != "ok"
    ]
    expected_rejects.append(("copy", "bad_name"))
    assert collect_sorted_tuples(quarantine_df) == sorted(
        (0, f"{folder}/hindi_shard_{n}.npy", status) for n, status in expected_rejects
    )
    stream = [token for *_, ids in collect_sorted_tuples(blocks_df) for token in ids]
    assert stream == [
        token
        for content, status in UPLOAD_CASES
        if status == "ok"
        for token in load_ids(content)
    ]


def test_import_export_round_trip_for_shard_larger_than_read_range(spark, tmp_path):
    ids = np.random.default_rng(0).integers(
        0, 2**31, RANGE_TOKENS + 3 * BLOCK_TOKENS + 1
    )
    streams = open_folders(
        create_folder_table(
            spark, [write_folder(tmp_path / "in", {"0": npy_bytes(ids, "<i8")})]
        )
    )

    export_result = export_datasets(streams, str(tmp_path / "out")).first()

    assert (tmp_path / "out/0/hindi_shard_00000.npy").read_bytes() == npy_bytes(ids)
    int64_checksum = (checksum(ids.tolist()) + 2**63) % 2**64 - 2**63
    assert (
        export_result.checksum
        == write_resharded(streams, 10**8, str(tmp_path / "table")).first().checksum
        == int64_checksum
    )


def test_running_checksum_is_independent_of_chunking():
    unchunked = RunningChecksum()
    chunked = RunningChecksum()
    unchunked.add(np.arange(100))
    for chunk in np.array_split(np.arange(100), [0, 1, 40]):
        chunked.add(chunk)
    assert unchunked == chunked == RunningChecksum(100, 4_950, checksum(range(100)))


def test_shards_are_opened_in_numeric_order_regardless_of_length(spark, tmp_path):
    files = {
        "x_100000.npy": npy_bytes([7, 8]),
        "x_99999.npy": npy_bytes([5], "<u2"),
        "x_00003.npy": npy_bytes([]),
    }
    folder = write_folder(tmp_path / "in", files | {"1": npy_bytes([1])})
    spans_df = open_folders(
        create_folder_table(spark, [f"file:{folder}"]), prefix="x_"
    ).spans()
    assert collect_sorted_tuples(spans_df.select("shard_no", "start", "ids")) == [
        (3, 0, []),
        (99_999, 0, [5]),
        (100_000, 1, [7, 8]),
    ]


def test_invalid_shard_folders_are_rejected(spark, tmp_path):
    shard = npy_bytes([1, 2])
    manifest = json.dumps({"num_shards": 1, "total_tokens": 2}).encode()
    cases = [
        ({"0": shard, "metadata.json": manifest}, None),
        ({}, "no_shards"),
        ({"0": shard[:-1]}, "damaged_file"),
        ({"0": shard, "00000": shard}, "repeated_number"),
        ({"0": shard, "1": shard, "metadata.json": manifest}, "manifest_differs"),
        ({"0": shard, "metadata.json": manifest[:-1]}, "manifest_differs"),
    ]
    folders_df = create_folder_table(
        spark,
        [write_folder(tmp_path / str(n), files) for n, (files, _) in enumerate(cases)],
    )
    inventory_df = folder_inventory(folders_df, shard_layouts(folders_df))
    assert collect_sorted_tuples(inventory_df.select("dataset_id", "problem")) == [
        (n, problem) for n, (_, problem) in enumerate(cases)
    ]
    with pytest.raises(ValueError, match="no_shards"):
        open_folders(create_folder_table(spark, [str(tmp_path / "absent")]))


@pytest.mark.parametrize(
    ("ids", "message"),
    [("array(1, 2)", "needs 3 tokens"), ("array(1, -2, 3)", "outside")],
)
def test_failed_write_leaves_no_file(spark, tmp_path, ids, message):
    segments_df = spark.range(1).selectExpr(
        "id AS shard_no", "id AS start", f"{ids} AS ids"
    )
    with pytest.raises(Exception, match=message):
        write_shard_files(
            segments_df,
            ["shard_no"],
            F.lit(f"{tmp_path}/hindi_shard_00000.npy"),
            F.lit(3),
        )
    assert not list(tmp_path.iterdir())


def test_export_round_trip_preserves_token_streams(
    spark, as_if_large, awkward_dir, tmp_path
):
    export_results_df = export_datasets(
        TokenStreams(read_table(spark, awkward_dir, "shard_blocks")),
        str(tmp_path),
        3_000,
    )
    folders_df = export_results_df.select(
        "dataset_id", parent_folder("path").alias("folder")
    ).distinct()
    streams = defaultdict(list)
    for dataset_id, start, ids in collect_sorted_tuples(
        open_folders(folders_df).spans().select("dataset_id", "start", "ids")
    ):
        assert start == len(streams[dataset_id])
        streams[dataset_id] += ids
    assert streams == {
        dataset_id: ids
        for dataset_id, ids in read_token_streams(awkward_dir).items()
        if ids
    }


def test_export_to_non_empty_folder_requires_overwrite(spark, tmp_path):
    block = {"dataset_id": 4, "shard_no": 9, "block_no": 0, "ids": [1, 2, 3]}
    streams = TokenStreams(table(spark, "shard_blocks", [block]))
    export_datasets(streams, str(tmp_path), tokens_per_shard=1)
    with pytest.raises(Exception, match="is not empty"):
        export_datasets(streams, str(tmp_path), tokens_per_shard=2)
    export_datasets(streams, str(tmp_path), tokens_per_shard=2, overwrite=True)
    assert load_shard_tokens(tmp_path / "4") == [[1, 2], [3]]


def test_merge_matches_sequential_upserts(spark, awkward_dir):
    existing_shards = defaultdict(list)
    for block in read_rows(awkward_dir, "shard_blocks"):
        existing_shards[block["dataset_id"], block["shard_no"]] += block["ids"]
    expected = {
        key: ("kept", None, len(ids), sum(ids)) for key, ids in existing_shards.items()
    }
    for upload in read_valid_uploads(awkward_dir):
        key = upload["dataset_id"], upload["shard_no"]
        action = "replaced" if key in existing_shards else "inserted"
        expected[key] = (
            action,
            upload["upload_id"],
            len(upload["ids"]),
            sum(upload["ids"]),
        )
    assert collect_sorted_tuples(
        shard_files.merge_shard_uploads(spark, awkward_dir)
    ) == [(*k, *v) for k, v in sorted(expected.items())]


def test_merge_splits_large_upload_into_bounded_blocks(spark, tmp_path):
    shard_table = ShardTable(spark, str(tmp_path))
    n_tokens = RANGE_TOKENS + 5
    shard_table.merge(
        table(
            spark,
            "shard_uploads",
            [make_upload(1, npy_bytes(np.arange(n_tokens) // BLOCK_TOKENS, "<u2"))],
        )
    )
    agg_exprs = [
        "sum(size(ids))",
        "max(size(ids))",
        "every(array_distinct(ids) = array(block_no))",
    ]
    assert collect_sorted_tuples(shard_table.blocks.read().selectExpr(*agg_exprs)) == [
        (n_tokens, BLOCK_TOKENS, True)
    ]


def test_merge_ignores_duplicate_and_stale_uploads(spark, tmp_path):
    shard_table = ShardTable(spark, str(tmp_path))
    blocks = (
        {"dataset_id": 1, "shard_no": 0, "block_no": n, "ids": [n]} for n in range(3)
    )
    shard_table.load(table(spark, "shard_blocks", blocks))
    first_batch = [
        make_upload(1, npy_bytes([8, 9]), day=5),
        make_upload(2, b"cut", day=6),
    ]
    for batch in (first_batch, [*first_batch, make_upload(3, npy_bytes([7]), day=4)]):
        shard_table.merge(table(spark, "shard_uploads", batch))
        assert collect_sorted_tuples(
            shard_table.blocks.read().select("block_no", "ids", "action")
        ) == [(0, [8, 9], "replaced")]
        assert collect_sorted_tuples(
            shard_table.quarantine.read().select("upload_id", "reason")
        ) == [(2, "bad_header")]
