"""Tests for streaming append-only logs and newly arriving text files. All data is synthetic."""

from __future__ import annotations

import gzip
import json
import os
from collections import Counter
from itertools import accumulate
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import StreamingQueryException

from tests.helpers import (
    checksum,
    delete_checkpoint_commit,
    make_numeric_tokenizer,
    read_rows,
    load_shard_tokens,
    subword_ids,
    collect_sorted_tuples,
)
from tokenloom.plans import preparation
from tokenloom.plans.text_corpus import TextFiles
from tokenloom.queries import streams
from tokenloom.settings import ShardSettings
from tokenloom.sources.growing_files import AppendStreamReader, read_last_lines
from tokenloom.streaming.log_files import LogFollower
from tokenloom.streaming.text_files import FileShardStream

LOG = f"पहली\n\n10%\r20%\r\n{'long ' * 9}\n🙂\nlast\nunfinish".encode()


def append(path, content: bytes) -> None:
    """Append content and overwrite the existing bytes with newlines, so that any re-read is detectable."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(b"\n" * (path.stat().st_size if path.exists() else 0) + content)


def expected_lines(name: str, content: bytes, n_tail: int) -> list[tuple]:
    lines = content.split(b"\n")[:-1]
    offsets = accumulate((len(line) + 1 for line in lines), initial=0)
    numbered_lines = enumerate(zip(offsets, lines), 1)
    return [
        (name, n, offset, line.decode(), n > len(lines) - n_tail)
        for n, (offset, line) in numbered_lines
    ]


def test_log_follower_handles_partial_lines_and_reads_only_new_bytes(spark, tmp_path):
    job = LogFollower(spark, f"{tmp_path}/out", n_lines=3)
    log_dir = tmp_path / "logs"
    job.follow(str(log_dir)).awaitTermination()
    assert job.read().collect() == job.tails().collect() == []

    append(log_dir / "notes.txt", b"no log\n")
    for chunk_a, chunk_b in [
        (LOG[:4], b""),
        (LOG[4:-16], b"a\n"),
        (LOG[-16:], b"\nb\n"),
    ]:
        append(log_dir / "run 1/training_a.log", chunk_a)
        append(log_dir / "training_b.log", chunk_b)
        job.follow(str(log_dir), chunk_bytes=16).awaitTermination()
    assert collect_sorted_tuples(job.read()) == expected_lines(
        "run 1/training_a.log", LOG, 3
    ) + expected_lines("training_b.log", b"a\n\nb\n", 3)
    expected_tails = [
        ("run 1/training_a.log", 6, len(LOG), ["🙂", "last", "unfinish"]),
        ("training_b.log", 3, 5, ["a", "", "b"]),
    ]
    assert collect_sorted_tuples(job.tails()) == expected_tails


def test_log_follower_ingests_lines_exactly_once_across_restarts(
    spark, tmp_path, monkeypatch
):
    job = LogFollower(spark, f"{tmp_path}/out")
    log_path = tmp_path / "logs/training_a.log"
    append(log_path, LOG)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(
            job.logs, "upsert", None
        )  # Fail the micro-batch after its lines are written.
        job.follow(str(log_path.parent)).awaitTermination()
    assert job.read().collect() == []
    for _ in range(2):
        delete_checkpoint_commit(job.output, 0)
        job.follow(str(log_path.parent)).awaitTermination()
    assert collect_sorted_tuples(job.read()) == expected_lines(log_path.name, LOG, 30)

    log_path.write_bytes(b"written anew\n")
    job.follow(str(log_path.parent)).awaitTermination()
    assert collect_sorted_tuples(job.read())[6:] == [
        (log_path.name, 7, 0, "written anew", True)
    ]


def test_partitions_split_large_appends_and_coalesce_small_ones():
    partitions = AppendStreamReader("", "*", 10).partitions(
        {"a": 5, "b": 7}, {"a": 27, "b": 7, "c": 3, "d": 4, "e": 2}
    )
    coalesced_ranges = [("a", 25, 27), ("c", 0, 3), ("d", 0, 4)]
    assert [partition.value for partition in partitions] == [
        [("a", 5, 15)],
        [("a", 15, 25)],
        coalesced_ranges,
        [("e", 0, 2)],
    ]


@given(
    st.lists(st.sampled_from(["", "\r", "é" * 3_000, "x"])),
    st.booleans(),
    st.integers(1, 5),
)
def test_read_last_lines_matches_full_read(lines, newline_terminated, n_lines):
    lines = lines if newline_terminated else [*lines, "unfinished"]
    content = "".join(f"{line}\n" for line in lines).encode()
    assert (
        read_last_lines(
            pa.BufferReader(content if newline_terminated else content[:-1]), n_lines
        )
        == lines[-n_lines:]
    )


def test_read_last_lines_uses_one_small_read_for_large_log():
    read_sizes = []
    fake_log = SimpleNamespace(
        size=lambda: 10**12,
        read_at=lambda length, _: read_sizes.append(length) or b"x\n" * (length // 2),
    )
    assert read_last_lines(fake_log, 30) == ["x"] * 30 and read_sizes == [4_096]


def write_input_file(folder, name: str, texts: list[str | None], second: int) -> None:
    folder.mkdir(exist_ok=True)
    lines = "\n".join(
        "{cut" if text is None else json.dumps({"text": text, "doc_id": 1})
        for text in texts
    ).encode()
    if "parquet" in name:
        pq.write_table(
            pa.table({"text": pa.array(texts, pa.string())}),
            folder / name,
            row_group_size=1,
        )
    else:
        (folder / name).write_bytes(
            gzip.compress(lines) if name.endswith(".gz") else lines
        )
    os.utime(folder / name, (1_700_000_000 + second,) * 2)


@pytest.mark.parametrize("kind", ["json", "parquet"])
def test_ingests_files_in_arrival_and_path_order_up_to_token_budget(
    spark, tmp_path, monkeypatch, kind
):
    corpus_dir = tmp_path / "the corpus"
    settings = ShardSettings(tokens_per_shard=5, budget=15)
    job = FileShardStream(
        spark,
        f"{tmp_path}/out",
        TextFiles(str(corpus_dir), format=kind),
        make_numeric_tokenizer(),
        settings,
    )
    write_input_file(corpus_dir, f"z.{kind}", ["10", None, ""], second=1)
    write_input_file(corpus_dir, f"b+1.{kind}.gz", ["30"], second=2)
    write_input_file(corpus_dir, f"a.{kind}", ["20", "20"], second=2)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(
            preparation, "write_shard_files", None
        )  # Fail the micro-batch after it is planned.
        job.watch().awaitTermination()
    for _ in range(2):
        delete_checkpoint_commit(job.output, 0)
        job.watch().awaitTermination()
    first_shard = [10, 3, 3, 20, 3]
    assert collect_sorted_tuples(job.read()) == [
        (0, True, 3, 5, checksum(first_shard)),
        (1, False, 2, 4, checksum([20, 3, 30, 3])),
    ]

    write_input_file(
        corpus_dir, f"0.{kind}", ["40 41", None, "50 51 52 53"], second=-(10**8)
    )
    job.watch().awaitTermination()
    (corpus_dir / f"never opened.{kind}.gz").write_bytes(b"damaged")
    job.watch().awaitTermination()
    assert load_shard_tokens(tmp_path / "out/shards") == [
        first_shard,
        [20, 3, 30, 3, 40],
        [41, 3, 50, 51, 52],
    ]
    report = job.report()
    manifest = json.loads((tmp_path / "out/shards/metadata.json").read_text())
    assert (
        report.num_shards,
        report.total_tokens,
        report.null_texts_skipped,
        manifest["num_shards"],
    ) == (3, 15, 2, 3)


def test_streamed_shards_match_single_pass_reference(spark, data_root):
    stream, doc_ends_per_shard = [], Counter()
    for row in sorted(
        read_rows(data_root / "sf0.01", "corpus_lines"), key=lambda row: row["line_id"]
    ):
        try:
            parsed = json.loads(row["line"])
        except ValueError:
            continue
        if isinstance(parsed, dict) and isinstance(parsed.get("text"), str):
            stream += [*subword_ids(parsed["text"]), 2]
            doc_ends_per_shard[(len(stream) - 1) // 10_000] += 1
    shards = enumerate(
        stream[start : start + 10_000] for start in range(0, len(stream), 10_000)
    )
    expected = [
        (
            shard_no,
            len(ids) == 10_000,
            doc_ends_per_shard[shard_no],
            len(ids),
            checksum(ids),
        )
        for shard_no, ids in shards
    ]
    assert (
        collect_sorted_tuples(
            streams.stream_text_files(spark, str(data_root / "sf0.01"))
        )
        == expected
        and len(expected) > 2
    )
