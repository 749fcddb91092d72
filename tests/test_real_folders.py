"""Tests for the CLI and the entry points that read from the filesystem instead of tables."""

from __future__ import annotations

import gzip
import json
import re
from datetime import datetime
from pathlib import Path

import numpy as np
import pytest

from tests.helpers import (
    make_numeric_corpus,
    make_numeric_tokenizer,
    session_settings,
    load_shard_tokens,
    split_full_chunks,
    table,
    collect_sorted_tuples,
)
from tokenloom.cli import main
from tokenloom.plans.corpus_tables import ingest_folder, write_tokenized
from tokenloom.plans.folders import open_folders
from tokenloom.plans.loading import read_rank
from tokenloom.plans.monitoring import (
    check_folders_on_disk,
    log_tails_on_disk,
    run_status_on_disk,
    shard_listing_on_disk,
    storage_usage_on_disk,
)
from tokenloom.sources.corpus import Corpus
from tokenloom.sources.listing import create_folder_table
from tokenloom.sources.text_files import read_lines

# Synthetic trainer config for these tests.
CONFIG = """
general: {run: two-stages}
checkpoints: {checkpoint_interval: 2, checkpoints_path: checkpoints}
tokenizer: {tokenizer_name_or_path: pieces}
model: {model_config: {vocab_size: 32000, eos_token_id: 2}}
parallelism: {dp: 2}
tokens: {sequence_length: 15, micro_batch_size: 1, batch_accumulation_per_replica: 1, train_steps: 5}
data_stages:
- {name: first, start_training_step: 1, data: {seed: 42}}
- {name: second, start_training_step: 4, data: {seed: 7}}
"""


def write_text_files(root: Path, files: dict[str, str]) -> None:
    for name, text in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(text.encode())


@pytest.fixture
def runs(spark, tmp_path):
    """Create two runs: run 1 has logs and checkpoints, and run 2 points to missing folders."""
    files = {
        "logs1/training_20250301_100000.log": "".join(
            f"line {line_no}\n" for line_no in range(1, 51)
        ),
        "logs1/training_20250302_100000.log": "10%\r90%\n\nunfinished",
        "logs1/notes.txt": "stray\n",
        "saved1/10/model/layer 0.bin": "12345",
        "saved1/10/.hidden": "1",
        "saved1/latest.txt": "",
        "saved1/.lock": "left out",
    }
    write_text_files(tmp_path, files)
    (tmp_path / "saved1/20").mkdir()
    rows = [
        (run_id, f"{tmp_path}/logs{run_id}", f"{tmp_path}/saved{run_id}")
        for run_id in (1, 2)
    ]
    return spark.createDataFrame(
        rows, "run_id bigint, logs_path string, checkpoints_path string"
    )


def test_run_status_with_and_without_folders(runs):
    assert collect_sorted_tuples(run_status_on_disk(runs)) == [
        (1, 2, "training_20250302_100000.log", ["10%\r90%", "", "unfinished"], 3, 6),
        (2, 0, None, [], 0, 0),
    ]


def test_log_tails(runs):
    tails = collect_sorted_tuples(
        log_tails_on_disk(runs).select("started_at", "line_no", "line")
    )
    assert len(tails) == 33
    assert tails[:30] == [
        (datetime(2025, 3, 1, 10), line_no, f"line {line_no}")
        for line_no in range(21, 51)
    ]
    assert log_tails_on_disk(runs.where("run_id = 2")).isEmpty()


def test_storage_usage_includes_empty_folders_and_files(runs):
    usage = storage_usage_on_disk(runs).select("entry", "n_files", "total_bytes")
    assert collect_sorted_tuples(usage) == [
        ("10", 2, 6),
        ("20", 0, 0),
        ("latest.txt", 1, 0),
    ]


def test_data_folders_are_checked_and_listed(spark, tmp_path):
    write_text_files(
        tmp_path,
        {
            "a/s_100000.npy": "12",
            "a/s_99998.npy": "",
            "a/old/s_1.npy": "345",
            "b/notes.txt": "x",
        },
    )
    datasets = create_folder_table(spark, [f"{tmp_path}/{name}" for name in "abc"])
    status_df = check_folders_on_disk(datasets, "s_")
    assert collect_sorted_tuples(status_df) == [
        (0, "present", 2, 5),
        (1, "empty", 0, 1),
        (2, "missing", 0, 0),
    ]
    shards, errors = shard_listing_on_disk(datasets, "s_")
    assert collect_sorted_tuples(shards.drop("path")) == [
        (0, 99_998, 0, 0, 1, 99_998),
        (0, 100_000, 2, 1, 0, 1),
    ]
    assert collect_sorted_tuples(errors.select("dataset_id")) == [(1,), (2,)]


@pytest.mark.parametrize("split_bytes", [3, 100])
def test_line_numbers_are_independent_of_split_boundaries(spark, tmp_path, split_bytes):
    lines = ["abc", "", "", "नमस्ते दुनिया", "x\r", "last"]
    write_text_files(
        tmp_path, {"a [1]+%20/text": "\n".join(lines), "empty": "", "z": "other\n"}
    )
    with session_settings(
        spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}
    ):
        actual = collect_sorted_tuples(
            read_lines(
                spark, [f"{tmp_path}/{name}" for name in ("a [1]+%20", "empty", "z")]
            )
        )
    expected = [
        (f"{tmp_path}/a [1]+%20/text", n + 1, n, line) for n, line in enumerate(lines)
    ]
    assert actual == [*expected, (f"{tmp_path}/z", 1, 6, "other")]


def test_jsonl_ingestion_writes_corpus_and_quarantines_bad_records(
    spark, tmp_path, capsys
):
    def make_json_line(doc_id, text, subset="hin_Deva"):
        return (
            json.dumps(
                {"doc_id": doc_id, "subset": subset, "split": "train", "text": text}
            )
            + "\n"
        )

    # The malformed line is synthetic test data.
    write_text_files(
        tmp_path,
        {
            "in/a.jsonl": "{cut\n" + make_json_line(1, "first"),
            "in/sub/c.jsonl": make_json_line(3, "x" * 21_000_000),
        },
    )
    (tmp_path / "in/b.jsonl.gz").write_bytes(
        gzip.compress(
            (make_json_line(1, "later") + make_json_line(2, "x", "tam_Taml")).encode()
        )
    )

    ingest_folder(spark, f"{tmp_path}/in", f"{tmp_path}/out")

    hindi_df = Corpus(f"{tmp_path}/out/corpus").read(spark)
    assert collect_sorted_tuples(hindi_df.selectExpr("doc_id", "length(text)")) == [
        (1, 5),
        (3, 21_000_000),
    ]
    assert len(list(tmp_path.glob("out/corpus/*=*/*=train"))) == 2
    hindi_df.explain("formatted")
    plan = capsys.readouterr().out
    assert re.search(
        r"PartitionFilters: .*subset_folder#\d+ = hin_Deva.*split_folder#\d+ = train",
        plan,
    )
    quarantine = spark.read.parquet(f"{tmp_path}/out/quarantine").select(
        "file_name", "reason"
    )
    assert collect_sorted_tuples(quarantine) == [
        ("a.jsonl", "malformed"),
        ("b.jsonl.gz", "repeated_key"),
    ]


def test_monitoring_lists_every_checkpoint(spark, tmp_path, capsys):
    write_text_files(
        tmp_path,
        {
            f"saved/{500 * checkpoint_no}/progress.json": "{}"
            for checkpoint_no in range(1, 39)
        },
    )
    main(["monitor", f"{tmp_path}/logs", f"{tmp_path}/saved"], spark)
    assert len(re.findall(r"^\|\d+00\b", capsys.readouterr().out, re.MULTILINE)) == 38


def test_unnumbered_shard_file_is_reported(spark, tmp_path, capsys):
    for suffix in ("00000", "copy"):
        np.save(tmp_path / f"hindi_shard_{suffix}.npy", np.arange(5, dtype="<u4"))
    main(["check", str(tmp_path)], spark)
    assert re.search(r"hindi_shard_copy.npy\|unnumbered", capsys.readouterr().out)
    with pytest.raises(ValueError, match="unnumbered_file"):
        open_folders(create_folder_table(spark, [str(tmp_path)]))


def test_write_tokenized_records_tokenizer_metadata(spark, tmp_path):
    corpus = make_numeric_corpus(spark, [[5], None])
    tokenized_df = write_tokenized(
        corpus.union(corpus), make_numeric_tokenizer(), f"{tmp_path}/out"
    )
    assert collect_sorted_tuples(tokenized_df.select("doc_id", "ids")) == [(0, [5, 3])]
    metadata = json.loads((tmp_path / "out/_tokenizer.json").read_text())
    assert metadata == {
        "tokenizer": "numbers",
        "vocab_size": 1_000,
        "eos_token_id": 3,
        "null_texts_skipped": 1,
    }


@pytest.fixture
def run(spark, capsys):
    def run_command(*args) -> str:
        main(list(map(str, args)), spark)
        return capsys.readouterr().out

    return run_command


def test_cli_round_trips_streamed_text(spark, tmp_path, run):
    texts = [f"Sentence number {n} is here." for n in range(60)]
    tokenizer_args = ["--tokenizer", "piece_bpe_32k.model"]
    lines = "\n".join(json.dumps({"text": text}) for text in texts)
    write_text_files(
        tmp_path,
        {"corpus/a.json": lines, "run.yaml": CONFIG, "logs/training_1.log": "one\ntw"},
    )
    shards_dir = tmp_path / "out/shards"
    concat_dir = tmp_path / "twice"
    config_args = ["--config", tmp_path / "run.yaml"]
    options = [
        "--format",
        "json",
        "--tokens-per-shard",
        100,
        "--budget",
        500,
        *tokenizer_args,
    ]
    assert "5 shards, 500 tokens" in run(
        "watch", tmp_path / "corpus", shards_dir.parent, *options
    )

    run("concatenate", shards_dir, shards_dir, concat_dir, "--tokens-per-shard", 300)
    assert (
        run("show", concat_dir, "--start", 500, "--tokens", 4, *tokenizer_args)
        == "Sentence number\n"
    )
    run("recover", concat_dir, tmp_path / "documents", *tokenizer_args)
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/documents")["doc_no", "text"]
    )[:40] == list(enumerate(texts[:40]))
    assert "|1000 " in run("index", concat_dir, tmp_path / "table")
    assert "|500 " in run(
        "index", concat_dir, shards_dir, tmp_path / "table", "--extend"
    )

    assert "|1000 " in run("extract", concat_dir, tmp_path / "extract", *config_args)
    run("batches", concat_dir, tmp_path / "whole", *config_args)
    run(
        "batches",
        tmp_path / "extract",
        tmp_path / "part",
        "--from-extract",
        *config_args,
    )
    full_batches, extract_batches = (
        read_rank(spark, f"{tmp_path}/{name}", 0, rank=1).collect()
        for name in ("whole", "part")
    )
    assert full_batches == extract_batches != []
    assert (
        run("follow", tmp_path / "logs", tmp_path / "followed")
        == "training_1.log: 1 lines\none\ntw\n"
    )


def test_cli_end_to_end_from_corpus_to_resumed_batches(
    spark, data_root, tmp_path, capsys, run
):
    shards_dir = tmp_path / "shards"
    config_path = tmp_path / "run.yaml"
    config_path.write_text(CONFIG)
    options = [
        "--tokenizer",
        "piece_bpe_32k.model",
        "--tokens-per-shard",
        1_000,
        "--budget",
        2_500,
    ]
    assert "3 shards, 3,000 tokens" in run(
        "prepare", data_root / "sf0.001/corpus_docs.parquet", shards_dir, *options
    )
    with pytest.raises(SystemExit):
        run("prepare", data_root / "sf0.001/corpus_docs.parquet", shards_dir, *options)
    assert "is not empty" in capsys.readouterr().err
    assert "present" in run("check", shards_dir)
    assert (
        run("monitor", tmp_path / "logs", tmp_path / "saved")
        == "No logs\n0 checkpoint entries, 0 bytes\n"
    )

    run("rehearse", shards_dir, tmp_path / "saved/rehearsal", "--config", config_path)
    history = spark.read.parquet(f"{tmp_path}/saved/rehearsal/history")
    assert collect_sorted_tuples(history.select("step", "n_samples")) == [
        (2, 4),
        (4, 4),
        (5, 2),
    ]
    assert "|rehearsal|" in run("monitor", tmp_path / "logs", tmp_path / "saved")

    consumed_samples = {"first": 4, "second": 0}
    progress_rows = [
        {"run_id": 0, "stage": stage, "step": 2, "consumed_samples": n}
        for stage, n in consumed_samples.items()
    ]
    table(spark, "stage_progress", progress_rows).write.parquet(f"{tmp_path}/progress")
    options = [
        "--config",
        config_path,
        "--progress",
        tmp_path / "progress",
        "--order",
        "numpy",
    ]
    run("batches", shards_dir, tmp_path / "out", *options)

    samples = split_full_chunks(sum(load_shard_tokens(shards_dir), []), 16)
    first_order, second_order = (
        np.random.RandomState(seed).permutation(len(samples)) for seed in (42, 7)
    )
    expected = [
        (step, [samples[n][:-1]])
        for step, n in ((3, first_order[5]), (4, second_order[1]), (5, second_order[3]))
    ]
    assert [
        (row.step, row.input_ids)
        for row in read_rank(spark, f"{tmp_path}/out", 0, rank=1).collect()
    ] == expected

    counters = [
        {"name": stage, "consumed_train_samples": n}
        for stage, n in consumed_samples.items()
    ]
    write_text_files(
        tmp_path,
        {
            "saved/2/progress.json": json.dumps({"data_stages": counters}),
            "saved/4/half.bin": "x",
        },
    )
    options = [
        "--config",
        config_path,
        "--checkpoints",
        tmp_path / "saved",
        "--order",
        "numpy",
    ]
    assert "from checkpoint 2" in run(
        "batches", shards_dir, tmp_path / "rest", *options
    )
    assert [
        (row.step, row.input_ids)
        for row in read_rank(spark, f"{tmp_path}/rest", 0, rank=1).collect()
    ] == expected

    assert "|second|7 " in run(
        "orders",
        shards_dir,
        tmp_path / "orders",
        "--config",
        config_path,
        "--order",
        "numpy",
    )
    run(
        "batches",
        shards_dir,
        tmp_path / "read",
        *options[:4],
        "--stored-orders",
        tmp_path / "orders",
    )
    assert [
        (row.step, row.input_ids)
        for row in read_rank(spark, f"{tmp_path}/read", 0, rank=1).collect()
    ] == expected
