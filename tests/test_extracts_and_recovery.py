"""Tests for extracting a run's training tokens and recovering documents from shards."""

from __future__ import annotations

from dataclasses import asdict, replace

import numpy as np
import pytest

from tests.helpers import (
    checksum,
    hash_permutation,
    npy_bytes,
    make_numeric_tokenizer,
    table,
    collect_sorted_tuples,
)
from tokenloom.operators.blocks import TokenStreams
from tokenloom.operators.placement import plan_runs, single_run
from tokenloom.operators.recovery import recover_documents, split_documents
from tokenloom.operators.stages import plan_stages, stage_ranges
from tokenloom.plans.extracts import extract_ranges, open_extract, write_extract
from tokenloom.plans.folders import open_folders
from tokenloom.plans.loading import write_batches
from tokenloom.settings import BatchSettings
from tokenloom.sources.listing import create_folder_table
from tokenloom.sources.tables import create_literal_df
from tokenloom.tokenizing.pretrained import PretrainedTokenizer
from tokenloom.tokenizing.vocabulary import create_vocabulary_tokenizer

RUN_SETTINGS = BatchSettings(
    sequence_length=9, dp=2, micro_batch_size=2, accumulation=1, train_steps=8
)
SHARD_TOKENS = 25


def make_shard_folder(spark, folder, stream, tokens_per_shard, **options):
    for shard_no, start in enumerate(range(0, len(stream), tokens_per_shard)):
        (folder / f"hindi_shard_{shard_no:05d}.npy").write_bytes(
            npy_bytes(stream[start : start + tokens_per_shard])
        )
    return open_folders(create_folder_table(spark, [str(folder)]), **options)


@pytest.fixture(scope="module")
def extracted(spark, tmp_path_factory):
    """Write an extract where run 0 has two stages, run 1 has none, and run 2 uses a dataset with no shards."""
    folder = tmp_path_factory.mktemp("extract")
    streams = make_shard_folder(
        spark, folder, np.arange(1_000), SHARD_TOKENS, max_gap=0
    )
    runs_df = table(
        spark,
        "train_runs",
        ({"run_id": n, "dataset_id": n // 2} | asdict(RUN_SETTINGS) for n in range(3)),
    )
    stage_rows = [
        (0, 0, "a", 1, 5),
        (0, 1, "b", 4, 6),
        (2, 0, "a", 1, 5),
        (9, 0, "a", 1, 5),
    ]
    columns = ("run_id", "stage_no", "stage", "start_step", "shuffle_key")
    stages_df = table(
        spark,
        "run_stages",
        (dict(zip(columns, row, strict=True)) for row in stage_rows),
    )
    extract = write_extract(runs_df, stages_df, streams, f"{folder}/extract")
    return (
        extract,
        streams.bytes_read.value,
        f"{folder}/extract",
        stage_ranges(runs_df.where("run_id = 0"), stages_df),
    )


def test_extract_reads_and_stores_only_required_ranges(extracted):
    extract, bytes_read, *_ = extracted
    samples = {*hash_permutation(5, 100)[:12], *hash_permutation(6, 100)[:20]}
    tokens = np.array(
        [10 * sample + offset for sample in sorted(samples) for offset in range(10)]
    )
    ranges = np.split(
        tokens,
        np.flatnonzero((np.diff(tokens) > 1) | (tokens[1:] % SHARD_TOKENS == 0)) + 1,
    )
    expected = [
        (0, *divmod(ids[0], SHARD_TOKENS), len(ids), checksum(ids)) for ids in ranges
    ]
    assert collect_sorted_tuples(
        extract_ranges(extract.tokens)
    ) == expected and bytes_read == 4 * len(tokens)
    assert collect_sorted_tuples(extract.runs) == [
        (0, 0, 1_000, len(tokens), None),
        (1, 0, 1_000, 0, None),
        (2, 1, 0, 0, "no_shards"),
    ]


def test_extract_yields_same_batches_as_full_dataset(spark, extracted, tmp_path):
    *_, path, stages_df = extracted
    streams = open_extract(spark, path, run_id=0)
    batches_df = write_batches(
        plan_stages(stages_df, streams.lengths), streams, str(tmp_path)
    ).rows
    samples_by_step = np.reshape(
        hash_permutation(5, 100)[:12] + hash_permutation(6, 100)[:20], (8, 2, 2)
    )
    expected = [
        (
            step + 1,
            rank,
            [
                list(range(10 * sample, 10 * sample + 9))
                for sample in samples_by_step[step, :, rank]
            ],
        )
        for step in range(8)
        for rank in range(2)
    ]
    assert (
        collect_sorted_tuples(batches_df.select("step", "rank", "input_ids"))
        == expected
    )


def test_extract_rejects_mismatched_settings(spark, extracted, tmp_path):
    streams = open_extract(spark, extracted[2], run_id=0)
    with pytest.raises(ValueError, match="other settings"):
        write_batches(
            plan_runs(single_run(spark, replace(RUN_SETTINGS, dp=4)), streams.lengths),
            streams,
            str(tmp_path),
        )


def test_long_range_checksum_wraps_on_overflow(spark):
    position_exprs = (
        "0L AS run_id",
        "0L AS shard_no",
        "0L AS stretch",
        "7 + 1000 * id AS local_start",
    )
    chunks_df = spark.range(200).selectExpr(
        *position_exprs, f"array_repeat({2**31 - 1}, 1000) AS ids"
    )
    expected_checksum = (checksum([2**31 - 1] * 200_000) + 2**63) % 2**64 - 2**63
    assert collect_sorted_tuples(extract_ranges(chunks_df)) == [
        (0, 0, 7, 200_000, expected_checksum)
    ]


def blocks(spark, *datasets):
    rows = (
        {
            "dataset_id": dataset_id,
            "shard_no": 5 * (index // 2),
            "block_no": index % 2,
            "ids": ids,
        }
        for dataset_id, dataset_blocks in enumerate(datasets)
        for index, ids in enumerate(dataset_blocks)
    )
    return TokenStreams(table(spark, "shard_blocks", rows))


@pytest.mark.parametrize("max_broadcast_pieces", [100, 1])
def test_recovers_documents_across_block_and_shard_boundaries(
    spark, max_broadcast_pieces
):
    pieces = {1: "<unk>", 3: "</s>", 4: "a", 5: "कि"}
    vocab_df = table(
        spark,
        "vocab",
        ({"piece": piece, "token": token} for token, piece in pieces.items()),
    )
    streams = blocks(
        spark, [[3, 4], [], [5], [4, 3, 3, 1, 99, 3], [3], [5]], [[]], [[4, 3]]
    )
    assert collect_sorted_tuples(
        recover_documents(
            streams,
            create_vocabulary_tokenizer(vocab_df, "vocab", max_broadcast_pieces),
        )
    ) == [
        (0, 0, 0, 1, True, "", 0),
        (0, 1, 1, 4, True, "a कि a", 0),
        (0, 2, 5, 1, True, "", 0),
        (0, 3, 6, 3, True, "<unk> <unk>", 2),
        (0, 4, 9, 1, True, "", 0),
        (0, 5, 10, 1, False, "कि", 0),
        (2, 0, 0, 2, True, "a", 0),
    ]


@pytest.mark.parametrize(
    "model", ["piece_bpe_32k.model", "byte_bpe_50k.json", "byte_bpe_50k.tiktoken"]
)
def test_text_round_trips_through_shard_files(spark, tmp_path, model):
    texts = ["नमस्ते दुनिया 🙂", "", "two\nlines " * 400]
    tokenizer = PretrainedTokenizer(spark, model)
    encoded_df = tokenizer.tokenize(
        create_literal_df(spark, [{"text": text} for text in texts], "text string")
    )
    stream = [token for row in encoded_df.collect() for token in row.ids] + [2**31 - 1]
    recovered_df = recover_documents(
        make_shard_folder(spark, tmp_path, stream, 500), tokenizer
    )
    expected = [
        *((doc_no, True, text, 0) for doc_no, text in enumerate(texts)),
        (3, False, "<unk>", 1),
    ]
    assert (
        collect_sorted_tuples(
            recovered_df.select("doc_no", "complete", "text", "n_unknown")
        )
        == expected
    )


def test_wrong_eos_token_raises_before_dataset_collapses_into_one_row(spark):
    with pytest.raises(ValueError, match="dataset 0 has no EOS 2 in 6 tokens"):
        split_documents(
            blocks(spark, [[4, 3], [5, 3], [4, 3]]), eos_token=2, max_tokens=5
        )


def test_function_tokenizer_does_not_support_decode(spark):
    with pytest.raises(ValueError, match="back into text"):
        make_numeric_tokenizer().decode(table(spark, "shard_blocks", []))
