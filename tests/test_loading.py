"""Tests for sample ordering and the output tables of the loading jobs."""

from __future__ import annotations

import json
from dataclasses import asdict
from functools import partial
from itertools import pairwise
from operator import itemgetter

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.helpers import (
    hash_permutation,
    make_numeric_tokenizer,
    read_rows,
    split_full_chunks,
    read_token_streams,
    build_token_stream,
    subword_ids,
    table,
    read_training_texts,
    collect_sorted_tuples,
)
from tokenloom.operators import shuffle
from tokenloom.operators.blocks import TokenStreams
from tokenloom.operators.placement import plan_runs, single_run
from tokenloom.operators.shuffle import digest_histograms, hash_order, explode_positions
from tokenloom.operators.stages import (
    plan_resume,
    plan_stages,
    stage_ranges,
    with_progress,
)
from tokenloom.operators.twister import flag_invalid_shuffle_keys, twister_order
from tokenloom.plans import segments
from tokenloom.plans.end_to_end import trial_run
from tokenloom.plans.loading import (
    read_rank,
    write_batches,
    write_placements,
    write_resumed_batches,
)
from tokenloom.plans.restarts import find_restart_on_disk
from tokenloom.queries import datasets, loading, samples
from tokenloom.settings import BatchSettings, ShardSettings
from tokenloom.sources.tables import SCHEMAS, write_table

TOKEN_PAIR_SETTINGS = BatchSettings(
    sequence_length=1, dp=2, micro_batch_size=2, accumulation=1, train_steps=9
)


def make_sequential_streams(spark, n_tokens: int) -> TokenStreams:
    """Build a token stream for dataset 0 in which each token ID equals its position."""
    blocks = enumerate(np.array_split(np.arange(n_tokens), 3))
    return TokenStreams(
        table(
            spark,
            "shard_blocks",
            (
                {"dataset_id": 0, "shard_no": n, "block_no": 0, "ids": ids}
                for n, ids in blocks
            ),
        )
    )


def numpy_permutation(key: int, size: int) -> list[int]:
    return np.random.RandomState(key).permutation(size).tolist()


@pytest.mark.parametrize(
    ("order", "permutation"),
    [
        (hash_order, hash_permutation),
        (partial(hash_order, max_array_samples=9), hash_permutation),
        (twister_order, numpy_permutation),
        (partial(twister_order, max_task_samples=9), numpy_permutation),
    ],
    ids=["hash", "hash in buckets", "twister", "twister in chunks"],
)
def test_orders_match_reference_permutations(spark, as_if_large, order, permutation):
    cases = [
        (0, 42, 0),
        (1, 42, 1),
        (2, 42, 10),
        (3, 42, 10),
        (4, 7, 257),
        (5, 2**32 - 1, 5_000),
    ]
    orders = spark.createDataFrame(
        cases, "dataset_id bigint, shuffle_key bigint, n_samples bigint"
    )
    plans = orders.selectExpr("*", "0L AS first_position", "n_samples AS end_position")
    expected = [
        (dataset, *entry)
        for dataset, key, size in cases
        for entry in enumerate(permutation(key, size))
    ]
    assert (
        collect_sorted_tuples(
            explode_positions(plans, order).select(
                "dataset_id", "position", "sample_id"
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    ("digits", "most_sorted"), [(shuffle.HISTOGRAM_DIGITS, 3_500), (1, 25_000)]
)
def test_high_positions_sort_only_matching_buckets(
    spark, monkeypatch, tmp_path, digits, most_sorted
):
    monkeypatch.setattr(shuffle, "HISTOGRAM_DIGITS", digits)
    requested_ranges = [(9, 99_999, 100_000), (9, 61_000, 62_000), (8, 70_000, 70_001)]
    plans = spark.createDataFrame(
        requested_ranges,
        "shuffle_key bigint, first_position bigint, end_position bigint",
    )
    plans = plans.selectExpr("0L AS dataset_id", "100000L AS n_samples", "*")
    histograms = write_table(
        digest_histograms(plans.where("shuffle_key = 9")), f"{tmp_path}/histograms"
    )
    order = partial(hash_order, histograms=histograms)
    permutations = {key: hash_permutation(key, 100_000) for key in (8, 9)}
    expected = sorted(
        (key, position, permutations[key][position])
        for key, start, end in requested_ranges
        for position in range(start, end)
    )
    assert (
        collect_sorted_tuples(
            explode_positions(plans, order).select(
                "shuffle_key", "position", "sample_id"
            )
        )
        == expected
    )
    assert (
        sum(len(span.sample_ids) for span in hash_order(plans).collect()) < most_sorted
    )


def test_short_run_sorts_only_lowest_digests(spark):
    plan = spark.sql(
        "SELECT 0L AS dataset_id, 9L AS shuffle_key, 200000L AS n_samples, 3000L AS end_position"
    )
    assert sum(len(span.sample_ids) for span in hash_order(plan).collect()) < 6_000
    positions = explode_positions(
        plan.selectExpr("*", "1000L AS first_position")
    ).select("position", "sample_id")
    assert (
        collect_sorted_tuples(positions)
        == list(enumerate(hash_permutation(9, 200_000)))[1_000:3_000]
    )


def test_rejects_shuffle_keys_outside_numpy_seed_range(spark):
    plans = spark.createDataFrame(
        [(key, None) for key in (-1, 0, 2**32)], "shuffle_key bigint, error string"
    )
    assert [
        error for _, error in collect_sorted_tuples(flag_invalid_shuffle_keys(plans))
    ] == ["bad_shuffle_key", None, "bad_shuffle_key"]


def test_reference_permutations_match_known_values():
    assert hash_permutation(42, 10) == [8, 5, 6, 3, 7, 1, 9, 2, 4, 0]
    assert numpy_permutation(42, 10) == [8, 1, 5, 0, 7, 2, 9, 4, 3, 6]


def test_twister_shuffle_matches_numpy_permutation(spark, awkward_dir):
    expected = []
    for dataset, stream in sorted(read_token_streams(awkward_dir).items()):
        sample_tokens = split_full_chunks(stream, 257)
        expected += [
            (dataset, position, n, sample_tokens[n])
            for position, n in enumerate(numpy_permutation(42, len(sample_tokens)))
        ]
    assert (
        collect_sorted_tuples(samples.shuffle_samples_twister(spark, awkward_dir))
        == expected
    )


def test_rank_batches_match_single_machine_loader(spark, tmp_path):
    runs = table(
        spark,
        "train_runs",
        ({"run_id": n, "dataset_id": n, **asdict(TOKEN_PAIR_SETTINGS)} for n in (0, 1)),
    )
    streams = make_sequential_streams(spark, 21)

    plans, _ = write_batches(
        plan_runs(runs, streams.lengths), streams, str(tmp_path), twister_order
    )

    for rank, batches in enumerate([[[8, 5], [7, 9]], [[1, 0], [2, 4]]]):
        rows = read_rank(spark, str(tmp_path), run_id=0, rank=rank).collect()
        assert [row.input_ids for row in rows] == [
            [[2 * sample] for sample in batch] for batch in batches
        ]
        assert [row.label_ids for row in rows] == [
            [[2 * sample + 1] for sample in batch] for batch in batches
        ]
    report = plans.select(
        "run_id", "total_tokens", "available_samples", "used_samples", "error"
    )
    assert collect_sorted_tuples(report) == [
        (0, 21, 10, 8, None),
        (1, 0, 0, 0, "no_shards"),
    ]


def test_staged_batches_match_reference_loader_per_stage_and_rank(spark, awkward_dir):
    streams = read_token_streams(awkward_dir)
    stage_rows = read_rows(awkward_dir, "run_stages")
    expected = []
    for run in read_rows(awkward_dir, "train_runs"):
        dp = run["dp"]
        micro_batch_size = run["micro_batch_size"]
        accumulation = run["accumulation"]
        stages = sorted(
            (s for s in stage_rows if s["run_id"] == run["run_id"]),
            key=itemgetter("start_step", "stage_no"),
        )
        if len({stage["stage"] for stage in stages}) < len(stages):
            continue
        sample_tokens = split_full_chunks(
            streams[run["dataset_id"]], run["sequence_length"] + 1
        )
        for stage, next_stage in pairwise(
            [*stages, {"start_step": run["train_steps"] + 1}]
        ):
            n_steps = max(
                0,
                min(next_stage["start_step"], run["train_steps"] + 1)
                - stage["start_step"],
            )
            order = numpy_permutation(stage["shuffle_key"], len(sample_tokens))[
                : n_steps * dp * micro_batch_size * accumulation
            ]
            for rank in range(dp):
                for batch_no, batch in enumerate(
                    split_full_chunks(
                        order[rank : len(order) // dp * dp : dp], micro_batch_size
                    )
                ):
                    batch_key = (
                        run["run_id"],
                        stage["start_step"] + batch_no // accumulation,
                        rank,
                        batch_no,
                    )
                    expected.append(
                        (
                            *batch_key,
                            [sample_tokens[n][:-1] for n in batch],
                            [sample_tokens[n][1:] for n in batch],
                        )
                    )
    assert collect_sorted_tuples(
        loading.staged_batches_twister(spark, awkward_dir)
    ) == sorted(expected)


def test_segments_can_be_read_in_order_without_spark(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(segments, "MAX_SEGMENT_TOKENS", 100)
    streams = make_sequential_streams(spark, 1_200)
    run = single_run(
        spark,
        BatchSettings(
            sequence_length=4, dp=2, micro_batch_size=1, accumulation=2, train_steps=999
        ),
    )
    write_batches(plan_runs(run, streams.lengths), streams, str(tmp_path))
    segments.write_shuffled(streams, 4, str(tmp_path / "shuffled"))

    for folder, column, n_segments in (
        ("batches/rank=1", "micro_batch", 6),
        ("shuffled", "position", 12),
    ):
        files = [
            file
            for n in range(n_segments)
            for file in (tmp_path / folder).glob(f"segment={n}/*.parquet")
        ]
        assert [
            pq.ParquetFile(file).read()[column].to_pylist() for file in files
        ] == split_full_chunks(range(20 * n_segments), 20)


def test_resume_returns_remaining_placements_and_reports_rejected_stages(
    spark, tmp_path
):
    stage_specs = [("warm up", 1, 1), ("steady", 4, 2), ("cool down", 8, 3)]
    rows = [(0, stage_no, *stage) for stage_no, stage in enumerate(stage_specs)]
    stages = spark.createDataFrame(rows, SCHEMAS["run_stages"])
    ranges = stage_ranges(single_run(spark, TOKEN_PAIR_SETTINGS), stages)
    lengths = make_sequential_streams(spark, 200).lengths
    progress_records = [
        {"stage": "warm up", "consumed_samples": 12},
        {"stage": "steady", "consumed_samples": 8},
    ]
    progress = table(
        spark,
        "stage_progress",
        (record | {"run_id": 0, "step": 5} for record in progress_records),
    )

    full_df = write_placements(
        plan_stages(ranges, lengths), str(tmp_path / "whole")
    ).rows
    plans, resumed_df = write_placements(
        plan_resume(with_progress(ranges, progress), lengths), str(tmp_path / "rest")
    )

    assert (
        collect_sorted_tuples(resumed_df)
        == collect_sorted_tuples(full_df.where("step IN (6, 7)"))
        and resumed_df.count() == 8
    )
    assert collect_sorted_tuples(
        plans.select("stage_no", "consumed_samples", "remaining_steps", "error")
    ) == [
        (0, 12, 0, None),
        (1, 8, 2, None),
        (2, None, 2, "no_progress"),
    ]


@pytest.mark.parametrize(
    ("order", "step"), [(hash_order, None), (twister_order, 2)], ids=["newest", "named"]
)
def test_consumed_and_resumed_batches_match_uninterrupted_run(
    spark, tmp_path, order, step
):
    for checkpoint_step, consumed_counts in {2: (8, 0), 6: (12, 12)}.items():
        stages = [
            {"name": name, "consumed_train_samples": n}
            for name, n in zip("ab", consumed_counts, strict=True)
        ]
        (tmp_path / f"saved/{checkpoint_step}").mkdir(parents=True)
        (tmp_path / f"saved/{checkpoint_step}/progress.json").write_text(
            json.dumps({"data_stages": stages})
        )
    (tmp_path / "saved/8").mkdir()
    settings = asdict(TOKEN_PAIR_SETTINGS) | {"checkpoint_interval": 2}
    checkpoint_dirs = enumerate([f"{tmp_path}/saved", f"{tmp_path}/never saved"])
    rows = (
        {"run_id": n, "dataset_id": n, "checkpoints_path": path} | settings
        for n, path in checkpoint_dirs
    )
    runs = table(spark, "train_runs", rows)
    stages = spark.createDataFrame(
        [(0, 0, "a", 1, 1), (0, 1, "b", 4, 2), (1, 0, "a", 1, 1)], SCHEMAS["run_stages"]
    )
    streams = make_sequential_streams(spark, 200)
    columns = ["stage_no", "micro_batch", "rank", "input_ids", "label_ids"]

    restart = find_restart_on_disk(runs, stages, step)
    assert collect_sorted_tuples(restart.checkpoints) == (
        [(0, step), (1, None)] if step else [(0, 6), (1, 0)]
    )
    full_run = write_batches(
        plan_stages(stage_ranges(runs, stages), streams.lengths),
        streams,
        f"{tmp_path}/whole",
        order,
    )
    resumed_run = write_resumed_batches(
        restart.stages, streams, f"{tmp_path}/rest", True, order
    )
    assert collect_sorted_tuples(resumed_run.rows) == collect_sorted_tuples(
        full_run.rows.where(f"step > {step or 6}")
    )
    assert collect_sorted_tuples(
        resumed_run.plans.where("run_id = 1").select("error")
    ) == [("no_progress" if step else "no_shards",)]

    replayed_run = write_resumed_batches(
        restart.stages, streams, f"{tmp_path}/again", False, order
    )
    first_steps = full_run.rows.where(
        "step = 1 OR step >= 4" if step else "step IN (4, 5, 6)"
    )
    assert collect_sorted_tuples(
        replayed_run.rows.select(*columns)
    ) == collect_sorted_tuples(first_steps.select(*columns))


def test_corpus_to_batches_matches_sequential_reference(
    spark, as_if_large, awkward_dir
):
    stream = build_token_stream(
        map(subword_ids, read_training_texts(awkward_dir)["hin_Deva"].values()), eos=2
    )
    sample_tokens = split_full_chunks(stream[: len(stream) // 10_000 * 10_000], 2_049)
    used_sample_ids = hash_permutation(42, len(sample_tokens))[
        : len(sample_tokens) // 32 * 32
    ]
    expected = [
        (
            p,
            n,
            p % 8,
            p // 8 % 4,
            p // 32,
            1 + p // 256,
            sample_tokens[n][:-1],
            sample_tokens[n][1:],
        )
        for p, n in enumerate(used_sample_ids)
    ]
    assert (
        expected
        and collect_sorted_tuples(loading.corpus_to_batches(spark, awkward_dir))
        == expected
    )


def test_trial_run_accepts_custom_sort_key_and_tokenizer(spark, as_if_large):
    rows = [
        ("b", 1, "7 8 9"),
        ("a", 10, "4 5"),
        ("a", 9, "1 2"),
        ("a", 9, "1 2"),
        ("a", 11, None),
    ]
    texts = spark.createDataFrame(rows, "book string, page int, text string")
    batch_settings = BatchSettings(
        sequence_length=2, dp=1, micro_batch_size=1, accumulation=1, train_steps=5
    )
    placements = trial_run(
        texts,
        ["book", "page"],
        make_numeric_tokenizer(),
        ShardSettings(tokens_per_shard=5),
        batch_settings,
    )
    assert collect_sorted_tuples(placements.select("sample_id", "ids")) == [
        (0, [1, 2, 3]),
        (1, [4, 5, 3]),
        (2, [7, 8, 9]),
    ]


def test_trial_run_on_standard_documents(spark, data_root):
    rows = collect_sorted_tuples(
        loading.smoke_run_batches(spark, str(data_root / "sf0.001"))
    )
    assert len(rows) == 272 and [row[1] for row in rows[:4]] == [47, 19, 139, 213]
    assert [row[-1] for row in rows if row[1] == 0] == [
        "9a15082dcc766acb9ccdc48457a3853f"
    ]


def test_distinct_ids_are_counted_exactly(spark, awkward_dir):
    streams = sorted(read_token_streams(awkward_dir).items())
    expected = [
        (dataset, len(ids), max(ids), len(set(ids))) for dataset, ids in streams if ids
    ]
    assert (
        collect_sorted_tuples(datasets.distinct_tokens_estimate(spark, awkward_dir))
        == expected
    )
