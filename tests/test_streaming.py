"""Tests for streaming jobs (duplicates, late data, restarts, batch replay) and the tables they upsert into."""

from __future__ import annotations

from collections import Counter
from datetime import datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.helpers import (
    checksum,
    executed_nodes,
    delete_checkpoint_commit,
    npy_bytes,
    make_numeric_corpus,
    make_numeric_tokenizer,
    read_rows,
    session_settings,
    load_shard_tokens,
    table,
    collect_sorted_tuples,
    read_valid_uploads,
)
from tokenloom.plans.progress import ProgressTable
from tokenloom.queries import streams
from tokenloom.settings import ShardSettings
from tokenloom.sources.keyed_table import KeyedTable
from tokenloom.sources.tables import create_literal_df
from tokenloom.streaming.corpus import ShardStream, TokenizeStream, TokenSupplyStream
from tokenloom.streaming.logs import LogTailStream, TrainingMetricsStream
from tokenloom.streaming.runtime import StreamingJob, read_landing_stream
from tokenloom.streaming.seen_ids import decode_runs, encode_runs
from tokenloom.streaming.uploads import ShardArrivalStream
from tokenloom.tokenizing.base import FunctionTokenizer
from tokenloom.tokenizing.vocabulary import create_vocabulary_tokenizer


def run_batches_with_replay(job: StreamingJob, *batches) -> None:
    """Run the job once per batch, then replay the last batch to simulate a crash just before its commit."""
    landing_dir = f"{job.output}/landing"

    def process_available_data():
        query = job.start(
            read_landing_stream(job.spark, landing_dir, batches[0].schema)
        )
        query.awaitTermination()
        return query.lastProgress.batchId

    for batch_id, batch_df in enumerate(batches):
        batch_df.write.parquet(f"{landing_dir}/{batch_id}")
        assert process_available_data() == batch_id
    delete_checkpoint_commit(job.output, batch_id)
    assert process_available_data() == batch_id


def log(spark, lines: dict[int, str], day: int):
    common_fields = {
        "run_id": 1,
        "file_name": "training_a.log",
        "shipped_at": datetime(2025, 3, day),
    }
    return table(
        spark,
        "log_lines",
        (
            {"line_no": line_no, "line": line} | common_fields
            for line_no, line in lines.items()
        ),
    )


def test_documents_are_tokenized_exactly_once(spark, tmp_path):
    job = TokenizeStream(spark, str(tmp_path), make_numeric_tokenizer())
    run_batches_with_replay(
        job,
        make_numeric_corpus(spark, [[5], None]),
        make_numeric_corpus(spark, [[5], None, []]),
    )
    assert collect_sorted_tuples(job.read()) == [(0, 0, [5, 3], 2), (2, 0, [3], 1)]


def test_deduplication_stores_one_state_row_per_id_range_and_drops_late_duplicates(
    spark, tmp_path
):
    job = TokenizeStream(spark, str(tmp_path), make_numeric_tokenizer())
    int64_bounds = [-(2**63), 2**63 - 1]
    batches = [
        [*range(-4_096, 4_096, 2), *int64_bounds],
        [*range(0, 8_192), 2**63 - 2, 7],
        [-4_096, -1, 5_000, *int64_bounds],
    ]
    for delivery_no, ids in enumerate(batches):
        batch_df = table(
            spark,
            "corpus_docs",
            (
                {"doc_id": doc_id, "text": "5", "delivery_no": delivery_no}
                for doc_id in ids
            ),
        )
        batch_df.write.parquet(f"{tmp_path}/landing/{delivery_no}")
        query = job.start(
            read_landing_stream(spark, f"{tmp_path}/landing", batch_df.schema)
        )
        query.awaitTermination()
    first_delivery_by_id = {
        doc_id: delivery_no
        for delivery_no, ids in reversed(list(enumerate(batches)))
        for doc_id in ids
    }
    assert collect_sorted_tuples(job.read().select("doc_id", "delivery_no")) == sorted(
        first_delivery_by_id.items()
    )
    assert query.lastProgress.stateOperators[0].numRowsTotal == 5


@given(st.lists(st.tuples(st.integers(0, 4_095), st.integers(1, 4_096))))
def test_run_length_encoding_round_trips_within_four_bytes_per_run(runs):
    seen = decode_runs(b"")
    for start, length in runs:
        seen[start : start + length] = True
    assert (decode_runs(encode_runs(seen)) == seen).all() and len(
        encode_runs(seen)
    ) <= 4 * len(runs)


def test_tokenize_and_supply_streams_support_vocabulary_above_broadcast_limit(
    spark, tmp_path
):
    vocab_df = table(
        spark, "vocab", ({"piece": str(token), "token": token} for token in range(200))
    )
    tokenizer = create_vocabulary_tokenizer(vocab_df, max_broadcast_pieces=100)
    batches = make_numeric_corpus(spark, [[150], None]), make_numeric_corpus(
        spark, [[150], None, [987]]
    )
    tokenize_job = TokenizeStream(spark, f"{tmp_path}/tokenized", tokenizer)
    supply_job = TokenSupplyStream(spark, f"{tmp_path}/supply", tokenizer)
    for job in (tokenize_job, supply_job):
        run_batches_with_replay(job, *batches)
    assert collect_sorted_tuples(tokenize_job.read()) == [
        (0, 0, [150, 3], 2),
        (2, 0, [9, 8, 7, 3], 4),
    ]
    assert collect_sorted_tuples(supply_job.read()) == [("hin_Deva", None, 2, 6, 0)]


def test_backlog_is_processed_in_bounded_batches(spark, tmp_path):
    job = TokenizeStream(spark, str(tmp_path), make_numeric_tokenizer())
    documents_df = make_numeric_corpus(spark, [[5], [6]])
    documents_df.write.option("maxRecordsPerFile", 1).parquet(f"{tmp_path}/landing")
    query = job.start(
        read_landing_stream(
            spark, f"{tmp_path}/landing", documents_df.schema, max_bytes_per_batch=1
        )
    )
    query.awaitTermination()
    assert (
        max(batch.numInputRows for batch in query.recentProgress) == 1
        and job.read().count() == 2
    )


def test_compaction_does_not_rewrite_large_base_part(spark, tmp_path):
    keyed_table = KeyedTable(
        spark, str(tmp_path), "id bigint, value int", ["id"], max_parts=2
    )
    keyed_table.upsert(spark.range(50_000))
    (base_part,) = tmp_path.glob("part-*")
    for value in (1, 2):
        keyed_table.upsert(spark.range(value, 4).selectExpr("id", f"{value} AS value"))
    assert collect_sorted_tuples(keyed_table.read().where("id < 5")) == [
        (0, None),
        (1, 1),
        (2, 2),
        (3, 2),
        (4, None),
    ]
    assert base_part.name in (tmp_path / "_parts.json").read_text()


def test_token_supply_counts_late_documents_and_ignores_duplicates(spark, tmp_path):
    job = TokenSupplyStream(spark, str(tmp_path), make_numeric_tokenizer())
    first_df = make_numeric_corpus(spark, [[5, 6]])
    run_batches_with_replay(
        job,
        first_df,
        first_df.union(make_numeric_corpus(spark, [[7]], first_id=-1, delivery_no=4)),
    )
    assert collect_sorted_tuples(job.read()) == [("hin_Deva", None, 2, 5, 4)]


def test_shard_stream_carries_over_remainder_and_ignores_replayed_and_empty_batches(
    spark, tmp_path
):
    job = ShardStream(
        spark,
        str(tmp_path),
        make_numeric_tokenizer(),
        ShardSettings(tokens_per_shard=4),
        "made up",
    )
    first_df = make_numeric_corpus(spark, [[10, 11, 12, 13]])
    second_df = make_numeric_corpus(spark, [[20], [21]], -5, delivery_no=2)
    run_batches_with_replay(job, first_df, first_df.limit(0), first_df.union(second_df))
    expected_shards = [[10, 11, 12, 13], [3, 20, 3, 21]]
    assert load_shard_tokens(tmp_path / "shards") == expected_shards
    metadata_df = job.read().select("shard_no", "opened_by", "closed_by", "checksum")
    assert collect_sorted_tuples(metadata_df) == [
        (0, 0, 0, checksum(expected_shards[0])),
        (1, 0, 2, checksum(expected_shards[1])),
    ]


def test_log_tail_orders_late_lines_by_line_number(spark, tmp_path):
    job = LogTailStream(spark, str(tmp_path), n_lines=3)
    first_df = log(spark, {2: "b", 5: "", 9: "z"}, day=1)
    run_batches_with_replay(
        job, first_df, log(spark, {9: "z", 7: "y"}, day=1), log(spark, {1: "a"}, day=3)
    )
    assert collect_sorted_tuples(job.read()) == [
        (1, "training_a.log", 9, datetime(2025, 3, 3), ["", "y", "z"])
    ]


def test_hourly_metrics_count_late_lines_and_ignore_duplicates(spark, tmp_path):
    def make_step_line(step, loss, day=1):
        return {
            step: f"2025-03-{day:02d} 10:15:00 INFO rank=0 step={step} loss={loss} tokens_per_sec={step}"
        }

    job = TrainingMetricsStream(spark, str(tmp_path))
    first_df = log(
        spark, make_step_line(1, "4.0") | make_step_line(9, "1.0", day=20), day=20
    )
    run_batches_with_replay(
        job,
        first_df,
        first_df.union(
            log(spark, make_step_line(2, "nan") | make_step_line(3, "2.0"), day=25)
        ),
    )
    assert collect_sorted_tuples(job.read()) == [
        (1, datetime(2025, 3, 1, 10), 3, 1, 3, 3.0, 2.0),
        (1, datetime(2025, 3, 20, 10), 1, 0, 9, 1.0, 9.0),
    ]


def test_arrival_totals_use_latest_valid_upload_per_shard(spark, tmp_path):
    def make_uploads_df(*files):
        common_fields = {"dataset_id": 1, "file_name": "hindi_shard_0.npy"}
        rows = (
            {"upload_id": day, "uploaded_at": datetime(2025, 3, day), "content": c}
            | common_fields
            for day, c in files
        )
        return table(spark, "shard_uploads", rows)

    job = ShardArrivalStream(spark, str(tmp_path), sequence_length=1)
    run_batches_with_replay(
        job,
        make_uploads_df((5, npy_bytes(range(9)))),
        make_uploads_df((6, npy_bytes(range(5))), (7, b"")),
        make_uploads_df((1, npy_bytes(range(99)))),
    )
    assert collect_sorted_tuples(job.read()) == [(1, 4, 1, 1, 5, 2)]
    assert collect_sorted_tuples(job.quarantine().select("upload_id", "reason")) == [
        (7, "bad_header")
    ]


def uploads(spark, *files):
    """Build uploads from ``(upload_id, dataset_id, shard_no, day, n_tokens)``. A null ``n_tokens`` gives a corrupt file."""
    rows = (
        {
            "upload_id": upload_id,
            "dataset_id": dataset_id,
            "file_name": None if shard_no is None else f"hindi_shard_{shard_no}.npy",
            "uploaded_at": day and datetime(2025, 3, day),
            "content": b"junk" if n_tokens is None else npy_bytes(range(n_tokens)),
        }
        for upload_id, dataset_id, shard_no, day, n_tokens in files
    )
    return table(spark, "shard_uploads", rows)


def test_arrival_stream_uses_deduplication_as_only_stateful_operator(spark, tmp_path):
    job = ShardArrivalStream(spark, str(tmp_path), sequence_length=1)
    uploads_df = uploads(
        spark, *((shard_no, 1, shard_no, 1, 2) for shard_no in range(20))
    )
    uploads_df.write.parquet(f"{tmp_path}/landing")
    query = job.start(
        read_landing_stream(spark, f"{tmp_path}/landing", uploads_df.schema)
    )
    query.awaitTermination()
    assert [
        operator.operatorName for operator in query.lastProgress.stateOperators
    ] == ["dedupe"]
    assert collect_sorted_tuples(job.read()) == [(1, 20, 0, 20, 40, 20)]


def test_arrival_stream_handles_duplicate_ids_null_keys_and_empty_inputs(
    spark, tmp_path
):
    job = ShardArrivalStream(spark, str(tmp_path), sequence_length=1)
    duplicate = (1, 1, 0, 5, 9)
    first_df = uploads(
        spark,
        duplicate,
        duplicate,
        (2, None, 0, 5, 4),
        (3, 1, 1, None, 0),
        (4, 2, None, 5, 6),
    )
    second_df = uploads(
        spark,
        (1, 1, 0, 9, 50),
        (5, None, 0, 5, 2),
        (6, 1, 1, None, 6),
        (7, 2, 0, 5, None),
    )
    run_batches_with_replay(job, first_df, first_df.limit(0), first_df.union(second_df))
    assert collect_sorted_tuples(job.read()) == [
        (None, 2, 0, 1, 2, 1),
        (1, 3, 0, 2, 15, 7),
        (2, 2, 2, 0, 0, 0),
    ]
    assert collect_sorted_tuples(job.quarantine().select("upload_id", "reason")) == [
        (4, "bad_name"),
        (7, "bad_header"),
    ]


def test_arrival_stream_validates_all_ids_without_returning_them_from_python(
    spark, tmp_path, capsys
):
    # Synthetic files: a valid multi-block file, one whose last ID is out of range, and a truncated one.
    contents = (
        npy_bytes(range(5_000)),
        npy_bytes([*range(5_000), 2**31]),
        npy_bytes(range(5_000))[:-1],
    )
    common_fields = {"dataset_id": 1, "file_name": "hindi_shard_0.npy"}
    uploads_df = table(
        spark,
        "shard_uploads",
        (
            {"upload_id": n, "content": c} | common_fields
            for n, c in enumerate(contents)
        ),
    )
    uploads_df.write.parquet(f"{tmp_path}/landing")
    job = ShardArrivalStream(spark, str(tmp_path), sequence_length=1)
    query = job.start(
        read_landing_stream(spark, f"{tmp_path}/landing", uploads_df.schema)
    )
    query.awaitTermination()
    query.explain()
    (decode_plan_line,) = (
        line for line in capsys.readouterr().out.splitlines() if "MapInArrow" in line
    )
    assert "ids#" not in decode_plan_line
    assert collect_sorted_tuples(job.read()) == [(1, 3, 2, 1, 5_000, 2_500)]
    assert collect_sorted_tuples(job.quarantine().select("reason", "content")) == [
        ("bad_id", contents[1]),
        ("truncated", contents[2]),
    ]


def test_arrival_output_file_count_depends_on_batch_size_not_state_partitions(
    spark, tmp_path
):
    def count_quarantine_files(n_uploads):
        job = ShardArrivalStream(spark, f"{tmp_path}/{n_uploads}", sequence_length=1)
        uploads_df = uploads(spark, *((n, 1, n, 1, None) for n in range(n_uploads)))
        assert collect_sorted_tuples(
            job.replay(uploads_df, uploads_df.upload_id, n_loads=1)
        ) == [(1, n_uploads, n_uploads, 0, 0, 0)]
        return len(job.quarantine().inputFiles())

    size_settings = (
        "advisoryPartitionSizeInBytes",
        "coalescePartitions.minPartitionSize",
    )
    with session_settings(
        spark, {f"spark.sql.adaptive.{name}": "16k" for name in size_settings}
    ):
        assert count_quarantine_files(40) == 1 and count_quarantine_files(10_000) > 1


@pytest.mark.parametrize("failing", ["totals", "newest"])
def test_arrivals_are_counted_exactly_once_after_crash_between_upserts(
    spark, tmp_path, monkeypatch, failing
):
    job = ShardArrivalStream(spark, str(tmp_path), sequence_length=1)
    original_upsert = KeyedTable.upsert

    def ingest_batch(name, batch_df):
        batch_df.write.parquet(f"{tmp_path}/landing/{name}")
        job.start(
            read_landing_stream(spark, f"{tmp_path}/landing", batch_df.schema)
        ).awaitTermination()

    def upsert_with_failure(keyed_table, df):
        if keyed_table.path.endswith(failing):
            raise OSError("storage is away")
        original_upsert(keyed_table, df)

    ingest_batch("first", uploads(spark, (1, 1, 0, 1, 9)))
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="storage is away"
    ):
        patch.setattr(KeyedTable, "upsert", upsert_with_failure)
        ingest_batch("second", uploads(spark, (2, 1, 0, 2, 5), (3, 1, 1, 2, 3)))
    ingest_batch("third", uploads(spark, (4, 1, 0, 3, 7)))
    assert collect_sorted_tuples(job.read()) == [(1, 4, 0, 2, 10, 5)]


def test_replayed_arrivals_match_batch_aggregation(spark, awkward_dir):
    upload_counts = Counter(
        row["dataset_id"] for row in read_rows(awkward_dir, "shard_uploads")
    )
    expected = []
    for dataset_id, n_uploads in sorted(upload_counts.items()):
        valid_uploads = [
            upload
            for upload in read_valid_uploads(awkward_dir)
            if upload["dataset_id"] == dataset_id
        ]
        shard_sizes = {
            upload["shard_no"]: len(upload["ids"]) for upload in valid_uploads
        }
        n_tokens = sum(shard_sizes.values())
        expected.append(
            (
                dataset_id,
                n_uploads,
                n_uploads - len(valid_uploads),
                len(shard_sizes),
                n_tokens,
                n_tokens // 257,
            )
        )
    assert (
        collect_sorted_tuples(streams.stream_shard_arrivals(spark, awkward_dir))
        == expected
    )


def test_upsert_replaces_all_rows_for_key_before_and_after_compaction(spark, tmp_path):
    schema = "key string, value int"
    keyed_table, expected = (
        KeyedTable(spark, str(tmp_path), schema, ["key"], max_parts=3),
        {},
    )
    assert keyed_table.read().isEmpty()
    for updates in [
        {"a": [1, 2], None: [3]},
        {"a": [4], "b": [5]},
        {None: [6, 7], "a": [8]},
        {},
        {"b": [9]},
    ]:
        keyed_table.upsert(
            create_literal_df(
                spark,
                [{"key": k, "value": v} for k in updates for v in updates[k]],
                schema,
            )
        )
        expected |= updates
        assert Counter(collect_sorted_tuples(keyed_table.read())) == Counter(
            (key, value) for key in expected for value in expected[key]
        )


def test_keyed_table_read_merges_parts_with_single_join(spark, tmp_path):
    schema = "key string, value int"
    keyed_table = KeyedTable(spark, str(tmp_path), schema, ["key"])
    for value, keys in enumerate(
        [["a", "a", "b", None], ["b", "c", None, None], [], ["c", "c"]]
    ):
        keyed_table.upsert(
            create_literal_df(
                spark, [{"key": key, "value": value} for key in keys], schema
            )
        )
    result_df = keyed_table.read()
    assert collect_sorted_tuples(result_df) == [
        (None, 1),
        (None, 1),
        ("a", 0),
        ("a", 0),
        ("b", 1),
        ("c", 3),
        ("c", 3),
    ]
    assert sum("Join" in node.nodeName() for node in executed_nodes(result_df)) == 1


def test_progress_keeps_latest_record_and_quarantines_invalid_counters(spark, tmp_path):
    def make_progress_df(*rows):
        common_fields = {"run_id": 1, "stage": "a", "saved_at": datetime(2025, 3, 1)}
        records = (
            {"record_id": n, "step": step, "consumed_samples": counter} | common_fields
            for n, step, counter in rows
        )
        return table(spark, "stage_progress", records)

    progress_table = ProgressTable(spark, str(tmp_path))
    first_df = make_progress_df((1, 20, 80), (2, 30, None), (2, 30, None))
    for batch_df in (first_df, make_progress_df((3, 10, 40), (4, 40, -1)), first_df):
        progress_table.merge(batch_df)
    assert collect_sorted_tuples(
        progress_table.current.read().select("record_id", "step", "consumed_samples")
    ) == [(1, 20, 80)]
    quarantine_df = progress_table.quarantine.read().select("record_id", "reason")
    assert collect_sorted_tuples(quarantine_df) == [
        (2, "no_counter"),
        (4, "negative_counter"),
    ]


def test_large_delivery_is_tokenized_in_bounded_batches(spark, tmp_path):
    batch_size_tokenizer = FunctionTokenizer(
        lambda texts: [[len(texts), sum(map(len, texts))]] * len(texts),
        "sizes",
        1 << 30,
        3,
    )
    columns = (
        "id AS doc_id",
        "0 AS delivery_no",
        "repeat('a', if(id < 60, 50000, 1)) AS text",
    )
    delivery_df = spark.range(3_000, numPartitions=1).selectExpr(*columns)
    result_df = TokenizeStream(spark, str(tmp_path), batch_size_tokenizer).replay(
        delivery_df, delivery_df.delivery_no, n_loads=1
    )
    n_documents, max_batch_rows, max_batch_bytes = result_df.selectExpr(
        "count(*)", "max(ids[0])", "max(ids[1])"
    ).first()
    assert (
        n_documents == 3_000 and max_batch_rows <= 1_024 and max_batch_bytes < 1_200_000
    )
