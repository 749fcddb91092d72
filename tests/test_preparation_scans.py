"""Tests for how many times shard preparation scans its input and staged data."""

from __future__ import annotations

from dataclasses import replace

import pytest

from tests.helpers import (
    LARGE_DATA_CONF,
    sum_plan_metric,
    make_numeric_corpus,
    make_numeric_tokenizer,
    session_settings,
    load_shard_tokens,
    split_full_chunks,
    build_token_stream,
)
from tokenloom.plans import preparation
from tokenloom.plans.preparation import ShardFolder
from tokenloom.plans.subsets import prepare_subsets
from tokenloom.scratch import checkpoint
from tokenloom.settings import ShardSettings
from tokenloom.sources.corpus import Corpus
from tokenloom.sources.tables import write_table
from tokenloom.streaming.corpus import ShardStream
from tokenloom.streaming.runtime import read_landing_stream

DOCUMENTS = [[10, 11, 12], [], None, [20, 21, 22, 23, 24, 25], [30, 31], [40, 41, 42]]
FOUR_TOKEN_SETTINGS = ShardSettings(tokens_per_shard=4)


@pytest.fixture
def rows_scanned(spark, monkeypatch):
    """Return a function that counts Parquet rows scanned so far for a given column, excluding table writes."""
    df_class, dfs = type(spark.range(0)), []

    def record_calls(action):
        def wrapper(df):
            dfs.append(df)
            return action(df)

        return wrapper

    for name in ("checkpoint", "collect"):
        monkeypatch.setattr(df_class, name, record_calls(getattr(df_class, name)))
    # count() and isEmpty() execute separate plans whose metrics are not accessible.
    monkeypatch.setattr(df_class, "count", lambda df: len(df.select("*").collect()))
    monkeypatch.setattr(df_class, "isEmpty", lambda df: not df.take(1))
    return lambda column: sum_plan_metric(dfs, "Scan parquet", column, "numOutputRows")


def prepare_and_read_subsets(corpus, folder, settings=FOUR_TOKEN_SETTINGS) -> dict:
    corpus.write.parquet(f"{folder}/corpus")
    source = Corpus(f"{folder}/corpus", subset=None)
    manifests = prepare_subsets(
        corpus.sparkSession, source, f"{folder}/out", make_numeric_tokenizer(), settings
    )
    return {
        row.subset: (row.total_tokens, load_shard_tokens(row.folder))
        for row in manifests.collect()
    }


def test_prepare_subsets_scans_staged_lengths_and_ids_once_each(
    spark, as_if_large, tmp_path, rows_scanned
):
    corpus = make_numeric_corpus(spark, [[7]] * 30).union(
        make_numeric_corpus(spark, [[8]] * 20, 1 << 40, subset="other")
    )
    assert prepare_and_read_subsets(corpus, tmp_path) == {
        "hin_Deva": (60, [[7, 3, 7, 3]] * 15),
        "other": (40, [[8, 3, 8, 3]] * 10),
    }
    assert (rows_scanned("ids"), rows_scanned("n_tokens")) == (50, 100)


@pytest.mark.parametrize("budget", [None, 12])
def test_prepare_subsets_handles_duplicates_null_texts_and_extreme_ids(
    spark, as_if_large, tmp_path, budget
):
    corpus = (
        make_numeric_corpus(spark, DOCUMENTS[:3], -(2**63))
        .union(make_numeric_corpus(spark, DOCUMENTS[3:], 2**63 - 3))
        .union(make_numeric_corpus(spark, [None], 10, subset="without_text"))
        .union(make_numeric_corpus(spark, [[]], 20, subset="empty_text"))
        .union(make_numeric_corpus(spark, [[9] * 9], 30, subset=None))
    )
    shards = split_full_chunks(build_token_stream(DOCUMENTS)[:budget], 4)
    prepared = prepare_and_read_subsets(
        corpus.union(corpus), tmp_path, replace(FOUR_TOKEN_SETTINGS, budget=budget)
    )
    assert prepared == {"hin_Deva": (4 * len(shards), shards), "empty_text": (0, [])}


def test_prepare_subsets_rejects_null_doc_id(spark, as_if_large, tmp_path):
    with pytest.raises(ValueError, match="no doc_id"):
        prepare_and_read_subsets(
            make_numeric_corpus(spark, DOCUMENTS).union(
                make_numeric_corpus(spark, [[5]], doc_id=None)
            ),
            tmp_path,
        )


@pytest.mark.parametrize(
    ("settings", "n_offset_scans"), [({}, 1), (LARGE_DATA_CONF, 2)]
)
def test_extend_sizes_delivery_in_one_pass_without_rescanning_for_totals(
    spark, tmp_path, monkeypatch, rows_scanned, settings, n_offset_scans
):
    folder = ShardFolder(
        spark,
        f"{tmp_path}/shards",
        make_numeric_tokenizer(),
        FOUR_TOKEN_SETTINGS,
        "made up",
    )
    folder.extend(make_numeric_corpus(spark, DOCUMENTS))
    delivery = write_table(
        make_numeric_corpus(spark, [[7]] * 50, 10, delivery_no=1),
        f"{tmp_path}/delivery",
    )
    rows_before = rows_scanned("delivery_no")
    # Checkpoint before writing to capture metrics for the scans that build the index.
    monkeypatch.setattr(
        preparation, "write_table", lambda df, path: write_table(checkpoint(df), path)
    )
    with session_settings(spark, settings):
        assert folder.extend(delivery).total_tokens == 116
    assert rows_scanned("delivery_no") - rows_before == 50 * (1 + n_offset_scans)


def run_micro_batch(job: ShardStream, batch_id: int, batch_df):
    batch_df.write.parquet(f"{job.output}/landing/{batch_id}")
    query = job.start(
        read_landing_stream(job.spark, f"{job.output}/landing", batch_df.schema)
    )
    query.awaitTermination()
    return query


@pytest.mark.parametrize("dropped", [[], ["delivery_no"]])
def test_shard_stream_prunes_unused_columns(spark, tmp_path, capsys, dropped):
    job = ShardStream(
        spark, str(tmp_path), make_numeric_tokenizer(), FOUR_TOKEN_SETTINGS, "made up"
    )
    run_micro_batch(
        job, 0, make_numeric_corpus(spark, DOCUMENTS).drop(*dropped)
    ).explain()
    columns = "doc_id:bigint,text:string" + ("" if dropped else ",delivery_no:int")
    assert f"ReadSchema: struct<{columns}>" in capsys.readouterr().out
    assert load_shard_tokens(tmp_path / "shards") == split_full_chunks(
        build_token_stream(DOCUMENTS), 4
    )


def test_shard_stream_handles_duplicates_and_null_fields(spark, tmp_path):
    job = ShardStream(
        spark, str(tmp_path), make_numeric_tokenizer(), FOUR_TOKEN_SETTINGS, "made up"
    )
    first_df = make_numeric_corpus(spark, DOCUMENTS)
    null_text_df = make_numeric_corpus(spark, [None], 10, delivery_no=1)
    later_df = make_numeric_corpus(spark, [[60]], 20, delivery_no=2)
    null_delivery_df = make_numeric_corpus(spark, [[50, 51]], 30, delivery_no=None)
    null_id_df = make_numeric_corpus(spark, [[9]], doc_id=None)
    mixed_df = first_df.union(later_df).union(null_delivery_df).union(null_id_df)
    for batch_id, batch_df in enumerate(
        [first_df, first_df.limit(0), null_text_df, mixed_df.union(mixed_df)]
    ):
        run_micro_batch(job, batch_id, batch_df)
    assert load_shard_tokens(tmp_path / "shards") == split_full_chunks(
        build_token_stream([*DOCUMENTS, [50, 51], [60]]), 4
    )
    folder = ShardFolder(
        spark,
        f"{tmp_path}/shards",
        make_numeric_tokenizer(),
        FOUR_TOKEN_SETTINGS,
        "made up",
        "resume",
    )
    assert (
        folder.stream_tokens,
        folder.last_delivery,
        folder.report().null_texts_skipped,
    ) == (24, 2, 2)
    with pytest.raises(Exception, match="1 rows have no doc_id"):
        run_micro_batch(
            job, 4, make_numeric_corpus(spark, [[9]], doc_id=None, delivery_no=3)
        )
