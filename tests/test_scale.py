"""Tests for cluster-scale behavior: pushdown, data skew handling, and recovery from task failures."""

from __future__ import annotations

from dataclasses import asdict
from functools import partial
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import (
    make_numeric_corpus,
    make_numeric_tokenizer,
    session_settings,
    load_shard_tokens,
    split_full_chunks,
    table,
)
from tokenloom.operators.blocks import TokenStreams, block_offsets
from tokenloom.operators.corpus import project_text
from tokenloom.operators.documents import document_offsets
from tokenloom.operators.joins import join_skewed_groups, lookup_join, row_count
from tokenloom.operators.logs import tail_lines
from tokenloom.operators.lookups import fetch_samples, token_at, token_range
from tokenloom.operators.run_reports import resume_lineage
from tokenloom.operators.shuffle import explode_positions
from tokenloom.plans.folders import folder_inventory, shard_layouts
from tokenloom.plans.preparation import ShardFolder
from tokenloom.queries.inputs import get_hindi_corpus
from tokenloom.scratch import checkpoint, get_shared_folder
from tokenloom.settings import TRIAL_RUN, ShardSettings
from tokenloom.sources.listing import create_folder_table
from tokenloom.sources.shard_writer import write_shard_files
from tokenloom.sources.tables import read_table
from tokenloom.tokenizing.base import FunctionTokenizer

N_ROWS = 1 << 20


def get_explain_output(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_predicate_pushdown_and_column_pruning_apply_to_corpus_scan(
    spark, awkward_dir, capsys
):
    plan = get_explain_output(
        project_text(get_hindi_corpus(awkward_dir).read(spark)), capsys
    )
    assert "EqualTo(subset,hin_Deva), EqualTo(split,train)" in plan
    assert (
        "ReadSchema: struct<doc_id:bigint,subset:string,split:string,text:string>"
        in plan
    )


def test_tail_lines_applies_partial_limit_before_shuffle(spark, awkward_dir, capsys):
    plan = get_explain_output(
        tail_lines(read_table(spark, awkward_dir, "log_lines")), capsys
    )
    assert plan.index("30, Partial") < plan.index(") Exchange")


def one_language(rows: DataFrame) -> DataFrame:
    return document_offsets(
        rows.selectExpr("id AS doc_id", "'one' AS subset", "5L AS n_tokens")
    )


def one_shard(rows: DataFrame) -> DataFrame:
    block_sizes_df = rows.selectExpr(
        "1L AS dataset_id", "0L AS shard_no", "int(id) AS block_no", "5L AS n_tokens"
    )
    return block_offsets(checkpoint(block_sizes_df))


def one_sample_order(rows: DataFrame) -> DataFrame:
    order_df = rows.selectExpr(
        "1L AS dataset_id", "42L AS shuffle_key", "count(*) AS n_samples"
    )
    plan_df = order_df.selectExpr(
        "*", "0L AS first_position", "n_samples AS end_position"
    )
    return explode_positions(plan_df).withColumn("start", 5 * F.col("position"))


def one_lookup_key(rows: DataFrame) -> DataFrame:
    lookup_df = rows.sparkSession.sql("SELECT 0L AS key, 5 AS width")
    joined_df = lookup_join(
        rows.withColumn("key", F.expr(f"id DIV {N_ROWS}")),
        lookup_df,
        ["key"],
        salt_by=["id"],
    )
    return joined_df.withColumn("start", F.expr("width * id"))


def one_group(rows: DataFrame) -> DataFrame:
    keyed_df = rows.withColumn("key", F.expr(f"id DIV {N_ROWS}"))
    joined_df = join_skewed_groups(
        keyed_df,
        checkpoint(keyed_df.groupBy("key").agg(row_count())),
        ["key"],
        spread_by=["id"],
    )
    return checkpoint(
        joined_df.withColumn("start", F.expr(f"5 * id * n_rows DIV {N_ROWS}"))
    )


@pytest.mark.parametrize(
    "operator", [one_language, one_shard, one_sample_order, one_lookup_key, one_group]
)
def test_single_hot_key_is_distributed_across_tasks(
    spark, as_if_large, operator, capsys
):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        result_df = operator(spark.range(N_ROWS))
        partition_stats = (
            result_df.groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.sum("start"))
            .collect()
        )
    assert sum(start_sum for *_, start_sum in partition_stats) == 5 * sum(range(N_ROWS))
    assert max(n_rows for _, n_rows, _ in partition_stats) < N_ROWS / 3
    assert "Broadcast" not in get_explain_output(result_df, capsys)


@pytest.fixture
def heaviest_join_key(monkeypatch):
    """Return a callable that reports the maximum row count per key on either side of any shuffle join so far."""
    df_class = type(SparkSession.active().range(0))
    key_count_dfs = []
    original_join = df_class.join

    def join_spy(left, right, on, how=None):
        if (
            "_salts" not in right.columns
        ):  # Skip the broadcast join with the hot-key table.
            key_count_dfs.extend(
                df.groupBy(on).agg(row_count().alias("rows_of_key"))
                for df in (left, right)
            )
        return original_join(left, right, on, how)

    monkeypatch.setattr(df_class, "join", join_spy)
    return lambda: max(
        df.agg(F.zeroifnull(F.max("rows_of_key"))).first()[0] for df in key_count_dfs
    )


@pytest.mark.parametrize(
    "lookup", [token_at, token_range, partial(fetch_samples, sequence_length=9)]
)
def test_lookups_on_hot_positions_avoid_join_skew(
    spark, as_if_large, heaviest_join_key, lookup
):
    block = {"dataset_id": 1, "shard_no": 0, "block_no": 0, "ids": list(range(100))}
    columns = (
        "id AS request_id",
        "1L AS dataset_id",
        "id % 2 * id % 90 AS idx",
        "int(id % 97) AS length",
    )
    result_df = lookup(
        spark.range(8_000).selectExpr(*columns),
        TokenStreams(table(spark, "shard_blocks", [block])),
    )
    assert result_df.dropna().count() == 8_000 and heaviest_join_key() < 800


def test_resume_lineage_avoids_join_skew_when_runs_share_parent(
    spark, heaviest_join_key
):
    rows = (
        {"run_id": n, "resumed_from": min(n - 1, 2) if n else None, "resumed_step": 1}
        for n in range(8_000)
    )
    lineage_df = resume_lineage(
        table(spark, "train_runs", (row | asdict(TRIAL_RUN) for row in rows))
    )
    assert (
        lineage_df.where("root_run_id = 0 AND depth = 3").count() == 7_997
        and heaviest_join_key() < 800
    )


def test_prepare_tokenizes_each_document_once(spark, tmp_path):
    tokenized_count = spark.sparkContext.accumulator(0)

    def encode(texts):
        tokenized_count.add(len(texts))
        return [[7]] * len(texts)

    corpus_df = make_numeric_corpus(spark, [[]] * 50)
    folder = ShardFolder(
        spark,
        str(tmp_path),
        FunctionTokenizer(encode, "sevens", 8, 3),
        ShardSettings(10),
        "made up",
    )
    assert folder.prepare(corpus_df.union(corpus_df)).num_shards == 10
    assert tokenized_count.value == 50


def test_prepare_rejects_null_doc_id(spark, tmp_path):
    corpus_df = make_numeric_corpus(spark, [[1], [2]]).withColumn(
        "doc_id", F.nullifzero("doc_id")
    )
    with pytest.raises(ValueError, match="no doc_id"):
        ShardFolder(
            spark, str(tmp_path), make_numeric_tokenizer(), ShardSettings(), "made up"
        ).prepare(corpus_df)


def test_retried_write_tasks_leave_only_complete_shards(spark, tmp_path):
    failure_log_path = str(tmp_path / "failures")

    @F.udf("bigint")
    def flaky_length_udf(start):
        if start % 50_000 == 45_000 and TaskContext.get().attemptNumber() == 0:
            with open(failure_log_path, "a") as failure_log:
                failure_log.write("x")
            raise RuntimeError("a failure made up for the test")
        return 50_000

    segments_df = spark.range(150_000).selectExpr(
        "id DIV 50000 AS shard_no", "id AS start", "array(int(id)) AS ids"
    )
    path = F.format_string(f"{tmp_path}/hindi_shard_%05d.npy", "shard_no")
    write_results_df = write_shard_files(
        segments_df, ["shard_no"], path, flaky_length_udf("start")
    )

    assert (tmp_path / "failures").exists()
    assert write_results_df.count() == 3 and load_shard_tokens(
        tmp_path
    ) == split_full_chunks(range(150_000), 50_000)


def test_get_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_prepare_limits_batch_size_and_inventory_uses_one_python_worker_per_task(
    spark, tmp_path, capsys
):
    batch_size_tokenizer = FunctionTokenizer(
        lambda texts: [[sum(map(len, texts))]] * len(texts), "sizes", 1 << 30, 3
    )
    corpus_df = spark.range(400, numPartitions=1).selectExpr(
        "id AS doc_id", "repeat('a', 50000 + int(id)) AS text"
    )
    ShardFolder(
        spark, str(tmp_path), batch_size_tokenizer, ShardSettings(800), "made up"
    ).prepare(corpus_df)
    (shard,) = load_shard_tokens(tmp_path)
    assert len(shard) == 800 and max(shard) < 1_200_000

    folders_df = create_folder_table(spark, [str(tmp_path)])
    plan = get_explain_output(
        folder_inventory(folders_df, shard_layouts(folders_df)), capsys
    )
    assert plan.count(") MapInArrow") + plan.count(") ArrowEvalPython") == 1
