"""Tests for partition balance and complete results on skewed input where most rows duplicate one document."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.helpers import session_settings, collect_sorted_tuples
from tests.llm.corpora import generate_text, with_conflicting_columns
from tokenloom.llm.repeated_rows import RepeatedRows
from tokenloom.llm.sharding import assign_shards, read_shards, write_shards
from tokenloom.llm.simhash import drop_near_duplicates
from tokenloom.llm.substrings import remove_duplicate_substrings

N_ROWS, HEAVY_ID = 4_000, 10
PASSAGE = generate_text("passage", 50)


@pytest.fixture
def flooded(spark):
    """Yield a skewed DataFrame where every row after the first ten has HEAVY_ID and the same text as document 0."""
    text = F.when(
        F.col("id").between(1, HEAVY_ID - 1), F.col("id").cast("string")
    ).otherwise(PASSAGE)
    df = (
        spark.range(N_ROWS, numPartitions=32)
        .select(F.least("id", F.lit(HEAVY_ID)), text)
        .toDF("doc_id", "text")
    )
    conf_overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, conf_overrides):
        yield with_conflicting_columns(df, "salt", "value", "repeats__salt")


def max_partition_rows(df):
    return max(
        n_rows
        for _, n_rows in df.groupBy(F.spark_partition_id())
        .agg(F.count("result"))
        .collect()
    )


def test_deduplicates_only_heavy_hitters(flooded):
    deduped_df = RepeatedRows(flooded.union(flooded.where("doc_id = 3"))).thinned()
    assert deduped_df.columns == flooded.columns
    assert [row[0] for row in collect_sorted_tuples(deduped_df)] == sorted(
        [*range(HEAVY_ID + 1), 3]
    )


def test_substring_dedup_covers_every_duplicate_row_without_skew(flooded):
    deduped_df = remove_duplicate_substrings(flooded).withColumnRenamed(
        "n_removed", "result"
    )
    expected = [
        *((doc_id, 0, 1) for doc_id in range(HEAVY_ID)),
        (HEAVY_ID, 50, N_ROWS - HEAVY_ID),
    ]
    assert (
        collect_sorted_tuples(deduped_df.groupBy("doc_id", "result").count())
        == expected
    )
    assert max_partition_rows(deduped_df) < N_ROWS / 3


def test_near_dedup_drops_duplicate_rows_unless_id_is_null(flooded):
    null_id_df = flooded.withColumn("doc_id", F.lit(None).cast("bigint"))
    deduped_df = drop_near_duplicates(flooded.where("doc_id > 0").union(null_id_df))
    assert collect_sorted_tuples(deduped_df.groupBy("doc_id").count()) == [
        (None, N_ROWS),
        *((n, 1) for n in range(1, HEAVY_ID + 1)),
    ]


def test_hot_key_shard_assignment_and_writes_are_spread_across_tasks(
    flooded, as_if_large, tmp_path
):
    assignments_df, directory_df = write_shards(flooded, str(tmp_path), 1_000)
    written_df = read_shards(flooded.sparkSession, str(tmp_path))
    assert collect_sorted_tuples(written_df.drop("shard_id")) == collect_sorted_tuples(
        flooded
    )
    rows_per_file_df = assignments_df.groupBy("shard_id", "file").count()
    assert max(n_rows for *_, n_rows in rows_per_file_df.collect()) < N_ROWS / 3
    assert collect_sorted_tuples(
        written_df.groupBy("shard_id").count()
    ) == collect_sorted_tuples(directory_df.where("n_docs > 0")["shard_id", "n_docs"])
    assert (
        max_partition_rows(
            assign_shards(flooded, directory_df).withColumnRenamed("shard_id", "result")
        )
        < N_ROWS / 3
    )
