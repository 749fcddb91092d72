"""Tests for sharding by extendible hashing, checked against a reference that splits one bucket at a time."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.helpers import read_rows, collect_sorted_tuples
from tests.llm.corpora import documents, with_conflicting_columns
from tokenloom.llm import queries
from tokenloom.llm.sharding import (
    add_documents,
    assign_shards,
    build_directory,
    read_shards,
    write_shards,
)

MAX_SHARD_BYTES = 1_000
ROWS = [
    *((doc_id, "é" * (doc_id * 7 % 90)) for doc_id in range(200)),
    *((doc_id, "x" * 900) for doc_id in range(300, 330)),
    (400, "x" * MAX_SHARD_BYTES),
    (401, "x" * 5_000),
    (402, None),
    *[(403, "x" * 400)] * 3,
    (None, None),
    *((None, f"no id {number} " * 60) for number in range(5)),
]


def reference_shards(df):
    """Return a mapping from shard ID to its expected documents as (id, hash, byte size) tuples."""
    hash_col = F.xxhash64(F.coalesce("doc_id", F.xxhash64("text")))
    rows = collect_sorted_tuples(
        df.select("doc_id", hash_col, F.zeroifnull(F.octet_length("text")))
    )
    shards, pending_buckets = {}, [(1, rows)]
    while pending_buckets:
        shard, docs = pending_buckets.pop()
        if (
            sum(row[2] for row in docs) <= MAX_SHARD_BYTES
            or len({row[1] for row in docs}) == 1
        ):
            shards[shard] = docs
        else:
            shift = 64 - shard.bit_length()
            pending_buckets += [
                (2 * shard + bit, [row for row in docs if row[1] >> shift & 1 == bit])
                for bit in (0, 1)
            ]
    return shards


def test_splits_only_oversized_buckets(spark, tmp_path):
    df = with_conflicting_columns(
        documents(spark, ROWS), "shard_id", "depth", "slot", "n_bytes"
    )
    assignments_df, directory_df = write_shards(df, str(tmp_path), MAX_SHARD_BYTES)
    written_df = read_shards(spark, str(tmp_path))
    shards = reference_shards(df)
    sizes = {shard: sum(row[2] for row in docs) for shard, docs in shards.items()}
    expected = [
        (s, s.bit_length() - 1, len(docs), sizes[s], sizes[s] > MAX_SHARD_BYTES)
        for s, docs in shards.items()
    ]
    assert collect_sorted_tuples(directory_df) == sorted(expected)
    assert {
        docs[0][0] for shard, docs in shards.items() if sizes[shard] > MAX_SHARD_BYTES
    } == {401, 403}

    assert collect_sorted_tuples(written_df.drop("shard_id")) == collect_sorted_tuples(
        df.drop("shard_id")
    )
    assert set(collect_sorted_tuples(written_df.select("shard_id", "doc_id"))) == {
        (s, row[0]) for s in shards for row in shards[s]
    }
    assert len(list(tmp_path.glob("shards/*/*.parquet"))) == sum(
        map(bool, shards.values())
    )
    assert collect_sorted_tuples(
        assignments_df.select("shard_id", "doc_id")
    ) == collect_sorted_tuples(written_df.select("shard_id", "doc_id"))


def test_add_documents_rewrites_only_affected_shards_and_matches_full_rebuild(
    spark, tmp_path
):
    new_rows = [(500, "y" * 800), (501, None), (401, "again")]
    initial_df = documents(spark, ROWS)
    full_df = documents(spark, ROWS + new_rows)
    initial_directory_df = write_shards(
        initial_df, str(tmp_path), MAX_SHARD_BYTES
    ).directory
    affected_shards = {
        row.shard_id
        for row in assign_shards(
            documents(spark, new_rows), initial_directory_df
        ).collect()
    }
    assignments_df, directory_df = add_documents(
        documents(spark, new_rows), str(tmp_path)
    )
    assert (
        assignments_df.count()
        == len(new_rows)
        + sum(len(reference_shards(initial_df)[shard]) for shard in affected_shards)
        < 40
    )
    assert collect_sorted_tuples(directory_df) == collect_sorted_tuples(
        build_directory(full_df, MAX_SHARD_BYTES)
    )
    assert collect_sorted_tuples(
        read_shards(spark, str(tmp_path))
    ) == collect_sorted_tuples(assign_shards(full_df, directory_df))
    assert (
        read_shards(spark, str(tmp_path), wanted=assignments_df).count()
        == assignments_df.count()
    )


def test_assigns_shards_from_doc_id_alone(spark, as_if_large):
    df = documents(spark, ROWS[:200])
    shard_by_doc_id = dict(
        collect_sorted_tuples(
            assign_shards(
                spark.range(300).toDF("doc_id"), build_directory(df, MAX_SHARD_BYTES)
            )
        )
    )
    assert len(shard_by_doc_id) == 300
    assert {
        row[0]: shard for shard, docs in reference_shards(df).items() for row in docs
    }.items() <= shard_by_doc_id.items()


def test_handles_empty_input(spark, tmp_path):
    assignments_df, directory_df = write_shards(documents(spark, []), str(tmp_path))
    assert (
        collect_sorted_tuples(assignments_df)
        == collect_sorted_tuples(read_shards(spark, str(tmp_path)))
        == []
    )
    assert collect_sorted_tuples(directory_df) == [(1, 0, 0, 0, False)]


def test_query_assigns_every_document_within_shard_size_limit(spark, data_root):
    result_pdf = queries.hash_shards(spark, str(data_root / "sf0.1")).toPandas()
    sizes = {
        row["doc_id"]: len(row["text"].encode())
        for row in read_rows(data_root / "sf0.1", "documents")
    }
    assert sorted(zip(result_pdf.doc_id, result_pdf.n_bytes, strict=True)) == sorted(
        sizes.items()
    )
    assert (
        result_pdf.groupby("shard_id")
        .n_bytes.transform("sum")
        .equals(result_pdf.shard_bytes)
    )
    assert result_pdf.shard_bytes.max() <= queries.SHARD_BYTES < sum(sizes.values())
