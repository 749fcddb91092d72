"""End-to-end pipeline tests on a corpus seeded with a test case for each stage."""

from __future__ import annotations

from pathlib import Path

import pytest

import corpus_pipeline
from tests.helpers import (
    byte_level_ids,
    sort_rows,
    load_shard_tokens,
    build_token_stream,
    collect_sorted_tuples,
)
from tests.llm.corpora import (
    documents,
    generate_text,
    unpack_batches,
    with_conflicting_columns,
)
from tokenloom.llm.queries import load_packing_tokenizer
from tokenloom.plans.preparation import ShardFolder
from tokenloom.scratch import get_shared_folder, stage
from tokenloom.settings import ShardSettings
from tokenloom.sources.tables import create_literal_df

# The toxic phrase, benchmark item and email address are synthetic test data.
BENCHMARK_ITEM = generate_text("item", 40)
CLEAN_DOCS = {
    doc_id: generate_text(doc_id, 120, vocabulary=400) for doc_id in range(100)
} | {100: generate_text("long", 20_000)}
TOXIC_DOCS = {
    doc_id: f"{generate_text(doc_id, 60, vocabulary=400)}. You snorgle."
    for doc_id in range(200, 240)
}
DUPLICATE_DOCS = {300: CLEAN_DOCS[1], 301: f"{CLEAN_DOCS[100]} more", 401: None}
CONTAMINATED_DOCS = {302: f"{generate_text(302, 80)} {BENCHMARK_ITEM}"}
PII_DOCS = {303: "Write to jo@example.org soon"}
ROWS = [
    *(
        CLEAN_DOCS
        | TOXIC_DOCS
        | DUPLICATE_DOCS
        | CONTAMINATED_DOCS
        | PII_DOCS
        | {400: ""}
    ).items(),
    (2, CLEAN_DOCS[2]),
    (None, "no id"),
]
EXPECTED_DOCS = CLEAN_DOCS | {303: "Write to <EMAIL> soon", 400: "", None: "no id"}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("tables")
    labels = [
        {"doc_id": doc_id, "toxic": int(doc_id in TOXIC_DOCS)}
        for doc_id in CLEAN_DOCS | TOXIC_DOCS
    ]
    tables = {
        "documents": with_conflicting_columns(
            documents(spark, ROWS), "score", "leaks", "spans", "fingerprint", "n_tokens"
        ),
        "labels": create_literal_df(spark, labels, "doc_id bigint, toxic int"),
        "benchmark": create_literal_df(
            spark,
            [{"item_id": 1, "text": BENCHMARK_ITEM}],
            "item_id bigint, text string",
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{tables_dir}/{name}.parquet")
    return str(tables_dir)


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, data_dir):
    docs_df, dropped_ids = spark.read.parquet(f"{data_dir}/documents.parquet"), []
    for _, stage_fn in corpus_pipeline.STAGES[:-1]:
        result_df = stage(stage_fn(spark, docs_df, data_dir))
        assert result_df.dtypes == docs_df.dtypes
        dropped_ids.append(
            {
                row.doc_id
                for row in docs_df.select("doc_id")
                .exceptAll(result_df.select("doc_id"))
                .collect()
            }
        )
        docs_df = result_df
    assert dropped_ids == [
        TOXIC_DOCS.keys(),
        {*DUPLICATE_DOCS, 2},
        CONTAMINATED_DOCS.keys(),
        set(),
    ]
    assert collect_sorted_tuples(docs_df.select("doc_id", "text")) == sort_rows(
        EXPECTED_DOCS.items()
    )


def test_batches_and_curated_table_contain_expected_documents(
    spark, data_dir, tmp_path
):
    tokenizer = load_packing_tokenizer(spark)
    tokens_by_doc = unpack_batches(corpus_pipeline.run(spark, data_dir, str(tmp_path)))
    rows = [
        {"doc_id": doc_id, "ids": ids[:-1]} for doc_id, ids in tokens_by_doc.items()
    ]
    decoded_df = tokenizer.decode(
        create_literal_df(spark, rows, "doc_id bigint, ids array<int>")
    )
    assert collect_sorted_tuples(decoded_df.select("doc_id", "text")) == sort_rows(
        EXPECTED_DOCS.items()
    )
    assert not list(
        Path(get_shared_folder(spark).removeprefix("file:")).glob("temporary-*")
    )

    curated_df = spark.read.parquet(f"{tmp_path}/documents").where("doc_id IS NOT NULL")
    ShardFolder(
        spark,
        f"{tmp_path}/shards",
        tokenizer,
        ShardSettings(keep_partial=True),
        "curated",
    ).prepare(curated_df)
    texts = (
        text for doc_id, text in sort_rows(EXPECTED_DOCS.items()) if doc_id is not None
    )
    assert load_shard_tokens(tmp_path / "shards") == [
        build_token_stream(map(byte_level_ids, texts), tokenizer.eos_token_id)
    ]


@pytest.mark.parametrize("apply", dict(corpus_pipeline.STAGES).values())
def test_stage_handles_empty_input(spark, data_dir, apply):
    assert apply(spark, documents(spark, []), data_dir).collect() == []
