"""Tests that stateful and file-writing jobs handle empty input tables."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tokenloom.queries import (
    corpus,
    datasets,
    loading,
    preparation,
    runs,
    samples,
    shard_files,
    streams,
    tokens,
    training,
)
from tokenloom.sources.tables import SCHEMAS

JOBS = [
    corpus.ingest_corpus_lines,
    corpus.estimate_corpus_tokens,
    tokens.token_budget,
    preparation.prepare_shards,
    preparation.prepare_text_files,
    preparation.prepare_shards_restart,
    preparation.extend_shards,
    preparation.prepare_all_subsets,
    shard_files.import_shard_files,
    shard_files.export_shard_files,
    shard_files.concatenate_datasets,
    samples.shuffle_samples_twister,
    loading.corpus_to_batches,
    loading.resumed_batches,
    loading.extract_run_tokens,
    datasets.index_shard_blocks,
    datasets.index_shard_uploads,
    datasets.recover_documents,
    loading.resume_from_checkpoint,
    runs.upsert_progress,
    runs.resume_lineage,
    streams.stream_tokenize,
    streams.stream_shards,
    streams.stream_text_files,
    training.train_language_model,
]


@pytest.fixture(scope="module")
def empty_dir(data_root, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        pq.write_table(
            pq.read_schema(data_root / f"sf0.001/{name}.parquet").empty_table(),
            folder / f"{name}.parquet",
        )
    return str(folder)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
