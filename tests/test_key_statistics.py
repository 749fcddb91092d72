"""Tests for reading a corpus incrementally, in key ranges planned from Parquet file statistics."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.helpers import (
    make_numeric_tokenizer,
    load_shard_tokens,
    split_full_chunks,
    build_token_stream,
)
from tokenloom.plans.preparation import prepare_corpus
from tokenloom.settings import ShardSettings
from tokenloom.sources.corpus import Corpus

N_FILES, IDS = 20, np.arange(400) ** 3


def write_corpus(folder, ids, **options) -> Corpus:
    folder.mkdir()
    for file_no, doc_ids in enumerate(np.split(np.array(ids), N_FILES)):
        common_fields = {"subset": "hin_Deva", "split": "train"}
        rows = [
            {"doc_id": doc_id, "text": f"{(doc_id or 0) % 997} " * 9} | common_fields
            for doc_id in doc_ids.tolist()
        ]
        pq.write_table(
            pa.Table.from_pylist(rows),
            folder / f"{file_no:02d}.parquet",
            row_group_size=10,
            **options,
        )
    return Corpus(str(folder))


def test_skips_rows_in_files_beyond_token_budget(spark, tmp_path):
    corpus = write_corpus(tmp_path / "corpus", IDS)
    for path in sorted((tmp_path / "corpus").iterdir())[5:]:
        # Corrupt the data pages but keep the footer, so that reading any row from these files fails.
        content = path.read_bytes()
        footer_size = pq.read_metadata(path).serialized_size + 8
        path.write_bytes(
            content[:4]
            + b"\xff" * (len(content) - 4 - footer_size)
            + content[-footer_size:]
        )
    prepare_corpus(
        spark,
        corpus,
        f"{tmp_path}/shards",
        make_numeric_tokenizer(),
        ShardSettings(100, budget=500),
    )
    assert (
        load_shard_tokens(tmp_path / "shards")
        == split_full_chunks(
            build_token_stream([doc_id % 997] * 9 for doc_id in IDS), 100
        )[:5]
    )


@pytest.mark.parametrize(
    ("ids", "options"),
    [(IDS % 1_009, {}), ([*IDS[:-1], None], {}), (IDS, {"write_statistics": False})],
    ids=["out of order", "a null key", "no statistics"],
)
def test_outline_is_none_without_usable_key_statistics(spark, tmp_path, ids, options):
    assert write_corpus(tmp_path / "corpus", ids, **options).outline(spark) is None
