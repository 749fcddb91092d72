"""Result comparison helpers and single-process reference implementations of the Spark jobs."""

from __future__ import annotations

import hashlib
import io
import os
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import cache
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame, SparkSession

from tokenloom.operators.joins import BROADCAST_LIMIT_SETTING
from tokenloom.operators.running import WINDOW_LIMIT_SETTING
from tokenloom.queries.inputs import BYTE_LEVEL_MODEL, SUBWORD_MODEL
from tokenloom.sources.tables import SCHEMAS, create_literal_df, table_path
from tokenloom.tokenizing.base import FunctionTokenizer

EOS = 3

# Zero size thresholds force small tables to use the bucketed, salted and shuffled plans.
LARGE_DATA_CONF = {BROADCAST_LIMIT_SETTING: "0", WINDOW_LIMIT_SETTING: "0"}


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily set Spark config options. On exit they revert to their defaults, not their previous values."""
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with the named standard table's schema; omitted columns are null."""
    return create_literal_df(spark, list(rows), SCHEMAS[name])


def read_rows(data_dir: str | Path, name: str) -> list[dict]:
    return pq.read_table(table_path(str(data_dir), name)).to_pylist()


def collect_sorted_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples, sorted by their non-float values."""
    result = result.toArrow() if isinstance(result, DataFrame) else result
    return sort_rows(
        zip(*(column.to_pylist() for column in result.columns), strict=True)
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(
        rows,
        key=lambda row: [(v is not None, v) for v in row if not isinstance(v, float)],
    )


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str | Path) -> None:
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        expected_table = conn.sql(sql).to_arrow_table()
    assert result_df.columns == expected_table.column_names
    actual, expected = collect_sorted_tuples(result_df), collect_sorted_tuples(
        expected_table
    )
    if any(pa.types.is_floating(column.type) for column in expected_table.columns):
        expected = [
            tuple(
                pytest.approx(v, rel=1e-9) if isinstance(v, float) else v for v in row
            )
            for row in expected
        ]
    assert actual == expected


def executed_nodes(df: DataFrame) -> Iterator:
    """Yield the physical plan nodes of a DataFrame that has been collected or checkpointed."""
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        node_type = node.getClass().getSimpleName()
        children = node.children()
        if node_type == "AdaptiveSparkPlanExec":
            stack.append(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            stack.append(node.plan())
        stack += map(children.apply, range(children.size()))
        yield node


def sum_plan_metric(
    dfs: Iterable[DataFrame], node_prefix: str, column: str, metric: str
) -> int:
    """Sum a Spark SQL metric over the executed plan nodes that match ``node_prefix`` and output ``column``."""
    nodes = (
        node
        for df in dfs
        for node in executed_nodes(df)
        if node.nodeName().startswith(node_prefix)
    )
    return sum(
        node.metrics().apply(metric).value()
        for node in nodes
        if column in list(node.schema().fieldNames())
    )


def delete_checkpoint_commit(output_dir: str, batch_id: int) -> None:
    """Delete a streaming checkpoint's commit file to simulate a crash between writing and committing a batch."""
    for name in (f"{batch_id}", f".{batch_id}.crc"):
        Path(output_dir, "checkpoint", "commits", name).unlink(missing_ok=True)


def model_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def _subword_model() -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=model_path(SUBWORD_MODEL))


@cache
def _byte_level_model() -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_file(model_path(BYTE_LEVEL_MODEL))


def subword_ids(text: str) -> list[int]:
    return _subword_model().encode(text)


def byte_level_ids(text: str) -> list[int]:
    return _byte_level_model().encode(text, add_special_tokens=False).ids


def make_numeric_tokenizer(name: str = "numbers") -> FunctionTokenizer:
    """Create a tokenizer that parses text as literal token ids, so tests can specify a token stream directly."""
    return FunctionTokenizer(
        lambda texts: [list(map(int, text.split())) for text in texts], name, 1_000, EOS
    )


def make_numeric_corpus(
    spark: SparkSession,
    documents: Sequence[Sequence[int] | None],
    first_id=0,
    **overrides,
) -> DataFrame:
    defaults = {"subset": "hin_Deva", "split": "train", "delivery_no": 0} | overrides
    texts = (None if ids is None else " ".join(map(str, ids)) for ids in documents)
    return table(
        spark,
        "corpus_docs",
        ({"doc_id": n, "text": t} | defaults for n, t in enumerate(texts, first_id)),
    )


def build_token_stream(
    documents: Iterable[Sequence[int] | None], eos: int = EOS
) -> list[int]:
    return [token for ids in documents if ids is not None for token in (*ids, eos)]


def split_full_chunks(stream: Sequence[int], size: int) -> list[list[int]]:
    """Split the stream into consecutive fixed-size chunks, dropping any remainder."""
    return [
        list(stream[start : start + size])
        for start in range(0, len(stream) - size + 1, size)
    ]


def checksum(ids: Sequence[int]) -> int:
    return sum(token * position for position, token in enumerate(ids, 1))


def hash_permutation(key: int, size: int) -> list[int]:
    return sorted(
        range(size),
        key=lambda sample: hashlib.md5(f"{key}:{sample}".encode()).hexdigest(),
    )


def read_token_streams(data_dir: str | Path) -> dict[int, list[int]]:
    streams = defaultdict(list)
    for block in sorted(
        read_rows(data_dir, "shard_blocks"),
        key=lambda b: (b["shard_no"], b["block_no"]),
    ):
        streams[block["dataset_id"]] += block["ids"]
    return streams


def read_training_texts(data_dir: str | Path) -> dict[str, dict[int, str]]:
    """Return the training texts for each subset, ordered by ``doc_id``."""
    texts_by_subset = defaultdict(dict)
    for row in sorted(
        read_rows(data_dir, "corpus_docs"), key=lambda row: row["doc_id"]
    ):
        if row["split"] == "train" and None not in (row["subset"], row["text"]):
            texts_by_subset[row["subset"]][row["doc_id"]] = row["text"]
    return texts_by_subset


def npy_bytes(values, dtype: str = "<u4") -> bytes:
    buffer = io.BytesIO()
    np.save(buffer, np.array(values, dtype))
    return buffer.getvalue()


def load_ids(content: bytes) -> list[int] | None:
    """Load a shard file's token ids with NumPy, or return ``None`` if the file is invalid."""
    try:
        values = np.load(io.BytesIO(content))
    except (ValueError, EOFError):
        return None
    is_valid = (
        content[6] == 1
        and values.ndim == 1
        and values.dtype.str in ("<u2", "<u4", "<i4", "<i8")
    )
    return (
        values.tolist()
        if is_valid and all(0 <= value < 2**31 for value in values.tolist())
        else None
    )


def read_valid_uploads(data_dir: str | Path) -> list[dict]:
    """Return uploads with a valid file name and content, oldest first, adding ``shard_no`` and ``ids``."""
    valid_uploads = []
    for upload in sorted(
        read_rows(data_dir, "shard_uploads"),
        key=lambda u: (u["uploaded_at"], u["upload_id"]),
    ):
        match = re.fullmatch(r"hindi_shard_([0-9]{1,18})\.npy", upload["file_name"])
        ids = load_ids(upload["content"])
        if match and ids is not None:
            valid_uploads.append(upload | {"shard_no": int(match[1]), "ids": ids})
    return valid_uploads


def load_shard_tokens(
    folder: str | Path, prefix: str = "hindi_shard_"
) -> list[list[int]]:
    """Load each shard's token ids in file name order, as a single-node data loader would."""
    return [
        np.load(path).tolist() for path in sorted(Path(folder).glob(f"{prefix}*.npy"))
    ]
