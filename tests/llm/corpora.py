"""Small synthetic corpora for the curation tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenloom.sources.tables import create_literal_df

# Names that collide with the operators' internal columns, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "start",
    "end",
    "text_id",
    "n_rows",
    "fields",
    "repeats",
    "first",
    "entry",
    "key",
    "_salt",
    "a.b",
)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    records = [{"doc_id": doc_id, "text": text} for doc_id, text in rows]
    return create_literal_df(spark, records, "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.withColumns(
        {name: F.lit("theirs") for name in (*CONFLICTING_COLUMNS, *extra_columns)}
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: object, n_words: int, vocabulary: int = 5_000) -> str:
    """Generate random placeholder words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def unpack_batches(batches_df: DataFrame) -> dict[int | None, list[int]]:
    """Reconstruct each document's token ids from padded batches."""
    sequences_df = batches_df.select(
        F.inline(F.arrays_zip("starts", "doc_ids", "lengths", "input_ids"))
    ).orderBy("starts")
    tokens_by_doc = {}
    for _, doc_id, length, ids in sequences_df.collect():
        tokens_by_doc.setdefault(doc_id, []).extend(ids[:length])
    return tokens_by_doc
