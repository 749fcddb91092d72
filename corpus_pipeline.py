"""Five-stage curation pipeline that turns raw documents into training batches.

Each stage takes the session, the previous stage's output and the standard tables directory, which holds the
toxicity labels and the benchmark. All stages but the last preserve the input schema, including extra columns.
Empty input produces empty output. Every stage processes the full text without truncation.
"""

from __future__ import annotations

import argparse
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from tokenloom.llm.decontamination import drop_leaks
from tokenloom.llm.packing import pack_batches
from tokenloom.llm.pii import redact_personal_data
from tokenloom.llm.queries import (
    load_benchmark_items,
    load_packing_tokenizer,
    read,
    build_toxicity_model,
)
from tokenloom.llm.simhash import drop_near_duplicates
from tokenloom.llm.toxicity import drop_toxic
from tokenloom.scratch import new_temp_path, stage, temporarily_staged
from tokenloom.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Rows are scored independently; null and empty texts are kept."""
    return drop_toxic(docs, build_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate to the first document per SimHash group. Texts without words form one group; null ids are kept."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a benchmark item. Rows are checked independently; null and empty texts are kept."""
    return drop_leaks(docs, load_benchmark_items(spark, sf_dir))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and update ``n_chars``. No rows are dropped, and null texts remain null."""
    return redact_personal_data(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all rows into padded batches. Long texts yield multiple sequences, empty texts one, and nulls none."""
    return pack_batches(docs, load_packing_tokenizer(spark))


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("pii", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet, and return the batches.

    Writes the curated text to ``<output_dir>/documents``, which ``ShardFolder.prepare`` can shard, and the batches
    to ``<output_dir>/batches``. ``output_dir`` defaults to a new directory under the shared scratch directory.
    Intermediate results, which still contain PII, are deleted.
    """
    output_dir = output_dir or new_temp_path(spark, "curated")
    *filter_stages, (_, redact_stage), (_, pack_stage) = STAGES
    docs = read(spark, sf_dir, "documents")
    with ExitStack() as stack:
        for _, filter_stage in filter_stages:
            docs = stack.enter_context(
                temporarily_staged(filter_stage(spark, docs, sf_dir))
            )
        curated_df = stage(redact_stage(spark, docs, sf_dir), f"{output_dir}/documents")
    return stage(pack_stage(spark, curated_df, sf_dir), f"{output_dir}/batches")


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Curate documents and pack them into batches."
    )
    parser.add_argument(
        "tables", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument(
        "output", help="a new folder for the tables documents and batches"
    )
    args = parser.parse_args()
    run(build_session(), args.tables, args.output)
