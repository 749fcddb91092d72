"""Read, write and validate the manifest that describes a folder of shards."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructType

from tokenloom.functions.strict_json import parse_object
from tokenloom.settings import MANIFEST_NAME
from tokenloom.sources import filesystem
from tokenloom.sources.file_tasks import run_for_each_row, flat_map_files

# The fields of metadata.json, in the order they are written.
MANIFEST_SCHEMA = (
    StructType()
    .add("tokenizer", StringType())
    .add("vocab_size", IntegerType())
    .add("eos_token_id", IntegerType())
    .add("total_tokens", LongType())
    .add("num_shards", LongType())
    .add("tokens_per_shard", LongType())
    .add("source", StringType())
)


def write_manifest(folder: str, fields: Mapping) -> None:
    """Write a folder's manifest atomically. It marks the shards as complete, so it must be written after them."""
    filesystem.write_json(
        f"{folder}/{MANIFEST_NAME}",
        {name: fields[name] for name in MANIFEST_SCHEMA.names},
    )


def write_manifests(manifests: DataFrame) -> DataFrame:
    """Write a manifest to each row's ``folder`` and return the rows once all writes have finished."""
    return run_for_each_row(manifests, lambda row: write_manifest(row["folder"], row))


def fetch_manifests(folders: DataFrame) -> DataFrame:
    """Add a ``manifest`` column with the raw manifest text from each row's ``folder``, or null if it is missing."""

    def read_manifest(row: dict) -> Iterator[dict]:
        yield {"manifest": filesystem.read_text(f"{row['folder']}/{MANIFEST_NAME}")}

    return flat_map_files(folders, read_manifest, "manifest string")


def parse_manifests(datasets: DataFrame) -> DataFrame:
    """Replace ``manifest`` with a ``status`` column and the parsed fields. Missing or mistyped fields are null.

    The status is the first match among ``absent``, ``malformed``, ``incomplete``, ``inconsistent``
    (``num_shards * tokens_per_shard`` differs from ``total_tokens``) and ``ok``.
    """
    is_complete = F.expr(
        " AND ".join(f"{name} IS NOT NULL" for name in MANIFEST_SCHEMA.names)
    )
    is_consistent = F.col("total_tokens").eqNullSafe(
        F.try_multiply("num_shards", "tokens_per_shard")
    )
    status = (
        F.when(F.isnull("manifest"), "absent")
        .when(~F.col("well_formed"), "malformed")
        .when(~is_complete, "incomplete")
        .when(~is_consistent, "inconsistent")
        .otherwise("ok")
    )
    parsed_df = parse_object(datasets, "manifest", MANIFEST_SCHEMA)
    return parsed_df.select(
        *datasets.drop("manifest").columns,
        status.alias("status"),
        *MANIFEST_SCHEMA.names,
    )
