"""Upserts on plain Parquet, for clusters without a table format that supports ``MERGE``."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenloom.sources import filesystem
from tokenloom.sources.tables import create_literal_df


class KeyedTable:
    """A merge-on-read table of immutable Parquet parts, where a newer part replaces all older rows for its keys.

    An upsert writes only the changed rows and then atomically replaces a small list of active parts, so readers never
    see a partial write and a failed upsert has no effect. Parts are never deleted, which keeps DataFrames
    from earlier reads valid. Concurrent writers are not supported. Keys are compared with null-safe equality.

    Args:
        schema: the table schema, as a DDL string.
        keys: the upsert key columns; a key may have multiple rows.
        max_parts: the part count above which an upsert compacts the newer parts. An older part is included only
            once the newer parts add up to at least its size, so a large base part is not rewritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        max_parts: int = 16,
    ):
        self.spark = spark
        self.path = filesystem.qualify_path(spark, path)
        self.keys = list(keys)
        self._empty = create_literal_df(spark, [], schema)
        self._max_parts = max_parts
        self._part_list = f"{self.path}/_parts.json"

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""
        return self._resolve(self._parts())

    def rows_for(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows whose key appears in ``keys_df``."""
        return _join_on_keys(self.read(), keys_df, self.keys, "left_semi")

    def upsert(self, updates_df: DataFrame) -> None:
        """Idempotently insert new keys and replace existing ones. Missing columns are filled with null."""
        parts = [*self._parts(), self._write_part(updates_df)]
        if len(parts) > self._max_parts:
            sizes = [
                sum(
                    file.size or 0
                    for file in filesystem.children(f"{self.path}/{part}")
                )
                for part in parts
            ]
            compact_from = next(
                (i for i in range(len(parts) - 2) if sizes[i] <= sum(sizes[i + 1 :])),
                len(parts) - 2,
            )
            parts[compact_from:] = [
                self._write_part(self._resolve(parts[compact_from:]))
            ]
        filesystem.write_json(self._part_list, parts)

    def merge(
        self, updates_df: DataFrame, combine: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Union the updates with the existing rows for their keys, apply ``combine`` and upsert the result."""
        self.upsert(combine(self.rows_for(updates_df).unionByName(updates_df)))

    def _parts(self) -> list[str]:
        return filesystem.read_json(self._part_list) or []

    def _write_part(self, df: DataFrame) -> str:
        name = f"part-{uuid.uuid4().hex}"
        df.to(self._empty.schema).write.parquet(f"{self.path}/{name}")
        return name

    def _resolve(self, parts: list[str]) -> DataFrame:
        part_dfs = [
            self.spark.read.schema(self._empty.schema).parquet(f"{self.path}/{part}")
            for part in parts
        ]
        *older_dfs, latest_df = part_dfs or [self._empty]
        if not older_dfs:
            return latest_df
        indexed_dfs = [
            df.withColumn("_part", F.lit(i)) for i, df in enumerate(part_dfs)
        ]
        updated_keys = (
            reduce(DataFrame.union, indexed_dfs[1:])
            .groupBy(*_alias_keys(self.keys))
            .agg(F.max("_part").alias("_last"))
        )
        joined_df = reduce(DataFrame.union, indexed_dfs[:-1]).join(
            updated_keys, _null_safe_join_condition(self.keys), "left"
        )
        return (
            joined_df.where("_part = ifnull(_last, 0)")
            .select(*latest_df.columns)
            .union(latest_df)
        )


def _join_on_keys(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    return left_df.join(
        right_df.select(*_alias_keys(keys)).distinct(),
        _null_safe_join_condition(keys),
        how,
    )


def _alias_keys(keys: Sequence[str]) -> list[Column]:
    return [F.col(key).alias(f"_{key}") for key in keys]


def _null_safe_join_condition(keys: Sequence[str]) -> list[Column]:
    return [F.col(key).eqNullSafe(F.col(f"_{key}")) for key in keys]
