"""Corpus location and the subset and split to read."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenloom.functions.paths import safe_folder_name
from tokenloom.operators.budget import CorpusKeyStats
from tokenloom.operators.corpus import select_subset
from tokenloom.sources import filesystem
from tokenloom.sources.key_statistics import MIN_FILES, read_key_outline
from tokenloom.sources.tables import SCHEMAS


@dataclass(frozen=True)
class Corpus:
    """A table with the ``corpus_docs`` schema. Only ``doc_id``, the sort key, must be non-null.

    Attributes:
        path: a file or folder.
        subset: the language to read; ``None`` reads every row with a non-null subset.
        split: the split to read.
        format: a Spark file format such as ``parquet``, ``json`` or ``orc``.
    """

    path: str
    subset: str | None = "hin_Deva"
    split: str = "train"
    format: str = "parquet"

    def scan(self, spark: SparkSession) -> DataFrame:
        """Read all rows with the declared schema plus any partition columns."""
        return (
            spark.read.schema(SCHEMAS["corpus_docs"])
            .format(self.format)
            .load(self.path)
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the selected subset and split, with predicate pushdown and partition pruning for both filters."""
        docs = select_subset(self.scan(spark), self.subset, self.split)
        for column, value in (
            ("subset_folder", self.subset),
            ("split_folder", self.split),
        ):
            # Spark infers a numeric type if all partition values are numbers, which breaks the string comparison.
            if (column, "string") in docs.dtypes and value is not None:
                docs = docs.where(F.col(column) == safe_folder_name(F.lit(value)))
        return docs

    def outline(self, spark: SparkSession) -> CorpusKeyStats | None:
        """Read row group start keys from the footers, if the corpus has many Parquet files sorted by ``doc_id``."""
        can_read_footers = self.format == "parquet" and filesystem.is_supported_path(
            filesystem.qualify_path(spark, self.path)
        )
        return (
            read_key_outline(spark, self.path)
            if can_read_footers and len(self.scan(spark).inputFiles()) >= MIN_FILES
            else None
        )

    @property
    def source(self) -> str:
        """The source label that identifies this path, subset and split in a manifest."""
        return f"{self.path} ({self.subset}, {self.split})"
