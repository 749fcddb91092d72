"""Mitigate data skew when a large fraction of the documents share an id or are exact duplicates.

Hash partitioning cannot separate these rows, so they are salted by their source partition id. A retried task
reads the same partition and therefore assigns the same salts.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokenloom.functions.arithmetic import as_long
from tokenloom.llm.tasks import unique_column_name
from tokenloom.operators.joins import MAX_SKEWED_GROUPS, ROWS_PER_SALT, row_count
from tokenloom.operators.pruning import mark_probable_matches
from tokenloom.session import parallelism

_SALTS_PER_TASK = 4


@dataclass(frozen=True)
class SkewSalts:
    """The number of salts for each skewed value of an integer key. All other values have a single salt."""

    by_value: Mapping[int, int] = field(default_factory=dict)

    @classmethod
    def measure(cls, df: DataFrame, key: Column) -> SkewSalts:
        """Allocate a few salts per task among the top ``MAX_SKEWED_GROUPS`` key values, in proportion to row count."""
        counts = (
            df.groupBy(key.alias("value"))
            .agg(row_count())
            .where(F.col("n_rows") > ROWS_PER_SALT)
        )
        top_counts = dict(
            counts.orderBy(F.desc("n_rows"), "value").take(MAX_SKEWED_GROUPS)
        )
        target_rows = max(
            sum(top_counts.values())
            // (_SALTS_PER_TASK * parallelism(df.sparkSession)),
            ROWS_PER_SALT,
        )
        return cls(
            {
                value: -(-n_rows // target_rows)
                for value, n_rows in top_counts.items()
                if n_rows > target_rows
            }
        )

    def count(self, key: Column) -> Column:
        """Return the number of salts for each row's key."""
        if not self.by_value:
            return as_long(1)
        salt_counts = F.create_map(
            *map(as_long, chain.from_iterable(self.by_value.items()))
        )
        return F.coalesce(F.try_element_at(salt_counts, key), as_long(1))

    def draw(self, key: Column) -> Column:
        """Assign each row a salt based on its partition id, for the skewed side of a join."""
        return F.spark_partition_id() % self.count(key) if self.by_value else as_long(0)

    def explode(self, key: Column) -> Column:
        """Generate one row per salt, for the replicated side of a join."""
        return (
            F.explode(F.sequence(as_long(0), self.count(key) - 1))
            if self.by_value
            else as_long(0)
        )


class RepeatedRows:
    """Skew handling for documents with heavily duplicated ``(doc_id, text)`` pairs.

    Detecting the skewed pairs takes one scan of the ids and a second scan of the texts for skewed ids only.
    """

    def __init__(self, documents: DataFrame):
        self._documents = documents
        self._doc_id = as_long("doc_id")
        self._text_id = F.xxhash64("text")
        self._key, id_hash = F.xxhash64(self._doc_id, self._text_id), F.xxhash64(
            self._doc_id
        )
        id_salts = SkewSalts.measure(documents, id_hash)
        self._salts = SkewSalts.measure(
            documents.where(id_salts.count(id_hash) > 1), self._key
        )

    def thinned(self) -> DataFrame:
        """Deduplicate the skewed pairs. Less frequent duplicates are retained, and only skewed rows are shuffled."""
        if not self._salts.by_value:
            return self._documents
        is_skewed = self._salts.count(self._key) > 1
        return self._documents.where(~is_skewed).union(
            self._documents.where(is_skewed).dropDuplicates(["doc_id", "text"])
        )

    def with_entries(self, lookup_df: DataFrame, output_col: str) -> DataFrame:
        """Left join ``lookup_df`` on ``doc_id`` and ``text_id`` (the text hash), as the struct column ``output_col``.

        The struct is null for unmatched rows. ``lookup_df`` is expected to be materialized. Rows that definitely
        have no match are not shuffled.
        """
        salt_col = unique_column_name(self._documents, f"{output_col}_salt")
        entry = F.col(output_col)
        lookup_key = F.xxhash64("doc_id", "text_id")
        candidates, unmatched = split_likely_matches(
            self._documents, self._key, lookup_df.select(lookup_key.alias("key"))
        )
        replicated = lookup_df.withColumn("salt", self._salts.explode(lookup_key))
        salted = candidates.withColumn(salt_col, self._salts.draw(self._key))
        join_cond = (
            (self._doc_id == entry.doc_id)
            & (self._text_id == entry.text_id)
            & (F.col(salt_col) == entry.salt)
        )
        joined = salted.join(
            replicated.select(F.struct("*").alias(output_col)).hint("shuffle_hash"),
            join_cond,
            "left",
        ).drop(salt_col)
        return joined.union(unmatched.withColumn(output_col, F.lit(None)))


def split_likely_matches(
    df: DataFrame, key_hash: Column, lookup_hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into the rows flagged by ``mark_probable_matches`` and the rest, avoiding column name collisions."""
    wrapped = df.select(F.struct("*").alias("row"), key_hash.alias("key_hash"))
    flagged = mark_probable_matches(wrapped, F.col("key_hash"), lookup_hashes, "likely")
    return flagged.where("likely").select("row.*"), flagged.where("NOT likely").select(
        "row.*"
    )
