"""The table of latest stage progress, read when runs restart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenloom.operators.stages import PROGRESS_KEY, latest_progress
from tokenloom.sources.keyed_table import KeyedTable
from tokenloom.sources.tables import SCHEMAS


class ProgressTable:
    """Stores the latest valid record per run and stage in ``current``, and invalid records in ``quarantine``."""

    def __init__(self, spark: SparkSession, path: str):
        schema = SCHEMAS["stage_progress"]
        self.current = KeyedTable(spark, f"{path}/current", schema, PROGRESS_KEY)
        self.quarantine = KeyedTable(
            spark, f"{path}/quarantine", f"{schema}, reason string", ["record_id"]
        )

    def merge(self, records: DataFrame) -> None:
        """Upsert a batch that may contain late or duplicate records. Older records never overwrite newer ones."""
        counter = F.col("consumed_samples")
        reason = F.when(counter.isNull(), "no_counter").when(
            counter < 0, "negative_counter"
        )
        self.quarantine.upsert(
            records.withColumn("reason", reason).where(reason.isNotNull()).distinct()
        )
        self.current.merge(records.where(counter >= 0), latest_progress)
