"""Query that trains a model for each run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenloom.queries.inputs import load_token_streams
from tokenloom.scratch import new_temp_path
from tokenloom.sources.tables import read_tables
from tokenloom.training.trainer import Trainer


def train_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a Kneser-Ney next-token model per run on its stages' batches and return the loss per checkpoint.

    The progress table stores counters but no model state, so the first launch trains each run up to its latest
    recorded step, and the second resumes from the resulting checkpoints.
    """
    runs, stages, progress = read_tables(
        spark, data_dir, "train_runs", "run_stages", "stage_progress"
    )
    streams = load_token_streams(spark, data_dir)
    trainer = Trainer(spark, new_temp_path(spark, "checkpoints"))
    trainer.launch(
        runs,
        stages,
        streams,
        stops=progress.groupBy("run_id").agg(F.max("step").alias("stop_step")),
    )
    trainer.launch(runs, stages, streams)
    return trainer.history()
