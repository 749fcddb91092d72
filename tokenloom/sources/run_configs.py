"""Load trainer configuration files as ``train_runs`` and ``run_stages`` rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tokenloom.sources import filesystem
from tokenloom.sources.tables import SCHEMAS, create_literal_df


def read_run_configs(
    spark: SparkSession, paths: Sequence[str], dataset_id: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Parse YAML trainer configs into DataFrames of runs and their stages.

    Runs get sequential ids from 0 and all share ``dataset_id``. Requires PyYAML.
    """
    try:
        import yaml
    except ImportError as error:
        raise ImportError("reading trainer configurations needs PyYAML") from error

    runs, stages = [], []
    for run_id, path in enumerate(paths):
        with filesystem.open_file(filesystem.qualify_path(spark, path)) as file:
            config = yaml.safe_load(file.read())
        tokens, model, data_stages = (
            config["tokens"],
            config["model"]["model_config"],
            config["data_stages"],
        )
        runs.append(
            {
                "run_id": run_id,
                "run_name": config["general"]["run"],
                "dataset_id": dataset_id,
                "tokenizer": config["tokenizer"]["tokenizer_name_or_path"],
                "vocab_size": model["vocab_size"],
                "eos_token": model["eos_token_id"],
                "sequence_length": tokens["sequence_length"],
                "dp": config["parallelism"]["dp"],
                "micro_batch_size": tokens["micro_batch_size"],
                "accumulation": tokens["batch_accumulation_per_replica"],
                "train_steps": tokens["train_steps"],
                "shuffle_key": data_stages[0]["data"]["seed"],
                "checkpoint_interval": config["checkpoints"]["checkpoint_interval"],
                "checkpoints_path": config["checkpoints"]["checkpoints_path"],
            }
        )
        stages += [
            {
                "run_id": run_id,
                "stage_no": stage_no,
                "stage": stage["name"],
                "start_step": stage["start_training_step"],
                "shuffle_key": stage["data"]["seed"],
            }
            for stage_no, stage in enumerate(data_stages)
        ]
    return create_literal_df(spark, runs, SCHEMAS["train_runs"]), create_literal_df(
        spark, stages, SCHEMAS["run_stages"]
    )
