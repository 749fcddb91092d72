"""Corpus key statistics derived from Parquet footers, without scanning any rows."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tokenloom.functions.arithmetic import unit_hash
from tokenloom.operators.budget import BOUNDARY_SAMPLE_SIZE, CorpusKeyStats
from tokenloom.scratch import checkpoint
from tokenloom.sources import filesystem
from tokenloom.sources.file_tasks import flat_map_files, repartition_files
from tokenloom.sources.text_files import list_files

# Below this many files, scanning the keys costs no more than reading the footers.
MIN_FILES = 16


def read_key_outline(spark: SparkSession, path: str) -> CorpusKeyStats | None:
    """Return key statistics for a corpus whose row groups cover non-overlapping ``doc_id`` ranges.

    Returns ``None`` if the sampled row groups overlap, or if a footer lacks statistics or does not rule out null ids.
    """
    fields = "n_rows bigint, least bigint, greatest bigint, last_delivery bigint"
    row_groups = checkpoint(
        flat_map_files(
            repartition_files(list_files(spark, path)), _read_row_group_stats, fields
        ).drop("path")
    )
    n_groups, n_with_stats, n_rows, last_delivery = row_groups.agg(
        F.count("*"), F.count("least"), F.sum("n_rows"), F.max("last_delivery")
    ).first()
    if not 0 < n_with_stats == n_groups:
        return None
    sample = (
        row_groups.where(unit_hash("least") < BOUNDARY_SAMPLE_SIZE / n_groups)
        .orderBy("least")
        .take(2 * BOUNDARY_SAMPLE_SIZE)
    )
    is_sorted = all(prev.greatest <= curr.least for prev, curr in pairwise(sample))
    return (
        CorpusKeyStats(n_rows, [group.least for group in sample], last_delivery)
        if is_sorted
        else None
    )


def _read_row_group_stats(file: dict) -> Iterator[dict]:
    with filesystem.open_file(file["path"]) as stream:
        footer = pq.read_metadata(stream)
    for group in filter(
        lambda group: group.num_rows,
        map(footer.row_group, range(footer.num_row_groups)),
    ):
        col_stats = {
            column.path_in_schema: column.statistics
            for column in map(group.column, range(group.num_columns))
        }
        min_max_stats = {
            name: stats
            for name, stats in col_stats.items()
            if stats is not None and stats.has_min_max
        }
        id_stats = min_max_stats.get("doc_id")
        delivery_stats = min_max_stats.get("delivery_no")
        has_invalid_delivery_stats = "delivery_no" in col_stats and (
            delivery_stats is None or delivery_stats.min < 0
        )
        if id_stats is None or id_stats.null_count != 0 or has_invalid_delivery_stats:
            yield {"n_rows": group.num_rows}
        else:
            max_delivery = 0 if delivery_stats is None else delivery_stats.max
            yield {
                "n_rows": group.num_rows,
                "least": id_stats.min,
                "greatest": id_stats.max,
                "last_delivery": max_delivery,
            }
