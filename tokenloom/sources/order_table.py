"""Precomputed sample orders, persisted so that restarts and lookups read only the positions they need.

Without this table, looking up even one position requires hashing every sample or a full pass of the generator.

    <table>/cells        Parquet: the ``sample_ids`` of ``CELL_POSITIONS`` consecutive positions per ``slot``
    <table>/index        one row per order: its key and its first slot
    <table>/_order.json  the order kind, written last as a commit marker

Cells get consecutive slot numbers across all orders and are sorted by slot, so a position maps to its cell by integer
division and the scan prunes the other row groups and pages. Each sample takes at most about eight bytes.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenloom.functions.arithmetic import as_long, ceil_div, div
from tokenloom.functions.token_arrays import concatenate
from tokenloom.operators.joins import explode_range, lookup_join
from tokenloom.operators.pruning import pruned_join
from tokenloom.operators.running import running_totals_by_any_key
from tokenloom.operators.shuffle import (
    CELL_POSITIONS,
    ORDER_KEY,
    split_into_cells,
    hash_order,
)
from tokenloom.operators.twister import twister_order
from tokenloom.scratch import checkpoint
from tokenloom.session import parallelism
from tokenloom.sources import filesystem
from tokenloom.sources.tables import ROW_GROUP_BYTES, write_table

logger = logging.getLogger(__name__)

ORDER_FUNCTIONS = {"hash": hash_order, "numpy": twister_order}

CELL_SCHEMA = "slot bigint, sample_ids array<bigint>"
INDEX_SCHEMA = (
    "dataset_id bigint, shuffle_key bigint, n_samples bigint, first_slot bigint"
)
# Maximum number of cells per Parquet page, the smallest unit a scan can read.
PAGE_CELLS = 16


class StoredOrders:
    """Reader for a table created by ``write_orders``. Pass it to any job that takes an ``order``.

    An order missing from the table is computed with the table's order kind, and a warning is logged. This also happens
    after a dataset grows, since the sample count is part of the order key; a stale order is never used.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = filesystem.qualify_path(spark, path)
        metadata = filesystem.read_json(f"{self.path}/_order.json")
        if metadata is None:
            raise ValueError(
                f"cannot load the orders in {path}: they are missing or unfinished"
            )
        self.__wrapped__ = ORDER_FUNCTIONS[metadata["kind"]]
        self.index = spark.read.schema(INDEX_SCHEMA).parquet(f"{self.path}/index")
        self._cells = spark.read.schema(CELL_SCHEMA).parquet(f"{self.path}/cells")

    def __call__(self, plans: DataFrame) -> DataFrame:
        start = (
            F.col("first_position") if "first_position" in plans.columns else as_long(0)
        )
        requests = plans.where("n_samples > 0").select(
            *ORDER_KEY, start.alias("first_position"), "end_position"
        )
        requests = checkpoint(
            lookup_join(
                requests, self.index, ORDER_KEY, salt_by=["first_position"], how="left"
            )
        )
        spans = self._read(requests.where(F.isnotnull("first_slot")))
        unmatched_df = requests.where(F.isnull("first_slot"))
        if unmatched_df.isEmpty():
            return spans
        logger.warning(
            "%s lacks some orders, so they are computed; has a dataset changed in size?",
            self.path,
        )
        return spans.unionByName(self.__wrapped__(unmatched_df))

    def _read(self, requests: DataFrame) -> DataFrame:
        """Read the distinct cells that cover the requested position ranges."""
        end_cell = ceil_div(F.least("end_position", "n_samples"), CELL_POSITIONS)
        cells = explode_range(
            requests, div("first_position", CELL_POSITIONS), end_cell, "cell"
        )
        slots = cells.selectExpr(
            *ORDER_KEY, f"cell * {CELL_POSITIONS} AS start", "first_slot + cell AS slot"
        )
        matched_df = pruned_join(
            self._cells, checkpoint(slots.distinct()), ["slot"], stored_by=["slot"]
        )
        return matched_df.select(*ORDER_KEY, "start", "sample_ids")


def write_orders(orders: DataFrame, path: str, kind: str = "hash") -> StoredOrders:
    """Write the full order for each distinct ``ORDER_KEY`` that has samples to a new table, and return its reader.

    Each task writes an equal range of slots, so a large order is split across tasks and small orders share a file.

    Args:
        kind: a key of ``ORDER_FUNCTIONS``.
    """
    if kind not in ORDER_FUNCTIONS:
        raise ValueError(
            f"the kind of order must be one of {', '.join(ORDER_FUNCTIONS)}, not {kind}"
        )
    spark = orders.sparkSession
    n_cells = ceil_div("n_samples", CELL_POSITIONS)
    path = filesystem.qualify_path(spark, path)
    n_tasks = parallelism(spark)
    keys = orders.where("n_samples > 0").select(
        *(as_long(name).alias(name) for name in ORDER_KEY)
    )
    distinct_keys = checkpoint(keys.dropna().distinct())
    slot_offsets = running_totals_by_any_key(
        distinct_keys, group=[], order=ORDER_KEY, before={"first_slot": n_cells}
    )
    index = write_table(slot_offsets.select(*ORDER_KEY, "first_slot"), f"{path}/index")

    slots_per_task = index.agg(F.zeroifnull(F.sum(n_cells))).first()[0] // n_tasks + 1
    cell_fragments = split_into_cells(
        ORDER_FUNCTIONS[kind](index.withColumn("end_position", F.col("n_samples")))
    )
    cells = (
        lookup_join(cell_fragments, index, ORDER_KEY, salt_by=["cell"])
        .selectExpr("first_slot + cell AS slot", "start", "ids")
        .withColumn("task", div("slot", slots_per_task).cast("int"))
        .repartitionById(n_tasks, "task")
        .groupBy("task", "slot")
        .agg(concatenate("start").alias("sample_ids"))
        .sortWithinPartitions("slot")
        .drop("task")
    )
    parquet_options = {
        "parquet.block.size": ROW_GROUP_BYTES,
        "parquet.page.row.count.limit": PAGE_CELLS,
        "parquet.page.size.row.check.min": PAGE_CELLS,
    }
    cells.write.options(**parquet_options).parquet(
        f"{path}/cells", mode="errorifexists"
    )
    filesystem.write_json(f"{path}/_order.json", {"kind": kind})
    return StoredOrders(spark, path)
