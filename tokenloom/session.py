"""Spark session setup and distribution of this package to executors."""

from __future__ import annotations

import os
import threading
import uuid
import zipfile
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path
from weakref import WeakKeyDictionary, WeakSet

import pyarrow as pa
from pyspark import SparkContext, SparkFiles
from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
SMALL_BATCH_BYTES = 1 << 20

RECOMMENDED_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The jobs run many short stages on narrow indexes; these settings reduce planning and codegen overhead.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_contexts_with_package: WeakSet[SparkContext] = WeakSet()
_registered_sources: WeakKeyDictionary[SparkSession, set[str]] = WeakKeyDictionary()
_conf_overrides: dict[tuple[SparkSession, str], list[str | None]] = {}
_conf_lock = threading.Lock()


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings. The jobs also run on any other session."""
    builder = SparkSession.builder.appName("tokenloom").config(
        map={**RECOMMENDED_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def overridden(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session config. If overrides overlap, the last to exit restores the original values."""
    with _conf_lock:
        for key, value in conf.items():
            original_values = _conf_overrides.setdefault((spark, key), [])
            original_values.append(
                original_values[0] if original_values else spark.conf.get(key, None)
            )
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _conf_lock:
            for key in conf:
                original_value = _conf_overrides[spark, key].pop()
                if not _conf_overrides[spark, key]:
                    del _conf_overrides[spark, key]
                    spark.conf.unset(key)
                    if original_value is not None:
                        spark.conf.set(key, original_value)


def use_small_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit the Arrow batches sent to Python workers to about ``SMALL_BATCH_BYTES``.

    By default, batches grow with partition size up to tens of megabytes. A worker holds several copies of a batch
    and retains that memory while idle between tasks.
    """
    return overridden(spark, {ARROW_BATCH_BYTES_KEY: str(SMALL_BATCH_BYTES)})


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in the local JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def parallelism(spark: SparkSession) -> int:
    """Return the task count for work whose cost Spark cannot estimate from the input size."""
    partitions = spark.conf.get(
        SHUFFLE_PARTITIONS_KEY, "1" if is_local_mode(spark) else "200"
    )
    return max(spark.sparkContext.defaultParallelism, int(partitions))


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per SparkContext, so that it need not be installed on them."""
    context = spark.sparkContext
    package_dir = Path(__file__).parent
    # If the package is not a directory, it was imported from an archive that spark-submit already distributed.
    if context in _contexts_with_package or not package_dir.is_dir():
        return
    # Spark serves added files from this directory, including to executors that start later.
    archive_path = Path(
        SparkFiles.getRootDirectory(), f"{package_dir.name}-{uuid.uuid4().hex}.zip"
    )
    with zipfile.ZipFile(archive_path, "x", strict_timestamps=False) as zip_file:
        for module in sorted(package_dir.rglob("*.py")):
            zip_file.write(module, module.relative_to(package_dir.parent))
    context.addPyFile(str(archive_path))
    _contexts_with_package.add(context)


def register_source(spark: SparkSession, source: type[DataSource]) -> str:
    """Register one of this package's data sources once per session and return its format name."""
    ship_package(spark)
    # Spark resolves formats in the calling thread's active session; creating a DataFrame activates this session.
    spark.createDataFrame(pa.table({"format": [source.name()]}))
    if source.name() not in _registered_sources.setdefault(spark, set()):
        with _package_on_path(spark.sparkContext):
            spark.dataSource.register(source)
        _registered_sources[spark].add(source.name())
    return source.name()


@contextmanager
def _package_on_path(context: SparkContext) -> Iterator[None]:
    """Add this package's location to ``PYTHONPATH`` for data sources registered inside the ``with`` block.

    Spark plans a Python streaming source in a separate driver-side process that does not receive added files.
    """
    with _conf_lock:
        original_env = context.environment
        paths = filter(
            None,
            [original_env.get("PYTHONPATH"), str(Path(__file__).absolute().parents[1])],
        )
        context.environment = original_env | {"PYTHONPATH": os.pathsep.join(paths)}
        try:
            yield
        finally:
            context.environment = original_env
