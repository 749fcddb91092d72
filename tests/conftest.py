from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests.awkward_tables import write_edge_case_tables
from tests.helpers import LARGE_DATA_CONF, session_settings
from tokenloom.session import build_session


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone with a March DST transition to verify that timezone-naive timestamps are not shifted.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session(
        "local[*,2]", conf
    )  # Retry failed tasks once to mimic a cluster.
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def as_if_large(spark):
    with session_settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(data_root, tmp_path_factory) -> str:
    """Return a directory containing the smallest standard tables plus handwritten edge cases."""
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_root / "sf0.001", output_dir)
    return str(output_dir)
