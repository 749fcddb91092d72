"""Tests that each query with reference SQL matches it on both the standard and edge-case tables."""

from __future__ import annotations

import importlib
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

import tokenloom.queries
from tests.helpers import LARGE_DATA_CONF, assert_matches_sql
from tokenloom.session import ship_package


def _queries_with_sql():
    for module_info in pkgutil.iter_modules(
        tokenloom.queries.__path__, "tokenloom.queries."
    ):
        module = importlib.import_module(module_info.name)
        for name, query in vars(module).items():
            if sql := getattr(module, f"{name.upper()}_SQL", None):
                yield pytest.param(query, sql, id=name)


@pytest.fixture(scope="module")
def comparisons(request, spark, data_root, awkward_dir):
    """Run the selected comparisons concurrently, since a single query on small tables leaves most cores idle."""
    ship_package(spark)
    large_data_session = spark.newSession()
    for name, value in LARGE_DATA_CONF.items():
        large_data_session.conf.set(name, value)
    setups = {
        "large plans": (large_data_session, awkward_dir),
        "small plans": (spark, str(data_root / "sf0.01")),
    }

    def compare(query, sql, setup):
        session, data_dir = setups[setup]
        assert_matches_sql(query(session, data_dir), sql, data_dir)

    selected_tests = [
        test for test in request.session.items if "comparisons" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        test.nodeid: pool.submit(compare, **test.callspec.params)
        for test in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("setup", ["large plans", "small plans"])
@pytest.mark.parametrize(("query", "sql"), list(_queries_with_sql()))
def test_query_matches_reference_sql(request, comparisons, query, sql, setup):
    comparisons[request.node.nodeid].result()
