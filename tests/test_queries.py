"""Check that every query with reference SQL returns the same result as that SQL run in DuckDB."""

import importlib
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

import starload.queries
from tests.helpers import (
    NO_BROADCAST_CONF,
    assert_matches_sql,
    create_session_with_conf,
)

# Disable broadcast joins for the edge-case dataset so that both broadcast and shuffle joins are covered.
CONF_BY_DATASET = {"small_dir": {}, "odd_dir": NO_BROADCAST_CONF, "empty_dir": {}}
MAX_CONCURRENT_QUERIES = 6


def _discover_queries_with_sql():
    for module_info in pkgutil.iter_modules(starload.queries.__path__):
        module = importlib.import_module(f"starload.queries.{module_info.name}")
        for attr_name, sql in vars(module).items():
            if attr_name.endswith("_SQL"):
                query_name = attr_name.removesuffix("_SQL").lower()
                yield pytest.param(getattr(module, query_name), sql, id=query_name)


@pytest.fixture(scope="module")
def running(request, spark):
    """Run all selected cases concurrently, since single-threaded query planning dominates on small tables."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    sessions = {
        dataset: create_session_with_conf(spark, conf)
        for dataset, conf in CONF_BY_DATASET.items()
    }
    data_dirs = {
        dataset: request.getfixturevalue(dataset) for dataset in CONF_BY_DATASET
    }

    def run_query(query, dataset):
        return query(sessions[dataset], data_dirs[dataset]).toArrow()

    pool = ThreadPoolExecutor(MAX_CONCURRENT_QUERIES)
    yield {
        (case["query"], case["tables"]): pool.submit(
            run_query, case["query"], case["tables"]
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", CONF_BY_DATASET)
@pytest.mark.parametrize(("query", "sql"), list(_discover_queries_with_sql()))
def test_query_matches_reference_sql(request, running, query, sql, tables):
    assert_matches_sql(
        running[query, tables].result(), sql, request.getfixturevalue(tables)
    )
