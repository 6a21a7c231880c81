"""Test that each query with a reference SQL statement returns the same rows as that statement."""

from __future__ import annotations

import inspect
from concurrent.futures import ThreadPoolExecutor
from functools import cache

import pytest

from seismark.queries import catalog
from tests.comparison import assert_same_rows, run_sql

QUERIES = catalog()
SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}


@pytest.fixture(scope="module")
def results(spark, request):
    """Yield a cached function that maps a data directory to futures for the selected queries.

    The queries are small, so four run concurrently.
    """
    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    query_names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)
    pool = ThreadPoolExecutor(4)

    def run_query(name: str, data_dir: str):
        return QUERIES[name](spark, data_dir).toArrow()

    yield cache(
        lambda data_dir: {
            name: pool.submit(run_query, name, data_dir) for name in query_names
        }
    )
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(results, data_dir, name):
    future = results(data_dir)[name]
    expected = run_sql(data_dir, SQL_STATEMENTS[name])
    assert expected.num_rows > 0
    assert_same_rows(future.result(), expected)
