"""Check that every query succeeds on empty input tables, as in a new installation."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from crosswind.cli import QUERIES


@pytest.fixture(scope="module")
def results(spark, empty_dir):
    """Run the queries concurrently, which also verifies that they can share a SparkSession."""
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(lambda query: query(spark, empty_dir).collect(), query)
        for name, query in QUERIES.items()
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_no_rows_for_empty_tables(results, name):
    assert results[name].result() == []
