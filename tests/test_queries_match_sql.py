"""Check that each catalog query with reference SQL returns exactly the same result as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from knockwatch.plans.catalog import QUERIES, get_reference_sql
from tests.support import to_multiset, run_sql

QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]


@pytest.fixture(scope="module")
def results(spark, data_dir):
    """Yield a result future per query. Queries run concurrently because one small query leaves most cores idle."""
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(lambda query: query(spark, data_dir).toArrow(), QUERIES[name])
        for name in QUERIES_WITH_SQL
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(results, data_dir, awkward_dir, name):
    actual = results[name].result()
    expected = run_sql(data_dir, get_reference_sql(name))
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert to_multiset(actual) == to_multiset(expected)
    assert (
        actual.num_rows or data_dir != awkward_dir
    ), "the awkward tables should exercise every query"
