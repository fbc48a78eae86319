"""Validate each registered query against its reference SQL on sample, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparison import assert_matches_sql
from tillflow.plans.registry import discover_queries, load_reference_sql

QUERIES = discover_queries()
QUERIES_WITH_SQL = [
    name for name, query in QUERIES.items() if load_reference_sql(query)
]


@pytest.fixture(scope="module")
def result_of(request, spark, sample, awkward, empty):
    """Yield a query result lookup. Selected cases run concurrently because each leaves most cores idle."""
    data_dirs = {"sample": sample, "awkward": awkward, "empty": empty}

    def run_query(name, tables):
        return QUERIES[name](spark, data_dirs[tables]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    futures = {
        (case["name"], case["tables"]): pool.submit(run_query, **case) for case in cases
    }
    yield lambda name, tables: futures[name, tables].result()
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(request, result_of, name, tables):
    result = result_of(name, tables)
    assert_matches_sql(result, QUERIES[name], request.getfixturevalue(tables))
    assert result.num_rows > 0 or tables == "empty"


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", sorted(set(QUERIES) - set(QUERIES_WITH_SQL)))
def test_query_without_reference_sql_returns_no_rows_for_empty_input(
    result_of, name, tables
):
    assert result_of(name, tables).num_rows == 0
