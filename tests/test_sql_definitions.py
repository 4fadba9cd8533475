"""Tests that each query matches its reference SQL on sample, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from flightlake.catalog import discover_queries, load_reference_sql
from tests.support import assert_same_rows, run_sql

QUERIES = discover_queries()
QUERIES_WITH_SQL = [
    name for name, query in QUERIES.items() if load_reference_sql(query)
]

UNSCALABLE_PLAN_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
)


@pytest.fixture(scope="module")
def results(spark, request):
    """Yield a future per selected test. Queries run concurrently as small ones leave cores idle."""

    def run_query(name, data_dir):
        result_df = QUERIES[name](spark, data_dir)
        plan = result_df._jdf.queryExecution().executedPlan().toString()
        assert [
            operator for operator in UNSCALABLE_PLAN_OPERATORS if operator in plan
        ] == []
        return result_df.toArrow()

    pool = ThreadPoolExecutor(4)
    selected_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    cases = [
        (test.callspec.params["name"], test.callspec.params["folder"])
        for test in selected_tests
    ]
    yield {
        (name, folder): pool.submit(run_query, name, request.getfixturevalue(folder))
        for name, folder in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
def test_query_matches_reference_sql(results, request, folder, name):
    expected = run_sql(
        request.getfixturevalue(folder), load_reference_sql(QUERIES[name])
    )
    assert_same_rows(results[name, folder].result(), expected)


@pytest.mark.parametrize("name", sorted(set(QUERIES) - set(QUERIES_WITH_SQL)))
@pytest.mark.parametrize("folder", ["empty_dir"])
def test_query_without_reference_sql_returns_no_rows_for_empty_input(
    results, folder, name
):
    assert results[name, folder].result().num_rows == 0
