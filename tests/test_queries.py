"""Compare each query's result with its reference SQL statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from launchwatch.queries.catalog import all_queries
from launchwatch.queries.statements import list_statement_names
from tests.support import assert_matches_sql, sample_dir

QUERIES = all_queries()
QUERIES_WITHOUT_SQL = sorted(set(QUERIES) - set(list_statement_names()))


@pytest.fixture(scope="module")
def folders(awkward_dir, empty_dir):
    return {"sample": sample_dir("sf0.01"), "awkward": awkward_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield a result future for each selected test. Small queries mostly wait on Spark, so they run concurrently."""

    def run_query(tables, name):
        return QUERIES[name](spark, folders[tables]).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["tables"], case["name"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", list_statement_names())
@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_query_matches_reference_sql(results, folders, tables, name):
    result = results[tables, name].result()
    assert_matches_sql(result, name, folders[tables])
    assert result.num_rows or tables == "empty"


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
@pytest.mark.parametrize("tables", ["awkward", "empty"])
def test_query_without_reference_sql_handles_edge_case_and_empty_input(
    results, tables, name
):
    assert bool(results[tables, name].result().num_rows) == (tables != "empty")
