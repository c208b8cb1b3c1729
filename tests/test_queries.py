"""Compare registered queries with their reference SQL on edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from ledgerhouse.registry import all_queries
from ledgerhouse.sqltext import statement, list_statement_names
from tests.comparing import assert_same_table, run_statement

QUERIES = all_queries()
QUERIES_WITH_SQL = sorted(set(QUERIES) & set(list_statement_names()))
# Approximations, models and free-form results; their values are checked in other test modules.
QUERIES_WITHOUT_SQL = sorted(set(QUERIES) - set(QUERIES_WITH_SQL))


@pytest.fixture(scope="module")
def results(request, spark, odd_dir, empty_dir):
    """Run the selected queries concurrently, which also verifies they can share a SparkSession."""

    def run_query(name, data_dir):
        return QUERIES[name](spark, data_dir).toArrow()

    module_items = (item for item in request.session.items if item.path == request.path)
    selected_items = (item for item in module_items if "results" in item.fixturenames)
    query_names = dict.fromkeys(item.callspec.params["name"] for item in selected_items)
    pool = ThreadPoolExecutor(6)
    yield {
        (name, data_dir): pool.submit(run_query, name, data_dir)
        for name in query_names
        for data_dir in (odd_dir, empty_dir)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_edge_case_tables(name, results, odd_dir):
    expected = run_statement(odd_dir, statement(name))
    assert_same_table(results[name, odd_dir].result(), expected)
    assert expected.num_rows > 0


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_empty_tables(name, results, empty_dir):
    assert_same_table(
        results[name, empty_dir].result(), run_statement(empty_dir, statement(name))
    )


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_without_sql_preserves_schema_on_empty_tables(
    name, results, odd_dir, empty_dir
):
    populated_result = results[name, odd_dir].result()
    empty_result = results[name, empty_dir].result()
    assert populated_result.num_rows > empty_result.num_rows
    assert (populated_result.schema.names, populated_result.schema.types) == (
        empty_result.schema.names,
        empty_result.schema.types,
    )
