"""Compare every built-in query that has a SQL equivalent with DuckDB's result."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest
from pyspark.sql import Row

from tests.comparison import assert_matches_sql, assert_rows, run_sql
from tillstar.queries import returns, returns_sql
from tillstar.queries.catalog import Query, all_queries

SQL_BY_QUERY = {
    query: getattr(import_module(f"{query.__module__}_sql"), name.upper(), None)
    for name, query in all_queries().items()
}
QUERIES_WITH_SQL = [
    pytest.param(query, sql, id=query.__name__)
    for query, sql in SQL_BY_QUERY.items()
    if sql
]
QUERIES_WITHOUT_SQL = [query for query, sql in SQL_BY_QUERY.items() if not sql]


@pytest.fixture(scope="module")
def answers(request, spark, dataset):
    """Yield a (columns, rows) future per selected query. Concurrent runs keep the cores busy."""

    def run_query(query: Query) -> tuple[list[str], list[Row]]:
        result_df = query(spark, dataset)
        return result_df.columns, result_df.collect()

    tests = [test for test in request.session.items if "answers" in test.fixturenames]
    selected_queries = dict.fromkeys(test.callspec.params["query"] for test in tests)
    with ThreadPoolExecutor(max_workers=5) as pool:
        yield {query: pool.submit(run_query, query) for query in selected_queries}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("dataset", ["sf0.001", "awkward", "empty"], indirect=True)
class TestAgainstSql:
    @pytest.mark.parametrize(("query", "sql"), QUERIES_WITH_SQL)
    def test_query_matches_sql(self, dataset, answers, query, sql):
        expected_columns, expected_rows = run_sql(sql, dataset)
        columns, rows = answers[query].result()
        assert columns == expected_columns
        assert_rows(rows, expected_rows)

    def test_returns_fact_matches_sql_excluding_load_timestamp(self, spark, dataset):
        fact_df = returns.returns_fact(spark, dataset)
        assert fact_df.where("load_timestamp IS NULL").isEmpty()
        sql = returns_sql.RETURNS_FACT_WITHOUT_LOAD_TIME
        assert_matches_sql(fact_df.drop("load_timestamp"), sql, dataset)
