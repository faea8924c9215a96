"""Tests that each query with a reference SQL file matches that SQL's result in DuckDB."""

import pytest

import starlot
from starlot.queries import all_queries
from tests.support import assert_matches_sql, get_sql_path

QUERIES_WITH_SQL = [
    query for query in all_queries().values() if get_sql_path(query).exists()
]


@pytest.mark.parametrize("data", ["sf0.001", "odd", "empty"])
@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(query, data, result):
    assert_matches_sql(result, query)
