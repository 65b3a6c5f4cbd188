"""Tests that every query with a reference SQL statement matches its DuckDB result."""

import pytest

from placewords.queries.statements import list_sql_queries
from tests.helpers import (
    assert_same_rows,
    run_queries,
    run_duckdb_query,
    get_selected_param_values,
)


@pytest.fixture(scope="module")
def results(spark, data_dir, request):
    return run_queries(spark, data_dir, get_selected_param_values(request))


@pytest.mark.parametrize("name", list_sql_queries())
def test_query_matches_reference_sql(results, data_dir, name):
    expected = run_duckdb_query(name, data_dir)
    assert expected.num_rows > 0
    assert_same_rows(results[name].result(), expected)
