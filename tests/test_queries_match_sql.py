"""Tests that each query with reference SQL returns the same rows as that SQL in DuckDB."""

import importlib
import importlib.util

import pytest

from orderloom.queries.catalog import all_queries
from tests.support import assert_matches_sql


def get_reference_sql(query):
    module_name = f"{query.__module__}_sql"
    if importlib.util.find_spec(module_name):
        return getattr(
            importlib.import_module(module_name), f"{query.__name__.upper()}_SQL", None
        )
    return None


QUERIES_WITH_SQL = {
    name: query for name, query in all_queries().items() if get_reference_sql(query)
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, tables, name):
    assert_matches_sql(
        QUERIES_WITH_SQL[name](spark, tables),
        tables,
        get_reference_sql(QUERIES_WITH_SQL[name]),
    )
