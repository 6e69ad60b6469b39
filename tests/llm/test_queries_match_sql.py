"""Tests that queries expressible in SQL return the same rows as their reference SQL in DuckDB."""

import duckdb
import pytest

from orderloom.llm import queries, queries_sql
from tests.support import assert_same_rows

SQL_BY_QUERY = {
    queries.repeated_passages: queries_sql.REPEATED_PASSAGES_SQL,
    queries.near_copies: queries_sql.NEAR_COPIES_SQL,
    queries.exact_copies: queries_sql.EXACT_COPIES_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, sample_tables, query):
    result_df = query(spark, sample_tables)
    with duckdb.connect() as connection:
        connection.sql(
            f"CREATE VIEW documents AS FROM '{sample_tables}/documents.parquet'"
        )
        expected = connection.sql(SQL_BY_QUERY[query])
        assert result_df.columns == expected.columns
        assert_same_rows(result_df.collect(), expected.fetchall())
