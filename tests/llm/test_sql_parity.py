"""Parity tests against DuckDB for queries that have a SQL equivalent."""

import duckdb
import pyarrow as pa
import pytest

from curbline.llm import queries, sql
from tests.support import assert_rows_equal, get_data_dir

SQL_BY_QUERY = {
    queries.url_verdicts: sql.URL_VERDICTS,
    queries.benchmark_overlap: sql.BENCHMARK_OVERLAP,
    queries.repeated_passages: sql.REPEATED_PASSAGES,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, query):
    data_dir = get_data_dir("sf0.01")
    connection = duckdb.connect()
    for name in ("documents", "pages", "benchmark"):
        connection.execute(
            f"CREATE VIEW {name} AS FROM read_parquet('{data_dir}/{name}.parquet')"
        )
    expected = pa.table(connection.sql(SQL_BY_QUERY[query]))
    result = query(spark, data_dir)
    assert result.columns == expected.column_names
    assert_rows_equal(result, (row.values() for row in expected.to_pylist()))
