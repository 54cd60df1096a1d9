"""Compare the corpus queries with their reference SQL, executed in DuckDB."""

import duckdb
import pytest

from tests.support.compare import assert_same_rows
from visionframe.llm import queries, queries_sql
from visionframe.sources.tables import get_table_path

SQL_BY_QUERY = {
    queries.source_divergence: queries_sql.SOURCE_DIVERGENCE,
    queries.benchmark_leaks: queries_sql.BENCHMARK_LEAKS,
    queries.vector_codes: queries_sql.VECTOR_CODES,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, sample, query):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "embeddings"):
            connection.read_parquet(get_table_path(sample, name)).create_view(name)
        expected = connection.sql(SQL_BY_QUERY[query]).to_arrow_table()
    assert expected.num_rows
    assert_same_rows(query(spark, sample), expected)
