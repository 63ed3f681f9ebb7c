import duckdb
import pytest

from papertrends.llm import queries, queries_sql
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    "query",
    [
        queries.benchmark_contamination,
        queries.embedding_duplicates,
        queries.near_duplicates,
        queries.phrase_collocations,
    ],
)
def test_query_matches_sql_reference(spark, sample_dir, query):
    with duckdb.connect() as conn:
        for table in "documents", "benchmark", "embeddings":
            conn.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        expected = conn.sql(getattr(queries_sql, query.__name__.upper()))
        result_df = query(spark, sample_dir)
        assert result_df.columns == expected.columns
        assert_same_rows(result_df.collect(), expected.fetchall())
