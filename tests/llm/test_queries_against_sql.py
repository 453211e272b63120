from pathlib import Path

import duckdb
import pytest

from latecast.llm import queries, queries_sql
from tests.compare import assert_rows_equal, collect_rows

REFERENCE_SQL_BY_QUERY = {
    queries.line_dedup: queries_sql.LINE_DEDUP_SQL,
    queries.substring_dedup: queries_sql.PASSAGE_DEDUP_SQL,
    queries.minhash_near_dedup: queries_sql.NEAR_DUPLICATE_COMPONENTS_SQL,
    queries.embedding_near_dedup: queries_sql.SIMILAR_EMBEDDING_COMPONENTS_SQL,
}


@pytest.mark.parametrize("query", REFERENCE_SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, sample_dir, query):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.read_parquet(
                str(Path(sample_dir, f"{name}.parquet"))
            ).create_view(name)
        expected = connection.sql(REFERENCE_SQL_BY_QUERY[query]).to_arrow_table()
    actual = query(spark, sample_dir).toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_rows_equal(actual, collect_rows(expected))
