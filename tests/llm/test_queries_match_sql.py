import duckdb
import pyarrow as pa
import pytest

from rosterlake.llm import queries
from tests.helpers import normalize_result

SQL_BY_QUERY = {
    queries.similar_documents: queries.SIMILARITY_CLASSES_SQL,
    queries.exact_duplicates: queries.EXACT_DUPLICATES_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, sample_tables, query):
    with duckdb.connect() as conn:
        conn.execute(
            f"CREATE VIEW documents AS FROM '{sample_tables}/documents.parquet'"
        )
        expected = pa.table(conn.sql(SQL_BY_QUERY[query]))
    assert normalize_result(query(spark, sample_tables).toArrow()) == normalize_result(
        expected
    )
