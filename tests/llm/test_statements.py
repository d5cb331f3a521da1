import pytest

from millrace.llm import queries, statements
from tests.expected import assert_same_rows, run_sql

SQL_BY_QUERY = {
    queries.repeated_passage_removal: statements.REPEATED_PASSAGE_REMOVAL_SQL,
    queries.url_verdicts: statements.URL_VERDICTS_SQL,
    queries.nearest_embeddings: statements.NEAREST_EMBEDDINGS_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, sample_corpus, query):
    assert_same_rows(
        query(spark, sample_corpus).toArrow(),
        run_sql(SQL_BY_QUERY[query], sample_corpus),
    )
