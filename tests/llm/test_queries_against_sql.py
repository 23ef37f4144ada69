import pytest

from growthcast.llm import queries, queries_sql
from tests.compare import assert_same_rows, run_sql


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.nearest_embeddings, queries_sql.NEAREST_EMBEDDINGS_SQL),
        (queries.exact_duplicates, queries_sql.EXACT_DUPLICATES_SQL),
        (queries.near_duplicates, queries_sql.NEAR_DUPLICATES_SQL),
        (queries.filter_interactions, queries_sql.FILTER_INTERACTIONS_SQL),
    ],
    ids=[
        "nearest_embeddings",
        "exact_duplicates",
        "near_duplicates",
        "filter_interactions",
    ],
)
def test_query_matches_reference_sql(spark, sample_dir, query, sql):
    assert_same_rows(query(spark, sample_dir), run_sql(sql, sample_dir))
