"""Tests that every text query with a SQL equivalent matches the DuckDB result."""

import pytest

from quotemill.llm import queries, queries_sql
from tests.llm.support import run_corpus_sql
from tests.support import assert_same_table


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.archived_pages, queries_sql.ARCHIVED_PAGES),
        (queries.near_duplicate_classes, queries_sql.NEAR_DUPLICATE_CLASSES),
        (queries.nearest_embeddings, queries_sql.NEAREST_EMBEDDINGS),
    ],
    ids=["archived pages", "near duplicate classes", "nearest embeddings"],
)
def test_query_matches_reference_sql(spark, corpus_dir, query, sql):
    assert_same_table(
        query(spark, corpus_dir).toArrow(), run_corpus_sql(corpus_dir, sql)
    )
