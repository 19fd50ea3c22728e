"""Integration tests for the LLM queries on the sample datasets."""

import html
import re

import pytest
from pyspark.sql import functions as F

from segscore.llm import queries, queries_sql
from segscore.llm.vector_search import exact_top_k, recall
from segscore.sources.tables import read_table
from tests.comparing import assert_same_rows, run_sql

SQL_BY_QUERY = {
    queries.deduplicated_lines: queries_sql.LINE_DEDUP_SQL,
    queries.highest_inner_products: queries_sql.TOP_10_INNER_PRODUCTS_SQL,
    queries.near_duplicate_groups: queries_sql.SHINGLE_COMPONENTS_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, medium_dir, query):
    assert_same_rows(
        query(spark, medium_dir).toArrow(), run_sql(SQL_BY_QUERY[query], medium_dir)
    )


def test_language_prediction_accuracy_on_holdout_set(spark, medium_dir):
    predictions_df = queries.predicted_languages(spark, medium_dir).join(
        read_table(spark, medium_dir, "documents"), "doc_id"
    )
    assert (
        predictions_df.filter("held_out")
        .agg(F.expr("avg(int(lang_pred = lang))"))
        .first()[0]
        > 0.98
    )


def test_nearest_neighbours_recall_against_exact_search(spark, medium_dir):
    vectors_df = read_table(spark, medium_dir, "embeddings")
    exact_df = exact_top_k(vectors_df, vectors_df.filter("vec_id % 20 = 0"), 20)
    assert recall(queries.nearest_neighbours(spark, medium_dir), exact_df) >= 0.9


def test_tokenization_round_trips_all_documents(spark, small_dir):
    assert {
        row.round_trip for row in queries.sentence_piece_ids(spark, small_dir).collect()
    } == {True}


def test_packed_lengths_sum_to_document_token_counts(spark, small_dir):
    totals = (
        queries.packed_pieces(spark, small_dir)
        .groupBy("doc_id", "doc_tokens")
        .sum("length")
        .collect()
    )
    assert len(totals) == read_table(spark, small_dir, "documents").count()
    assert all(doc_tokens == packed_tokens for _, doc_tokens, packed_tokens in totals)


def test_page_texts_extracts_article_blocks(spark, medium_dir):
    texts_df = queries.page_texts(spark, medium_dir)
    pages_df = read_table(spark, medium_dir, "pages").join(
        texts_df, ["page_id", "url"], "left"
    )
    for page in pages_df.collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        blocks = [
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        ]
        assert page.text == "\n".join(filter(None, blocks))
        assert page.n_chars == len(page.text)
