import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from segscore.llm import vector_search
from segscore.llm.kernels import norm_scan
from segscore.llm.kernels.pruned_graph import GraphParams, robust_prune
from segscore.llm.queries import highest_inner_products
from segscore.llm.vector_search import GraphIndex, exact_top_k, recall
from segscore.sources.tables import local_table
from tests.llm.corpus import sorted_tuples

INVALID_ROWS = [
    (9000, None),
    (9100, [1.0, None]),
    (9200, [math.nan, 1.0]),
    (9300, [math.inf, 1.0]),
    (None, [1.0, 1.0]),
]


def create_vectors_df(spark, rows, number_type="double"):
    df = local_table(spark, rows, f"vec_id long, embedding array<{number_type}>")
    return df.withColumns(
        dict.fromkeys(["shard", "score", "query_id"], F.lit("own"))
    ).repartition(3)


def brute_force_top_k(vectors, query_ids, k):
    for query_id in query_ids:
        scores = np.cumsum(vectors * vectors[query_id], axis=1)[:, -1]
        ranked_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable").tolist()
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, scores[vec_id].item())
            for rank, vec_id in enumerate(ranked_ids[:k], 1)
        )


@pytest.mark.parametrize("number_type", ["long", "double"])
def test_exact_search_matches_brute_force_across_shards_and_blocks(spark, number_type):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(1200, 12)) * rng.lognormal(1, 1, (1200, 1))
    vectors[::3] = 4 * vectors[0]
    vectors[50] = 0
    vectors = vectors.astype(np.int64 if number_type == "long" else float)
    vectors_df = create_vectors_df(
        spark, [*enumerate(vectors.tolist()), (7, vectors[7].tolist())], number_type
    )
    result_df = exact_top_k(
        vectors_df,
        vectors_df.filter("vec_id % 25 = 0"),
        10,
        shard_size=150,
        block_size=20,
    )
    assert sorted_tuples(result_df.collect()) == sorted_tuples(
        brute_force_top_k(vectors, range(0, 1200, 25), 10)
    )


def test_exact_search_matches_brute_force_when_shard_runs_are_pruned(
    spark, monkeypatch
):
    monkeypatch.setattr(vector_search, "MAX_SHARD_RUNS", 4)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(600, 6)) * rng.lognormal(0, 0.3, (600, 1))
    vectors_df = create_vectors_df(spark, enumerate(vectors.tolist()))
    result_df = exact_top_k(
        vectors_df, vectors_df.filter("vec_id % 10 = 0"), 10, shard_size=32
    )
    assert sorted_tuples(result_df.collect()) == sorted_tuples(
        brute_force_top_k(vectors, range(0, 600, 10), 10)
    )


def test_score_bounds_prune_most_inner_products(monkeypatch):
    vectors = np.random.default_rng(0).normal(size=(4000, 32))
    exact_scores = norm_scan.exact_scores
    product_counts = []
    monkeypatch.setattr(
        norm_scan,
        "exact_scores",
        lambda *args: product_counts.append(len(args[1])) or exact_scores(*args),
    )
    norm_scan.scan_top_k(
        np.arange(4000), vectors, np.arange(50), vectors[:50], np.full(50, -np.inf), 10
    )
    assert sum(product_counts) < 0.1 * 4000 * 50


def test_exact_query_handles_edge_case_vectors(spark, tmp_path):
    rows = [
        (0, [1.0, -0.0004]),
        (1, [0.5]),
        (2, []),
        (3, [0.5, 0.0]),
        (4, [3e38, 0.0]),
        *INVALID_ROWS,
    ]
    create_vectors_df(spark, rows, "float").write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    assert sorted_tuples(highest_inner_products(spark, str(tmp_path)).collect()) == [
        (0, 1, 4, 2**63 - 1),
        (0, 2, 1, 2**19),
        (0, 3, 3, 2**19),
        (0, 4, 2, 0),
    ]


@pytest.mark.parametrize("layout", ["sphere", "crowded", "uneven lengths"])
def test_graph_index_recall_is_at_least_90_percent(spark, layout):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(6000, 64))
    if layout == "crowded":
        vectors[::3] = vectors[0] + 0.1 * vectors[::3]
        vectors[1::10] = vectors[1]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    if layout == "uneven lengths":
        vectors *= rng.lognormal(0, 1, (len(vectors), 1))
    vectors_df = create_vectors_df(spark, enumerate(vectors.tolist()))
    index = GraphIndex.build(vectors_df, shard_size=3000)
    assert index.nodes.select(F.explode("vec_ids")).distinct().count() == len(vectors)

    result_df = index.search(vectors_df.filter("vec_id % 41 = 0"), 20, block_size=100)
    exact_df = local_table(
        spark,
        brute_force_top_k(vectors, range(0, 6000, 41), 20),
        result_df.schema.toDDL(),
    )
    assert recall(result_df, exact_df) >= 0.9
    assert all(
        row.score == pytest.approx(vectors[row.query_id] @ vectors[row.vec_id])
        for row in result_df.collect()
    )


def test_graph_index_handles_small_input_with_duplicate_and_invalid_vectors(spark):
    valid_rows = [(0, [1.0, 2.0]), (3, [1.0, 2.0]), (2, [1.0, 2.0]), (1, [-1.0])]
    vectors_df = create_vectors_df(spark, [*valid_rows, (4, [0.0, 0.0]), *INVALID_ROWS])
    result_df = GraphIndex.build(vectors_df.union(vectors_df)).search(
        vectors_df.filter("vec_id % 4 = 0"), 20
    )
    assert sorted_tuples(result_df.collect()) == [
        (0, 1, 2, 5.0),
        (0, 2, 3, 5.0),
        (0, 3, 1, -1.0),
    ]


def test_search_returns_no_rows_without_queries_or_candidates(spark):
    single_row_df = create_vectors_df(spark, [(0, [1.0])])
    empty_df = create_vectors_df(spark, [])
    for vectors_df, queries_df in (
        (single_row_df, single_row_df),
        (single_row_df, empty_df),
        (empty_df, single_row_df),
    ):
        assert exact_top_k(vectors_df, queries_df, 3).collect() == []
        assert GraphIndex.build(vectors_df).search(queries_df, 3).collect() == []


def test_robust_prune_drops_edge_occluded_by_closer_neighbour():
    angles = np.array([0, 0.30, 0.33, -0.5])
    points = np.vstack(
        [np.column_stack([np.cos(angles), np.sin(angles)]), [0, 0]]
    ).astype(np.float32)
    assert robust_prune(
        points, np.array([0]), np.array([[1, 2, 3]]), GraphParams(degree=3)
    ).tolist() == [[1, 3, 4]]
