"""Exact maximum inner product search (MIPS) for a block of queries against one shard of vectors.

Vectors are scanned by descending norm, and a query terminates early once the product of the norms falls below
its k-th best score. Until then, partial inner products are computed over the leading singular directions. The
Cauchy-Schwarz inequality bounds the residual, and only pairs that can still reach the top k are scored exactly.
"""

from typing import NamedTuple

import numpy as np

HEAD_ENERGY = 0.875
# Upper bounds are increased by this fraction of |q| |v|, which far exceeds any rounding error.
BOUND_TOLERANCE = 1e-6
QUERIES_PER_BATCH = 256
FIRST_CHUNK, LARGEST_CHUNK = 32, 1024
COMPONENTS_PER_BATCH = 2**20
MAX_SCORE = np.iinfo(np.int64).max


class Matches(NamedTuple):
    """Parallel arrays of query row indices, vector ids and scores."""

    query: np.ndarray
    vec_id: np.ndarray
    score: np.ndarray


def top_k_per_query(partial_results: list[Matches], k: int) -> Matches:
    """Merge ``partial_results`` into each query's top ``k``, sorted by query, descending score and ascending id."""
    query, vec_id, score = map(np.concatenate, zip(*partial_results))
    order = np.lexsort((vec_id, -score, query))
    order = order[
        np.arange(len(order)) - np.searchsorted(query[order], query[order]) < k
    ]
    return Matches(query[order], vec_id[order], score[order])


def exact_scores(
    queries: np.ndarray,
    query_nos: np.ndarray,
    vectors: np.ndarray,
    vector_nos: np.ndarray,
) -> np.ndarray:
    """Compute inner products of row pairs. Doubles are summed left to right; integers saturate at the 64-bit limits."""
    scores = np.empty(len(query_nos), vectors.dtype)
    batch_size = max(COMPONENTS_PER_BATCH // vectors.shape[1], 1)
    for start in range(0, len(scores), batch_size):
        batch = slice(start, start + batch_size)
        left = queries[query_nos[batch]]
        right = vectors[vector_nos[batch]]
        float_scores = np.cumsum(np.multiply(left, right, dtype=float), axis=1)[:, -1]
        if vectors.dtype.kind == "f":
            scores[batch] = float_scores
        else:
            limits = np.where(float_scores > 0, MAX_SCORE, -MAX_SCORE)
            scores[batch] = np.where(
                np.abs(float_scores) < 2.0**63, (left * right).sum(axis=1), limits
            )
    return scores


def _principal_directions(vectors: np.ndarray) -> np.ndarray:
    _, singular_values, directions = np.linalg.svd(
        vectors.astype(float), full_matrices=False
    )
    energy = np.cumsum(singular_values**2)
    return directions[: np.searchsorted(energy, HEAD_ENERGY * energy[-1]) + 1]


def _upper_bound_vectors(
    rows: np.ndarray, norms: np.ndarray, directions: np.ndarray
) -> np.ndarray:
    """Build (projection, residual norm, slack) vectors whose inner products are upper bounds on the true ones."""
    projection = rows @ directions.T
    residual = np.sqrt(np.maximum(norms**2 - (projection**2).sum(axis=1), 0))
    return np.column_stack([projection, residual, np.sqrt(BOUND_TOLERANCE) * norms])


def scan_top_k(
    ids: np.ndarray,
    vectors: np.ndarray,
    query_ids: np.ndarray,
    queries: np.ndarray,
    min_scores: np.ndarray,
    k: int,
) -> Matches:
    """Return each query's top ``k`` matches, excluding its own id and scores below its ``min_scores`` entry."""
    norms = np.linalg.norm(vectors, axis=1)
    query_norms = np.linalg.norm(queries, axis=1)
    order = np.argsort(-norms)
    ids = ids[order]
    vectors = vectors[order]
    norms = norms[order]
    min_scores = min_scores.copy()
    directions = _principal_directions(vectors)
    vector_bounds = _upper_bound_vectors(vectors, norms, directions)
    query_bounds = _upper_bound_vectors(queries, query_norms, directions)

    results = []
    for batch_start in range(0, len(queries), QUERIES_PER_BATCH):
        active = np.arange(
            batch_start, min(batch_start + QUERIES_PER_BATCH, len(queries))
        )
        top_k = Matches(active[:0], ids[:0], vectors[:0, 0])
        start = 0
        while start < len(ids) and len(active):
            active = active[
                query_norms[active] * norms[start] * (1 + BOUND_TOLERANCE)
                >= min_scores[active]
            ]
            end = start + min(max(start, FIRST_CHUNK), LARGEST_CHUNK)
            is_candidate = (
                query_bounds[active] @ vector_bounds[start:end].T
                >= min_scores[active, None]
            )
            rows, columns = np.nonzero(
                is_candidate & (query_ids[active, None] != ids[start:end])
            )
            query_nos = active[rows]
            vector_nos = start + columns
            top_k = top_k_per_query(
                [
                    top_k,
                    Matches(
                        query_nos,
                        ids[vector_nos],
                        exact_scores(queries, query_nos, vectors, vector_nos),
                    ),
                ],
                k,
            )
            is_kth = (
                np.arange(len(top_k.query)) - np.searchsorted(top_k.query, top_k.query)
                == k - 1
            )
            np.maximum.at(
                min_scores, top_k.query[is_kth], top_k.score[is_kth].astype(float)
            )
            start = end
        results.append(top_k)
    return Matches(*map(np.concatenate, zip(*results)))
