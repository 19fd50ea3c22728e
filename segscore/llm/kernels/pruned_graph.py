"""A robust-pruned directed graph over one shard of vectors, built and searched in batches.

Edges connect vectors by cosine similarity, while search ranks by inner product, so this works best for vectors
of similar norm. The last row of ``points`` and ``edges`` is a sentinel node used to pad unused slots.
"""

from dataclasses import dataclass

import numpy as np

from segscore.llm.kernels.norm_scan import Matches, top_k_per_query, exact_scores
from segscore.llm.kernels.ragged import concat_ranges

N_ENTRY_POINTS = 32
POINTS_PER_BATCH = 256
# A beam entry packs distance, node and an "expanded" flag (lowest bit) into one integer. This marks an empty slot.
NO_ENTRY = np.iinfo(np.int64).max
NODE_MASK = 2**31 - 1


@dataclass(frozen=True)
class GraphParams:
    """Graph construction parameters.

    Pruning keeps up to ``degree`` edges per node. An edge is considered redundant only if an already
    selected neighbour is ``alpha`` times closer to its target.
    """

    degree: int = 32
    build_beam: int = 64
    alpha: float = 1.2


def _normalize_rows(vectors: np.ndarray, axis: int | None) -> np.ndarray:
    """Scale ``vectors`` to a norm of at most 1, by one global factor or per row with ``axis=1``."""
    scaled = vectors / np.abs(vectors).max(axis=axis, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True).max(
        axis=axis, keepdims=True
    )


def _append_padding_row(points: np.ndarray) -> np.ndarray:
    return np.pad(points, ((0, 1), (0, 0))).astype(np.float32)


def _beam_search(
    points: np.ndarray,
    edges: np.ndarray,
    n_entry_points: int,
    queries: np.ndarray,
    beam_width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``beam_width`` nearest nodes found and all nodes expanded for each query."""
    sentinel = len(points) - 1
    rows = np.arange(len(queries))
    seen = np.zeros((len(queries), len(points)), bool)
    seen[:, sentinel] = True
    beam = np.full((len(queries), beam_width), NO_ENTRY)
    expanded = []
    candidates = np.tile(np.arange(n_entry_points), (len(queries), 1))
    while len(rows):
        flat_idx = rows[:, None] * len(points) + candidates
        is_new = ~seen.take(flat_idx)
        seen.put(flat_idx, True)
        distances = (
            2 - (points.take(candidates, axis=0) @ queries[rows, :, None])[:, :, 0]
        )
        entries = np.where(
            is_new,
            distances.view(np.int32).astype(np.int64) << 32 | candidates << 1,
            NO_ENTRY,
        )
        beam[rows] = nearest = np.sort(np.hstack([beam[rows], entries]))[:, :beam_width]

        is_unexpanded = nearest & 1 == 0
        is_active = is_unexpanded.any(axis=1)
        rows = rows[is_active]
        slots = is_unexpanded.argmax(axis=1)[is_active]
        beam[rows, slots] |= 1
        expanded.append(np.full(len(queries), sentinel))
        expanded[-1][rows] = beam[rows, slots] >> 1 & NODE_MASK
        candidates = edges[expanded[-1][rows]]
    return np.minimum(beam >> 1 & NODE_MASK, sentinel), np.column_stack(expanded)


def robust_prune(
    points: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, params: GraphParams
) -> np.ndarray:
    """Select diverse neighbours for each node from its row of distinct ``candidates``.

    Candidates closer to the node than to any selected neighbour are chosen first, in order of distance,
    followed by those that pass the relaxed ``alpha`` rule.
    """
    sentinel = len(points) - 1
    rows = np.arange(len(nodes))
    candidate_points = points.take(candidates, axis=0)
    distances = np.maximum(1 - (candidate_points @ points[nodes, :, None])[:, :, 0], 0)
    pairwise_dist = 1 - candidate_points @ candidate_points.mT
    dist_to_selected = np.full(candidates.shape, np.inf, np.float32)
    is_eligible = candidates != sentinel
    selected = np.full((len(nodes), params.degree), sentinel)
    for slot in range(params.degree):
        is_eligible &= params.alpha**2 * dist_to_selected > distances
        best_idx = np.where(
            is_eligible, distances + 4 * (dist_to_selected <= distances), np.inf
        ).argmin(axis=1)
        selected[:, slot] = np.where(
            is_eligible[rows, best_idx], candidates[rows, best_idx], sentinel
        )
        is_eligible[rows, best_idx] = False
        np.minimum(
            dist_to_selected, pairwise_dist[rows, best_idx], out=dist_to_selected
        )
    return selected


def _add_reverse_edges(
    points: np.ndarray, edges: np.ndarray, new_nodes: np.ndarray, params: GraphParams
) -> None:
    """Add the reverse of the new nodes' edges, and prune nodes whose adjacency lists overflow."""
    sentinel = len(points) - 1
    capacity = edges.shape[1]
    rows, slots = np.nonzero(edges[new_nodes] != sentinel)
    sources = new_nodes[rows]
    targets = edges[new_nodes[rows], slots]
    order = np.argsort(targets, kind="stable")
    sources, targets = sources[order], targets[order]
    while len(targets):
        rank = np.arange(len(targets)) - np.searchsorted(targets, targets)
        fits = rank < capacity
        nodes, row_idx = np.unique(targets[fits], return_inverse=True)
        incoming = np.full((len(nodes), capacity), sentinel)
        incoming[row_idx, rank[fits]] = sources[fits]
        merged = np.sort(np.hstack([edges[nodes], incoming]))
        edges[nodes] = merged[:, :capacity]
        overflow_rows = np.flatnonzero(merged[:, capacity] != sentinel)
        for start in range(0, len(overflow_rows), POINTS_PER_BATCH):
            batch = overflow_rows[start : start + POINTS_PER_BATCH]
            candidates = merged[batch, : (merged[batch] != sentinel).sum(axis=1).max()]
            edges[nodes[batch]] = sentinel
            edges[nodes[batch], : params.degree] = robust_prune(
                points, nodes[batch], candidates, params
            )
        sources, targets = sources[~fits], targets[~fits]


def build(vectors: np.ndarray, params: GraphParams) -> np.ndarray:
    """Build adjacency lists padded with ``len(vectors)``. The vectors must be distinct, non-zero and in random order.

    Each node also links to the next, so every node stays reachable regardless of pruning.
    """
    points = _append_padding_row(_normalize_rows(vectors, 1))
    sentinel = len(vectors)
    edges = np.full((sentinel + 1, params.degree * 3 // 2), sentinel)
    n_inserted = 1
    while n_inserted < sentinel:
        new_nodes = np.arange(
            n_inserted,
            min(n_inserted + min(n_inserted // 4 + 1, POINTS_PER_BATCH), sentinel),
        )
        _, expanded = _beam_search(
            points,
            edges,
            min(n_inserted, N_ENTRY_POINTS),
            points[new_nodes],
            params.build_beam,
        )
        edges[new_nodes, : params.degree] = robust_prune(
            points, new_nodes, expanded, params
        )
        _add_reverse_edges(points, edges, new_nodes, params)
        n_inserted += len(new_nodes)
    next_nodes = np.arange(1, sentinel + 1)[:, None]
    return np.hstack(
        [np.where(edges[:-1] == next_nodes, sentinel, edges[:-1]), next_nodes]
    )


def search(
    vectors: np.ndarray,
    edges: np.ndarray,
    node_ids: tuple[np.ndarray, np.ndarray],
    query_ids: np.ndarray,
    queries: np.ndarray,
    k: int,
    beam_width: int,
) -> Matches:
    """Return each query's approximate top ``k`` matches with exact scores, excluding its own id.

    ``node_ids`` holds each node's sorted vector ids as a flat array and its offsets.
    """
    points = _append_padding_row(_normalize_rows(vectors, None))
    sentinel = len(vectors)
    edges = np.pad(edges, ((0, 1), (0, 0)), constant_values=sentinel)
    unit_queries = _normalize_rows(queries, 1).astype(np.float32)
    ids, id_offsets = node_ids
    matches = []
    for start in range(0, len(queries), POINTS_PER_BATCH):
        batch = unit_queries[start : start + POINTS_PER_BATCH]
        nearest, _ = _beam_search(
            points, edges, min(sentinel, N_ENTRY_POINTS), batch, max(beam_width, k + 1)
        )
        rows, slots = np.nonzero(nearest != sentinel)
        query, node = start + rows, nearest[rows, slots]
        n_ids = np.minimum(np.diff(id_offsets)[node], k + 1)
        score = np.repeat(exact_scores(queries, query, vectors, node), n_ids)
        query = np.repeat(query, n_ids)
        vec_id = ids[concat_ranges(id_offsets[node], n_ids)]
        not_self = vec_id != query_ids[query]
        matches.append(
            top_k_per_query(
                [Matches(query[not_self], vec_id[not_self], score[not_self])], k
            )
        )
    return Matches(*map(np.concatenate, zip(*matches)))
