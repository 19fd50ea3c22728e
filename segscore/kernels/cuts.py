"""Find a feature's cut points from its per-value counts.

A bin *edge* is a ``cut`` with the cumulative ``rows`` and ``positives`` up to it. A feature's edges are
in ascending order. The first and last are unbounded and have a cut of None.
"""

from collections.abc import Iterator, Sequence
from operator import itemgetter

import numpy as np
import pyarrow as pa

Edge = dict[str, int | float | None]

# Number of candidate cut points evaluated at a time.
CUTS_PER_CHUNK = 2**14
_EDGE = pa.struct({"rows": pa.int64(), "positives": pa.int64(), "cut": pa.float64()})


def gini_gains(left: np.ndarray, right: np.ndarray, min_rows: int) -> np.ndarray:
    """Compute each split's decrease in Gini impurity, or 0 if either side has fewer than ``min_rows`` rows.

    ``left`` and ``right`` each stack row counts and positive counts. The order of operations matches
    ``metrics.impurity_drop``, so both break ties identically.
    """
    (n_left, positive_left), (n_right, positive_right) = left.astype(
        float
    ), right.astype(float)
    imbalance = positive_left * n_right - positive_right * n_left
    meets_min_rows = np.minimum(n_left, n_right) >= min_rows
    return meets_min_rows * (
        2 * imbalance * imbalance / np.maximum(n_left * n_right * (n_left + n_right), 1)
    )


def midpoint_cut(lower: float, upper: float) -> float:
    """Return the midpoint of two values, or ``lower`` if no double lies between them."""
    midpoint = lower / 2 + upper / 2
    return midpoint if midpoint < upper else lower


def _make_edge(n_rows: int, n_positive: int, cut: float | None = None) -> Edge:
    return {"rows": n_rows, "positives": n_positive, "cut": cut}


class _ValueChunk:
    """A contiguous range of one feature's sorted values.

    ``before`` holds the row and positive counts preceding the chunk; ``next_number`` is the first value after it.
    """

    def __init__(
        self,
        values: pa.Table,
        before: Sequence[int] = (0, 0),
        next_number: float | None = None,
    ):
        sorted_values = (
            values.select(["number", "n_rows", "n_positive"])
            .drop_null()
            .sort_by("number")
        )
        self.numbers, *counts = (column.to_numpy() for column in sorted_values.columns)
        self.following = np.append(
            self.numbers, np.nan if next_number is None else next_number
        )[1:]
        self.totals = np.sum(counts, axis=1)
        self.upto = np.cumsum(counts, axis=1) + np.reshape(before, (2, 1))

    def best_edge(
        self, edges: Sequence[Edge], min_rows: int
    ) -> tuple[float, Edge | None]:
        """Return the gain and edge of this chunk's best split of an existing bin. Ties go to the lowest cut."""
        edge_counts = np.array(
            [[edge[key] for edge in edges] for key in ("rows", "positives")]
        )
        best_gain, best_idx = 0.0, None
        for start in range(0, len(self.numbers), CUTS_PER_CHUNK):
            candidates = slice(start, start + CUTS_PER_CHUNK)
            cum_counts = self.upto[:, candidates]
            upper = np.maximum(np.searchsorted(edge_counts[0], cum_counts[0]), 1)
            gains = gini_gains(
                cum_counts - edge_counts[:, upper - 1],
                edge_counts[:, upper] - cum_counts,
                min_rows,
            )
            gains *= self.numbers[candidates] < self.following[candidates]
            if gains.max() > best_gain:
                best_gain = gains.max()
                best_idx = start + gains.argmax()
        if best_idx is None:
            return 0.0, None
        return best_gain, _make_edge(
            *self.upto[:, best_idx],
            midpoint_cut(self.numbers[best_idx], self.following[best_idx])
        )

    def median_edge(self, total_rows: int) -> Edge | None:
        """Return the edge at the first value whose cumulative count reaches half of ``total_rows``, if any.

        This is the median unless an earlier chunk already reached that count.
        """
        idx = np.searchsorted(2 * self.upto[0], total_rows)
        if idx == len(self.numbers):
            return None
        is_between_values = 2 * self.upto[0, idx] == total_rows
        median = (
            self.numbers[idx] / 2 + self.following[idx] / 2
            if is_between_values
            else self.numbers[idx]
        )
        return _make_edge(*self.upto[:, idx], median)


def find_feature_edges(
    key_cols: Sequence[str], max_cuts: int, min_rows: int, values: pa.Table
) -> pa.Table:
    """Greedily bin all values of one feature and return a row with its ``key_cols``, ``edges`` and ``median_edge``."""
    chunk = _ValueChunk(values)
    edges = [_make_edge(0, 0), _make_edge(*chunk.totals)]
    for _ in range(max_cuts):
        _, best_edge = chunk.best_edge(edges, min_rows)
        if best_edge is None:
            break
        edges = sorted([*edges, best_edge], key=itemgetter("rows"))
    result = values.select(key_cols)[:1].append_column(
        "edges", pa.array([edges], pa.list_(_EDGE))
    )
    return result.append_column(
        "median_edge", pa.array([chunk.median_edge(edges[-1]["rows"])], _EDGE)
    )


def search_stretches(
    min_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each row's chunk of values with its ``best`` new edge, that edge's ``gain`` and its ``median_edge``."""
    for batch in batches:
        results = []
        for values, row in zip(
            batch["values"],
            batch.select(["before", "next_number", "edges"]).to_pylist(),
        ):
            chunk = _ValueChunk(
                pa.Table.from_struct_array(values.values),
                row["before"],
                row["next_number"],
            )
            results.append(
                (
                    *chunk.best_edge(row["edges"], min_rows),
                    chunk.median_edge(row["edges"][-1]["rows"]),
                )
            )
        passthrough = batch.drop_columns(["values", "before", "next_number"])
        splits = pa.array(
            results,
            pa.struct({"gain": pa.float64(), "best": _EDGE, "median_edge": _EDGE}),
        )
        yield pa.record_batch(
            [*passthrough.columns, *splits.flatten()],
            [*passthrough.schema.names, *splits.type.names],
        )
