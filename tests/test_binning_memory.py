"""Tests for the cut point search on high-cardinality features."""

import tracemalloc

import numpy as np
import pyarrow as pa

from segscore.kernels import cuts


def search(labels: np.ndarray, n_cuts: int) -> tuple[list[float], int]:
    """Return the cut points and the search's peak memory in bytes for a feature with values 0, 1, 2, ..."""
    counts = {
        "n_rows": np.ones(len(labels), np.int64),
        "n_positive": labels.astype(np.int64),
    }
    histogram = pa.table(
        {
            "feature": ["income"] * len(labels),
            "number": np.arange(len(labels), dtype=float),
            **counts,
        }
    )
    tracemalloc.start()
    try:
        (edges,) = cuts.find_feature_edges(["feature"], n_cuts, 50, histogram)[
            "edges"
        ].to_pylist()
        return [edge["cut"] for edge in edges[1:-1]], tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_exhaustive_search_uses_little_memory_beyond_cumulative_counts():
    values = np.arange(500_000)
    cut_points, peak_bytes = search((values >= 2**14) & (values < 345_678), 4)
    assert cut_points == [2**14 - 0.5, 345_677.5]
    assert peak_bytes < 48 * len(values)


def test_tie_between_distant_cuts_selects_lower_cut():
    values = np.arange(2**17)
    assert search((values >= 2**15) & (values < 3 * 2**15), 1)[0] == [2**15 - 0.5]
