"""Tests for regression derivative aggregation: correctness against dense matrices, and peak memory."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from segscore.kernels import derivatives


def make_pattern_batches(
    hot_positions: np.ndarray, n_rows: np.ndarray
) -> list[pa.RecordBatch]:
    columns = {
        "group": ["a"] * len(hot_positions),
        "hot_positions": hot_positions.tolist(),
        "n_rows": n_rows,
        "n_positive": n_rows // 3,
    }
    (packed_batch,) = derivatives.pack_patterns([pa.record_batch(columns)])
    return [packed_batch.append_column("weights", pa.nulls(1, pa.binary()))]


def random_hot_positions(n_patterns: int, n_features: int, n_levels: int) -> np.ndarray:
    return np.random.default_rng(0).integers(
        0, n_levels, (n_patterns, n_features)
    ) + n_levels * np.arange(n_features)


@pytest.mark.parametrize("n_levels, most_rows", [(4, 255), (4, 2**33), (300, 70_000)])
def test_hessian_matches_dense_reference_across_widths_and_row_counts(
    n_levels, most_rows
):
    hot_positions = random_hot_positions(500, 3, n_levels)
    n_rows = np.linspace(1, most_rows, 500).astype(np.int64)
    (result_batch,) = derivatives.sum_derivatives(
        make_pattern_batches(hot_positions, n_rows)
    )
    sums = derivatives.sums_in(result_batch.to_pylist()[0])
    width = 3 * n_levels + derivatives.FIRST_VARIABLE_SLOT
    actual = np.zeros((width, width))
    design_matrix = np.zeros((len(hot_positions), width))
    actual[sums.slots] = sums.amounts
    design_matrix[:, derivatives.INTERCEPT_SLOT] = 1
    np.put_along_axis(
        design_matrix, hot_positions + derivatives.FIRST_VARIABLE_SLOT, 1, axis=1
    )
    assert np.array_equal(
        actual[1:], np.triu(design_matrix.T * (n_rows / 4) @ design_matrix)[1:]
    )


def test_sum_derivatives_does_not_materialize_all_pairs():
    batches = make_pattern_batches(
        random_hot_positions(10_000, 13, 6), np.ones(10_000, np.int64)
    )
    tracemalloc.start()
    try:
        assert len(list(derivatives.sum_derivatives(batches))) == 1
        assert tracemalloc.get_traced_memory()[1] < 8 * 2**20
    finally:
        tracemalloc.stop()
