"""Tests for split selection when the counts are too large to hold in memory at once."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from segscore.kernels import node_counts
from segscore.operators.tree_growth import TreeLimits, fit_tree


def profile_root_split(
    values: np.ndarray, labels: np.ndarray, refined: list[int]
) -> tuple[dict, int]:
    """Return the root split and peak bytes used to select it, from three tasks' counts of a four-bin feature."""
    edges = np.linspace(0, values.max() + 1, 5).round()
    layout = node_counts.CellLayout(
        [0, 5], [True], np.append(edges[:-1], 0), np.append(edges[1:] - 1, 0)
    )
    routes = node_counts.RoutingTable(
        np.zeros(1, int), np.zeros(1), np.zeros(1), np.zeros(2, int), 0, 0, 1
    )
    probes = [node_counts.Probe(0, np.isin(np.arange(5), refined))]
    rows = np.zeros(len(values), layout.row_type)
    rows["cells"][:, 0], rows["numbers"][:, 0], rows["label"] = (
        np.searchsorted(edges[1:] - 1, values),
        values,
        labels,
    )
    tasks = [
        [pa.record_batch({"rows": [part.tobytes()]})]
        for part in np.array_split(rows, 3)
    ]
    counts = pa.Table.from_batches(
        b
        for task in tasks
        for b in node_counts.count_cells(layout, routes, probes, task)
    )
    batches = counts.sort_by(
        [(name, "ascending") for name in node_counts.COUNT_ORDER]
    ).to_batches(10_000)
    tracemalloc.start()
    try:
        (splits,) = node_counts.choose_splits(
            layout, probes, [(len(labels), labels.sum())], 1, batches
        )
        return splits.to_pylist()[0], tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("n_values", [100_000, 600_000])
def test_split_selection_memory_is_bounded(n_values):
    values = np.random.default_rng(0).permutation(n_values)
    split, peak_bytes = profile_root_split(values, values >= 77_777, [0, 1, 2, 3])
    assert (split["below"], split["above"], split["n_right"]) == (
        77_776,
        77_777,
        n_values - 77_777,
    )
    assert peak_bytes < 8 * 2**20


@pytest.mark.parametrize("refined", [[0, 1, 2, 3], [1, 3], []])
def test_selected_split_is_independent_of_chunk_boundaries(monkeypatch, refined):
    rng = np.random.default_rng(0)
    values = rng.permutation(600) // 3
    tied_labels = (values >= 50) & (values < 150)
    random_labels = rng.random((20, 600)) < 0.5
    labelings = [tied_labels, *random_labels, *[values >= cut for cut in range(201)]]
    expected = [profile_root_split(values, labels, refined)[0] for labels in labelings]
    monkeypatch.setattr(node_counts, "PIECES_PER_STEP", 1)
    monkeypatch.setattr(node_counts, "VALUES_PER_STRETCH", 1)
    assert [
        profile_root_split(values, labels, refined)[0] for labels in labelings
    ] == expected


def test_values_from_multiple_tasks_are_searched_in_sorted_order(spark):
    incomes = spark.range(0, 120_000, 1, 3).selectExpr(
        "id * 7919 % 60000 - 30000 as income"
    )
    df = incomes.selectExpr("income", "int(income >= 12345) as completed")
    nodes = fit_tree(
        df, ["income"], "completed", TreeLimits(max_depth=1, n_ranges=2)
    ).nodes
    assert nodes["T"].cut_point == 12344.5
    assert (nodes["TR"].n_rows, nodes["TR"].n_positive) == (35_310, 35_310)
