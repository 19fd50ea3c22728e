"""Tests for the memory usage of row-counting tasks during tree fitting."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from segscore.kernels import node_counts


def profile_distinct_value_counting(n_rows: int) -> tuple[int, int, int]:
    """Return peak bytes, the largest tally's size and the rows counted, for all-distinct values in one refined bin."""
    layout = node_counts.CellLayout(
        [0, 2], [True], np.zeros(2), np.array([n_rows, 0.0])
    )
    routes = node_counts.RoutingTable(
        np.zeros(1, int), np.zeros(1), np.zeros(1), np.zeros(2, int), 0, 0, 1
    )

    def generate_batches():
        for start in range(0, n_rows, 50_000):
            rows = np.zeros(50_000, layout.row_type)
            rows["numbers"][:, 0] = np.arange(start, start + len(rows))
            yield pa.record_batch({"rows": [rows.tobytes()]})

    max_tally_bytes = n_counted = 0
    tracemalloc.start()
    try:
        for batch in node_counts.count_cells(
            layout,
            routes,
            [node_counts.Probe(0, layout.highest > 0)],
            generate_batches(),
        ):
            max_tally_bytes = max(
                max_tally_bytes, pc.max(pc.binary_length(batch["tally"])).as_py()
            )
            n_counted += np.frombuffer(b"".join(batch["tally"].to_pylist()))[2::4].sum()
        return tracemalloc.get_traced_memory()[1], max_tally_bytes, n_counted
    finally:
        tracemalloc.stop()


def test_counting_memory_and_tally_size_are_bounded():
    for n_rows in (500_000, 2_000_000):
        peak_bytes, max_tally_bytes, n_counted = profile_distinct_value_counting(n_rows)
        assert n_counted == n_rows
        assert peak_bytes < 64 * 2**20
        assert max_tally_bytes <= 1024
