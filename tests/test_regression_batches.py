"""Tests for the memory footprint of the Arrow batches sent to Python during regression fitting."""

import tracemalloc

import pyarrow as pa

from segscore.kernels import derivatives


def test_small_model_patterns_pack_to_one_byte_per_value():
    patterns = [
        {"group": "a", "hot_positions": list(range(13)), "n_rows": 3, "n_positive": 1}
    ] * 1000
    (packed,) = derivatives.pack_patterns([pa.RecordBatch.from_pylist(patterns)])
    assert packed.nbytes < 17 * len(patterns)


def test_large_batch_is_not_copied_all_at_once():
    batch = pa.record_batch({"group": ["a"] * 128, "slots": [bytes(2**18)] * 128})
    tracemalloc.start()
    try:
        sizes = {
            group: sum(len(row["slots"]) for row in rows)
            for group, rows in derivatives.rows_by_group([batch])
        }
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert sizes == {"a": 2**25}
    assert peak_bytes < 2**22
