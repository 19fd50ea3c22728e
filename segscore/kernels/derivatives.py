"""Logistic regression loss, gradient and sparse Hessian, summed over one task's feature patterns.

A group's weights are indexed by *slot*: slot 0 pads patterns with fewer active variables, slot 1 is the
intercept, and the variable at position p uses slot p + 2. A group's sums are the non-zero *cells* of an upper
triangular matrix indexed by slot. Row 0 holds the loss and the gradient, and the other rows hold the Hessian.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

INTERCEPT_SLOT, FIRST_VARIABLE_SLOT = 1, 2
PACKED_SCHEMA = (
    "group string, counts binary, slots binary, count_type string, slot_type string"
)
SUM_SCHEMA = "group string, cells binary, amounts binary"
# Number of pairwise slot products computed at a time.
MAX_BUFFERED_CELLS = 2**18
# Approximate number of bytes of a batch converted to Python objects at a time.
MAX_COPIED_BYTES = 2**20


class SparseSums(NamedTuple):
    """Sparse matrix entries sorted by cell index, which is encoded as row * 2 ** 32 + column."""

    cells: np.ndarray
    amounts: np.ndarray

    @property
    def slots(self) -> tuple[np.ndarray, np.ndarray]:
        """The row and column index of each cell."""
        return np.divmod(self.cells, 2**32)


def rows_by_group(batches: Batches) -> Iterator[tuple[str, Iterator[dict]]]:
    """Iterate over rows by ``group``. Each group's rows must be contiguous in the input."""
    return groupby(
        (row for batch in batches for row in _rows(batch)), lambda row: row["group"]
    )


def _rows(batch: pa.RecordBatch) -> Iterator[dict]:
    chunk_size = max(1, len(batch) * MAX_COPIED_BYTES // max(batch.nbytes, 1))
    for start in range(0, len(batch), chunk_size):
        yield from batch.slice(start, chunk_size).to_pylist()


def to_record_batches(rows: Iterable[dict], max_bytes: int = 2**23) -> Batches:
    """Buffer rows into record batches of bounded size. Rows must not contain nulls."""
    buffer, n_bytes = [], 0
    for row in rows:
        buffer.append(row)
        n_bytes += sum(
            len(value) if isinstance(value, bytes) else 64 for value in row.values()
        )
        if n_bytes > max_bytes:
            yield pa.RecordBatch.from_pylist(buffer)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer)


def pack_patterns(batches: Batches) -> Batches:
    """Pack consecutive patterns of the same group into one row, so later passes do not convert them again.

    Counts and slots are downcast to the smallest dtype that fits their batch, often a single byte.
    """
    for batch in batches:
        positions, group_runs = batch["hot_positions"], pc.run_end_encode(
            batch["group"]
        )
        lengths, splits = (
            positions.value_lengths().to_numpy(),
            group_runs.run_ends.to_numpy()[:-1],
        )
        slots = np.zeros((len(batch), lengths.max() + 1), np.uint32)
        slots[:, 0] = INTERCEPT_SLOT
        slots[:, 1:][np.arange(lengths.max()) < lengths[:, None]] = (
            positions.flatten().to_numpy() + FIRST_VARIABLE_SLOT
        )
        counts = np.column_stack(
            [batch[name].to_numpy() for name in ("n_rows", "n_positive")]
        )
        downcast_arrays = [_downcast(counts), _downcast(slots)]
        packed = [
            [part.tobytes() for part in np.split(values, splits)]
            for values in downcast_arrays
        ]
        dtypes = [
            pa.repeat(values.dtype.str, len(group_runs.values))
            for values in downcast_arrays
        ]
        yield pa.record_batch(
            [group_runs.values, *packed, *dtypes],
            ["group", "counts", "slots", "count_type", "slot_type"],
        )


def _downcast(values: np.ndarray) -> np.ndarray:
    fits_unsigned = np.issubdtype(values.dtype, np.integer) and values.min() >= 0
    return values.astype(np.min_scalar_type(values.max()) if fits_unsigned else float)


def added_up(partial_sums: Iterable[SparseSums]) -> SparseSums:
    """Aggregate ``partial_sums`` by cell, merging incrementally to bound the number of buffered cells."""

    def merge(parts: list[SparseSums]) -> SparseSums:
        cells, inverse_idx = np.unique(
            np.concatenate([part.cells for part in parts]), return_inverse=True
        )
        return SparseSums(
            cells,
            np.bincount(inverse_idx, np.concatenate([part.amounts for part in parts])),
        )

    buffer, n_buffered = [], 0
    for part in partial_sums:
        buffer.append(part)
        if (n_buffered := n_buffered + len(part.cells)) > max(
            MAX_BUFFERED_CELLS, len(buffer[0].cells)
        ):
            buffer, n_buffered = [merge(buffer)], 0
    return merge(buffer)


def sums_in(row: dict) -> SparseSums:
    """Deserialize the sums from a ``SUM_SCHEMA`` row."""
    return SparseSums(
        np.frombuffer(row["cells"], np.int64), np.frombuffer(row["amounts"])
    )


def _sum_row(group: str, partial_sums: Iterable[SparseSums]) -> dict:
    cells, values = added_up(partial_sums)
    return {"group": group, "cells": cells.tobytes(), "amounts": values.tobytes()}


def sum_derivatives(batches: Batches) -> Batches:
    """Sum the loss and derivatives over consecutive rows of the same group.

    Input rows hold packed patterns and their group's ``weights``. Null weights are treated as zeros.
    """
    return to_record_batches(
        _sum_row(group, (part for row in rows for part in _derivatives(row)))
        for group, rows in rows_by_group(batches)
    )


def merge_sums(batches: Batches) -> Batches:
    """Merge consecutive partial sums of the same group into one row."""
    return to_record_batches(
        _sum_row(group, map(sums_in, rows)) for group, rows in rows_by_group(batches)
    )


def _derivatives(packed: dict) -> Iterator[SparseSums]:
    n_rows, n_positive = (
        np.frombuffer(packed["counts"], packed["count_type"])
        .reshape(-1, 2)
        .T.astype(float, "C")
    )
    slots = (
        np.frombuffer(packed["slots"], packed["slot_type"])
        .reshape(len(n_rows), -1)
        .T.astype(np.int64, "C")
    )
    log_odds = (
        np.frombuffer(packed["weights"])[slots].sum(axis=0)
        if packed["weights"]
        else np.zeros(len(n_rows))
    )
    loss, gradient, curvature = _log_loss(log_odds, n_positive, n_rows - n_positive)
    loss_and_gradient = np.bincount(slots.ravel(), np.tile(gradient, len(slots)))
    loss_and_gradient[0] = loss.sum()
    yield SparseSums(
        np.flatnonzero(loss_and_gradient), loss_and_gradient[loss_and_gradient != 0]
    )

    width = len(loss_and_gradient)
    n_pairs = slots.size * (len(slots) + 1) // 2
    use_dense = width * width <= min(n_pairs, 4 * MAX_BUFFERED_CELLS)
    for cells, values in (_dense_products if use_dense else _sparse_products)(
        slots, curvature, width
    ):
        rows, columns = np.divmod(cells, width)
        valid_mask = (columns > 0) & (values != 0)
        yield SparseSums((rows * 2**32 + columns)[valid_mask], values[valid_mask])


def _dense_products(
    slots: np.ndarray, curvature: np.ndarray, width: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sum the curvature per slot pair in a dense array indexed by row * ``width`` + column."""
    hessian = np.zeros(width * width)
    tiled_curvature = np.tile(curvature, len(slots))
    for i, row_slots in enumerate(slots):
        pairs = (row_slots * width + slots[i:]).ravel()
        np.add.at(hessian, pairs, tiled_curvature[: len(pairs)])
    yield np.flatnonzero(hessian), hessian[hessian != 0]


def _sparse_products(
    slots: np.ndarray, curvature: np.ndarray, width: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Compute the same sums as ``_dense_products`` by sorting, for wide models where few slot pairs occur."""
    row_idx, col_idx = np.triu_indices(len(slots))
    chunk_size = max(1, MAX_BUFFERED_CELLS // len(row_idx))
    for start in range(0, len(curvature), chunk_size):
        chunk = slots[:, start : start + chunk_size]
        cells, inverse_idx = np.unique(
            ((chunk * width)[row_idx] + chunk[col_idx]).ravel(), return_inverse=True
        )
        yield cells, np.bincount(
            inverse_idx,
            np.tile(curvature[start : start + chunk_size], len(row_idx)),
            len(cells),
        )


def _log_loss(
    log_odds: np.ndarray, n_positive: np.ndarray, n_negative: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Compute each pattern's log loss and first two derivatives, avoiding cancellation at extreme log odds."""
    loss_if_positive = np.logaddexp(0, -log_odds)
    loss_if_negative = np.logaddexp(0, log_odds)
    p_positive = np.exp(-loss_if_positive)
    p_negative = np.exp(-loss_if_negative)
    return (
        n_positive * loss_if_positive + n_negative * loss_if_negative,
        n_negative * p_positive - n_positive * p_negative,
        (n_positive + n_negative) * p_positive * p_negative,
    )
