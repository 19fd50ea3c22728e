"""Build per-node histograms for a decision tree and find each node's best split.

A *cell* is a histogram bin: a range of a continuous feature, a single category, or a feature's
catch-all for remaining values. Cells are indexed across all features, so a row is encoded as one small
integer per feature. A *probe* is a split search on one node, with exact per-value counts in the cells
that it *refines*.

Spark batches thousands of rows for Python regardless of row size. Packed rows and histograms are
therefore serialized in small chunks, which keeps batches small for any partition size.
Spark sorts a probe's chunks by their first entry, so the search never holds all of its values in memory.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from segscore.kernels.cuts import gini_gains

Batches = Iterator[pa.RecordBatch]
# Pairs of (probe index, partial histogram).
PartialHistograms = Iterator[tuple[int, np.ndarray]]
# Consecutive chunks of a merged histogram, each paired with the next entry. The final chunk uses its own last entry.
HistogramChunks = Iterator[tuple[np.ndarray, np.ndarray]]

PACKED_SCHEMA = "cell int, rows binary"
COUNT_SCHEMA = "probe long, cell int, number double, tally binary"
COUNT_ORDER = ("probe", "cell", "number")
SPLIT_RESULT_SCHEMA = (
    "probe long, gain double, cell long, next_cell long, below double, above double, n_right long, "
    "positive_right long, doubtful_cells array<long>, doubtful_rows array<long>"
)
# A task flushes its buffered per-value counts once they exceed this many entries.
MAX_HELD_VALUES = 200_000
CHUNK_BYTES = 1024
# Size of the sort buffer for packed rows.
MAX_SORTED_BYTES = 2**23
# Number of rows to route and count at a time.
ROWS_PER_BATCH = 8192
# Number of histogram chunks to read at a time, and number of entries to buffer before searching them.
PIECES_PER_STEP = 256
VALUES_PER_STRETCH = 16_000


@dataclass(frozen=True)
class CellLayout:
    """Layout of the histogram cells across all features. Each feature's last cell is its catch-all.

    ``starts`` holds each feature's first cell index, followed by the total cell count.
    ``lowest`` and ``highest`` are the bounds of each range cell, and 0 for other cells.
    """

    starts: Sequence[int]
    is_continuous: Sequence[bool]
    lowest: np.ndarray
    highest: np.ndarray

    @property
    def n_cells(self) -> int:
        return self.starts[-1]

    @property
    def cell_type(self) -> np.dtype:
        return np.min_scalar_type(self.n_cells)

    @property
    def thinned(self) -> list[int]:
        """Indices of the features with a multi-value range. Packed rows keep the raw values of these features."""
        return np.flatnonzero(
            np.logical_or.reduceat(self.lowest < self.highest, self.starts[:-1])
        ).tolist()

    @property
    def row_type(self) -> np.dtype:
        """The dtype of a packed row: cell indices, raw values of the ``thinned`` features, and label."""
        cells = (self.cell_type, (len(self.is_continuous),))
        raw_values = (float, (len(self.thinned),))
        return np.dtype(
            [("cells", *cells), ("numbers", *raw_values), ("label", np.uint8)]
        )


class Probe(NamedTuple):
    """The index of an open node and a boolean mask of the cells to refine."""

    node: int
    refines: np.ndarray


@dataclass(frozen=True)
class RoutingTable:
    """A tree stored as arrays indexed by node. A row goes right if its ``feature`` input is in ``[low, high]``.

    The input is the raw value for ``thinned`` features and the cell index otherwise. Both ``children`` of a
    leaf point to the leaf itself. The ``n_open`` nodes to be counted have the lowest indices.
    """

    feature: np.ndarray
    low: np.ndarray
    high: np.ndarray
    children: np.ndarray
    root: int
    depth: int
    n_open: int

    def leaves(self, inputs: np.ndarray) -> np.ndarray:
        """Return the index of the leaf that each row is routed to."""
        row = np.arange(inputs.shape[1])
        node = np.full(len(row), self.root)
        for _ in range(self.depth):
            value = inputs.take(self.feature.take(node) * len(row) + row)
            node = self.children.take(
                2 * node
                + ((value >= self.low.take(node)) & (value <= self.high.take(node)))
            )
        return node


def _records_per_chunk(record_bytes: int) -> int:
    return max(1, CHUNK_BYTES // record_bytes)


def _serialize_records(records: np.ndarray) -> pa.Array:
    """Serialize whole records into binary chunks of at most ``CHUNK_BYTES``, or one record if that is larger."""
    record_bytes = records.nbytes // len(records)
    offsets = np.append(
        np.arange(0, records.nbytes, _records_per_chunk(record_bytes) * record_bytes),
        records.nbytes,
    )
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(records.tobytes()),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _deserialize_records(pieces: pa.Array, record_type: np.dtype) -> np.ndarray:
    """Return a zero-copy view of the records serialized in ``pieces``."""
    _, offsets, data = pieces.buffers()
    bounds = np.frombuffer(
        offsets, np.int64 if pa.types.is_large_binary(pieces.type) else np.int32
    )[pieces.offset :]
    return np.frombuffer(data[bounds[0] : bounds[len(pieces)]], record_type)


def pack_rows(
    layout: CellLayout, listed: Sequence[pa.Array], leading: int, batches: Batches
) -> Batches:
    """Pack batches of features and labels into binary chunks, locally sorted by the ``leading`` feature's cell.

    Input rows hold the continuous features followed by the label in ``numbers``, and the other features in ``texts``.
    ``listed`` holds each feature's cell upper bounds or categories. A chunk's ``cell`` is the leading
    feature's cell in its first row if that is a multi-value range, and null otherwise.
    """

    def sort_and_serialize(arrays: list[np.ndarray]) -> pa.RecordBatch:
        rows = np.concatenate([array.view(np.uint8) for array in arrays]).view(
            layout.row_type
        )
        rows = rows.take(np.argsort(rows["cells"][:, leading], kind="stable"))
        cells = rows["cells"][:: _records_per_chunk(rows.itemsize), leading].astype(
            np.int32
        )
        is_range = layout.lowest[cells] < layout.highest[cells]
        return pa.record_batch(
            {"cell": pa.array(cells, mask=~is_range), "rows": _serialize_records(rows)}
        )

    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(_packed(layout, listed, batch))
        if (buffered_bytes := buffered_bytes + buffer[-1].nbytes) > MAX_SORTED_BYTES:
            yield sort_and_serialize(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield sort_and_serialize(buffer)


def _packed(
    layout: CellLayout, listed: Sequence[pa.Array], batch: pa.RecordBatch
) -> np.ndarray:
    numbers = batch["numbers"].flatten().to_numpy().reshape(len(batch), -1).T
    texts = batch["texts"].flatten()
    text_indices = np.arange(len(texts)).reshape(len(batch), -1).T
    columns_by_type = {True: iter(numbers), False: map(texts.take, text_indices)}
    columns = [
        next(columns_by_type[is_continuous]) for is_continuous in layout.is_continuous
    ]
    rows = np.empty(len(batch), layout.row_type)
    for feature_idx, (column, values) in enumerate(zip(columns, listed)):
        if layout.is_continuous[feature_idx]:
            local_cell = np.searchsorted(values.to_numpy(), column)
        else:
            local_cell = pc.index_in(column, values).fill_null(len(values)).to_numpy()
        rows["cells"][:, feature_idx] = layout.starts[feature_idx] + local_cell
    for value_idx, feature_idx in enumerate(layout.thinned):
        rows["numbers"][:, value_idx] = columns[feature_idx]
    rows["label"] = numbers[-1]
    return rows


def _merged(histograms: Sequence[np.ndarray]) -> np.ndarray:
    """Merge histograms into sorted rows (cell, value, n_rows, n_positive), summing counts per cell and value."""
    hist = np.concatenate(histograms)
    # Two single-key sorts are several times faster than one two-key sort.
    value_order = np.argsort(hist[:, 1])
    cell_order = np.sort(
        hist[value_order, 0].astype(np.int64) << 32 | np.arange(len(hist))
    ) & (2**32 - 1)
    cell, value, *counts = hist.take(value_order[cell_order], axis=0).T
    starts = np.flatnonzero(
        np.append(True, (cell[1:] != cell[:-1]) | (value[1:] != value[:-1]))[
            : len(hist)
        ]
    )
    return np.column_stack(
        [
            cell[starts],
            value[starts],
            *[np.add.reduceat(count, starts) for count in counts],
        ]
    )


def count_cells(
    layout: CellLayout, routes: RoutingTable, probes: Sequence[Probe], batches: Batches
) -> Batches:
    """Build each probe's histograms from a task's packed rows: per value in refined cells, per cell elsewhere."""
    buffer, n_buffered = [], 0
    for probe_idx, hist in _build_histograms(layout, routes, probes, batches):
        if len(hist):
            cells, values = hist[:: _records_per_chunk(hist[0].nbytes), :2].T.copy()
            sort_keys = [
                np.full(len(cells), probe_idx, np.int64),
                cells.astype(np.int32),
                values,
            ]
            buffer.append(
                pa.table(
                    [*sort_keys, _serialize_records(hist)], [*COUNT_ORDER, "tally"]
                )
            )
        if (n_buffered := n_buffered + len(hist)) > MAX_HELD_VALUES:
            yield from pa.concat_tables(buffer).combine_chunks().to_batches()
            buffer, n_buffered = [], 0
    if buffer:
        yield from pa.concat_tables(buffer).combine_chunks().to_batches()


def _build_histograms(
    layout: CellLayout, routes: RoutingTable, probes: Sequence[Probe], batches: Batches
) -> PartialHistograms:
    # Rows outside the open nodes are counted in an extra dummy node that no probe reads.
    counts = np.zeros((routes.n_open + 1, layout.n_cells, 2), np.int64)
    is_refined = np.zeros(counts.shape[:2], bool)
    raw_features = layout.thinned
    buffer = [np.empty((0, 4))]
    for node, refine_mask in probes:
        is_refined[node] |= refine_mask

    def flush_value_counts() -> PartialHistograms:
        hist = _merged(buffer)
        del buffer[1:]
        by_node = np.split(
            hist,
            np.searchsorted(hist[:, 0], np.arange(1, routes.n_open) * layout.n_cells),
        )
        hist[:, 0] = hist[:, 0].astype(int) % layout.n_cells
        for probe_idx, (node, refine_mask) in enumerate(probes):
            yield probe_idx, by_node[node].compress(
                refine_mask[by_node[node][:, 0].astype(int)], axis=0
            )

    for cells, raw_values, labels in _unpack_rows(layout.row_type, batches):
        inputs = cells.astype(float)
        inputs[raw_features] = raw_values
        flat_idx = (
            np.minimum(routes.leaves(inputs), routes.n_open) * layout.n_cells + cells
        )
        np.add.at(counts.ravel(), (2 * flat_idx + labels).ravel(), 1)
        for i in raw_features:
            if len(rows := np.flatnonzero(is_refined.take(flat_idx[i]))):
                buffer.append(
                    np.column_stack(
                        [
                            flat_idx[i, rows],
                            inputs[i, rows],
                            np.ones(len(rows)),
                            labels[rows],
                        ]
                    )
                )
        if sum(map(len, buffer)) > MAX_HELD_VALUES:
            yield from flush_value_counts()
    yield from flush_value_counts()
    for probe_idx, (node, refine_mask) in enumerate(probes):
        n_rows = counts[node, :, 0] + counts[node, :, 1]
        coarse = np.flatnonzero((n_rows > 0) & ~refine_mask)
        yield probe_idx, np.column_stack(
            [coarse, layout.lowest[coarse], n_rows[coarse], counts[node, coarse, 1]]
        )


def _unpack_rows(
    row_type: np.dtype, batches: Batches
) -> Iterator[Iterable[np.ndarray]]:
    """Yield feature-major cells and raw values, plus labels, for up to ``ROWS_PER_BATCH`` rows at a time."""
    for batch in filter(len, batches):
        rows = _deserialize_records(batch["rows"], row_type)
        for start in range(0, len(rows), ROWS_PER_BATCH):
            yield [
                rows[name][start : start + ROWS_PER_BATCH].T.copy()
                for name in row_type.names
            ]


def _read_histograms(batches: Batches) -> PartialHistograms:
    for batch in filter(len, batches):
        runs = pc.run_end_encode(batch["probe"])
        for probe_idx, (start, end) in zip(
            runs.values.to_pylist(), pairwise([0, *runs.run_ends.to_pylist()])
        ):
            for offset in range(start, end, PIECES_PER_STEP):
                chunks = batch["tally"][offset : min(offset + PIECES_PER_STEP, end)]
                yield probe_idx, _deserialize_records(chunks, np.dtype(float)).reshape(
                    -1, 4
                )


def choose_splits(
    layout: CellLayout,
    probes: Sequence[Probe],
    totals: Sequence[tuple[int, int]],
    min_rows: int,
    batches: Batches,
) -> Batches:
    """Merge the partial histograms from all tasks and yield the best split for each probe.

    ``batches`` must be sorted by ``COUNT_ORDER``. ``totals`` holds each open node's row and positive counts.
    """
    splits = []
    for probe_idx, partials in groupby(_read_histograms(batches), itemgetter(0)):
        (node, refine_mask), chunks = probes[probe_idx], _merge_histograms(
            map(itemgetter(1), partials)
        )
        node_total = np.reshape(totals[node], (2, 1)).astype(np.int64)
        splits.append(
            {
                "probe": probe_idx,
                **_find_best_split(layout, chunks, node_total, refine_mask, min_rows),
            }
        )
    if splits:
        list_types = {
            "doubtful_cells": pa.list_(pa.int64()),
            "doubtful_rows": pa.list_(pa.int64()),
        }
        yield pa.record_batch(
            {
                key: pa.array([row[key] for row in splits], list_types.get(key))
                for key in splits[0]
            }
        )


def _merge_histograms(partials: Iterable[np.ndarray]) -> HistogramChunks:
    """Merge one probe's partial histograms and yield the result in chunks.

    Partials are sorted by their first entry, so all counts before that entry are final.
    """
    buffer, n_added = [np.empty((0, 4))], 0
    for partial in partials:
        if n_added > max(VALUES_PER_STRETCH, len(buffer[0])):
            hist, (cell, value) = _merged(buffer), partial[0, :2]
            n_complete = np.count_nonzero(
                (hist[:, 0] < cell) | ((hist[:, 0] == cell) & (hist[:, 1] < value))
            )
            if n_complete:
                yield hist[:n_complete], partial[0]
            buffer, n_added = [hist[n_complete:]], 0
        buffer.append(partial)
        n_added += len(partial)
    hist = _merged(buffer)
    yield hist, hist[-1]


def _find_best_split(
    layout: CellLayout,
    chunks: HistogramChunks,
    node_total: np.ndarray,
    refine_mask: np.ndarray,
    min_rows: int,
) -> dict[str, object]:
    """Return the best split between histogram entries, and the unrefined ranges that could contain a better one.

    Ties go to the first entry. For a continuous feature, the selected entry is the last one sent left;
    for a categorical feature, it is the category sent right.
    """
    best, carry, unrefined = {}, 0, []
    for hist, next_entry in chunks:
        cell = hist[:, 0].astype(int)
        counts = hist[:, 2:].T.astype(np.int64)
        feature_idx = np.searchsorted(layout.starts, cell, side="right") - 1
        cumsum = carry + counts.cumsum(axis=1)
        # Each feature's cell counts sum to the node total.
        right = np.where(
            np.take(layout.is_continuous, feature_idx),
            (feature_idx + 1) * node_total - cumsum,
            counts,
        )
        gains = (cell + 1 < np.take(layout.starts, feature_idx + 1)) * gini_gains(
            node_total - right, right, min_rows
        )
        best_idx = gains.argmax()
        if not best or gains[best_idx] > best["gain"]:
            successor = hist[best_idx + 1] if best_idx + 1 < len(hist) else next_entry
            best = {
                "gain": gains[best_idx],
                "cell": cell[best_idx],
                "next_cell": int(successor[0]),
                "below": hist[best_idx, 1],
                "above": successor[1],
                "n_right": right[0, best_idx],
                "positive_right": right[1, best_idx],
            }
        coarse = np.flatnonzero(
            (layout.lowest[cell] < layout.highest[cell]) & ~refine_mask[cell]
        )
        unrefined.append(
            (
                cell[coarse],
                counts[0, coarse],
                _gain_bounds(node_total, right[:, coarse], counts[:, coarse]),
            )
        )
        carry = cumsum[:, -1:]

    cells, n_rows, bounds = map(np.concatenate, zip(*unrefined))
    needs_refinement = bounds > best["gain"] * (1 - 1e-9)
    return {
        **best,
        "doubtful_cells": cells[needs_refinement],
        "doubtful_rows": n_rows[needs_refinement],
    }


def _gain_bounds(
    node_total: np.ndarray, above: np.ndarray, within: np.ndarray
) -> np.ndarray:
    """Return an upper bound on each range's split gain, from the row and positive counts ``within`` and ``above`` it.

    The gain is convex in the positives and negatives that go right, so no split can beat sending all or none of
    the range's positives right, together with all or none of its negatives.
    """
    n_rows, n_positive = within
    corners = [
        above + offset
        for offset in (
            0,
            within,
            [n_positive, n_positive],
            [n_rows - n_positive, 0 * n_rows],
        )
    ]
    return np.max(
        [gini_gains(node_total - right, right, 0) for right in corners], axis=0
    )
