"""Ragged arrays stored as one flat array plus offsets: row i is ``flat[offsets[i]:offsets[i + 1]]``."""

import numpy as np
import pyarrow as pa


def offsets_from_counts(counts: np.ndarray) -> np.ndarray:
    """Return the offsets for rows of the given lengths."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for every (start, count) pair."""
    offsets = offsets_from_counts(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def parent_row_indices(counts: np.ndarray) -> np.ndarray:
    """Return the row index of each element in the flat array."""
    return np.repeat(np.arange(len(counts)), counts)


def flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of an Arrow string or binary array, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, values.offset * 8
    )
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(flat: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy Arrow binary array with one value per row."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * flat.itemsize),
        pa.py_buffer(flat),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(
    flat: np.ndarray, offsets: np.ndarray, is_null: pa.Array | None = None
) -> pa.Array:
    """Return the rows as an Arrow list array."""
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), pa.array(flat), mask=is_null
    )


def padded_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert list columns to matrices of equal width, right-padding shorter rows with zeros."""
    arrays = [column.combine_chunks() for column in columns]
    lengths = [array.value_lengths().to_numpy() for array in arrays]
    width = max(row_lengths.max(initial=1) for row_lengths in lengths)
    matrices = []
    for array, row_lengths in zip(arrays, lengths):
        flat = array.flatten().to_numpy()
        matrix = np.zeros((len(array), width), flat.dtype)
        matrix[np.arange(width) < row_lengths[:, None]] = flat
        matrices.append(matrix)
    return matrices
