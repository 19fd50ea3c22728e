"""Detect duplicate rows within a batch before the shuffle."""

import numpy as np
import pyarrow as pa


def is_first_in_batch(keys: pa.Array) -> pa.Array:
    """Return a boolean mask marking the first occurrence of each key. ``keys`` must not contain nulls."""
    is_first = np.zeros(len(keys), bool)
    is_first[np.unique(keys.to_numpy(zero_copy_only=False), return_index=True)[1]] = (
        True
    )
    return pa.array(is_first)
