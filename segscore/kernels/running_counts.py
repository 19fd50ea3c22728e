"""Cumulative counts over a sorted partition."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def counts_up_to_here(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    """Yield inclusive cumulative sums per contiguous group, across batches of non-null (groups, counts)."""
    last_group, carry = None, 0
    for batch in batches:
        groups, counts = (column.to_numpy() for column in batch)
        sums = carry + np.cumsum(counts)
        if len(sums):
            is_group_start = np.append(
                groups[0] != last_group, groups[1:] != groups[:-1]
            )
            sums -= np.append(0, (sums - counts)[is_group_start])[
                np.cumsum(is_group_start)
            ]
            last_group, carry = groups[-1], sums[-1]
        yield pa.array(sums)
