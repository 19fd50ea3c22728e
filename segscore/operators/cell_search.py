"""Exact best-split search for all open tree nodes in one or two lightweight passes over the data.

Rows are encoded once as cell indices and partitioned by the ranges of the highest-cardinality feature.
In each pass, every task counts its rows per node and cell, the counts are shuffled by node, and only each
node's search result is collected. Small nodes are counted per distinct value right away. Large nodes are
first counted per value range, which bounds the gain of any cut inside a range, and then per distinct value
in only the ranges that could contain the best split.
"""

import math
from bisect import bisect_right
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import accumulate, batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from segscore.functions.features import category_text, feature_value, named
from segscore.kernels import node_counts
from segscore.kernels.cuts import midpoint_cut
from segscore.kernels.node_counts import Probe
from segscore.operators.histogram import is_continuous
from segscore.operators.splits import Split
from segscore.operators.tree import LEFT, RIGHT, ROOT, Node
from segscore.session import in_few_tasks, materialize, get_shuffle_partitions
from segscore.sources.tables import fetch_bounded

# Maximum number of cells to serialize into task closures.
MAX_CELLS = 30_000
# Limits the counts a task holds in memory. Nodes that do not fit are deferred to another pass.
MAX_CELLS_PER_PASS = 4_000_000
# Approximate maximum number of distinct values per probe, and therefore per task.
MAX_PROBE_VALUES = 500_000

# A node's path and a boolean mask of the cells to count per distinct value.
Request = tuple[str, np.ndarray]


def list_cells(ranked_df: DataFrame, n_ranges: int, min_leaf_rows: int) -> pa.Table:
    """Bucket ``rank_values`` output into cells: categories, and ranges of ``n_values`` from ``lowest`` to ``highest``.

    A continuous feature gets about ``n_ranges`` equal-frequency ranges, or more if a range would hold
    too many values for a probe. Categories with fewer than ``min_leaf_rows`` rows are excluded. Raises
    ``TooLargeError`` if there are more than ``MAX_CELLS`` cells.
    """
    quantile = (F.col("rows_upto") - F.col("n_rows") / 2) / F.col("rows_total")
    bucket = F.floor(quantile * n_ranges) + F.floor(
        F.col("values_upto") / MAX_PROBE_VALUES
    )
    range_key = F.when(F.col("values_total") > n_ranges, bucket).otherwise(
        F.col("number")
    )
    category = F.when(~is_continuous(), F.col("category")).alias("category")
    cells = (
        ranked_df.filter(
            is_continuous()
            | (F.col("category").isNotNull() & (F.col("n_rows") >= min_leaf_rows))
        )
        .groupBy(
            "feature", category, F.when(is_continuous(), range_key).alias("range_no")
        )
        .agg(
            F.min("number").alias("lowest"),
            F.max("number").alias("highest"),
            F.count("*").alias("n_values"),
        )
    )
    cell_table = fetch_bounded(cells.drop("range_no"), MAX_CELLS, "cells")
    return cell_table.sort_by(
        [("lowest", "ascending"), ("highest", "ascending"), ("category", "ascending")]
    )


class CellSearch:
    """Finds node splits while fitting a single tree, using the ``list_cells`` output for its training data."""

    def __init__(
        self,
        rows: DataFrame,
        features: Sequence[str],
        label: str,
        cells: pa.Table,
        min_leaf_rows: int,
    ):
        self._features = features
        self._min_leaf_rows = min_leaf_rows
        self._cells = [
            cells.filter(pc.equal(cells["feature"], name)) for name in features
        ]
        continuous_mask = [table["category"].null_count > 0 for table in self._cells]
        lower_bounds, upper_bounds, self._n_values = (
            np.concatenate(
                [
                    np.append(table[name].fill_null(0).to_numpy(), 0.0)
                    for table in self._cells
                ]
            )
            for name in ("lowest", "highest", "n_values")
        )
        offsets = [0, *accumulate(len(table) + 1 for table in self._cells)]
        self._layout = node_counts.CellLayout(
            offsets, continuous_mask, lower_bounds, upper_bounds
        )
        self._thinned = self._layout.thinned
        self._is_range = lower_bounds < upper_bounds
        # For each split so far: the feature index and the inclusive bounds of inputs routed to the right child.
        self._tests: dict[str, tuple[int, float, float]] = {}

        cell_keys = [
            table["highest" if continuous else "category"].combine_chunks()
            for table, continuous in zip(self._cells, continuous_mask)
        ]
        input_df = _to_array_columns(rows, features, continuous_mask, label)
        partition_feature = int(np.add.reduceat(self._n_values, offsets[:-1]).argmax())
        pack_rows = partial(
            node_counts.pack_rows, self._layout, cell_keys, partition_feature
        )
        n_ranges = int(
            self._is_range[
                offsets[partition_feature] : offsets[partition_feature + 1]
            ].sum()
        )
        self._packed = materialize(
            _repartition_by_range(
                input_df.mapInArrow(pack_rows, node_counts.PACKED_SCHEMA), n_ranges
            )
        )

    def __call__(
        self, nodes: Mapping[str, Node], open_paths: Sequence[str]
    ) -> dict[str, Split]:
        """Return the best split for each node in ``open_paths``, omitting nodes that have none."""
        is_small = {
            path: nodes[path].n_rows * len(self._thinned) <= MAX_PROBE_VALUES
            for path in open_paths
        }
        refine_masks = {refine: self._is_range & refine for refine in (False, True)}
        best_results = dict(
            self._probe(
                nodes, [(path, refine_masks[is_small[path]]) for path in open_paths]
            )
        )
        refine_requests = [
            (path, mask)
            for path, result in best_results.items()
            for mask in self._refinements(result)
        ]
        results_by_gain = sorted(
            self._probe(nodes, refine_requests),
            key=lambda pair: (pair[1].gain, -pair[1].cell, -pair[1].below),
        )
        best_results |= dict(results_by_gain)
        return {
            path: self._split(path, result)
            for path, result in best_results.items()
            if result.gain
        }

    def _refinements(self, result: Row) -> Iterator[np.ndarray]:
        """Yield probe-sized masks of candidate ranges, each including the two around the current best cut."""
        cells = np.array(result.doubtful_cells, int)
        batch_ids = (
            np.cumsum(np.minimum(self._n_values[cells], result.doubtful_rows))
            // MAX_PROBE_VALUES
        )
        for batch_id in np.unique(batch_ids):
            mask = np.zeros(self._layout.n_cells, bool)
            mask[[result.cell, result.next_cell, *cells[batch_ids == batch_id]]] = True
            yield mask & self._is_range

    def _probe(
        self, nodes: Mapping[str, Node], requests: Sequence[Request]
    ) -> Iterator[tuple[str, Row]]:
        for paths in batched(
            dict(requests), max(1, MAX_CELLS_PER_PASS // self._layout.n_cells)
        ):
            probes = [
                Probe(paths.index(path), mask)
                for path, mask in requests
                if path in paths
            ]
            count_cells = partial(
                node_counts.count_cells,
                self._layout,
                self._routes(nodes, paths),
                probes,
            )
            totals = [(nodes[path].n_rows, nodes[path].n_positive) for path in paths]
            choose_splits = partial(
                node_counts.choose_splits,
                self._layout,
                probes,
                totals,
                self._min_leaf_rows,
            )
            partial_counts = in_few_tasks(self._packed).mapInArrow(
                count_cells, node_counts.COUNT_SCHEMA
            )
            counts_by_probe = partial_counts.repartition("probe").sortWithinPartitions(
                *node_counts.COUNT_ORDER
            )
            for result in counts_by_probe.mapInArrow(
                choose_splits, node_counts.SPLIT_RESULT_SCHEMA
            ).collect():
                yield paths[probes[result.probe].node], result

    def _split(self, path: str, result: Row) -> Split:
        feature_idx = bisect_right(self._layout.starts, result.cell) - 1
        if self._layout.is_continuous[feature_idx]:
            condition = midpoint_cut(result.below, result.above), None
            right_bounds = (
                result.above if feature_idx in self._thinned else result.next_cell
            ), math.inf
        else:
            condition = (
                None,
                self._cells[feature_idx]["category"][
                    result.cell - self._layout.starts[feature_idx]
                ].as_py(),
            )
            right_bounds = result.cell, result.cell
        self._tests[path] = (feature_idx, *right_bounds)
        return Split(
            self._features[feature_idx],
            *condition,
            result.n_right,
            result.positive_right,
        )

    def _routes(
        self, nodes: Mapping[str, Node], open_paths: Sequence[str]
    ) -> node_counts.RoutingTable:
        node_ids = {
            path: node_id
            for node_id, path in enumerate(dict.fromkeys([*open_paths, *nodes]))
        }
        conditions = map(
            np.array, zip(*[self._tests.get(path, (0, 0, 0)) for path in node_ids])
        )
        children = [
            node_ids.get(path + side, node_id)
            for path, node_id in node_ids.items()
            for side in (LEFT, RIGHT)
        ]
        depth = max(map(len, open_paths)) - len(ROOT)
        return node_counts.RoutingTable(
            *conditions, np.array(children), node_ids[ROOT], depth, len(open_paths)
        )


def _repartition_by_range(pieces: DataFrame, n_ranges: int) -> DataFrame:
    """Co-locate each range's packed chunks, so that every pass aggregates equal values before the shuffle.

    Chunks without a range are distributed by hash. Ranges are salted if too few to fill all partitions evenly.
    """
    n_salts = math.ceil(
        4 * get_shuffle_partitions(pieces.sparkSession) / max(n_ranges, 1)
    )
    chunk_hash = F.xxhash64("rows")
    salt = F.when(F.col("cell").isNull(), chunk_hash).otherwise(
        F.pmod(chunk_hash, n_salts)
    )
    # Materialize first: a retried task may read its rows in a different order and must not partition them differently.
    return (
        materialize(pieces)
        .repartition("cell", salt)
        .sortWithinPartitions("cell")
        .select("rows")
    )


def _to_array_columns(
    rows: DataFrame,
    features: Sequence[str],
    continuous_mask: Sequence[bool],
    label: str,
) -> DataFrame:
    """Build the ``pack_rows`` input as two arrays, because each column adds JVM-to-Python serialization overhead."""
    inputs = {True: [], False: []}
    for name, continuous in zip(features, continuous_mask):
        inputs[continuous].append(_routing_input(rows.schema[name], continuous))
    return rows.select(
        F.array(*inputs[True], named(label).cast("double")).alias("numbers"),
        F.array(*inputs[False]).cast("array<string>").alias("texts"),
    )


def _routing_input(field: StructField, continuous: bool) -> Column:
    if not continuous:
        return category_text(field)
    null_error = F.raise_error(
        F.lit(f"Fill the missing values of {field.name} before fitting the tree.")
    )
    return F.coalesce(feature_value(field).cast("double"), null_error)
