"""Tests for the partitioning of packed rows during tree fitting."""

import numpy as np

from segscore.kernels import node_counts
from segscore.operators.tree_growth import TreeLimits, fit_tree


def test_equal_values_across_partitions_are_aggregated_before_shuffle(
    spark, monkeypatch
):
    # Every partition contains every price with both labels, so no bin can be pruned.
    df = spark.range(0, 640_000, 1, 8).selectExpr(
        "id div 2 % 40000 as price", "int(id % 2) as returned"
    )
    map_in_arrow, count_dfs = type(df).mapInArrow, []

    def record_counts(input_df, func, schema):
        mapped_df = map_in_arrow(input_df, func, schema)
        count_dfs.extend([mapped_df] * (schema == node_counts.COUNT_SCHEMA))
        return mapped_df

    monkeypatch.setattr(type(df), "mapInArrow", record_counts)
    assert fit_tree(df, ["price"], "returned", TreeLimits(n_ranges=40)).depth == 0
    entries = np.frombuffer(
        b"".join(row.tally for row in count_dfs[-1].collect())
    ).reshape(-1, 4)
    assert entries[:, 2].sum() == 640_000
    assert 40_000 <= len(entries) < 60_000
