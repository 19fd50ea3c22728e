"""Supervised binning: find the cut points of a numeric feature that best separate the two classes.

Cut points are added greedily, each maximizing the reduction in Gini impurity. The search needs only the
counts per distinct value. If those are known to fit in one task, the search runs there. Otherwise they stay
distributed in small chunks, and each new cut takes one pass over all groups and features together.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from segscore.functions.features import feature_value
from segscore.kernels.cuts import find_feature_edges, search_stretches
from segscore.operators.histogram import (
    Histogram,
    median_at_middle_row,
    rank_values,
    sum_counts,
    value_counts,
)
from segscore.operators.keys import join_group_stats, compute_salt
from segscore.operators.ordered import running_totals
from segscore.session import materialize, small_batches

VALUES_PER_STRETCH = 8192
_EDGE = "struct<rows: bigint, positives: bigint, cut: double>"


@dataclass(frozen=True)
class BinLimits:
    """Limits on the number and size of a feature's bins."""

    max_bins: int = 5
    min_bin_rows: int = 50

    def __post_init__(self):
        if self.max_bins < 2 or self.min_bin_rows < 1:
            raise ValueError(
                "Binning needs room for at least two bins of at least one row."
            )


def find_edges(
    values: Histogram, limits: BinLimits = BinLimits(), median_fallback: bool = True
) -> DataFrame:
    """Run an exact cut point search for every feature in a histogram of numeric features.

    Returns one row per group and feature. ``edges`` holds the unbounded lower edge, the cut points in
    ascending order and the unbounded upper edge, each with cumulative ``rows`` and ``positives``.
    Ties go to the smallest cut. With ``median_fallback``, a feature where no cut reduces impurity is
    split at its median only, and ``from_median`` is true.
    """
    edges_df = (_search_within_tasks if values.fits_tasks else _search_across_tasks)(
        values, limits
    )
    from_median = (
        F.lit(median_fallback)
        & (F.size("edges") == 2)
        & F.col("median_edge").isNotNull()
    )
    edges = F.when(
        from_median, F.array_insert("edges", 2, F.col("median_edge"))
    ).otherwise(F.col("edges"))
    return edges_df.select(
        *values.keys, edges.alias("edges"), from_median.alias("from_median")
    )


def _schema_with_keys(values: Histogram, fields_ddl: str) -> StructType:
    return StructType(
        [*values.counts.select(values.keys).schema, *StructType.fromDDL(fields_ddl)]
    ).toNullable()


def _search_within_tasks(values: Histogram, limits: BinLimits) -> DataFrame:
    search_args = (values.keys, limits.max_bins - 1, limits.min_bin_rows)

    def find_group_edges(counts: pa.Table) -> pa.Table:
        return find_feature_edges(*search_args, counts)

    grouped_counts = values.counts.select(
        *values.keys, "number", "n_rows", "n_positive"
    ).groupBy(values.keys)
    return grouped_counts.applyInArrow(
        find_group_edges,
        _schema_with_keys(values, f"edges array<{_EDGE}>, median_edge {_EDGE}"),
    )


def _search_across_tasks(values: Histogram, limits: BinLimits) -> DataFrame:
    """In each pass, find every chunk's best cut given the current edges, then add the best one per feature."""
    keys = values.keys
    chunks = _build_value_chunks(values)
    schema = _schema_with_keys(
        values, f"edges array<{_EDGE}>, gain double, best {_EDGE}, median_edge {_EDGE}"
    )
    best_edge = F.max_by("best", F.struct("gain", -F.col("best.rows")))
    updated_edges = F.sort_array(
        F.array_compact(F.array_append(F.first("edges"), best_edge))
    )

    def add_best_cut(chunks_with_edges: DataFrame) -> DataFrame:
        input_df = chunks_with_edges.select(
            *keys, "edges", "values", "before", "next_number"
        )
        candidates = input_df.mapInArrow(
            partial(search_stretches, limits.min_bin_rows), schema
        )
        best_df = candidates.groupBy(keys).agg(
            updated_edges.alias("edges"), F.min("median_edge").alias("median_edge")
        )
        with small_batches(best_df.sparkSession):
            return materialize(best_df)

    initial_edges = F.array(
        _unbounded_edge(F.lit(0), F.lit(0)),
        _unbounded_edge(F.col("rows_total"), F.col("positives_total")),
    )
    edges_df = add_best_cut(chunks.withColumn("edges", initial_edges))
    for _ in range(limits.max_bins - 2):
        edges_df = add_best_cut(
            join_group_stats(chunks, edges_df, keys, compute_salt("stretch_no"))
        )
    return edges_df


def _build_value_chunks(values: Histogram) -> DataFrame:
    """Split each feature's ``values`` into sorted chunks, each with the counts ``before`` it and the next value."""
    keys = values.keys
    fields = ["number", "n_rows", "n_positive"]
    # Keep nulls with zeroed counts, so that an all-null feature still appears in the output.
    is_present = F.col("number").isNotNull().cast("bigint")
    counts = values.counts.withColumns(
        {name: is_present * F.col(name) for name in ("n_rows", "n_positive")}
    )
    chunks = (
        counts.repartitionByRange(*keys, "number")
        .sortWithinPartitions(*keys, *fields)
        .withColumn(
            "stretch_no",
            F.expr(f"monotonically_increasing_id() div {VALUES_PER_STRETCH}"),
        )
        .groupBy(*keys, "stretch_no")
        .agg(
            F.collect_list(F.struct(*fields)).alias("values"),
            F.min("number").alias("number"),
            *sum_counts(),
        )
    )
    count_cols = {"rows": F.col("n_rows"), "positives": F.col("n_positive")}
    counts_before = F.array(
        *[F.col(f"{name}_upto") - count_col for name, count_col in count_cols.items()]
    )
    return running_totals(
        chunks, keys, ["stretch_no"], count_cols, ["number"]
    ).withColumn("before", counts_before)


def _unbounded_edge(rows: Column, positives: Column) -> Column:
    return F.struct(rows, positives, F.lit(None)).cast(_EDGE)


def cut_point_table(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Convert ``find_edges`` output to one ascending array of ``cut_points`` per group and feature."""
    return edges.select(
        *by,
        "feature",
        F.element_at("edges", -1)["rows"].alias("n_rows"),
        F.slice("edges.cut", 2, F.size("edges") - 2).alias("cut_points"),
        "from_median",
    )


def bin_table(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Explode ``find_edges`` output to one row per bin, from ``lower_cut`` (exclusive) to ``upper_cut`` (inclusive)."""
    bins = edges.withColumn(
        "bin_no", F.explode(F.sequence(F.lit(0), F.size("edges") - 2))
    )
    lower = F.get("edges", F.col("bin_no"))
    upper = F.get("edges", F.col("bin_no") + 1)
    return bins.select(
        *by,
        "feature",
        "bin_no",
        lower["cut"].alias("lower_cut"),
        upper["cut"].alias("upper_cut"),
        "from_median",
        (upper["rows"] - lower["rows"]).alias("n_rows"),
        (upper["positives"] - lower["positives"]).alias("n_positive"),
    )


def flag_above_median(
    rows: DataFrame, key: str, features: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Add unsupervised flags: ``<feature>_above_median`` is 1 for values at or above the group's median."""
    medians = (
        rank_values(value_counts(rows, features, by=by), by)
        .groupBy(*by)
        .agg(
            F.array(
                *[
                    F.max(F.when(F.col("feature") == name, median_at_middle_row()))
                    for name in features
                ]
            )
        )
        .toDF(*by, "_medians")
    )
    flags = {}
    for feature_idx, name in enumerate(features):
        is_at_or_above = feature_value(rows.schema[name]) >= F.get(
            "_medians", feature_idx
        )
        flags[f"{name}_above_median"] = F.when(is_at_or_above, 1).otherwise(0)
    return (
        join_group_stats(rows, medians, by, compute_salt(key))
        .withColumns(flags)
        .drop("_medians")
    )
