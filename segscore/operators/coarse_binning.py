"""Supervised binning on a fixed grid, for high-cardinality features.

Values are counted in log-scale cells, each about 0.2% wide, in a single pass and without fitting the
grid first. This shuffles a few thousand cells per feature instead of every distinct value. Counts
for the returned bins are still exact.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segscore.functions.constants import element_or_null
from segscore.functions.features import feature_value
from segscore.functions.metrics import safe_divide
from segscore.operators.binning import BinLimits, bin_table, find_edges
from segscore.operators.histogram import Histogram, value_counts
from segscore.session import materialize

# Cells per unit on the natural log scale. Integers up to about this value each get their own cell.
GRID_DENSITY = 512
# The grid is too coarse if a bin has fewer than this many times the rows of the largest multi-value cell.
MIN_CELLS_PER_BIN = 10
# Below this chi-square, random clustering within cells accounts for a noticeable share of the gain.
MIN_CHI_SQUARE = 300


def approximate_bins(
    rows: DataFrame,
    features: Sequence[str],
    label: str,
    limits: BinLimits = BinLimits(),
) -> DataFrame:
    """Build a ``bin_table`` for the numeric ``features``. A feature keeps a single bin if no cut reduces impurity.

    Falls back to an exact search where the signal is too weak or the bins too small for the grid to be reliable.
    """
    cells = materialize(_cell_counts(rows, features, label))
    bins = materialize(_best_bins(_cells_to_value_counts(cells), limits))
    fallback_features = _features_needing_exact_search(bins, cells)
    if not fallback_features:
        return bins
    exact_counts = value_counts(rows, fallback_features, label).filter(
        F.col("number").isNotNull()
    )
    return bins.filter(~F.col("feature").isin(fallback_features)).unionByName(
        _best_bins(exact_counts, limits)
    )


def _best_bins(counts: DataFrame, limits: BinLimits) -> DataFrame:
    return bin_table(
        find_edges(Histogram.of(counts), limits, median_fallback=False)
    ).drop("from_median")


def _cell_counts(rows: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    feature_values = F.array(
        *[feature_value(rows.schema[name]).cast("double") for name in features]
    )
    value = F.col("number")
    return (
        rows.select(label, F.posexplode(feature_values).alias("feature_no", "number"))
        .filter(value.isNotNull())
        .groupBy(
            "feature_no", F.signum(value) * F.ceil(F.log1p(F.abs(value)) * GRID_DENSITY)
        )
        .agg(
            F.min(value).alias("lowest"),
            F.max(value).alias("highest"),
            F.count("*").alias("n_rows"),
            F.sum(label).alias("n_positive"),
        )
        .withColumn("feature", element_or_null(features, "string", F.col("feature_no")))
        .select("feature", "lowest", "highest", "n_rows", "n_positive")
    )


def _cells_to_value_counts(cells: DataFrame) -> DataFrame:
    """Unpivot each cell into its two bounds, with all counts on the upper bound so that cuts fall between cells."""
    return cells.selectExpr(
        "feature",
        "stack(2, lowest, 0L, 0L, highest, n_rows, n_positive) as (number, n_rows, n_positive)",
    )


def _features_needing_exact_search(bins: DataFrame, cells: DataFrame) -> list[str]:
    """Return features with unreliable grid bins. Those with one value per cell are already exact and are skipped."""
    n_rows = F.col("n_rows")
    positives = F.col("n_positive").cast("double")
    rate = F.sum(positives) / F.sum(n_rows)
    chi_square = safe_divide(
        F.sum(positives * positives / n_rows) - F.sum(positives) * rate,
        rate * (1 - rate),
    )
    bin_stats = bins.groupBy("feature").agg(
        chi_square.alias("chi_square"), F.min(n_rows).alias("smallest_bin")
    )
    cell_stats = (
        cells.filter(F.col("lowest") < F.col("highest"))
        .groupBy("feature")
        .agg(F.max(n_rows).alias("fullest"))
    )
    has_small_bin = F.col("smallest_bin") < MIN_CELLS_PER_BIN * F.col("fullest")
    fallback_df = bin_stats.join(cell_stats, "feature").filter(
        (F.col("chi_square") < MIN_CHI_SQUARE) | has_small_bin
    )
    return [row.feature for row in fallback_df.collect()]
