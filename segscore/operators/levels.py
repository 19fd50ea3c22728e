"""The levels table, which holds the bins of continuous features and the values of categorical features.

The grouping columns are followed by:

``feature``, ``level_no``   levels are numbered from 0 (the baseline); null represents missing values
``is_bin``                  whether the feature is continuous in this group
``category``                the value, for a categorical feature
``lower_cut``, ``upper_cut``, ``from_median``   the interval, for a bin
``n_rows``, ``n_positive``  training rows in the level, and how many have label 1
``variable_name``           the level's dummy variable; null for baselines and missing values
``rule_text``               a human-readable description of the level
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segscore.functions.features import (
    BIN_PREFIX,
    bin_index,
    feature_value,
    numeric_features,
)
from segscore.operators.binning import BinLimits, bin_table, find_edges
from segscore.operators.histogram import Histogram, value_counts
from segscore.session import materialize


def fit_levels(
    df: DataFrame,
    features: Sequence[str],
    label_col: str,
    by: Sequence[str] = (),
    limits: BinLimits = BinLimits(),
) -> DataFrame:
    """Infer feature types, fit bins and name the levels for every group in one pass over the data."""
    return fit_levels_from_counts(value_counts(df, features, label_col, by), by, limits)


def fit_levels_from_counts(
    counts: DataFrame, by: Sequence[str] = (), limits: BinLimits = BinLimits()
) -> DataFrame:
    """Build the ``fit_levels`` table from precomputed ``value_counts``."""
    continuous, categorical = Histogram.of(counts, by).split_by_type()
    bins = build_bin_levels(continuous, limits)
    categories = build_category_levels(categorical)
    return materialize(bins.unionByName(categories, allowMissingColumns=True))


def build_bin_levels(
    continuous: Histogram, limits: BinLimits = BinLimits()
) -> DataFrame:
    """Build the levels for continuous features."""
    bins = bin_table(find_edges(continuous, limits), continuous.by)
    lower = F.col("lower_cut")
    upper = F.col("upper_cut")
    interval_text = F.concat_ws(
        " ",
        F.when(lower.isNotNull(), F.format_string("%.2f <", lower)),
        "feature",
        F.when(upper.isNotNull(), F.format_string("<= %.2f", upper)),
    )
    return bins.withColumnRenamed("bin_no", "level_no").withColumns(
        {
            "is_bin": F.lit(True),
            "variable_name": _non_baseline_variable_name(
                f"_{BIN_PREFIX}", F.col("level_no").cast("string")
            ),
            "rule_text": interval_text,
        }
    )


def build_category_levels(categorical: Histogram) -> DataFrame:
    """Build the levels for categorical features and the missing-value rows for features of either type."""
    category = F.col("category")
    level_no = F.when(category.isNotNull(), F.col("values_upto") - 1)
    levels = categorical.ranked().withColumn("level_no", level_no)
    return levels.select(
        *categorical.by,
        "feature",
        "level_no",
        "category",
        "n_rows",
        "n_positive",
        F.lit(False).alias("is_bin"),
        _non_baseline_variable_name("_", category).alias("variable_name"),
        _non_baseline_variable_name(" == ", category).alias("rule_text"),
    )


def _non_baseline_variable_name(separator: str, level: Column) -> Column:
    return F.when(F.col("level_no") > 0, F.concat("feature", F.lit(separator), level))


def get_cut_points(levels: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each continuous feature's ``cut_points`` in ascending order."""
    bins = levels.filter("is_bin").groupBy(*by, "feature")
    return bins.agg(F.sort_array(F.collect_list("upper_cut")).alias("cut_points"))


def apply_cuts(df: DataFrame, cut_points: Mapping[str, Sequence[float]]) -> DataFrame:
    """Replace each numeric feature in ``cut_points`` with its bin index."""
    cols_to_bin = numeric_features(
        df, [name for name in cut_points if name in df.columns]
    )
    return df.withColumns(
        {
            name: bin_index(feature_value(df.schema[name]), cut_points[name])
            for name in cols_to_bin
        }
    )
