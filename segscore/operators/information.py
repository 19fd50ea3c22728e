"""Weight of Evidence (WoE) and Information Value (IV), computed from per-level counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segscore.functions.metrics import woe_class_share, iv_strength
from segscore.operators.cleaning import with_binary_label
from segscore.operators.histogram import value_counts, add_feature_placeholders
from segscore.operators.keys import join_group_stats, compute_salt
from segscore.operators.levels import fit_levels
from segscore.operators.ordered import get_top_n_per_group
from segscore.session import materialize
from segscore.sources.tables import require_columns


def compute_woe(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add each level's class shares, ``woe`` and IV contribution ``iv_part``.

    ``counts`` must be a materialized table of levels or ``value_counts``. Its missing-value rows
    are included in the class totals. All metrics are 0 for a single-class group.
    """
    keys = [*by, "feature"]
    counts = counts.withColumn("n_negative", F.col("n_rows") - F.col("n_positive"))
    totals = counts.groupBy(*keys).agg(
        F.sum("n_positive").alias("all_positive"),
        F.sum("n_negative").alias("all_negative"),
    )
    positive_share = woe_class_share(F.col("n_positive"), F.col("all_positive"))
    negative_share = woe_class_share(F.col("n_negative"), F.col("all_negative"))
    metrics = {
        "share_positive": positive_share,
        "share_negative": negative_share,
        "woe": F.log(positive_share / negative_share),
        "iv_part": (positive_share - negative_share)
        * F.log(positive_share / negative_share),
    }
    return (
        join_group_stats(counts, totals, keys, compute_salt("category"))
        .withColumn("has_both_classes", F.least("all_positive", "all_negative") > 0)
        .withColumns(
            {name: zero_if_single_class(metric) for name, metric in metrics.items()}
        )
    )


def zero_if_single_class(metric: Column) -> Column:
    """Return ``metric``, or 0 for a single-class group. Applies to the output of ``compute_woe``."""
    return F.when(F.col("has_both_classes"), metric).otherwise(0)


def compute_woe_by_value(
    df: DataFrame, features: Sequence[str], label_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Run ``compute_woe`` with each distinct value treated as a separate level."""
    return compute_woe(materialize(value_counts(df, features, label_col, by)), by)


def information_value(condition: Column) -> Column:
    """Return an aggregate that sums ``iv_part`` over the levels matching ``condition``."""
    return F.sum(F.when(condition, F.col("iv_part")).otherwise(0.0))


def compute_feature_iv(woe_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_levels`` and ``iv`` over each feature's non-null values from ``compute_woe_by_value`` output."""
    is_level = F.col("category").isNotNull()
    return woe_df.groupBy(*by, "feature").agg(
        F.count_if(is_level).alias("n_levels"), information_value(is_level).alias("iv")
    )


def _cut_points() -> Column:
    """Return an aggregate that collects a continuous feature's sorted cut points, or null if it is categorical."""
    return F.when(F.bool_or("is_bin"), F.sort_array(F.collect_list("upper_cut")))


def rank_features(woe_df: DataFrame, by: Sequence[str], top_n: int) -> DataFrame:
    """Return each group's ``top_n`` features by the Information Value of their dummy variables.

    Baseline levels have no variable and do not contribute. The sort key is rounded so that floating-point
    summation order does not affect ties, which are broken by feature name.
    """
    is_variable = F.col("variable_name").isNotNull()
    feature_stats = woe_df.groupBy(*by, "feature").agg(
        F.count_if(is_variable).alias("n_variables"),
        information_value(is_variable).alias("iv"),
        _cut_points().alias("cut_points"),
    )
    candidates = feature_stats.filter(F.col("n_variables") > 0).withColumn(
        "strength", iv_strength(F.col("iv"))
    )
    return get_top_n_per_group(
        candidates, by, [F.round("iv", 13).desc(), "feature"], top_n
    )


def screen_features(
    df: DataFrame, target_col: str, positive_value: object, features: Sequence[str]
) -> DataFrame:
    """Infer types, bin and rate the ``features`` of any flat table by Information Value over all levels.

    Rows where ``target_col`` equals ``positive_value`` are positive; all other rows with a target are negative.
    """
    require_columns(df, [target_col, *features])
    labelled_df = with_binary_label(df, target_col, positive_value, "_is_positive")
    level_no = F.col("level_no")
    woe_df = compute_woe(fit_levels(labelled_df, features, "_is_positive"))
    by_feature = add_feature_placeholders(woe_df, features).groupBy("feature")
    return by_feature.agg(
        _cut_points().alias("cut_points"),
        F.count(level_no).alias("n_levels"),
        information_value(level_no >= 0).alias("iv"),
        information_value(level_no > 0).alias("iv_without_baseline"),
    ).withColumn("strength", iv_strength(F.col("iv")))
