"""Model evaluation: AUC with tuned thresholds, approximate AUC, and two-stage vs. single-model comparison."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segscore.operators.histogram import sum_counts
from segscore.operators.keys import join_group_stats, join_null_safe, compute_salt
from segscore.operators.ordered import CUMULATIVE_FRAME
from segscore.operators.ranking import auc, aggregate_by_score
from segscore.operators.thresholds import (
    BEST_F1,
    CONFUSION_COLUMNS,
    METRICS,
    count_by_threshold,
    tune_grid_thresholds,
)
from segscore.operators.tree import HIGH, LOW
from segscore.session import materialize

# Scope of the single model, which covers both segments.
ALL = "All"
TWO_STAGE = "Two-Stage"
SINGLE_MODEL = "Single Model"
AUC_CELLS = 2048


def evaluate(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the threshold, confusion counts, metrics, row counts and exact AUC per group and threshold type."""
    return join_null_safe(
        tune_grid_thresholds(count_by_threshold(scores, by), by), auc(scores, by), by
    )


def approximate_auc(
    scores: DataFrame, by: Sequence[str], max_error: float
) -> DataFrame:
    """Return ``n_rows``, ``n_positive`` and an ``auc`` accurate to within ``max_error`` for each group.

    Scores must be probabilities. They are counted in a fixed number of buckets, so the shuffle does not grow
    with the number of scores. Only pairs in the same bucket can be misranked, which bounds the error. Groups
    whose scores are so concentrated that the bound exceeds ``max_error`` fall back to the exact AUC.
    """
    positives = F.col("n_positive").cast("double")
    negatives = F.col("n_rows") - F.col("n_positive")
    cumulative_window = (
        Window.partitionBy(*by).orderBy("cell").rowsBetween(*CUMULATIVE_FRAME)
    )
    n_pairs = F.sum(positives) * F.sum(negatives)
    n_ambiguous_pairs = F.sum(
        F.when(F.col("is_mixed"), positives * negatives).otherwise(0)
    )
    estimates = materialize(
        scores.groupBy(*by, F.floor(F.col("score") * AUC_CELLS).alias("cell"))
        .agg(*sum_counts(), (F.min("score") < F.max("score")).alias("is_mixed"))
        .withColumn(
            "wins",
            positives * (F.sum(negatives).over(cumulative_window) - negatives / 2),
        )
        .groupBy(*by)
        .agg(
            *sum_counts(),
            F.try_divide(F.sum("wins"), n_pairs).alias("auc"),
            (n_ambiguous_pairs / 2 > max_error * n_pairs).alias("is_crowded"),
        )
    )
    fallback_groups = estimates.filter("is_crowded").select(*by, "is_crowded")
    valid_estimates = estimates.filter(~F.col("is_crowded")).drop("is_crowded")
    if fallback_groups.isEmpty():
        return valid_estimates
    flagged_scores = join_group_stats(
        aggregate_by_score(scores, by), fallback_groups, by, compute_salt("score")
    )
    return valid_estimates.unionByName(
        auc(flagged_scores.filter("is_crowded"), by).drop("mean_score")
    )


def compare_approaches(scores: DataFrame) -> DataFrame:
    """Evaluate scores by ``scope``: the segment name for a segment model, or All for the single model."""
    return build_comparison(evaluate(scores, ["scope"]))


def build_comparison(metrics_df: DataFrame) -> DataFrame:
    """Build the ``compare_approaches`` table from the per-scope output of ``evaluate``."""
    return metrics_df.select(
        "scope",
        "threshold_type",
        F.when(F.col("scope") == ALL, SINGLE_MODEL)
        .otherwise(TWO_STAGE)
        .alias("approach"),
        "threshold",
        "n_rows",
        (F.col("n_positive") / F.col("n_rows")).alias("positive_rate"),
        "auc",
        *METRICS,
        *CONFUSION_COLUMNS,
    )


def get_scope_metric(scope: str, metric: str) -> Column:
    """Return an aggregate that selects a scope's metric at its best-F1 threshold from a comparison table."""
    return F.max(
        F.when(
            (F.col("scope") == scope) & (F.col("threshold_type") == BEST_F1),
            F.col(metric),
        )
    )


def recommend_approach(comparison: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return a one-row recommendation: two-stage only if its mean AUC and mean best F1 are both higher."""
    means = [
        (get_scope_metric(HIGH, name) + get_scope_metric(LOW, name)) / 2
        for name in ("auc", "f1_score")
    ]
    summary = comparison.agg(
        means[0].alias("two_stage_auc"),
        means[1].alias("two_stage_f1"),
        get_scope_metric(ALL, "auc").alias("single_auc"),
        get_scope_metric(ALL, "f1_score").alias("single_f1"),
        *extra_aggs,
    )
    is_two_stage_better = (F.col("two_stage_auc") > F.col("single_auc")) & (
        F.col("two_stage_f1") > F.col("single_f1")
    )
    return summary.withColumn(
        "recommended", F.when(is_two_stage_better, TWO_STAGE).otherwise(SINGLE_MODEL)
    )
