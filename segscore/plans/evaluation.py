"""Evaluate logged predictions against labels: ranking metrics, threshold tuning and model comparison."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segscore.functions.metrics import auc_band
from segscore.operators import ranking, thresholds
from segscore.operators.evaluation import (
    ALL,
    SINGLE_MODEL,
    TWO_STAGE,
    approximate_auc,
    compare_approaches,
    recommend_approach,
    get_scope_metric,
)
from segscore.operators.tree import SEGMENTS
from segscore.plans import BY_SEGMENT, job
from segscore.sources import students
from segscore.sources.output import Output
from segscore.sources.students import LABEL

# Scope for the combined predictions of both segment models.
_POOLED = "Pooled"


def _read_segment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.as_scores(
        students.read_logged_scores(spark, data_dir, "lr_proba"), "lr_proba", LABEL
    )


def read_comparable_scores(
    spark: SparkSession, data_dir: str, name: str, *rivals: tuple[Column | str, str]
) -> DataFrame:
    """Read rows scored by both approaches, exploded to one row per (``name`` value, score column) in ``rivals``."""
    logged_scores = students.read_logged_scores(
        spark, data_dir, "lr_proba", "single_proba"
    )
    score_structs = [
        F.struct(F.lit(value).alias(name), F.col(score_col).alias("score"))
        for value, score_col in rivals
    ]
    return ranking.as_scores(
        logged_scores.select("*", F.inline(F.array(*score_structs))), "score", LABEL
    )


def read_scores_by_approach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each comparable row once per ``approach``, with that approach's score."""
    return read_comparable_scores(
        spark,
        data_dir,
        "approach",
        (TWO_STAGE, "lr_proba"),
        (SINGLE_MODEL, "single_proba"),
    )


def read_scores_by_scope(
    spark: SparkSession, data_dir: str, *more: tuple[str, str]
) -> DataFrame:
    """Read comparable scores by ``scope``: segment model scores per segment, and single model scores as All."""
    return read_comparable_scores(
        spark,
        data_dir,
        "scope",
        (F.col("segment"), "lr_proba"),
        (ALL, "single_proba"),
        *more
    )


@job
def approach_comparison(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare the two segment models with the single model at the default, best-F1 and best-F2 thresholds."""
    comparison = compare_approaches(read_scores_by_scope(spark, data_dir))
    return (
        Output(spark, output)
        .publish(comparison=comparison)
        .read("comparison")
        .drop(*thresholds.CONFUSION_COLUMNS)
    )


@job
def approach_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the two-stage or the single model. Pooled AUC is reported but does not affect the recommendation."""
    comparison = compare_approaches(
        read_scores_by_scope(spark, data_dir, (_POOLED, "lr_proba"))
    )
    return recommend_approach(
        comparison, get_scope_metric(_POOLED, "auc").alias("pooled_auc")
    )


@job
def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC curve for each segment model and the single model, dropping redundant points."""
    return ranking.roc_points(read_scores_by_scope(spark, data_dir), ["scope"])


@job
def auc_by_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact AUC and AUC band of both approaches on the same rows, per segment and overall."""
    scores = read_scores_by_approach(spark, data_dir)
    scope_filters = {segment: F.col("segment") == segment for segment in SEGMENTS} | {
        ALL: F.lit(True)
    }
    auc_df = ranking.auc(scores, ["approach"], scope_filters).withColumn(
        "auc_band", auc_band(F.col("auc"))
    )
    return students.with_domain_column_names(auc_df.drop("mean_score"))


@job
def approx_auc(
    spark: SparkSession, data_dir: str, max_error: float = 0.002
) -> DataFrame:
    """Estimate AUC per market to within ``max_error``, cheaply enough for frequent checks."""
    estimates = approximate_auc(
        _read_segment_scores(spark, data_dir), ["market"], max_error
    )
    return students.with_domain_column_names(estimates).withColumnRenamed(
        "auc", "approx_auc"
    )


@job
def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each segment's confusion counts and metrics at all 80 candidate thresholds."""
    return thresholds.sweep(
        thresholds.count_by_threshold(
            _read_segment_scores(spark, data_dir), BY_SEGMENT
        ),
        BY_SEGMENT,
    )


@job
def confusion_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each segment's full confusion matrix at the default, best-F1 and best-F2 thresholds."""
    tuned = thresholds.tune_grid_thresholds(
        thresholds.count_by_threshold(
            _read_segment_scores(spark, data_dir), BY_SEGMENT
        ),
        BY_SEGMENT,
    )
    return thresholds.build_confusion_table(tuned, BY_SEGMENT, LABEL)


@job
def market_threshold_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune and evaluate decision thresholds per market and segment."""
    group_cols = ["market", "segment"]
    tuned = thresholds.tune_grid_thresholds(
        thresholds.count_by_threshold(
            _read_segment_scores(spark, data_dir), group_cols
        ),
        group_cols,
    )
    return tuned.drop("accuracy", "precision_score", "recall_score")


@job
def best_threshold_all_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all observed scores for the best F1 and F2 thresholds, which the fixed grid can miss."""
    return ranking.find_best_observed_thresholds(
        _read_segment_scores(spark, data_dir), BY_SEGMENT
    )


@job
def score_decile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and actual completion by decile, with cumulative dropout capture from the lowest decile."""
    return students.with_domain_column_names(
        ranking.build_decile_table(_read_segment_scores(spark, data_dir), BY_SEGMENT)
    )
