"""Fit logistic regressions per segment, per market and globally."""

import json
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segscore.kernels.newton_steps import STEP_TOLERANCE
from segscore.operators.codebook import Codebook
from segscore.operators.evaluation import ALL, evaluate
from segscore.operators.logistic import (
    Regressions,
    count_patterns,
    fit_groups,
    fit_many_groups,
    fit_regressions,
)
from segscore.operators.ranking import roc_points
from segscore.operators.thresholds import CONFUSION_COLUMNS, DEFAULT, METRICS
from segscore.plans import BY_SEGMENT, job
from segscore.plans.encoding import get_encoded_cohort, write_stacked_matrix
from segscore.session import materialize, run_concurrently
from segscore.sources import students
from segscore.sources.model_store import build_regression_tables, save_model
from segscore.sources.output import Output, Version
from segscore.sources.students import FEATURES, KEY, LABEL

FIT_SETTINGS = {
    "penalty": "half the sum of squared coefficients",
    "intercept_is_penalised": False,
    "variables_are_rescaled": False,
    "step_tolerance": STEP_TOLERANCE,
}


def write_fit(patterns: DataFrame, codebook: Codebook, out: Version) -> None:
    """Fit and write the segment models, with ``coefficients``, training ``scores`` and ``fit_metrics`` (threshold 0.5).

    ``tuned_metrics`` also includes the metrics at the best thresholds, so downstream stages need not re-rank scores.
    """
    spark = out.spark
    regressions = fit_regressions(patterns, codebook)
    scores = materialize(regressions.fitted_scores(patterns).drop("hot_positions"))
    metrics = materialize(evaluate(scores, BY_SEGMENT))
    out.write(
        coefficients=regressions.coefficient_table(spark).orderBy(
            F.abs("coefficient").desc()
        ),
        scores=scores,
        fit_metrics=metrics.filter(F.col("threshold_type") == DEFAULT),
        tuned_metrics=metrics,
        **build_regression_tables(spark, regressions),
    )
    out.write_text("fit_settings.json", json.dumps(FIT_SETTINGS))


@job
def group_logistic_fit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save one L2-regularised logistic regression per segment, and return the coefficients.

    ``data_dir`` contains a segmented cohort, or the output of ``tree_segmentation`` or ``transform_groups``.
    """
    matrix, codebook = get_encoded_cohort(spark, data_dir)
    with Output(spark, output).new_version() as out:
        write_fit(count_patterns(matrix, LABEL, BY_SEGMENT), codebook, out)
    return out.read("coefficients")


def write_evaluation(scores: DataFrame, metrics: DataFrame, out: Version) -> None:
    """Write each segment's ``evaluation``, the ``model_thresholds`` used for scoring, and ``roc_points``."""
    threshold_cols = ["segment", "threshold_type", "threshold"]
    evaluation = students.with_domain_column_names(metrics)
    out.write(
        evaluation=evaluation.select(
            *threshold_cols,
            "n_rows",
            "n_completed",
            "auc",
            *METRICS,
            *CONFUSION_COLUMNS,
        ),
        model_thresholds=evaluation.select(*threshold_cols),
        roc_points=roc_points(scores, BY_SEGMENT),
    )


@job
def evaluate_group_models(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Evaluate each segment's regression on its training data and tune the thresholds used for scoring."""
    matrix, codebook = get_encoded_cohort(spark, data_dir)
    patterns = count_patterns(matrix, LABEL, BY_SEGMENT)
    scores = materialize(
        fit_regressions(patterns, codebook)
        .fitted_scores(patterns)
        .drop("hot_positions")
    )
    with Output(spark, output).new_version() as out:
        write_evaluation(scores, materialize(evaluate(scores, BY_SEGMENT)), out)
    return out.read("evaluation")


def write_single_model(
    matrix: DataFrame, patterns: DataFrame, codebook: Codebook, out: Version
) -> None:
    """Write the segments' stacked design matrix and a single regression fitted on the stacked ``patterns``."""
    stacked_patterns, merged_codebook = codebook.stack(patterns, ALL)
    run_concurrently(
        out.spark,
        lambda: write_fit(materialize(stacked_patterns), merged_codebook, out),
        lambda: write_stacked_matrix(matrix, codebook, out),
    )


@job
def single_model_fit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit one regression on both segments' stacked variables, as a baseline for the two-stage model."""
    matrix, codebook = get_encoded_cohort(spark, data_dir)
    with Output(spark, output).new_version() as out:
        write_single_model(
            matrix, count_patterns(matrix, LABEL, BY_SEGMENT), codebook, out
        )
    return out.read("coefficients").drop("segment")


def with_single_segment(rows: DataFrame) -> DataFrame:
    """Assign every row to the All segment, for an unsegmented model."""
    return rows.withColumn("segment", F.lit(ALL))


@job
def global_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one unsegmented regression, with bins learned on all labelled students."""
    train_df = with_single_segment(students.read_labelled_enrolments(spark, data_dir))
    regressions, _ = fit_groups(train_df, FEATURES, LABEL, "segment")
    return regressions.coefficient_table(spark).drop("segment", "direction")


@job
def market_logistic_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a separate encoding and regression per market, in shared passes over the data."""
    train_df = students.read_labelled_enrolments(spark, data_dir).filter(
        F.col("market").isNotNull()
    )
    feature_cols = [name for name in FEATURES if name != "market"]
    return fit_many_groups(train_df, KEY, feature_cols, LABEL, "market")


@job
def refit_stored_weights(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Refit only the regressions on current labels, and save them with the stored tree and cut points."""
    stored_model = students.stored_model(spark, model_dir or data_dir)
    patterns = count_patterns(
        stored_model.encode(students.read_labelled_enrolments(spark, data_dir)),
        LABEL,
        BY_SEGMENT,
    )
    refitted = fit_regressions(patterns, stored_model.regressions.codebook)
    # Keep the stored weights for any segment that is missing a class in the current data.
    weights = stored_model.regressions.weights | {
        segment: refitted.weights[segment] for segment in refitted.fitted_groups
    }
    save_model(
        spark,
        replace(stored_model, regressions=Regressions(refitted.codebook, weights)),
        output,
    )

    join_keys = ["segment", "variable_name"]
    stored_coefficients = stored_model.regressions.weight_table(spark).select(
        *join_keys, F.col("coefficient").alias("stored_coefficient")
    )
    return (
        refitted.coefficient_table(spark)
        .drop("direction")
        .join(stored_coefficients, join_keys)
    )
