"""End-to-end training pipeline, from raw enrolments to a saved model."""

from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segscore.operators.binning import BinLimits
from segscore.operators.codebook import Codebook
from segscore.operators.evaluation import build_comparison
from segscore.operators.logistic import count_patterns
from segscore.operators.ranking import as_scores, aggregate_by_score
from segscore.operators.thresholds import CONFUSION_COLUMNS
from segscore.operators.tree_growth import TreeLimits
from segscore.operators.two_stage import TrainingResult, fit_two_stage
from segscore.plans import BY_SEGMENT, job
from segscore.plans.counselling import compute_segment_stats
from segscore.plans.encoding import write_encoding
from segscore.plans.information import select_warning_indicators, write_information
from segscore.plans.preparation import (
    RAW_COLUMNS,
    CleanedData,
    clean_enrolments,
    write_cleaned,
)
from segscore.plans.regression import write_evaluation, write_fit, write_single_model
from segscore.plans.report import collect_findings, write_report
from segscore.plans.segmentation import write_segments
from segscore.session import run_concurrently
from segscore.sources import students
from segscore.sources.model_store import build_input_table, load_model, save_model
from segscore.sources.output import Output, PartitionedTable, Version
from segscore.sources.runs import StagedRun
from segscore.sources.students import FEATURES, KEY, LABEL, SCORING_FILLS
from segscore.sources.tables import read_table, require_columns, require_table_path

# Publish the model last so that a failure in any stage leaves the previous model in use.
_LAST_STAGE = "model"


@job
def train_full_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    resume: bool = True,
    unlabelled: str = "fill",
    max_depth: int = TreeLimits.max_depth,
    max_bins: int = BinLimits.max_bins,
    min_rows: int = TreeLimits.min_leaf_rows,
) -> DataFrame:
    """Run every training stage and return the comparison of the two approaches.

    Each stage writes to a subdirectory of ``output``; scoring loads from ``model``. Stages read only
    persisted upstream output, so rerunning after a failure resumes from the last completed stage.
    ``min_rows`` is the minimum row count per tree leaf or bin.
    """
    raw_df = read_table(spark, data_dir, "enrolments")
    require_columns(raw_df, RAW_COLUMNS)
    tree_limits = TreeLimits(max_depth, min_rows)
    bin_limits = BinLimits(max_bins, min_rows)
    settings = {"unlabelled": unlabelled, **asdict(tree_limits), **asdict(bin_limits)}
    run = StagedRun(
        Output(spark, output),
        require_table_path(spark, data_dir, "enrolments"),
        settings,
        _LAST_STAGE,
        resume,
    )

    cleaning = run.stage(
        "cleaning", partial(write_cleaned, raw_df, unlabelled=unlabelled)
    )
    cleaned = CleanedData(
        *map(cleaning.read, ("cleaned", "value_counts", "label_counts"))
    )
    segments = run.stage(
        "segmentation", partial(write_segments, cleaned, limits=tree_limits)
    )
    encoding = run.stage(
        "encoding", partial(_write_variables, segments.read("segmented"), bin_limits)
    )
    matrix_df, patterns_df, levels_df = map(
        encoding.read, ("matrix", "patterns", "rules")
    )
    codebook = Codebook.from_levels(levels_df, FEATURES, "segment")
    regression, single_model, information = run_concurrently(
        spark,
        lambda: run.stage("regression", partial(write_fit, patterns_df, codebook)),
        lambda: run.stage(
            "single_model",
            partial(write_single_model, matrix_df, patterns_df, codebook),
        ),
        lambda: run.stage("information", partial(write_information, levels_df)),
    )
    metrics_df = regression.read("tuned_metrics")

    def run_evaluation() -> Version:
        return run.stage(
            "evaluation",
            partial(write_evaluation, regression.read("scores"), metrics_df),
        )

    def compare_and_report() -> Version:
        all_metrics_df = metrics_df.unionByName(
            single_model.read("tuned_metrics")
        ).withColumnRenamed("segment", "scope")
        comparison_version = run.stage(
            "comparison",
            lambda out: out.write(comparison=build_comparison(all_metrics_df)),
        )
        run.stage(
            "report",
            partial(
                _write_findings, segments, information, regression, comparison_version
            ),
        )
        return comparison_version

    evaluation, comparison = run_concurrently(spark, run_evaluation, compare_and_report)
    run.stage(
        _LAST_STAGE, partial(_write_model, segments, encoding, regression, evaluation)
    )
    return comparison.read("comparison").drop(*CONFUSION_COLUMNS)


def _write_variables(segmented: DataFrame, limits: BinLimits, out: Version) -> None:
    write_encoding(segmented, KEY, out, limits)
    out.write(patterns=count_patterns(out.read("matrix"), LABEL, BY_SEGMENT))


def _write_model(
    segments: Version,
    encoding: Version,
    regression: Version,
    evaluation: Version,
    out: Version,
) -> None:
    out.write(
        model_nodes=segments.read("model_nodes"),
        feature_types=segments.read("feature_types"),
        model_bins=regression.read("model_bins"),
        categories=encoding.read("rules")
        .dropna(subset=["category"])
        .select("segment", "feature", "category"),
        model_weights=regression.read("model_weights"),
        model_thresholds=evaluation.read("model_thresholds"),
        model_inputs=build_input_table(out.spark, FEATURES, SCORING_FILLS),
    )
    # Verify that scoring can load the new model before it replaces the current one.
    load_model(out.spark, out.path)


def _write_findings(
    segments: Version,
    information: Version,
    regression: Version,
    comparison: Version,
    out: Version,
) -> None:
    findings = collect_findings(
        compute_segment_stats(segments.read("segmented")),
        select_warning_indicators(information.read("feature_summary")),
        regression.read("coefficients"),
        comparison.read("comparison"),
        segments.read("split_summary"),
    )
    write_report(findings, out)


def fit_completion_model(cleaned: CleanedData) -> TrainingResult:
    """Fit the two-stage course completion model without writing per-stage tables."""
    return fit_two_stage(
        cleaned.rows,
        FEATURES,
        LABEL,
        SCORING_FILLS,
        cleaned.counts,
        cleaned.label_counts,
    )


@job
def train_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Train only the scoring model, publish it to ``model_dir`` and return its decision thresholds."""
    model, _ = fit_completion_model(clean_enrolments(spark, data_dir))
    return save_model(spark, model, model_dir).read("model_thresholds")


@job
def train_then_score(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train, save and reload a model, then use it to score the training rows and applicants.

    Raises without publishing scores unless the reloaded model reproduces the training probabilities exactly.
    """
    store = Output(spark, output)
    cleaned = clean_enrolments(spark, data_dir)
    training = fit_completion_model(cleaned)
    reloaded_model = students.stored_model(
        spark, save_model(spark, training.model, store.child("model").path).path
    )

    applicants_df = students.read_distinct_applicants(spark, data_dir).withColumn(
        "origin", F.lit("applicants")
    )
    input_df = cleaned.rows.withColumn("origin", F.lit("enrolments")).unionByName(
        applicants_df, allowMissingColumns=True
    )
    scored_df = reloaded_model.predict(input_df).withColumn(
        "threshold", reloaded_model.threshold()
    )
    columns = [
        "origin",
        KEY,
        "segment",
        "dt_proba",
        "lr_proba",
        "threshold",
        "prediction",
    ]
    with store.child("scoring").new_version() as out:
        out.write(
            scores=PartitionedTable(scored_df.select(*columns, LABEL), ["origin"])
        )
        _require_same_scores(
            out.read("scores").filter(F.col("origin") == "enrolments"), training.scores
        )
    return out.read("scores").select(*columns)


def _require_same_scores(rescored_df: DataFrame, training_scores_df: DataFrame) -> None:
    actual_df = aggregate_by_score(
        as_scores(rescored_df, "lr_proba", LABEL), BY_SEGMENT
    )
    n_mismatches = (
        aggregate_by_score(training_scores_df, BY_SEGMENT).exceptAll(actual_df).count()
    )
    if n_mismatches:
        raise RuntimeError(
            f"The saved model does not reproduce {n_mismatches:,} training probabilities."
        )
