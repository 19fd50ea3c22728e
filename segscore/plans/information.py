"""Measure how well features predict completion, using Weight of Evidence (WoE) and Information Value (IV)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segscore.functions.constants import constant
from segscore.functions.metrics import iv_strength
from segscore.operators import information
from segscore.operators.histogram import add_feature_placeholders
from segscore.operators.levels import apply_cuts
from segscore.operators.ranking import auc
from segscore.plans import BY_SEGMENT, job
from segscore.plans.encoding import get_cohort_levels
from segscore.session import materialize
from segscore.sources import students
from segscore.sources.model_store import load_pooled_cuts
from segscore.sources.output import Output, PartitionedTable, Version
from segscore.sources.students import FEATURES, LABEL

N_TOP_FEATURES = 20
N_WARNING_INDICATORS = 5
TIME_COLUMNS = ("weeks_with_service", "start_year", "start_month")
# Business meaning of each feature, shown in the report.
THEMES = {
    "service_type": "course type",
    "credit": "financial stability",
    "age": "stage of life",
    "government": "source of funding",
    "market": "regional background",
    "new_customer": "familiarity with the school",
    "payment_method": "payment habits",
    "gender": "personal circumstances",
    "dependents": "care duties",
    "marital_status": "family situation",
    "classification1": "internal classification",
    "classification2": "internal classification",
    "annual_income": "ability to pay",
}


def _build_variable_details(woe_df: DataFrame) -> DataFrame:
    count_cols = [
        information.zero_if_single_class(F.col(name)).alias(name)
        for name in ("n_positive", "n_negative")
    ]
    details = woe_df.filter(F.col("variable_name").isNotNull()).select(
        "segment",
        "variable_name",
        "feature",
        *count_cols,
        "share_positive",
        "share_negative",
        "woe",
        "iv_part"
    )
    return students.with_domain_column_names(details)


@job
def woe_by_variable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the WoE and IV contribution of each dummy variable, per segment."""
    return _build_variable_details(
        information.compute_woe(get_cohort_levels(spark, data_dir), BY_SEGMENT)
    )


def write_information(levels: DataFrame, out: Version) -> None:
    """Write ``variable_details``, the ``feature_summary`` and each segment's ``top_features``."""
    woe_df = information.compute_woe(levels, BY_SEGMENT)
    summary = materialize(information.rank_features(woe_df, BY_SEGMENT, len(FEATURES)))
    out.write(
        variable_details=_build_variable_details(woe_df),
        feature_summary=summary,
        top_features=PartitionedTable(
            summary.filter(F.col("place") <= N_TOP_FEATURES), BY_SEGMENT
        ),
    )


@job
def information_value_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank each segment's features by the IV of their dummy variables and assign a strength band.

    ``data_dir`` contains a segmented cohort, or the output of ``tree_segmentation`` or ``transform_groups``.
    """
    levels = get_cohort_levels(spark, data_dir)
    with Output(spark, output).new_version() as out:
        write_information(levels, out)
    return out.read("feature_summary").drop("cut_points")


def select_warning_indicators(feature_summary: DataFrame) -> DataFrame:
    """Select the top-ranked features from a feature summary, with their cut points and themes."""
    theme = constant(THEMES, "map<string, string>")[F.col("feature")].alias("theme")
    top_features = feature_summary.filter(F.col("place") <= N_WARNING_INDICATORS)
    return top_features.select(
        "segment", "place", "feature", "iv", "strength", "cut_points", theme
    )


@job
def early_warning_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's top five features by IV, with their cut points and themes."""
    woe_df = information.compute_woe(get_cohort_levels(spark, data_dir), BY_SEGMENT)
    return select_warning_indicators(
        information.rank_features(woe_df, BY_SEGMENT, N_WARNING_INDICATORS)
    )


@job
def iv_all_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen the raw features by IV, both over all levels and excluding the baseline level."""
    labelled_df = students.read_labelled_enrolments(spark, data_dir)
    return information.screen_features(labelled_df, LABEL, 1, FEATURES).drop(
        "cut_points"
    )


@job
def iv_by_year(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute each feature's IV by start year, using the stored cut points so that years are comparable."""
    labelled_df = students.read_labelled_enrolments(spark, data_dir).filter(
        F.col("start_year").isNotNull()
    )
    binned_df = apply_cuts(labelled_df, load_pooled_cuts(spark, model_dir or data_dir))
    woe_df = information.compute_woe_by_value(
        binned_df, FEATURES, LABEL, ["start_year"]
    )
    return information.compute_feature_iv(woe_df, ["start_year"])


@job
def leakage_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure target leakage in the time columns, which are excluded from training for that reason."""
    woe_df = information.compute_woe_by_value(
        students.read_labelled_enrolments(spark, data_dir), TIME_COLUMNS, LABEL
    )
    scores = woe_df.withColumnRenamed("number", "score").filter(
        F.col("score").isNotNull()
    )
    return (
        information.compute_feature_iv(add_feature_placeholders(woe_df, TIME_COLUMNS))
        .withColumn("strength", iv_strength(F.col("iv")))
        .join(auc(scores, ["feature"]).select("feature", "auc"), "feature", "left")
        .withColumnRenamed("feature", "column_name")
    )
