"""Column definitions, readers and row filters for the school's tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segscore.operators.cleaning import encode_label
from segscore.operators.tree import SEGMENTS
from segscore.operators.two_stage import TwoStageModel
from segscore.sources.model_store import load_model
from segscore.sources.schemas import FEATURE_TYPES
from segscore.sources.tables import (
    find_first_table_name,
    read_columns,
    read_table,
    require_columns,
)

FEATURES = tuple(FEATURE_TYPES)
TEXT_FEATURES = tuple(name for name in FEATURES if FEATURE_TYPES[name] == "string")
NUMERIC_FEATURES = tuple(name for name in FEATURES if name not in TEXT_FEATURES)
# The other two numeric features are categorical codes.
CONTINUOUS_FEATURES = ("credit", "age", "annual_income")

KEY = "enrolment_id"
STATUS = "service_status"
LABEL = "completed"
# Terminal course statuses and their labels.
OUTCOMES = {"Complete": 1, "Quit": 0}
# An identifier, plus time columns that would cause overfitting to past periods or target leakage.
NON_FEATURE_COLUMNS = (
    "cust_id",
    "service_start_date",
    "weeks_with_service",
    "start_year",
    "start_month",
)
# Defaults imputed at scoring time when an applicant left these fields blank.
SCORING_FILLS = {"payment_method": "Other", "gender": "F"}

# Maps the operators' generic column names to the school's domain terms.
_DOMAIN_COLUMN_NAMES = {
    "n_positive": "n_completed",
    "n_negative": "n_quit",
    "share_positive": "share_completed",
    "share_negative": "share_quit",
    "positive_rate": "completion_rate",
    "negatives_reached": "quitters_reached",
    "min_score": "min_proba",
    "max_score": "max_proba",
    "mean_score": "mean_proba",
}


def with_domain_column_names(df: DataFrame) -> DataFrame:
    """Rename an operator's generic columns to domain terms, e.g. positive/negative to completed/quit."""
    return df.toDF(*[_DOMAIN_COLUMN_NAMES.get(name, name) for name in df.columns])


def with_label(df: DataFrame) -> DataFrame:
    """Add the ``completed`` label, which is null unless the status exactly matches one of ``OUTCOMES``."""
    require_columns(df, [STATUS])
    return df.withColumn(LABEL, encode_label(F.col(STATUS), OUTCOMES))


def filter_known_outcomes(df: DataFrame) -> DataFrame:
    """Keep only students who completed or quit, and add the ``completed`` label."""
    return with_label(df).filter(F.col(STATUS).isin(*OUTCOMES))


def read_labelled_enrolments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the enrolments with a known outcome. Missing values are not imputed."""
    return filter_known_outcomes(read_table(spark, data_dir, "enrolments"))


def read_distinct_applicants(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Read deduplicated applications. Redelivered rows are identical, so they combine map-side before the shuffle."""
    return (
        read_table(spark, data_dir, "applicants")
        .select(KEY, *extra_columns, *FEATURES)
        .distinct()
    )


def filter_valid_rows(df: DataFrame, *probability_columns: str) -> DataFrame:
    """Keep rows with a known segment and label whose ``probability_columns`` are all between 0 and 1."""
    is_valid = F.col("segment").isin(*SEGMENTS) & F.col(LABEL).isin(0, 1)
    for name in probability_columns:
        is_valid &= F.col(name).between(0, 1)
    return df.filter(is_valid)


def read_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cohort already split into High and Low, falling back to the output of ``tree_segmentation``."""
    key_by_table = {"split_cohort": "member_id", "segmented": KEY}
    table_name = find_first_table_name(spark, data_dir, key_by_table)
    df = read_columns(
        spark,
        data_dir,
        table_name,
        [key_by_table[table_name], "segment", LABEL, *FEATURES],
    )
    return filter_valid_rows(df.withColumnRenamed(KEY, "member_id"))


def read_logged_scores(
    spark: SparkSession, data_dir: str, *probability_columns: str
) -> DataFrame:
    """Read the logged predictions that are valid for evaluating ``probability_columns``."""
    return filter_valid_rows(
        read_table(spark, data_dir, "past_scores"), *probability_columns
    )


def stored_model(
    spark: SparkSession, model_dir: str, threshold_dir: str | None = None
) -> TwoStageModel:
    """Load the saved model with the student features and scoring defaults."""
    return load_model(spark, model_dir, FEATURES, SCORING_FILLS, threshold_dir)
