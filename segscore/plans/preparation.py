"""Profile and clean the raw training table."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segscore.operators.cleaning import (
    Cleaner,
    drop_columns_strict,
    fill_value_table,
    fit_cleaner,
)
from segscore.operators.histogram import value_counts
from segscore.operators.keys import with_grand_totals
from segscore.operators.profiling import (
    describe_columns,
    feature_types,
    count_missing_values,
    sketch_columns,
)
from segscore.plans import job
from segscore.sources import students
from segscore.sources.output import Output, Version
from segscore.sources.students import (
    FEATURES,
    KEY,
    LABEL,
    NON_FEATURE_COLUMNS,
    NUMERIC_FEATURES,
    STATUS,
)
from segscore.sources.tables import (
    find_first_table_name,
    read_columns,
    read_table,
    require_columns,
)

log = logging.getLogger(__name__)

RAW_COLUMNS = (KEY, *NON_FEATURE_COLUMNS, STATUS, *FEATURES)


@job
def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that need imputation: null features and statuses that do not map to a label."""
    labelled_df = students.with_label(read_table(spark, data_dir, "enrolments"))
    return count_missing_values(
        labelled_df.withColumn(STATUS, F.col(LABEL)), [*FEATURES, STATUS]
    )


@job
def column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw columns with their exact distinct counts and their roles in training."""
    column_name = F.col("column_name")
    role = F.when(column_name == STATUS, "target").when(
        column_name.isin(*NON_FEATURE_COLUMNS), "dropped"
    )
    profile_df = describe_columns(read_table(spark, data_dir, "enrolments").drop(KEY))
    return profile_df.withColumn(
        "column_role", role.otherwise(F.col("feature_type"))
    ).drop("feature_type")


@job
def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the numeric columns' distinct counts and medians without shuffling their values."""
    enrolments = read_table(spark, data_dir, "enrolments")
    return sketch_columns(
        enrolments, ["cust_id", "weeks_with_service", *NUMERIC_FEATURES]
    )


@job
def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each raw status with its label, row count and share, to show class imbalance."""
    labelled_df = students.with_label(read_table(spark, data_dir, "enrolments"))
    labelled_count = F.when(F.col(LABEL).isNotNull(), F.col("n_rows"))
    counts = labelled_df.groupBy(STATUS, LABEL).agg(F.count("*").alias("n_rows"))
    return with_grand_totals(
        counts, n_all=F.sum("n_rows"), n_labelled=F.sum(labelled_count)
    ).select(
        STATUS,
        LABEL,
        "n_rows",
        F.try_divide("n_rows", "n_all").alias("share_of_all"),
        F.try_divide(labelled_count, "n_labelled").alias("share_of_labelled"),
    )


@job
def imputation_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's exact median or mode, so that other datasets can be imputed consistently."""
    return fill_value_table(read_table(spark, data_dir, "enrolments"), FEATURES)


@job
def segment_feature_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer feature types per segment; a numeric code may be continuous in one and categorical in the other."""
    return feature_types(
        value_counts(students.read_cohort(spark, data_dir), FEATURES, by=["segment"]),
        ["segment"],
    )


class CleanedData(NamedTuple):
    """Imputed training ``rows``, with their feature value ``counts`` and ``label_counts``."""

    rows: DataFrame
    counts: DataFrame
    label_counts: DataFrame


def _count_labels(cleaner: Cleaner) -> DataFrame:
    status_counts = cleaner.fill_label(students.with_label(cleaner.counted(STATUS)))
    return status_counts.select(STATUS, LABEL, "label_filled", "n_rows").repartition(1)


def clean(raw: DataFrame) -> CleanedData:
    """Select the key, label and features, imputing missing values with statistics computed from ``raw``."""
    labelled_df = students.with_label(raw)
    cleaner = fit_cleaner(labelled_df, FEATURES, LABEL, also_count=[STATUS])
    return CleanedData(
        cleaner.apply(labelled_df).select(KEY, LABEL, *FEATURES),
        cleaner.counts,
        _count_labels(cleaner),
    )


def clean_enrolments(spark: SparkSession, data_dir: str) -> CleanedData:
    """Clean ``enrolments`` if it exists in ``data_dir``; otherwise read the ``clean_training_table`` output there."""
    if (
        find_first_table_name(spark, data_dir, ["enrolments", "cleaned"])
        == "enrolments"
    ):
        return clean(read_table(spark, data_dir, "enrolments"))
    cleaned_df = read_columns(spark, data_dir, "cleaned", [KEY, LABEL, *FEATURES])
    return CleanedData(
        cleaned_df,
        read_table(spark, data_dir, "value_counts"),
        read_table(spark, data_dir, "label_counts"),
    )


def write_cleaned(raw: DataFrame, out: Version, unlabelled: str = "fill") -> None:
    """Write the ``cleaned`` rows, their ``value_counts``, the ``fill_values`` and ``label_counts`` by raw status."""
    require_columns(raw, RAW_COLUMNS)
    labelled_df = students.with_label(drop_columns_strict(raw, NON_FEATURE_COLUMNS))
    cleaner = fit_cleaner(labelled_df, FEATURES, LABEL, unlabelled, also_count=[STATUS])
    cleaned_df = cleaner.apply(labelled_df)
    out.write(
        cleaned=cleaned_df.select(KEY, LABEL, "label_filled", *FEATURES),
        label_counts=_count_labels(cleaner),
        value_counts=cleaner.counts,
        fill_values=cleaner.fill_table(raw.sparkSession),
    )
    log.info(
        "Missing values: %s. Fills and label counts are in %s.",
        cleaner.n_missing,
        out.path,
    )


@job
def clean_training_table(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    unlabelled: str = "fill",
) -> DataFrame:
    """Encode the label, drop identifier and target leakage columns, and impute missing values.

    ``unlabelled`` controls how rows without a label are handled: ``fill``, ``drop`` or ``error``.
    """
    with Output(spark, output).new_version() as out:
        write_cleaned(read_table(spark, data_dir, "enrolments"), out, unlabelled)
    return out.read("cleaned")
