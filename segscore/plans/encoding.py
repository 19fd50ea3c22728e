"""Feature encoding jobs that convert binned continuous features and categorical features to 0/1 indicators."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segscore.operators.binning import (
    BinLimits,
    cut_point_table,
    find_edges,
    flag_above_median,
)
from segscore.operators.coarse_binning import approximate_bins
from segscore.operators.codebook import Codebook
from segscore.operators.evaluation import ALL
from segscore.operators.histogram import Histogram, value_counts
from segscore.operators.levels import (
    build_bin_levels,
    build_category_levels,
    fit_levels,
)
from segscore.operators.matrix import (
    fit_indicators,
    build_indicator_matrix,
    build_level_matrix,
    with_active_entries,
)
from segscore.plans import BY_SEGMENT, job
from segscore.sources import students
from segscore.sources.output import Output, PartitionedTable, Version
from segscore.sources.students import (
    FEATURES,
    KEY,
    LABEL,
    CONTINUOUS_FEATURES,
    NUMERIC_FEATURES,
)
from segscore.sources.tables import find_first_table_name, read_columns, read_table


@job
def supervised_bin_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the supervised bins for each segment's continuous features, with their counts and rules."""
    counts = value_counts(
        students.read_cohort(spark, data_dir), NUMERIC_FEATURES, LABEL, BY_SEGMENT
    )
    continuous, _ = Histogram.of(counts, BY_SEGMENT).split_by_type()
    bins = build_bin_levels(continuous).withColumnRenamed("level_no", "bin_no")
    return students.with_domain_column_names(bins.drop("is_bin", "variable_name"))


@job
def market_cut_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin credit, age and income per market; small or single-class markets fall back to a median split."""
    df = students.read_labelled_enrolments(spark, data_dir).filter(
        F.col("market").isNotNull()
    )
    histogram = Histogram.of(
        value_counts(df, CONTINUOUS_FEATURES, LABEL, ["market"]), ["market"]
    )
    return cut_point_table(find_edges(histogram), ["market"])


@job
def approx_cut_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate bins for credit, age and income by restricting candidate cut points to a fine grid."""
    bins = approximate_bins(
        students.read_labelled_enrolments(spark, data_dir), CONTINUOUS_FEATURES, LABEL
    )
    return students.with_domain_column_names(bins)


@job
def above_median_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag credit, age and income values at or above the segment median (unsupervised encoding)."""
    flagged_df = flag_above_median(
        students.read_cohort(spark, data_dir),
        "member_id",
        CONTINUOUS_FEATURES,
        BY_SEGMENT,
    )
    return flagged_df.select(
        "member_id",
        "segment",
        *[f"{name}_above_median" for name in CONTINUOUS_FEATURES],
    )


@job
def encoding_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each segment's categories and dummy encoding rules, flagging the dropped baseline categories."""
    counts = value_counts(
        students.read_cohort(spark, data_dir), FEATURES, by=BY_SEGMENT
    )
    _, categorical = Histogram.of(counts, BY_SEGMENT).split_by_type()
    levels = build_category_levels(categorical).filter(F.col("category").isNotNull())
    is_baseline = (F.col("level_no") == 0).alias("is_baseline")
    return levels.select(
        "segment",
        "feature",
        "category",
        "n_rows",
        is_baseline,
        "variable_name",
        "rule_text",
    )


@job
def one_hot_full(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """One-hot encode every category for the tree, and save the indicator list to encode new rows consistently."""
    enrolments = read_table(spark, data_dir, "enrolments")
    indicators = fit_indicators(enrolments, FEATURES)
    matrix = build_indicator_matrix(enrolments, KEY, indicators, FEATURES)
    saved_indicators = (
        Output(spark, output).publish(indicators=matrix.variables).read("indicators")
    )
    return matrix.rows.select(
        KEY,
        F.lit(saved_indicators.count()).alias("n_indicators"),
        "hot_positions",
        F.array(*indicators.continuous)
        .cast("array<bigint>")
        .alias("continuous_values"),
    )


def write_encoding(
    segmented: DataFrame, key: str, out: Version, limits: BinLimits = BinLimits()
) -> None:
    """Write each segment's sparse 0/1 ``matrix``, its ``variables`` and their encoding ``rules``."""
    levels = fit_levels(segmented, FEATURES, LABEL, BY_SEGMENT, limits)
    matrix = build_level_matrix(segmented, key, levels, FEATURES, "segment")
    out.write(
        matrix=PartitionedTable(
            matrix.rows.select(key, "segment", LABEL, "hot_positions"), BY_SEGMENT
        ),
        variables=matrix.variables,
        rules=levels,
    )


@job
def transform_groups(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Encode each segment with its own bins and categories, and list each row's active variable names.

    ``data_dir`` must contain a split cohort or the output of ``tree_segmentation``.
    """
    cohort = students.read_cohort(spark, data_dir)
    with Output(spark, output).new_version() as out:
        write_encoding(cohort, "member_id", out)
    result_df = with_active_entries(
        out.read("matrix"),
        "member_id",
        out.read("variables"),
        "segment",
        "variable_names",
    )
    return result_df.drop("hot_positions")


def _is_encoded_input(spark: SparkSession, data_dir: str) -> bool:
    return (
        find_first_table_name(spark, data_dir, ["split_cohort", "segmented", "matrix"])
        == "matrix"
    )


def get_cohort_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each segment's bins and categories from ``transform_groups`` output, or fit them on the cohort."""
    if _is_encoded_input(spark, data_dir):
        return read_table(spark, data_dir, "rules")
    return fit_levels(
        students.read_cohort(spark, data_dir), FEATURES, LABEL, BY_SEGMENT
    )


def get_encoded_cohort(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Codebook]:
    """Return the cohort's sparse 0/1 matrix and its codebook, based on ``get_cohort_levels``."""
    codebook = Codebook.from_levels(
        get_cohort_levels(spark, data_dir), FEATURES, "segment"
    )
    columns = ["member_id", "segment", LABEL, "hot_positions"]
    if _is_encoded_input(spark, data_dir):
        return read_columns(spark, data_dir, "matrix", columns), codebook
    return (
        codebook.encode(students.read_cohort(spark, data_dir)).select(*columns),
        codebook,
    )


def write_stacked_matrix(
    matrix: DataFrame, codebook: Codebook, out: Version
) -> Codebook:
    """Write both segments as one ``stacked_matrix`` with shared ``stacked_variables``; return the merged codebook."""
    stacked_df, merged_codebook = codebook.stack(matrix, ALL)
    out.write(
        stacked_matrix=stacked_df,
        stacked_variables=merged_codebook.variable_table(matrix.sparkSession),
    )
    return merged_codebook


@job
def single_model_matrix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Align both segments' 0/1 variables to one sorted list and stack their rows for the single model."""
    with Output(spark, output).new_version() as out:
        merged_codebook = write_stacked_matrix(
            *get_encoded_cohort(spark, data_dir), out
        )
    return out.read("stacked_matrix").select(
        "member_id", LABEL, merged_codebook.flags().alias("flags")
    )
