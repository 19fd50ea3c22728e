"""Column profiling: missing values, distinct counts and the feature types inferred for training."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DatetimeType, NumericType

from segscore.functions.constants import constant
from segscore.functions.features import (
    MIN_CONTINUOUS_VALUES,
    category_text,
    feature_value,
    named,
)
from segscore.functions.sql_text import value_type
from segscore.operators.histogram import value_counts, add_feature_placeholders
from segscore.sources.tables import local_table

CONTINUOUS = "continuous"
CATEGORICAL = "categorical"
# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
SKETCH_BITS = 14
# A KLL sketch of this size estimates the median within 0.02% rank error at 99% confidence.
QUANTILE_SKETCH_SIZE = 16_384
# Number of groups in the first stage of merging the per-task sketches.
N_MERGE_GROUPS = 128


def count_missing_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count and percentage of missing values for each column that has any."""
    missing_counts = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count_if(feature_value(df.schema[name]).isNull()).alias("n_missing"),
        )
        for name in columns
    ]
    return (
        df.agg(F.count("*").alias("n_rows"), F.array(*missing_counts).alias("counts"))
        .select("n_rows", F.inline("counts"))
        .filter(F.col("n_missing") > 0)
        .select(
            "column_name",
            "n_missing",
            (100 * F.col("n_missing") / F.col("n_rows")).alias("pct_missing"),
        )
    )


def feature_types(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each feature's exact ``n_distinct`` and its ``feature_type`` from ``value_counts`` output."""
    is_continuous = F.count("number") >= MIN_CONTINUOUS_VALUES
    return counts_df.groupBy(*by, "feature").agg(
        F.count("category").alias("n_distinct"),
        F.when(is_continuous, CONTINUOUS).otherwise(CATEGORICAL).alias("feature_type"),
    )


def get_continuous_features(counts_df: DataFrame, features: Sequence[str]) -> list[str]:
    """Return the continuous ``features`` in input order, based on ungrouped ``value_counts`` output."""
    continuous = {
        row.feature
        for row in feature_types(counts_df).collect()
        if row.feature_type == CONTINUOUS
    }
    return [name for name in features if name in continuous]


def describe_columns(df: DataFrame) -> DataFrame:
    """Return each column's ordinal position, data kind, exact distinct count and feature type."""
    metadata = {
        field.name: {
            "column_no": column_no,
            "data_kind": _classify_data_type(field.dataType),
        }
        for column_no, field in enumerate(df.schema, start=1)
    }
    entry = constant(
        metadata, "map<string, struct<column_no: int, data_kind: string>>"
    )[F.col("feature")]
    return feature_types(
        add_feature_placeholders(value_counts(df, df.columns), df.columns)
    ).select(
        F.col("feature").alias("column_name"),
        entry["column_no"].alias("column_no"),
        entry["data_kind"].alias("data_kind"),
        "n_distinct",
        "feature_type",
    )


def _classify_data_type(data_type: DataType) -> str:
    if isinstance(data_type, NumericType):
        return "numeric"
    return "date" if isinstance(data_type, DatetimeType) else "text"


def sketch_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate distinct counts and medians of numeric columns using fixed-size sketches.

    ``few_values`` determines the feature type, so it must be exact. Columns whose estimate is below twice
    the cardinality threshold are recounted exactly, which is cheap at such low cardinality.
    """
    estimates = dict(zip(columns, _compute_sketch_estimates(df, columns).first()))
    n_distinct = {name: estimate.n_distinct for name, estimate in estimates.items()}
    low_cardinality_cols = [
        name for name in columns if n_distinct[name] < 2 * MIN_CONTINUOUS_VALUES
    ]
    if low_cardinality_cols:
        exact_counts = feature_types(value_counts(df, low_cardinality_cols)).collect()
        n_distinct |= {row.feature: row.n_distinct for row in exact_counts}
    return local_table(
        df.sparkSession,
        [
            (
                name,
                estimate.n_values,
                n_distinct[name],
                n_distinct[name] < MIN_CONTINUOUS_VALUES,
                estimate.median,
            )
            for name, estimate in estimates.items()
        ],
        "column_name string, n_values bigint, approx_distinct bigint, few_values boolean, approx_median double",
    )


def _compute_sketch_estimates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row with a struct per column. Sketches merge in two stages so no task receives them all."""
    sketches, estimates = [], []
    for i, name in enumerate(columns):
        field = df.schema[name]
        value = feature_value(field)
        hashable = category_text(field) if value_type(field) == "double" else value
        sketches += [
            F.count(value).alias(f"count_{i}"),
            F.hll_sketch_agg(hashable, SKETCH_BITS).alias(f"distinct_{i}"),
            F.kll_sketch_agg_double(value.cast("double"), QUANTILE_SKETCH_SIZE).alias(
                f"quantiles_{i}"
            ),
        ]
        n_values = F.zeroifnull(F.sum(f"count_{i}"))
        quantiles = F.kll_merge_agg_double(f"quantiles_{i}", QUANTILE_SKETCH_SIZE)
        estimates.append(
            F.struct(
                n_values.alias("n_values"),
                F.hll_sketch_estimate(F.hll_union_agg(f"distinct_{i}")).alias(
                    "n_distinct"
                ),
                F.when(
                    n_values > 0,
                    F.kll_sketch_get_quantile_double(quantiles, F.lit(0.5)),
                ).alias("median"),
            )
        )
    salted_df = df.select(*map(named, columns)).withColumn(
        "_merger", F.spark_partition_id() % N_MERGE_GROUPS
    )
    return salted_df.groupBy("_merger").agg(*sketches).agg(*estimates)
