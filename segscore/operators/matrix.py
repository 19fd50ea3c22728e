"""Sparse one-hot encoding of a table, for any number of variables.

If the variables fit in a ``Codebook``, encoding is a projection. Otherwise they stay in a DataFrame
and are looked up with a salted join. Both paths produce the same result.
"""

from collections.abc import Sequence
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from segscore.functions.constants import constant
from segscore.functions.features import BIN_PREFIX, category_text, feature_value
from segscore.operators import codebook
from segscore.operators.histogram import value_counts
from segscore.operators.keys import join_group_stats, join_salted, compute_salt
from segscore.operators.levels import get_cut_points
from segscore.operators.ordered import with_row_number
from segscore.operators.profiling import get_continuous_features
from segscore.session import materialize
from segscore.sources.tables import TooLargeError, collect_bounded, fetch_bounded

INDICATOR_ORDER = ("feature_no", "number", "category")


class EncodedMatrix(NamedTuple):
    """Encoded ``rows`` with ``hot_positions`` and ``variable_names``, plus a ``variables`` lookup by position."""

    rows: DataFrame
    variables: DataFrame


class Indicators(NamedTuple):
    """Decision tree inputs: the ``continuous`` feature names, and ``categories`` with a row per categorical value."""

    continuous: list[str]
    categories: DataFrame


def build_level_matrix(
    df: DataFrame, key: str, levels: DataFrame, features: Sequence[str], by: str
) -> EncodedMatrix:
    """One-hot encode rows using their group's ``fit_levels`` output, dropping baselines. ``key`` must be unique."""
    try:
        return _encode_by_projection(
            df, codebook.Codebook.listing(levels, features, by)
        )
    except TooLargeError:
        cut_entries = F.collect_list(F.struct("feature", "cut_points"))
        cut_points = (
            get_cut_points(levels, [by])
            .groupBy(by)
            .agg(F.map_from_entries(cut_entries).alias("_cuts"))
        )
        joined_df = join_group_stats(df, cut_points, [by], compute_salt(key))
        name_exprs = [
            _variable_name(df.schema[name], F.col("_cuts")[name]) for name in features
        ]
        variables = levels.select(by, "variable_name").dropna().distinct()
        matrix = _encode_by_join(
            joined_df, key, name_exprs, variables, by, ["variable_name"]
        )
        return EncodedMatrix(matrix.rows.drop("_cuts"), matrix.variables)


def with_active_entries(
    df: DataFrame, key: str, entries: DataFrame, by: str, output_col: str
) -> DataFrame:
    """Add the array column ``output_col`` with the entries for each encoded row's active variables.

    ``entries`` must have one row per variable, with its group, its ``position`` and the entry as the last column.
    """
    entry_field = entries.schema[-1]
    entries = entries.select(by, "position", F.col(entry_field.name).alias("_entry"))
    try:
        local_entries = sorted(
            collect_bounded(
                entries, codebook.MAX_LEVELS, "variables", codebook.MAX_LISTED_BYTES
            )
        )
    except TooLargeError:
        exploded_df = df.select(key, by, F.explode("hot_positions").alias("position"))
        matched_df = join_salted(
            exploded_df, entries, [by, "position"], compute_salt(key)
        )
        per_row = matched_df.groupBy(key).agg(
            F.sort_array(F.collect_list(F.struct("position", "_entry"))).alias("_hot")
        )
        return (
            df.join(per_row, key, "left")
            .withColumn(output_col, F.coalesce("_hot._entry", F.array()))
            .drop("_hot")
        )
    lookup = {
        group: [row[-1] for row in rows]
        for group, rows in groupby(local_entries, itemgetter(0))
    }
    group_entries = constant(
        lookup, f"map<string, array<{entry_field.dataType.simpleString()}>>"
    )[F.col(by).cast("string")]
    return df.withColumn(
        output_col,
        F.transform("hot_positions", lambda position: group_entries[position]),
    )


def fit_indicators(df: DataFrame, features: Sequence[str]) -> Indicators:
    """Infer feature types and list every categorical value with its ``n_rows``."""
    counts = materialize(value_counts(df, features))
    continuous = get_continuous_features(counts, features)
    categories = counts.filter(
        F.col("category").isNotNull() & ~F.col("feature").isin(continuous)
    )
    derived_cols = {
        "feature_no": F.array_position(
            constant(features, "array<string>"), F.col("feature")
        ),
        "variable_name": F.concat_ws("_", "feature", "category"),
    }
    return Indicators(
        continuous, categories.withColumns(derived_cols).drop("n_positive")
    )


def build_indicator_matrix(
    df: DataFrame, key: str, indicators: Indicators, features: Sequence[str]
) -> EncodedMatrix:
    """One-hot encode every category without dropping a baseline, ordering positions by feature and then value."""
    by, default_group = "_table", "all"
    categorical = [name for name in features if name not in indicators.continuous]
    single_group_df = df.withColumn(by, F.lit(default_group))
    try:
        categories = indicators.categories.select(*INDICATOR_ORDER, "variable_name")
        local_categories = fetch_bounded(
            categories, codebook.MAX_LEVELS, "indicators", codebook.MAX_LISTED_BYTES
        )
        names = local_categories.sort_by(
            [(name, "ascending") for name in INDICATOR_ORDER]
        )["variable_name"].to_pylist()
        matrix = _encode_by_projection(
            single_group_df,
            codebook.Codebook(categorical, by, {default_group: names}, {}),
        )
    except TooLargeError:
        null_cut_points = F.lit(None).cast("array<double>")
        name_exprs = [
            _variable_name(df.schema[name], null_cut_points) for name in categorical
        ]
        variables = indicators.categories.withColumn(by, F.lit(default_group))
        matrix = _encode_by_join(
            single_group_df, key, name_exprs, variables, by, INDICATOR_ORDER
        )
    return EncodedMatrix(matrix.rows.drop(by), matrix.variables.drop(by))


def _encode_by_projection(df: DataFrame, encoder: codebook.Codebook) -> EncodedMatrix:
    encoded_df = encoder.encode(df).withColumn(
        "variable_names", encoder.variable_names()
    )
    return EncodedMatrix(encoded_df, encoder.variable_table(df.sparkSession))


def _variable_name(field: StructField, cut_points: Column) -> Column:
    value = feature_value(field).try_cast("double")
    bin_no = F.aggregate(
        cut_points, F.lit(0), lambda acc, cut: acc + (value > cut).cast("int")
    )
    level = F.when(cut_points.isNull(), category_text(field)).otherwise(
        F.concat(F.lit(BIN_PREFIX), bin_no)
    )
    return F.concat(F.lit(f"{field.name}_"), level)


def _encode_by_join(
    df: DataFrame,
    key: str,
    name_exprs: Sequence[Column],
    variables: DataFrame,
    by: str,
    order_cols: Sequence[str],
) -> EncodedMatrix:
    indexed_variables = with_row_number(variables, "place", [by], order_cols).select(
        by, (F.col("place") - 1).cast("int").alias("position"), "variable_name"
    )
    exploded_df = df.select(
        key, by, F.explode(F.array(*name_exprs)).alias("variable_name")
    )
    matched_df = join_salted(
        exploded_df, indexed_variables, [by, "variable_name"], compute_salt(key)
    )
    per_row = matched_df.groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct("position", "variable_name"))).alias(
            "_hot"
        )
    )
    array_cols = {
        "hot_positions": F.coalesce("_hot.position", F.array()),
        "variable_names": F.coalesce("_hot.variable_name", F.array()),
    }
    return EncodedMatrix(
        df.join(per_row, key, "left").withColumns(array_cols).drop("_hot"),
        indexed_variables,
    )
