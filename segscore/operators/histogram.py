"""Counts per distinct feature value, computed in one pass and used as the input to most fitting steps.

Medians, modes, feature types, cut points, categories and Weight of Evidence are all derived from this
table, which has one row per distinct value.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segscore.functions import sql_text
from segscore.functions.features import MIN_CONTINUOUS_VALUES, named
from segscore.operators import keys
from segscore.operators.ordered import running_totals, window_totals
from segscore.session import materialize
from segscore.sources.tables import TooLargeError, fetch_bounded, local_table

# Maximum distinct values per group and feature to process in a single task (about 25 MB of counts).
MAX_VALUES_PER_TASK = 1_000_000


def value_counts(
    rows: DataFrame,
    features: Sequence[str],
    label_col: str | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group, feature and value, with ``n_rows`` and the label sum ``n_positive``.

    ``category`` is the value as a string and ``number`` is the value of a numeric feature. Missing values
    are counted in a row where both are null. Supports streaming DataFrames if all features have the same type.
    """
    labelled_df = rows.withColumn("_label", named(label_col) if label_col else F.lit(0))
    features_by_type = defaultdict(list)
    for name in features:
        features_by_type[sql_text.value_type(rows.schema[name])].append(name)
    # Each type scans only its own columns and groups by a single-type key, twice as fast as a mixed-type key.
    counts_by_type = [
        _count_values_by_type(labelled_df, kind, names, by)
        for kind, names in features_by_type.items()
    ]
    return reduce(DataFrame.unionByName, counts_by_type)


def _count_values_by_type(
    rows: DataFrame, kind: str, features: Sequence[str], by: Sequence[str]
) -> DataFrame:
    values_sql = ", ".join(
        sql_text.feature_value(rows.schema[name]) for name in features
    )
    return (
        rows.select(
            *by,
            "_label",
            F.expr(f"posexplode(array({values_sql})) as (_feature_no, _value)"),
        )
        .groupBy(*by, "_feature_no", "_value")
        .agg(F.count("*").alias("n_rows"), F.sum("_label").alias("n_positive"))
        .selectExpr(
            *map(sql_text.quoted, by),
            f"{sql_text.pick(features, 'string', '_feature_no')} as feature",
            f"double({'null' if kind == 'string' else '_value'}) as number",
            f"{sql_text.as_category('_value', kind)} as category",
            "n_rows",
            "n_positive",
        )
    )


def sum_counts() -> list[Column]:
    """Return aggregates that sum ``n_rows`` and ``n_positive`` in any counts table."""
    return [F.sum("n_rows").alias("n_rows"), F.sum("n_positive").alias("n_positive")]


def add_feature_placeholders(counts: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add an otherwise null row per feature, so every feature appears after grouping even if the input is empty."""
    placeholders = local_table(counts.sparkSession, zip(features), "feature string")
    return counts.unionByName(placeholders, allowMissingColumns=True)


@dataclass(frozen=True)
class Histogram:
    """Materialized ``value_counts`` with cardinality statistics.

    ``sizes`` holds each feature's number of distinct numeric values, and is broadcast if ``are_few`` is true.
    ``fits_tasks`` is true if no (group, feature) pair has more than ``MAX_VALUES_PER_TASK`` rows in ``counts``.
    """

    counts: DataFrame
    by: Sequence[str]
    sizes: DataFrame
    are_few: bool
    fits_tasks: bool

    @classmethod
    def of(cls, counts: DataFrame, by: Sequence[str] = ()) -> "Histogram":
        """Materialize ``counts`` and compute the cardinality of each feature per group."""
        counts = materialize(counts)
        sizes = counts.groupBy(*by, "feature").agg(
            F.count("*").alias("n_values"), F.count("number").alias("n_numbers")
        )
        try:
            local_sizes = fetch_bounded(
                sizes, keys.MAX_BROADCAST_ROWS, "features of groups"
            )
        except TooLargeError:
            sizes = materialize(sizes)
            return cls(
                counts,
                by,
                sizes,
                False,
                sizes.filter(F.col("n_values") > MAX_VALUES_PER_TASK).isEmpty(),
            )
        fits_tasks = (
            max(local_sizes["n_values"].to_pylist(), default=0) <= MAX_VALUES_PER_TASK
        )
        return cls(
            counts,
            by,
            counts.sparkSession.createDataFrame(local_sizes, sizes.schema),
            True,
            fits_tasks,
        )

    @property
    def keys(self) -> list[str]:
        """The key columns that identify a (group, feature) pair."""
        return [*self.by, "feature"]

    def split_by_type(self) -> tuple["Histogram", "Histogram"]:
        """Split into continuous and categorical histograms. All missing values go to the categorical one."""
        if self.are_few:
            joined_df = keys.join_null_safe(
                self.counts, F.broadcast(self.sizes), self.keys
            )
        else:
            joined_df = keys.join_salted(
                self.counts, self.sizes, self.keys, keys.compute_salt("category")
            )
        should_bin = F.col("number").isNotNull() & (
            F.col("n_numbers") >= MIN_CONTINUOUS_VALUES
        )
        continuous, rest = (
            joined_df.filter(cond).select(self.counts.columns)
            for cond in (should_bin, ~should_bin)
        )
        return replace(self, counts=continuous), replace(self, counts=rest)

    def ranked(self) -> DataFrame:
        """Sort each feature's values (numbers numerically, strings by code point) and add running totals.

        Adds ``next_number`` and the ``_upto`` and ``_total`` columns for ``values``, ``rows`` and ``positives``.
        The totals exclude missing values. Features too large for one task are partitioned into blocks.
        """
        non_null_flag = F.col("category").isNotNull().cast("bigint")
        measures = {
            "values": non_null_flag,
            "rows": non_null_flag * F.col("n_rows"),
            "positives": non_null_flag * F.col("n_positive"),
        }
        add_totals = window_totals if self.fits_tasks else running_totals
        return add_totals(
            self.counts, self.keys, ["number", "category"], measures, ["number"]
        )


def rank_values(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Apply ``Histogram.ranked`` to the output of ``value_counts``."""
    return Histogram.of(counts, by).ranked()


def is_continuous() -> Column:
    """Return whether a ranked value belongs to a high-cardinality numeric feature."""
    return F.col("number").isNotNull() & (
        F.col("values_total") >= MIN_CONTINUOUS_VALUES
    )


def midpoint_to_next_value() -> Column:
    """Return the midpoint between a ranked value and the next one."""
    return F.col("number") / 2 + F.col("next_number") / 2


def cut_point_after_value() -> Column:
    """Return a cut point that separates a ranked value from the next one, or null for the last value."""
    number = F.col("number")
    next_number = F.col("next_number")
    return F.when(
        midpoint_to_next_value() < next_number, midpoint_to_next_value()
    ).when(number < next_number, number)


def median_at_middle_row() -> Column:
    """Return the feature's exact median on the ranked row containing the middle observation, and null elsewhere."""
    twice_cumsum = 2 * F.col("rows_upto")
    total = F.col("rows_total")
    contains_median = (twice_cumsum - 2 * F.col("n_rows") < total) & (
        twice_cumsum > total
    )
    return F.when(contains_median, F.col("number")).when(
        twice_cumsum == total, midpoint_to_next_value()
    )
