"""Label encoding and missing value imputation."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segscore.functions import sql_text
from segscore.functions.constants import constant
from segscore.functions.features import named
from segscore.operators.histogram import (
    Histogram,
    median_at_middle_row,
    sum_counts,
    value_counts,
    add_feature_placeholders,
)
from segscore.sources.tables import local_table, require_columns

FillValues = Mapping[str, float | str | None]


def encode_label(status: Column, label_mapping: Mapping[str, int]) -> Column:
    """Map a status to its 0/1 label by exact match in ``label_mapping``, or to null if there is no match."""
    return F.coalesce(
        *[F.when(status == value, label) for value, label in label_mapping.items()]
    )


def with_binary_label(
    df: DataFrame, target: str, positive_class: object, label: str
) -> DataFrame:
    """Drop rows with a null ``target`` and add ``label``: 1 where the target equals ``positive_class``, else 0."""
    return df.filter(named(target).isNotNull()).withColumn(
        label, (named(target) == positive_class).cast("int")
    )


def has_both_labels(df: DataFrame, label: str) -> bool:
    """Return whether both classes are present, as required for training."""
    return tuple(df.agg(F.min(label), F.max(label)).first()) == (0, 1)


def drop_columns_strict(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop columns, failing if any is missing so that a renamed column cannot silently leak the target."""
    require_columns(df, columns)
    return df.drop(*columns)


def fill_value_table(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's ``n_missing`` and exact median (``fill_number``) or mode (``fill_text``).

    Uses the distributed histogram, because Spark's built-in ``median`` and ``mode`` merge all of a
    column's distinct values in one task. Ties for the mode go to the first string in code point order.
    """
    return _fill_values(Histogram.of(value_counts(df, features)), features)


def _fill_values(histogram: Histogram, features: Sequence[str]) -> DataFrame:
    category = F.col("category")
    n_rows = F.col("n_rows")
    is_text = category.isNotNull() & F.col("number").isNull()
    return (
        add_feature_placeholders(histogram.ranked(), features)
        .groupBy("feature")
        .agg(
            F.zeroifnull(F.sum(F.when(category.isNull(), n_rows))).alias("n_missing"),
            F.max(median_at_middle_row()).alias("fill_number"),
            F.min_by(category, F.when(is_text, F.struct(-n_rows, category))).alias(
                "fill_text"
            ),
        )
    )


def split_fill_value(value: float | str | None) -> tuple[float | None, str | None]:
    """Return a fill value as ``(fill_number, fill_text)``, with None for the one that does not apply."""
    return (None, value) if isinstance(value, str) else (value, None)


def fill_missing(df: DataFrame, fill_values: FillValues) -> DataFrame:
    """Impute missing values with ``fill_values``. Numeric columns become doubles, as a median may be fractional."""
    imputed_cols = {}
    for name, value in fill_values.items():
        field = df.schema[name]
        data_type = "string" if sql_text.value_type(field) == "string" else "double"
        imputed_cols[name] = F.expr(
            f"coalesce({data_type}({sql_text.feature_value(field)}), {sql_text.pick([value], data_type, '0')})"
        )
    return df.withColumns(imputed_cols)


@dataclass(frozen=True)
class Cleaner:
    """An imputer fitted on one DataFrame that can be applied to it or to any other.

    ``counts`` holds the ``value_counts`` of the training features after imputation, which saves a pass
    when fitting the tree. ``raw_counts`` holds those of every counted column before imputation.
    """

    label: str
    label_fill: int | None
    fills: FillValues
    n_missing: Mapping[str, int]
    counts: DataFrame
    raw_counts: DataFrame

    def apply(self, df: DataFrame) -> DataFrame:
        """Impute features and labels, flagging imputed labels. Drop unlabelled rows if ``label_fill`` is None."""
        return self.fill_label(fill_missing(df, self.fills))

    def fill_label(self, df: DataFrame) -> DataFrame:
        """Run only the label step of ``apply``, which needs no feature columns."""
        label = F.col(self.label)
        label_cols = {
            "label_filled": label.isNull(),
            self.label: F.coalesce(label, F.lit(self.label_fill)),
        }
        return df.withColumns(label_cols).filter(label.isNotNull())

    def counted(self, name: str) -> DataFrame:
        """Return a counted column's raw values as strings, including null, with their ``n_rows``."""
        return self.raw_counts.filter(F.col("feature") == name).select(
            F.col("category").alias(name), "n_rows"
        )

    def label_counts(self) -> DataFrame:
        """Return ``n_rows`` per label after ``apply``. Observed and imputed labels are counted in separate rows."""
        raw_label_counts = self.counted(self.label).withColumn(
            self.label, F.col(self.label).cast("int")
        )
        return self.fill_label(raw_label_counts).select(self.label, "n_rows")

    def fill_table(self, spark: SparkSession) -> DataFrame:
        """Return the fitted fill values with the same schema as ``fill_value_table``."""
        records = [
            (name, self.n_missing[name], *split_fill_value(value))
            for name, value in {**self.fills, self.label: self.label_fill}.items()
        ]
        return local_table(
            spark,
            records,
            "feature string, n_missing bigint, fill_number double, fill_text string",
        )


def fit_cleaner(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    unlabelled: Literal["fill", "drop", "error"] = "fill",
    also_count: Sequence[str] = (),
) -> Cleaner:
    """Fit all fill values in a single pass, which also computes value counts for the ``also_count`` columns.

    Depending on ``unlabelled``, rows with a null label get the majority class (0 on a tie), are dropped,
    or raise ``ValueError``.
    """
    if unlabelled not in ("fill", "drop", "error"):
        raise ValueError(f"Unknown treatment of unlabelled rows: {unlabelled!r}.")
    require_columns(df, [*features, label])
    if unlabelled == "drop":
        df = df.filter(F.col(label).isNotNull())
    string_label_df = df.withColumn(label, F.col(label).cast("string"))
    histogram = Histogram.of(
        value_counts(string_label_df, [*features, label, *also_count])
    )
    fill_stats = [
        row
        for row in _fill_values(histogram, [*features, label]).collect()
        if row.feature not in also_count
    ]
    fill_values = {
        row.feature: row.fill_text if row.fill_number is None else row.fill_number
        for row in fill_stats
    }
    n_missing = {row.feature: row.n_missing for row in fill_stats}
    if unlabelled == "error" and n_missing[label]:
        raise ValueError(f"{n_missing[label]:,} rows have no label.")
    majority_label = int(fill_values.pop(label) or 0)
    label_fill = majority_label if unlabelled == "fill" else None
    return Cleaner(
        label,
        label_fill,
        fill_values,
        n_missing,
        _imputed_counts(histogram.counts, fill_values),
        histogram.counts,
    )


def _imputed_counts(counts: DataFrame, fill_values: FillValues) -> DataFrame:
    fill_map = {
        name: dict(zip(("number", "text"), split_fill_value(value)))
        for name, value in fill_values.items()
    }
    fill = constant(fill_map, "map<string, struct<number: double, text: string>>")[
        F.col("feature")
    ]
    return (
        counts.filter(fill.isNotNull())
        .withColumn("number", F.coalesce("number", fill["number"]))
        .withColumn(
            "category",
            F.coalesce(
                F.expr(sql_text.as_category("number", "double")),
                "category",
                fill["text"],
            ),
        )
        .groupBy("feature", "number", "category")
        .agg(*sum_counts())
    )
