"""Exact search for the best binary split of each feature, across any number of groups at once."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segscore.functions.metrics import impurity_drop
from segscore.operators.histogram import cut_point_after_value


class Split(NamedTuple):
    """A split condition on one feature, with the row and positive counts of its right child."""

    feature: str
    cut_point: float | None
    category: str | None
    n_right: int
    positive_right: int


def find_best_splits(
    ranked_df: DataFrame, is_continuous: Column, min_rows: int, by: Sequence[str] = ()
) -> DataFrame:
    """Find the split with the largest impurity decrease per group and feature in ``rank_values`` output.

    Features matching ``is_continuous`` route values above a ``cut_point`` right; the others route one
    ``category`` right. Ties go to the smallest value. Features with no gain are omitted.
    """
    rows_total = F.col("rows_total")
    positives_total = F.col("positives_total")
    n_right = F.when(is_continuous, rows_total - F.col("rows_upto")).otherwise(
        F.col("n_rows")
    )
    positive_right = F.when(
        is_continuous, positives_total - F.col("positives_upto")
    ).otherwise(F.col("n_positive"))
    split_cols = {
        "cut_point": F.when(is_continuous, cut_point_after_value()),
        "category": F.when(~is_continuous, F.col("category")),
    }
    child_counts = {
        "n_left": rows_total - n_right,
        "positive_left": positives_total - positive_right,
        "n_right": n_right,
        "positive_right": positive_right,
    }
    candidates_df = (
        ranked_df.withColumns(split_cols | child_counts)
        .dropna(how="all", subset=list(split_cols))
        .withColumn("impurity_drop", impurity_drop(*map(F.col, child_counts)))
        .filter(
            (F.least("n_left", "n_right") >= min_rows) & (F.col("impurity_drop") > 0)
        )
    )
    best = F.max_by(
        F.struct(*split_cols, *child_counts, "impurity_drop"),
        F.struct("impurity_drop", -F.col("values_upto")),
    )
    return (
        candidates_df.groupBy(*by, "feature")
        .agg(best.alias("best"))
        .select(*by, "feature", "best.*")
    )
