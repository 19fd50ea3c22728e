"""K-fold cross-validation that fits all folds in shared passes over the data."""

import sys
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segscore.functions import sql_text
from segscore.functions.features import named
from segscore.operators.codebook import Codebook
from segscore.operators.histogram import sum_counts, value_counts
from segscore.operators.levels import fit_levels_from_counts
from segscore.operators.logistic import fit_regressions
from segscore.operators.ranking import auc
from segscore.session import materialize

_TRAINING_COUNTS = ("_train_rows", "_train_positives")
_TEST_COUNTS = ("_test_rows", "_test_positives")


def cross_validate(
    df: DataFrame, features: Sequence[str], label: str, fold_key: Column, n_folds: int
) -> DataFrame:
    """Return each fold's training and test AUC for a regression fitted on the other folds.

    Rows with the same integer ``fold_key`` are assigned to the same fold. Feature types, cut points
    and categories are also fitted without the held-out fold to prevent data leakage.
    """
    assigned_df = df.withColumn("own_fold", F.pmod(fold_key, n_folds).cast("int"))

    def replicate_across_folds(counts: DataFrame) -> DataFrame:
        exploded_df = counts.withColumn(
            "fold", F.explode(F.sequence(F.lit(0), F.lit(n_folds - 1)))
        )
        return exploded_df.withColumn("is_training", F.col("fold") != F.col("own_fold"))

    # Aggregate per fold first, so only the value counts are replicated to the other folds.
    training_counts = (
        replicate_across_folds(value_counts(assigned_df, features, label, ["own_fold"]))
        .filter("is_training")
        .groupBy("fold", "feature", "number", "category")
        .agg(*sum_counts())
    )
    codebook = Codebook.from_levels(
        fit_levels_from_counts(training_counts, ["fold"]), features, "fold"
    )
    encoded_df = codebook.encode(
        _expand_per_fold(
            _merge_equivalent_rows(assigned_df, codebook, label, n_folds), n_folds
        )
    )
    patterns = materialize(
        encoded_df.select("fold", "hot_positions", *_TRAINING_COUNTS, *_TEST_COUNTS)
    )
    train_df = patterns.withColumnsRenamed(
        dict(zip(_TRAINING_COUNTS, ("n_rows", "n_positive")))
    ).filter("n_rows > 0")
    scored_df = fit_regressions(train_df, codebook).fitted_scores(patterns)
    unpivot = f"stack(2, true, {', '.join(_TRAINING_COUNTS)}, false, {', '.join(_TEST_COUNTS)})"
    scores = scored_df.selectExpr(
        "fold", "score", f"{unpivot} as (is_training, n_rows, n_positive)"
    ).filter("n_rows > 0")

    def get_split_metric(is_training: bool, metric: str) -> Column:
        return F.max(F.when(F.col("is_training") == is_training, F.col(metric)))

    return (
        auc(scores, ["fold", "is_training"])
        .groupBy("fold")
        .agg(
            get_split_metric(True, "n_rows").alias("n_train"),
            get_split_metric(False, "n_rows").alias("n_test"),
            get_split_metric(True, "auc").alias("train_auc"),
            get_split_metric(False, "auc").alias("test_auc"),
        )
        .filter(F.col("n_test").isNotNull())
    )


def _merge_equivalent_rows(
    df: DataFrame, codebook: Codebook, label: str, n_folds: int
) -> DataFrame:
    """Aggregate rows that have the same encoding in every fold.

    ``_rows`` and ``_positives`` are arrays of counts indexed by ``own_fold``. If every fold bins a feature,
    its values are rounded up to the nearest cut point of any fold, which preserves all bin assignments.
    """
    rounded_cols = {}
    for name in codebook.features:
        fold_cuts = [codebook.cuts.get((fold, name)) for fold in codebook.variables]
        if fold_cuts and None not in fold_cuts:
            all_cuts, value_sql = sorted(
                set().union(*fold_cuts)
            ), sql_text.feature_as_double(df.schema[name])
            cut_index_sql = " + ".join(
                f"int({value_sql} > {sql_text.pick([cut], 'double', '0')})"
                for cut in all_cuts
            )
            next_cut_sql = sql_text.pick(
                [*all_cuts, sys.float_info.max], "double", cut_index_sql
            )
            rounded_cols[name] = F.expr(sql_text.compiled_apart(next_cut_sql)).alias(
                name
            )

    def sum_by_fold(value: Column) -> Column:
        return F.array(
            *[
                F.sum(F.when(F.col("own_fold") == fold, value).otherwise(0))
                for fold in range(n_folds)
            ]
        )

    feature_cols = [rounded_cols.get(name, named(name)) for name in codebook.features]
    grouped = df.select(*feature_cols, "own_fold", named(label)).groupBy(
        *map(named, codebook.features)
    )
    return grouped.agg(
        sum_by_fold(F.lit(1)).alias("_rows"),
        sum_by_fold(named(label)).alias("_positives"),
    )


def _expand_per_fold(merged_df: DataFrame, n_folds: int) -> DataFrame:
    """Replicate the output of ``_merge_equivalent_rows`` for each ``fold`` and add its training and test counts."""
    split_counts = {}
    for array_col, train_col, test_col in zip(
        ("_rows", "_positives"), _TRAINING_COUNTS, _TEST_COUNTS
    ):
        n_test = F.get(array_col, F.col("fold"))
        split_counts |= {
            train_col: sum(F.get(array_col, fold) for fold in range(n_folds)) - n_test,
            test_col: n_test,
        }
    return merged_df.withColumn(
        "fold", F.explode(F.sequence(F.lit(0), F.lit(n_folds - 1)))
    ).withColumns(split_counts)
