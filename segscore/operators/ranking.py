"""Ranking metrics: exact AUC, ROC curve, deciles and optimal thresholds.

Each metric takes a *scores* DataFrame with ``score``, ``n_rows`` and ``n_positive``, which may contain
duplicate scores. Equal scores are aggregated before sorting, so heavy ties add no cost.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segscore.functions.metrics import f_score
from segscore.operators.histogram import sum_counts
from segscore.operators.ordered import (
    CUMULATIVE_FRAME,
    with_block_running_total,
    running_totals,
)
from segscore.operators.thresholds import TUNED_BETAS


def as_scores(df: DataFrame, score: Column | str, label: str) -> DataFrame:
    """Convert rows with a score and a 0/1 label to a scores DataFrame with ``n_rows`` set to 1."""
    score = F.col(score) if isinstance(score, str) else score
    return df.withColumns(
        {"score": score, "n_rows": F.lit(1), "n_positive": F.col(label)}
    )


def aggregate_by_score(
    scores_df: DataFrame, by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate to one row per group and score, adding ``n_negative`` and any ``extra_aggs``."""
    return _with_negative_count(
        scores_df.groupBy(*by, "score").agg(*sum_counts(), *extra_aggs)
    )


def _with_negative_count(scores_df: DataFrame) -> DataFrame:
    return scores_df.withColumn("n_negative", F.col("n_rows") - F.col("n_positive"))


def _range_partition_scores(
    scores_df: DataFrame, by: Sequence[str], scopes: Mapping[str, Column]
) -> DataFrame:
    """Return one row per group, ``scope`` and score, range-partitioned by group and score.

    Each score is shuffled as a single row with the counts of all scopes, then exploded to one row per scope.
    """
    aggs, scope_structs = [], []
    for i, (scope, in_scope) in enumerate(scopes.items()):
        aliases = {name: f"{name}_{i}" for name in ("n_rows", "n_positive")}
        aggs += [
            F.sum(F.when(in_scope, F.col(name)).otherwise(0)).alias(alias)
            for name, alias in aliases.items()
        ]
        counts = [F.col(alias).alias(name) for name, alias in aliases.items()]
        scope_structs.append(F.struct(F.lit(scope).alias("scope"), *counts))
    wide_df = aggregate_by_score(scores_df, by, *aggs).repartitionByRange(*by, "score")
    return _with_negative_count(
        wide_df.select(*by, "score", F.inline(F.array(*scope_structs))).filter(
            F.col("n_rows") > 0
        )
    )


def auc(
    scores_df: DataFrame, by: Sequence[str], scopes: Mapping[str, Column] | None = None
) -> DataFrame:
    """Compute ``n_rows``, ``n_positive``, ``mean_score`` and the exact ``auc`` per group.

    AUC is the probability that a positive outscores a negative, with ties counting half. It is null if either
    class is missing. Pairs are counted within each block of scores, then across blocks from the block totals.

    ``scopes`` is a small mapping of names to row filters, which may overlap. If given, the result has one
    row per group and non-empty ``scope``.
    """
    if scopes:
        agg_df = _range_partition_scores(scores_df, by, scopes)
        by = [*by, "scope"]
    else:
        agg_df = aggregate_by_score(scores_df, by)
    positives = F.col("n_positive").cast("double")
    negatives = F.col("n_negative")
    cross_block_window = (
        Window.partitionBy(*by).orderBy("block").rowsBetween(*CUMULATIVE_FRAME)
    )
    aggs = [
        F.sum(name).alias(name)
        for name in ("n_rows", "n_positive", "n_negative", "wins", "score_sum")
    ]
    score_cols = {
        "wins": positives * (F.col("n_negative_upto") - negatives / 2),
        "score_sum": F.col("score") * F.col("n_rows"),
    }
    blocks_df = with_block_running_total(
        agg_df, by, ["score"], "n_negative", is_in_ranges=bool(scopes)
    ).withColumns(score_cols)
    totals_df = (
        blocks_df.groupBy(*by, "block")
        .agg(*aggs)
        .withColumn(
            "wins",
            F.col("wins")
            + positives * (F.sum(negatives).over(cross_block_window) - negatives),
        )
        .groupBy(*by)
        .agg(*aggs)
    )
    return totals_df.select(
        *by,
        "n_rows",
        "n_positive",
        F.try_divide("score_sum", "n_rows").alias("mean_score"),
        F.try_divide("wins", positives * negatives).alias("auc"),
    )


def _compute_cutoff_counts(
    scores_df: DataFrame, by: Sequence[str], following: Sequence[str] = ()
) -> DataFrame:
    """Count the positives (``tp``) and negatives (``fp``) at or above each distinct score."""
    agg_df = aggregate_by_score(scores_df, by).withColumn("negated", -F.col("score"))
    amounts = {"tp": F.col("n_positive"), "fp": F.col("n_negative")}
    totals_df = running_totals(agg_df, by, ["negated"], amounts, following)
    return totals_df.withColumnsRenamed({"tp_upto": "tp", "fp_upto": "fp"})


def roc_points(scores_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each group's ROC curve, starting from an origin with a null ``threshold``.

    An intermediate point is dropped when the ``tp`` and ``fp`` increments before and after it are equal.
    """
    points_df = _compute_cutoff_counts(
        scores_df, by, following=["n_positive", "n_negative"]
    )
    is_max_score = F.col("tp") + F.col("fp") == F.col("n_rows")
    next_step = F.array("next_n_positive", "next_n_negative")
    point = F.struct("tp", "fp", F.col("score").alias("threshold"))
    origin = F.struct(
        F.lit(0).alias("tp"), F.lit(0).alias("fp"), F.lit(None).alias("threshold")
    )
    output_points = F.when(is_max_score, F.array(origin, point)).when(
        F.array("n_positive", "n_negative") != next_step, F.array(point)
    )
    rates = {
        "tpr": F.try_divide("tp", "tp_total"),
        "fpr": F.try_divide("fp", "fp_total"),
    }
    curve_df = points_df.select(*by, "tp_total", "fp_total", F.inline(output_points))
    return curve_df.withColumns(rates).drop("tp_total", "fp_total")


def find_best_observed_thresholds(scores_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Find each group's observed scores that maximize F1 and F2 as thresholds. Ties go to the lowest."""
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    aggs = []
    for threshold_type, beta in TUNED_BETAS.items():
        f_beta = f_score(beta, tp, fp, fn).alias("f_score")
        candidate = F.struct(
            F.lit(threshold_type).alias("threshold_type"),
            "threshold",
            f_beta,
            tp,
            fp,
            fn,
        )
        aggs.append(F.max_by(candidate, F.struct(f_beta, "negated")))
    cutoffs_df = _compute_cutoff_counts(scores_df, by).withColumns(
        {"threshold": F.col("score"), "fn": F.col("tp_total") - tp}
    )
    return (
        cutoffs_df.groupBy(*by)
        .agg(F.array(*aggs).alias("winners"))
        .select(*by, F.inline("winners"))
    )


def build_decile_table(scores_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Summarize each group's scores by ascending decile. Tied scores share the decile of their first row.

    ``negatives_reached`` is the cumulative share of the group's negatives up to and including the decile.
    """
    amounts = {"rows": F.col("n_rows"), "negatives": F.col("n_negative")}
    ranked_df = running_totals(
        aggregate_by_score(scores_df, by), by, ["score"], amounts
    )
    decile = F.expr("1 + 10 * (rows_upto - n_rows) div rows_total").cast("int")
    return ranked_df.groupBy(*by, decile.alias("decile")).agg(
        F.sum("n_rows").alias("n_rows"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
        (F.sum(F.col("score") * F.col("n_rows")) / F.sum("n_rows")).alias("mean_score"),
        (F.sum("n_positive") / F.sum("n_rows")).alias("positive_rate"),
        F.try_divide(F.max("negatives_upto"), F.max("negatives_total")).alias(
            "negatives_reached"
        ),
    )
