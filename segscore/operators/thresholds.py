"""Decision thresholds: grid sweeps, tuning and threshold policy resolution.

A row is predicted positive when its score is at least the threshold. Scores are pre-aggregated into grid
bins, so a sweep shuffles 81 rows per group regardless of the number of scores.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segscore.functions.constants import constant
from segscore.functions.metrics import classification_metrics
from segscore.operators.histogram import sum_counts
from segscore.operators.ordered import CUMULATIVE_FRAME, UNBOUNDED_FRAME

# Candidate thresholds range from 0.10 to 0.89 in steps of 0.01.
LOWEST_PCT, HIGHEST_PCT = 10, 89
DEFAULT_THRESHOLD_PCT = 50
DEFAULT = "default"
BEST_F1 = "best_f1"
BEST_F2 = "best_f2"
THRESHOLD_TYPES = (DEFAULT, BEST_F1, BEST_F2)
TUNED_BETAS = {BEST_F1: 1, BEST_F2: 2}
CONFUSION_COLUMNS = ("tp", "fp", "tn", "fn")
METRICS = ("accuracy", "precision_score", "recall_score", "f1_score", "f2_score")

Policy = str | float | Mapping[str, float]


def count_by_threshold(scores_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count scores by the highest ``threshold_pct`` they meet, or 9 if none. Supports streaming input."""
    # Flooring score * 100 would put 0.29 in bin 28, so round to the nearest step and check it by division.
    nearest_pct = F.rint(F.col("score") * 100)
    floor_pct = F.when(F.col("score") >= nearest_pct / 100, nearest_pct).otherwise(
        nearest_pct - 1
    )
    clamped_pct = F.least(
        F.greatest(floor_pct, F.lit(LOWEST_PCT - 1)), F.lit(HIGHEST_PCT)
    )
    return scores_df.groupBy(*by, clamped_pct.cast("int").alias("threshold_pct")).agg(
        *sum_counts()
    )


def sweep(counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute confusion counts and metrics per group and candidate threshold from ``count_by_threshold`` output."""
    return _compute_grid_metrics(
        F.sequence(F.lit(LOWEST_PCT - 1), F.lit(HIGHEST_PCT)), counts_df, by
    )


def _compute_grid_metrics(
    grid: Column, counts_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Run a sweep over ``grid``, which must include every key of ``steps``, the group's map of bin counts."""
    entry = F.struct("threshold_pct", F.struct("n_rows", "n_positive"))
    grouped_df = counts_df.groupBy(*by).agg(
        F.map_from_entries(F.collect_list(entry)).alias("steps")
    )
    counts = F.col("steps")[F.col("threshold_pct")]
    positives = F.zeroifnull(counts["n_positive"])
    negatives = F.zeroifnull(counts["n_rows"] - counts["n_positive"])
    window = Window.partitionBy(*by).orderBy(F.desc("threshold_pct"))
    running_window = window.rowsBetween(*CUMULATIVE_FRAME)
    group_window = window.rowsBetween(*UNBOUNDED_FRAME)
    tp = F.sum(positives).over(running_window)
    fp = F.sum(negatives).over(running_window)
    confusion_df = grouped_df.withColumn("threshold_pct", F.explode(grid)).select(
        *by,
        "threshold_pct",
        tp.alias("tp"),
        fp.alias("fp"),
        (F.sum(negatives).over(group_window) - fp).alias("tn"),
        (F.sum(positives).over(group_window) - tp).alias("fn"),
    )
    return confusion_df.filter(
        F.col("threshold_pct").between(LOWEST_PCT, HIGHEST_PCT)
    ).withColumns(classification_metrics())


def tune_grid_thresholds(counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each group's sweep rows at 0.5 and at the best F1 and F2 thresholds.

    Takes ``count_by_threshold`` output. Ties go to the lowest threshold.
    """
    pct = F.col("threshold_pct")
    objectives = {DEFAULT: pct == DEFAULT_THRESHOLD_PCT} | {
        name: F.col(f"f{beta}_score") for name, beta in TUNED_BETAS.items()
    }
    threshold = (pct / 100).alias("threshold")
    aggs = [
        F.max_by(
            F.struct(
                F.lit(name).alias("threshold_type"), threshold, *CONFUSION_COLUMNS
            ),
            F.struct(objective, -pct),
        )
        for name, objective in objectives.items()
    ]
    # Confusion counts change only just above a non-empty bin, so a small group needs few candidates.
    nonempty_bins = F.map_keys("steps")
    grid = F.concat(
        nonempty_bins,
        F.transform(nonempty_bins, lambda x: x + 1),
        F.lit([LOWEST_PCT, DEFAULT_THRESHOLD_PCT]),
    )
    tuned_df = (
        _compute_grid_metrics(F.array_distinct(grid), counts_df, by)
        .groupBy(*by)
        .agg(F.array(*aggs).alias("picks"))
    )
    return tuned_df.select(*by, F.inline("picks")).withColumns(classification_metrics())


def confusion_counts(threshold: Column) -> list[Column]:
    """Build the ``tp``, ``fp``, ``tn`` and ``fn`` aggregates for scores at an arbitrary threshold."""
    passes = F.col("score") >= threshold
    positives = F.col("n_positive")
    negatives = F.col("n_rows") - F.col("n_positive")
    specs = zip(
        CONFUSION_COLUMNS,
        (passes, passes, ~passes, ~passes),
        (positives, negatives, negatives, positives),
    )
    return [
        F.sum(F.when(condition, count).otherwise(0)).alias(name)
        for name, condition, count in specs
    ]


def build_confusion_table(
    tuned_df: DataFrame, by: Sequence[str], label: str
) -> DataFrame:
    """Unpivot each ``tune_grid_thresholds`` row into its four confusion matrix cells.

    ``n_predicted`` is the total number of rows with that prediction.
    """
    tp, fp, tn, fn = map(F.col, CONFUSION_COLUMNS)
    cells = [
        (1, 1, tp, tp + fp),
        (0, 1, fp, tp + fp),
        (0, 0, tn, tn + fn),
        (1, 0, fn, tn + fn),
    ]
    stacked = F.stack(
        F.lit(len(cells)), *[F.lit(value) for cell in cells for value in cell]
    )
    display_col = display_name(F.col("threshold_type")).alias("display_name")
    return tuned_df.select(
        "*", stacked.alias(label, "prediction", "n_rows", "n_predicted")
    ).select(
        *by,
        "threshold_type",
        label,
        "prediction",
        display_col,
        "threshold",
        "n_rows",
        "n_predicted",
    )


def display_name(threshold_type: Column) -> Column:
    """Map a threshold type to its display name, such as 'Best F1'."""
    display_names = {name: name.replace("_", " ").title() for name in THRESHOLD_TYPES}
    return constant(display_names, "map<string, string>")[threshold_type]


def resolve_policy(
    policy: Policy,
    segments: Sequence[str],
    stored_thresholds: Mapping[tuple[str, str], float],
) -> dict[str, float]:
    """Resolve each segment's threshold from a stored policy name, a single number or a per-segment mapping.

    ``stored_thresholds`` is keyed by segment and threshold type. Segments with no threshold default to 0.5.
    """
    if isinstance(policy, str):
        valid_policies = sorted(
            {*THRESHOLD_TYPES, *(name for _, name in stored_thresholds)}
        )
        if policy not in valid_policies:
            raise ValueError(
                f"Unknown threshold policy {policy!r}; choose from {', '.join(valid_policies)}."
            )
        thresholds = {
            segment: value
            for (segment, name), value in stored_thresholds.items()
            if name == policy
        }
    elif isinstance(policy, Mapping):
        canonical_names = {segment.lower(): segment for segment in segments}
        unknown_segments = [
            name for name in policy if name.lower() not in canonical_names
        ]
        if unknown_segments:
            raise ValueError(
                f"Unknown segments in the threshold policy: {', '.join(unknown_segments)}."
            )
        thresholds = {
            canonical_names[name.lower()]: _validate_threshold(value)
            for name, value in policy.items()
        }
    else:
        thresholds = dict.fromkeys(segments, _validate_threshold(policy))
    return {
        segment: thresholds.get(segment, DEFAULT_THRESHOLD_PCT / 100)
        for segment in segments
    }


def _validate_threshold(threshold: float) -> float:
    if math.isnan(threshold):
        raise ValueError("A threshold must be a number.")
    return float(threshold)
