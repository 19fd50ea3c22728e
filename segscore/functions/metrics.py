"""Count-based metrics: Gini impurity, classification metrics, Weight of Evidence, and IV and AUC grades."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Replaces a zero class share to avoid log(0).
ZERO_SHARE_EPSILON = 0.0001
# Conventional grades as (exclusive upper bound, label) pairs. The last grade has no upper bound.
IV_GRADES = (
    (0.02, "Useless"),
    (0.1, "Weak"),
    (0.3, "Medium"),
    (0.5, "Strong"),
    (None, "Very Strong"),
)
AUC_GRADES = ((0.6, "Poor"), (0.7, "Fair"), (0.8, "Good"), (None, "Excellent"))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def impurity_drop(
    n_left: Column, positive_left: Column, n_right: Column, positive_right: Column
) -> Column:
    """Compute a split's row-weighted decrease in Gini impurity, or 0 if either side is empty.

    Uses a single division of integer-valued terms, so equally good splits tie exactly and a split
    with the same positive rate on both sides has exactly zero gain.
    """
    left = n_left.cast("double")
    right = n_right.cast("double")
    imbalance = positive_left * right - positive_right * left
    return safe_divide(2 * imbalance * imbalance, left * right * (left + right))


def f_score(beta: int, tp: Column, fp: Column, fn: Column) -> Column:
    """Compute the F-beta score, which weights recall ``beta`` times as much as precision."""
    weighted_tp = (1 + beta**2) * tp
    return safe_divide(weighted_tp, weighted_tp + fp + beta**2 * fn)


def classification_metrics() -> dict[str, Column]:
    """Compute accuracy, precision, recall, F1 and F2 from the ``tp``, ``fp``, ``tn`` and ``fn`` columns."""
    tp, fp, tn, fn = (F.col(cell) for cell in ("tp", "fp", "tn", "fn"))
    return {
        "accuracy": safe_divide(tp + tn, tp + fp + tn + fn),
        "precision_score": safe_divide(tp, tp + fp),
        "recall_score": safe_divide(tp, tp + fn),
        "f1_score": f_score(1, tp, fp, fn),
        "f2_score": f_score(2, tp, fp, fn),
    }


def confusion_cell(prediction: Column, label: Column) -> Column:
    """Return the confusion matrix cell ('tp', 'fp', 'tn' or 'fn') for a 0/1 prediction and label."""
    prefix = F.when(prediction == label, "t").when(prediction != label, "f")
    return F.concat(prefix, F.when(prediction == 1, "p").otherwise("n"))


def woe_class_share(count: Column, total: Column) -> Column:
    """Compute a level's share of one class for Weight of Evidence, substituting an epsilon for zero."""
    return F.when(count > 0, F.try_divide(count, total)).otherwise(ZERO_SHARE_EPSILON)


def iv_strength(iv: Column) -> Column:
    """Map an Information Value to its predictive strength grade."""
    return _grade(iv, IV_GRADES)


def auc_band(auc: Column) -> Column:
    """Map an AUC to its grade. Nulls are preserved."""
    return _grade(auc, AUC_GRADES)


def _grade(value: Column, grades: Sequence[tuple[float | None, str]]) -> Column:
    return F.coalesce(
        *[
            F.when(value.isNotNull() if limit is None else value < limit, grade)
            for limit, grade in grades
        ]
    )
