"""Brute-force, in-memory reference implementations of model fitting, used to verify the distributed operators."""

from collections import Counter
from collections.abc import Sequence
from fractions import Fraction

import numpy as np
import pandas as pd

MIN_ROWS = 50


def impurity(labels: np.ndarray) -> Fraction:
    """Return the Gini impurity weighted by row count."""
    n_rows = len(labels)
    n_positive = int(labels.sum())
    return (
        Fraction(2 * n_positive * (n_rows - n_positive), n_rows)
        if n_rows
        else Fraction(0)
    )


def split_gain(labels: np.ndarray, right_mask: np.ndarray) -> Fraction:
    return (
        impurity(labels) - impurity(labels[right_mask]) - impurity(labels[~right_mask])
    )


def best_cut(
    values: np.ndarray, labels: np.ndarray, min_rows: int = MIN_ROWS
) -> tuple[Fraction, float | None]:
    order = np.argsort(values, kind="stable")
    values, labels = values[order], labels[order]
    n_left = np.flatnonzero(np.diff(values)) + 1
    n_left = n_left[(n_left >= min_rows) & (len(values) - n_left >= min_rows)]
    if not len(n_left):
        return Fraction(0), None
    positive_left = np.cumsum(labels)[n_left - 1]
    approx_scores = positive_left**2 / n_left + (
        labels.sum() - positive_left
    ) ** 2 / (len(values) - n_left)
    candidate_cuts = [
        (values[i - 1] + values[i]) / 2
        for i in n_left[approx_scores >= approx_scores.max() - 1e-7]
    ]
    cut = max(candidate_cuts, key=lambda cut: split_gain(labels, values > cut))
    return split_gain(labels, values > cut), cut


def greedy_cuts(
    values: np.ndarray, labels: np.ndarray, max_bins: int = 5, min_rows: int = MIN_ROWS
) -> list[float]:
    cuts = []
    for _ in range(max_bins - 1):
        bins = np.searchsorted(cuts, values)
        candidates = [
            best_cut(values[bins == i], labels[bins == i], min_rows)
            for i in range(len(cuts) + 1)
        ]
        gain, cut = max(candidates, key=lambda candidate: candidate[0])
        if gain > 0:
            cuts = sorted([*cuts, cut])
    return cuts


def impurity_decrease(labels: np.ndarray, groups: np.ndarray) -> float:
    return float(
        impurity(labels)
        - sum(impurity(labels[groups == group]) for group in np.unique(groups))
    )


def is_continuous(column: pd.Series) -> bool:
    return pd.api.types.is_numeric_dtype(column) and column.nunique() >= 10


def _numbers(column: pd.Series) -> np.ndarray:
    return column.to_numpy(float, na_value=np.nan)


def greedy_tree_gains(
    df: pd.DataFrame, features: Sequence[str], max_depth: int = 10
) -> Counter:
    """Return each feature's total impurity decrease in a tree grown by exhaustive split search."""
    inputs = []
    for name in features:
        if is_continuous(df[name]):
            inputs.append((name, _numbers(df[name])))
        else:
            inputs += [
                (name, _numbers(df[name] == value))
                for value in sorted(df[name].dropna().unique())
            ]
    labels = df["completed"].to_numpy(int)
    gains = Counter()

    def split_node(row_indices: np.ndarray, depth: int) -> None:
        candidates = [
            (*best_cut(values[row_indices], labels[row_indices]), name, values)
            for name, values in inputs
        ]
        gain, cut, name, values = max(candidates, key=lambda candidate: candidate[0])
        if gain > 0 and depth < max_depth:
            gains[name] += float(gain)
            split_node(row_indices[values[row_indices] <= cut], depth + 1)
            split_node(row_indices[values[row_indices] > cut], depth + 1)

    split_node(np.arange(len(df)), 0)
    return gains


def one_hot_encode(
    train_df: pd.DataFrame, df: pd.DataFrame, features: Sequence[str]
) -> pd.DataFrame:
    """One-hot encode ``df`` with the bins and categories learned from ``train_df``, and add an intercept column."""
    columns = {}
    for name in features:
        non_null_df = train_df[train_df[name].notna()]
        if is_continuous(non_null_df[name]):
            train_values = _numbers(non_null_df[name])
            values = _numbers(df[name])
            cuts = greedy_cuts(
                train_values, non_null_df["completed"].to_numpy(int)
            ) or [np.median(train_values)]
            bins = np.where(np.isnan(values), 0, np.searchsorted(cuts, values))
            columns |= {f"{name}_Bin_{i}": bins == i for i in range(1, len(cuts) + 1)}
        else:
            for value in sorted(non_null_df[name].unique())[1:]:
                suffix = (
                    int(value)
                    if isinstance(value, float) and value.is_integer()
                    else value
                )
                columns[f"{name}_{suffix}"] = _numbers(df[name] == value) == 1
    return pd.DataFrame(columns | {"Intercept": np.ones(len(df))}, dtype=float)


def probabilities(matrix: pd.DataFrame, weights: pd.Series) -> np.ndarray:
    return 1 / (1 + np.exp(-matrix.to_numpy() @ weights.to_numpy()))


def fit_logistic_weights(matrix: pd.DataFrame, labels: pd.Series) -> pd.Series:
    """Return the weights that minimise the L2-penalised log loss, using Newton's method."""
    x = matrix.to_numpy()
    penalty = np.diag(matrix.columns != "Intercept").astype(float)
    weights = pd.Series(0.0, matrix.columns)
    for _ in range(100):
        proba = probabilities(matrix, weights)
        gradient = x.T @ (proba - labels.to_numpy(float)) + penalty @ weights
        if np.abs(gradient).max() < 1e-8:
            return weights
        weights -= np.linalg.solve(x.T * (proba * (1 - proba)) @ x + penalty, gradient)
    raise AssertionError("The dense fit did not converge.")


def fit_and_score(
    train_df: pd.DataFrame, df: pd.DataFrame, features: Sequence[str]
) -> np.ndarray:
    weights = fit_logistic_weights(
        one_hot_encode(train_df, train_df, features), train_df["completed"]
    )
    return probabilities(one_hot_encode(train_df, df, features), weights)


def auc(scores: Sequence[float], labels: Sequence[int]) -> float | None:
    """Return ROC AUC as the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    scores = np.asarray(scores, float)
    labels = np.asarray(labels, int)
    differences = scores[labels == 1][:, None] - scores[labels == 0]
    return float((np.sign(differences).mean() + 1) / 2) if differences.size else None
