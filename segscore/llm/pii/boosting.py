"""Gradient-boosted trees trained on a bounded sample, with probability calibration and SQL generation."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

LEAF_PENALTY = 1.0
MIN_GAIN = 0.5
CALIBRATION_STEPS = 50


class Split(NamedTuple):
    """A tree node that routes ``feature`` values <= ``limit`` to ``low``. Each child is a split or a leaf value."""

    feature: int
    limit: int
    low: "Split | float"
    high: "Split | float"


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble whose leaf values sum to the log odds of the positive class."""

    trees: list[Split | float]

    @classmethod
    def from_lists(cls, trees: list[list | float]) -> "BoostedTrees":
        """Deserialize trees from nested lists, as loaded from JSON."""

        def parse_node(node: list | float) -> Split | float:
            return (
                Split(*node[:2], *map(parse_node, node[2:]))
                if isinstance(node, list)
                else node
            )

        return cls([*map(parse_node, trees)])

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        n_trees: int = 30,
        max_depth: int = 5,
        learning_rate: float = 0.4,
    ) -> "BoostedTrees":
        """Fit each tree to the Newton step of the current ensemble's log loss. Features must be integers."""
        levels, codes = zip(
            *[np.unique(column, return_inverse=True) for column in features.T]
        )
        trees, margins = [], np.zeros(len(labels))

        def build_tree(
            rows: np.ndarray, grads: np.ndarray, hessians: np.ndarray, depth_left: int
        ) -> Split | float:
            grad_sum, hess_sum = grads.sum(), hessians.sum()
            best_gain = grad_sum**2 / (hess_sum + LEAF_PENALTY) + MIN_GAIN
            best_split = None
            for feature, column in enumerate(codes if depth_left else ()):
                low_grad, low_hess = (
                    np.bincount(column[rows], weights).cumsum()
                    for weights in (grads, hessians)
                )
                gains = low_grad**2 / (low_hess + LEAF_PENALTY)
                gains += (grad_sum - low_grad) ** 2 / (
                    hess_sum - low_hess + LEAF_PENALTY
                )
                if gains.max() > best_gain:
                    best_gain = gains.max()
                    best_split = (feature, gains.argmax())
            if best_split is None:
                return float(-learning_rate * grad_sum / (hess_sum + LEAF_PENALTY))
            feature, code = best_split
            is_low = codes[feature][rows] <= code
            children = [
                build_tree(rows[mask], grads[mask], hessians[mask], depth_left - 1)
                for mask in (is_low, ~is_low)
            ]
            return Split(feature, int(levels[feature][code]), *children)

        for _ in range(n_trees):
            probs = _sigmoid(margins)
            trees.append(
                build_tree(
                    np.arange(len(labels)),
                    probs - labels,
                    probs * (1 - probs),
                    max_depth,
                )
            )
            margins += _leaf_values(trees[-1], features)
        return cls(trees)

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the predicted log odds for each row."""
        return sum(
            (_leaf_values(tree, features) for tree in self.trees),
            np.zeros(len(features)),
        )

    def sql(self, features: str) -> str:
        """Return the SQL equivalent of ``margins`` for the array named by ``features``."""
        return " + ".join(_tree_sql(tree, features) for tree in self.trees)


def _leaf_values(tree: Split | float, features: np.ndarray) -> np.ndarray | float:
    if not isinstance(tree, Split):
        return tree
    is_low = features[:, tree.feature] <= tree.limit
    return np.where(
        is_low, _leaf_values(tree.low, features), _leaf_values(tree.high, features)
    )


def _tree_sql(tree: Split | float, features: str) -> str:
    if not isinstance(tree, Split):
        return f"{tree!r}D"
    low = _tree_sql(tree.low, features)
    high = _tree_sql(tree.high, features)
    return f"if({features}[{tree.feature}] <= {tree.limit}, {low}, {high})"


class Calibration(NamedTuple):
    """Platt scaling: the positive-class probability is the sigmoid of ``slope * margin + intercept``."""

    slope: float
    intercept: float

    @classmethod
    def fit(cls, margins: np.ndarray, labels: np.ndarray) -> "Calibration":
        """Fit on held-out rows. Label smoothing keeps the slope finite when no row is misclassified."""
        n_positive = labels.sum()
        n_negative = (~labels).sum()
        targets = np.where(
            labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
        )
        inputs = np.column_stack([margins, np.ones(len(margins))])
        weights = np.zeros(2)
        for _ in range(CALIBRATION_STEPS):
            probs = _sigmoid(inputs @ weights)
            hessian = (inputs.T * probs * (1 - probs)) @ inputs + np.eye(2)
            weights -= np.linalg.solve(hessian, inputs.T @ (probs - targets))
        return cls(*weights.tolist())

    def probabilities(self, margins: np.ndarray) -> np.ndarray:
        """Return the calibrated probability for each margin."""
        return _sigmoid(self.slope * margins + self.intercept)

    def sql(self, margin: str) -> str:
        """Return the SQL equivalent of ``probabilities`` for the expression ``margin``."""
        return f"0.5D + 0.5D * tanh(({self.slope!r}D * ({margin}) + {self.intercept!r}D) / 2)"


def best_threshold(probabilities: np.ndarray, labels: np.ndarray, beta: float) -> float:
    """Return the threshold, in steps of 0.05, that maximizes F-beta. Ties go to the one closest to 0.5."""
    thresholds = np.array(sorted(range(1, 20), key=lambda step: abs(step - 10))) / 20
    predictions = probabilities >= thresholds[:, None]
    f_scores = (predictions & labels).sum(axis=1) / np.maximum(
        beta**2 * labels.sum() + predictions.sum(axis=1), 1
    )
    return float(thresholds[f_scores.argmax()])
