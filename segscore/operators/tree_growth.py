"""Level-wise training of the segmentation tree.

MLlib's trees are unsuitable: the classifier merges sibling leaves that predict the same class, losing their
probabilities, and both the classifier and regressor need a one-hot encoded vector per row and choose split
candidates from a sample. Here the fitted tree is independent of row order and partitioning.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segscore.functions.features import numeric_features
from segscore.operators.cell_search import CellSearch, list_cells
from segscore.operators.histogram import rank_values, value_counts
from segscore.operators.profiling import get_continuous_features
from segscore.operators.splits import Split, find_best_splits
from segscore.operators.tree import LEFT, RIGHT, ROOT, Node, Tree
from segscore.session import run_concurrently
from segscore.sources.tables import TooLargeError

# Takes the current nodes and the paths of splittable leaves; returns their best splits keyed by path.
Search = Callable[[Mapping[str, Node], Sequence[str]], dict[str, Split]]


@dataclass(frozen=True)
class TreeLimits:
    """Tree size limits and the number of ranges used in the initial search of a continuous feature.

    Ranges only prune cut points that cannot be optimal, so ``n_ranges`` affects cost but never the fitted tree.
    """

    max_depth: int = 10
    min_leaf_rows: int = 50
    n_ranges: int = 1024

    def __post_init__(self):
        if self.max_depth < 0 or self.min_leaf_rows < 1 or self.n_ranges < 2:
            raise ValueError(
                "A tree needs a depth of 0 or more, leaves of at least one row and two ranges to cut."
            )


def fit_tree(
    rows: DataFrame,
    features: Sequence[str],
    label: str,
    limits: TreeLimits = TreeLimits(),
    counts: DataFrame | None = None,
    label_counts: DataFrame | None = None,
) -> Tree:
    """Fit a decision tree on cleaned rows using Gini impurity and exact greedy split search.

    Ties go to the earlier feature, then to the smaller value.
    Passing precomputed ``counts`` (the ``value_counts`` of these features) or ``label_counts`` (a DataFrame
    with the label and ``n_rows``) saves one pass over the data each.
    """
    counts = value_counts(rows, features) if counts is None else counts
    label_counts = (
        rows.withColumn("n_rows", F.lit(1)) if label_counts is None else label_counts
    )
    root, search = run_concurrently(
        rows.sparkSession,
        lambda: _root(label_counts, label),
        lambda: _choose_search(rows, features, label, limits, rank_values(counts)),
    )
    nodes, frontier = {ROOT: root}, [ROOT]
    for _ in range(limits.max_depth):
        splittable_paths = [
            path for path in frontier if _can_split(nodes[path], limits)
        ]
        if not splittable_paths:
            break
        splits = search(nodes, splittable_paths)
        nodes |= {
            node.path: node
            for path, split in splits.items()
            for node in _split_node(nodes[path], split)
        }
        frontier = [path + side for path in splits for side in (LEFT, RIGHT)]
    return _assign_null_directions(nodes, numeric_features(rows, features))


def _choose_search(
    rows: DataFrame,
    features: Sequence[str],
    label: str,
    limits: TreeLimits,
    ranked_df: DataFrame,
) -> Search:
    try:
        cells = list_cells(ranked_df, limits.n_ranges, limits.min_leaf_rows)
    except TooLargeError:
        return _build_value_search(
            rows,
            features,
            label,
            get_continuous_features(ranked_df, features),
            limits.min_leaf_rows,
        )
    return CellSearch(rows, features, label, cells, limits.min_leaf_rows)


def _build_value_search(
    rows: DataFrame,
    features: Sequence[str],
    label: str,
    continuous_cols: Sequence[str],
    min_leaf_rows: int,
) -> Search:
    """Build a split search for any number of candidates. Each level's counts per node and value stay distributed."""
    by = ["leaf_path"]

    def search(
        nodes: Mapping[str, Node], splittable_paths: Sequence[str]
    ) -> dict[str, Split]:
        routed_df = (
            Tree(nodes.values())
            .route(rows)
            .filter(F.col("leaf_path").isin(splittable_paths))
        )
        ranked_df = rank_values(value_counts(routed_df, features, label, by), by)
        # Collects at most one row per splittable node and feature.
        splits = find_best_splits(
            ranked_df, F.col("feature").isin(continuous_cols), min_leaf_rows, by
        ).collect()
        ascending_splits = sorted(
            splits, key=lambda row: (row.impurity_drop, -features.index(row.feature))
        )
        return {
            row.leaf_path: Split(*[row[name] for name in Split._fields])
            for row in ascending_splits
        }

    return search


def _can_split(node: Node, limits: TreeLimits) -> bool:
    return node.n_rows >= 2 * limits.min_leaf_rows and 0 < node.n_positive < node.n_rows


def _root(label_counts: DataFrame, label: str) -> Node:
    n_rows, n_positive = label_counts.agg(
        F.sum("n_rows"), F.sum(F.col("n_rows") * F.col(label))
    ).first()
    return _make_leaf(ROOT, n_rows or 0, n_positive or 0)


def _make_leaf(path: str, n_rows: int, n_positive: int) -> Node:
    return Node(
        path,
        n_positive / n_rows if n_rows else 0.0,
        n_rows=n_rows,
        n_positive=n_positive,
    )


def _split_node(node: Node, split: Split) -> Iterable[Node]:
    return (
        replace(
            node,
            feature=split.feature,
            cut_point=split.cut_point,
            category=split.category,
        ),
        _make_leaf(
            node.path + LEFT,
            node.n_rows - split.n_right,
            node.n_positive - split.positive_right,
        ),
        _make_leaf(node.path + RIGHT, split.n_right, split.positive_right),
    )


def _assign_null_directions(
    nodes: Mapping[str, Node], numeric_cols: Sequence[str]
) -> Tree:
    """Set each split's default direction for nulls, which do not occur in the training data.

    Numeric nulls go to the larger child. Other nulls match no category and go left.
    """

    def get_null_side(node: Node) -> str:
        right_is_larger = (
            nodes[node.path + RIGHT].n_rows > nodes[node.path + LEFT].n_rows
        )
        return RIGHT if node.feature in numeric_cols and right_is_larger else LEFT

    return Tree(
        node if node.is_leaf else replace(node, null_side=get_null_side(node))
        for node in nodes.values()
    )
