"""The segmentation tree model and the routing of rows to its leaves."""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segscore.functions.sql_text import (
    category_text,
    compiled_apart,
    feature_as_double,
    literal,
    pick,
)
from segscore.sources.tables import require_columns

HIGH, LOW = "High", "Low"
SEGMENTS = (HIGH, LOW)
# A node's path is ROOT followed by the LEFT or RIGHT branch taken at each level.
ROOT, LEFT, RIGHT = "T", "L", "R"


@dataclass(frozen=True)
class Node:
    """A leaf, or a split that routes values above ``cut_point`` or equal to ``category`` to the right child.

    ``probability`` is the positive rate in the training data. The counts are available only for a
    tree that was fitted in this process.
    """

    path: str
    probability: float
    feature: str | None = None
    cut_point: float | None = None
    category: str | None = None
    null_side: str | None = None
    n_rows: int | None = None
    n_positive: int | None = None

    @property
    def is_leaf(self) -> bool:
        return self.feature is None

    def condition(self, side: str) -> str:
        """Format the split condition for the rows routed to ``side``."""
        if self.cut_point is not None:
            return f"{self.feature} {'<=' if side == LEFT else '>'} {self.cut_point}"
        return f"{self.feature} {'!=' if side == LEFT else '=='} {self.category!r}"


class _Interval(NamedTuple):
    """A numerically encoded split: a row goes right if ``low < value <= high`` for the input at ``input_no``."""

    input_no: int
    low: float
    high: float


class Tree:
    """A binary tree whose leaves assign rows to High or Low, using the root's probability as the threshold."""

    def __init__(self, nodes: Iterable[Node]):
        self.nodes = {
            node.path: node for node in sorted(nodes, key=lambda node: node.path)
        }
        self.reachable = list(self._walk(ROOT))

    def _walk(self, path: str) -> Iterator[Node]:
        if path not in self.nodes:
            raise ValueError(f"The tree lacks node {path}.")
        yield self.nodes[path]
        if not self.nodes[path].is_leaf:
            yield from self._walk(path + LEFT)
            yield from self._walk(path + RIGHT)

    @property
    def threshold(self) -> float:
        """The mean leaf probability of the training rows, which equals the root's probability."""
        return self.nodes[ROOT].probability

    @property
    def depth(self) -> int:
        """The number of splits on the longest root-to-leaf path."""
        return max(len(node.path) for node in self.reachable) - len(ROOT)

    def segment(self, node: Node) -> str | None:
        """Return the segment of a leaf, or None for an internal node."""
        if not node.is_leaf:
            return None
        return HIGH if node.probability >= self.threshold else LOW

    def rule(self, node: Node) -> str:
        """Combine the split conditions from the root to ``node`` into a decision rule."""
        branch_indices = range(len(ROOT), len(node.path))
        return (
            " and ".join(
                self.nodes[node.path[:i]].condition(node.path[i])
                for i in branch_indices
            )
            or "all rows"
        )

    def route(self, df: DataFrame) -> DataFrame:
        """Add each row's ``leaf_path`` and that leaf's ``dt_proba`` and ``segment``, without a shuffle.

        Each tree level is encoded as literal arrays, and rows descend one level at a time. Nested
        conditions would make the generated code grow with the tree until the JVM no longer compiles it.
        """
        routed_df = df.drop("leaf_path", "dt_proba", "segment").withColumn(
            "_place", F.lit(0)
        )
        level = [self.nodes[ROOT]]
        if self.depth:
            inputs, intervals = _encode_split_inputs(
                df, [node for node in self.reachable if not node.is_leaf]
            )
            routed_df = routed_df.withColumn(
                "_inputs", F.expr(f"array({', '.join(map(compiled_apart, inputs))})")
            )
            for _ in range(self.depth):
                next_index_sql, level = self._step_down(level, intervals)
                routed_df = routed_df.withColumn(
                    "_place", F.expr(compiled_apart(next_index_sql))
                )
        results = [
            [
                {
                    "leaf_path": leaf.path,
                    "dt_proba": leaf.probability,
                    "segment": self.segment(leaf),
                }
            ]
            for leaf in level
        ]
        result_sql = pick(
            results,
            "array<struct<leaf_path: string, dt_proba: double, segment: string>>",
            "_place",
        )
        # Use a generator so predicate pushdown does not expand every routing step into filters on the results.
        return routed_df.selectExpr("*", f"inline({result_sql})").drop(
            "_inputs", "_place"
        )

    def _step_down(
        self, level: Sequence[Node], intervals: Mapping[str, _Interval]
    ) -> tuple[str, list[Node]]:
        """Return SQL for a row's next node index (``_place``) and the next level. Leaves carry over unchanged."""
        next_level, child_indices = [], []
        for node in level:
            left = len(next_level)
            next_level += (
                [node]
                if node.is_leaf
                else [self.nodes[node.path + side] for side in (LEFT, RIGHT)]
            )
            right = len(next_level) - 1
            child_indices += [left, right, right if node.null_side == RIGHT else left]
        input_indices, lows, highs = zip(
            *[intervals.get(node.path, _Interval(0, 0, 0)) for node in level]
        )
        value = f"get(_inputs, {pick(input_indices, 'int', '_place')})"
        goes_right = f"{value} > {pick(lows, 'double', '_place')} and {value} <= {pick(highs, 'double', '_place')}"
        return (
            pick(child_indices, "int", f"3 * _place + coalesce(int({goes_right}), 2)"),
            next_level,
        )


def _encode_split_inputs(
    df: DataFrame, split_nodes: Sequence[Node]
) -> tuple[list[str], dict[str, _Interval]]:
    """Return SQL encoding each split input as a double, and the intervals by path. Category codes start at 1."""
    require_columns(df, sorted({node.feature for node in split_nodes}))
    numeric_cols = sorted(
        {node.feature for node in split_nodes if node.cut_point is not None}
    )
    codes, intervals = defaultdict(dict), {}
    for node in split_nodes:
        if node.cut_point is not None:
            intervals[node.path] = _Interval(
                numeric_cols.index(node.feature), node.cut_point, math.inf
            )
        else:
            code = codes[node.feature].setdefault(
                node.category, len(codes[node.feature]) + 1
            )
            intervals[node.path] = _Interval(
                len(numeric_cols) + list(codes).index(node.feature), code - 1, code
            )
    inputs = [feature_as_double(df.schema[name]) for name in numeric_cols] + [
        f"double(array_position({literal(list(categories), 'array<string>')}, {category_text(df.schema[name])}))"
        for name, categories in codes.items()
    ]
    return inputs, intervals
