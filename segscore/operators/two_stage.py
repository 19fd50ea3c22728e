"""Two-stage model: a decision tree assigns each row to a segment, and a per-segment regression scores it."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segscore.functions.constants import constant
from segscore.functions.features import resolve_name_collisions, named
from segscore.operators.binning import BinLimits
from segscore.operators.cleaning import FillValues, fill_missing
from segscore.operators.levels import fit_levels
from segscore.operators.logistic import Regressions, fit_on_levels
from segscore.operators.thresholds import (
    BEST_F1,
    Policy,
    count_by_threshold,
    resolve_policy,
    tune_grid_thresholds,
)
from segscore.operators.tree import ROOT, SEGMENTS, Tree
from segscore.operators.tree_growth import TreeLimits, fit_tree
from segscore.sources.tables import require_columns

RESULT_COLUMNS = ("segment", "dt_proba", "lr_proba", "prediction")
_ADDED_COLUMNS = (*RESULT_COLUMNS, "leaf_path", "hot_positions")


@dataclass(frozen=True)
class TwoStageModel:
    """A fitted two-stage model. Scoring only appends columns, so it supports batch and streaming DataFrames.

    ``thresholds`` is keyed by segment and threshold type. ``fills`` holds the values used to impute
    missing features during scoring; the output retains the original nulls.
    """

    tree: Tree
    regressions: Regressions
    thresholds: Mapping[tuple[str, str], float] = field(default_factory=dict)
    fills: FillValues = field(default_factory=dict)

    def __post_init__(self):
        leaf_segments = {
            self.tree.segment(node) for node in self.tree.reachable if node.is_leaf
        }
        if missing_segments := sorted(leaf_segments - set(self.regressions.weights)):
            raise ValueError(
                f"The model has no regression for: {', '.join(missing_segments)}."
            )

    def encode(self, df: DataFrame) -> DataFrame:
        """Add ``leaf_path``, ``dt_proba``, ``segment`` and the segment's ``hot_positions``."""
        return self._route_then(self.regressions.codebook.encode, df)

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``leaf_path``, ``dt_proba``, ``segment`` and the positive-class probability ``lr_proba``."""
        return self._route_then(self.regressions.score_rows, df)

    def _route_then(
        self, second_stage: Callable[[DataFrame], DataFrame], df: DataFrame
    ) -> DataFrame:
        require_columns(df, self.regressions.codebook.features)
        backups = {name: f"_given_{name}" for name in self.fills}
        imputed_df = fill_missing(
            df.withColumns({backup: named(name) for name, backup in backups.items()}),
            self.fills,
        )
        result_df = second_stage(self.tree.route(imputed_df))
        return result_df.withColumns(
            {name: named(backup) for name, backup in backups.items()}
        ).drop(*backups.values())

    def threshold(self, policy: Policy = BEST_F1) -> Column:
        """Return an expression that looks up each row's decision threshold. Requires the ``segment`` column."""
        segment_thresholds = resolve_policy(policy, SEGMENTS, self.thresholds)
        return constant(segment_thresholds, "map<string, double>")[F.col("segment")]

    def predict(
        self, df: DataFrame, policy: Policy = BEST_F1, details: bool = True
    ) -> DataFrame:
        """Append the 0/1 ``prediction``, plus the segment and both probabilities if ``details`` is true.

        All input columns are preserved. Any that collide with an appended column are renamed by
        ``resolve_name_collisions``.
        """
        features = self.regressions.codebook.features
        added_cols = RESULT_COLUMNS if details else ["prediction"]
        require_columns(df, features)
        # Use temporary names to avoid collisions with intermediate columns of the tree or the regressions.
        temp_cols = [f"_input_{i}" for i in range(len(df.columns))]
        feature_cols = [
            F.col(temp_cols[df.columns.index(name)]).alias(name) for name in features
        ]
        scored_df = self.score(df.toDF(*temp_cols).select(*temp_cols, *feature_cols))
        result_df = scored_df.withColumn(
            "prediction", (F.col("lr_proba") >= self.threshold(policy)).cast("int")
        )
        return result_df.select(*temp_cols, *added_cols).toDF(
            *resolve_name_collisions(df.columns, added_cols), *added_cols
        )

    def explain(self, df: DataFrame, n_risks: int) -> DataFrame:
        """Like ``score``, but also add risk and protective factor counts and the names of the top risk factors."""
        return self._route_then(partial(self.regressions.explain, n_risks=n_risks), df)


class TrainingResult(NamedTuple):
    """A fitted ``model`` and its per-segment ``scores`` on the training data."""

    model: TwoStageModel
    scores: DataFrame


def fit_two_stage(
    cleaned_df: DataFrame,
    features: Sequence[str],
    label: str,
    fills: FillValues | None = None,
    counts: DataFrame | None = None,
    label_counts: DataFrame | None = None,
    tree_limits: TreeLimits = TreeLimits(),
    bin_limits: BinLimits = BinLimits(),
) -> TrainingResult:
    """Fit the tree, bins, regressions and thresholds on data with no missing values.

    ``fills`` is stored on the model to impute missing values at scoring time. ``counts``
    and ``label_counts`` are forwarded to ``fit_tree``.
    """
    if collisions := [name for name in features if name.lower() in _ADDED_COLUMNS]:
        raise ValueError(
            f"Rename these features, as scoring adds columns of the same name: {', '.join(collisions)}."
        )
    tree = fit_tree(cleaned_df, features, label, tree_limits, counts, label_counts)
    if not tree.nodes[ROOT].n_rows:
        raise ValueError("There are no rows to train on.")
    segmented_df = tree.route(cleaned_df)
    levels = fit_levels(segmented_df, features, label, ["segment"], bin_limits)
    regressions, patterns = fit_on_levels(
        segmented_df, levels, features, label, "segment"
    )
    tuned_df = tune_grid_thresholds(
        count_by_threshold(regressions.fitted_scores(patterns), ["segment"]),
        ["segment"],
    )
    model = TwoStageModel(tree, regressions, collect_thresholds(tuned_df), fills or {})
    return TrainingResult(model, regressions.score(patterns, "score"))


def collect_thresholds(tuned_df: DataFrame) -> dict[tuple[str, str], float]:
    """Collect tuned thresholds (three rows per segment) into a dict keyed by segment and threshold type."""
    return {
        (row.segment, row.threshold_type): row.threshold for row in tuned_df.collect()
    }
