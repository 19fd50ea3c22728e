"""Per-group L2-regularized logistic regression on dummy variables.

Each model minimizes total log loss plus half the sum of squared coefficients. The intercept is not
regularized and variables are not rescaled.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segscore.kernels.newton_steps import INTERCEPT_POSITION
from segscore.operators import newton
from segscore.operators.codebook import Codebook, Group
from segscore.operators.levels import fit_levels
from segscore.operators.matrix import build_level_matrix
from segscore.operators.ordered import get_top_n_per_group
from segscore.session import materialize

INTERCEPT = "Intercept"


@dataclass(frozen=True)
class Regressions:
    """Per-group models. ``weights`` are in log odds: the codebook's variables in order, then the intercept.

    A group trained on a single class has an infinite intercept and always predicts that class.
    ``support`` holds the number of training rows for each weight, if available.
    """

    codebook: Codebook
    weights: Mapping[Group, Sequence[float]]
    support: Mapping[Group, Sequence[int]] = field(default_factory=dict)

    @property
    def fitted_groups(self) -> list[Group]:
        """The groups whose training data contained both classes."""
        return [
            group
            for group, weights in self.weights.items()
            if math.isfinite(weights[-1])
        ]

    def score_rows(self, df: DataFrame, output_col: str = "lr_proba") -> DataFrame:
        """Add the predicted probability of label 1. ``df`` must contain the feature and group columns."""
        return self.codebook.sum_weights(df, self.weights, output_col).withColumn(
            output_col, _sigmoid(F.col(output_col))
        )

    def score(self, encoded_df: DataFrame, output_col: str = "lr_proba") -> DataFrame:
        """Add the predicted probability of label 1 to encoded rows or patterns."""
        terms = [
            F.coalesce(F.get("_weights", i), F.lit(0.0))
            for i in range(len(self.codebook.features))
        ]
        intercept = self.codebook.per_group(
            {group: weights[-1] for group, weights in self.weights.items()}, "double"
        )
        weighted_df = self.codebook.with_entries(
            encoded_df, self.weights, "double", "_weights"
        )
        return weighted_df.withColumn(output_col, _sigmoid(sum(terms, intercept))).drop(
            "_weights"
        )

    def explain(self, df: DataFrame, n_risks: int) -> DataFrame:
        """Score rows, count the variables that lower and raise each score, and list the top ``n_risks`` risks."""
        codebook = self.codebook
        scored = self.score_rows(df)
        for column, entries, dtype in (
            ("_weights", self.weights, "double"),
            ("_names", codebook.variables, "string"),
        ):
            scored, terms = codebook.terms(scored, entries, dtype, 0)
            scored = scored.withColumn(
                column, F.expr(f"array({', '.join(terms)})")
            ).drop(*codebook.working_columns)

        def count_factors(condition: str) -> Column:
            return F.expr(
                " + ".join(
                    f"int(_worst_first[{i}]._weights {condition})"
                    for i in range(len(terms))
                )
            )

        return (
            scored.withColumn(
                "_worst_first", F.sort_array(F.arrays_zip("_weights", "_names"))
            )
            .withColumns(
                {
                    "n_risk_factors": count_factors("< 0"),
                    "n_protective_factors": count_factors("> 0"),
                }
            )
            .withColumn(
                "main_risks",
                F.slice(
                    "_worst_first._names", 1, F.least("n_risk_factors", F.lit(n_risks))
                ),
            )
            .drop("_weights", "_names", "_worst_first")
        )

    def fitted_scores(self, patterns: DataFrame) -> DataFrame:
        """Return the patterns of the fitted groups with a ``score`` column for evaluation."""
        return self.score(
            patterns.filter(F.col(self.codebook.by).isin(self.fitted_groups)), "score"
        )

    def weight_table(self, spark: SparkSession) -> DataFrame:
        """Return ``variable_name``, ``n_rows`` and ``coefficient`` for every group, including intercepts."""
        names = {
            group: [*self.codebook.variables[group], INTERCEPT]
            for group in self.weights
        }
        support = {
            group: self.support.get(group, [None] * len(names[group]))
            for group in names
        }
        schema = "variable_name string, n_rows bigint, coefficient double"
        table = self.codebook.position_table(
            spark, schema, names, support, self.weights
        )
        return self.codebook.with_all_names(table).drop("position")

    def coefficient_table(self, spark: SparkSession) -> DataFrame:
        """Return the ``weight_table`` of the fitted groups, with ``odds_ratio`` and ``direction``."""
        fitted_weights = {group: self.weights[group] for group in self.fitted_groups}
        coefficient = F.col("coefficient")
        derived_cols = {
            "odds_ratio": F.exp(coefficient),
            "direction": F.when(coefficient > 0, "Positive").otherwise("Negative"),
        }
        return (
            Regressions(self.codebook, fitted_weights, self.support)
            .weight_table(spark)
            .withColumns(derived_cols)
        )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def count_patterns(
    encoded_df: DataFrame, label_col: str, by: Sequence[str]
) -> DataFrame:
    """Aggregate identically encoded rows into one *pattern* with ``n_rows`` and ``n_positive``.

    Patterns are sufficient for fitting and evaluation, and their number plateaus as the row count grows.
    """
    return materialize(_aggregate_patterns(encoded_df, label_col, by))


def _aggregate_patterns(df: DataFrame, label_col: str, by: Sequence[str]) -> DataFrame:
    return df.groupBy(*by, "hot_positions").agg(
        F.count("*").alias("n_rows"), F.sum(label_col).alias("n_positive")
    )


def fit_regressions(patterns: DataFrame, codebook: Codebook) -> Regressions:
    """Fit a regression for every group in the codebook from the output of ``count_patterns``."""
    keyed_patterns = patterns.withColumn(
        "group", codebook.group_no().cast("string")
    ).dropna(subset="group")
    solution = newton.minimise(keyed_patterns).toArrow()
    weights = {}
    support = {}
    for group_no, (group, names) in enumerate(codebook.variables.items()):
        fit = solution.filter(pc.equal(solution["group"], str(group_no)))
        # An empty group predicts 0. The intercept's position is -1, which indexes the last element.
        coefficients = np.append(np.zeros(len(names)), -np.inf)
        n_rows = np.zeros(len(names) + 1, np.int64)
        coefficients[fit["position"].to_numpy()], n_rows[fit["position"].to_numpy()] = (
            fit["coefficient"],
            fit["n_rows"],
        )
        weights[group], support[group] = coefficients.tolist(), n_rows.tolist()
    return Regressions(codebook, weights, support)


def compute_variable_totals(
    encoded_df: DataFrame, codebook: Codebook, *agg_exprs: Column
) -> dict[Group, np.ndarray]:
    """Compute each aggregate per group over the rows where each variable is active, followed by the group total."""
    total_position = -1
    totals_df = (
        encoded_df.withColumn("group_no", codebook.group_no())
        .withColumn(
            "position", F.explode(F.array_append("hot_positions", total_position))
        )
        .groupBy("group_no", "position")
        .agg(*agg_exprs)
    )
    totals = [
        np.zeros((len(agg_exprs), len(names) + 1), np.int64)
        for names in codebook.variables.values()
    ]
    # Safe to collect: at most one row per variable and group in the codebook.
    for group_no, position, *sums in totals_df.collect():
        if group_no is not None:
            totals[group_no][:, position] = sums
    return dict(zip(codebook.variables, totals))


def fit_on_levels(
    df: DataFrame, levels: DataFrame, features: Sequence[str], label_col: str, by: str
) -> tuple[Regressions, DataFrame]:
    """Encode ``df`` using its ``fit_levels`` table and fit. Return the models and the patterns for evaluation."""
    codebook = Codebook.from_levels(levels, features, by)
    patterns = count_patterns(codebook.encode(df), label_col, [by])
    return fit_regressions(patterns, codebook), patterns


def fit_groups(
    df: DataFrame, features: Sequence[str], label_col: str, by: str
) -> tuple[Regressions, DataFrame]:
    """Fit feature types, cut points, categories and a regression independently for each group."""
    return fit_on_levels(
        df, fit_levels(df, features, label_col, [by]), features, label_col, by
    )


def fit_many_groups(
    df: DataFrame, key: str, features: Sequence[str], label_col: str, by: str
) -> DataFrame:
    """Fit like ``fit_groups`` for any number of groups, returning a DataFrame of weights with ``odds_ratio``.

    ``key`` must uniquely identify each row. Single-class groups are excluded.
    """
    matrix = build_level_matrix(
        df, key, fit_levels(df, features, label_col, [by]), features, by
    )
    group = F.col(by).cast("string")
    # Range partitioning colocates a small group's patterns and spreads a large group over many tasks.
    patterns = materialize(
        _aggregate_patterns(matrix.rows, label_col, [by]).repartitionByRange(
            by, F.xxhash64("hot_positions")
        )
    )
    weights = materialize(newton.minimise(patterns.withColumn("group", group)))

    is_intercept = F.col("position") == INTERCEPT_POSITION
    intercepts = weights.filter(is_intercept & (F.abs("coefficient") < math.inf))
    variables = matrix.variables.select(
        group.alias("group"), "position", "variable_name"
    )
    fitted_weights = (
        variables.join(intercepts, "group", "semi")
        .join(weights, ["group", "position"], "left")
        .fillna(0)
    )
    return fitted_weights.unionByName(
        intercepts.withColumn("variable_name", F.lit(INTERCEPT))
    ).select(
        F.col("group").cast(df.schema[by].dataType).alias(by),
        "variable_name",
        "n_rows",
        "coefficient",
        F.exp("coefficient").alias("odds_ratio"),
    )


def get_top_variables(weights: DataFrame, by: Sequence[str], top_n: int) -> DataFrame:
    """Return each group's ``top_n`` variables by absolute coefficient, labelled as protective or risk factors."""
    coefficient = F.col("coefficient")
    variables = weights.filter(F.col("variable_name") != INTERCEPT)
    top_variables = get_top_n_per_group(
        variables, by, [F.abs(coefficient).desc(), "variable_name"], top_n
    )
    return top_variables.withColumn(
        "factor_kind", F.when(coefficient > 0, "protective").otherwise("risk")
    )
