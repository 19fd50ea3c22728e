"""Jobs that fit and inspect the decision tree segmenting students into High and Low completion probability."""

import json
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segscore.operators import tree_tables
from segscore.operators.histogram import is_continuous, rank_values, value_counts
from segscore.operators.profiling import get_continuous_features, feature_types
from segscore.operators.splits import find_best_splits
from segscore.operators.tree import LEFT, RIGHT, ROOT, Tree
from segscore.operators.tree_growth import TreeLimits, fit_tree
from segscore.plans import job
from segscore.plans.preparation import CleanedData, clean_enrolments
from segscore.session import run_concurrently
from segscore.sources import students
from segscore.sources.model_store import load_tree
from segscore.sources.output import Output, PartitionedTable, Version
from segscore.sources.students import FEATURES, KEY, LABEL


def _train_tree(cleaned: CleanedData, limits: TreeLimits = TreeLimits()) -> Tree:
    return fit_tree(
        cleaned.rows, FEATURES, LABEL, limits, cleaned.counts, cleaned.label_counts
    )


def _list_tree_inputs(counts: DataFrame) -> DataFrame:
    """Return the candidate split inputs: one row per continuous feature and one per categorical value."""
    is_categorical = ~F.col("feature").isin(get_continuous_features(counts, FEATURES))
    non_null_counts = counts.filter(F.col("category").isNotNull())
    return non_null_counts.select(
        "feature", F.when(is_categorical, F.col("category")).alias("category")
    ).distinct()


def write_segments(
    cleaned: CleanedData, out: Version, limits: TreeLimits = TreeLimits()
) -> None:
    """Fit the tree and write it along with its summary tables and the ``segmented`` rows."""
    tree = _train_tree(cleaned, limits)
    run_concurrently(
        out.spark,
        lambda: out.write(
            segmented=PartitionedTable(tree.route(cleaned.rows), ["segment"])
        ),
        lambda: _write_tree(tree, cleaned.counts, out),
    )
    out.write_text(
        "tree_settings.json",
        json.dumps({"threshold": tree.threshold, **asdict(limits)}),
    )


def _write_tree(tree: Tree, counts: DataFrame, out: Version) -> None:
    rules = tree_tables.build_rule_table(out.spark, tree)
    out.write(
        split_summary=tree_tables.split_summary(rules),
        feature_importance=tree_tables.feature_importance(rules, FEATURES),
        tree_rules=students.with_domain_column_names(rules),
        model_nodes=tree_tables.build_node_table(out.spark, tree),
        tree_inputs=_list_tree_inputs(counts),
        feature_types=feature_types(counts),
    )


@job
def tree_segmentation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit the tree on the cleaned enrolments and segment them at its mean predicted probability.

    ``data_dir`` contains either the raw enrolments or the output of ``clean_training_table``.
    """
    cleaned = clean_enrolments(spark, data_dir)
    with Output(spark, output).new_version() as out:
        write_segments(cleaned, out)
    binary_path = F.translate("leaf_path", ROOT + LEFT + RIGHT, "101")
    leaf_id = F.conv(binary_path, 2, 10).cast("bigint").alias("leaf_id")
    return out.read("segmented").select(KEY, LABEL, leaf_id, "dt_proba", "segment")


def _fit_tree_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return tree_tables.build_rule_table(
        spark, _train_tree(clean_enrolments(spark, data_dir))
    )


@job
def tree_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the tree and return each node as a decision rule that can be validated against the data."""
    return _fit_tree_rules(spark, data_dir).drop("n_positive", "impurity_drop")


@job
def tree_split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the tree and return a one-row summary: threshold, segment sizes and rates, tree size and accuracy."""
    return tree_tables.split_summary(_fit_tree_rules(spark, data_dir))


@job
def tree_feature_importance(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit the tree and rank features by impurity decrease. Per-input importance is written but not returned."""
    cleaned = clean_enrolments(spark, data_dir)
    tree, inputs = run_concurrently(
        spark, lambda: _train_tree(cleaned), lambda: _list_tree_inputs(cleaned.counts)
    )
    rules = tree_tables.build_rule_table(spark, tree)
    published = Output(spark, output).publish(
        feature_importance=tree_tables.feature_importance(rules, FEATURES),
        input_importance=tree_tables.input_importance(rules, inputs),
    )
    return published.read("feature_importance")


@job
def exact_tree_top_levels(
    spark: SparkSession, data_dir: str, depth: int = 3
) -> DataFrame:
    """Fit only the top ``depth`` levels of the tree, whose rules are reported to management."""
    tree = _train_tree(clean_enrolments(spark, data_dir), TreeLimits(max_depth=depth))
    nodes = students.with_domain_column_names(tree_tables.build_rule_table(spark, tree))
    return nodes.select(
        "node_path", "feature", "cut_point", "category", "n_rows", "n_completed"
    )


@job
def best_split_per_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all values of each feature for the split with the largest impurity decrease."""
    ranked = rank_values(
        value_counts(
            students.read_labelled_enrolments(spark, data_dir), FEATURES, LABEL
        )
    )
    gain_per_row = F.col("impurity_drop") / (F.col("n_left") + F.col("n_right"))
    splits = find_best_splits(ranked, is_continuous(), TreeLimits().min_leaf_rows)
    return splits.select(
        "feature",
        "cut_point",
        "category",
        "n_left",
        "n_right",
        gain_per_row.alias("gain"),
    )


def _prepare_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return students.read_labelled_enrolments(spark, data_dir).fillna(
        students.SCORING_FILLS
    )


@job
def stored_tree_node_audit(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Evaluate each node of the stored tree on labelled data to check which splits still reduce impurity."""
    tree = load_tree(spark, model_dir or data_dir)
    return students.with_domain_column_names(
        tree_tables.audit_nodes(tree, _prepare_history(spark, data_dir), LABEL)
    )


@job
def stored_tree_resplit(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Keep the stored rules, recompute leaf probabilities from current labels and resegment at the new mean."""
    tree = load_tree(spark, model_dir or data_dir)
    resegmented = tree_tables.reassign_segments(
        tree, _prepare_history(spark, data_dir), LABEL
    )
    return resegmented.select(KEY, "leaf_path", "old_segment", "dt_proba", "segment")
