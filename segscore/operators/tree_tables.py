"""Tree reporting tables: decision rules, feature importance and evaluation on new data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segscore.functions.metrics import impurity_drop, safe_divide
from segscore.operators.histogram import sum_counts
from segscore.operators.keys import join_null_safe
from segscore.operators.tree import HIGH, LEFT, LOW, ROOT, Tree
from segscore.sources.tables import local_table

NODE_SCHEMA = "node_path string, feature string, cut_point double, category string, null_side string, probability double"


def build_node_table(spark: SparkSession, tree: Tree) -> DataFrame:
    """Convert the tree to its storage format, with one row per node."""
    records = [
        (
            node.path,
            node.feature,
            node.cut_point,
            node.category,
            node.null_side,
            node.probability,
        )
        for node in tree.nodes.values()
    ]
    return local_table(spark, records, NODE_SCHEMA)


def build_rule_table(spark: SparkSession, tree: Tree) -> DataFrame:
    """Return each node of a fitted tree with its training counts, decision rule and ``impurity_drop``."""
    records = []
    for node in tree.reachable:
        left = tree.nodes.get(node.path + LEFT, node)
        split = (node.feature, node.cut_point, node.category)
        counts = (node.n_rows, node.n_positive, left.n_rows, left.n_positive)
        records.append(
            (
                node.path,
                *split,
                *counts,
                node.probability,
                tree.segment(node),
                tree.rule(node),
            )
        )
    schema = (
        "node_path string, feature string, cut_point double, category string, "
        "n_rows bigint, n_positive bigint, n_left bigint, positive_left bigint, "
        "probability double, segment string, rule_text string"
    )
    return _with_impurity_drop(local_table(spark, records, schema))


def _with_impurity_drop(nodes_df: DataFrame) -> DataFrame:
    n_left = F.col("n_left")
    positive_left = F.col("positive_left")
    gain = impurity_drop(
        n_left,
        positive_left,
        F.col("n_rows") - n_left,
        F.col("n_positive") - positive_left,
    )
    return nodes_df.withColumn("impurity_drop", gain).drop("n_left", "positive_left")


def input_importance(rules_df: DataFrame, inputs_df: DataFrame) -> DataFrame:
    """Compute each input's ``n_splits`` and share of the total impurity decrease, most important first.

    ``inputs_df`` has a ``feature`` column, and optionally ``category`` to distinguish one-hot indicators.
    """
    gain_sum = F.sum("impurity_drop")
    total_gain = F.lit(rules_df.agg(gain_sum).first()[0])
    importance_df = (
        rules_df.filter(F.col("feature").isNotNull())
        .groupBy(*inputs_df.columns)
        .agg(
            F.count("*").alias("n_splits"),
            safe_divide(gain_sum, total_gain).alias("importance"),
        )
    )
    joined_df = join_null_safe(
        inputs_df, F.broadcast(importance_df), inputs_df.columns, "left"
    )
    return joined_df.fillna(0, ["n_splits", "importance"]).orderBy(
        F.desc("importance"), *inputs_df.columns
    )


def feature_importance(rules_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute ``input_importance`` at the feature level, with each feature's rank in ``place``."""
    spark = rules_df.sparkSession
    ranked_rows = input_importance(
        rules_df, local_table(spark, zip(features), "feature string")
    ).collect()
    records = [(*row, rank) for rank, row in enumerate(ranked_rows, start=1)]
    return local_table(
        spark, records, "feature string, n_splits bigint, importance double, place int"
    )


def split_summary(rules_df: DataFrame) -> DataFrame:
    """Summarize ``build_rule_table`` output in one row.

    Reports the threshold, segment sizes and positive rates, tree size and training accuracy.
    """
    n_rows = F.col("n_rows")
    n_positive = F.col("n_positive")

    def sum_for_segment(segment, amount):
        return F.sum(F.when(F.col("segment") == segment, amount).otherwise(0))

    n_correct = F.when(F.col("probability") > 0.5, n_positive).otherwise(
        n_rows - n_positive
    )
    return rules_df.filter(F.col("feature").isNull()).agg(
        F.sum(n_rows).alias("n_rows"),
        F.try_divide(F.sum(n_positive), F.sum(n_rows)).alias("threshold"),
        sum_for_segment(HIGH, n_rows).alias("n_high"),
        sum_for_segment(LOW, n_rows).alias("n_low"),
        F.try_divide(
            sum_for_segment(HIGH, n_positive), sum_for_segment(HIGH, n_rows)
        ).alias("high_rate"),
        F.try_divide(
            sum_for_segment(LOW, n_positive), sum_for_segment(LOW, n_rows)
        ).alias("low_rate"),
        F.max(F.length("node_path") - len(ROOT)).alias("tree_depth"),
        F.count("*").cast("int").alias("n_leaves"),
        F.try_divide(F.sum(n_correct), F.sum(n_rows)).alias("accuracy"),
    )


def _count_by_leaf(routed_df: DataFrame, label: str) -> DataFrame:
    return routed_df.groupBy("leaf_path").agg(
        F.count("*").alias("n_rows"), F.sum(label).alias("n_positive")
    )


def audit_nodes(tree: Tree, df: DataFrame, label: str) -> DataFrame:
    """Compute each node's counts and impurity decrease on labelled data, including nodes that no row reaches.

    Rows are aggregated per leaf first, so only the counts are exploded to the leaf's ancestors.
    """
    leaf_path = F.col("leaf_path")
    path_counts_df = _count_by_leaf(tree.route(df), label).withColumn(
        "length", F.explode(F.sequence(F.lit(len(ROOT)), F.length(leaf_path)))
    )
    path_counts_df = path_counts_df.select(
        F.left(leaf_path, F.col("length")).alias("node_path"),
        (leaf_path.substr(F.col("length") + 1, F.lit(1)) == LEFT).alias("goes_left"),
        "n_rows",
        "n_positive",
    )
    nodes_df = build_node_table(df.sparkSession, tree).select(
        "node_path", "probability"
    )
    totals_df = (
        nodes_df.unionByName(path_counts_df, allowMissingColumns=True)
        .groupBy("node_path")
        .agg(
            F.max("probability").alias("stored_proba"),
            *sum_counts(),
            F.sum(F.when(F.col("goes_left"), F.col("n_rows"))).alias("n_left"),
            F.sum(F.when(F.col("goes_left"), F.col("n_positive"))).alias(
                "positive_left"
            ),
        )
        .fillna(0, ["n_rows", "n_positive"])
    )
    return _with_impurity_drop(
        totals_df.withColumn("observed_rate", F.try_divide("n_positive", "n_rows"))
    )


def reassign_segments(tree: Tree, df: DataFrame, label: str) -> DataFrame:
    """Route ``df`` and recompute ``dt_proba`` and ``segment`` from its labels, keeping ``old_segment``."""
    routed_df = (
        tree.route(df).withColumnRenamed("segment", "old_segment").drop("dt_proba")
    )
    leaves = _count_by_leaf(routed_df, label).collect()
    total_rows = sum(leaf.n_rows for leaf in leaves)
    total_positive = sum(leaf.n_positive for leaf in leaves)
    # Cross-multiply to compare rates as integers, so a leaf exactly at the mean is High at any row count.
    records = [
        (
            path,
            n_positive / n_rows,
            HIGH if n_positive * total_rows >= total_positive * n_rows else LOW,
        )
        for path, n_rows, n_positive in leaves
    ]
    leaf_lookup_df = local_table(
        df.sparkSession, records, "leaf_path string, dt_proba double, segment string"
    )
    return routed_df.join(F.broadcast(leaf_lookup_df), "leaf_path")
