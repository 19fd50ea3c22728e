"""Tests for fitting the segmentation tree and routing rows through it."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from segscore.kernels import node_counts
from segscore.operators import cell_search, tree_tables
from segscore.operators.tree import Node, Tree
from segscore.operators.tree_growth import TreeLimits, fit_tree
from segscore.plans import common_sql, segmentation
from segscore.plans.preparation import clean_enrolments
from segscore.sources.model_store import load_tree
from segscore.sources.students import FEATURES
from segscore.sources.tables import local_table, read_table
from tests import brute_force
from tests.comparing import as_tuples, sql_to_pandas


@pytest.fixture(scope="module", params=["small_dir", "medium_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def segmented(spark, data_dir, tmp_path_factory) -> tuple[pd.DataFrame, str]:
    """Return the cleaned rows joined to the segmentation result, and the job's output directory."""
    output = str(tmp_path_factory.mktemp("segmentation"))
    result = segmentation.tree_segmentation(spark, data_dir, output).toPandas()
    cleaned = sql_to_pandas(common_sql.CLEANED, data_dir)
    rows = cleaned.merge(result, on=["enrolment_id", "completed"], validate="1:1")
    assert len(rows) == len(cleaned) == len(result)
    return rows, output


def test_leaves_predict_completion_rate_and_segments_split_at_mean(segmented):
    rows, _ = segmented
    leaves = rows.groupby("leaf_id")["completed"]
    assert leaves.size().min() >= 50
    assert (
        rows["dt_proba"] == leaves.transform("sum") / leaves.transform("size")
    ).all()
    assert (
        rows["segment"]
        == np.where(rows["dt_proba"] >= rows["completed"].mean(), "High", "Low")
    ).all()


def test_tree_gains_match_exhaustive_split_search(spark, segmented):
    rows, output = segmented
    exact_gains = brute_force.greedy_tree_gains(rows, FEATURES)
    total_gain = brute_force.impurity_decrease(
        rows["completed"].to_numpy(), rows["leaf_id"].to_numpy()
    )
    assert total_gain == pytest.approx(exact_gains.total())
    ranked = as_tuples(
        read_table(spark, output, "feature_importance"),
        "place",
        "importance",
        "feature",
    )
    assert ranked == sorted(ranked, key=lambda row: (-row[1], row[2]))
    assert sum(importance for _, importance, _ in ranked) == pytest.approx(1)
    expected = {name: exact_gains[name] / exact_gains.total() for name in FEATURES}
    assert {name: importance for _, importance, name in ranked} == pytest.approx(
        expected
    )


def test_applying_rules_reproduces_node_counts(spark, segmented):
    rows, output = segmented
    rows_by_path = {"T": rows}
    for node in read_table(spark, output, "tree_rules").orderBy("node_path").collect():
        node_rows = rows_by_path.pop(node.node_path)
        assert (len(node_rows), node_rows["completed"].mean()) == (
            node.n_rows,
            pytest.approx(node.probability),
        )
        assert len(node.node_path) <= 11 and node.rule_text.count(" and ") == max(
            0, len(node.node_path) - 2
        )
        if node.feature is None:
            assert (
                set(node_rows["segment"]) == {node.segment}
                and node_rows["leaf_id"].nunique() == 1
            )
            continue
        values = node_rows[node.feature]
        if node.cut_point is None:
            goes_right = values == (
                node.category if values.dtype == object else float(node.category)
            )
        else:
            goes_right = values > node.cut_point
        rows_by_path |= {
            node.node_path + "L": node_rows[~goes_right],
            node.node_path + "R": node_rows[goes_right],
        }
    assert not rows_by_path


def test_summary_and_saved_tree_match_segmented_rows(spark, segmented):
    rows, output = segmented
    high, low = (rows["completed"][rows["segment"] == name] for name in ("High", "Low"))
    tree = load_tree(spark, output)
    rate = rows["completed"].mean()
    accuracy = ((rows["dt_proba"] > 0.5) == rows["completed"]).mean()
    stats = (
        len(high),
        len(low),
        high.mean(),
        low.mean(),
        tree.depth,
        rows["leaf_id"].nunique(),
    )
    summary = read_table(spark, output, "split_summary").first()
    assert tuple(summary) == pytest.approx((len(rows), rate, *stats, accuracy))
    assert tree.threshold == pytest.approx(rate)


def test_standalone_tree_jobs_are_consistent(spark, odd_dir, tmp_path):
    rules = segmentation.tree_rules(spark, odd_dir)
    n_splits = rules.where(F.col("feature").isNotNull()).count()
    assert (
        segmentation.tree_split_summary(spark, odd_dir).first().n_leaves == n_splits + 1
    )
    features = segmentation.tree_feature_importance(spark, odd_dir, str(tmp_path))
    assert features.agg(F.sum("n_splits")).first()[0] == n_splits
    inputs = (
        read_table(spark, str(tmp_path), "input_importance")
        .groupBy("feature")
        .sum("importance")
    )
    nonzero_importances = {
        name: importance for name, importance in as_tuples(inputs) if importance
    }
    assert nonzero_importances == pytest.approx(
        dict(as_tuples(features.where("n_splits > 0"), "feature", "importance"))
    )


@pytest.mark.parametrize(
    "max_cells", [cell_search.MAX_CELLS, -1], ids=["by cells", "by values"]
)
@pytest.mark.parametrize(
    "records",
    [
        [],
        [(i, i % 2) for i in range(99)],
        [(i, 0) for i in range(300)],
        [(None, 0), (None, 1)] * 80,
    ],
    ids=["no rows", "too few rows", "one class", "no values"],
)
def test_unsplittable_input_yields_single_leaf_in_high_segment(
    spark, monkeypatch, max_cells, records
):
    monkeypatch.setattr(cell_search, "MAX_CELLS", max_cells)
    df = local_table(spark, records, "x int, y int")
    tree = fit_tree(df, ["x"], "y")
    assert list(tree.nodes) == ["T"]
    assert as_tuples(tree.route(df), "segment") == [("High",)] * len(records)
    assert as_tuples(
        tree_tables.feature_importance(tree_tables.build_rule_table(spark, tree), ["x"])
    ) == [("x", 0, 0.0, 1)]


def test_numeric_nulls_follow_larger_branch_and_categorical_nulls_go_left(spark):
    records = [
        (i, "common" if i >= 60 else f"rare {i}", int(i >= 60)) for i in range(200)
    ]
    df = local_table(spark, records, "x int, kind string, y int")
    numeric_root, categorical_root = (
        fit_tree(df, [name], "y").nodes["T"] for name in ("x", "kind")
    )
    assert (numeric_root.cut_point, numeric_root.null_side) == (59.5, "R")
    assert (categorical_root.category, categorical_root.null_side) == ("common", "L")


def test_high_cardinality_categories_fall_back_to_table_search(spark, monkeypatch):
    records = [(f"kind {i % 5}", int(i % 5 == 3 or i % 15 == 0)) for i in range(600)]
    monkeypatch.setattr(cell_search, "MAX_CELLS", 2)
    tree = fit_tree(
        local_table(spark, records, "kind string, y int"),
        ["kind"],
        "y",
        TreeLimits(max_depth=2),
    )
    assert [node.category for node in tree.reachable if not node.is_leaf] == [
        "kind 3",
        "kind 0",
    ]


def test_tree_with_few_bins_matches_exhaustive_split_search(spark, odd_dir):
    tree = fit_tree(
        clean_enrolments(spark, odd_dir).rows,
        FEATURES,
        "completed",
        TreeLimits(n_ranges=3),
    )
    gains = (
        tree_tables.build_rule_table(spark, tree)
        .dropna(subset="feature")
        .groupBy("feature")
        .sum("impurity_drop")
    )
    exact_gains = brute_force.greedy_tree_gains(
        sql_to_pandas(common_sql.CLEANED, odd_dir), FEATURES
    )
    assert dict(as_tuples(gains)) == pytest.approx(dict(exact_gains))


def test_tree_is_independent_of_partitioning_and_nodes_per_pass(
    spark, odd_dir, monkeypatch
):
    cleaned = clean_enrolments(spark, odd_dir).rows
    limits = TreeLimits(max_depth=4, n_ranges=16)
    expected = fit_tree(cleaned, FEATURES, "completed", limits).nodes
    monkeypatch.setattr(cell_search, "MAX_CELLS_PER_PASS", 250)
    assert (
        fit_tree(cleaned.repartition(40), FEATURES, "completed", limits).nodes
        == expected
    )


def create_narrow_income_bands(spark, n_rows: int):
    """Generate rows whose positive labels cluster in bands of 60 consecutive incomes, far narrower than a bin."""
    income = F.col("id") * 7919 % n_rows
    completed = (income % (n_rows // 10) < 60) | (F.xxhash64("id") % 500 == 0)
    noise = F.xxhash64("id", "id") % 3000
    columns = (
        income.alias("income"),
        noise.alias("noise"),
        completed.cast("int").alias("completed"),
    )
    return spark.range(n_rows).select(*columns)


def test_splits_within_bins_are_found_in_two_passes_per_level(spark, monkeypatch):
    df = create_narrow_income_bands(spark, 220_000)
    features = ["income", "noise"]
    passes = []
    monkeypatch.setattr(cell_search, "MAX_PROBE_VALUES", 5000)
    monkeypatch.setattr(
        cell_search, "in_few_tasks", lambda packed: passes.append(packed) or packed
    )
    tree = fit_tree(df, features, "completed")
    gains = (
        tree_tables.build_rule_table(spark, tree)
        .dropna(subset="feature")
        .groupBy("feature")
        .sum("impurity_drop")
    )
    assert dict(as_tuples(gains)) == pytest.approx(
        dict(brute_force.greedy_tree_gains(df.toPandas(), features))
    )
    assert len(passes) <= 2 * tree.depth


def test_tree_is_independent_of_size_limits(spark, monkeypatch):
    def fit_nodes() -> dict:
        return fit_tree(
            create_narrow_income_bands(spark, 6000),
            ["noise", "income"],
            "completed",
            TreeLimits(4, n_ranges=8),
        ).nodes

    expected = fit_nodes()
    monkeypatch.setattr(cell_search, "MAX_PROBE_VALUES", 100)
    monkeypatch.setattr(node_counts, "MAX_HELD_VALUES", 10)
    assert fit_nodes() == expected
    monkeypatch.setattr(cell_search, "MAX_CELLS", 1)
    assert fit_nodes() == expected


def test_fit_rejects_nulls_in_numeric_features(spark):
    df = local_table(spark, [(i or None, i % 2) for i in range(200)], "x int, y int")
    with pytest.raises(Exception, match="Fill the missing values of x"):
        fit_tree(df, ["x"], "y")


def test_tree_rejects_split_with_missing_child():
    with pytest.raises(ValueError, match="lacks node TR"):
        Tree([Node("T", 0.5, "x", 1.0), Node("TL", 0.2)])
