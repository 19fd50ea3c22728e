"""Check that jobs avoid unnecessary scans, shuffles, materialized copies and column transfers to Python."""

import random
import re
from itertools import accumulate, chain, groupby, product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from segscore.kernels.running_counts import counts_up_to_here
from segscore.operators import newton, ranking, tree_growth
from segscore.operators.cleaning import fit_cleaner
from segscore.plans.any_table import train_on_any_table
from segscore.session import materialize
from segscore.sources.tables import local_table
from segscore.streaming.runtime import deduplicate_stream
from tests import brute_force
from tests.comparing import as_tuples, assert_same_rows


@pytest.mark.parametrize(
    "unlabelled, expected", [("fill", [(0, 1), (1, 5)]), ("drop", [(0, 1), (1, 2)])]
)
def test_cleaner_reports_label_counts_after_cleaning(spark, unlabelled, expected):
    df = local_table(
        spark, list(enumerate([0, 1, 1, None, None, None])), "x int, y int"
    )
    counts_df = fit_cleaner(df, ["x"], "y", unlabelled).label_counts()
    assert as_tuples(counts_df.groupBy("y").sum("n_rows")) == expected


def test_training_does_not_scan_input_for_tree_root(spark, tmp_path, monkeypatch):
    loans_df = spark.range(200).selectExpr(
        "id as income", "if(id < 60, 'late', 'paid') as state"
    )
    loans_df.write.parquet(str(tmp_path / "loans.parquet"))
    original_root, calls = tree_growth._root, []

    def root_spy(label_counts, label):
        root = original_root(label_counts, label)
        calls.append((label_counts.inputFiles(), root.n_rows, root.n_positive))
        return root

    monkeypatch.setattr(tree_growth, "_root", root_spy)
    train_on_any_table(
        spark,
        str(tmp_path),
        table="loans",
        target="state",
        positive="late",
        features=["income"],
    )
    assert calls == [([], 200, 60)]


def test_fit_does_not_rematerialize_patterns_and_survives_cache_eviction(
    spark, monkeypatch
):
    combinations = product("ab", [[], [0], [1], [0, 1]])
    records = [
        (group, hot_positions, 20, 2 * i + 1)
        for i, (group, hot_positions) in enumerate(combinations)
    ]
    schema = "group string, hot_positions array<int>, n_rows bigint, n_positive bigint"
    patterns_df = materialize(local_table(spark, records, schema))
    materialized_cols = []
    original_advanced = newton._advanced

    monkeypatch.setattr(
        newton,
        "materialize",
        lambda df: materialized_cols.append(df.columns) or materialize(df),
    )
    expected = newton.minimise(patterns_df).toArrow()
    assert ["is_done" in columns for columns in materialized_cols] == [True]

    monkeypatch.setattr(
        newton,
        "_advanced",
        lambda sums: spark.catalog.clearCache() or original_advanced(sums),
    )
    assert_same_rows(newton.minimise(patterns_df).toArrow(), expected)


def test_deduplication_sends_only_key_column_to_python(spark, capsys):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    df = spark.range(0, 900, 1, 3).select(
        key.alias("key"), F.concat(F.lit("note "), key).alias("remarks")
    )
    deduplicated_df = deduplicate_stream(materialize(df), "key")
    assert as_tuples(deduplicated_df) == [
        (i, f"note {i}") for i in range(900) if i % 3 or not i
    ]
    deduplicated_df.explain()
    assert re.search(
        r"Exchange.*ArrowEvalPython \[is_first_in_batch\(key#\w+\)",
        capsys.readouterr().out,
        re.DOTALL,
    )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.tuples(st.integers(0, 2), st.integers(0, 10**16)), max_size=8),
        max_size=6,
    )
)
def test_running_counts_carry_across_batches_and_reset_per_group(batches):
    columns = (
        [pa.array([row[i] for row in batch], pa.int64()) for i in (0, 1)]
        for batch in batches
    )
    runs = groupby(chain(*batches), lambda row: row[0])
    expected = [
        total for _, run in runs for total in accumulate(count for _, count in run)
    ]
    assert [
        total for totals in counts_up_to_here(columns) for total in totals.to_pylist()
    ] == expected


def test_auc_shuffles_aggregated_scores_once_and_keeps_null_groups_distinct(
    spark, capsys
):
    rng = random.Random(0)
    sizes = {(None, "a"): 40, ("a", None): 30, ("hot", "hot"): 1500}
    groups = {
        group: [(round(rng.random(), 3), rng.randrange(2)) for _ in range(size)]
        for group, size in sizes.items()
    }
    records = [(*group, *row) for group, rows in groups.items() for row in rows]
    df = local_table(
        spark, records, "market string, team string, proba double, label int"
    )
    auc_df = ranking.auc(
        ranking.as_scores(materialize(df.repartition(3)), "proba", "label"),
        ["market", "team"],
    )
    assert as_tuples(auc_df, "market", "team", "auc") == [
        (*group, pytest.approx(brute_force.auc(*zip(*rows))))
        for group, rows in groups.items()
    ]
    auc_df.explain()
    # One exchange to aggregate, one to sort, and two that carry one row per group and block.
    assert capsys.readouterr().out.count("Exchange") == 4
