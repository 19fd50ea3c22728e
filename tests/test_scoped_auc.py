"""Tests for AUC over overlapping scopes, covering shuffles, tied scores and invalid rows."""

import math
import random
import re

import pytest
from pyspark.sql import functions as F

from segscore.operators import ranking
from segscore.plans.evaluation import auc_by_scope
from segscore.sources.tables import local_table
from tests import brute_force
from tests.comparing import as_tuples

SCORE_LOG_SCHEMA = "score_id bigint, segment string, lr_proba double, single_proba double, completed int"
INVALID_ROWS = [
    (1, None, 0.5, 0.5, 1),
    (1, "high", 0.5, 0.5, 1),
    (2, "Low", None, 0.5, 0),
    (3, "Low", 0.5, math.nan, 1),
    (4, "Low", 1.5, 0.5, 0),
    (None, "Low", 0.5, 0.5, None),
]


def run_auc_by_scope(spark, data_dir, records: list[tuple]) -> list[tuple]:
    local_table(spark, records, SCORE_LOG_SCHEMA).repartition(3).write.parquet(
        str(data_dir / "past_scores.parquet")
    )
    return as_tuples(
        auc_by_scope(spark, str(data_dir)),
        "approach",
        "scope",
        "n_rows",
        "n_completed",
        "auc",
    )


def test_scores_are_exploded_by_scope_after_their_last_shuffle(spark, odd_dir, capsys):
    auc_by_scope(spark, odd_dir).explain()
    execution_order = re.findall(
        "Generate|Exchange (?:hash|range)", capsys.readouterr().out
    )[::-1]
    # The last two exchanges carry one row per group and block.
    assert execution_order[:-2] == [
        "Generate",
        "Exchange hash",
        "Exchange range",
        "Generate",
    ]


def test_ties_between_segments_count_as_half_in_every_block(spark, tmp_path):
    rng = random.Random(0)

    def sample_score() -> float:
        return (
            rng.choice([0.5, 0.0, -0.0, 1.0])
            if rng.random() < 0.3
            else round(rng.random(), 3)
        )

    records = [
        (
            n % 50 or None,
            rng.choice(["High", "Low"]),
            sample_score(),
            sample_score(),
            n % 2,
        )
        for n in range(2000)
    ]
    records += records[:100]
    expected = []
    for approach, score_index in (("Single Model", 3), ("Two-Stage", 2)):
        for scope in ("All", "High", "Low"):
            scores, labels = zip(
                *[
                    (row[score_index], row[-1])
                    for row in records
                    if scope in ("All", row[1])
                ]
            )
            expected.append(
                (
                    approach,
                    scope,
                    len(labels),
                    sum(labels),
                    pytest.approx(brute_force.auc(scores, labels)),
                )
            )
    assert run_auc_by_scope(spark, tmp_path, records + INVALID_ROWS) == expected


def test_empty_scope_is_omitted_and_single_class_auc_is_null(spark, tmp_path):
    assert run_auc_by_scope(spark, tmp_path / "empty", []) == []
    assert run_auc_by_scope(
        spark, tmp_path / "one", [*INVALID_ROWS, (5, "High", 0.2, 0.3, 0)]
    ) == [
        (approach, scope, 1, 0, None)
        for approach in ("Single Model", "Two-Stage")
        for scope in ("All", "High")
    ]


def test_scoped_auc_matches_filtered_auc_including_null_group(spark):
    df = spark.range(600).selectExpr(
        "nullif(id % 3, 0) as market", "nullif(id % 5, 0) as age", "id"
    )
    scores_df = ranking.as_scores(
        df.withColumn("label", F.col("id") % 2), F.col("id") % 32 / 32, "label"
    )
    scopes = {"older": F.col("age") >= 2, "younger": F.col("age") <= 3}
    scoped_auc_df = ranking.auc(scores_df, ["market"], scopes)
    for scope, predicate in scopes.items():
        expected_df = ranking.auc(scores_df.filter(predicate), ["market"])
        assert as_tuples(
            scoped_auc_df.filter(F.col("scope") == scope).drop("scope")
        ) == as_tuples(expected_df)
