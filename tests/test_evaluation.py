"""Edge case tests for AUC, threshold tuning and metric bands."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from segscore.functions.metrics import auc_band, iv_strength
from segscore.operators import ranking, thresholds
from segscore.operators.evaluation import (
    approximate_auc,
    compare_approaches,
    recommend_approach,
)
from segscore.operators.information import screen_features
from segscore.plans import common_sql, evaluation
from segscore.sources.tables import local_table
from tests import brute_force
from tests.comparing import as_tuples, sql_to_pandas


def create_scores_df(spark, records: list[tuple]):
    return local_table(
        spark, records, "scope string, score double, n_rows bigint, n_positive bigint"
    )


def test_threshold_buckets_are_exact_at_float_boundaries(spark):
    records = [(str(pct), pct / 100, 1, 1) for pct in range(10, 90)]
    records += [
        (str(pct - 1), math.nextafter(pct / 100, 0), 1, 1) for pct in range(10, 90)
    ]
    actual = as_tuples(
        thresholds.count_by_threshold(create_scores_df(spark, records), ["scope"]),
        "threshold_pct",
        "scope",
    )
    assert actual == [(pct, str(pct)) for pct in range(9, 90)]


def test_tied_thresholds_resolve_to_lowest(spark):
    scores_df = create_scores_df(
        spark, [("apart", 0.3, 5, 0), ("apart", 0.7, 5, 5), ("no positives", 0.6, 3, 0)]
    )
    tuned_df = thresholds.tune_grid_thresholds(
        thresholds.count_by_threshold(scores_df, ["scope"]), ["scope"]
    )
    actual = [
        row[2] for row in as_tuples(tuned_df, "scope", "threshold_type", "threshold")
    ]
    assert actual == [0.31, 0.31, 0.5, 0.1, 0.1, 0.5]


def test_auc_counts_ties_as_half_and_does_not_overflow(spark):
    scale = 10**13
    records = [
        ("huge", 0.2, 3 * scale, scale),
        ("huge", 0.8, 3 * scale, 2 * scale),
        ("tied", 0.5, 9, 4),
        (None, 0.5, 2, 2),
    ]
    actual = as_tuples(
        ranking.auc(create_scores_df(spark, records), ["scope"]), "scope", "auc"
    )
    assert actual == [(None, None), ("huge", pytest.approx(2 / 3)), ("tied", 0.5)]


def test_roc_curve_drops_only_points_between_equal_steps(spark):
    records = [
        ("a", score, 1, label)
        for score, label in [(0.9, 1), (0.8, 1), (0.7, 1), (0.6, 0), (0.5, 0), (0.4, 0)]
    ]
    points = as_tuples(
        ranking.roc_points(create_scores_df(spark, records), ["scope"]),
        "tp",
        "fp",
        "threshold",
    )
    assert points == [(0, 0, None), (1, 0, 0.9), (3, 0, 0.7), (3, 3, 0.4)]


@pytest.mark.parametrize(
    ("scopes", "verdict"),
    [
        ({"High": 9, "Low": 9, "All": 7}, "Two-Stage"),
        ({"High": 9, "Low": 9, "All": 9}, "Single Model"),
        ({"High": 9, "All": 7}, "Single Model"),
        ({}, "Single Model"),
    ],
)
def test_two_stage_is_recommended_only_if_strictly_better(spark, scopes, verdict):
    records = [
        row
        for scope, tp in scopes.items()
        for row in [(scope, 0.8, 10, tp), (scope, 0.2, 10, 10 - tp)]
    ]
    assert as_tuples(
        recommend_approach(compare_approaches(create_scores_df(spark, records))),
        "recommended",
    ) == [(verdict,)]


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_approximate_auc_is_within_tolerance_in_every_market(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    pdf = sql_to_pandas(common_sql.SEGMENT_SCORES, data_dir)
    actual = evaluation.approx_auc(spark, data_dir).collect()
    assert len(actual) == pdf["market"].nunique(dropna=False)
    for market, *metrics in actual:
        market_pdf = pdf[
            pdf["market"].isna() if market is None else pdf["market"] == market
        ]
        exact_auc = brute_force.auc(market_pdf["lr_proba"], market_pdf["completed"])
        assert metrics == pytest.approx(
            [len(market_pdf), market_pdf["completed"].sum(), exact_auc], abs=0.002
        )


def test_approximate_auc_is_exact_when_scores_fall_in_one_bucket(spark):
    rng = np.random.default_rng(2)
    labels = rng.integers(0, 2, 400)
    scores = 0.3 + 1e-9 * (rng.random(400) + labels / 2)
    records = [
        (None, score, 1, label)
        for score, label in zip(scores.tolist(), labels.tolist())
    ]
    auc_df = approximate_auc(
        create_scores_df(spark, [*records, ("apart", 0.1, 1, 0), ("apart", 0.9, 1, 1)]),
        ["scope"],
        0.002,
    )
    assert as_tuples(auc_df, "scope", "auc") == [
        (None, pytest.approx(brute_force.auc(scores, labels))),
        ("apart", 1),
    ]


def test_iv_and_auc_bands_change_exactly_at_boundaries(spark):
    df = local_table(
        spark, zip([None, 0.0199, 0.02, 0.1, 0.3, 0.5, 0.6, 0.7, 0.8]), "value double"
    )
    bands = as_tuples(
        df.withColumns(
            {"iv": iv_strength(F.col("value")), "auc": auc_band(F.col("value"))}
        )
    )
    assert [row[1] for row in bands[:6]] == [
        None,
        "Useless",
        "Weak",
        "Medium",
        "Strong",
        "Very Strong",
    ]
    assert [row[2] for row in bands[:1] + bands[5:]] == [
        None,
        "Poor",
        "Fair",
        "Good",
        "Excellent",
    ]


def test_information_value_matches_manual_calculation(spark):
    records = [("a", "yes")] * 3 + [
        ("a", "no"),
        ("b", "no"),
        (None, "yes"),
        ("b", None),
    ]
    df = local_table(spark, records, "kind string, answer string")
    iv_a = (0.75 - 0.5) * math.log(0.75 / 0.5)
    iv_b = (0.0001 - 0.5) * math.log(0.0001 / 0.5)
    actual = screen_features(df, "answer", "yes", ["kind"]).first()
    assert tuple(actual) == (
        "kind",
        None,
        2,
        pytest.approx(iv_a + iv_b),
        pytest.approx(iv_b),
        "Very Strong",
    )
    assert tuple(screen_features(df, "answer", "never", ["kind"]).first()) == (
        "kind",
        None,
        2,
        0,
        0,
        "Useless",
    )
