"""Test jobs that require 50 rows on each side of a split against hand-calculated results for 200 synthetic students.

Credit ranges from 0 to 9 with 20 students per value, half F and half M. No students complete at credit <= 2,
all complete at credit >= 7, and only gender F completes in between. Age also has ten values but no predictive power.
"""

from itertools import product

import pytest

from segscore.plans import encoding, segmentation
from tests import odd_tables
from tests.comparing import as_tuples


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    enrolments, cohort = [], []
    for key, (credit, gender, age) in enumerate(
        product(range(10), "FM", range(20, 30))
    ):
        completed = credit >= 7 or credit >= 3 and gender == "F"
        features = {"credit": credit, "gender": gender, "age": age}
        enrolments.append(
            {
                "enrolment_id": key,
                "service_status": "Complete" if completed else "Quit",
                **features,
            }
        )
        cohort.append(
            {
                "member_id": key,
                "segment": "Low",
                "completed": int(completed),
                **features,
            }
        )
    return odd_tables.write(
        {"enrolments": enrolments, "split_cohort": cohort},
        tmp_path_factory.mktemp("splits"),
    )


def test_best_split_breaks_ties_by_smallest_cut_point_and_first_category(
    spark, data_dir
):
    assert as_tuples(segmentation.best_split_per_feature(spark, data_dir)) == [
        (
            "credit",
            2.5,
            None,
            60,
            140,
            pytest.approx(2 * 60 * 140 * (5 / 7) ** 2 / 200**2),
        ),
        (
            "gender",
            None,
            "F",
            100,
            100,
            pytest.approx(2 * 100 * 100 * (0.7 - 0.3) ** 2 / 200**2),
        ),
    ]


def test_tree_enforces_minimum_leaf_size(spark, data_dir):
    # For credit > 2.5, weighted Gini impurity is 2 * 30 * 40 / 70 for a gender split vs. 2 * 40 * 40 / 80 for credit.
    assert as_tuples(segmentation.exact_tree_top_levels(spark, data_dir)) == [
        ("T", "credit", 2.5, None, 200, 100),
        ("TL", None, None, None, 60, 0),
        ("TR", "gender", None, "F", 140, 100),
        ("TRL", None, None, None, 70, 30),
        ("TRR", None, None, None, 70, 70),
    ]


def test_supervised_binning_uses_target_with_median_fallback(spark, data_dir):
    assert as_tuples(
        encoding.supervised_bin_rules(spark, data_dir).drop("rule_text")
    ) == [
        ("Low", "age", 0, None, 24.5, True, 100, 50),
        ("Low", "age", 1, 24.5, None, True, 100, 50),
        ("Low", "credit", 0, None, 2.5, False, 60, 0),
        ("Low", "credit", 1, 2.5, 6.5, False, 80, 40),
        ("Low", "credit", 2, 6.5, None, False, 60, 60),
    ]
