"""Test jobs on a small synthetic dataset against hand-calculated results.

The model assigns credit above 600 to the High segment. Both segments have baseline odds of 1.
In High, age above 30 multiplies the odds by 3, giving probabilities of 1/2 or 3/4.
In Low, gender F (also imputed for nulls) and market South each divide the odds by 3, giving 1/2, 1/4 or 1/10.
"""

from datetime import UTC, date, datetime
from math import log

import pytest

from segscore.plans import (
    counselling,
    encoding,
    evaluation,
    information,
    monitoring,
    preparation,
    score_tables,
    scoring,
    segmentation,
    uploads,
)
from tests import odd_tables
from tests.comparing import as_tuples

LN3 = log(3)
JANUARY = datetime(2025, 1, 31, 23, tzinfo=UTC)
FEBRUARY = datetime(2025, 2, 1, tzinfo=UTC)
OTHER_FEATURES = (
    "service_type,government,new_customer,payment_method,dependents,marital_status,"
    "classification1,classification2,annual_income"
)


def part(share: float, other_share: float) -> float:
    """Return one level's contribution to Information Value (IV) or the Population Stability Index (PSI)."""
    share = share or 0.0001
    other_share = other_share or 0.0001
    return (share - other_share) * log(share / other_share)


def make_records(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


TABLES = {
    "model_nodes": make_records(
        "node_path feature cut_point null_side probability",
        ("T", "credit", 600.0, "L", 0.4),
        ("TL", None, None, None, 0.2),
        ("TR", None, None, None, 0.6),
    ),
    "model_bins": make_records(
        "segment feature cut_points", ("High", "age", [30.0]), ("Low", "age", [50.0])
    ),
    "model_weights": make_records(
        "segment variable_name coefficient",
        ("High", "Intercept", 0.0),
        ("High", "age_Bin_1", LN3),
        ("Low", "Intercept", 0.0),
        ("Low", "gender_F", -LN3),
        ("Low", "market_South", -LN3),
    ),
    "model_thresholds": make_records(
        "segment threshold_type threshold",
        *[("High", "default", 0.5), ("High", "best_f1", 0.6), ("High", "best_f2", 0.4)],
        *[("Low", "default", 0.5), ("Low", "best_f1", 0.2), ("Low", "best_f2", 0.05)],
    ),
    "enrolments": make_records(
        "enrolment_id service_status start_year weeks_with_service credit age gender market",
        (1, "Complete", 2024, 20, 700, 40, "M", "North"),
        (2, "Quit", 2024, 3, 700, 30, "M", "North"),
        (3, "Quit", 2024, 3, 700, 40, "M", "North"),
        (4, "Complete", 2025, 20, 600, 20, "M", "North"),
        (5, "Quit", 2025, 20, None, 20, None, "North"),
        (6, "Active", 2025, 1, 500, 60, "F", "North"),
    ),
    "applicants": make_records(
        "enrolment_id cust_id credit age gender market",
        (11, 1, 601, 31, "F", "North"),
        (12, 2, 600, 20, None, "South"),
        (12, 2, 600, 20, None, "South"),
        (13, 2, 500, 20, "F", "North"),
        (14, 3, None, None, "M", "South"),
    ),
    "split_cohort": make_records(
        "member_id segment completed age gender",
        *[(1, "High", 1, 9, "F"), (2, "High", 1, 10, "M"), (3, "High", 0, 30, "M")],
        *[
            (4, "Low", 0, None, None),
            (5, "Low", 0, 20, None),
            (6, "Medium", 1, 20, None),
        ],
    ),
    "past_scores": make_records(
        "score_id scored_at segment lr_proba single_proba completed",
        (1, JANUARY, "Low", 0.1, 0.3, 0),
        (2, JANUARY, "Low", 0.3, 0.3, 0),
        (3, JANUARY, "Low", 0.3, 0.3, 1),
        (4, FEBRUARY, "Low", 0.6, 0.3, 0),
        (5, None, "Low", 0.8, 0.3, 1),
        (6, JANUARY, "Low", 1.5, 0.3, 1),
    ),
    "upload_lines": make_records(
        "upload_id line_no file_name line_text",
        (
            1,
            1,
            "a.csv",
            f"cust_id,remarks,Segment,credit,age,gender,market,{OTHER_FEATURES}",
        ),
        (1, 2, "a.csv", '007,"late, sorry",mine,601,31,F,North' + "," * 9),
        (1, 3, "a.csv", ",,,600,20,,South" + "," * 9),
        (1, 4, "a.csv", ",,,many,20,,South" + "," * 9),
        (1, 5, "a.csv", ""),
        (2, 1, "b.csv", f"Credit,gender,market,{OTHER_FEATURES}"),
        (2, 2, "b.csv", "700,F,North" + "," * 9),
    ),
}

# Maps each job to (filter condition, selected columns, expected rows).
WORKED_EXAMPLES = {
    uploads.upload_column_check: (
        "true",
        "*",
        [
            (1, [], ["Segment", "cust_id", "remarks"], True, 3),
            (2, ["age", "credit"], ["Credit"], False, 1),
        ],
    ),
    uploads.deliver_upload_predictions: (
        "true",
        "line_no file_name cust_id remarks weeks_with_service gender segment dt_proba lr_proba prediction",
        [
            (2, "a.csv", "007", "late, sorry", None, "F", "High", 0.6, 3 / 4, 1),
            (3, "a.csv", None, None, None, None, "Low", 0.2, 1 / 10, 0),
        ],
    ),
    preparation.missing_profile: (
        "n_missing < 6",
        "*",
        [
            ("credit", 1, 100 / 6),
            ("gender", 1, 100 / 6),
            ("service_status", 1, 100 / 6),
        ],
    ),
    preparation.class_distribution: (
        "true",
        "*",
        [
            ("Active", None, 1, 1 / 6, None),
            ("Complete", 1, 2, 2 / 6, 2 / 5),
            ("Quit", 0, 3, 3 / 6, 3 / 5),
        ],
    ),
    preparation.imputation_values: (
        "feature in ('age', 'gender')",
        "feature fill_number fill_text",
        [("age", 35, None), ("gender", None, "M")],
    ),
    monitoring.population_drift: (
        "feature in ('age', 'market', 'dependents')",
        "*",
        [
            (
                "age",
                4,
                1,
                part(2 / 4, 3 / 6)
                + part(1 / 4, 2 / 6)
                + part(0, 1 / 6)
                + part(1 / 4, 0),
            ),
            ("dependents", 1, 0, 0),
            ("market", 2, 1, part(1 / 2, 1) + part(1 / 2, 0)),
        ],
    ),
    monitoring.unseen_categories: (
        "true",
        "*",
        [
            ("age", "31", 1, 1 / 4),
            ("credit", "601", 1, 1 / 4),
            ("market", "South", 2, 2 / 4),
        ],
    ),
    monitoring.monthly_score_quality: (
        "true",
        "*",
        [
            (date(2025, 1, 1), "Low", 3, 1 / 3, 0.7 / 3, 0.75, 0.5),
            (date(2025, 2, 1), "Low", 1, 0, 0.6, None, None),
        ],
    ),
    monitoring.stored_model_backtest: (
        "threshold_type = 'best_f1'",
        "segment auc tp fp tn fn f1_score",
        [("High", 0.75, 1, 1, 1, 0, 2 / 3), ("Low", 1, 1, 1, 0, 0, 2 / 3)],
    ),
    information.iv_by_year: (
        "feature in ('age', 'gender')",
        "*",
        [
            (2024, "age", 2, part(0, 1 / 2) + part(1, 1 / 2)),
            (2024, "gender", 1, 0),
            (2025, "age", 1, 0),
            (2025, "gender", 1, part(1, 0)),
        ],
    ),
    information.leakage_screen: (
        "true",
        "*",
        [
            ("start_month", 0, 0, "Useless", None),
            (
                "start_year",
                2,
                part(1 / 2, 2 / 3) + part(1 / 2, 1 / 3),
                "Medium",
                3.5 / 6,
            ),
            (
                "weeks_with_service",
                2,
                part(0, 2 / 3) + part(1, 1 / 3),
                "Very Strong",
                5 / 6,
            ),
        ],
    ),
    information.woe_by_variable: (
        "feature = 'gender'",
        "*",
        [("High", "gender_M", "gender", 1, 1, 1 / 2, 1, log(1 / 2), part(1 / 2, 1))],
    ),
    evaluation.score_decile_table: (
        "true",
        "decile n_rows mean_proba completion_rate quitters_reached",
        [
            (1, 1, 0.1, 0, 1 / 3),
            (3, 2, 0.3, 1 / 2, 2 / 3),
            (7, 1, 0.6, 0, 1),
            (9, 1, 0.8, 1, 1),
        ],
    ),
    evaluation.threshold_sweep: (
        "threshold_pct in (10, 30, 31)",
        "threshold_pct tp fp tn fn",
        [(10, 2, 3, 0, 0), (30, 2, 2, 1, 0), (31, 1, 1, 2, 1)],
    ),
    evaluation.confusion_matrices: (
        "display_name = 'Best F1'",
        "completed prediction threshold n_rows n_predicted",
        [
            (0, 0, 0.11, 1, 1),
            (0, 1, 0.11, 2, 4),
            (1, 0, 0.11, 0, 1),
            (1, 1, 0.11, 2, 4),
        ],
    ),
    evaluation.best_threshold_all_scores: (
        "true",
        "*",
        [
            ("Low", "best_f1", 0.3, 4 / 6, 2, 2, 0),
            ("Low", "best_f2", 0.3, 10 / 12, 2, 2, 0),
        ],
    ),
    counselling.counselling_list: (
        "true",
        "*",
        [
            (12, 2, "South", 0.1, 1, 1),
            (13, 2, "North", 0.25, 2, 1),
            (14, 3, "South", 0.25, 3, 2),
        ],
    ),
    counselling.top_drivers: (
        "true",
        "*",
        [
            ("High", 1, "age_Bin_1", "age", LN3, "protective", 1, 1),
            ("Low", 1, "gender_F", "gender", -LN3, "risk", 2, 2 / 3),
            ("Low", 2, "market_South", "market", -LN3, "risk", 2, 2 / 3),
        ],
    ),
    counselling.applicant_risk_factors: (
        "true",
        "*",
        [
            (11, "High", 0.75, 0, 1, []),
            (12, "Low", 0.1, 2, 0, ["gender_F", "market_South"]),
            (13, "Low", 0.25, 1, 0, ["gender_F"]),
            (14, "Low", 0.25, 1, 0, ["market_South"]),
        ],
    ),
    counselling.market_resource_allocation: (
        "true",
        "*",
        [
            ("North", "High", 1, 0.25, 0.25 / 2.65, None),
            ("North", "Low", 1, 0.75, 0.75 / 2.65, 0.225),
            ("South", "Low", 2, 1.65, 1.65 / 2.65, 0.495),
        ],
    ),
    counselling.cohort_facts: (
        "true",
        "*",
        [
            ("High", 3, 3 / 5, 2 / 3, 2 / 3, 1, 1 / 3, None),
            ("Low", 2, 2 / 5, 0, 2 / 3, 2, 2 / 3, 0.6),
        ],
    ),
    segmentation.stored_tree_node_audit: (
        "true",
        "*",
        [
            ("T", 0.4, 5, 2, 2 / 5, 2 * 2 * 3 / 36 / 5),
            ("TL", 0.2, 2, 1, 1 / 2, 0),
            ("TR", 0.6, 3, 1, 1 / 3, 0),
        ],
    ),
    segmentation.stored_tree_resplit: (
        "enrolment_id in (1, 5, 6)",
        "*",
        [(1, "TR", "High", 1 / 3, "Low"), (5, "TL", "Low", 1 / 2, "High")],
    ),
    scoring.prediction_summary: (
        "prediction = 1",
        "*",
        [
            ("All", 1, 3, 3 / 5, 3 / 5),
            ("High", 1, 1, 1, 1 / 5),
            ("Low", 1, 2, 2 / 4, 2 / 5),
        ],
    ),
    scoring.policy_comparison: (
        "segment = 'Low'",
        "policy_name n_predicted_complete n_changed",
        [
            ("best_f1", 2, 0),
            ("best_f2", 4, 2),
            ("custom", 2, 0),
            ("default", 0, 2),
            ("uniform", 0, 2),
        ],
    ),
    scoring.apply_stored_encoding: (
        "true",
        "*",
        [
            (11, "TR", "High", [1]),
            (12, "TL", "Low", [1, 1]),
            (13, "TL", "Low", [1, 0]),
            (14, "TL", "Low", [0, 1]),
        ],
    ),
    scoring.retune_then_score: (
        "true",
        "enrolment_id threshold prediction stored_prediction",
        [(11, 0.51, 1, 1), (12, 0.26, 0, 0), (13, 0.26, 0, 1), (14, 0.26, 0, 1)],
    ),
    encoding.above_median_flags: (
        "true",
        "member_id age_above_median",
        [(1, 0), (2, 1), (3, 1), (4, 0), (5, 1)],
    ),
    encoding.encoding_rules: (
        "segment = 'High' and feature = 'age'",
        "category is_baseline rule_text",
        [("10", False, "age == 10"), ("30", False, "age == 30"), ("9", True, None)],
    ),
    encoding.transform_groups: (
        "true",
        "member_id variable_names",
        [
            (1, []),
            (2, ["age_10", "gender_M"]),
            (3, ["age_30", "gender_M"]),
            (4, []),
            (5, []),
        ],
    ),
    encoding.single_model_matrix: (
        "member_id in (3, 5)",
        "*",
        [(3, 0, [0, 1, 1]), (5, 0, [0, 0, 0])],
    ),
    encoding.one_hot_full: (
        "enrolment_id in (1, 5)",
        "*",
        [(1, 10, [2, 5, 7, 9], []), (5, 10, [3, 7], [])],
    ),
    encoding.market_cut_points: (
        "market = 'North'",
        "feature n_rows cut_points from_median",
        [
            ("age", 5, [30], True),
            ("annual_income", 0, [], False),
            ("credit", 4, [700], True),
        ],
    ),
    preparation.column_summary: (
        "column_name in ('credit', 'service_status', 'start_year')",
        "column_name n_distinct column_role",
        [
            ("credit", 3, "categorical"),
            ("service_status", 3, "target"),
            ("start_year", 2, "dropped"),
        ],
    ),
    preparation.segment_feature_types: (
        "n_distinct > 0",
        "segment feature n_distinct",
        [("High", "age", 3), ("High", "gender", 2), ("Low", "age", 1)],
    ),
    information.iv_all_levels: (
        "feature = 'age'",
        "n_levels iv iv_without_baseline",
        [
            (
                3,
                2 * part(1 / 2, 1 / 3) + part(0, 1 / 3),
                part(1 / 2, 1 / 3) + part(0, 1 / 3),
            )
        ],
    ),
    information.information_value_report: (
        "true",
        "feature n_variables iv strength place",
        [
            ("age", 2, part(1 / 2, 0) + part(0, 1), "Very Strong", 1),
            ("gender", 1, part(1 / 2, 1), "Strong", 2),
        ],
    ),
    information.early_warning_indicators: (
        "true",
        "place feature cut_points",
        [(1, "age", None), (2, "gender", None)],
    ),
    evaluation.auc_by_scope: (
        "scope = 'All'",
        "*",
        [
            ("Single Model", "All", 5, 2, 0.5, "Poor"),
            ("Two-Stage", "All", 5, 2, 4.5 / 6, "Good"),
        ],
    ),
    evaluation.roc_curve: (
        "scope = 'Low'",
        "tp fp threshold",
        [(0, 0, None), (1, 0, 0.8), (1, 1, 0.6), (2, 2, 0.3), (2, 3, 0.1)],
    ),
    evaluation.approach_comparison: (
        "threshold_type = 'best_f1'",
        "scope threshold auc f1_score",
        [("All", 0.1, 0.5, 4 / 7), ("Low", 0.11, 4.5 / 6, 4 / 6)],
    ),
    evaluation.market_threshold_tuning: (
        "threshold_type != 'best_f1'",
        "market threshold_type threshold tp fp",
        [(None, "best_f2", 0.11, 2, 2), (None, "default", 0.5, 1, 1)],
    ),
    scoring.score_applicants: (
        "enrolment_id < 14",
        "*",
        [
            (11, "High", 0.6, 0.75, 1),
            (12, "Low", 0.2, 0.1, 0),
            (12, "Low", 0.2, 0.1, 0),
            (13, "Low", 0.2, 0.25, 1),
        ],
    ),
    scoring.score_custom_thresholds: (
        "true",
        "*",
        [(11, 1), (12, 0), (12, 0), (13, 1), (14, 1)],
    ),
    scoring.score_first_rows: (
        "enrolment_id > 4",
        "*",
        [(5, 0, "High", 0.6, 0.5, 0), (6, 0, "Low", 0.2, 0.25, 1)],
    ),
    score_tables.score_history_backfill: (
        "true",
        "*",
        [(2024, None, "High", 3, 2, 2 / 3), (2025, None, "Low", 3, 3, 1 / 3)],
    ),
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    return odd_tables.write(TABLES, tmp_path_factory.mktemp("worked"))


@pytest.mark.parametrize("job", WORKED_EXAMPLES, ids=lambda job: job.__name__)
def test_job_matches_hand_calculated_result(spark, data_dir, job):
    condition, columns, expected = WORKED_EXAMPLES[job]
    actual = as_tuples(job(spark, data_dir).filter(condition), *columns.split())
    actual_approx = [
        tuple(pytest.approx(cell) if isinstance(cell, float) else cell for cell in row)
        for row in actual
    ]
    assert actual_approx == expected


@pytest.mark.parametrize(
    "rival_score, single_auc, single_f1, recommended",
    [(0.3, 3 / 4, 4 / 5, "Two-Stage"), (0.7, 1, 1, "Single Model")],
)
def test_recommends_two_stage_only_if_strictly_better(
    spark, tmp_path, rival_score, single_auc, single_f1, recommended
):
    scores = make_records(
        "score_id segment lr_proba single_proba completed",
        *[
            (1, "High", 0.8, 0.8, 1),
            (2, "High", 0.6, 0.6, 0),
            (3, "Low", 0.4, rival_score, 1),
            (4, "Low", 0.2, 0.2, 0),
        ],
    )
    actual_df = evaluation.approach_recommendation(
        spark, odd_tables.write({"past_scores": scores}, tmp_path)
    )
    assert as_tuples(actual_df) == [
        (1, 1, single_auc, pytest.approx(single_f1), 3 / 4, recommended)
    ]
