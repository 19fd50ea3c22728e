"""Tests for model loading, threshold policies and the scoring query plan."""

import math
import re

import pytest
from pyspark.sql import functions as F

from segscore.operators.thresholds import resolve_policy
from segscore.operators.tree import Node, Tree
from segscore.operators.two_stage import RESULT_COLUMNS, TwoStageModel
from segscore.plans import scoring
from segscore.sources import students
from segscore.sources.students import FEATURES
from segscore.sources.tables import MissingColumnsError, read_table
from tests import odd_tables
from tests.comparing import as_tuples

STORED_THRESHOLDS = {
    ("High", "best_f1"): 0.4,
    ("Low", "best_f1"): 0.2,
    ("High", "best_f2"): 0.3,
}


@pytest.mark.parametrize(
    ("policy", "high", "low"),
    [
        ("best_f1", 0.4, 0.2),
        ("best_f2", 0.3, 0.5),
        (0.7, 0.7, 0.7),
        ({"low": 0.1}, 0.5, 0.1),
        ({"High": 0}, 0, 0.5),
    ],
)
def test_policy_resolves_to_segment_thresholds(policy, high, low):
    assert resolve_policy(policy, ["High", "Low"], STORED_THRESHOLDS) == {
        "High": high,
        "Low": low,
    }


@pytest.mark.parametrize("policy", ["best_f3", {"Medium": 0.3}, math.nan])
def test_invalid_policy_raises_even_without_stored_thresholds(policy):
    with pytest.raises(ValueError):
        resolve_policy(policy, ["High", "Low"], {})


def test_prediction_matches_manual_calculation_and_preserves_columns_and_nulls(
    spark, tmp_path
):
    tables = odd_tables.model() | {
        "applicants": [{"enrolment_id": 1, "credit": 500, "market": "unseen"}]
    }
    data_dir = odd_tables.write(tables, tmp_path)
    applicant_df = read_table(spark, data_dir, "applicants")
    weights = {
        row["variable_name"]: row["coefficient"]
        for row in tables["model_weights"]
        if row["segment"] == "Low"
    }
    log_odds = (
        weights["Intercept"]
        + weights["credit_Bin_1"]
        + weights["gender_F"]
        + weights["payment_method_Other"]
    )
    proba = 1 / (1 + math.exp(-log_odds))
    actual = students.stored_model(spark, data_dir).predict(applicant_df).first()
    assert tuple(actual) == (
        *applicant_df.first(),
        "Low",
        0.25,
        pytest.approx(proba),
        int(proba >= 0.33),
    )


@pytest.mark.parametrize("part", ["model_nodes", "model_bins", "model_weights"])
def test_missing_model_table_raises(spark, tmp_path, part):
    tables = {name: rows for name, rows in odd_tables.model().items() if name != part}
    with pytest.raises(FileNotFoundError, match=part):
        students.stored_model(spark, odd_tables.write(tables, tmp_path))


def test_segment_without_coefficients_raises(spark, tmp_path):
    tables = odd_tables.model()
    tables["model_weights"] = [
        row for row in tables["model_weights"] if row["segment"] == "High"
    ]
    with pytest.raises(ValueError, match="no regression for: Low"):
        students.stored_model(spark, odd_tables.write(tables, tmp_path))


def test_default_threshold_applies_without_stored_thresholds(spark, odd_dir, tmp_path):
    tables = {
        name: rows
        for name, rows in odd_tables.model().items()
        if name != "model_thresholds"
    }
    untuned_df = scoring.score_applicants(
        spark, odd_dir, model_dir=odd_tables.write(tables, tmp_path)
    )
    assert as_tuples(untuned_df) == as_tuples(
        scoring.score_custom_thresholds(spark, odd_dir, policy=0.5, details=True)
    )


def test_scoring_requires_only_feature_columns(spark, odd_dir):
    model = students.stored_model(spark, odd_dir)
    applicants_df = read_table(spark, odd_dir, "applicants")
    scored_df = model.predict(applicants_df.select(*reversed(FEATURES)))
    assert as_tuples(scored_df, *RESULT_COLUMNS) == as_tuples(
        model.predict(applicants_df), *RESULT_COLUMNS
    )
    with pytest.raises(MissingColumnsError, match="government, gender"):
        model.predict(applicants_df.drop("gender", "government"))


def test_input_columns_are_preserved_on_name_collision(spark, odd_dir):
    model = students.stored_model(spark, odd_dir)
    applicants_df = read_table(spark, odd_dir, "applicants")
    names = ["Segment", "input_segment", "leaf_path", "_place", "_input_0"]
    scored_df = model.predict(
        applicants_df.withColumns({name: F.lit(name) for name in names})
    )
    assert scored_df.columns == [
        *applicants_df.columns,
        "input_input_Segment",
        *names[1:],
        *RESULT_COLUMNS,
    ]
    assert as_tuples(scored_df) == [
        (*row[:-4], *names, *row[-4:])
        for row in as_tuples(model.predict(applicants_df))
    ]


def test_thresholds_load_from_separate_directory(spark, odd_dir, tmp_path, caplog):
    def get_predictions(**options) -> list[tuple]:
        return as_tuples(
            scoring.score_applicants(spark, odd_dir, **options).distinct(),
            "enrolment_id",
            "prediction",
        )

    assert get_predictions(threshold_dir=str(tmp_path)) == get_predictions(policy=0.5)
    assert "0.5 applies" in caplog.text
    retuned = as_tuples(
        scoring.retune_then_score(spark, odd_dir, str(tmp_path)),
        "enrolment_id",
        "prediction",
    )
    assert get_predictions(threshold_dir=str(tmp_path)) == retuned != get_predictions()
    assert [path.name for path in tmp_path.glob("*/*.parquet")] == [
        "model_thresholds.parquet"
    ]


def test_scoring_writes_prediction_summary(spark, odd_dir, tmp_path):
    scoring.score_applicants(spark, odd_dir, str(tmp_path))
    summary_df = read_table(spark, str(tmp_path), "summary")
    assert as_tuples(summary_df) == as_tuples(
        scoring.prediction_summary(spark, odd_dir)
    )


def test_scoring_is_one_pruned_scan_without_shuffle_join_or_python_udf(
    spark, small_dir, capsys
):
    scoring.score_custom_thresholds(spark, small_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert "Scan parquet" in plan
    assert not re.search("Exchange|Join|Python|remarks", plan)


def test_full_tree_scoring_codegen_stays_within_jit_limit(spark, small_dir, capsys):
    nodes, paths = [], ["T"]
    for depth in range(10):
        nodes += [Node(path, 0.5, "credit", float(depth), None, "L") for path in paths]
        paths = [path + side for path in paths for side in "LR"]
    tree = Tree(nodes + [Node(path, i / 1024) for i, path in enumerate(paths)])
    model = TwoStageModel(tree, students.stored_model(spark, small_dir).regressions)
    model.predict(read_table(spark, small_dir, "applicants")).filter(
        "segment = 'Low'"
    ).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )
