"""Check that every regression job converges to the same solution as a dense in-memory fit."""

import numpy as np
import pandas as pd
import pytest

from segscore.kernels import newton_steps
from segscore.operators import codebook, keys, logistic, newton
from segscore.operators.codebook import Codebook
from segscore.plans import common_sql, regression, scoring_sql, validation
from segscore.sources import students
from segscore.sources.model_store import load_model
from segscore.sources.students import FEATURES
from segscore.sources.tables import local_table, read_table
from tests import brute_force
from tests.comparing import as_tuples, sql_to_pandas

TOLERANCE = 1e-4
PATTERN_SCHEMA = (
    "team string, hot_positions array<int>, n_rows bigint, n_positive bigint"
)


@pytest.fixture(params=["small_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_minimises_loss(
    actual: pd.DataFrame,
    matrix: pd.DataFrame,
    labels: pd.Series,
    tolerance: float = TOLERANCE,
):
    actual = actual.set_index("variable_name", verify_integrity=True)
    assert actual["n_rows"].to_dict() == matrix.sum().to_dict()
    expected = brute_force.fit_logistic_weights(matrix, labels)
    assert actual["coefficient"].to_dict() == pytest.approx(
        expected.to_dict(), abs=tolerance
    )
    assert np.allclose(actual["odds_ratio"], np.exp(actual["coefficient"]))


def assert_groups_are_fitted(
    actual: pd.DataFrame,
    pdf: pd.DataFrame,
    group_col: str,
    tolerance: float = TOLERANCE,
):
    groups = {
        name: group
        for name, group in pdf.groupby(group_col)
        if group["completed"].nunique() == 2
    }
    assert set(actual[group_col]) == set(groups)
    for name, group in groups.items():
        matrix = brute_force.one_hot_encode(
            group, group, [feature for feature in FEATURES if feature != group_col]
        )
        assert_minimises_loss(
            actual[actual[group_col] == name], matrix, group["completed"], tolerance
        )


def test_segment_regressions(spark, data_dir, tmp_path):
    actual = regression.group_logistic_fit(spark, data_dir, str(tmp_path)).toPandas()
    assert_groups_are_fitted(
        actual, sql_to_pandas(common_sql.COHORT, data_dir), "segment"
    )
    assert (
        actual["direction"]
        == np.where(actual["coefficient"] > 0, "Positive", "Negative")
    ).all()
    assert (
        pd.read_parquet(tmp_path / "v000001/coefficients.parquet")["coefficient"]
        .abs()
        .is_monotonic_decreasing
    )
    fit_metrics_df = read_table(spark, str(tmp_path), "fit_metrics")
    assert as_tuples(fit_metrics_df, "segment", "threshold") == [
        ("High", 0.5),
        ("Low", 0.5),
    ]


def test_market_regressions(spark, data_dir):
    actual = regression.market_logistic_fits(spark, data_dir).toPandas()
    assert_groups_are_fitted(
        actual, sql_to_pandas(common_sql.LABELLED, data_dir), "market"
    )


def test_group_count_exceeds_codebook_and_broadcast_limits(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(codebook, "MAX_LEVELS", 300)
    monkeypatch.setattr(keys, "MAX_BROADCAST_ROWS", 1)
    monkeypatch.setattr(newton, "MAX_SUMS_PER_TASK", 0)
    actual = regression.market_logistic_fits(spark, odd_dir).toPandas()
    assert_groups_are_fitted(
        actual, sql_to_pandas(common_sql.LABELLED, odd_dir), "market"
    )


def test_variable_count_exceeds_joint_preconditioner_size(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(newton_steps, "N_JOINT_SLOTS", 3)
    actual = regression.group_logistic_fit(spark, odd_dir).toPandas()
    assert_groups_are_fitted(
        actual, sql_to_pandas(common_sql.COHORT, odd_dir), "segment"
    )


def test_converges_with_thousands_of_variables_and_billions_of_rows(spark):
    rng = np.random.default_rng(0)
    cardinalities = [1500, 1200, 20, 4]
    hot_positions = rng.integers(0, cardinalities, (6000, 4)) + np.cumsum(
        [0, *cardinalities[:-1]]
    )
    n_rows = rng.integers(1, 5, len(hot_positions))
    n_rows, n_positive = n_rows * 10**6, rng.binomial(n_rows, 0.3) * 10**6
    records = zip(
        ["a"] * len(hot_positions),
        hot_positions.tolist(),
        n_rows.tolist(),
        n_positive.tolist(),
    )
    team_codebook = Codebook(
        ["x"], "team", {"a": [f"x_{i}" for i in range(sum(cardinalities))]}, {}
    )
    weights = np.array(
        logistic.fit_regressions(
            local_table(spark, records, PATTERN_SCHEMA), team_codebook
        ).weights["a"]
    )

    matrix = np.zeros((len(hot_positions), len(weights)))
    penalty = np.diag([1.0] * sum(cardinalities) + [0.0])
    matrix[np.arange(len(hot_positions))[:, None], hot_positions] = matrix[:, -1] = 1
    proba = 1 / (1 + np.exp(-matrix @ weights))
    gradient = matrix.T @ (n_rows * proba - n_positive) + penalty @ weights
    newton_step = np.linalg.solve(
        matrix.T * (n_rows * proba * (1 - proba)) @ matrix + penalty, gradient
    )
    assert np.abs(newton_step).max() < TOLERANCE


def test_global_regression(spark, data_dir):
    pdf = sql_to_pandas(common_sql.LABELLED, data_dir)
    actual = regression.global_model_fit(spark, data_dir).toPandas()
    assert_minimises_loss(
        actual, brute_force.one_hot_encode(pdf, pdf, FEATURES), pdf["completed"]
    )


def test_single_model_on_stacked_segments(spark, data_dir):
    segments = [
        group
        for _, group in sql_to_pandas(common_sql.COHORT, data_dir).groupby("segment")
    ]
    stacked = pd.concat(
        [brute_force.one_hot_encode(group, group, FEATURES) for group in segments]
    ).fillna(0)
    actual = regression.single_model_fit(spark, data_dir).toPandas()
    assert_minimises_loss(actual, stacked, pd.concat(segments)["completed"])


def test_refitted_weights_are_saved_for_scoring(spark, data_dir, tmp_path):
    refit_df = regression.refit_stored_weights(spark, data_dir, str(tmp_path))
    key_cols = ("segment", "variable_name")
    assert as_tuples(refit_df, *key_cols, "stored_coefficient") == as_tuples(
        read_table(spark, data_dir, "model_weights")
    )
    saved = students.stored_model(spark, str(tmp_path)).regressions
    assert as_tuples(saved.weight_table(spark), *key_cols, "coefficient") == as_tuples(
        refit_df, *key_cols, "coefficient"
    )

    applicants_df = read_table(spark, data_dir, "applicants")
    scored_dfs = [
        load(spark, str(tmp_path)).predict(applicants_df)
        for load in (load_model, students.stored_model)
    ]
    assert as_tuples(scored_dfs[0]) == as_tuples(scored_dfs[1])

    flags_sql = scoring_sql.ALIGNED_FLAGS.replace(
        common_sql.DISTINCT_APPLICATIONS, common_sql.LABELLED
    )
    pdf = sql_to_pandas(
        f"({flags_sql}) JOIN {common_sql.LABELLED} USING (enrolment_id)", data_dir
    )
    actual = refit_df.toPandas()
    for segment, group in pdf.groupby("segment"):
        matrix = pd.DataFrame(
            np.stack(group["flags"]), columns=saved.codebook.variables[segment]
        )
        assert_minimises_loss(
            actual[actual["segment"] == segment],
            matrix.assign(Intercept=1.0),
            group["completed"],
        )


def test_evaluation_on_training_data(spark, data_dir, tmp_path):
    metrics_df = regression.evaluate_group_models(spark, data_dir, str(tmp_path))
    threshold_cols = ("segment", "threshold_type", "threshold")
    assert as_tuples(read_table(spark, str(tmp_path), "model_thresholds")) == as_tuples(
        metrics_df, *threshold_cols
    )
    assert (
        read_table(spark, str(tmp_path), "roc_points")
        .where("tpr = 1 AND fpr = 1")
        .count()
        == 2
    )
    rows_by_key = {
        (row.segment, row.threshold_type): row for row in metrics_df.collect()
    }
    for segment, group in sql_to_pandas(common_sql.COHORT, data_dir).groupby("segment"):
        scores, labels = (
            brute_force.fit_and_score(group, group, FEATURES),
            group["completed"].to_numpy(),
        )
        grid = np.arange(10, 90) / 100
        tp, fp = (
            (scores[labels == label] >= grid[:, None]).sum(axis=1) for label in (1, 0)
        )
        fn = labels.sum() - tp
        expected_indices = {
            "default": 40,
            "best_f1": np.argmax(tp / (2 * tp + fp + fn)),
            "best_f2": np.argmax(tp / (5 * tp + fp + 4 * fn)),
        }
        for threshold_type, i in expected_indices.items():
            row = rows_by_key.pop((segment, threshold_type))
            assert (row.threshold, row.n_rows) == (grid[i], len(labels))
            assert (row.tp, row.fp, row.fn) == (tp[i], fp[i], fn[i])
            assert row.auc == pytest.approx(
                brute_force.auc(scores, labels), abs=TOLERANCE
            )
    assert not rows_by_key


def test_cross_validation_does_not_leak_held_out_fold(spark, data_dir):
    pdf = sql_to_pandas(common_sql.LABELLED, data_dir)
    folds = (pdf["cust_id"].fillna(pdf["enrolment_id"]) % 5).to_numpy()
    actual = as_tuples(validation.cross_validated_auc(spark, data_dir))
    assert len(actual) == 5
    for fold, row in enumerate(actual):
        scores = brute_force.fit_and_score(pdf[folds != fold], pdf, FEATURES)
        masks = (folds != fold, folds == fold)
        aucs = [brute_force.auc(scores[mask], pdf["completed"][mask]) for mask in masks]
        assert row == pytest.approx((fold, *map(np.sum, masks), *aucs), abs=TOLERANCE)


def test_out_of_time_validation(spark, data_dir):
    pdf = sql_to_pandas(common_sql.LABELLED, data_dir).dropna(subset="start_year")
    is_training = (pdf["start_year"] < 2025).to_numpy(bool)
    scores = brute_force.fit_and_score(pdf[is_training], pdf, FEATURES)
    labels = pdf["completed"].to_numpy()
    actual = {
        row[:2]: row
        for row in validation.out_of_time_validation(spark, data_dir).collect()
    }
    for split, mask in (("train", is_training), ("test", ~is_training)):
        counts = (mask.sum(), labels[mask].sum())
        metrics = (scores[mask].mean(), brute_force.auc(scores[mask], labels[mask]))
        assert actual["Global", split][2:] == pytest.approx(
            (*counts, *metrics), abs=TOLERANCE
        )
        assert actual["Two-Stage", split][2:4] == counts
    assert actual["Two-Stage", "train"].mean_proba == pytest.approx(
        labels[is_training].mean(), abs=TOLERANCE
    )
    assert actual["Two-Stage", "train"].auc >= actual["Global", "train"].auc - 0.01


def test_converges_on_trillions_of_rows_with_separation_and_collinearity(spark):
    scale = 10**12
    records = [
        ([], scale, scale // 5),
        ([0], scale, 0),
        ([1, 2], scale, scale),
        ([0, 3], 7, 7),
        ([3], scale, 1),
        ([1, 2, 3], 5, 2),
    ]
    patterns_df = local_table(
        spark, [("a", *record) for record in records], PATTERN_SCHEMA
    )
    team_codebook = Codebook(
        ["x"], "team", {"a": ["x_0", "x_1", "x_2", "x_3", "x_never"]}, {}
    )
    weights = np.array(
        logistic.fit_regressions(patterns_df, team_codebook).weights["a"]
    )
    matrix = np.array(
        [
            [i in hot_positions for i in range(5)] + [True]
            for hot_positions, _, _ in records
        ],
        dtype=float,
    )
    n_rows, n_positive = np.array([record[1:] for record in records], dtype=float).T
    proba = 1 / (1 + np.exp(-matrix @ weights))
    penalty = np.diag([1.0] * 5 + [0.0])
    gradient = matrix.T @ (n_rows * proba - n_positive) + penalty @ weights
    newton_step = np.linalg.solve(
        matrix.T * (n_rows * proba * (1 - proba)) @ matrix + penalty, gradient
    )
    assert np.abs(newton_step).max() < 0.005
    assert weights[4] == 0


def test_single_class_group_predicts_its_class_and_lists_no_coefficients(spark):
    records = [("all", [0], 4, 4), ("none", [], 9, 0), ("mixed", [], 4, 1)]
    patterns_df = local_table(spark, records, PATTERN_SCHEMA)
    team_codebook = Codebook(
        ["x"],
        "team",
        {"all": ["x_1"], "mixed": [], "none": ["x_1"], "empty": ["x_1"]},
        {},
    )
    fitted = logistic.fit_regressions(patterns_df, team_codebook)
    probabilities = as_tuples(fitted.score(patterns_df), "team", "lr_proba")
    assert probabilities == [("all", 1), ("mixed", pytest.approx(0.25)), ("none", 0)]
    assert as_tuples(fitted.coefficient_table(spark), "team", "variable_name") == [
        ("mixed", "Intercept")
    ]
