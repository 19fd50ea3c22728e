"""Tests for the full training run, restarts, the saved model, retraining and reporting."""

import re
from pathlib import Path

import numpy as np
import pytest

from segscore.plans import common_sql, report, scoring, terms, terms_sql, training
from segscore.sources import students
from segscore.sources.output import Output
from segscore.sources.students import FEATURES
from segscore.sources.tables import MissingColumnsError, read_table
from tests import brute_force, odd_tables
from tests.comparing import as_tuples, sql_to_pandas
from tests.stopping import stop_after

EARLY_STAGES = {"runs", "cleaning", "segmentation", "encoding"}
LATE_STAGES = {
    "regression",
    "single_model",
    "information",
    "evaluation",
    "comparison",
    "model",
    "report",
}


def count_versions_per_stage(spark, output: Path) -> dict[str, int]:
    return {
        path.name: len(list(Output(spark, str(path)).versions()))
        for path in output.iterdir()
    }


@pytest.fixture(scope="module")
def resumed_run(spark, odd_dir, tmp_path_factory) -> tuple[dict, Path]:
    """Return the result and output directory of a run resumed after failures in the encoding and report stages."""
    output = tmp_path_factory.mktemp("run")
    for step in ("write_encoding", "write_report"):
        with stop_after(f"segscore.plans.training.{step}"):
            training.train_full_run(spark, odd_dir, str(output))
        assert Output(spark, f"{output}/model").latest() is None
    return {
        row[:2]: row
        for row in training.train_full_run(spark, odd_dir, str(output)).collect()
    }, output


def test_restart_skips_completed_stages(spark, resumed_run):
    assert count_versions_per_stage(spark, resumed_run[1]) == dict.fromkeys(
        EARLY_STAGES | LATE_STAGES, 1
    )


def test_comparison_metrics_are_consistent(resumed_run):
    result, _ = resumed_run
    high, low, overall = (result[scope, "default"] for scope in ("High", "Low", "All"))
    assert len(result) == 9 and high.n_rows + low.n_rows == overall.n_rows == 1500
    assert high.positive_rate >= overall.positive_rate > low.positive_rate
    for (scope, _), row in result.items():
        assert (
            row.auc
            == result[scope, "default"].auc
            >= 0.5
            == result[scope, "default"].threshold
        )
        assert (
            row.f1_score <= result[scope, "best_f1"].f1_score
            and row.f2_score <= result[scope, "best_f2"].f2_score
        )


def test_saved_model_reproduces_evaluation_stage(spark, resumed_run):
    _, output = resumed_run
    scored = students.stored_model(spark, f"{output}/model").predict(
        read_table(spark, f"{output}/cleaning", "cleaned")
    )
    columns = ("enrolment_id", "segment", "dt_proba")
    assert as_tuples(scored, *columns) == as_tuples(
        read_table(spark, f"{output}/segmentation", "segmented"), *columns
    )
    evaluation = read_table(spark, f"{output}/evaluation", "evaluation").where(
        "threshold_type = 'best_f1'"
    )
    true_positives = (
        scored.where("prediction = 1 AND completed = 1").groupBy("segment").count()
    )
    assert as_tuples(true_positives) == as_tuples(evaluation, "segment", "tp")


def test_report_includes_run_metrics(spark, resumed_run):
    result, output = resumed_run
    text = Output(spark, f"{output}/report").latest().read_text(report.REPORT_FILE)
    assert (
        "1,500 students" in text
        and f"{result['High', 'default'].auc:.4f}" in text
        and "Recommended" in text
    )
    assert (
        f"{read_table(spark, f'{output}/segmentation', 'split_summary').first().n_leaves} leaves"
        in text
    )
    for row in read_table(spark, f"{output}/evaluation", "evaluation").collect():
        assert (
            f"| {row.tp + row.fp:,} | {row.tn + row.fn:,} | {row.tn:,} | {row.fp:,} |"
            in text
        )


def test_training_starts_from_scratch_after_completed_run_or_input_change(
    spark, odd_dir, tmp_path
):
    subset_dir = odd_tables.write(
        {"enrolments": odd_tables.build()["enrolments"][:60]}, tmp_path / "data"
    )
    output = tmp_path / "run"
    assert {
        row.scope
        for row in training.train_full_run(spark, subset_dir, str(output)).collect()
    } == {"High", "All"}
    for n_runs, data_dir in ((2, subset_dir), (3, odd_dir)):
        with stop_after("segscore.plans.segmentation.fit_tree"):
            training.train_full_run(spark, data_dir, str(output))
        versions = count_versions_per_stage(spark, output)
        assert (versions["cleaning"], versions["model"]) == (n_runs, 1)


def test_training_on_empty_input_publishes_no_model(spark, tmp_path):
    data_dir = odd_tables.write({"enrolments": []}, tmp_path)
    with pytest.raises(ValueError, match="no rows to train on"):
        training.train_model(spark, data_dir, f"{tmp_path}/run/model")
    with pytest.raises(ValueError, match="no regression"):
        training.train_full_run(spark, data_dir, f"{tmp_path}/run")
    assert Output(spark, f"{tmp_path}/run/model").latest() is None


def test_training_fails_fast_on_missing_columns(spark, odd_dir, tmp_path):
    read_table(spark, odd_dir, "enrolments").drop("age").write.parquet(
        f"{tmp_path}/enrolments.parquet"
    )
    with pytest.raises(MissingColumnsError, match="age"):
        training.train_full_run(spark, str(tmp_path), f"{tmp_path}/run")
    assert not (tmp_path / "run").exists()


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_new_model_scores_match_dense_fit_per_segment(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    actual = training.train_then_score(spark, data_dir).toPandas()
    cleaned = sql_to_pandas(common_sql.CLEANED, data_dir)
    applications = sql_to_pandas(common_sql.DISTINCT_APPLICATIONS, data_dir).fillna(
        students.SCORING_FILLS
    )
    assert len(actual) == len(cleaned) + len(applications)
    assert (actual["prediction"] == (actual["lr_proba"] >= actual["threshold"])).all()
    train_df = cleaned.merge(actual[actual["origin"] == "enrolments"], validate="1:1")
    unseen_df = applications.merge(
        actual[actual["origin"] == "applicants"], validate="1:1"
    )
    assert set(zip(unseen_df["dt_proba"], unseen_df["segment"])) <= set(
        zip(train_df["dt_proba"], train_df["segment"])
    )
    for segment, group in train_df.groupby("segment"):
        for rows in (group, unseen_df[unseen_df["segment"] == segment]):
            assert (
                np.abs(
                    rows["lr_proba"] - brute_force.fit_and_score(group, rows, FEATURES)
                ).max()
                < 1e-4
            )


def test_single_class_segments_score_exactly_zero_or_one(spark, tmp_path):
    tables = odd_tables.build()
    for row in tables["enrolments"]:
        row["service_status"] = "Complete" if row["new_customer"] == "Y" else "Quit"
    scores = training.train_then_score(spark, odd_tables.write(tables, tmp_path))
    distinct_scores = scores.select(
        "segment", "lr_proba", "threshold", "prediction"
    ).distinct()
    assert as_tuples(distinct_scores) == [("High", 1.0, 0.5, 1), ("Low", 0.0, 0.5, 0)]


def test_term_merge_is_idempotent_and_quarantines_unmatched_updates(
    spark, odd_dir, tmp_path
):
    change_kinds = (
        terms.term_refresh_merge(spark, odd_dir, str(tmp_path))
        .select("change_kind")
        .distinct()
    )
    assert as_tuples(change_kinds) == [("inserted",), ("unchanged",), ("updated",)]
    merged = read_table(spark, str(tmp_path), "enrolments")
    remerged = terms.merge_term(
        merged,
        *[
            read_table(spark, odd_dir, name)
            for name in ("applicants", "status_updates")
        ],
    )
    assert as_tuples(remerged) == [
        (*row[:-1], "unchanged") for row in as_tuples(merged)
    ]
    known_ids = {enrolment_id for (enrolment_id,) in as_tuples(merged, "enrolment_id")}
    unmatched = {
        (row["update_id"],)
        for row in odd_tables.build()["status_updates"]
        if row["enrolment_id"] not in known_ids
    }
    assert as_tuples(
        read_table(spark, str(tmp_path), "unmatched_updates"), "update_id"
    ) == sorted(unmatched)


def test_retraining_replaces_model_atomically(spark, odd_dir, tmp_path):
    model_dir = odd_tables.write(odd_tables.model(), tmp_path / "models")
    tables = odd_tables.build()
    for row in tables["model_weights"]:
        row["coefficient"] = -row["coefficient"]
    dir_with_other_model = odd_tables.write(tables, tmp_path / "data")
    before = as_tuples(scoring.score_applicants(spark, odd_dir, model_dir=model_dir))
    with stop_after("segscore.sources.output.Version.write"):
        terms.term_retrain(spark, dir_with_other_model, model_dir)
    assert (
        as_tuples(scoring.score_applicants(spark, odd_dir, model_dir=model_dir))
        == before
    )

    retrained, stored = (
        terms.term_retrain(spark, dir_with_other_model, model_dir)
        .orderBy("model_name")
        .collect()
    )
    assert (
        as_tuples(scoring.score_applicants(spark, odd_dir, model_dir=model_dir))
        != before
    )
    refreshed_sql = common_sql.LABELLED.replace(
        "enrolments", f"({terms_sql.REFRESHED_ENROLMENTS})"
    )
    rows = sql_to_pandas(
        f"(WITH RECURSIVE {common_sql.scoring_ctes(refreshed_sql)} FROM scored)",
        odd_dir,
    )
    counts = (len(rows), rows["completed"].sum())
    rate = rows["completed"].mean()
    metrics = (
        rows["lr_proba"].mean(),
        brute_force.auc(rows["lr_proba"], rows["completed"]),
    )
    assert stored[1:] == pytest.approx(
        (*counts, 0.3, (rows["segment"] == "High").mean(), *metrics)
    )
    assert retrained[1:4] == pytest.approx(
        (*counts, rate)
    ) and retrained.mean_proba == pytest.approx(rate, abs=1e-4)
    assert retrained.auc > stored.auc


def test_report_omits_metrics_with_missing_input(spark, tmp_path):
    tables = {
        name: rows for name, rows in odd_tables.build().items() if name != "past_scores"
    }
    summary = report.insight_report(
        spark, odd_tables.write(tables, tmp_path), f"{tmp_path}/report"
    ).collect()
    text = Output(spark, f"{tmp_path}/report").latest().read_text(report.REPORT_FILE)
    assert re.search(r"Made on \d{4}-\d\d-\d\d", text) and "AUC" not in text
    assert [row.auc for row in summary] == [None, None]
    assert all(
        f"{row.completion_rate:.1%}" in text and row.top_features[0] in text
        for row in summary
    )
