"""Tests that streaming results match batch results regardless of arrival order, batch size and restarts."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from segscore.sources import students
from segscore.sources.model_store import save_model
from segscore.sources.output import Output, materialize_to_parquet
from segscore.streaming import monitoring, monitoring_sql, scoring, scoring_sql
from segscore.streaming.runtime import read_table_stream
from tests import odd_tables
from tests.comparing import as_tuples, assert_same_rows, run_sql
from tests.stopping import stop_after

STREAMING_TABLES = ("applicants", "enrolments", "past_scores", "status_updates")


def write_input_batch(input_dir: Path, part: int) -> None:
    """Write one of three part files to each streaming table's directory."""
    tables = odd_tables.build()
    for name in STREAMING_TABLES:
        staging_path = input_dir / f"{name}.parquet" / "_being_written"
        odd_tables.write_file(name, tables[name][part::3], staging_path)
        staging_path.rename(staging_path.with_name(f"part-{part}.parquet"))


@pytest.fixture
def inbox(tmp_path) -> Path:
    odd_tables.write(odd_tables.model(), tmp_path / "inbox")
    write_input_batch(tmp_path / "inbox", 2)
    return tmp_path / "inbox"


@pytest.mark.parametrize(
    ("job", "statement", "publishing"),
    [
        (
            scoring.stream_daily_predictions,
            scoring_sql.DAILY_COUNTS,
            "output.Output.publish",
        ),
        (
            monitoring.stream_threshold_tuning,
            monitoring_sql.TUNED_THRESHOLDS,
            "output.Output.publish",
        ),
        (
            monitoring.stream_information_value,
            monitoring_sql.CATEGORY_WOE,
            "output.Output.publish",
        ),
        (
            monitoring.stream_outcome_match,
            monitoring_sql.MATCHED_OUTCOMES,
            "keyed_table.KeyedTable.merge",
        ),
    ],
    ids=["daily counts", "thresholds", "evidence", "outcomes"],
)
def test_published_but_uncommitted_batch_is_counted_once(
    spark, odd_dir, inbox, job, statement, publishing
):
    output = str(inbox.parent / "output")
    job(spark, str(inbox), output)
    write_input_batch(inbox, 0)
    with stop_after(f"segscore.sources.{publishing}"):
        job(spark, str(inbox), output)
    write_input_batch(inbox, 1)
    assert_same_rows(
        job(spark, str(inbox), output).toArrow(), run_sql(statement, odd_dir)
    )


def test_redelivered_applications_are_deduplicated_across_runs(spark, odd_dir, inbox):
    output = str(inbox.parent / "output")
    for part in (0, 1):
        scoring.stream_score_applicants(spark, str(inbox), output)
        write_input_batch(inbox, part)
    scores = scoring.stream_score_applicants(spark, str(inbox), output)
    assert_same_rows(scores.toArrow(), run_sql(scoring_sql.APPLICATION_SCORES, odd_dir))


def test_scoring_switches_to_new_model_only_when_fully_published(
    spark, odd_dir, small_dir, inbox
):
    models = {
        "stored": students.stored_model(spark, odd_dir),
        "v000002": students.stored_model(spark, small_dir),
    }
    model_dir = str(inbox.parent / "models")

    def run_stream():
        return scoring.stream_with_newest_model(
            spark, str(inbox), str(inbox.parent / "output"), model_dir
        )

    with stop_after("segscore.sources.output.Version.write"):
        save_model(spark, models["v000002"], model_dir)
    initial_scores = as_tuples(run_stream())
    save_model(spark, models["v000002"], model_dir)
    write_input_batch(inbox, 0)
    # Fail after three writes: the version metadata, the table schema and the commit marker.
    with stop_after("segscore.sources.output.Version.write_text", calls=3):
        run_stream()
    write_input_batch(inbox, 1)
    scores = run_stream()

    applications = students.read_distinct_applicants(spark, odd_dir, "cust_id")
    assert as_tuples(scores, "enrolment_id") == as_tuples(applications, "enrolment_id")
    assert (
        as_tuples(scores.filter(F.col("model_version") != "v000002")) == initial_scores
    )
    for version, model in models.items():
        actual = scores.filter(F.col("model_version") == version).drop("model_version")
        expected = model.predict(applications.join(actual, "enrolment_id", "semi"))
        assert as_tuples(actual) == as_tuples(expected, *actual.columns) != []


def test_running_query_switches_model_after_retraining(spark, odd_dir, inbox):
    models, output = Output(spark), Output(spark)
    before_df = materialize_to_parquet(
        students.read_distinct_applicants(spark, str(inbox), "cust_id")
    )
    with scoring.scoring_across_retraining(
        read_table_stream(spark, str(inbox), "applicants"), odd_dir, models, output
    ):
        write_input_batch(inbox, 0)
    after_df = students.read_distinct_applicants(spark, str(inbox), "cust_id").subtract(
        before_df
    )

    for version, model_dir, applications in (
        ("stored", odd_dir, before_df),
        ("v000001", models.path, after_df),
    ):
        actual = (
            scoring.read_tagged_scores(output)
            .filter(F.col("model_version") == version)
            .drop("model_version")
        )
        expected = students.stored_model(spark, model_dir).predict(applications)
        assert as_tuples(actual) == as_tuples(expected, *actual.columns) != []
