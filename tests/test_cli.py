"""Tests that the CLI forwards options to jobs and reports failures through its exit code."""

import re

from segscore import cli
from segscore.plans import scoring
from segscore.sources.tables import read_table
from tests.comparing import as_tuples


def test_forwards_options_to_job(spark, odd_dir, tmp_path, capsys):
    options = [
        "--policy",
        '{"high": 0.9}',
        "--details",
        "true",
        "--save-result",
        str(tmp_path),
    ]
    assert cli.main(["score_custom_thresholds", odd_dir, *options]) == 0
    assert "lr_proba" in capsys.readouterr().out
    expected_df = scoring.score_custom_thresholds(
        spark, odd_dir, policy={"High": 0.9}, details=True
    )
    assert as_tuples(
        read_table(spark, str(tmp_path), "score_custom_thresholds")
    ) == as_tuples(expected_df)


def test_output_defaults_to_warehouse_dir(spark, odd_dir, caplog):
    assert cli.main(["score_applicants", odd_dir]) == 0
    output_dir = re.search(
        r"The output goes to (\S+/segscore/score_applicants_\d{8}_\d{6})", caplog.text
    )[1]
    assert output_dir.startswith(spark.conf.get("spark.sql.warehouse.dir"))
    assert (
        read_table(spark, output_dir, "scores").count()
        == read_table(spark, odd_dir, "applicants").count()
    )


def test_failed_job_returns_nonzero_exit_code(spark, tmp_path, caplog):
    assert cli.main(["train_full_run", str(tmp_path)]) == 1
    assert "There is no table enrolments" in caplog.text


def test_help_lists_batch_and_streaming_jobs():
    help_text = cli.build_parser().format_help()
    assert (
        "train_full_run" in help_text
        and "stream_outcome_match" in help_text
        and "write_cleaned" not in help_text
    )
