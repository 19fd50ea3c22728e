"""Tests for versioned publishing, upserts and score history tables."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from segscore.plans import regression, score_tables, score_tables_sql, scoring, terms
from segscore.session import get_checkpoint_dir
from segscore.sources import students
from segscore.sources.keyed_table import KeyedTable
from segscore.sources.output import Output, PartitionedTable
from segscore.sources.tables import (
    TooLargeError,
    collect_bounded,
    local_table,
    read_table,
)
from tests import odd_tables
from tests.comparing import as_tuples, assert_same_rows, run_sql
from tests.stopping import InjectedFailure, stop_after


def test_only_complete_versions_replace_latest_version(spark, tmp_path):
    output = Output(spark, str(tmp_path))
    output.publish(numbers=spark.range(1))
    with pytest.raises(InjectedFailure), output.new_version() as version:
        version.write(numbers=spark.range(2))
        raise InjectedFailure
    assert read_table(spark, output.path, "numbers").count() == 1
    output.publish(numbers=spark.range(3))
    assert read_table(spark, output.path, "numbers").count() == 3


@pytest.mark.parametrize("records", [[], [(None, 1)], [("007", 1), ("8", 2)]])
def test_partition_columns_preserve_type_and_position(spark, records):
    df = local_table(spark, records, "code string, number int")
    stored = Output(spark).publish(rows=PartitionedTable(df, ["code"])).read("rows")
    assert (stored.dtypes, as_tuples(stored)) == (df.dtypes, records)


def test_temporary_output_uses_session_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in Output(spark).path


def test_cluster_requires_shared_checkpoint_dir():
    cluster = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster)


def test_collect_bounded_returns_all_rows_or_raises(spark):
    assert len(collect_bounded(spark.range(5), 5, "numbers")) == 5
    with pytest.raises(TooLargeError, match="more than 4 numbers"):
        collect_bounded(spark.range(5), 4, "numbers")
    with pytest.raises(TooLargeError, match="too long"):
        collect_bounded(
            spark.range(5).selectExpr("array(repeat('x', 300))"),
            5,
            "lists",
            max_bytes=1000,
        )


def test_keyed_table_returns_latest_row_per_key_before_and_after_compaction(spark):
    table = KeyedTable(Output(spark), "rows", "id", ["moment"], max_parts=2)
    steps = [
        ([(1, 5), (2, None)], [(1, 5), (2, None)]),
        ([(1, 3), (2, 1), (3, 1)], [(1, 5), (2, 1), (3, 1)]),
        ([(3, None), (1, 6)], [(1, 6), (2, 1), (3, 1)]),
        ([], [(1, 6), (2, 1), (3, 1)]),
    ]
    for batch, expected in steps:
        table.merge(local_table(spark, batch, "id int, moment int"))
        assert as_tuples(table.read()) == expected
    assert [version.note["is_whole"] for version in table.output.versions()] == [
        False,
        True,
        False,
        True,
    ]


def test_upserts_are_order_independent_idempotent_and_atomic(spark, odd_dir):
    model = students.stored_model(spark, odd_dir)
    table = score_tables.get_prediction_table(spark)
    batches = score_tables.split_by_arrival_time(
        read_table(spark, odd_dir, "applicants"), 3
    )
    first, second, third = (
        score_tables.build_account_predictions(model, batch) for batch in batches
    )
    table.merge(third)
    before = as_tuples(table.read())
    with stop_after("segscore.sources.output.Version.write"):
        table.merge(first)
    assert as_tuples(table.read()) == before
    for batch in (first, third, second):
        table.merge(batch)
    assert_same_rows(
        table.read().toArrow(), run_sql(score_tables_sql.CURRENT_PREDICTIONS, odd_dir)
    )


def test_small_upsert_does_not_rewrite_table(spark, odd_dir, tmp_path):
    score_tables.latest_prediction_upsert(spark, odd_dir, str(tmp_path), n_batches=2)
    assert [
        version.note["is_whole"] for version in Output(spark, str(tmp_path)).versions()
    ] == [False, True]


def get_data_file_mtimes(output_dir: Path) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns
        for path in output_dir.glob("*/scores.parquet/**/part-*.parquet")
    }


def test_backfill_is_resumable_idempotent_and_can_rewrite_one_month(
    spark, odd_dir, tmp_path
):
    def run_backfill(**options) -> None:
        summary = score_tables.score_history_backfill(
            spark, odd_dir, str(tmp_path), **options
        )
        assert_same_rows(
            summary.toArrow(), run_sql(score_tables_sql.HISTORY_BY_MONTH, odd_dir)
        )

    with stop_after("segscore.sources.output.Version.write", calls=2):
        run_backfill()
    run_backfill()
    history = Output(spark, str(tmp_path))
    month_dfs = [
        version.read("scores").select(*score_tables.MONTH_COLUMNS).distinct()
        for version in history.versions()
    ]
    written_months = [month for df in month_dfs for month in as_tuples(df)]
    assert len(written_months) == len(set(written_months)) == 16

    baseline_mtimes = get_data_file_mtimes(tmp_path)
    run_backfill()
    assert get_data_file_mtimes(tmp_path) == baseline_mtimes
    run_backfill(rewrite=[(2024, 12)])
    assert baseline_mtimes.items() <= get_data_file_mtimes(tmp_path).items()
    new_files = get_data_file_mtimes(tmp_path).keys() - baseline_mtimes.keys()
    assert {path.parts[-3:-1] for path in new_files} == {
        ("start_year=2024", "start_month=12")
    }
    ids = as_tuples(score_tables.read_score_history(history), "enrolment_id")
    assert ids == as_tuples(read_table(spark, odd_dir, "enrolments"), "enrolment_id")


def test_backfill_detects_late_updated_and_deleted_rows_and_model_changes(
    spark, odd_dir, tmp_path
):
    output = tmp_path / "history"
    tables = odd_tables.build()

    def backfill_and_get_written_partitions() -> set[str]:
        before = get_data_file_mtimes(output)
        data_dir = odd_tables.write(tables, tmp_path / "data")
        summary = score_tables.score_history_backfill(
            spark, data_dir, str(output), n_steps=1
        )
        assert_same_rows(
            summary.toArrow(), run_sql(score_tables_sql.HISTORY_BY_MONTH, data_dir)
        )
        return {
            "/".join(path.parts[-3:-1])
            for path in get_data_file_mtimes(output).keys() - before.keys()
        }

    assert len(backfill_and_get_written_partitions()) == 16
    row_by_month = {
        (row["start_year"], row["start_month"]): row for row in tables["enrolments"]
    }
    late, updated, deleted = [month for month in row_by_month if None not in month][:3]
    row_by_month[updated]["credit"] = 1
    tables["enrolments"] = [
        row
        for row in tables["enrolments"]
        if (row["start_year"], row["start_month"]) != deleted
    ]
    tables["enrolments"].append(row_by_month[late] | {"enrolment_id": 10**9})
    assert backfill_and_get_written_partitions() == {
        f"start_year={year}/start_month={month}" for year, month in (late, updated)
    }
    tables["model_weights"][0]["coefficient"] += 1
    assert len(backfill_and_get_written_partitions()) == 15


def test_publishing_to_data_dir_does_not_shadow_tables_or_model(spark, tmp_path):
    data_dir = odd_tables.write(odd_tables.build(), tmp_path)
    scores = as_tuples(scoring.score_applicants(spark, data_dir))
    n_merged = terms.term_refresh_merge(spark, data_dir, data_dir).count()
    assert read_table(spark, data_dir, "enrolments").count() == n_merged > 1500
    assert as_tuples(scoring.score_applicants(spark, data_dir)) == scores

    evaluation = regression.evaluate_group_models(spark, data_dir, data_dir).filter(
        "threshold_type = 'best_f1'"
    )
    expected = scoring.score_applicants(
        spark, data_dir, policy=dict(as_tuples(evaluation, "segment", "threshold"))
    )
    assert (
        as_tuples(scoring.score_applicants(spark, data_dir))
        == as_tuples(expected)
        != scores
    )


def test_csv_string_columns_preserve_leading_zeros(spark, tmp_path):
    for name in ("applicants", "parcels"):
        (tmp_path / f"{name}.csv").write_text("market,age,depot\n007,31,07\n")
    assert as_tuples(read_table(spark, str(tmp_path), "applicants")) == [("007", 31, 7)]
    assert as_tuples(
        read_table(spark, str(tmp_path), "parcels", text_columns=["depot"])
    ) == [(7, 31, "07")]
