"""Tests for CSV parsing, idempotent upload ingestion, and file scoring."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F

from segscore.functions.csv_fields import split_raw_fields, unquote
from segscore.operators.two_stage import RESULT_COLUMNS
from segscore.plans import uploads, uploads_sql
from segscore.sources.students import FEATURES
from segscore.sources.tables import local_table, read_table
from segscore.sources.uploads import read_csv_lines
from tests import odd_tables
from tests.comparing import as_tuples, assert_same_rows, run_sql


def split(spark, lines: list[str]) -> list:
    lines_df = local_table(spark, enumerate(lines), "number int, line string")
    fields = F.transform(split_raw_fields(F.col("line")), unquote).alias("fields")
    return [
        parsed_fields
        for _, parsed_fields in as_tuples(lines_df.select("number", fields))
    ]


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    records=st.lists(st.lists(st.text('a ,"\\\U0001f600'), min_size=1), min_size=30),
    quote_all=st.booleans(),
)
def test_csv_round_trip_preserves_fields(spark, records, quote_all):
    lines = [odd_tables.csv_line(fields, quote_all) for fields in records]
    assert split(spark, lines) == [
        [field or None for field in fields] for fields in records
    ]


def test_malformed_quoting_returns_null(spark):
    assert (
        split(spark, ['"a', 'a"b', '"a"b', ' "a"', '"a" ,b', '"a""', 'a,"b"\n'])
        == [None] * 7
    )


def test_parses_long_lines_without_truncation(spark):
    records = [['say "x", ' * 200_000, "end"], ['"'] * 50_000]
    assert split(spark, [odd_tables.csv_line(fields) for fields in records]) == records


def test_upload_ingest_is_idempotent(spark, odd_dir, tmp_path):
    lines = odd_tables.build()["upload_lines"]
    output_dir = str(tmp_path / "loaded")
    initial_dir = odd_tables.write(
        {"upload_lines": [row for row in lines if row["upload_id"] < 2]}, tmp_path
    )
    uploads.upload_ingest(spark, initial_dir, output_dir)
    raw = {
        (row["upload_id"], row["line_no"], row["file_name"], row["line_text"])
        for row in lines
    }
    quarantined = as_tuples(read_table(spark, output_dir, "quarantine"))
    assert {row[:4] for row in quarantined} <= raw and {
        row[4] for row in quarantined
    } == {"malformed", "bad_number"}
    for _ in range(2):
        ingested_df = uploads.upload_ingest(spark, odd_dir, output_dir)
        assert_same_rows(
            ingested_df.toArrow(), run_sql(uploads_sql.LINE_VALIDATION_RESULTS, odd_dir)
        )


def test_incremental_ingest_accepts_header_in_any_batch(spark, odd_dir, tmp_path):
    lines = odd_tables.build()["upload_lines"]
    for batch_id in range(3):
        batch_lines = [
            row for row in lines if (row["upload_id"] + row["line_no"]) % 3 == batch_id
        ]
        data_dir = odd_tables.write(
            {"upload_lines": batch_lines}, tmp_path / f"part{batch_id}"
        )
        ingested_df = uploads.upload_ingest(spark, data_dir, str(tmp_path / "loaded"))
    assert_same_rows(
        ingested_df.toArrow(), run_sql(uploads_sql.LINE_VALIDATION_RESULTS, odd_dir)
    )


def write_uploads_with_extra_columns(tmp_path, *extra_column_lists: list[str]) -> str:
    """Write a single-record upload per list of extra columns, with sequential values, and return the table path."""
    lines = []
    for upload_id, names in enumerate(extra_column_lists):
        for line_no, fields in (
            (1, [*names, *FEATURES]),
            (2, [f"0{i}" for i in range(len(names))] + [1] * 13),
        ):
            lines.append((upload_id, line_no, "sent.csv", odd_tables.csv_line(fields)))
    data_dir = odd_tables.write(
        {"upload_lines": odd_tables.records("upload_lines", lines)}, tmp_path
    )
    return f"{data_dir}/upload_lines.parquet"


def test_preserves_extra_columns_with_conflicting_or_special_names(
    spark, odd_dir, tmp_path, monkeypatch
):
    headers = ["Note", "segment", "a.b `c`", "AGE"], [
        "note",
        "note",
        "leaf_path",
        "line_no",
    ]
    source = write_uploads_with_extra_columns(tmp_path, *headers)
    extra_columns = ["input_Note", "input_segment", "a.b `c`", "input_AGE"]
    extra_columns += ["note", "input_input_note", "leaf_path", "input_line_no"]
    first, second = (
        uploads.score_file(spark, source, odd_dir)
        .read("predictions")
        .orderBy("upload_id")
        .collect()
    )
    assert [first[name] for name in extra_columns] == [
        "00",
        "01",
        "02",
        "03",
        *[None] * 4,
    ]
    assert [second[name] for name in extra_columns] == [
        *[None] * 4,
        "00",
        "01",
        "02",
        "03",
    ]
    assert (second.line_no, first.age, first.segment) == (2, 1, second.segment)

    monkeypatch.setattr("segscore.sources.uploads.MAX_SPREAD_COLUMNS", 1)
    nested = (
        uploads.score_file(spark, source, odd_dir)
        .read("predictions")
        .filter("upload_id = 0")
        .first()
        .extra_columns
    )
    assert nested == [
        ("Note", "00"),
        ("segment", "01"),
        ("a.b `c`", "02"),
        ("AGE", "03"),
    ]


def test_scoring_scans_source_twice_regardless_of_upload_count(
    spark, odd_dir, monkeypatch
):
    source = f"{odd_dir}/upload_lines.parquet"
    read_parquet = DataFrameReader.parquet
    n_lines = spark.read.parquet(source).count()
    n_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_read.add(len(batch))
            yield batch

    def read_parquet_with_row_count(reader, *paths):
        df = read_parquet(reader, *paths)
        return df.mapInArrow(count_rows, df.schema) if paths == (source,) else df

    monkeypatch.setattr(DataFrameReader, "parquet", read_parquet_with_row_count)
    monkeypatch.setattr("segscore.operators.keys.MAX_BROADCAST_ROWS", 0)
    uploads.score_uploaded_files(spark, odd_dir).collect()
    assert n_read.value == 2 * n_lines


def test_preserves_line_numbers_across_partitions(spark, tmp_path):
    (tmp_path / "long.csv").write_text(
        "".join(f"line {line_no}\r\n" for line_no in range(1, 5001))
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    lines = as_tuples(
        read_csv_lines(session, str(tmp_path / "long.csv")), "line_no", "line_text"
    )
    assert lines == [(line_no, f"line {line_no}") for line_no in range(1, 5001)]


def test_csv_and_parquet_inputs_produce_same_predictions(spark, odd_dir, tmp_path):
    header = ["enrolment_id", *reversed(FEATURES)]
    applicants = odd_tables.build()["applicants"]
    records = [
        header,
        *[[row[name] for name in header] for row in applicants],
        ["too", "short"],
    ]
    # Empty CSV fields parse as null, so replace empty strings with null in the equivalent Parquet table.
    normalized_rows = [
        {name: None if value == "" else value for name, value in row.items()}
        for row in applicants
    ]
    odd_tables.write({"applicants": normalized_rows}, tmp_path)
    (tmp_path / "whole.csv").write_text(
        "\n".join(map(odd_tables.csv_line, records)), encoding="utf-8-sig"
    )
    (tmp_path / "lacking.csv").write_text("age,credit\n1,2\n")
    (tmp_path / "no bytes.csv").touch()
    csv_result = uploads.score_file(
        spark, f"{tmp_path}/*.csv", odd_dir, str(tmp_path / "out"), policy=0.3
    )
    parquet_result = uploads.score_file(
        spark, f"{tmp_path}/applicants.parquet", odd_dir, policy=0.3
    )

    csv_scores_df = csv_result.read("predictions").withColumn(
        "enrolment_id", F.col("enrolment_id").cast("bigint")
    )
    columns = (*header, *RESULT_COLUMNS)
    assert as_tuples(csv_scores_df, *columns) == as_tuples(
        parquet_result.read("predictions"), *columns
    )
    rejected_lines = as_tuples(
        csv_result.read("rejected_lines"), "line_text", "verdict"
    )
    assert rejected_lines == [("1,2", "bad_header"), ("too,short", "malformed")]
    rejected_uploads = as_tuples(
        csv_result.read("refused_uploads"), "file_name", "reason", "missing_columns"
    )
    assert [
        (name.rpartition("/")[2], reason, len(missing))
        for name, reason, missing in rejected_uploads
    ] == [
        ("lacking.csv", "missing_columns", 11),
        ("no%20bytes.csv", "no_header", 13),
    ]
    assert parquet_result.path.startswith(spark.conf.get("spark.sql.warehouse.dir"))
    assert re.search(r"/predictions_\d{8}_\d{6}/", parquet_result.path)


def test_unknown_policy_raises_before_writing_output(spark, odd_dir, tmp_path):
    with pytest.raises(ValueError, match="Unknown threshold policy"):
        uploads.score_uploaded_files(spark, odd_dir, str(tmp_path), policy="strict")
    assert not list(tmp_path.iterdir())
