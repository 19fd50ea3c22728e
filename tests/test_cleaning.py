"""Tests for imputation, label handling and column profiling."""

import math

import pytest
from pyspark.sql import functions as F

from segscore.operators.cleaning import fill_value_table, fit_cleaner
from segscore.operators.histogram import value_counts
from segscore.operators.profiling import sketch_columns
from segscore.plans import preparation
from segscore.sources.students import FEATURES
from segscore.sources.tables import MissingColumnsError, local_table, read_table
from tests import odd_tables
from tests.comparing import as_tuples, sql_to_pandas


def test_median_and_mode_edge_cases(spark):
    records = [
        (1, math.nan, "b", "\U0001f600", None, True),
        (2, 4.0, "", "～", None, False),
        (3, math.inf, "b", None, None, False),
        (10**15, 1.0, "", None, None, None),
        (None, 2.0, None, None, None, None),
    ]
    schema = "even bigint, odd double, tied string, `wide.text` string, empty int, flag boolean"
    df = local_table(spark, records, schema)
    assert as_tuples(fill_value_table(df, df.columns)) == [
        ("empty", 5, None, None),
        ("even", 1, 2.5, None),
        ("flag", 2, None, "false"),
        ("odd", 2, 2.0, None),
        ("tied", 1, None, ""),
        ("wide.text", 3, None, "～"),
    ]


@pytest.mark.parametrize(
    ("labels", "unlabelled", "expected"),
    [
        ([1, 1, 0, None], "fill", [(1, False), (1, False), (0, False), (1, True)]),
        ([1, 0, None], "fill", [(1, False), (0, False), (0, True)]),
        ([None], "fill", [(0, True)]),
        ([1, None, 0], "drop", [(1, False), (0, False)]),
        ([1, 0], "error", [(1, False), (0, False)]),
    ],
)
def test_missing_label_policies(spark, labels, unlabelled, expected):
    df = local_table(spark, enumerate(labels), "x int, y int")
    cleaned_df = fit_cleaner(df, ["x"], "y", unlabelled).apply(df)
    assert [
        row[1:] for row in as_tuples(cleaned_df, "x", "y", "label_filled")
    ] == expected


def test_error_policy_raises_on_missing_labels(spark):
    with pytest.raises(ValueError, match="1 rows have no label"):
        fit_cleaner(
            local_table(spark, [(1, 1), (2, None)], "x int, y int"), ["x"], "y", "error"
        )


def test_cleaning_reports_missing_columns_and_writes_no_output(
    spark, odd_dir, tmp_path
):
    read_table(spark, odd_dir, "enrolments").drop(
        "service_status", "start_year"
    ).write.parquet(f"{tmp_path}/enrolments.parquet")
    with pytest.raises(MissingColumnsError, match="start_year, service_status"):
        preparation.clean_training_table(spark, str(tmp_path), f"{tmp_path}/out")
    with pytest.raises(FileNotFoundError):
        read_table(spark, f"{tmp_path}/out", "cleaned")


def test_returned_value_counts_match_cleaned_rows(spark, odd_dir):
    cleaned_df, counts_df, _ = preparation.clean_enrolments(spark, odd_dir)
    assert as_tuples(counts_df) == as_tuples(value_counts(cleaned_df, FEATURES))


def test_cleaning_writes_label_counts_and_fill_values(spark, odd_dir, tmp_path):
    cleaned_df = preparation.clean_training_table(spark, odd_dir, str(tmp_path))
    counts_df = read_table(spark, str(tmp_path), "label_counts")
    raw_counts_df = (
        read_table(spark, odd_dir, "enrolments").groupBy("service_status").count()
    )
    assert as_tuples(counts_df, "service_status", "n_rows") == as_tuples(raw_counts_df)
    assert as_tuples(counts_df.groupBy("completed").sum("n_rows")) == as_tuples(
        cleaned_df.groupBy("completed").count()
    )
    fill_values_df = read_table(spark, str(tmp_path), "fill_values").where(
        F.col("feature") != "completed"
    )
    assert as_tuples(fill_values_df) == as_tuples(
        preparation.imputation_values(spark, odd_dir)
    )


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_sketches_stay_within_error_bounds(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    enrolments_pdf = sql_to_pandas("enrolments", data_dir)
    profile = preparation.approx_column_profile(spark, data_dir).collect()
    assert len(profile) == 7
    for column, n_values, approx_distinct, is_low_cardinality, median in profile:
        values = enrolments_pdf[column].dropna()
        assert (n_values, is_low_cardinality) == (len(values), values.nunique() < 10)
        assert abs(approx_distinct - values.nunique()) <= max(
            1, 0.05 * values.nunique()
        )
        assert max((values < median).mean(), (values > median).mean()) <= 0.501


def test_sketches_are_exact_at_low_cardinality_threshold(spark):
    df = spark.range(999).selectExpr(
        "id % 9 AS nine", "id % 10 / 4 AS ten", "int(null) AS none"
    )
    assert as_tuples(sketch_columns(df, df.columns)) == [
        ("nine", 999, 9, True, 4.0),
        ("none", 0, 0, True, None),
        ("ten", 999, 10, False, 1.0),
    ]


def test_empty_table_summaries_include_all_columns(spark, tmp_path):
    data_dir = odd_tables.write({"enrolments": []}, tmp_path)
    assert (
        as_tuples(preparation.column_summary(spark, data_dir), "n_distinct")
        == [(0,)] * 19
    )
    assert (
        as_tuples(preparation.imputation_values(spark, data_dir).drop("feature"))
        == [(0, None, None)] * 13
    )


@pytest.mark.parametrize("size", [0, 3_000_000])
def test_sketches_merged_across_partitions_stay_within_error_bounds(spark, size):
    profile = sketch_columns(spark.range(0, size, numPartitions=300), ["id"]).first()
    assert (profile.n_values, profile.approx_distinct) == (
        size,
        pytest.approx(size, rel=0.05),
    )
    assert profile.approx_median == (
        pytest.approx(size / 2, abs=size / 1000) if size else None
    )


def test_label_counts_do_not_rescan_input(spark, odd_dir):
    cleaned_df, _, label_counts_df = preparation.clean_enrolments(spark, odd_dir)
    assert label_counts_df.inputFiles() == []
    actual_df = label_counts_df.groupBy("completed").sum("n_rows")
    expected_df = cleaned_df.groupBy("completed").count()
    assert sorted(actual_df.collect()) == sorted(expected_df.collect())
