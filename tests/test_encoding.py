"""Tests for codebooks and one-hot encoding."""

import math

import pytest

from segscore.operators import codebook
from segscore.operators.codebook import Codebook
from segscore.plans import encoding, encoding_sql
from segscore.sources.tables import local_table, read_table
from tests.comparing import as_tuples, assert_same_rows, run_sql

CODEBOOK = Codebook(
    features=["size", "kind"],
    by="team",
    variables={
        "a": ["kind_", "kind_X", "kind_x_y", "size_Bin_1", "size_Bin_2"],
        "b": ["kind_x", "size_2", "size_2.5"],
        "c": [],
    },
    cuts={("a", "size"): [1.0, 2.5]},
)


def test_encode_uses_group_specific_variables(spark):
    cases = [
        (("a", 1.0, "x"), []),
        (("a", 2.5, "X"), ["kind_X", "size_Bin_1"]),
        (("a", 2.6, "x_y"), ["kind_x_y", "size_Bin_2"]),
        (("a", math.nan, ""), ["kind_"]),
        (("a", None, None), []),
        (("b", 2.0, "x"), ["kind_x", "size_2"]),
        (("b", 2.5, "X"), ["size_2.5"]),
        (("c", 2.0, "x"), []),
    ]
    records = [(row_id, *row) for row_id, (row, _) in enumerate(cases)]
    encoded_df = CODEBOOK.encode(
        local_table(spark, records, "id int, team string, size double, kind string")
    )
    assert as_tuples(
        encoded_df.select(
            "id",
            CODEBOOK.variable_names().alias("names"),
            CODEBOOK.flags().alias("flags"),
        )
    ) == [
        (row_id, names, [int(name in names) for name in CODEBOOK.variables[row[0]]])
        for row_id, (row, names) in enumerate(cases)
    ]


def test_high_cardinality_category_lookup_is_exact(spark):
    values = [f"é{i}\U0001f600" for i in range(3000)]
    large_codebook = Codebook(
        ["kind"],
        "team",
        {1: ["kind_é5\U0001f600"], 2: [f"kind_{value}" for value in values]},
        {},
    )
    records = [
        (row_id, 2, value) for row_id, value in enumerate([*values, "unseen", None])
    ] + [(9000, 1, values[5])]
    actual = as_tuples(
        large_codebook.encode(
            local_table(spark, records, "id int, team int, kind string")
        ),
        "id",
        "hot_positions",
    )
    assert [hot_positions for _, hot_positions in actual] == [
        *[[i] for i in range(3000)],
        [],
        [],
        [0],
    ]


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (encoding.transform_groups, encoding_sql.VARIABLES_PER_MEMBER),
        (encoding.one_hot_full, encoding_sql.INDICATOR_ROWS),
    ],
    ids=["levels", "indicators"],
)
def test_encoding_falls_back_to_join_above_max_levels(
    spark, odd_dir, monkeypatch, job, statement
):
    monkeypatch.setattr(codebook, "MAX_LEVELS", 5)
    assert_same_rows(job(spark, odd_dir).toArrow(), run_sql(statement, odd_dir))


def test_written_matrix_is_consistent_with_variables_table(spark, odd_dir, tmp_path):
    result_df = encoding.transform_groups(spark, odd_dir, str(tmp_path))
    assert {path.split("/")[-3] for path in result_df.inputFiles()} == {
        "matrix.parquet"
    }
    names_by_member = dict(as_tuples(result_df, "member_id", "variable_names"))
    variables = read_table(spark, str(tmp_path), "variables").collect()
    names = {(row.segment, row.position): row.variable_name for row in variables}
    matrix = read_table(spark, str(tmp_path), "matrix").collect()
    assert {
        row.member_id: [names[row.segment, pos] for pos in row.hot_positions]
        for row in matrix
    } == names_by_member
    rules_df = read_table(spark, str(tmp_path), "rules").dropna(
        subset=["variable_name", "rule_text"]
    )
    assert rules_df.count() == len(variables)
