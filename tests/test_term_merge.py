"""Tests for the term merge's shuffle behaviour and its handling of null and duplicate IDs."""

import re
from datetime import UTC, datetime

import pytest
from pyspark.sql.types import StructType

from segscore.plans.terms import merge_term
from segscore.sources.schemas import SCHEMAS
from segscore.sources.tables import local_table, read_table
from tests.comparing import as_tuples

EARLY, LATE = (datetime(2026, month, 1, tzinfo=UTC) for month in (1, 2))
# Synthetic test rows. Unlisted columns are null.
TABLES = {
    "enrolments": (
        ("enrolment_id", "age", "service_status"),
        [
            (None, 20, "Quit"),
            (1, 21, "Quit"),
            (2, 22, None),
            (2, 23, "Quit"),
            (3, 24, "Active"),
            (4, 25, "Active"),
        ],
    ),
    "applicants": (
        ("enrolment_id", "age"),
        [
            (None, 30),
            (None, 30),
            (None, 31),
            (3, None),
            (4, 25),
            (5, 32),
            (5, 32),
            (5, 33),
            (6, None),
        ],
    ),
    "status_updates": (
        ("update_id", "enrolment_id", "service_status", "changed_at"),
        [
            (1, None, "Complete", LATE),
            (2, 2, "Quit", None),
            (3, 4, "Complete", LATE),
            (4, 4, "Quit", EARLY),
            (5, 5, "Complete", EARLY),
            (5, 5, "Complete", EARLY),
            (6, 5, None, LATE),
            (7, 99, "Quit", LATE),
        ],
    ),
}


def merged(spark, *empty_tables: str) -> list[tuple]:
    tables = []
    for name, (columns, rows) in TABLES.items():
        input_rows = (
            [] if name in empty_tables else [dict(zip(columns, row)) for row in rows]
        )
        all_columns = StructType.fromDDL(SCHEMAS[name]).names
        records = [[row.get(column) for column in all_columns] for row in input_rows]
        tables.append(local_table(spark, records, SCHEMAS[name]).repartition(3))
    return as_tuples(
        merge_term(*tables), "enrolment_id", "age", "service_status", "change_kind"
    )


@pytest.fixture
def no_broadcasts(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_joined_enrolments_are_not_shuffled_again(
    spark, odd_dir, no_broadcasts, capsys
):
    merge_term(*[read_table(spark, odd_dir, name) for name in TABLES]).explain()
    plan_operators = re.findall("Exchange|Join|FileScan", capsys.readouterr().out)
    assert plan_operators[:3] == ["Join", "Exchange", "FileScan"]
    assert plan_operators.count("Join") == 1


def test_null_ids_never_match_and_status_updates_apply_to_all_duplicates(spark):
    assert merged(spark) == [
        (None, 20, "Quit", "unchanged"),
        (None, 30, None, "inserted"),
        (None, 31, None, "inserted"),
        (1, 21, "Quit", "unchanged"),
        (2, 22, "Quit", "updated"),
        (2, 23, "Quit", "unchanged"),
        (3, None, "Active", "updated"),
        (4, 25, "Complete", "updated"),
        (5, 32, "Complete", "inserted"),
        (5, 33, "Complete", "inserted"),
        (6, None, None, "inserted"),
    ]


def test_updates_alone_insert_no_rows_and_empty_term_is_noop(spark):
    assert merged(spark, "enrolments", "applicants") == []
    assert merged(spark, "applicants", "status_updates") == [
        (*row, "unchanged") for row in TABLES["enrolments"][1]
    ]
