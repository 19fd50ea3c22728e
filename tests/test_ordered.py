"""Tests for running totals across blocks and salted joins on skewed keys."""

import random
from collections import defaultdict
from itertools import accumulate, count

import pytest
from pyspark.sql import functions as F

from segscore.operators import keys
from segscore.operators.ordered import running_totals, with_row_number
from segscore.session import materialize
from segscore.sources.tables import local_table
from tests.comparing import as_tuples


@pytest.fixture(scope="module")
def skewed() -> list[tuple]:
    """Return records with one hot key, a null key and many single-row keys."""
    rng = random.Random(3)
    groups = ["hot"] * 6000 + [None] * 1500 + [f"lone {i}" for i in range(500)]
    return [
        (group, position, rng.randrange(-3, 9))
        for position, group in enumerate(rng.sample(groups, len(groups)))
    ]


def test_running_totals_and_lead_values_carry_across_blocks(spark, skewed):
    df = local_table(spark, skewed, "team string, place int, amount int")
    totals_df = running_totals(
        df, ["team"], ["place"], {"amount": F.col("amount")}, following=["place"]
    )
    expected = []
    for team in {team for team, _, _ in skewed}:
        positions, amounts = zip(
            *[(position, amount) for group, position, amount in skewed if group == team]
        )
        expected += zip(
            positions,
            accumulate(amounts),
            [sum(amounts)] * len(positions),
            [*positions[1:], None],
        )
    assert as_tuples(
        totals_df, "place", "amount_upto", "amount_total", "next_place"
    ) == sorted(expected)


def test_hot_key_is_split_across_blocks(spark, skewed):
    df = local_table(spark, skewed, "team string, place int, amount int")
    block_sizes_df = (
        running_totals(df, ["team"], ["place"], {}).groupBy("block").count()
    )
    assert block_sizes_df.agg(F.max("count")).first()[0] < len(skewed) / 4


def test_row_numbers_are_consecutive_with_multiple_sort_columns(spark, skewed):
    df = local_table(spark, skewed, "team string, place int, amount int").filter(
        F.col("team") == "hot"
    )
    actual = as_tuples(
        with_row_number(df, "number", ["team"], ["amount", "place"]),
        "amount",
        "place",
        "number",
    )
    assert [row_number for _, _, row_number in actual] == list(range(1, 6001))


@pytest.mark.parametrize("max_broadcast_rows", [keys.MAX_BROADCAST_ROWS, 1])
def test_row_numbering_per_group_uses_one_shuffle(
    spark, skewed, monkeypatch, capsys, max_broadcast_rows
):
    monkeypatch.setattr(keys, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    monkeypatch.setattr(
        "segscore.operators.ordered.materialize",
        lambda df: df.explain() or materialize(df),
    )
    df = local_table(spark, skewed, "team string, place int, amount int")
    counters = defaultdict(lambda: count(1))
    actual = as_tuples(
        with_row_number(df, "number", ["team"], ["place"]), "place", "number"
    )
    assert actual == [(position, next(counters[team])) for team, position, _ in skewed]
    assert capsys.readouterr().out.count("Exchange") == 1


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    df = local_table(spark, skewed, "team string, place int, amount int")
    lookup_df = local_table(
        spark,
        [("hot", 1), (None, 2), ("lone 7", 3), ("absent", 4)],
        "team string, fact int",
    )
    salted_df = keys.join_salted(
        df, lookup_df, ["team"], keys.compute_salt("place"), how
    )
    assert as_tuples(salted_df) == as_tuples(
        keys.join_null_safe(df, lookup_df, ["team"], how)
    )


@pytest.mark.parametrize(
    "limit", ["operators.keys.MAX_BROADCAST_ROWS", "sources.tables.MAX_FETCHED_BYTES"]
)
def test_group_stats_join_fallback_matches_broadcast_join(
    spark, skewed, monkeypatch, limit
):
    df = local_table(spark, skewed, "team string, place int, amount int")
    stats_df = df.groupBy("team").count()
    broadcast_result = as_tuples(
        keys.join_group_stats(df, stats_df, ["team"], keys.compute_salt("place"))
    )
    monkeypatch.setattr(f"segscore.{limit}", 10)
    assert (
        as_tuples(
            keys.join_group_stats(df, stats_df, ["team"], keys.compute_salt("place"))
        )
        == broadcast_result
    )
    assert {count for *_, count in broadcast_result} == {1, 1500, 6000}


def test_latest_per_key_treats_null_as_earliest(spark):
    records = [
        (1, None, 9, "undated"),
        (1, 5, 1, "tied"),
        (1, 5, 2, "latest"),
        (2, None, 3, "only"),
    ]
    df = local_table(spark, records, "id int, moment int, serial int, text string")
    assert as_tuples(
        keys.get_latest_per_key(df, "id", ["moment", "serial"]), "text"
    ) == [("latest",), ("only",)]
