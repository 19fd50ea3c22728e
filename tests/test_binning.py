"""Tests for exact supervised binning, covering both the single-task and distributed searches."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from segscore.operators import binning, histogram
from segscore.operators.binning import BinLimits, bin_table, cut_point_table, find_edges
from segscore.operators.histogram import Histogram, value_counts
from segscore.sources.tables import local_table
from tests import brute_force
from tests.comparing import as_tuples


@pytest.fixture(scope="module", params=["within tasks", "across tasks"])
def either_search(request):
    with pytest.MonkeyPatch.context() as patch:
        if request.param == "across tasks":
            patch.setattr(histogram, "MAX_VALUES_PER_TASK", 0)
            patch.setattr(binning, "VALUES_PER_STRETCH", 3)
        yield


def compute_bin_edges(
    spark, groups: list[list[tuple]], limits: BinLimits = BinLimits()
):
    records = [(group_id, *row) for group_id, rows in enumerate(groups) for row in rows]
    counts_df = value_counts(
        local_table(spark, records, "g int, x double, y int"), ["x"], "y", ["g"]
    )
    return find_edges(Histogram.of(counts_df, ["g"]), limits)


def assert_cuts_match_brute_force(
    spark, groups: list[list[tuple]], limits: BinLimits
) -> None:
    expected = []
    for group_id, rows in enumerate(groups):
        values, labels = map(np.array, zip(*rows))
        cuts = brute_force.greedy_cuts(
            values, labels, limits.max_bins, limits.min_bin_rows
        )
        expected.append(
            (group_id, "x", len(rows), cuts or [np.median(values)], not cuts)
        )
    assert (
        as_tuples(cut_point_table(compute_bin_edges(spark, groups, limits), ["g"]))
        == expected
    )


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(
    groups=st.lists(
        st.lists(
            st.tuples(st.integers(-6, 6), st.integers(0, 1)), min_size=1, max_size=40
        ),
        min_size=20,
    ),
    limits=st.builds(BinLimits, st.integers(2, 6), st.integers(1, 3)),
)
def test_cuts_match_brute_force_for_small_groups_with_ties(
    spark, either_search, groups, limits
):
    assert_cuts_match_brute_force(spark, groups, limits)


def test_cuts_match_brute_force_for_group_spanning_many_blocks(spark, either_search):
    rng = np.random.default_rng(0)
    groups = []
    for size in (20_000, 101, 100, 99, *rng.integers(1, 600, 60)):
        values = rng.normal(size=size).round(rng.integers(1, 6))
        labels = (rng.random(size) < 0.3 + 0.2 * np.sin(3 * values)).astype(int)
        groups.append(list(zip(values.tolist(), labels.tolist())))
    assert_cuts_match_brute_force(spark, groups, BinLimits())


def test_binning_edge_cases(spark, either_search):
    just_above_one = math.nextafter(1.0, 2.0)
    groups = [
        [(7.0, 0), (7.0, 1)] * 60,
        [(None, 0), (math.nan, 1)],
        [(1.0, 0)] * 50 + [(2.0, 1)] * 49 + [(None, 1)],
        [(just_above_one, 0)] * 50 + [(math.nextafter(just_above_one, 2.0), 1)] * 50,
        [(1.5e308, 0)] * 50 + [(1.7e308, 1)] * 50,
    ]
    assert as_tuples(
        bin_table(compute_bin_edges(spark, groups), ["g"]).drop("feature")
    ) == [
        (0, 0, None, 7.0, True, 120, 60),
        (0, 1, 7.0, None, True, 0, 0),
        (1, 0, None, None, False, 0, 0),
        (2, 0, None, 1.0, True, 50, 0),
        (2, 1, 1.0, None, True, 49, 49),
        (3, 0, None, just_above_one, False, 50, 0),
        (3, 1, just_above_one, None, False, 50, 50),
        (4, 0, None, 1.6e308, False, 50, 0),
        (4, 1, 1.6e308, None, False, 50, 50),
    ]
