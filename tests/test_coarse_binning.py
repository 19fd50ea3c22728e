"""Tests that grid-based binning closely approximates the exact search."""

import numpy as np
import pytest

from segscore.operators import coarse_binning
from segscore.operators.coarse_binning import approximate_bins
from segscore.plans import common_sql, encoding
from segscore.sources.students import CONTINUOUS_FEATURES
from segscore.sources.tables import local_table
from tests import brute_force
from tests.comparing import as_tuples, sql_to_pandas


def assert_near_optimal(
    bins: list[tuple], values: np.ndarray, labels: np.ndarray
) -> None:
    """Assert that the bins are valid and achieve at least 90% of the exact search's impurity decrease.

    Each bin is a tuple of (index, lower cut, upper cut, row count, positive count).
    """
    cuts = [upper for _, _, upper, _, _ in bins[:-1]]
    bin_ids = np.searchsorted(cuts, values)
    exact_cuts = brute_force.greedy_cuts(values, labels)
    edges = [None, *cuts, None]
    for i, actual in enumerate(bins):
        assert actual == (
            i,
            *edges[i : i + 2],
            (bin_ids == i).sum(),
            labels[bin_ids == i].sum(),
        )
    assert len(bins) <= 5 and bool(cuts) == bool(exact_cuts)
    assert not cuts or min(np.bincount(bin_ids)) >= 50
    exact_decrease = brute_force.impurity_decrease(
        labels, np.searchsorted(exact_cuts, values)
    )
    assert brute_force.impurity_decrease(labels, bin_ids) >= 0.9 * exact_decrease


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_approximate_cuts_achieve_near_exact_impurity_decrease(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    labelled_pdf = sql_to_pandas(common_sql.LABELLED, data_dir)
    bins = as_tuples(encoding.approx_cut_points(spark, data_dir))
    for feature in CONTINUOUS_FEATURES:
        non_null_pdf = labelled_pdf[labelled_pdf[feature].notna()]
        feature_bins = [row[1:] for row in bins if row[0] == feature]
        assert_near_optimal(
            feature_bins,
            non_null_pdf[feature].to_numpy(float),
            non_null_pdf["completed"].to_numpy(),
        )


def test_approximate_cuts_handle_noise_narrow_signals_point_masses_and_nulls(spark):
    rng, n_rows = np.random.default_rng(1), 300_000
    labels = (rng.random(n_rows) < 0.02).astype(int)
    narrow_signal = rng.random(n_rows)
    narrow_signal[np.flatnonzero(labels)[:55]] += 1
    columns = {
        "noise": rng.random(n_rows),
        "narrow": narrow_signal,
        "heap": np.where(
            rng.random(n_rows) < 0.3 + 0.4 * labels, 0.5, rng.random(n_rows)
        ),
        "constant": np.ones(n_rows),
    }
    records = zip(
        *[values.tolist() for values in (*columns.values(), labels)], [None] * n_rows
    )
    df = local_table(
        spark,
        records,
        "noise double, narrow double, heap double, constant double, y int, empty int",
    )
    bins = as_tuples(approximate_bins(df, [*columns, "empty"], "y"))
    assert {row[0] for row in bins} == set(columns)
    for feature, values in columns.items():
        assert_near_optimal(
            [row[1:] for row in bins if row[0] == feature], values, labels
        )


def test_strong_signal_is_binned_without_exact_value_counts(spark, monkeypatch):
    rng = np.random.default_rng(4)
    values = rng.lognormal(10, 1, 200_000) - 5000
    labels = (
        rng.random(len(values)) < np.interp(values, [0, 80_000], [0.05, 0.6])
    ).astype(int)
    monkeypatch.delattr(coarse_binning, "value_counts")
    bins_df = approximate_bins(
        local_table(spark, zip(values.tolist(), labels.tolist()), "x double, y int"),
        ["x"],
        "y",
    )
    assert_near_optimal([row[1:] for row in as_tuples(bins_df)], values, labels)
