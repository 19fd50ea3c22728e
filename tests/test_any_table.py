"""Tests for training and scoring on an arbitrary table unrelated to the student schema."""

import math

import numpy as np
import pandas as pd
import pytest

from segscore.plans import any_table
from segscore.sources.model_store import load_model
from tests import brute_force
from tests.comparing import as_tuples

FEATURES = ["weight.kg", "feature", "is `gift`", "number"]
BASE_PARAMS = {
    "table": "parcels",
    "target": "fate",
    "positive": "lost",
    "features": FEATURES,
}


def parcels(seed: int, n_rows: int = 4000) -> pd.DataFrame:
    """Generate parcel data with collision-prone column names. Heavy and sea-freight parcels are lost more often."""
    rng = np.random.default_rng(seed)
    weight = rng.normal(10, 4, n_rows)
    route = rng.choice(["air", "Air", "sea_freight", None], n_rows)
    loss_probability = 0.05 + 0.5 * (weight > 12) + 0.3 * (route == "sea_freight")
    weight[:40] = [math.nan, math.inf] * 20
    feature_values = (
        weight,
        route,
        rng.random(n_rows) < 0.5,
        rng.integers(0, 3, n_rows),
    )
    labels = np.where(
        rng.random(n_rows) < loss_probability,
        "lost",
        rng.choice(["delivered", "Lost"], n_rows),
    )
    return pd.DataFrame(
        dict(zip(FEATURES, feature_values)) | {"fate": [None, *labels[1:]]}
    )


@pytest.fixture(scope="module")
def trained(spark, tmp_path_factory) -> tuple[str, list]:
    """Train a model and return the directory containing the tables and model, plus the evaluation rows."""
    data_dir = tmp_path_factory.mktemp("parcels")
    parcels(1).to_parquet(data_dir / "parcels.parquet")
    parcels(2).to_parquet(data_dir / "later_parcels.parquet")
    return (
        str(data_dir),
        any_table.train_on_any_table(
            spark, str(data_dir), f"{data_dir}/model", **BASE_PARAMS
        ).collect(),
    )


def test_scoring_unseen_rows_preserves_nulls_and_matches_dense_segment_fits(
    spark, trained
):
    data_dir, _ = trained
    train_pdf, test_pdf = (
        any_table.score_any_table(
            spark, data_dir, model_dir=f"{data_dir}/model", table=name
        )
        .toArrow()
        .to_pandas()
        for name in ("parcels", "later_parcels")
    )
    assert len(test_pdf) == 4000 and test_pdf["feature"].isna().any()
    train_pdf = train_pdf.dropna(subset="fate").replace(math.inf, math.nan)
    test_pdf = test_pdf.replace(math.inf, math.nan)
    fill_values = {
        "weight.kg": train_pdf["weight.kg"].median(),
        "feature": train_pdf["feature"].mode()[0],
    }
    for segment, train_rows in (
        train_pdf.fillna(fill_values)
        .assign(completed=train_pdf["fate"] == "lost")
        .groupby("segment")
    ):
        test_rows = test_pdf[test_pdf["segment"] == segment].fillna(fill_values)
        assert (
            np.abs(
                test_rows["lr_proba"]
                - brute_force.fit_and_score(train_rows, test_rows, FEATURES)
            ).max()
            < 1e-4
        )


def test_saved_model_reproduces_training_imputation_and_predictions(spark, trained):
    data_dir, evaluation = trained
    weights = parcels(1)["weight.kg"]
    assert load_model(spark, f"{data_dir}/model").fills["weight.kg"] == pytest.approx(
        weights[40:].median()
    )
    scored_df = any_table.score_any_table(
        spark, data_dir, model_dir=f"{data_dir}/model", table="parcels"
    )
    positive_counts_df = (
        scored_df.where("prediction = 1 AND fate IS NOT NULL")
        .groupBy("segment")
        .count()
    )
    expected = [
        (row.segment, row.tp + row.fp)
        for row in evaluation
        if row.threshold_type == "best_f1"
    ]
    assert as_tuples(positive_counts_df) == sorted(expected)


def test_csv_and_parquet_screening_results_match(spark, trained, tmp_path):
    parcels(1).replace(math.inf, math.nan).to_csv(tmp_path / "parcels.csv", index=False)
    csv_df, parquet_df = (
        any_table.screen_any_table(spark, str(path), **BASE_PARAMS)
        for path in (tmp_path, trained[0])
    )
    assert as_tuples(csv_df) == [
        (*row[:-1], pytest.approx(row[-1])) for row in as_tuples(parquet_df)
    ]


def test_rejects_feature_name_that_collides_with_output_column(spark, tmp_path):
    parcels(1, 50).rename(columns={"feature": "segment"}).to_parquet(
        tmp_path / "parcels.parquet"
    )
    with pytest.raises(ValueError, match="Rename these features.*segment"):
        any_table.train_on_any_table(
            spark, str(tmp_path), **BASE_PARAMS | {"features": ["segment"]}
        )
