"""Check that the fallback paths for inputs too large for one task match the default paths."""

import subprocess
import sys

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from segscore.kernels import cuts, derivatives, newton_steps, node_counts, repeats
from segscore.operators import cell_search, codebook, histogram, keys
from segscore.operators.logistic import fit_groups
from segscore.operators.tree import Node, Tree
from segscore.operators.two_stage import TwoStageModel
from segscore.plans import (
    counselling,
    encoding,
    information,
    preparation,
    segmentation,
    uploads,
)
from segscore.sources.model_store import load_model, save_model
from tests.comparing import assert_same_rows, run_sql
from tests.test_jobs_against_sql import SQL_BY_JOB


@pytest.mark.parametrize(
    "job",
    [
        preparation.imputation_values,
        information.woe_by_variable,
        segmentation.exact_tree_top_levels,
        uploads.upload_ingest,
        uploads.score_uploaded_files,
        encoding.single_model_matrix,
        counselling.applicant_risk_factors,
    ],
    ids=lambda job: job.__name__,
)
def test_results_match_when_task_and_broadcast_limits_are_exceeded(
    spark, odd_dir, monkeypatch, job
):
    monkeypatch.setattr(histogram, "MAX_VALUES_PER_TASK", 1)
    monkeypatch.setattr(keys, "MAX_BROADCAST_ROWS", 1)
    monkeypatch.setattr(cell_search, "MAX_CELLS", 1)
    monkeypatch.setattr(codebook, "MAX_LISTED_BYTES", 1300)
    assert_same_rows(job(spark, odd_dir).toArrow(), run_sql(SQL_BY_JOB[job], odd_dir))


def test_high_cardinality_model_is_fitted_saved_loaded_and_scored(spark, tmp_path):
    method = F.expr("if(id < 110000, concat('note ', id), concat('card ', id % 2))")
    label = (F.pmod(F.xxhash64("id"), 10) <= F.col("id") % 3).cast("int")
    df = spark.range(220_000).withColumns(
        {"method": method, "kind": F.col("id") % 3, "y": label}
    )
    fitted, patterns_df = fit_groups(
        df.withColumn("segment", F.lit("High")), ["method", "kind"], "y", "segment"
    )
    save_model(spark, TwoStageModel(Tree([Node("T", 0.2)]), fitted), str(tmp_path))
    loaded = load_model(spark, str(tmp_path))
    assert loaded.regressions.codebook.overflow.features == ["method"]

    # At the minimum of the L2-penalised loss, each coefficient equals the sum of its rows' residuals.
    scored_pdf = loaded.predict(df).toPandas()
    residuals = (
        (scored_pdf["y"] - scored_pdf["lr_proba"])
        .groupby("method_" + scored_pdf["method"])
        .sum()
        .drop("method_card 0")
    )
    coefficients = (
        loaded.regressions.weight_table(spark)
        .toPandas()
        .set_index("variable_name")["coefficient"]
    )
    assert (
        len(residuals) == 110_001
        and np.abs(coefficients[residuals.index] - residuals).max() < 0.005
    )
    assert set(fitted.score(patterns_df).toPandas()["lr_proba"]) == set(
        scored_pdf["lr_proba"]
    )


def test_hot_key_is_deduplicated_within_each_batch():
    batch = pa.record_batch({"id": [7] * 5000 + [3, 7, 9], "place": range(5003)})
    deduplicated = [
        b.filter(repeats.is_first_in_batch(b["id"])) for b in (batch, batch)
    ]
    assert [b.to_pydict() for b in deduplicated] == [
        {"id": [7, 3, 9], "place": [0, 5000, 5002]}
    ] * 2


def test_kernels_unpickle_without_package_installed(tmp_path):
    kernels = [
        cuts.search_stretches,
        node_counts.choose_splits,
        derivatives.sum_derivatives,
        newton_steps.Search,
    ]
    kernels += [repeats.is_first_in_batch]
    script = "import pickle, sys; sys.modules['segscore'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(kernels),
        cwd=tmp_path,
        check=True,
    )
