"""Tests that fitting all folds in shared passes matches fitting each fold separately."""

import pytest
from pyspark.sql import functions as F

from segscore.operators.codebook import Codebook
from segscore.operators.logistic import fit_groups
from segscore.operators.validation import cross_validate
from tests import brute_force
from tests.comparing import as_tuples


def test_rows_are_aggregated_before_replication_across_folds(spark, monkeypatch):
    # `code` has high cardinality only in fold 0, so it is binned when fold 1 is held out and categorical otherwise.
    df = spark.range(4000).selectExpr(
        "id",
        "if(id % 17 = 0, null, id / 7) as income",
        "pmod(xxhash64(id, 1), if(id % 2 = 0, 30, 3)) as code",
        "int(pmod(xxhash64(id), 5000) < id) as paid",
    )
    features = ["income", "code"]
    encode = Codebook.encode
    encoded_counts = []
    monkeypatch.setattr(
        Codebook,
        "encode",
        lambda self, input_df: encoded_counts.append(input_df.count())
        or encode(self, input_df),
    )
    actual = as_tuples(cross_validate(df, features, "paid", F.col("id"), 2))
    assert sum(encoded_counts) <= 2 * 10 * 30

    expected = []
    for fold in range(2):
        splits = [
            df.filter(f"id % 2 {op} {fold}").withColumn("all", F.lit("all"))
            for op in ("!=", "=")
        ]
        fold_model, _ = fit_groups(splits[0], features, "paid", "all")
        aucs = [
            brute_force.auc(
                *zip(*as_tuples(fold_model.score_rows(split_df), "lr_proba", "paid"))
            )
            for split_df in splits
        ]
        expected.append((fold, 2000, 2000, *map(pytest.approx, aucs)))
    assert actual == expected
