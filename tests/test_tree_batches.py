"""Tests for the size of the Arrow batches sent to Python workers during tree fitting."""

from pyspark.sql import functions as F

from segscore.operators import cell_search
from segscore.operators.tree_growth import TreeLimits, fit_tree
from segscore.sources.tables import estimate_row_bytes


def test_packed_row_batch_size_is_bounded(spark, monkeypatch):
    df = spark.range(0, 30_000, 1, 1).selectExpr(
        "id as income", "int(id >= 12345) as completed"
    )
    passes = []
    monkeypatch.setattr(
        cell_search, "in_few_tasks", lambda packed: passes.append(packed) or packed
    )
    assert (
        fit_tree(df, ["income"], "completed", TreeLimits(max_depth=1))
        .nodes["T"]
        .cut_point
        == 12344.5
    )
    max_row_bytes = passes[0].agg(F.max(estimate_row_bytes(passes[0]))).first()[0]
    assert (
        max_row_bytes
        * int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch"))
        < 16 * 2**20
    )
