"""Tests for the columns sent to Python workers during tree fitting."""

from segscore.kernels import node_counts
from segscore.operators.tree_growth import TreeLimits, fit_tree


def test_packing_input_has_two_columns_regardless_of_feature_count(spark, monkeypatch):
    columns = {
        "team": "string(id % 3)",
        "age": "id % 47",
        "market": "string(id % 5)",
        "income": "id",
        "code": "id % 2",
    }
    feature_exprs = [f"{expr} as {name}" for name, expr in columns.items()]
    df = spark.range(1000).selectExpr(
        *feature_exprs, "int(id % 5 = 3 and id > 400) as completed"
    )
    map_in_arrow = type(df).mapInArrow
    column_counts = {}

    def record_column_count(input_df, func, schema):
        column_counts[schema] = len(input_df.columns)
        return map_in_arrow(input_df, func, schema)

    monkeypatch.setattr(type(df), "mapInArrow", record_column_count)
    nodes = fit_tree(df, list(columns), "completed", TreeLimits(max_depth=2)).nodes
    assert (nodes["T"].feature, nodes["T"].category) == ("market", "3")
    assert (nodes["TR"].feature, nodes["TR"].cut_point) == ("income", 400.5)
    assert column_counts[node_counts.PACKED_SCHEMA] == 2
