"""Helpers for running DuckDB queries and comparing tables regardless of row order."""

import math
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run ``statement`` against the Parquet tables in ``data_dir`` using in-process DuckDB."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(source)).create_view(path.stem)
        return pa.table(connection.sql(statement))


def _is_close(found: object, expected: object) -> bool:
    if isinstance(found, list | tuple) and isinstance(expected, list | tuple):
        return len(found) == len(expected) and all(map(_is_close, found, expected))
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-10, abs_tol=1e-12)
    return type(found) is type(expected) and found == expected


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_float_values = [str(value) for value in row if not isinstance(value, float)]
        return non_float_values, [value for value in row if isinstance(value, float)]

    return sorted(zip(*[column.to_pylist() for column in table.columns]), key=sort_key)


def assert_same_rows(found: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same columns and rows, comparing floats within a tolerance."""
    assert found.column_names == expected.column_names, (
        found.column_names,
        expected.column_names,
    )
    assert found.num_rows == expected.num_rows, (found.num_rows, expected.num_rows)
    for found_row, expected_row in zip(_sorted_rows(found), _sorted_rows(expected)):
        assert _is_close(
            found_row, expected_row
        ), f"found {found_row}, expected {expected_row}"


def to_pandas(table: pa.Table) -> pd.DataFrame:
    """Convert to pandas using nullable Int64, so integer columns with nulls keep their precision."""
    return table.to_pandas(types_mapper={pa.int64(): pd.Int64Dtype()}.get)


def sql_to_pandas(subquery: str, data_dir: str) -> pd.DataFrame:
    return to_pandas(run_sql(f"SELECT * FROM {subquery}", data_dir))


def as_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``df``, or only the given columns, as tuples sorted with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return [tuple(row) for row in selected_df.orderBy(*selected_df.columns).collect()]
