"""Batch jobs on the school's tables.

Every job takes a SparkSession and an input directory, and returns a DataFrame. Jobs that write
tables also accept ``output``, which defaults to a new directory under the session's checkpoint
directory. Each ``*_sql`` module holds DuckDB reference queries that the tests use to verify the
corresponding job module.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

BY_SEGMENT = ["segment"]


def job(function: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Mark a function as a job to expose it in the CLI, without changing its behaviour."""
    function.is_job = True
    return function
