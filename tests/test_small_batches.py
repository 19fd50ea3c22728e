"""Tests for the Arrow batch size limit used when sending wide rows to Python."""

from contextlib import ExitStack

import pytest

from segscore import session
from segscore.kernels import derivatives
from segscore.operators import newton

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_large_pattern_partition_is_sent_to_python_in_small_batches(spark, monkeypatch):
    n_oversized = spark.sparkContext.accumulator(0)
    original_sum_derivatives = derivatives.sum_derivatives

    def sum_derivatives_spy(batches):
        return original_sum_derivatives(
            n_oversized.add(int(batch.nbytes > 5 * 2**20)) or batch for batch in batches
        )

    monkeypatch.setattr(derivatives, "sum_derivatives", sum_derivatives_spy)
    columns = [
        "'a' as group",
        "array(0) as hot_positions",
        f"{2**32} as n_rows",
        "0L as n_positive",
    ]
    actual = newton.minimise(
        spark.range(0, 500_000, 1, 1).selectExpr(*columns)
    ).collect()
    assert [row.n_rows for row in actual] == [500_000 * 2**32] * 2
    assert n_oversized.value == 0
    assert spark.conf.get(MAX_BATCH_BYTES_KEY, None) is None


def test_last_overlapping_context_restores_default_even_on_error(spark):
    first_context = ExitStack()
    first_context.enter_context(session.small_batches(spark))
    with pytest.raises(InterruptedError), session.small_batches(spark):
        first_context.close()
        assert spark.conf.get(MAX_BATCH_BYTES_KEY) == str(session.SMALL_BATCH_BYTES)
        raise InterruptedError
    assert spark.conf.get(MAX_BATCH_BYTES_KEY, None) is None


def test_existing_session_batch_limit_is_preserved(spark):
    new_session = spark.newSession()
    new_session.conf.set(MAX_BATCH_BYTES_KEY, "1000000")
    with session.small_batches(new_session):
        assert new_session.conf.get(MAX_BATCH_BYTES_KEY) == "1000000"
    assert new_session.conf.get(MAX_BATCH_BYTES_KEY) == "1000000"
