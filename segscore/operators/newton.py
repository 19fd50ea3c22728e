"""Newton's method for fitting many L2-regularized logistic regressions of any dimension in shared passes.

MLlib fits one model per call and needs hundreds of passes to converge on rare variables. Here each task
sums the loss, gradient and sparse Hessian over its partition, the partial sums are shuffled by group,
and the executors apply each group's Newton step. This converges in fewer than ten passes, and the load
on any one task is independent of a group's row count.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segscore.kernels import derivatives, newton_steps
from segscore.operators.keys import is_small
from segscore.session import cached, in_few_tasks, materialize, small_batches

MAX_ITERATIONS = 200
# Above this many tasks, partial sums are aggregated in two stages so that no single task receives them all.
MAX_SUMS_PER_TASK = 64


def minimise(patterns: DataFrame) -> DataFrame:
    """Find the per-group weights that minimize total log loss plus half the sum of squared coefficients.

    ``patterns`` must have a string ``group``, ascending ``hot_positions``, ``n_rows`` and ``n_positive``. The result
    has ``n_rows`` and ``coefficient`` per ``group`` and ``position``, up to the highest active position. The
    intercept is at position -1. It is not regularized, so it is infinite for a single-class group.

    Each pass reads a packed copy cached on the executors. Pass a materialized table so that partitions lost
    with an executor are recomputed from storage.
    """
    sorted_df = patterns.select(
        "group", "hot_positions", "n_rows", "n_positive"
    ).sortWithinPartitions("group")
    packed = sorted_df.mapInArrow(derivatives.pack_patterns, derivatives.PACKED_SCHEMA)
    with small_batches(patterns.sparkSession), cached(packed):
        states = _iterate_until_done(in_few_tasks(packed))
    return states.mapInArrow(newton_steps.list_weights, newton_steps.WEIGHT_SCHEMA)


def _iterate_until_done(packed: DataFrame) -> DataFrame:
    """Run Newton iterations until every group converges. The result has no lineage back to ``packed``."""
    n_tasks = packed.rdd.getNumPartitions()
    states = materialize(
        _advanced(
            _compute_partial_sums(
                packed.withColumn("weights", F.lit(None).cast("binary")), n_tasks
            )
        )
    )
    # Solver state has a constant size. Small state is passed between iterations without being written to storage.
    is_state_small = is_small(states)
    for _ in range(MAX_ITERATIONS):
        pending = states.filter("not is_done").select("group", "weights")
        if pending.isEmpty():
            return states
        # In a shuffle join, adaptive query execution splits heavily skewed groups.
        sums = _compute_partial_sums(
            packed.join(F.broadcast(pending) if is_state_small else pending, "group"),
            n_tasks,
        )
        updated = _advanced(
            sums.unionByName(states.coalesce(n_tasks), allowMissingColumns=True)
        )
        states = (
            packed.sparkSession.createDataFrame(updated.toArrow())
            if is_state_small
            else materialize(updated)
        )
    raise RuntimeError(f"A regression did not converge in {MAX_ITERATIONS} passes.")


def _compute_partial_sums(weighted_df: DataFrame, n_tasks: int) -> DataFrame:
    sums = weighted_df.mapInArrow(derivatives.sum_derivatives, derivatives.SUM_SCHEMA)
    if n_tasks > MAX_SUMS_PER_TASK:
        # Materialize first: a retried task may round differently, which would hash its sums to other partitions.
        salted = materialize(sums).repartition(
            "group", F.pmod(F.xxhash64("amounts"), math.isqrt(n_tasks))
        )
        sums = salted.sortWithinPartitions("group").mapInArrow(
            derivatives.merge_sums, derivatives.SUM_SCHEMA
        )
    return sums.withColumn("is_done", F.lit(None).cast("boolean"))


def _advanced(sums_and_searches: DataFrame) -> DataFrame:
    by_group = sums_and_searches.repartition("group").sortWithinPartitions(
        "group", F.col("is_done").isNull()
    )
    return by_group.mapInArrow(
        newton_steps.advance_searches, newton_steps.SEARCH_SCHEMA
    )
