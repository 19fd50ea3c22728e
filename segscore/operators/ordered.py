"""Exact running totals and row numbers over groups of any size.

A window partitioned by group processes each group in a single task. To avoid that skew, rows are first
range-partitioned into *blocks* of roughly equal size, so a large group spans many blocks and many
small groups share one. Window functions run within each block, and one summary row per block
propagates the totals across blocks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segscore.kernels.running_counts import counts_up_to_here
from segscore.operators.keys import join_group_stats, join_null_safe
from segscore.session import materialize, get_shuffle_partitions

CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


def with_range_blocks(
    rows: DataFrame, by: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add ``block``, a range partition ID that is non-decreasing along ``order`` within a group.

    Spark resamples the range boundaries on each evaluation, so use the result once or materialize it.
    """
    blocks_df = rows.repartitionByRange(*by, *order).withColumn(
        "block", F.spark_partition_id()
    )
    # A window would hash-partition the blocks, leaving some tasks with several and others with none.
    return blocks_df.repartitionById(get_shuffle_partitions(rows.sparkSession), "block")


def with_block_running_total(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    count_col: str,
    is_in_ranges: bool = False,
) -> DataFrame:
    """Add ``block`` and ``<count_col>_upto``, the running total of a bigint column per group and block.

    Each task sums the range it has just sorted, avoiding the second shuffle that a window over blocks needs.
    Set ``is_in_ranges`` to skip shuffling entirely when each group is already partitioned into ascending ranges.
    """
    partitioned_df = rows if is_in_ranges else rows.repartitionByRange(*by, *order)
    sorted_df = partitioned_df.sortWithinPartitions(*by, *order)
    # xxhash64 skips nulls, so include null flags to distinguish keys with nulls in different columns.
    group_hash = F.xxhash64(F.lit(0), *by, *map(F.isnull, by))
    running_total = F.arrow_udf(counts_up_to_here, "long").asNondeterministic()(
        group_hash, F.zeroifnull(count_col)
    )
    return sorted_df.withColumns(
        {"block": F.spark_partition_id(), f"{count_col}_upto": running_total}
    )


def window_totals(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    amounts: Mapping[str, Column],
    following: Sequence[str] = (),
) -> DataFrame:
    """Compute running and group totals of ``amounts`` for groups known to fit in one task.

    ``order`` is an ascending, unique sort key. Adds ``<name>_upto`` (including the current row) and
    ``<name>_total`` for each amount, and the lead value ``next_<name>`` for each column in ``following``.
    """
    window = Window.partitionBy(*by).orderBy(*order)
    running_window = window.rowsBetween(*CUMULATIVE_FRAME)
    group_window = window.rowsBetween(*UNBOUNDED_FRAME)
    new_cols = {f"next_{name}": F.lead(name).over(window) for name in following}
    for name, expr in amounts.items():
        new_cols |= {
            f"{name}_upto": F.sum(expr).over(running_window),
            f"{name}_total": F.sum(expr).over(group_window),
        }
    return rows.withColumns(new_cols)


def running_totals(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    amounts: Mapping[str, Column],
    following: Sequence[str] = (),
) -> DataFrame:
    """Compute ``window_totals`` for groups of any size, and add each row's ``block``.

    Columns in ``following`` may be null only in a group's leading rows. The result is cheap to evaluate
    repeatedly.
    """
    cross_block_window = Window.partitionBy(*by).orderBy("block")
    summary_cols = {
        "_n_blocks": F.count("*").over(cross_block_window.rowsBetween(*UNBOUNDED_FRAME))
    }
    output_cols = {}
    for name in amounts:
        upto, total = f"{name}_upto", f"{name}_total"
        summary_cols[f"_{upto}"] = F.sum(total).over(
            cross_block_window.rowsBetween(*CUMULATIVE_FRAME)
        ) - F.col(total)
        summary_cols[f"_{total}"] = F.sum(total).over(
            cross_block_window.rowsBetween(*UNBOUNDED_FRAME)
        )
        output_cols[upto] = F.col(upto) + F.coalesce(f"_{upto}", F.lit(0))
        output_cols[total] = F.coalesce(f"_{total}", total)
    for name in following:
        summary_cols[f"_next_{name}"] = F.lead(name).over(cross_block_window)
        output_cols[f"next_{name}"] = F.coalesce(f"next_{name}", f"_next_{name}")

    is_block_start = (
        F.row_number().over(Window.partitionBy(*by, "block").orderBy(*order)) == 1
    )
    block_totals_df = window_totals(
        with_range_blocks(rows, by, order), [*by, "block"], order, amounts, following
    )
    blocks_df = materialize(block_totals_df.withColumn("_opens_block", is_block_start))
    summary_df = (
        blocks_df.filter("_opens_block")
        .withColumns(summary_cols)
        .select(*by, "block", *summary_cols)
    )
    # Safe to broadcast: only a block's first and last groups can span blocks, so at most two rows per partition.
    multi_block_df = F.broadcast(summary_df.filter(F.col("_n_blocks") > 1))
    joined_df = join_null_safe(blocks_df, multi_block_df, [*by, "block"], "left")
    return joined_df.withColumns(output_cols).drop("_opens_block", *summary_cols)


def with_row_number(
    rows: DataFrame, output_col: str, by: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add ``output_col``, a 1-based bigint row number within each group, sorted by ``order``.

    Rows are shuffled once: each task numbers its own block, then an offset per group and block is added.
    """
    sorted_df = rows.repartitionByRange(*by, *order).sortWithinPartitions(*by, *order)
    id_cols = {
        "_block": F.spark_partition_id(),
        output_col: F.monotonically_increasing_id(),
    }
    indexed_df = materialize(sorted_df.withColumns(id_cols))
    stats_df = indexed_df.groupBy(*by, "_block").agg(
        F.count("*").alias("_n_rows"), F.max(output_col).alias("_last")
    )
    running_count = F.sum("_n_rows").over(Window.partitionBy(*by).orderBy("_block"))
    offsets_df = stats_df.select(
        *by, "_block", (running_count - F.col("_last")).alias("_shift")
    )
    joined_df = join_group_stats(indexed_df, offsets_df, [*by, "_block"], salt=F.lit(0))
    return joined_df.withColumn(output_col, F.col(output_col) + F.col("_shift")).drop(
        "_block", "_shift"
    )


def get_top_n_per_group(
    rows: DataFrame, by: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows per group, ranked in ``place``. Spark pushes the limit below the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return rows.withColumn("place", row_number).filter(F.col("place") <= n)
