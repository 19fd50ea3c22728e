"""Null-safe, skew-resistant joins and deduplication."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segscore.session import materialize
from segscore.sources.tables import (
    MAX_FETCHED_BYTES,
    TooLargeError,
    fetch_bounded,
    estimate_row_bytes,
)

MAX_BROADCAST_ROWS = 100_000
SALTS_PER_KEY = 1024


def join_null_safe(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join that treats null keys as equal."""
    aliases = {key: f"_right_{key}" for key in join_keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def compute_salt(*columns: Column | str) -> Column:
    """Compute a deterministic salt from columns that vary among rows with the same key."""
    return F.pmod(F.xxhash64(*columns), SALTS_PER_KEY)


def join_salted(
    rows: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt: Column,
    how: str = "inner",
) -> DataFrame:
    """Perform a salted ``join_null_safe`` against a lookup table of any size with one row per key.

    Each lookup row is replicated only for the ``salt`` values that occur with its key, so hot keys
    are spread over many tasks and rare keys add no overhead.
    """
    salted = rows.withColumn("_salt", salt)
    replicated = join_null_safe(
        salted.select(*join_keys, "_salt").distinct(), lookup_df, join_keys, how
    )
    return join_null_safe(
        salted, replicated, [*join_keys, "_salt"], "semi" if how == "anti" else how
    ).drop("_salt")


def is_small(stored: DataFrame) -> bool:
    """Return whether a table is small enough to broadcast. The executors scan it, so it should be cheap to read."""
    n_rows, n_bytes = stored.agg(
        F.count("*"), F.zeroifnull(F.sum(estimate_row_bytes(stored)))
    ).first()
    return n_rows <= MAX_BROADCAST_ROWS and n_bytes <= MAX_FETCHED_BYTES


def join_group_stats(
    rows: DataFrame, stats: DataFrame, keys: Sequence[str], salt: Column
) -> DataFrame:
    """Left join ``stats`` (one row per group), using a broadcast join if it is small and a salted join otherwise."""
    try:
        local_stats = fetch_bounded(stats, MAX_BROADCAST_ROWS, "groups")
    except TooLargeError:
        return join_salted(rows, stats, keys, salt, "left")
    return join_null_safe(
        rows,
        F.broadcast(rows.sparkSession.createDataFrame(local_stats, stats.schema)),
        keys,
        "left",
    )


def with_grand_totals(summary: DataFrame, **totals: Column) -> DataFrame:
    """Add global aggregates to every row of ``summary``, which is materialized to avoid recomputation."""
    summary = materialize(summary)
    totals_df = summary.agg(*[total.alias(name) for name, total in totals.items()])
    field_values = zip(totals_df.schema, totals_df.first())
    return summary.withColumns(
        {field.name: F.lit(value).cast(field.dataType) for field, value in field_values}
    )


def get_latest_per_key(
    rows: DataFrame, key: str, order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key by ``order_cols``, treating nulls as earliest.

    Uses an aggregate rather than a window so that each task keeps only one row per key before the shuffle.
    """
    value_cols = [name for name in rows.columns if name != key]
    latest = rows.groupBy(key).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order_cols)).alias("_latest")
    )
    return latest.select(key, "_latest.*")
