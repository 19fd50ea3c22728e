"""Incrementally maintained score tables: the latest prediction per account and the score history."""

import math
from collections.abc import Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segscore.functions.features import named
from segscore.operators.keys import join_group_stats, join_null_safe, compute_salt
from segscore.operators.ordered import with_row_number
from segscore.operators.two_stage import TwoStageModel
from segscore.plans import job
from segscore.session import materialize
from segscore.sources import students
from segscore.sources.keyed_table import KeyedTable
from segscore.sources.model_store import compute_model_checksum
from segscore.sources.output import Output, PartitionedTable
from segscore.sources.students import KEY
from segscore.sources.tables import local_table, read_table

Month = tuple[int | None, int | None]

MONTH_COLUMNS = ("start_year", "start_month")
# Fingerprint of a month's input rows and model. The month is rescored when any of these changes.
MONTH_METADATA_COLUMNS = ("n_rows", "checksum", "model")


def get_prediction_table(spark: SparkSession, output: str | None = None) -> KeyedTable:
    """Return the table of predictions for each account's most recently submitted application."""
    return KeyedTable(
        Output(spark, output), "predictions", "cust_id", ["submitted_at", KEY]
    )


def build_account_predictions(model: TwoStageModel, applicants: DataFrame) -> DataFrame:
    """Score applicants with a non-null ``cust_id`` and return rows to upsert into the prediction table."""
    scored = model.predict(applicants.filter(F.col("cust_id").isNotNull()))
    return scored.select(
        "cust_id", KEY, "submitted_at", "segment", "lr_proba", "prediction"
    )


def split_by_arrival_time(rows: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split rows into roughly equal batches using ``received_at`` ranges, which allow predicate pushdown."""
    received_at = F.col("received_at")
    quantiles = [batch_index / n_batches for batch_index in range(n_batches)]
    starts = (
        rows.agg(F.percentile_approx(F.unix_micros(received_at), quantiles)).first()[0]
        or []
    )
    start_filters = [
        received_at >= F.timestamp_micros(F.lit(start))
        for start in sorted(set(starts[1:]))
    ]
    return [
        rows.filter(lower & ~upper)
        for lower, upper in pairwise([F.lit(True), *start_filters, F.lit(False)])
    ]


@job
def latest_prediction_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model_dir: str | None = None,
    n_batches: int = 3,
) -> DataFrame:
    """Upsert scored applicants in batches, keeping the latest prediction per account."""
    model = students.stored_model(spark, model_dir or data_dir)
    table = get_prediction_table(spark, output)
    for batch in split_by_arrival_time(
        read_table(spark, data_dir, "applicants"), n_batches
    ):
        table.merge(build_account_predictions(model, batch))
    return table.read()


def _compute_month_metadata(enrolments: DataFrame, model: TwoStageModel) -> DataFrame:
    # xxhash64 skips nulls, so include null flags to detect a value moving to an adjacent null column.
    columns = [named(name) for name in enrolments.columns]
    row_hash = F.xxhash64(*columns, *[column.isNull() for column in columns])
    stats = enrolments.groupBy(*MONTH_COLUMNS).agg(
        F.count("*").alias("n_rows"), F.bit_xor(row_hash).alias("checksum")
    )
    return materialize(
        stats.withColumn(
            "model", F.lit(compute_model_checksum(enrolments.sparkSession, model))
        )
    )


def _filter_by_months(
    rows: DataFrame, months: DataFrame, join_keys: Sequence[str] = MONTH_COLUMNS
) -> DataFrame:
    selected_months = months.select(*join_keys, F.lit(True).alias("_is_wanted"))
    return (
        join_group_stats(rows, selected_months, join_keys, compute_salt(KEY))
        .filter("_is_wanted")
        .drop("_is_wanted")
    )


def read_score_history(history: Output) -> DataFrame:
    """Read the score history, taking each month from the version recorded in the latest ``months`` manifest."""
    versions = list(history.versions())
    months = versions[0].read("months")
    active_versions = {
        name for (name,) in months.select("version").distinct().collect()
    } | {versions[0].name}
    score_dfs = [
        v.read("scores").withColumn("_version", F.lit(v.name))
        for v in versions
        if v.name in active_versions
    ]
    manifest = months.withColumnRenamed("version", "_version")
    return _filter_by_months(
        reduce(DataFrame.unionByName, score_dfs), manifest, [*MONTH_COLUMNS, "_version"]
    ).drop("_version")


def _write_months(
    model: TwoStageModel,
    enrolments: DataFrame,
    pending: DataFrame,
    completed: DataFrame,
    history: Output,
) -> DataFrame:
    """Publish ``pending`` months as one version and return all completed months. Existing files are unchanged."""
    year = F.col("start_year")
    # Redundant with the month filter, but can be pushed down to Parquet to skip other years.
    candidates = enrolments.filter(
        year.isNull() | year.between(*pending.agg(F.min(year), F.max(year)).first())
    )
    # Rebalance to write few files per month while still splitting months too large for one task.
    rows = _filter_by_months(candidates, pending).hint("rebalance", *MONTH_COLUMNS)
    with history.new_version() as out:
        out.write(
            scores=PartitionedTable(model.predict(rows), MONTH_COLUMNS),
            months=completed.unionByName(
                pending.select(
                    *MONTH_COLUMNS,
                    *MONTH_METADATA_COLUMNS,
                    F.lit(out.name).alias("version")
                )
            ),
        )
    return out.read("months")


@job
def score_history_backfill(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model_dir: str | None = None,
    rewrite: Sequence[Month] = (),
    n_steps: int = 3,
) -> DataFrame:
    """Score all enrolments into a table partitioned by start month, and summarise it by month and segment.

    Months are published in up to ``n_steps`` batches. Reruns score only the months whose rows or model have
    changed, plus the (year, month) pairs in ``rewrite``, and return the same result as a full backfill.
    """
    model = students.stored_model(spark, model_dir or data_dir)
    history = Output(spark, output)
    enrolments = read_table(spark, data_dir, "enrolments")
    latest = history.latest()
    source_months = _compute_month_metadata(enrolments, model)
    published_months = (
        latest.read("months")
        if latest
        else source_months.limit(0).withColumn("version", F.lit(""))
    )
    unchanged = join_null_safe(
        published_months,
        source_months,
        [*MONTH_COLUMNS, *MONTH_METADATA_COLUMNS],
        "semi",
    )
    rewrite_months = local_table(
        spark, rewrite, "start_year bigint, start_month bigint"
    )
    completed = materialize(
        join_null_safe(unchanged, rewrite_months, MONTH_COLUMNS, "anti")
    )

    pending = with_row_number(
        join_null_safe(source_months, completed, MONTH_COLUMNS, "anti"),
        "place",
        ["model"],
        MONTH_COLUMNS,
    )
    n_pending = pending.count()
    if n_pending or not latest or completed.count() < published_months.count():
        batch_size = max(1, math.ceil(n_pending / n_steps))
        for offset in range(0, max(n_pending, 1), batch_size):
            batch = pending.filter(
                F.col("place").between(offset + 1, offset + batch_size)
            )
            completed = _write_months(model, enrolments, batch, completed, history)
    return (
        read_score_history(history)
        .groupBy(*MONTH_COLUMNS, "segment")
        .agg(
            F.count("*").alias("n_rows"),
            F.sum("prediction").alias("n_predicted_complete"),
            F.avg("lr_proba").alias("mean_proba"),
        )
    )
