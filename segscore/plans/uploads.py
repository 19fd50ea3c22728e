"""Header validation, ingestion and scoring of uploaded files."""

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segscore.operators.keys import join_salted
from segscore.operators.thresholds import BEST_F1, Policy
from segscore.operators.two_stage import RESULT_COLUMNS
from segscore.plans import job
from segscore.session import materialize, run_concurrently
from segscore.sources import students, uploads
from segscore.sources.output import (
    Output,
    Version,
    new_warehouse_dir,
    read_across_versions,
    materialize_to_parquet,
)
from segscore.sources.schemas import FEATURE_TYPES
from segscore.sources.students import FEATURES
from segscore.sources.tables import read_table, require_table_path
from segscore.sources.uploads import LINE_COLUMNS, LINE_KEY, OK

log = logging.getLogger(__name__)

# Non-feature columns commonly included in uploads.
KNOWN_EXTRA_COLUMNS = ("cust_id", "service_start_date", "weeks_with_service", "remarks")


def _filter_accepted_lines(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(F.col("verdict") == OK).drop(
        "line_text", "verdict", "awaits_header"
    )


def _filter_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(F.col("verdict") != OK).select(
        *LINE_COLUMNS, "verdict", "awaits_header"
    )


@job
def upload_column_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every uploaded file's header for the 13 required features before scoring."""
    uploads_df = uploads.list_uploads(read_table(spark, data_dir, "upload_lines"))
    return uploads.check_headers(uploads_df, FEATURES).drop("file_name", "reason")


@job
def upload_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally load new lines into ``typed_rows`` and ``quarantine``, and return all lines loaded so far.

    Each load adds one version to ``output`` and skips previously ingested lines, so an upload can be resent
    or split across batches. Lines that arrive before their header are revalidated once it arrives.
    """
    store = Output(spark, output)
    lines_df = read_table(spark, data_dir, "upload_lines").select(*LINE_COLUMNS)
    prior_versions = list(store.versions())
    if prior_versions:
        key_dfs = [
            read_across_versions(prior_versions, name).select(*LINE_KEY)
            for name in ("headers", "typed_rows", "quarantine")
        ]
        lines_df = materialize_to_parquet(
            lines_df.join(reduce(DataFrame.union, key_dfs), LINE_KEY, "anti")
        )
    headers_df = new_headers_df = materialize(lines_df.filter(F.col("line_no") == 1))
    if prior_versions:
        pending_df = (
            read_across_versions(prior_versions, "quarantine")
            .filter("awaits_header")
            .select(*LINE_COLUMNS)
        )
        retry_df = join_salted(
            pending_df,
            new_headers_df.select("upload_id"),
            ["upload_id"],
            uploads.chunk_salt(),
            "semi",
        )
        lines_df = lines_df.union(retry_df)
        headers_df = headers_df.union(read_across_versions(prior_versions, "headers"))

    parsed_df = materialize_to_parquet(
        uploads.parse_lines(lines_df, headers_df, FEATURE_TYPES).drop("extra_columns"),
        ["verdict"],
    )
    version = store.publish(
        typed_rows=_filter_accepted_lines(parsed_df),
        quarantine=_filter_rejected_lines(parsed_df),
        headers=new_headers_df,
    )
    typed_df = read_across_versions(
        [version, *prior_versions], "typed_rows"
    ).withColumn("verdict", F.lit(OK))
    all_lines_df = typed_df.unionByName(
        read_quarantine([version, *prior_versions]), allowMissingColumns=True
    )
    return all_lines_df.select(*LINE_KEY, "verdict", *FEATURES)


def read_quarantine(versions: Sequence[Version]) -> DataFrame:
    """Read the quarantined lines in ``versions``, excluding entries superseded after a late-arriving header."""
    quarantine_df = read_across_versions(versions, "quarantine")
    header_ids_df = read_across_versions(versions, "headers").select("upload_id")
    pending_df = join_salted(
        quarantine_df.filter("awaits_header"),
        header_ids_df,
        ["upload_id"],
        uploads.chunk_salt(),
        "anti",
    )
    return quarantine_df.filter("not awaits_header").unionByName(pending_df)


def _split_valid_and_rejected(
    spark: SparkSession, source: str
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Split ``source`` into valid rows and named tables of rejected lines and uploads."""
    is_csv = source.rstrip("/").lower().endswith(".csv")
    source_df = (
        uploads.read_csv_lines(spark, source) if is_csv else spark.read.parquet(source)
    )
    if not set(LINE_COLUMNS) <= set(source_df.columns):
        return source_df, {}
    uploads_df = materialize(uploads.list_uploads(source_df))
    parsed_df, extra_columns = run_concurrently(
        spark,
        lambda: materialize_to_parquet(
            uploads.parse_lines(source_df, uploads_df, FEATURE_TYPES), ["verdict"]
        ),
        lambda: uploads.collect_extra_column_names(uploads_df, FEATURES),
    )
    return uploads.expand_extra_columns(
        _filter_accepted_lines(parsed_df), extra_columns, RESULT_COLUMNS
    ), {
        "rejected_lines": _filter_rejected_lines(parsed_df).drop("awaits_header"),
        "refused_uploads": uploads.check_headers(uploads_df, FEATURES)
        .filter("not accepted")
        .drop("accepted"),
    }


def score_file(
    spark: SparkSession,
    source: str,
    model_dir: str,
    output: str | None = None,
    policy: Policy = BEST_F1,
    threshold_dir: str | None = None,
) -> Version:
    """Score the valid rows of ``source`` and write all input columns plus the four result columns to ``predictions``.

    A path or glob ending in ``.csv`` is read as CSV; anything else as a Parquet table of either uploaded
    lines or typed rows. Input columns with conflicting names are prefixed with ``input_``. Invalid CSV input
    is written to ``refused_uploads`` and ``rejected_lines`` with the file name and reason. ``output``
    defaults to a timestamped directory in the Spark warehouse.
    """
    model, (valid_df, rejected_tables) = run_concurrently(
        spark,
        lambda: students.stored_model(spark, model_dir, threshold_dir),
        lambda: _split_valid_and_rejected(spark, source),
    )
    store = Output(spark, output or new_warehouse_dir(spark, "predictions"))
    version = store.publish(
        predictions=model.predict(valid_df, policy), **rejected_tables
    )
    log.info("The predictions are in %s.", version.path)
    return version


@job
def score_uploaded_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model_dir: str | None = None,
    policy: Policy = BEST_F1,
    source: str | None = None,
    threshold_dir: str | None = None,
) -> DataFrame:
    """Validate and score the CSV files or table at ``source``, defaulting to the uploaded lines in ``data_dir``."""
    source = source or require_table_path(spark, data_dir, "upload_lines")
    predictions_df = score_file(
        spark, source, model_dir or data_dir, output, policy, threshold_dir
    ).read("predictions")
    if set(LINE_KEY) <= set(predictions_df.columns):
        return predictions_df.select(*LINE_KEY, *RESULT_COLUMNS)
    return predictions_df.drop(*FEATURES)


@job
def deliver_upload_predictions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score the uploaded lines and return each prediction with its file name, account and features."""
    source = require_table_path(spark, data_dir, "upload_lines")
    predictions_df = score_file(spark, source, model_dir or data_dir, output).read(
        "predictions"
    )
    missing_columns = {
        name: F.lit(None).cast("string")
        for name in KNOWN_EXTRA_COLUMNS
        if name not in predictions_df.columns
    }
    return predictions_df.withColumns(missing_columns).select(
        *LINE_KEY, "file_name", *KNOWN_EXTRA_COLUMNS, *FEATURES, *RESULT_COLUMNS
    )
