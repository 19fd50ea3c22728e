"""Streaming jobs that update thresholds, Information Value and prediction-outcome matches as outcomes arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segscore.functions.metrics import confusion_cell
from segscore.operators.cleaning import encode_label
from segscore.operators.histogram import value_counts
from segscore.operators.information import compute_feature_iv, compute_woe
from segscore.operators.keys import join_group_stats, compute_salt
from segscore.operators.ranking import as_scores
from segscore.operators.thresholds import count_by_threshold, tune_grid_thresholds
from segscore.plans import BY_SEGMENT, job
from segscore.plans.terms import UPDATE_ORDER
from segscore.sources import students
from segscore.sources.keyed_table import KeyedTable
from segscore.sources.output import Output
from segscore.sources.students import KEY, LABEL, OUTCOMES, STATUS, TEXT_FEATURES
from segscore.streaming.runtime import (
    read_table_stream,
    publish_streaming_aggregate,
    start,
)


@job
def stream_threshold_tuning(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Publish each segment's best ``model_thresholds`` after every batch. The state is 81 rows per segment."""
    outcomes_df = students.filter_valid_rows(
        read_table_stream(spark, data_dir, "past_scores"), "lr_proba"
    )
    counts = count_by_threshold(as_scores(outcomes_df, "lr_proba", LABEL), BY_SEGMENT)

    def select_best_thresholds(batch_df: DataFrame) -> DataFrame:
        return tune_grid_thresholds(batch_df, BY_SEGMENT).drop(
            "accuracy", "precision_score", "recall_score"
        )

    return publish_streaming_aggregate(
        counts, select_best_thresholds, "model_thresholds", Output(spark, output), every
    )


def _category_woe(counts: DataFrame) -> DataFrame:
    woe_df = compute_woe(counts).filter(F.col("category").isNotNull())
    woe_iv_df = join_group_stats(
        woe_df, compute_feature_iv(woe_df), ["feature"], compute_salt("category")
    )
    columns = [
        "feature",
        "category",
        "n_positive",
        "n_negative",
        "woe",
        F.col("iv").alias("feature_iv"),
    ]
    return students.with_domain_column_names(woe_iv_df.select(*columns))


@job
def stream_information_value(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Publish the text features' WoE and IV to ``evidence`` after every batch. The state is two counts per category."""
    labelled_df = students.filter_known_outcomes(
        read_table_stream(spark, data_dir, "enrolments")
    )
    counts = value_counts(labelled_df, TEXT_FEATURES, LABEL)
    return publish_streaming_aggregate(
        counts, _category_woe, "evidence", Output(spark, output), every
    )


@job
def stream_outcome_match(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Match each application's prediction with its latest reported outcome, regardless of arrival order.

    Both streams feed one aggregation that keeps the prediction and latest update per enrolment. Unlike a
    stream-stream join, this holds one state row per key and lets a later update change or retract a match.
    """
    model = students.stored_model(spark, model_dir or data_dir)
    scored_df = model.predict(read_table_stream(spark, data_dir, "applicants")).select(
        KEY, "segment", "prediction"
    )
    statuses_df = read_table_stream(spark, data_dir, "status_updates").dropna(
        subset=[KEY, STATUS]
    )
    outcome = encode_label(F.col(STATUS), OUTCOMES).alias(LABEL)
    updates_df = statuses_df.select(
        KEY, F.struct(*UPDATE_ORDER, outcome).alias("update")
    )
    matched_df = (
        scored_df.unionByName(updates_df, allowMissingColumns=True)
        .groupBy(KEY)
        .agg(*[F.max(name).alias(name) for name in ("segment", "prediction", "update")])
        .dropna(subset=["segment", "update"])
        .select(KEY, "segment", "prediction", f"update.{LABEL}", "update.update_id")
        .withColumn("cell", confusion_cell(F.col("prediction"), F.col(LABEL)))
    )
    matches_table = KeyedTable(Output(spark, output), "matches", KEY, ["batch_id"])
    writer = matched_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, batch_id: matches_table.merge(
            batch_df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        )
    )
    start(writer, matches_table.output, every, state_per_row=True).awaitTermination()
    # A retracted match is stored as a tombstone with a null label, so that it overrides the earlier row.
    return matches_table.read().filter(F.col(LABEL).isNotNull()).drop("batch_id")
