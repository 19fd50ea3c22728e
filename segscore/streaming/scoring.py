"""Streaming jobs that score applications as they arrive.

An application may be redelivered after any delay, so deduplication state is retained indefinitely rather
than expired by a watermark. The state holds only ids, and where possible only scores are shuffled.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from segscore.functions.dates import utc_day
from segscore.operators.two_stage import RESULT_COLUMNS, TwoStageModel
from segscore.plans import job
from segscore.plans.training import train_model
from segscore.sources import students
from segscore.sources.model_store import find_model
from segscore.sources.output import Output, read_across_versions
from segscore.sources.students import FEATURES, KEY
from segscore.streaming.runtime import (
    read_table_stream,
    deduplicate_stream,
    publish_streaming_aggregate,
    start,
)

# The model_version of rows scored before any model was published.
INITIAL_MODEL = "stored"


def _deduplicated_scores(
    spark: SparkSession, data_dir: str, model_dir: str | None, *kept: str
) -> DataFrame:
    model = students.stored_model(spark, model_dir or data_dir)
    scored_df = model.predict(read_table_stream(spark, data_dir, "applicants"))
    return deduplicate_stream(scored_df.select(KEY, *kept, *RESULT_COLUMNS), KEY)


@job
def stream_score_applicants(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Score each incoming application and append it to the ``scores`` table exactly once."""
    destination = Output(spark, output)
    scored_df = _deduplicated_scores(spark, data_dir, model_dir, "cust_id")
    path = f"{destination.path}/scores.parquet"
    writer = scored_df.writeStream.format("parquet").option("path", path)
    start(writer, destination, every, state_per_row=True).awaitTermination()
    return spark.read.schema(scored_df.schema).parquet(path)


@job
def stream_daily_predictions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the dashboard's ``daily`` counts of applications and predicted quitters, including all late data."""
    daily_df = (
        _deduplicated_scores(spark, data_dir, model_dir, "submitted_at")
        .filter(F.col("submitted_at").isNotNull())
        .groupBy(utc_day(F.col("submitted_at")).alias("submitted_on"), "segment")
        .agg(
            F.count("*").alias("n_applicants"),
            F.count_if(F.col("prediction") == 0).alias("n_predicted_quit"),
            F.avg("lr_proba").alias("mean_proba"),
        )
    )
    return publish_streaming_aggregate(
        daily_df,
        lambda df: df,
        "daily",
        Output(spark, output),
        every,
        state_per_row=True,
    )


def start_scoring_with_latest_model(
    applicants: DataFrame,
    initial: TwoStageModel,
    models: Output,
    output: Output,
    every: str | None,
) -> StreamingQuery:
    """Score each batch with the latest model published in ``models``, and tag its rows with the model version.

    The model is resolved once per batch from complete versions only, so a partially written model is never used.
    """
    load_cached_model = lru_cache(maxsize=1)(
        lambda path: students.stored_model(models.spark, path)
    )

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest_version = output.latest()
        if latest_version and latest_version.note["batch_id"] >= batch_id:
            # This batch was published before a restart. It must still run so its ids reach the deduplication state.
            batch_df.write.format("noop").mode("append").save()
            return
        model_path = find_model(models.spark, models.path)
        is_published = model_path not in (None, models.path)
        model, model_version = (
            (load_cached_model(model_path), model_path.rpartition("/")[2])
            if is_published
            else (initial, INITIAL_MODEL)
        )
        with output.new_version({"batch_id": batch_id}) as version:
            version.write(
                scores=model.predict(batch_df)
                .drop(*FEATURES)
                .withColumn("model_version", F.lit(model_version))
            )

    deduplicated_df = deduplicate_stream(
        applicants.select(KEY, "cust_id", *FEATURES), KEY
    )
    return start(
        deduplicated_df.writeStream.foreachBatch(score_batch),
        output,
        every,
        state_per_row=True,
    )


def _load_current_model(models: Output, data_dir: str) -> TwoStageModel:
    return students.stored_model(
        models.spark, models.path if find_model(models.spark, models.path) else data_dir
    )


@contextmanager
def scoring_across_retraining(
    applicants: DataFrame,
    data_dir: str,
    models: Output,
    output: Output,
    every: str = "200 milliseconds",
) -> Iterator[None]:
    """Run one scoring query while a model is retrained on ``data_dir`` and published, and until the block exits.

    Rows that arrived before the call are scored with the old model, and rows arriving during the block with the new one.
    """
    initial_model = _load_current_model(models, data_dir)
    query = start_scoring_with_latest_model(
        applicants, initial_model, models, output, every
    )
    try:
        query.processAllAvailable()
        train_model(models.spark, data_dir, models.path)
        yield
        query.processAllAvailable()
    finally:
        query.stop()
    # processAllAvailable may return early if a trigger was already listing files, so process any remaining input.
    start_scoring_with_latest_model(
        applicants, initial_model, models, output, every=None
    ).awaitTermination()


def read_tagged_scores(output: Output) -> DataFrame:
    """Read all scores written by ``start_scoring_with_latest_model``."""
    return read_across_versions(list(output.versions()), "scores")


@job
def stream_with_newest_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Score incoming applications, switching atomically to retrained models as they are published in ``model_dir``."""
    destination = Output(spark, output)
    models = Output(spark, model_dir)
    applicants = read_table_stream(spark, data_dir, "applicants")
    start_scoring_with_latest_model(
        applicants, _load_current_model(models, data_dir), models, destination, every
    ).awaitTermination()
    return read_tagged_scores(destination)
