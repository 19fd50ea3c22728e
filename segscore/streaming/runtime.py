"""Shared streaming helpers for reading file sources, starting queries and publishing aggregates.

A job with a trigger interval in ``every``, such as ``"1 minute"``, runs until it is stopped. Without one, the job
processes the available data and returns; rerunning it with the same ``output`` resumes from the checkpoint.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from segscore.kernels.repeats import is_first_in_batch
from segscore.session import cached
from segscore.sources import files
from segscore.sources.output import Output
from segscore.sources.schemas import SCHEMAS
from segscore.sources.tables import get_read_options, read_table, require_table_path

MAX_BYTES_PER_BATCH = 8 * 2**30
_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_STATE_CONFIG = {
    _STATE_STORE: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count for progress metrics would cost an extra lookup per new key.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the school's tables as a file stream, using its declared schema."""
    path = require_table_path(spark, data_dir, name)
    options = get_read_options(path)
    if not files.is_directory(spark, path):
        # The file source requires a directory or a glob, so pass a single file as a glob.
        directory, _, file_name = path.rpartition("/")
        path = f"{directory}/{{{file_name}}}"
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", MAX_BYTES_PER_BATCH
    )
    # The default maxFileAge would ignore late-arriving files more than a week older than the newest one.
    return reader.option("maxFileAge", "36500d").load(path, **options)


def deduplicate_stream(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by ``key`` across its entire history, without a watermark.

    Spark does no map-side combine before shuffling rows to the state store, so all duplicates of a hot key
    would reach one task. They are pre-filtered map-side to reduce this skew; only the keys leave the JVM.
    """
    is_first = F.arrow_udf(is_first_in_batch, "boolean").asNondeterministic()
    return df.filter(is_first(key)).dropDuplicates([key])


def start(
    writer: DataStreamWriter, output: Output, every: str | None, state_per_row: bool
) -> StreamingQuery:
    """Start a streaming query that checkpoints under ``output``.

    State that grows with the row count is stored in RocksDB instead of on the heap, unless configured in the session.
    """
    conf = output.spark.conf
    defaults = {
        key: value
        for key, value in _ROCKSDB_STATE_CONFIG.items()
        if conf.get(key, None) is None
    }
    trigger = {"processingTime": every} if every else {"availableNow": True}
    try:
        for key, value in defaults.items() if state_per_row else ():
            conf.set(key, value)
        return (
            writer.option("checkpointLocation", f"{output.path}/_progress")
            .trigger(**trigger)
            .start()
        )
    finally:
        for key in defaults:
            conf.unset(key)


def publish_streaming_aggregate(
    aggregate_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    name: str,
    output: Output,
    every: str | None,
    state_per_row: bool = False,
) -> DataFrame:
    """Apply ``transform`` to a streaming aggregate and publish it after each batch. Return the last published table.

    Retries are idempotent: the state store holds the counts, so a replayed batch republishes the same table.
    """

    def publish_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with cached(batch_df):
            output.publish(**{name: transform(batch_df)})

    writer = aggregate_df.writeStream.outputMode("complete").foreachBatch(publish_batch)
    start(writer, output, every, state_per_row).awaitTermination()
    return read_table(output.spark, output.path, name)
