"""SparkSession setup and helpers for shared scratch storage and concurrent actions."""

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Training reuses a few hundred generated classes; the default codegen cache holds only 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Unix sockets reduce startup latency for short Python tasks. Cluster paths often exceed the socket path length limit.
LOCAL_LINUX_SETTINGS = {"spark.python.unix.domain.socket.enabled": "true"}
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
SMALL_BATCH_BYTES = 2**22

# Acts as a reference count: a session appears once per active ``small_batches`` context.
_small_batch_sessions: list[SparkSession] = []
_batch_setting_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession tuned for these jobs. Job results do not depend on this tuning."""
    local_settings = (
        LOCAL_LINUX_SETTINGS
        if master and _is_local(master) and sys.platform == "linux"
        else {}
    )
    builder = SparkSession.builder.appName("segscore").config(
        map={**SESSION_SETTINGS, **local_settings, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def _is_local(master: str) -> bool:
    return master.partition("[")[0] == "local"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The application's folder under ``spark.checkpoint.dir``, which all executors can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None and not _is_local(sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="segscore-"))
    return sc.getCheckpointDir()


def new_scratch_dir(spark: SparkSession) -> str:
    """Return a unique scratch path in shared storage."""
    return f"{get_checkpoint_dir(spark)}/segscore-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so the result survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalesces small ones."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def in_few_tasks(rows: DataFrame) -> DataFrame:
    """Coalesce partitions, without a shuffle, for passes where each task emits a large partial aggregate.

    Output size then scales with the cluster rather than the data. The target is at least the shuffle
    partition count, since a cluster using dynamic allocation may currently have few cores.
    """
    spark = rows.sparkSession
    return rows.coalesce(
        max(2 * spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark))
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the context. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap Arrow batches at a few megabytes, instead of Spark's 64 MB, for sending large rows to Python.

    An explicitly configured limit is preserved. Contexts may run concurrently; the last to exit restores the default.
    """
    with _batch_setting_lock:
        if (
            should_override := spark in _small_batch_sessions
            or spark.conf.get(BATCH_BYTES_SETTING, None) is None
        ):
            spark.conf.set(BATCH_BYTES_SETTING, SMALL_BATCH_BYTES)
            _small_batch_sessions.append(spark)
    try:
        yield
    finally:
        if should_override:
            with _batch_setting_lock:
                _small_batch_sessions.remove(spark)
                if spark not in _small_batch_sessions:
                    spark.conf.unset(BATCH_BYTES_SETTING)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in argument order."""
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
