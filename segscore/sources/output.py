"""Versioned output directories with atomic publishing.

A job writes its named tables to a new ``v000001``, ``v000002``, ... directory and adds a commit marker
once all writes complete. Readers use the latest published version, so partial output is never visible
and in-flight reads are unaffected. Nothing is overwritten or deleted.
"""

import json
import re
import threading
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from segscore.functions.features import named
from segscore.session import new_scratch_dir, run_concurrently
from segscore.sources import files

SCHEMA_FILE = "_schema.json"
_VERSION_PATTERN = re.compile(r"v(\d{6,})")
_NOTE = "_NOTE.json"
_PUBLISHED = "_PUBLISHED"
_VERSION_LOCK = threading.Lock()


class PartitionedTable(NamedTuple):
    """A DataFrame to be written partitioned by ``columns``."""

    rows: DataFrame
    columns: Sequence[str]


@dataclass(frozen=True)
class Version:
    """One set of named Parquet tables, stored as ``<path>/<name>.parquet``."""

    spark: SparkSession
    path: str

    @property
    def name(self) -> str:
        """The version's directory name, such as ``v000003``."""
        return self.path.rpartition("/")[2]

    @property
    def note(self) -> dict:
        """The metadata recorded when this version was created."""
        return json.loads(self.read_text(_NOTE))

    def write(self, **tables: DataFrame | PartitionedTable) -> None:
        """Write the given tables concurrently, using each keyword as the table name."""
        run_concurrently(
            self.spark,
            *[partial(self._write_table, *entry) for entry in tables.items()],
        )

    def _write_table(self, name: str, table: DataFrame | PartitionedTable) -> None:
        df, partition_columns = (
            table if isinstance(table, PartitionedTable) else (table, ())
        )
        df.write.parquet(
            f"{self.path}/{name}.parquet", partitionBy=list(partition_columns)
        )
        # Save the schema: partition directories do not preserve column types, and an empty table has none.
        self.write_text(f"{name}.parquet/{SCHEMA_FILE}", df.schema.json())

    def read(self, name: str) -> DataFrame:
        """Read a table using the schema it was written with."""
        return read_across_versions([self], name)

    def write_text(self, file_name: str, text: str) -> None:
        """Write a small text file, such as a report, to this version."""
        files.write_text(self.spark, f"{self.path}/{file_name}", text)

    def read_text(self, file_name: str) -> str:
        """Read a text file from this version."""
        return files.read_text(self.spark, f"{self.path}/{file_name}")


def read_across_versions(versions: Sequence[Version], name: str) -> DataFrame:
    """Read table ``name`` from one or more versions in a single scan."""
    first_version = versions[0]
    schema = StructType.fromJson(
        json.loads(first_version.read_text(f"{name}.parquet/{SCHEMA_FILE}"))
    )
    df = first_version.spark.read.schema(schema).parquet(
        *[f"{version.path}/{name}.parquet" for version in versions]
    )
    return df if df.columns == schema.names else df.select(*map(named, schema.names))


class Output:
    """A versioned output directory. ``path`` defaults to a new directory in shared scratch storage."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = str(path or new_scratch_dir(spark)).rstrip("/")

    def child(self, name: str) -> "Output":
        """Return an independently versioned subdirectory."""
        return Output(self.spark, f"{self.path}/{name}")

    def versions(self) -> Iterator[Version]:
        """Yield the published versions, newest first."""
        for number in sorted(self._numbers(), reverse=True):
            version = self._version(number)
            if files.exists(self.spark, f"{version.path}/{_PUBLISHED}"):
                yield version

    def latest(self) -> Version | None:
        """Return the latest published version, or None if nothing has been published."""
        return next(self.versions(), None)

    @contextmanager
    def new_version(self, metadata: Mapping | None = None) -> Iterator[Version]:
        """Yield a new version to write to, and publish it if the context exits without an error."""
        with _VERSION_LOCK:
            version = self._version(max(self._numbers(), default=0) + 1)
            # Creating the metadata file reserves the version number: another process that picked it fails here.
            version.write_text(_NOTE, json.dumps(metadata or {}))
        yield version
        version.write_text(_PUBLISHED, "")

    def publish(self, **tables: DataFrame | PartitionedTable) -> Version:
        """Publish ``tables`` as a new version that supersedes the current one."""
        with self.new_version() as version:
            version.write(**tables)
        return version

    def _numbers(self) -> list[int]:
        names = files.list_directory(self.spark, self.path)
        return [
            int(match[1]) for match in map(_VERSION_PATTERN.fullmatch, names) if match
        ]

    def _version(self, number: int) -> Version:
        return Version(self.spark, f"{self.path}/v{number:06d}")


def new_warehouse_dir(spark: SparkSession, name: str) -> str:
    """Return a UTC-timestamped path in the Spark warehouse for results that must outlive the session."""
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return f"{warehouse_dir}/segscore/{name}_{datetime.now(UTC):%Y%m%d_%H%M%S}"


def materialize_to_parquet(
    df: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Materialize a wide DataFrame as Parquet in shared scratch storage to allow column and partition pruning."""
    return (
        Output(df.sparkSession)
        .publish(rows=PartitionedTable(df, partition_by))
        .read("rows")
    )
