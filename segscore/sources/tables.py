"""Read named tables and transfer model-sized data between Spark and Python."""

from collections.abc import Collection, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    AtomicType,
    BinaryType,
    StringType,
    StructField,
    StructType,
)

from segscore.functions.sql_text import quoted
from segscore.sources import files
from segscore.sources.output import SCHEMA_FILE, Output, Version
from segscore.sources.schemas import SCHEMAS

MAX_FETCHED_BYTES = 32 * 2**20
# Table formats in order of preference. CSV is for spreadsheet exports and needs an extra pass for schema inference.
READ_OPTIONS = {
    "parquet": {},
    "csv": {
        "header": True,
        "inferSchema": True,
        "enforceSchema": False,
        "escape": '"',
        "mode": "FAILFAST",
    },
}


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


class TooLargeError(ValueError):
    """Raised when a table that must fit in a single process exceeds its size limit."""


def iter_search_paths(spark: SparkSession, directory: str) -> Iterator[str]:
    """Yield the paths to search for tables: published versions, newest first, then the directory itself."""
    yield from (version.path for version in Output(spark, directory).versions())
    yield directory


def find_table_in_dir(spark: SparkSession, directory: str, name: str) -> str | None:
    """Return the path of ``<name>.parquet`` or ``<name>.csv`` directly under ``directory``, or None."""
    return next(
        (
            path
            for suffix in READ_OPTIONS
            if files.exists(spark, path := f"{directory}/{name}.{suffix}")
        ),
        None,
    )


def find_table(spark: SparkSession, directory: str, name: str) -> str | None:
    """Return the path of the first matching table in ``iter_search_paths`` order, or None."""
    return next(
        (
            path
            for search_path in iter_search_paths(spark, directory)
            if (path := find_table_in_dir(spark, search_path, name))
        ),
        None,
    )


def find_first_table_name(
    spark: SparkSession, directory: str, names: Collection[str]
) -> str:
    """Return the first of ``names`` that exists as a table in ``directory``. Raise if none does."""
    for name in names:
        if find_table(spark, directory, name):
            return name
    raise FileNotFoundError(f"There is no table {' or '.join(names)} in {directory}.")


def require_table_path(spark: SparkSession, directory: str, name: str) -> str:
    """Like ``find_table``, but raise ``FileNotFoundError`` if the table does not exist."""
    path = find_table(spark, directory, name)
    if path is None:
        raise FileNotFoundError(f"There is no table {name} in {directory}.")
    return path


def read_table(
    spark: SparkSession,
    directory: str,
    name: str,
    schema: str | None = None,
    text_columns: Collection[str] = (),
) -> DataFrame:
    """Read a named table from an input directory or from another job's output.

    For CSV, the school's tables use their declared column types and ``text_columns`` are read as strings, so a
    code such as 007 keeps its leading zeros. Only the remaining columns use inferred types.
    """
    path = require_table_path(spark, directory, name)
    if schema is None and files.exists(spark, f"{path}/{SCHEMA_FILE}"):
        return Version(spark, path.rpartition("/")[0]).read(name)
    df = spark.read.load(path, schema=schema, **get_read_options(path))
    if schema or not path.endswith(".csv"):
        return df
    declared_schema = StructType.fromDDL(SCHEMAS[name]) if name in SCHEMAS else []
    column_types = {
        field.name: field.dataType for field in [*df.schema, *declared_schema]
    }
    column_types |= dict.fromkeys(text_columns, StringType())
    resolved_schema = StructType(
        [StructField(column, column_types[column]) for column in df.columns]
    )
    return spark.read.load(path, schema=resolved_schema, **get_read_options(path))


def read_columns(
    spark: SparkSession, directory: str, name: str, columns: Sequence[str]
) -> DataFrame:
    """Read the given columns of a named table. Raise ``MissingColumnsError`` if any are missing."""
    df = read_table(spark, directory, name)
    require_columns(df, columns)
    return df.select(*columns)


def get_read_options(path: str) -> dict[str, object]:
    """Return the format and reader options for ``path``, based on its extension."""
    suffix = path.rpartition(".")[2]
    return {"format": suffix, **READ_OPTIONS[suffix]}


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise ``MissingColumnsError`` listing any ``columns`` that are missing from ``df``."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise MissingColumnsError(
            f"Required columns are missing: {', '.join(missing)}."
        )


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate row size as eight bytes per column plus the length of string, binary and JSON-encoded nested values."""
    size_exprs = [f"{8 * len(df.columns)}L"]
    for field in df.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            size_exprs.append(f"zeroifnull(octet_length({quoted(field.name)}))")
        elif not isinstance(field.dataType, AtomicType):
            size_exprs.append(
                f"zeroifnull(octet_length(to_json({quoted(field.name)})))"
            )
    return F.expr(" + ".join(size_exprs))


def fetch_bounded(
    df: DataFrame, max_rows: int, description: str, max_bytes: int = MAX_FETCHED_BYTES
) -> pa.Table:
    """Collect ``df`` as an unordered Arrow table. Raise rather than truncate if it exceeds the row or byte limit.

    Row sizes are summed on an executor, which sends no rows to the driver if the total exceeds ``max_bytes``.
    """
    single_partition_df = (
        df.limit(max_rows + 1).coalesce(1).withColumn("_task", F.spark_partition_id())
    )
    sized_df = single_partition_df.withColumn(
        "_bytes", F.sum(estimate_row_bytes(df)).over(Window.partitionBy("_task"))
    )
    table = (
        sized_df.where(F.col("_bytes") <= max_bytes).drop("_task", "_bytes").toArrow()
    )
    if table.num_rows > max_rows or not (table.num_rows or df.isEmpty()):
        raise TooLargeError(
            f"There are more than {max_rows:,} {description}, or they are too long."
        )
    return table


def collect_bounded(
    df: DataFrame, max_rows: int, description: str, max_bytes: int = MAX_FETCHED_BYTES
) -> list[Row]:
    """Like ``fetch_bounded``, but return a list of ``Row`` objects."""
    return [
        Row(**record)
        for record in fetch_bounded(df, max_rows, description, max_bytes).to_pylist()
    ]


def local_table(
    spark: SparkSession, records: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from Python records via Arrow, so reading it needs no Python worker."""
    spark_schema = StructType.fromDDL(schema)
    record_dicts = [
        dict(zip(spark_schema.names, record, strict=True)) for record in records
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(record_dicts, to_arrow_schema(spark_schema)), spark_schema
    ).coalesce(1)
