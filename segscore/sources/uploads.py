"""Read and parse CSV uploads stored as one row per line: ``upload_id``, ``line_no``, ``file_name``, ``line_text``.

Line 1 is an upload's header. Each upload may order its columns differently and include extra columns.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from segscore.functions.constants import prevent_inlining, constant
from segscore.functions.csv_fields import is_invalid_integer, split_raw_fields, unquote
from segscore.functions.features import resolve_name_collisions
from segscore.operators.keys import is_small
from segscore.operators.ordered import with_row_number
from segscore.session import materialize
from segscore.sources.tables import local_table

LINE_KEY = ["upload_id", "line_no"]
LINE_COLUMNS = (*LINE_KEY, "file_name", "line_text")
OK = "ok"
BAD_HEADER = "bad_header"
MALFORMED = "malformed"
BAD_NUMBER = "bad_number"
LINES_PER_CHUNK = 20_000
# Caps the table width. Only the most common extra columns are expanded; the rest stay in an array.
MAX_SPREAD_COLUMNS = 2000


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read one or more CSV files as numbered lines. Large files are read and numbered in parallel.

    An empty file yields one null line, so it can be rejected by name like any other file.
    """
    raw_df = spark.read.text(path)
    lines_df = raw_df.select(
        _normalize_path("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("read_order"),
        F.col("value").alias("line_text"),
    )
    numbered_df = with_row_number(
        lines_df, "line_no", ["file_name"], ["split_start", "read_order"]
    )
    input_files_df = local_table(spark, zip(raw_df.inputFiles()), "path string")
    first_lines_df = input_files_df.select(
        _normalize_path("path").alias("file_name"),
        F.lit(1).cast("bigint").alias("line_no"),
    )
    empty_files_df = first_lines_df.join(
        numbered_df.filter(F.col("line_no") == 1), "file_name", "anti"
    )
    all_lines_df = numbered_df.unionByName(empty_files_df, allowMissingColumns=True)
    return all_lines_df.withColumn("upload_id", F.xxhash64("file_name")).select(
        *LINE_COLUMNS
    )


def _normalize_path(column: str) -> Column:
    """Normalize ``scheme:///`` to ``scheme:/``, since Spark uses both forms for URIs without a host."""
    return F.regexp_replace(column, r"^(\w+):///", "$1:/")


def chunk_salt() -> Column:
    """Return a salt that distributes a large file's lines across tasks to avoid skew when joining by upload."""
    return F.floor(F.col("line_no") / LINES_PER_CHUNK)


def _is_data_line() -> Column:
    return (F.col("line_no") != 1) & (F.col("line_text") != "")


def list_uploads(lines_df: DataFrame) -> DataFrame:
    """Return each upload's ``file_name``, header (as ``line_text``, null if absent) and ``n_data_lines``."""
    is_header = F.col("line_no") == 1
    grouped = lines_df.groupBy(
        "upload_id",
        "file_name",
        F.when(is_header, F.col("line_text")).alias("line_text"),
    )
    return (
        grouped.agg(F.count_if(_is_data_line()).alias("n_lines"))
        .groupBy("upload_id")
        .agg(
            F.min("file_name").alias("file_name"),
            F.max("line_text").alias("line_text"),
            F.sum("n_lines").alias("n_data_lines"),
        )
    )


def _with_column_names(headers_df: DataFrame) -> DataFrame:
    return headers_df.withColumn(
        "names",
        prevent_inlining(F.transform(split_raw_fields(F.col("line_text")), unquote)),
    )


def check_headers(uploads_df: DataFrame, required_columns: Sequence[str]) -> DataFrame:
    """Validate the headers from ``list_uploads``, reporting missing columns, extra columns and any rejection reason."""
    required_names = constant(required_columns, "array<string>")
    header_names = F.coalesce(F.array_compact("names"), F.array())
    missing = F.array_except(required_names, header_names)
    reason = F.when(F.col("line_text").isNull(), "no_header").when(
        F.col("names").isNull(), "malformed_header"
    )
    return _with_column_names(uploads_df).select(
        "upload_id",
        "file_name",
        F.sort_array(missing).alias("missing_columns"),
        F.sort_array(F.array_except(header_names, required_names)).alias(
            "extra_columns"
        ),
        (F.size(missing) == 0).alias("accepted"),
        "n_data_lines",
        reason.when(F.size(missing) > 0, "missing_columns").alias("reason"),
    )


def _header_layouts(
    headers_df: DataFrame, required_columns: Sequence[str]
) -> DataFrame:
    """Return each header's required and extra column positions. Both are null if a required column is missing."""
    positions = F.array(
        *[
            (F.array_position("names", name) - 1).cast("int")
            for name in required_columns
        ]
    )
    columns = F.transform(
        "names",
        lambda name, index: F.struct(name.alias("name"), index.alias("position")),
    )
    extras = F.filter(
        columns, lambda column: ~F.array_contains("positions", column["position"])
    )
    has_required_columns = F.array_min("positions") >= 0
    return (
        _with_column_names(headers_df)
        .withColumn("positions", prevent_inlining(positions))
        .select(
            "upload_id",
            F.zeroifnull(F.array_size("names")).alias("n_fields"),
            F.when(has_required_columns, F.col("positions")).alias("positions"),
            F.when(has_required_columns, extras).alias("extras"),
        )
    )


def _with_layouts(
    lines_df: DataFrame, headers_df: DataFrame, required_columns: Sequence[str]
) -> DataFrame:
    """Join data lines to their header layouts in one scan. In a shuffle join, AQE handles skew from large uploads."""
    layouts_df = materialize(_header_layouts(headers_df, required_columns))
    layouts_df = F.broadcast(layouts_df) if is_small(layouts_df) else layouts_df
    return lines_df.filter(_is_data_line()).join(layouts_df, "upload_id", "left")


def collect_extra_column_names(
    headers_df: DataFrame, required_columns: Sequence[str]
) -> list[Row]:
    """Collect the ``name`` and ``repeat`` index of up to ``MAX_SPREAD_COLUMNS + 1`` extra columns, most common first."""
    names_df = (
        _header_layouts(headers_df, required_columns)
        .select("upload_id", F.explode("extras.name").alias("name"))
        .dropna()
    )
    occurrences_df = names_df.groupBy("upload_id", "name").agg(
        F.sequence(F.lit(0), F.count("*") - 1).alias("repeats")
    )
    counts_df = (
        occurrences_df.select("name", F.explode("repeats").alias("repeat"))
        .groupBy("name", "repeat")
        .count()
    )
    return (
        counts_df.orderBy(F.desc("count"), "name", "repeat")
        .limit(MAX_SPREAD_COLUMNS + 1)
        .collect()
    )


def expand_extra_columns(
    accepted_df: DataFrame, extras: Sequence[Row], reserved_names: Sequence[str]
) -> DataFrame:
    """Expand the ``extras`` from ``collect_extra_column_names`` into string columns, null where an upload lacks them.

    Names that are reserved, duplicated in a header, or differ from another only in case are renamed by
    ``resolve_name_collisions``. Among case variants, the lowercase one keeps its name.
    """
    to_expand = sorted(
        extras[:MAX_SPREAD_COLUMNS],
        key=lambda row: (row.repeat, row.name != row.name.lower(), row.name),
    )

    def get_extra_value(name: str, occurrence: int) -> Column:
        return F.get(
            F.filter("extra_columns", lambda extra: extra["name"] == name), occurrence
        )["value"]

    base_columns = (
        accepted_df.columns
        if len(extras) > len(to_expand)
        else accepted_df.drop("extra_columns").columns
    )
    new_names = resolve_name_collisions(
        [row.name for row in to_expand], [*base_columns, *reserved_names]
    )
    return accepted_df.select(
        *base_columns,
        *[
            get_extra_value(*row[:2]).alias(name)
            for row, name in zip(to_expand, new_names)
        ],
    )


def parse_lines(
    lines_df: DataFrame, headers_df: DataFrame, column_types: Mapping[str, str]
) -> DataFrame:
    """Parse each data line into a ``verdict`` plus typed columns and ``extra_columns`` if valid, or raw text if not.

    ``headers_df`` is a stored table of each upload's first ``line_text``; lines with no match in it are flagged
    ``awaits_header``. ``column_types`` maps the required columns to ``string`` or ``bigint``. Values are not
    trimmed or repaired, and null or empty lines are skipped.
    """
    required_columns = list(column_types)
    fields_df = _with_layouts(lines_df, headers_df, required_columns).withColumn(
        "fields", prevent_inlining(split_raw_fields(F.col("line_text")))
    )
    field_exprs = {
        name: unquote(F.get("fields", F.get("positions", index)))
        for index, name in enumerate(required_columns)
    }
    verdict = F.when(F.col("positions").isNull(), BAD_HEADER)
    verdict = verdict.when(
        ~F.array_size("fields").eqNullSafe(F.col("n_fields")), MALFORMED
    )
    for name in required_columns:
        if column_types[name] == "bigint":
            verdict = verdict.when(is_invalid_integer(F.col(name)), BAD_NUMBER)
    extra_columns = F.transform(
        "extras",
        lambda extra: F.struct(
            extra["name"].alias("name"),
            unquote(F.get("fields", extra["position"])).alias("value"),
        ),
    )
    is_ok = F.col("verdict") == OK
    validated_df = fields_df.withColumns(field_exprs).withColumn(
        "verdict", verdict.otherwise(OK)
    )
    return validated_df.select(
        "upload_id",
        "line_no",
        "file_name",
        F.when(~is_ok, F.col("line_text")).alias("line_text"),
        "verdict",
        F.col("n_fields").isNull().alias("awaits_header"),
        *[
            F.when(is_ok, F.col(name).try_cast(data_type)).alias(name)
            for name, data_type in column_types.items()
        ],
        F.when(is_ok, extra_columns).alias("extra_columns"),
    )
