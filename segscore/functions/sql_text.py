"""Build model expressions as Spark SQL strings.

A model has hundreds of terms. Building them as Column objects takes thousands of Py4J calls, over a
second per plan, while a SQL string takes one call. Values are never interpolated directly: they go
through ``literal``, and column names go through ``quoted``.
"""

import json
import zlib
from collections.abc import Iterable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql.types import IntegralType, NumericType, StructField

# Spark scans literals linearly, so large lookup tables are split into hash buckets of about this size.
ENTRIES_PER_BUCKET = 48


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots and backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: Sequence | Mapping, data_type: str) -> str:
    """Encode nested lists and dicts as a SQL literal. Hex avoids escaping, and Catalyst constant-folds the parsing."""
    return f"from_json(string(X'{json.dumps(value).encode().hex()}'), '{data_type}')"


def pick(values: Iterable, element_type: str, index: str) -> str:
    """Build SQL for ``values[index]``, which is null if the index is out of bounds."""
    return f"get({literal(list(values), f'array<{element_type}>')}, {index})"


def lookup(
    tables: Sequence[Mapping[str, object]], entry_type: str, table_index: str, key: str
) -> str:
    """Build SQL for a constant-time lookup of ``tables[table_index][key]``, which is null if not found."""
    buckets_by_table = [_hash_buckets(table) for table in tables]
    buckets = [bucket for table in buckets_by_table for bucket in table]
    bucket_index = table_index
    if len(buckets) > len(tables):
        bucket_counts = [len(table) for table in buckets_by_table]
        bucket_offset = pick([0, *accumulate(bucket_counts)], "int", table_index)
        bucket_index = f"{bucket_offset} + int(crc32(binary({key})) % {pick(bucket_counts, 'int', table_index)})"
    keys = pick(map(list, buckets), "array<string>", bucket_index)
    entries = pick(
        [[None, *bucket.values()] for bucket in buckets],
        f"array<{entry_type}>",
        bucket_index,
    )
    return f"get({entries}, int(array_position({keys}, {key})))"


def _hash_buckets(table: Mapping[str, object]) -> list[dict[str, object]]:
    buckets = [{} for _ in range(len(table) // ENTRIES_PER_BUCKET + 1)]
    for key, entry in table.items():
        buckets[zlib.crc32(key.encode()) % len(buckets)][key] = entry
    return buckets


def compiled_apart(value: str) -> str:
    """Repeat ``value`` so that subexpression elimination evaluates it once in a separate small method.

    Otherwise codegen puts the entire model in one method. The JVM does not JIT-compile methods larger
    than 8,000 bytes, which makes scoring ten times slower.
    """
    return f"least({value}, {value})"


def value_type(field: StructField) -> str:
    """Return the SQL type used to compare a feature's values: bigint, double or string."""
    if isinstance(field.dataType, IntegralType):
        return "bigint"
    return "double" if isinstance(field.dataType, NumericType) else "string"


def feature_value(field: StructField) -> str:
    """Cast a feature to its ``value_type``. NaN and infinite values become null."""
    value = f"{value_type(field)}({quoted(field.name)})"
    return (
        f"if(abs({value}) < double('Infinity'), {value}, null)"
        if value_type(field) == "double"
        else value
    )


def feature_as_double(field: StructField) -> str:
    """Cast a feature to double for comparison with cut points. Non-numeric values become null."""
    return f"try_cast({feature_value(field)} as double)"


def as_category(value: str, data_type: str) -> str:
    """Cast a value of the given ``value_type`` to string. Whole numbers format as integers, so 2.0 matches 2."""
    if data_type != "double":
        return f"string({value})"
    is_integer = f"{value} = rint({value}) and abs({value}) < pow(2, 63)"
    return f"if({is_integer}, string(bigint({value})), string({value}))"


def category_text(field: StructField) -> str:
    """Cast a feature to a category string. Strings are never trimmed, case-folded or normalised."""
    return as_category(feature_value(field), value_type(field))
