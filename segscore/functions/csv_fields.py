"""Strict RFC 4180 parsing of single CSV lines.

Spark's CSV reader silently repairs malformed quoting and expects all files to share a header. Each
upload has its own header, and malformed lines must be detected and rejected.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_LINE = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
# Eighteen digits always fit in a bigint.
_INTEGER = r"\A-?[0-9]{1,18}\z"


def split_raw_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is malformed."""
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_LINE),
        F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(f"({_FIELD}),"), 1),
    )


def unquote(field: Column) -> Column:
    """Unquote and unescape a raw field. Empty fields, quoted or not, become null."""
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def is_invalid_integer(text: Column) -> Column:
    """Return true for non-null text that is not an optional minus sign followed by 1 to 18 ASCII digits."""
    return text.isNotNull() & ~text.rlike(_INTEGER)
