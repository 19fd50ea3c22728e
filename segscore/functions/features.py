"""Feature casting, binning and naming rules shared by training and scoring."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from segscore.functions import sql_text

# A numeric feature with fewer distinct values than this is treated as categorical.
MIN_CONTINUOUS_VALUES = 10
# Encoded variables are named <feature>_Bin_<number> for bins and <feature>_<value> for categories.
BIN_PREFIX = "Bin_"


def named(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return F.col(sql_text.quoted(name))


def resolve_name_collisions(names: Sequence[str], reserved: Iterable[str]) -> list[str]:
    """Return ``names``, prefixing any ``reserved`` or duplicate name with ``input_`` until it is unique.

    Comparison is case-insensitive to match Spark's column resolution.
    """
    used_names = {name.lower() for name in reserved}
    input_names = {name.lower() for name in names}
    resolved = []
    for name in names:
        if name.lower() in used_names:
            while name.lower() in used_names or name.lower() in input_names:
                name = f"input_{name}"
        used_names.add(name.lower())
        resolved.append(name)
    return resolved


def numeric_features(df: DataFrame, features: Sequence[str]) -> list[str]:
    """Return the ``features`` that have a numeric type, preserving order."""
    return [
        name for name in features if isinstance(df.schema[name].dataType, NumericType)
    ]


def feature_value(field: StructField) -> Column:
    """Cast a feature to bigint, double or string. NaN and infinite values become null."""
    return F.expr(sql_text.feature_value(field))


def category_text(field: StructField) -> Column:
    """Cast a feature to a category string. Strings are unchanged; whole numbers are formatted as integers."""
    return F.expr(sql_text.category_text(field))


def bin_index(value: Column, cuts: Iterable[Column | float]) -> Column:
    """Return the right-closed bin index: the number of ``cuts`` below ``value``. Nulls are preserved."""
    return sum(
        ((value > cut).cast("int") for cut in cuts), F.when(value.isNotNull(), 0)
    )


def source_feature(variable_name: Column, features: Sequence[str]) -> Column:
    """Find a variable's source feature by longest prefix match, since either name may contain underscores."""
    longest_first = sorted(features, key=len, reverse=True)
    return F.coalesce(
        *[F.when(variable_name.startswith(f"{name}_"), name) for name in longest_first]
    )
