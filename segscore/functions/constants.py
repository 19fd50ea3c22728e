"""Embed small lookup tables as literals, so that a lookup is a projection instead of a join."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from segscore.functions import sql_text


def constant(value: Sequence | Mapping, data_type: str) -> Column:
    """Convert nested lists and dicts to a single literal column of ``data_type``."""
    return F.expr(sql_text.literal(value, data_type))


def element_or_null(values: Sequence, element_type: str, index: Column) -> Column:
    """Return ``values[index]``, or null if the index is out of bounds."""
    return F.get(constant(values, f"array<{element_type}>"), index)


def prevent_inlining(value: Column) -> Column:
    """Wrap ``value`` so that Catalyst cannot inline its expression into downstream filters or lambdas."""
    return F.explode(F.array(value))
