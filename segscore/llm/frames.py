"""DataFrame and text helpers shared by the corpus operators."""

import os
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segscore.session import materialize

MAX_BROADCAST_BYTES = 32 * 2**20
BYTES_PER_BROADCAST_ROW = 64
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def unique_column_name(rows: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with the columns of ``rows``, ignoring their case."""
    existing_names = {name.lower() for name in rows.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(column), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z in ``text``, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def broadcast_if_small(
    rows: DataFrame, variable_bytes: Column | None = None
) -> DataFrame:
    """Materialize ``rows`` and add a broadcast hint if the estimated size is within ``MAX_BROADCAST_BYTES``.

    Broadcasting avoids shuffling the text table on the other side of a join. Above the limit, the join is a
    regular shuffle join. ``variable_bytes`` is the size of a row's variable-width columns.
    """
    rows = materialize(rows)
    row_bytes = F.lit(BYTES_PER_BROADCAST_ROW) + (
        0 if variable_bytes is None else variable_bytes.cast("long")
    )
    total_bytes = rows.agg(F.sum(row_bytes)).first()[0] or 0
    return F.broadcast(rows) if total_bytes <= MAX_BROADCAST_BYTES else rows


def with_lookup(
    rows: DataFrame, name: str, keys: Sequence[Column], table: DataFrame
) -> DataFrame:
    """Add the last column of ``table`` as ``name``, using a null-safe left join of ``keys`` to its other columns."""
    key_names = [unique_column_name(rows, f"{name}_key{i}") for i in range(len(keys))]
    join_conditions = [
        key.eqNullSafe(F.col(key_name)) for key, key_name in zip(keys, key_names)
    ]
    return rows.join(table.toDF(*key_names, name), join_conditions, "left").drop(
        *key_names
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 1 MB, unless the session already sets a limit.

    The kernels need roughly 30 times the batch size in working memory.
    """
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, "1m")


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)
