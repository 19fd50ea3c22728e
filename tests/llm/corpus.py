"""Small synthetic documents and vectors for testing the corpus operators."""

import random
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from segscore.sources.tables import local_table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
SYLLABLES = {
    "en": "th er on an re he in ed ing ly".split(),
    "de": "sch ung keit ein ver ä ü ß ie tz".split(),
    "ru": "ст но то на ен ов ни ра во ко".split(),
}


def generate_text(rng: random.Random, n_words: int, lang: str = "en") -> str:
    """Generate random words from the syllables of the given language."""
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def create_texts_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a (doc_id, text) DataFrame with multiple partitions."""
    return local_table(spark, rows, "doc_id long, text string").repartition(3)


def sorted_tuples(rows: Iterable) -> list[tuple]:
    """Convert rows to tuples and sort them in a null-safe order."""
    return sorted(map(tuple, rows), key=repr)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
