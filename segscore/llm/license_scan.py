"""Detect license names and notices by diagonal voting, using only built-in Spark functions.

Each word n-gram of a text is hashed and joined to its positions in the templates. A hit votes for its
*diagonal*, the word offset at which the template would start. An exact copy puts all its votes on one
diagonal, while insertions and deletions spread them over neighbouring diagonals, which are merged. Spans
with enough votes are verified by word-level edit distance. Only the hits, which are rare, are shuffled.
"""

import re
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segscore.functions.constants import prevent_inlining, constant, element_or_null
from segscore.llm.frames import (
    ascii_lower,
    broadcast_if_small,
    unique_column_name,
    text_or_empty,
    with_lookup,
)
from segscore.llm.license_templates import TEMPLATES, Template

# Listed individually because Java regex uses a lookup table for single characters but separate calls for each range.
SEPARATORS = "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
# Matches digits, letters and all non-ASCII characters.
WORD_PATTERN = f"[^{SEPARATORS}]+"
NGRAM_SIZE = 3
# Shorter templates are treated as license names and must match exactly.
MIN_NOTICE_WORDS = 10
# Capped because templates are broadcast, and edit distance needs a distinct character for each template word.
MAX_TEMPLATE_WORDS = 20_000
MAX_TOTAL_WORDS = 500_000
FIRST_SYMBOL = 0x4E00


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_similarity: float = 0.8,
) -> DataFrame:
    """Add ``n_words`` and ``licenses``, the matches sorted by position, to ``docs`` (doc_id, text, ...).

    Each match has zero-based ``start`` and exclusive ``end`` word offsets, the ``template`` index and ``label``,
    and a ``score`` of 1 - word edits / template words. Notices must reach ``min_similarity``; names must match
    exactly, and every occurrence of a name is reported. ASCII case and punctuation are ignored.

    Null or empty texts have no words or matches, and long texts are not truncated. Every row is preserved and
    scanned independently, even with a null or duplicate doc_id. Columns with the output names are overwritten.
    """
    library = _TemplateLibrary(templates, min_similarity)
    row_key = F.xxhash64("doc_id", "text")
    ngrams = library.grams(
        docs.select(row_key.alias("row_key"), _words().alias("words"))
    )
    spans = library.voted_spans(
        ngrams.join(F.broadcast(library.positions(docs.sparkSession)), "gram")
    )
    spans_by_row = spans.groupBy("row_key").agg(
        F.array_sort(F.collect_list("span")).alias("spans")
    )

    spans_col = unique_column_name(docs, "proposed")
    words_col = unique_column_name(docs, "words")
    joined = with_lookup(
        docs,
        spans_col,
        [row_key],
        broadcast_if_small(spans_by_row, 48 * F.size("spans")),
    )
    joined = joined.withColumn(
        words_col, prevent_inlining(F.when(F.col(spans_col).isNotNull(), _words()))
    )
    verified = F.transform(
        F.coalesce(spans_col, F.array()),
        lambda span: library.verify(span, F.col(words_col)),
    )
    outputs = {
        "n_words": F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long"),
        "licenses": F.array_compact(verified),
    }
    return joined.withColumns(outputs).drop(spans_col, words_col)


def _words() -> Column:
    return F.regexp_extract_all(ascii_lower(text_or_empty()), F.lit(WORD_PATTERN), 0)


class _TemplateLibrary:
    """Tokenized templates and the matching thresholds derived from their lengths."""

    def __init__(self, templates: Sequence[Template], min_similarity: float):
        to_lower = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        self.labels = [template.label for template in templates]
        self.words = [
            re.findall(WORD_PATTERN, template.text.translate(to_lower))
            for template in templates
        ]
        self.lengths = [len(words) for words in self.words]
        if (
            not 0
            < min(self.lengths, default=0)
            <= max(self.lengths)
            <= MAX_TEMPLATE_WORDS
        ):
            raise ValueError(
                f"Give one or more templates of 1 to {MAX_TEMPLATE_WORDS:,} words."
            )
        if sum(self.lengths) > MAX_TOTAL_WORDS:
            raise ValueError(
                f"One scan takes templates of at most {MAX_TOTAL_WORDS:,} words in all."
            )
        self.widths = [min(length, NGRAM_SIZE) for length in self.lengths]
        self.max_edits = [
            (
                int(round((1 - min_similarity) * length, 9))
                if length >= MIN_NOTICE_WORDS
                else 0
            )
            for length in self.lengths
        ]
        # Each edit invalidates at most k n-grams, where k is the n-gram width.
        self.min_votes = [
            n - k + 1 - k * edits
            for n, k, edits in zip(self.lengths, self.widths, self.max_edits)
        ]

    def grams(self, df: DataFrame) -> DataFrame:
        """Explode ``words`` into one n-gram hash (``gram``) per word offset (``place``) and ``width`` in use."""
        other_cols = [name for name in df.columns if name != "words"]
        fields = [f"word{offset}" for offset in range(max(self.widths))]
        shifted = [
            F.slice("words", offset + 1, F.size("words")).alias(name)
            for offset, name in enumerate(fields)
        ]
        windows = df.select(
            *other_cols, F.posexplode(F.arrays_zip(*shifted)).alias("place", "window")
        )
        words = [F.col("window")[name] for name in fields]
        hashes = [
            F.struct(
                F.lit(width).alias("width"), F.xxhash64(*words[:width]).alias("gram")
            )
            for width in sorted(set(self.widths))
        ]
        return windows.select(*other_cols, "place", F.inline(F.array(*hashes)))

    def positions(self, spark: SparkSession) -> DataFrame:
        """Build the inverted index of template n-grams as (gram, template, position) rows."""
        exploded = F.posexplode(constant(self.words, "array<array<string>>")).alias(
            "template", "words"
        )
        ngrams = self.grams(spark.range(0, 1, 1, 1).select(exploded))
        template = F.col("template")
        width = F.col("width")
        is_in_bounds = F.col("place") + width <= element_or_null(
            self.lengths, "int", template
        )
        valid_ngrams = ngrams.filter(
            is_in_bounds & (width == element_or_null(self.widths, "int", template))
        )
        return valid_ngrams.select("gram", "template", F.col("place").alias("position"))

    def voted_spans(self, hits: DataFrame) -> DataFrame:
        """Count votes per diagonal, merge diagonals within ``max_edits``, and keep spans that reach ``min_votes``."""
        template = F.col("template")
        diagonal = F.col("diagonal")
        diagonals = hits.groupBy(
            "row_key",
            "template",
            (F.col("place") - F.col("position")).alias("diagonal"),
        ).agg(
            F.count_distinct("position").alias("votes"),
            F.min("position").alias("first"),
            F.max("position").alias("last"),
        )
        window = Window.partitionBy("row_key", "template").orderBy("diagonal")
        is_same_run = diagonal - F.lag(diagonal).over(window) <= element_or_null(
            self.max_edits, "int", template
        )
        flagged = diagonals.withColumn("opens", F.when(is_same_run, 0).otherwise(1))
        grouped = flagged.withColumn("run", F.sum("opens").over(window)).groupBy(
            "row_key", "template", "run"
        )
        start = F.min_by(diagonal, F.struct("first", -F.col("votes"), diagonal))
        end = F.max_by(diagonal, F.struct("last", "votes", diagonal)) + element_or_null(
            self.lengths, "int", template
        )
        spans = grouped.agg(
            F.sum("votes").alias("votes"),
            F.struct(
                F.greatest(start, F.lit(0)).alias("start"), end.alias("end"), template
            ).alias("span"),
        )
        return spans.filter(
            F.col("votes") >= element_or_null(self.min_votes, "int", template)
        )

    def verify(self, span: Column, words: Column) -> Column:
        """Return the span as a match struct, or null if its edit distance to the template exceeds ``max_edits``."""
        template = span["template"]
        start = span["start"]
        end = F.least(span["end"], F.size(words))
        expected = element_or_null(self.words, "array<string>", template)
        symbols = constant(
            [chr(FIRST_SYMBOL + offset) for offset in range(max(self.lengths) + 1)],
            "array<string>",
        )

        def encode_words(word_array: Column) -> Column:
            return F.array_join(
                F.transform(
                    word_array, lambda word: symbols[F.array_position(expected, word)]
                ),
                "",
            )

        actual = F.transform(
            F.sequence(start, end - 1), lambda index: F.get(words, index)
        )
        edit_distance = F.levenshtein(encode_words(actual), encode_words(expected))
        match = F.struct(
            start.alias("start"),
            end.alias("end"),
            template.alias("template"),
            element_or_null(self.labels, "string", template).alias("label"),
            (1 - edit_distance / F.size(expected)).alias("score"),
        )
        return F.when(
            edit_distance <= element_or_null(self.max_edits, "int", template), match
        )
