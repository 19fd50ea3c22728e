"""Incremental cross-document line deduplication against a persistent index.

The index is a set of *runs*: immutable, bucketed and sorted tables of line hashes. Each batch runs a
sort-merge anti join against every run, which shuffles only the batch, and writes its new hashes as a
level-0 run. When a level is full, its runs are compacted into a single run at the next level, so the
number of runs grows logarithmically with the number of batches.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segscore.functions.constants import prevent_inlining
from segscore.functions.features import bin_index
from segscore.llm.frames import (
    ascii_lower,
    broadcast_if_small,
    unique_column_name,
    text_or_empty,
    with_lookup,
)
from segscore.operators.keys import join_null_safe
from segscore.session import get_shuffle_partitions
from segscore.sources.output import Output, materialize_to_parquet

MIN_KEY_LENGTH = 10
WHITE_SPACE = " \t\n\v\f\r"
HASH_BYTES = 16


class Run(NamedTuple):
    """A (line_hash, doc_id) table, identified by the name of the version that stores it."""

    name: str
    level: int


class LineIndex:
    """Maps each line hash to the first document containing it. Stored at ``path``, or in shared scratch space if unset.

    Each update publishes a new version listing the active runs, so an interrupted job leaves the index
    intact. Runs superseded by compaction are not deleted; the directory's owner must clean them up.
    """

    def __init__(
        self, spark: SparkSession, path: str | None = None, runs_per_level: int = 3
    ):
        if runs_per_level < 2:
            raise ValueError("A level must have room for at least two runs.")
        self.spark = spark
        self.output = Output(spark, path)
        self.runs_per_level = runs_per_level
        self.runs = []
        self.n_buckets = get_shuffle_partitions(spark)
        if latest := self.output.latest():
            metadata = latest.note
            self.runs = [
                *(Run(*run) for run in metadata["older_runs"]),
                Run(latest.name, metadata["level"]),
            ]
            self.n_buckets = metadata["n_buckets"]

    def add(self, lines: DataFrame) -> None:
        """Insert each hash in ``lines`` (line_hash, doc_id) that is not yet indexed, with its smallest doc_id."""
        new_entries = self._in_buckets(
            lines.groupBy("line_hash").agg(F.min("doc_id").alias("doc_id"))
        )
        for run in self.runs:
            new_entries = new_entries.join(
                self._read(run).hint("merge"), "line_hash", "anti"
            )
        self._publish(new_entries, 0, self.runs)
        while (
            len(
                level_runs := [
                    run for run in self.runs if run.level == self.runs[-1].level
                ]
            )
            >= self.runs_per_level
        ):
            compacted = self._in_buckets(
                reduce(DataFrame.union, map(self._read, level_runs))
            )
            self._publish(
                compacted,
                level_runs[0].level + 1,
                [run for run in self.runs if run not in level_runs],
            )

    def owners(self, lines: DataFrame) -> DataFrame:
        """Return the index entries for the hashes in ``lines``, which must already have been added."""
        hashes = self._in_buckets(lines.select("line_hash").distinct()).hint("merge")
        return reduce(
            DataFrame.union,
            [self._read(run).join(hashes, "line_hash", "semi") for run in self.runs],
        )

    def _in_buckets(self, df: DataFrame) -> DataFrame:
        return df.repartition(self.n_buckets, "line_hash")

    def _publish(
        self, entries: DataFrame, level: int, older_runs: Sequence[Run]
    ) -> None:
        metadata = {
            "level": level,
            "older_runs": older_runs,
            "n_buckets": self.n_buckets,
        }
        with self.output.new_version(
            metadata
        ) as version, self._catalog_entry() as table:
            writer = entries.write.bucketBy(self.n_buckets, "line_hash").sortBy(
                "line_hash"
            )
            writer.saveAsTable(
                table, format="parquet", path=f"{version.path}/run.parquet"
            )
        self.runs = [*older_runs, Run(version.name, level)]

    def _read(self, run: Run) -> DataFrame:
        with self._catalog_entry() as table:
            self.spark.sql(
                f"CREATE TABLE {table} (line_hash binary, doc_id bigint) USING parquet "
                f"CLUSTERED BY (line_hash) SORTED BY (line_hash) INTO {self.n_buckets} BUCKETS LOCATION :path",
                args={"path": f"{self.output.path}/{run.name}/run.parquet"},
            )
            return self.spark.table(table)

    @contextmanager
    def _catalog_entry(self) -> Iterator[str]:
        """Yield a temporary table name, as bucketing needs the catalog. Dropping the external table keeps its files."""
        table = f"line_run_{uuid.uuid4().hex}"
        try:
            yield table
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")


def drop_repeated_lines(
    docs: DataFrame,
    index: LineIndex | None = None,
    n_batches: int = 4,
    min_key_length: int = MIN_KEY_LENGTH,
) -> DataFrame:
    """Deduplicate lines across the documents in ``docs`` (doc_id, text, ...).

    Lines are split on ``\\n`` and compared by a normalized key: whitespace trimmed, A-Z lowercased. A key of at
    least ``min_key_length`` code points is kept only in the document recorded in ``index`` or, if not indexed,
    the one with the smallest doc_id. Duplicates within that document are kept. Rows are indexed in ``n_batches``
    doc_id ranges. The result does not depend on the batch count, and rerunning with the same rows and index
    is idempotent.

    All rows are preserved, with ``text`` rewritten and ``n_lines`` (before deduplication) and ``n_dropped`` added
    or overwritten. A null or empty text counts as one empty line. Rows sharing a doc_id form one document, as do
    all rows with a null doc_id, which are ordered last. Empty input produces empty output.
    """
    index = index or LineIndex(docs.sparkSession)
    lines = materialize_to_parquet(
        _hashed_lines(docs, min_key_length).withColumn(
            "batch", _batch_index(docs, n_batches)
        ),
        ["batch"],
    )
    for batch in range(n_batches):
        index.add(lines.filter(F.col("batch") == batch))

    duplicates = join_null_safe(
        lines, index.owners(lines), ["line_hash", "doc_id"], "anti"
    )
    duplicates_by_row = duplicates.groupBy("doc_id", "text_hash").agg(
        F.collect_set("line_no").alias("line_nos")
    )
    dropped_col = unique_column_name(docs, "dropped")
    lines_col = unique_column_name(docs, "lines")
    join_keys = [F.col("doc_id"), F.xxhash64("text")]
    joined = with_lookup(
        docs,
        dropped_col,
        join_keys,
        broadcast_if_small(duplicates_by_row, 4 * F.size("line_nos")),
    )
    joined = joined.withColumn(
        lines_col, prevent_inlining(F.split(text_or_empty(), "\n"))
    )

    dropped_line_nos = F.coalesce(dropped_col, F.array())
    retained_line_nos = F.array_except(
        F.sequence(F.lit(0), F.size(lines_col) - 1), dropped_line_nos
    )
    deduped_text = F.array_join(
        F.transform(retained_line_nos, lambda line_no: F.col(lines_col)[line_no]), "\n"
    )
    counts = {
        "n_lines": F.size(lines_col).cast("long"),
        "n_dropped": F.size(dropped_line_nos).cast("long"),
    }
    return (
        joined.withColumn("text", prevent_inlining(deduped_text))
        .withColumns(counts)
        .drop(dropped_col, lines_col)
    )


def _hashed_lines(docs: DataFrame, min_key_length: int) -> DataFrame:
    """Hash each line that meets ``min_key_length``. ``text_hash`` distinguishes input rows that share a doc_id."""
    keyed_docs = docs.select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text"
    )
    lines = keyed_docs.select(
        "doc_id",
        "text_hash",
        F.posexplode(F.split("text", "\n")).alias("line_no", "line"),
    )
    trimmed = lines.withColumn("line", F.btrim("line", F.lit(WHITE_SPACE))).filter(
        F.length("line") >= min_key_length
    )
    line_hash = F.unhex(
        F.substring(F.sha2(ascii_lower(F.col("line")), 256), 1, 2 * HASH_BYTES)
    )
    return trimmed.select(
        "doc_id", "text_hash", "line_no", line_hash.alias("line_hash")
    )


def _batch_index(docs: DataFrame, n_batches: int) -> Column:
    """Return a batch index below ``n_batches`` that is non-decreasing in doc_id."""
    quantiles = [batch / n_batches for batch in range(1, n_batches)]
    boundaries = docs.approxQuantile("doc_id", quantiles, 0.01) if quantiles else []
    return F.coalesce(bin_index(F.col("doc_id"), boundaries), F.lit(n_batches - 1))
