import math
import random

import pytest
from pyspark.sql import functions as F

from segscore.llm.line_dedup import LineIndex, drop_repeated_lines
from tests.llm.corpus import (
    TO_LOWER,
    physical_plan,
    generate_text,
    create_texts_df,
    sorted_tuples,
)


def brute_force_line_dedup(rows):
    def normalize(line):
        return line.strip(" \t\n\v\f\r").translate(TO_LOWER)

    owners = {}
    for doc_id, text in sorted(
        rows, key=lambda row: math.inf if row[0] is None else row[0]
    ):
        for line in (text or "").split("\n"):
            owners.setdefault(normalize(line), doc_id)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if len(normalize(line)) < 10 or owners[normalize(line)] == doc_id
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def generate_rows(n_rows):
    rng = random.Random(0)
    lines = [generate_text(rng, 4) for _ in range(n_rows)] + [
        "",
        "nine code",
        "ten codes!",
        "Überall zu",
        "überall zu",
    ]
    transforms = (str, str.upper, " \t{}\r".format, "\xa0{}".format)
    return [
        (
            doc_id,
            "\n".join(rng.choice(transforms)(line) for line in rng.choices(lines, k=6))
            + "\nthe hot footer line",
        )
        for doc_id in range(n_rows)
    ]


@pytest.mark.parametrize("n_batches", [1, 4])
def test_dedup_matches_brute_force_for_any_batch_count(spark, n_batches):
    rows = generate_rows(60)
    long_text = "\n".join(f"a line numbered {i % 20_000}" for i in range(60_000))
    rows += [
        (100, None),
        (101, ""),
        rows[3],
        (5, rows[9][1]),
        (None, rows[0][1] + "\nonly in the row without id"),
    ]
    rows += [(-1, "a line numbered 7"), (102, long_text), (103, long_text)]
    deduped_df = drop_repeated_lines(create_texts_df(spark, rows), n_batches=n_batches)
    assert sorted_tuples(deduped_df.collect()) == sorted_tuples(
        brute_force_line_dedup(rows)
    )


def test_persisted_index_compacts_and_supports_incremental_dedup(spark, tmp_path):
    rows, actual = generate_rows(50), []
    for start in range(0, 50, 10):
        batch = create_texts_df(spark, rows[start : start + 10])
        actual += drop_repeated_lines(
            batch, LineIndex(spark, str(tmp_path), runs_per_level=2), n_batches=1
        ).collect()
    assert sorted_tuples(actual) == sorted_tuples(brute_force_line_dedup(rows))

    index = LineIndex(spark, str(tmp_path), runs_per_level=2)
    assert [run.level for run in index.runs] == [2, 0]
    plan = physical_plan(
        index.owners(batch.select(F.col("text").cast("binary").alias("line_hash")))
    )
    assert plan.count("SortMergeJoin") == plan.count("Bucketed: true") == 2
    assert sorted_tuples(
        drop_repeated_lines(batch, index, n_batches=1).collect()
    ) == sorted_tuples(actual[-10:])
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("line_run")
    ]


def test_preserves_extra_columns_and_handles_empty_input(spark, nothing_is_small):
    extra_columns = {
        name: F.lit("own")
        for name in ("_lines", "_DROPPED", "line_hash", "batch", "n_lines")
    }
    docs = create_texts_df(
        spark, [(1, "one shared line"), (2, "One shared line\nmine")]
    ).withColumns(extra_columns)
    deduped_df = drop_repeated_lines(docs, n_batches=1)
    assert sorted_tuples(deduped_df.collect()) == [
        (1, "one shared line", *["own"] * 4, 1, 0),
        (2, "mine", *["own"] * 4, 2, 1),
    ]
    assert physical_plan(deduped_df.filter("text != ''")).count("split(") == 1
    assert drop_repeated_lines(docs.limit(0), n_batches=3).collect() == []
