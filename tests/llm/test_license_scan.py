import random
import re

import pytest
from pyspark.sql import functions as F

from segscore.llm.license_scan import scan_licenses
from segscore.llm.license_templates import CORE_NAMES, NOTICES, Template
from segscore.llm.queries import license_labels
from tests.llm.corpus import (
    TO_LOWER,
    physical_plan,
    generate_text,
    create_texts_df,
    sorted_tuples,
)


def tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(TO_LOWER)
    )


def brute_force_license_scan(doc_id, text):
    words = tokenize(text)
    phrases = {label: tokenize(name) for label, name in CORE_NAMES}
    matches = {
        start: label
        for label, phrase in phrases.items()
        for start in range(len(words))
        if words[start : start + len(phrase)] == phrase
    }
    offset_bounds = min(matches, default=None), max(matches, default=None)
    return (
        doc_id,
        len(words),
        len(matches),
        *offset_bounds,
        ",".join(sorted(set(matches.values()))),
    )


def test_finds_every_occurrence_of_license_names(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        "MIT ",
        "mit_",
        "License",
        "license, ",
        "Apache\n",
        "general ",
        "PUBLIC-",
        "é",
        " ",
        "MİT ",
        "2",
    ]
    rows = [(doc_id, "".join(rng.choices(fragments, k=60))) for doc_id in range(200)]
    rows += [
        (200, None),
        (201, ""),
        (None, "mit license"),
        rows[0],
        (1, "General Public License"),
        (202, "mit"),
    ]
    rows.append((203, generate_text(rng, 100_000, "de") + " MIT License." * 5000))
    create_texts_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    labels_df = license_labels(spark, str(tmp_path))
    assert not re.search("Python|Arrow|Pandas", physical_plan(labels_df))
    actual = labels_df.collect()
    assert sorted_tuples(row[:6] for row in actual) == sorted_tuples(
        brute_force_license_scan(*row) for row in rows
    )
    assert all(
        row.labels == row.base_labels and row.score == bool(row.labels)
        for row in actual
    )


def test_edited_notice_matches_as_one_span_across_alignment_diagonals(spark):
    notice = tokenize(NOTICES[0].text)
    filler = generate_text(random.Random(0), 30).split()
    edited = [
        *notice[:10],
        "two",
        "more",
        *notice[10:25],
        *notice[26:35],
        "other",
        *notice[36:],
    ]
    shuffled = [*notice[32:], *notice[16:32], *notice[:16]]
    texts = [
        filler + edited + filler,
        notice + notice,
        notice[: len(notice) // 2] + filler,
        shuffled,
        notice[3:],
    ]
    actual = (
        scan_licenses(create_texts_df(spark, enumerate(map(" ".join, texts))))
        .orderBy("doc_id")
        .collect()
    )
    n = len(notice)
    assert [
        [(match.start, match.end, match.label, match.score) for match in row.licenses]
        for row in actual
    ] == [
        [(30, 30 + len(edited), "mit", pytest.approx(1 - 4 / n))],
        [(0, n, "mit", 1), (n, 2 * n, "mit", 1)],
        [],
        [],
        [(0, n - 3, "mit", pytest.approx(1 - 3 / n))],
    ]


def test_every_notice_matches_its_own_template(spark):
    docs = create_texts_df(
        spark, enumerate(f"Some words.\n{notice.text}\nMore." for notice in NOTICES)
    )
    for row in scan_licenses(docs, NOTICES).collect():
        assert [
            (match.start, match.template, match.score) for match in row.licenses
        ] == [(2, row.doc_id, 1)]


def test_preserves_extra_columns_and_handles_empty_input(spark, nothing_is_small):
    extra_columns = dict.fromkeys(["_words", "spans", "n_words"], F.lit("own"))
    docs = create_texts_df(spark, [(1, "a Zlib b")]).withColumns(extra_columns)
    [row] = scan_licenses(docs, [Template("zlib", "zlib")]).collect()
    assert (row["_words"], row.spans, row.n_words, row.licenses) == (
        "own",
        "own",
        3,
        [(1, 2, 0, "zlib", 1)],
    )
    assert scan_licenses(docs.limit(0)).collect() == []


def test_word_regex_lists_characters_instead_of_ranges(spark):
    plan = physical_plan(scan_licenses(create_texts_df(spark, [(1, "MIT License")])))
    char_classes = re.findall(r"\[\^(.*?)\]", plan)
    assert char_classes
    assert not any("-" in char_class for char_class in char_classes)


def test_only_non_alphanumeric_ascii_characters_delimit_words(spark):
    # Synthetic texts: a license name with its space replaced by each control character, symbol or letter.
    separators = [
        *map(chr, range(0x180)),
        "\N{EM SPACE}",
        "\N{KELVIN SIGN}",
        "\N{GRINNING FACE}",
    ]
    rows = [
        (i % 7 or None, f"MIT{separator}License")
        for i, separator in enumerate(separators)
    ]
    rows += [rows[0], rows[1], (1, None), (None, None), (2, ""), (3, " _-\n")]
    labels_df = scan_licenses(create_texts_df(spark, rows)).select(
        "doc_id", "text", "n_words", "licenses.label"
    )
    assert sorted_tuples(labels_df.collect()) == sorted_tuples(
        (
            doc_id,
            text,
            len(tokenize(text)),
            ["mit"] if tokenize(text) == ["mit", "license"] else [],
        )
        for doc_id, text in rows
    )
