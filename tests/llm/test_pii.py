"""Tests for PII detection and redaction. All addresses, numbers and keys are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from segscore.llm.pii.boosting import BoostedTrees, Calibration
from segscore.llm.pii.detector import PiiDetector
from segscore.llm.pii.examples import generate_synthetic_examples
from segscore.llm.queries import personal_data
from segscore.sources.tables import local_table
from tests.llm.corpus import (
    physical_plan,
    generate_text,
    create_texts_df,
    sorted_tuples,
)


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


STRICT_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 16 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def find_strict_spans(text):
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, (pattern, is_valid) in STRICT_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def detector(spark):
    return PiiDetector.standard(spark)


def test_strict_spans_match_reference_rules(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        *"0123456789.. -+@_(é😀\n",
        "a@b.c",
        "255",
        "256",
        "0007",
        "1.2.3.4",
        "4111 1111 1111 1111",
        "+49 30 12345",
    ]
    texts = [
        None,
        "",
        "a@b.c_d@e.f",
        "a@b@c.d",
        *("".join(rng.choices(fragments, k=25)) for _ in range(400)),
    ]
    create_texts_df(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = personal_data(spark, str(tmp_path)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        expected = find_strict_spans(texts[row.doc_id])
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert [span for span in row.spans.split(",") if span in expected] == expected
        for kind in STRICT_RULES:
            assert row[f"n_{kind}"] == sum(span.startswith(kind) for span in expected)
    assert all(sum(row[f"n_{kind}"] for row in rows) > 20 for kind in STRICT_RULES)


def test_redacts_non_strict_matches_by_format_and_context(spark, detector):
    redactions = {
        "Ring (415) 555-0132 today.": "Ring [PHONE] today.",
        "Mail jo [at] example [dot] org now": "Mail [EMAIL] now",
        'so token = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b" it': 'so token = "[SECRET]" it',
        "😀 4111111111111111 4111111111111112!": "😀 [CARD] [CARD]!",
        "SSN 078-05-1120, IBAN DE89 3704 0044 0532 0130 00.": "SSN [NATIONAL_ID], IBAN [IBAN].",
        "via 2001:db8::8a2e:370:7334 and 00:1b:44:11:3a:b7": "via [IP] and [MAC]",
        "﻿+1 (415) 555-0132﻿ x.1.2.3.4@example.com": "﻿[PHONE]﻿ [EMAIL]",
    }
    non_pii_texts = [
        "On 2021-03-14 at 10:15:30 about 1 250 000 people came.",
        "Fixed in commit 9f86d081884c7d659a2feaa0c55ad015a3bf4f1b.",
        "Your order number 4111111111111112 has shipped, under CC BY-NC 4.0.",
        generate_text(random.Random(1), 500),
    ]
    expected = redactions | {text: text for text in non_pii_texts}
    redacted_df = detector.redact(create_texts_df(spark, enumerate(expected))).orderBy(
        "doc_id"
    )
    assert [row.text for row in redacted_df.collect()] == list(expected.values())


def test_detector_generalizes_to_held_out_examples(spark, detector):
    rows = detector.find(generate_synthetic_examples(spark, 1500, seed=7)).collect()
    is_true_positive = [
        any(tuple(span[:3]) == tuple(row.spans[0]) for span in row.pii)
        for row in rows
        if row.spans
    ]
    is_true_negative = [
        all(span.is_strict for span in row.pii) for row in rows if not row.spans
    ]
    assert np.mean(is_true_positive) > 0.95
    assert np.mean(is_true_negative) > 0.95


def test_handles_edge_case_rows_and_column_name_collisions(spark, detector):
    long_runs = "7" * 300_000 + " " + "a" * 300_000 + "@ " + "1 " * 3000 + "x"
    rows = [
        (None, None),
        (1, ""),
        (2, "a@b.co"),
        (2, "a@b.co"),
        (3, "é a@b.co," * 20_000),
        (4, long_runs + " 1.2.3.4"),
    ]
    docs = create_texts_df(spark, rows).withColumns(
        {name: F.lit("own") for name in ("pii", "c", "value", "whole", "s")}
    )
    redacted_df = detector.redact(docs)
    assert redacted_df.columns == docs.columns
    by_id = {row.doc_id: row for row in redacted_df.collect()}
    assert [by_id[doc_id].text for doc_id in (None, 1, 2, 3)] == [
        None,
        "",
        "[EMAIL]",
        "é [EMAIL]," * 20_000,
    ]
    assert by_id[4].text.endswith("x [IP]") and by_id[4].value == "own"
    assert redacted_df.count() == len(rows)
    assert detector.redact(docs.limit(0)).collect() == []


def test_redaction_plan_has_no_python_udf_or_shuffle(spark, detector, small_dir):
    plan = physical_plan(
        detector.redact(spark.read.parquet(f"{small_dir}/documents.parquet"))
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)


def test_trees_learn_feature_interaction_and_sql_margins_match(spark):
    features = np.random.default_rng(0).integers(0, 10, (2000, 3))
    labels = (features[:, 0] > 2) ^ (features[:, 1] > 6)
    trees = BoostedTrees.fit(features[:1500], labels[:1500])
    margins = trees.margins(features[1500:])
    assert ((margins > 0) == labels[1500:]).all()
    df = local_table(
        spark, enumerate(features[1500:].tolist()), "row_no int, f array<int>"
    )
    assert sorted_tuples(
        df.selectExpr("row_no", trees.sql("f")).collect()
    ) == sorted_tuples(enumerate(margins.tolist()))


def test_calibration_recovers_true_logistic_parameters():
    rng = np.random.default_rng(0)
    margins = rng.normal(0, 4, 20_000)
    labels = rng.random(len(margins)) < 1 / (1 + np.exp(1 - margins / 2))
    assert Calibration.fit(margins, labels) == pytest.approx((0.5, -1), abs=0.06)


def test_detector_save_load_round_trip(spark, detector, tmp_path, monkeypatch):
    with pytest.raises(FileNotFoundError):
        PiiDetector.load(spark, str(tmp_path))
    detector.save(spark, str(tmp_path))
    loaded = PiiDetector.load(spark, str(tmp_path))
    assert loaded == detector
    assert loaded.trees.sql("features") == detector.trees.sql("features")

    monkeypatch.setattr(
        "segscore.llm.pii.detector.FEATURES", {"length": "length(c.value)"}
    )
    with pytest.raises(ValueError, match="other features"):
        PiiDetector.load(spark, str(tmp_path))
