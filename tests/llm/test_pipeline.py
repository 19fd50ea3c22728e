import random
import string

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from segscore.llm.frames import resolve_tokenizer_path
from segscore.llm.queries import BYTE_TOKENIZER
from segscore.sources.output import Output, materialize_to_parquet
from segscore.sources.tables import local_table
from tests.llm.corpus import DOCUMENTS_SCHEMA, SYLLABLES, generate_text
from tests.stopping import stop_after


def test_each_stage_processes_output_of_previous_stage(spark, tmp_path):
    rng = random.Random(0)
    languages = dict(enumerate([*SYLLABLES] * 15))
    clean = {
        doc_id: generate_text(rng, 120, lang) for doc_id, lang in languages.items()
    }
    unique_line = generate_text(rng, 40)
    # The email address is synthetic.
    dirty = {
        50: None,
        51: "12 34",
        52: clean[0],
        53: f"{clean[3]} again",
        54: f"{clean[6]}\n{unique_line} jo@a.test",
    }
    rows = [
        (doc_id, text, languages.get(doc_id), None, None)
        for doc_id, text in (clean | dirty).items()
    ]
    docs = local_table(spark, [*rows, rows[1]], DOCUMENTS_SCHEMA)
    docs = docs.withColumns(
        dict.fromkeys(["score", "row", "n_dropped", "pii"], F.lit("own"))
    )

    *cleaning_stages, (_, packing_stage) = corpus_pipeline.STAGES
    columns, dirty_ids_by_stage = docs.columns, []
    for _, stage in cleaning_stages:
        docs = materialize_to_parquet(stage(spark, docs, str(tmp_path)))
        assert docs.columns == columns
        dirty_ids_by_stage.append(
            sorted(row.doc_id for row in docs.filter("doc_id >= 50").collect())
        )
    assert dirty_ids_by_stage == [[52, 53, 54], [53, 54], [54], [54]]

    expected = clean | {54: f"{unique_line} [EMAIL]"}
    assert sorted(map(tuple, docs.collect())) == [
        (doc_id, text, languages.get(doc_id), None, len(text), *["own"] * 4)
        for doc_id, text in expected.items()
    ]
    pieces = (
        packing_stage(spark, docs, str(tmp_path))
        .filter("doc_id = 54")
        .orderBy("start")
        .collect()
    )
    *ids, eos_id = np.frombuffer(
        b"".join(piece.ids for piece in pieces), "<u4"
    ).tolist()
    assert (
        Tokenizer.from_file(resolve_tokenizer_path(BYTE_TOKENIZER)).decode(ids),
        eos_id,
    ) == (expected[54], 0)


@pytest.mark.parametrize("languages", [["en"], ["en", "de"]])
def test_drops_gibberish_and_unknown_languages_with_few_training_languages(
    spark, tmp_path, languages
):
    rng = random.Random(0)
    valid = [
        (generate_text(rng, rng.randint(10, 80), lang), lang) for lang in languages * 80
    ]
    # The key, gibberish and foreign words are synthetic.
    valid.append((f"{generate_text(rng, 8)} {'0a1b' * 20}", None))
    valid.append((" ".join(generate_text(rng, 50, lang) for lang in languages), None))
    invalid = [
        ("".join(rng.choices(string.ascii_lowercase + "    ", k=400)), "en"),
        (rng.randbytes(200).hex(), None),
        (generate_text(rng, 60, "ru"), None),
        (
            " ".join(
                "".join(rng.choices("ka la mi nen ssa tu on en".split(), k=3))
                for _ in range(60)
            ),
            None,
        ),
    ]
    rows = [
        (doc_id, text, lang, None, None)
        for doc_id, (text, lang) in enumerate(valid + invalid)
    ]
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, local_table(spark, rows, DOCUMENTS_SCHEMA), str(tmp_path)
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(
        range(len(valid))
    )


def test_empty_input_produces_empty_output(spark, tmp_path):
    local_table(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    published = corpus_pipeline.publish(spark, str(tmp_path), f"{tmp_path}/out")
    assert (
        published.read("pieces").collect()
        == published.read("sequences").collect()
        == []
    )


def test_interrupted_run_resumes_after_last_completed_stage(spark, tmp_path):
    texts = ["the first of two texts", "the first of two texts", "another", "123"]
    rows = [(doc_id, text, None, "web", len(text)) for doc_id, text in enumerate(texts)]
    local_table(spark, rows, DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    output = Output(spark, f"{tmp_path}/out")
    with stop_after("corpus_pipeline.drop_repeated_lines"):
        corpus_pipeline.publish(spark, str(tmp_path), output.path)
    assert output.child("line_dedup").latest() is None

    published = corpus_pipeline.publish(spark, str(tmp_path), output.path)
    assert len(list(output.child("language_id").versions())) == 1
    assert sorted(published.read("funnel").collect()) == [
        (0, "input", 4, 54),
        (1, "language_id", 3, 51),
        (2, "line_dedup", 2, 29),
        (3, "jaccard_join", 2, 29),
        (4, "pii", 2, 29),
    ]
    assert {piece.doc_id for piece in published.read("pieces").collect()} == {0, 2}
