import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from segscore.llm.kernels import gru
from segscore.llm.language_id import LanguageModel
from segscore.llm.queries import predicted_languages
from segscore.sources.tables import local_table
from tests.llm.corpus import SYLLABLES, generate_text, create_texts_df, sorted_tuples

LABELLED_SCHEMA = "doc_id long, text string, lang string"


def generate_labelled_rows():
    rng = random.Random(0)
    return [
        (doc_id, generate_text(rng, rng.randint(5, 60), lang), lang)
        for doc_id, lang in enumerate([*SYLLABLES] * 60)
    ]


def test_backpropagation_matches_numerical_gradients():
    rng = np.random.default_rng(0)
    network = [
        gru.DirectionWeights(*(param.astype(float) for param in direction))
        for direction in gru.init_network(3, 4, rng)
    ]
    windows, classes = gru.byte_windows(pa.array(["abc" * 30, "ba", "cab" * 5]))

    def compute_loss():
        probs = gru.position_probabilities(network, windows)[
            :, classes, np.arange(len(classes))
        ]
        return -np.log(probs[windows.T != gru.PADDING]).mean()

    for weights, grads in zip(network, gru.gradients(network, windows, classes)):
        for param, grad in zip(weights, grads):
            delta = 1e-6 * rng.normal(size=param.shape)
            param += delta
            loss_plus = compute_loss()
            param -= 2 * delta
            loss_minus = compute_loss()
            param += delta
            assert (loss_plus - loss_minus) / 2 == pytest.approx(
                (grad * delta).sum(), rel=1e-4
            )


def test_padding_does_not_affect_short_text_probabilities():
    network, (windows, _) = gru.init_network(
        3, 4, np.random.default_rng(0)
    ), gru.byte_windows(pa.array(["short"]))
    unpadded = gru.position_probabilities(network, windows[:, :5])
    assert np.allclose(gru.position_probabilities(network, windows)[:5], unpadded)


def test_predicts_held_out_documents_without_label_leakage(spark, tmp_path):
    rows = generate_labelled_rows()
    held_out_ids = {
        doc_id for doc_id, _, _ in rows if zlib.crc32(str(doc_id).encode()) % 3 == 1
    }
    mislabelled_rows = [
        (doc_id, text, "xx" if doc_id in held_out_ids else lang)
        for doc_id, text, lang in rows
    ]
    local_table(spark, mislabelled_rows, LABELLED_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    predictions = predicted_languages(spark, str(tmp_path)).collect()
    expected = [(doc_id, doc_id in held_out_ids, lang) for doc_id, _, lang in rows]
    assert sorted(row[:3] for row in predictions) == expected
    assert all(0.5 < row.score <= 1 for row in predictions)


def test_predict_handles_edge_case_rows_and_scores_long_text_in_full(spark):
    rng = random.Random(1)
    model = LanguageModel.fit(
        local_table(
            spark,
            [*generate_labelled_rows(), (None, None, "xx"), (1, "text", None)],
            LABELLED_SCHEMA,
        )
    )
    assert model.languages == sorted(SYLLABLES)

    bilingual_text = f"{generate_text(rng, 20_000)} {generate_text(rng, 50_000, 'de')}"
    rows = [
        (None, None),
        (1, ""),
        (2, "12 !? 😀"),
        (3, "стно кора"),
        (3, "стно кора"),
        (4, bilingual_text),
    ]
    docs = create_texts_df(spark, rows).withColumns(
        {"score": F.lit("own"), "_shares": F.lit("own")}
    )
    predictions = model.predict(docs).orderBy("doc_id").collect()
    assert [row.lang_pred for row in predictions] == [
        "und",
        "und",
        "und",
        "ru",
        "ru",
        "de",
    ]
    assert (
        predictions[0].score,
        predictions[0].lang_scores,
        predictions[0]["_shares"],
    ) == (0, None, "own")
    assert 0.2 < predictions[-1].lang_scores["en"] < 0.35
    assert model.predict(docs.limit(0)).collect() == []


def test_model_fitted_without_labels_predicts_undetermined(spark):
    model = LanguageModel.fit(local_table(spark, [], LABELLED_SCHEMA))
    assert sorted_tuples(
        model.predict(create_texts_df(spark, [(1, "words")])).collect()
    ) == [(1, "words", "und", 0, None)]


def test_loads_latest_saved_model_with_same_predictions(spark, tmp_path):
    LanguageModel([], None).save(spark, str(tmp_path))
    assert LanguageModel.load(spark, str(tmp_path)) == LanguageModel([], None)

    docs = local_table(spark, generate_labelled_rows(), LABELLED_SCHEMA)
    model = LanguageModel.fit(docs, n_updates=20)
    model.save(spark, str(tmp_path))
    assert (
        LanguageModel.load(spark, str(tmp_path)).predict(docs).collect()
        == model.predict(docs).collect()
    )


def test_reloaded_model_keeps_same_documents(spark, tmp_path):
    model = LanguageModel.fit(
        local_table(spark, generate_labelled_rows(), LABELLED_SCHEMA),
        n_updates=20,
        with_spelling=True,
    )
    model.save(spark, str(tmp_path))
    # The gibberish is synthetic.
    docs = create_texts_df(
        spark,
        enumerate([None, "", "a1", "xqzj wvkp", generate_text(random.Random(1), 20)]),
    )
    for fitted_model in (model, LanguageModel.load(spark, str(tmp_path))):
        assert [
            row.doc_id for row in fitted_model.keep_known(docs, 0, 0.5).collect()
        ] == [4]
