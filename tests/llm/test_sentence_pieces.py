import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from segscore.llm.frames import resolve_tokenizer_path
from segscore.llm.kernels import word_cache
from segscore.llm.kernels.viterbi import PieceTable
from segscore.llm.queries import PIECE_MODEL
from segscore.llm.sentence_pieces import PieceCodec
from segscore.sources.tables import local_table
from tests.llm.corpus import generate_text, create_texts_df


@pytest.fixture(scope="module")
def codec():
    return PieceCodec.load(resolve_tokenizer_path(PIECE_MODEL))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=resolve_tokenizer_path(PIECE_MODEL))


def test_encode_matches_sentencepiece_when_cache_overflows(codec, library, monkeypatch):
    monkeypatch.setattr(word_cache, "MAX_CACHED_BYTES", 40_000)
    rng = random.Random(0)
    cache = codec.table.new_cache()
    fragments = [
        *"aeinst    \n\t.,-=*é漢😀𝔘▁\x00",
        "<s>",
        "<0x41>",
        "----",
        " " * 9,
        "a" * 40,
        "tion",
    ]
    for _ in range(5):
        texts = [
            "".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(600)
        ]
        assert codec.table.encode(pa.array(texts), cache).to_pylist() == library.encode(
            texts
        )


@settings(deadline=None)
@given(
    texts=st.lists(
        st.none() | st.text(st.characters(codec="utf-8", exclude_characters="▁")),
        max_size=4,
    )
)
def test_encode_decode_round_trip(codec, texts):
    ids = codec.table.encode(pa.array(texts, pa.string()), codec.table.new_cache())
    assert codec.table.decode(ids).to_pylist() == texts


def test_unigram_model_selects_most_likely_segmentation():
    rng = random.Random(0)
    pieces = sorted(
        {
            " ",
            "a",
            "b",
            " a",
            *("".join(rng.choices("ab", k=rng.randint(2, 5))) for _ in range(25)),
        }
    )
    scores = {piece: -rng.uniform(1, 9) for piece in pieces}
    surfaces = [*(bytes([byte]) for byte in range(256)), b"?", *map(str.encode, pieces)]
    table = PieceTable(
        surfaces, dict(enumerate(scores.values(), 257)), range(256), 256, is_bpe=False
    )

    def compute_best_score(text):
        return max(
            (
                scores[p] + compute_best_score(text[len(p) :])
                for p in pieces
                if text.startswith(p)
            ),
            default=0,
        )

    texts = ["".join(rng.choices("aaabbb ", k=12)) for _ in range(100)]
    for text, ids in zip(
        texts, table.encode(pa.array(texts), table.new_cache()).to_pylist()
    ):
        segmentation = [pieces[piece_id - 257] for piece_id in ids]
        assert "".join(segmentation) == f" {text}"
        assert sum(map(scores.get, segmentation)) == pytest.approx(
            compute_best_score(f" {text}")
        )


def test_codec_handles_edge_case_rows(spark, codec, library):
    long_text = generate_text(random.Random(0), 60_000, "ru") + "a" * 100_000
    rows = [
        (None, None),
        (1, ""),
        (2, " two  "),
        (2, " two  "),
        (3, "a▁b"),
        (4, long_text),
    ]
    docs_df = create_texts_df(spark, rows).withColumns(
        {"ids": F.lit("own"), "_encoded": F.lit("own"), "given": F.col("text")}
    )
    decoded_rows = codec.decode(codec.encode(docs_df, verify=True)).collect()
    assert len(decoded_rows) == len(rows)
    for row in decoded_rows:
        assert row.ids == (None if row.given is None else library.encode(row.given))
        assert row.round_trip == (row.text == row.given) == (row.doc_id != 3)
        assert row["_encoded"] == "own"
    assert codec.decode(codec.encode(docs_df.limit(0))).collect() == []


def test_decode_matches_sentencepiece_for_special_and_invalid_ids(
    spark, codec, library
):
    ids = [1, 264, 0, 2, 3 + 0xE2, 3 + 0x82, 264]
    decoded_df = codec.decode(
        local_table(spark, [(ids,), ([264, None, -1, 10**6],)], "ids array<int>")
    )
    assert [row.text for row in decoded_df.collect()] == [
        library.decode(ids),
        library.decode([264, 0, 0, 0]),
    ]
