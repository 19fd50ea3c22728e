import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from segscore.llm.frames import resolve_tokenizer_path
from segscore.llm.kernels.round_robin import (
    CREDIT_PER_PACKET,
    Schedule,
    allocate_quanta,
)
from segscore.llm.kernels.token_ids import TextEncoder
from segscore.llm.packing import assemble_sequences, pack_documents
from segscore.llm.queries import BYTE_TOKENIZER
from segscore.sources.tables import local_table
from tests.llm.corpus import generate_text, sorted_tuples

SOURCE_DOCUMENTS_SCHEMA = "doc_id long, source string, text string"


def simulate_deficit_round_robin(token_counts, weights, round_tokens, packet_tokens):
    """Return the queue index of each token emitted by a sequential deficit round-robin scheduler."""
    remaining = list(token_counts)
    deficits = [0] * len(token_counts)
    stream = []
    while any(remaining):
        quanta = allocate_quanta(
            np.array(weights) * (np.array(remaining) > 0), round_tokens / packet_tokens
        )
        for queue, quantum in enumerate(quanta):
            deficits[queue] += quantum
            while remaining[queue] and deficits[queue] >= CREDIT_PER_PACKET:
                n_sent = min(packet_tokens, remaining[queue])
                stream += [queue] * n_sent
                remaining[queue], deficits[queue] = (
                    remaining[queue] - n_sent,
                    deficits[queue] - CREDIT_PER_PACKET,
                )
    return stream


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 300), st.floats(0.01, 5)), max_size=5),
    st.sampled_from([1, 4, 7]),
)
def test_schedule_matches_sequential_deficit_round_robin(queues, packet_tokens):
    token_counts, weights = zip((50, 1.0), *queues)
    schedule = Schedule.plan(token_counts, weights, 32, packet_tokens)
    stream = np.full(sum(token_counts), -1)
    for queue, n_tokens in enumerate(token_counts):
        for start in range(0, n_tokens, 23):
            pieces = schedule.cut(
                *np.array([[queue], [start], [min(23, n_tokens - start)]]), 32
            )
            for offset, length in zip(pieces.place, pieces.length):
                assert offset // 32 == (offset + length - 1) // 32
                stream[offset : offset + length] = queue
    assert stream.tolist() == simulate_deficit_round_robin(
        token_counts, weights, 32, packet_tokens
    )


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, "word_bpe_49k.json"])
def test_encoded_ids_match_reference_tokenizer(name):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    rng = random.Random(0)
    fragments = [
        *"aeT19    \n\n\t.,'-é漢😀\xa0 \x00\x1c",
        "'s",
        "<|endoftext|>",
        "the",
        "   ",
    ]
    texts = [
        "",
        *("".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(3000)),
    ]
    encoder = TextEncoder(tokenizer.to_str())
    for batch in (texts[:1000], texts[1000:], [""]):
        actual = [
            np.frombuffer(ids, encoder.id_type).tolist()
            for ids in encoder.encode(pa.array(batch)).to_pylist()
        ]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in batch
        ]


def test_packs_every_token_exactly_once_into_full_sequences(spark):
    rng = random.Random(0)
    path = resolve_tokenizer_path(BYTE_TOKENIZER)
    rows = [
        (doc_id, f"source{doc_id % 80}", generate_text(rng, rng.randint(1, 200), "de"))
        for doc_id in range(120)
    ]
    rows += [
        (200, None, None),
        (201, "source1", ""),
        (None, "source2", "no id"),
        (202, None, generate_text(rng, 30_000)),
    ]
    rows.append(rows[0])
    docs = local_table(spark, rows, SOURCE_DOCUMENTS_SCHEMA).withColumns(
        {"ids": F.lit(1), "queue": F.lit("own")}
    )
    pieces_df = pack_documents(docs.repartition(5), path)
    pieces = pieces_df.collect()

    tokenizer = Tokenizer.from_file(path)
    assert Counter(
        (piece.doc_id, position, token_id)
        for piece in pieces
        for position, token_id in enumerate(
            np.frombuffer(piece.ids, "<u4").tolist(), piece.start
        )
    ) == Counter(
        (doc_id, position, token_id)
        for doc_id, _, text in rows
        for position, token_id in enumerate(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        )
    )
    buffers = defaultdict(bytes)
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert (4 * piece.offset, 4 * piece.length) == (
            len(buffers[piece.sequence_id]),
            len(piece.ids),
        )
        buffers[piece.sequence_id] += piece.ids
    assert list(buffers) == list(range(len(buffers)))
    assert {len(ids) for ids in list(buffers.values())[:-1]} == {4096}
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(pieces_df).collect()
    }
    assert sequences == {
        sequence_id: ids.ljust(4096, b"\0") for sequence_id, ids in buffers.items()
    }
    assert sorted_tuples(pack_documents(docs, path).collect()) == sorted_tuples(pieces)


def test_each_sequence_matches_target_mixture(spark, nothing_is_small):
    rng = random.Random(0)
    weights = {"books": 5, "code": 3}
    rows = [
        (doc_id, ("books", "code", "web")[doc_id % 3], generate_text(rng, 150))
        for doc_id in range(150)
    ]
    docs = local_table(spark, rows, SOURCE_DOCUMENTS_SCHEMA).repartition(4)
    pieces_df = pack_documents(
        docs,
        resolve_tokenizer_path(BYTE_TOKENIZER),
        weights,
        other_weight=2,
        packet_tokens=1,
    )
    mixture_df = (
        pieces_df.filter("sequence_id < 20")
        .groupBy("sequence_id")
        .pivot("source")
        .sum("length")
        .drop("sequence_id")
    )
    token_counts = np.array(mixture_df.collect())
    targets = np.array([0.5, 0.3, 0.2]) * 1024
    assert np.abs(token_counts - targets).max() < 2
    assert np.abs(token_counts.sum(axis=0) - 20 * targets).max() < 2


def test_handles_empty_input_and_null_source(spark):
    path = resolve_tokenizer_path(BYTE_TOKENIZER)
    assert (
        assemble_sequences(
            pack_documents(local_table(spark, [], SOURCE_DOCUMENTS_SCHEMA), path)
        ).collect()
        == []
    )
    [piece] = pack_documents(
        local_table(spark, [(None, None, None)], SOURCE_DOCUMENTS_SCHEMA), path
    ).collect()
    assert tuple(piece) == (None, None, 0, 1, 1, 0, 0, bytes(4))


@pytest.mark.parametrize(
    "sizes", [[200] * 400, [20_000] + [600] * 70 + [12] * 1500], ids=["equal", "skewed"]
)
def test_each_sequence_mixes_hundreds_of_sources_proportionally(spark, sizes):
    rng = random.Random(0)
    rows = [
        (doc_id, f"source{doc_id}", generate_text(rng, n_words))
        for doc_id, n_words in enumerate(sizes)
    ]
    rows.append((len(rows), None, generate_text(rng, 200)))
    pieces_df = pack_documents(
        local_table(spark, rows, SOURCE_DOCUMENTS_SCHEMA).repartition(4),
        resolve_tokenizer_path(BYTE_TOKENIZER),
    )
    sequence_ids, source_ids, lengths = np.array(
        pieces_df.select("sequence_id", "doc_id", "length").collect()
    ).T
    token_counts = np.zeros((sequence_ids.max() + 1, len(rows)))
    np.add.at(token_counts, (sequence_ids, source_ids), lengths)
    assert set(token_counts.sum(axis=1)[:-1]) == {1024}

    errors = (
        token_counts
        - np.outer(token_counts.sum(axis=1), token_counts.sum(axis=0))
        / token_counts.sum()
    )
    max_sequence_error = np.abs(errors).max()
    max_cumulative_error = np.abs(errors.cumsum(axis=0)).max()
    assert max(max_sequence_error, max_cumulative_error) < 2 * 16
