import random
import re
from collections import Counter
from fractions import Fraction
from itertools import batched, combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from segscore.llm.components import connected_components
from segscore.llm.jaccard_join import JaccardJoin
from segscore.llm.kernels.parity import shingle_sets, unshared_blocks
from tests.llm.corpus import TO_LOWER, generate_text, create_texts_df, sorted_tuples


def get_shingles(text, width):
    words = re.findall(r"[^ \t-\r]+", (text or "").translate(TO_LOWER))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    } - {()}


def brute_force_clusters(texts, width, threshold):
    sets, roots = [get_shingles(text, width) for text in texts], list(range(len(texts)))
    for i, j in combinations(range(len(sets)), 2):
        if sets[i] and len(sets[i] & sets[j]) >= Fraction(str(threshold)) * len(
            sets[i] | sets[j]
        ):
            min_root, max_root = sorted([roots[i], roots[j]])
            roots = [min_root if root == max_root else root for root in roots]
    return zip(range(len(sets)), map(len, sets), roots)


def generate_near_duplicates(rng):
    """Generate chains and clusters of near-duplicates above and below the thresholds, plus texts sharing a passage."""
    texts = [None, "", " \n", "", "One", "one\t", "one two"]
    passage = generate_text(rng, 150)
    for n_words in (4, 11, 22, 33, 64, 70, 130, 260):
        variants = [generate_text(rng, n_words).split()]
        for _ in range(30):
            words = list(rng.choice(variants))
            for _ in range(rng.randint(0, 1 + n_words // 50)):
                pos = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
                words[pos : pos + rng.randint(0, 2)] = generate_text(
                    rng, rng.randint(0, 2)
                ).split()
            variants.append(words)
        texts += map(" ".join, variants)
    texts += [f"{generate_text(rng, rng.randint(5, 30))} {passage}" for _ in range(60)]
    rng.shuffle(texts)
    return texts


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("aAbÉé\x00\x1c\xa0 \n\v", max_size=40), max_size=5),
    st.integers(1, 5),
)
def test_hashing_preserves_shingle_set_and_intersection_sizes(texts, width):
    hashes, offsets = shingle_sets(pa.array(texts, pa.string()), width)
    hashed = [set(chunk.tolist()) for chunk in np.split(hashes, offsets[1:-1])][
        : len(texts)
    ]
    unhashed = [get_shingles(text, width) for text in texts]
    assert np.diff(offsets).tolist() == [*map(len, unhashed)]
    assert [len(a & b) for a, b in combinations(hashed, 2)] == [
        len(a & b) for a, b in combinations(unhashed, 2)
    ]


@settings(deadline=None)
@given(st.lists(st.integers(0, 9)), st.integers(1, 4))
def test_unshared_blocks_are_independent_of_batch_boundaries(signatures, batch_size):
    batches = [
        pa.record_batch({"signature": chunk, "doc_id": chunk})
        for chunk in batched(sorted(signatures), batch_size)
    ]
    actual = [
        doc_id
        for batch in unshared_blocks(iter(batches))
        for doc_id in batch["doc_id"].to_pylist()
    ]
    assert actual == sorted(
        signature for signature in signatures if signatures.count(signature) == 1
    )


@pytest.mark.parametrize(
    "join",
    [JaccardJoin(3, 0.9), JaccardJoin(5, 0.8, 4096), JaccardJoin(1, 0.3, 8192)],
    ids=repr,
)
def test_components_match_brute_force(spark, join):
    texts = generate_near_duplicates(random.Random(join.shingle_words))
    actual = join.components(create_texts_df(spark, enumerate(texts))).collect()
    assert sorted_tuples(actual) == sorted_tuples(
        brute_force_clusters(texts, join.shingle_words, join.threshold)
    )


@pytest.mark.parametrize(
    "join", [JaccardJoin(3, 0.9), JaccardJoin(5, 0.8, 8192)], ids=repr
)
def test_links_match_brute_force(spark, join):
    texts = generate_near_duplicates(random.Random(join.shingle_words))
    sets = [get_shingles(text, join.shingle_words) for text in texts]
    class_ids = [
        sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(sets)
    ]
    similarities = {
        (i, j): len(a & b) / len(a | b)
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if a and len(a & b) >= Fraction(str(join.threshold)) * len(a | b)
    }
    n_links = Counter(doc_id for pair in similarities for doc_id in pair)
    pairs = {
        (*sorted(class_ids[doc_id] for doc_id in pair), score)
        for pair, score in similarities.items()
        if score < 1
    }

    links = join.links(create_texts_df(spark, enumerate(texts)))
    assert sorted_tuples(links.pairs().collect()) == sorted_tuples(pairs)
    assert sorted(links.per_document().collect()) == [
        (i, class_id, n_links[i]) for i, class_id in enumerate(class_ids)
    ]


def test_links_handle_edge_case_rows(spark, nothing_is_small):
    rows = [
        (None, "a b c"),
        (1, "a b c"),
        (1, "a b c"),
        (2, "A b c"),
        (2, "a b c d"),
        (3, None),
        (4, ""),
    ]
    docs = create_texts_df(spark, rows).withColumns(
        dict.fromkeys(["digest", "part"], F.lit("own"))
    )
    links = JaccardJoin(1, 0.75).links(docs)
    assert links.pairs().collect() == [(1, 2, 0.75)]
    assert sorted(links.per_document().collect()) == [
        (1, 1, 3),
        (1, 1, 3),
        (2, 1, 3),
        (2, 2, 3),
        (3, 3, 0),
        (4, 4, 0),
    ]
    assert JaccardJoin().links(docs.limit(0)).per_document().collect() == []


def test_keeps_one_row_per_component(spark, nothing_is_small):
    long_text = generate_text(random.Random(0), 100_000)
    expected = [
        (None, "a b c"),
        (1, long_text),
        (3, None),
        (4, None),
        (5, "a b c"),
        (7, "x"),
    ]
    rows = [
        *expected,
        (2, long_text + " more"),
        (5, "a b c"),
        (6, "A B C"),
        (6, "p q r"),
        (8, "p q r"),
    ]
    docs = create_texts_df(spark, rows).withColumns(
        dict.fromkeys(["row", "component_id", "_keeps_one_row"], F.lit("own"))
    )
    deduped_df = JaccardJoin().keep_one_per_component(docs)
    assert deduped_df.columns == docs.columns
    assert sorted_tuples(deduped_df.collect()) == sorted_tuples(
        (*row, "own", "own", "own") for row in expected
    )
    assert JaccardJoin().keep_one_per_component(docs.limit(0)).collect() == []


def test_long_shuffled_chain_forms_one_component(spark):
    nodes = random.Random(0).sample(range(100), 100)
    edges = [sorted(pair, reverse=True) for pair in zip(nodes, nodes[1:])]
    edges_df = spark.createDataFrame(edges, "node long, root long")
    assert sorted(connected_components(edges_df).collect()) == [
        (node, 0) for node in range(1, 100)
    ]
