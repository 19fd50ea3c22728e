"""Score how closely a text's spelling matches the languages in a training sample.

A classifier's probabilities sum to 1 even for gibberish, so they cannot detect out-of-distribution text.
The *familiarity* score can: it is the fraction of a text's byte trigrams that are known and have known neighbours.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from segscore.llm.kernels.ragged import (
    offsets_from_counts,
    flat_bytes,
    parent_row_indices,
)

N_TRIGRAMS = 2**24
SPACE = ord(" ")
# Numbers, addresses and keys are not language-specific.
NON_WORD_PATTERN = r"[!-~]*[0-9@][!-~]*"
LETTER_OR_SPACE = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else SPACE for byte in range(256)],
    np.uint8,
)
# Minimum per-language document frequency of a known trigram, so mislabelled gibberish stays out of the vocabulary.
MIN_EXAMPLES, MIN_EXAMPLE_SHARE = 2, 0.005


class TrigramModel(NamedTuple):
    """The trigram vocabulary and, in ``usual``, the median leave-one-out familiarity of each language."""

    trigrams: np.ndarray
    usual: np.ndarray


def fit_trigram_model(texts: pa.Array, labels: np.ndarray) -> TrigramModel:
    """Collect each class's frequent trigrams and compute its median leave-one-out familiarity."""
    trigrams, offsets = _trigrams(texts)
    text_idx = parent_row_indices(np.diff(offsets))
    class_counts = np.zeros(N_TRIGRAMS, np.uint16)
    at_min_count = np.zeros(len(trigrams), bool)
    for label, n_examples in enumerate(np.bincount(labels)):
        in_class = labels[text_idx] == label
        vocab, counts = np.unique_counts(
            np.unique(text_idx[in_class] * N_TRIGRAMS + trigrams[in_class]) % N_TRIGRAMS
        )
        min_count = max(MIN_EXAMPLES, int(MIN_EXAMPLE_SHARE * n_examples))
        class_counts[vocab[counts >= min_count]] += 1
        at_min_count[in_class] = np.isin(trigrams[in_class], vocab[counts == min_count])
    held_out_scores = _trigram_coverage(class_counts[trigrams] > at_min_count, offsets)
    median_scores = [
        np.median(held_out_scores[labels == label]) for label in range(labels.max() + 1)
    ]
    return TrigramModel(np.flatnonzero(class_counts), np.array(median_scores))


def familiarity(model: TrigramModel, texts: pa.Array) -> np.ndarray:
    """Return the trigram coverage of each full text, from 0 to 1. Texts with no words score 0."""
    bitmap = np.zeros(N_TRIGRAMS // 8, np.uint8)
    np.bitwise_or.at(
        bitmap, model.trigrams >> 3, (1 << (model.trigrams & 7)).astype(np.uint8)
    )
    trigrams, offsets = _trigrams(texts)
    return _trigram_coverage(
        (bitmap[trigrams >> 3] >> (trigrams.astype(np.uint8) & 7) & 1).view(bool),
        offsets,
    )


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the trigrams and offsets of the texts' lower-cased words, with one space around each word."""
    words = pc.replace_substring_regex(
        pc.utf8_lower(texts.cast(pa.string()).fill_null("")), NON_WORD_PATTERN, " "
    )
    data, offsets = flat_bytes(pc.binary_join_element_wise("", words, "", " "))
    data = LETTER_OR_SPACE[data]
    keep_mask = (data != SPACE) | (np.roll(data, 1) != SPACE)
    # A text's trailing space is also the next text's leading space, so one extra trigram spans each boundary.
    n_bytes = np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int32)
    data = np.pad(data[keep_mask], 1, constant_values=SPACE).astype(np.int32)
    trigrams = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
    return np.delete(
        trigrams, np.cumsum(n_bytes)[n_bytes > 0] - 1
    ), offsets_from_counts(np.maximum(n_bytes - 1, 0))


def _trigram_coverage(is_known: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    lengths = np.diff(offsets)
    starts = offsets[:-1][lengths > 0]
    prev_known = np.roll(is_known, 1)
    next_known = np.roll(is_known, -1)
    prev_known[starts] = next_known[starts - 1] = True
    coverage = np.zeros(len(lengths))
    coverage[lengths > 0] = (
        np.add.reduceat(prev_known & is_known & next_known, starts, dtype=np.int32)
        / lengths[lengths > 0]
    )
    return coverage
