"""Shingle sets, parity sketches, and Jaccard comparison within a bounded tile of sets.

A sketch XORs each shingle into a bucket chosen by its hash. Shingles common to two sets cancel out, and every
other shingle affects one bucket, so the number of differing buckets is a lower bound on the symmetric difference.
"""

import hashlib
from collections.abc import Iterator, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from segscore.llm.kernels.ragged import (
    offsets_from_counts,
    flat_bytes,
    concat_ranges,
    parent_row_indices,
)

ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
BITS_PER_DIFFERENCE = 32


class SketchBlocks(NamedTuple):
    """Block signatures per set and size band. ``budget`` is the maximum number of blocks a match can differ in."""

    set_no: np.ndarray
    band: np.ndarray
    budget: np.ndarray
    signatures: np.ndarray
    edges: np.ndarray


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser in place."""
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    values ^= values >> np.uint64(31)
    return values


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every word, computed eight bytes at a time, and the word count of each text."""
    data, offsets = flat_bytes(pc.ascii_lower(texts))
    data = np.insert(data, np.append(offsets, [len(data)] * 8), ord(" "))
    is_space = (data == ord(" ")) | (data - np.uint8(ord("\t")) < 5)
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
    starts, ends = boundaries[::2], boundaries[1::2]

    n_lanes = (ends - starts + 7) >> 3
    word_idx = parent_row_indices(n_lanes)
    lane_offset = 8 * concat_ranges(0, n_lanes)
    lanes = np.ndarray(len(data) - 7, "<u8", data, strides=1)[
        starts[word_idx] + lane_offset
    ]
    bytes_left = ((ends - starts)[word_idx] - lane_offset).view(np.uint64)
    lanes <<= 64 - 8 * np.minimum(bytes_left, 8)
    hashes = np.add.reduceat(
        _splitmix64(_splitmix64(lanes) + bytes_left * ODD_MULTIPLIER),
        offsets_from_counts(n_lanes)[:-1],
    )
    return hashes, np.diff(np.searchsorted(starts, offsets + np.arange(len(offsets))))


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes. Texts under ``width`` words form one shingle."""
    word_hashes, n_words = _word_hashes(texts)
    n_slots = np.where(n_words > 0, np.maximum(n_words, width), 0)
    padded = np.insert(
        word_hashes, np.repeat(offsets_from_counts(n_words)[1:], n_slots - n_words), 0
    )
    rolling = np.zeros(max(len(padded) - width + 1, 0), np.uint64)
    for shift in range(width):
        rolling *= ODD_MULTIPLIER
        rolling += padded[shift : shift + len(rolling)]
    n_shingles = np.maximum(n_slots - width + 1, 0)
    hashes = _splitmix64(
        rolling[concat_ranges(offsets_from_counts(n_slots)[:-1], n_shingles)]
    )
    offsets = offsets_from_counts(n_shingles)

    for start, end in zip(offsets[:-1], offsets[1:]):
        hashes[start:end].sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[offsets] = True
    return hashes[is_first[:-1]], offsets_from_counts(is_first)[offsets]


def set_digests(hashes: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """Return a 16-byte digest of each set from ``shingle_sets``. Equal sets have equal digests."""
    return [
        hashlib.sha256(hashes[start:end]).digest()[:16]
        for start, end in zip(offsets, offsets[1:])
    ]


def _size_band(sizes: np.ndarray) -> np.ndarray:
    """Return the band of each size, where band b covers sizes 2 ** (b - 1) through 2 ** b - 1."""
    return np.frexp(sizes)[1].astype(np.int64)


def _max_symmetric_difference(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the largest symmetric difference that meets ``threshold`` with at most ``sizes`` shared shingles."""
    return sizes * (threshold.denominator - threshold.numerator) // threshold.numerator


def sketch_blocks(
    hashes: np.ndarray, offsets: np.ndarray, threshold: Fraction
) -> SketchBlocks:
    """Sketch each set for its own size band and for every lower band that could contain a match.

    A block is a bucket of 64 parity bits. A band has 25% more blocks than a matching pair can differ in, so by the
    pigeonhole principle matching sets share a block. A signature hashes a block's band, index and bits.
    """
    sizes = np.diff(offsets)
    lowest_band = _size_band(-(-sizes * threshold.numerator // threshold.denominator))
    n_bands = np.where(sizes > 0, _size_band(sizes) - lowest_band + 1, 0)
    set_idx = parent_row_indices(n_bands)
    band = concat_ranges(lowest_band, n_bands)
    size, max_size = sizes[set_idx], (1 << band) - 1
    n_blocks = (_max_symmetric_difference(max_size, threshold) + 1) * 5 // 4
    block_offsets = offsets_from_counts(n_blocks)

    # The high bits select the block, so the sorted hashes are already grouped by block.
    shingles = hashes[concat_ranges(offsets[set_idx], size)]
    block = (shingles >> np.uint64(32)).view(np.int64) * np.repeat(n_blocks, size) >> 32
    block_counts = np.bincount(
        block + np.repeat(block_offsets[:-1], size), minlength=block_offsets[-1]
    )
    prefix_xor = np.bitwise_xor.accumulate(np.append(np.uint64(0), shingles))[
        offsets_from_counts(block_counts)
    ]
    signatures = (
        prefix_xor[1:]
        ^ prefix_xor[:-1]
        ^ _splitmix64(concat_ranges(band << 32, n_blocks).view(np.uint64))
    )
    budget = _max_symmetric_difference(np.minimum(size, max_size), threshold)
    return SketchBlocks(set_idx, band, budget, signatures.view(np.int64), block_offsets)


def distinct_blocks(blocks: SketchBlocks, doc_ids: pa.Array) -> pa.RecordBatch:
    """Deduplicate a batch's signatures, keeping doc_id, band and budget. Shared signatures get a null doc_id."""
    order = np.argsort(blocks.signatures)
    duplicates = np.flatnonzero(np.diff(blocks.signatures[order]) == 0)
    is_shared = np.zeros(len(order), bool)
    is_first = np.ones(len(order), bool)
    is_shared[order[duplicates]], is_first[order[duplicates + 1]] = True, False
    sketch_idx = parent_row_indices(np.diff(blocks.edges))[is_first]
    return pa.record_batch(
        {
            "signature": blocks.signatures[is_first],
            "doc_id": doc_ids.take(
                pa.array(blocks.set_no[sketch_idx], mask=is_shared[is_first])
            ),
            "band": blocks.band[sketch_idx],
            "budget": blocks.budget[sketch_idx],
        }
    )


def unshared_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the ``distinct_blocks`` rows whose signature occurs once, dropping the signature column.

    The input must be sorted by signature.
    """
    last_row, last_is_new = None, True
    for batch in batches:
        rows = batch if last_row is None else pa.concat_batches([last_row, batch])
        is_new = np.append(last_is_new, np.diff(rows["signature"].to_numpy()) != 0)
        yield rows[:-1].filter(is_new[:-1] & is_new[1:]).drop_columns("signature")
        last_row, last_is_new = rows[-1:], is_new[-1]
    if last_row is not None and last_is_new:
        yield last_row.drop_columns("signature")


def _bit_sketches(sets: Sequence[np.ndarray], n_words: int) -> np.ndarray:
    """Build sketches with one-bit buckets, packed into rows of ``n_words`` 64-bit words."""
    n_bits = 64 * n_words
    counts = (
        np.bincount((shingles % np.uint64(n_bits)).view(np.int64), minlength=n_bits)
        for shingles in sets
    )
    return np.array([np.packbits(count & 1).view(np.uint64) for count in counts])


class _Tile:
    """Shingle sets with bit sketches that filter out most pairs before the exact intersection."""

    def __init__(self, sets: Sequence[np.ndarray], threshold: Fraction):
        self.sets = sets
        self.sizes = np.array([*map(len, sets)])
        self.share, self.whole = threshold.as_integer_ratio()
        n_bits = (
            int(_max_symmetric_difference(self.sizes.max(), threshold))
            * BITS_PER_DIFFERENCE
        )
        self.sketches = _bit_sketches(sets, n_bits // 64 + 1)

    def candidates(self, set_idx: int, others: np.ndarray) -> np.ndarray:
        """Return the ``others`` close enough in Hamming distance to meet the threshold, nearest first."""
        distances = np.bitwise_count(
            self.sketches[others] ^ self.sketches[set_idx]
        ).sum(axis=1, dtype=np.int64)
        size_sums = self.sizes[others] + self.sizes[set_idx]
        is_candidate = distances * (self.whole + self.share) <= size_sums * (
            self.whole - self.share
        )
        return others[is_candidate][np.argsort(distances[is_candidate])]

    def similarity(self, left_idx: int, right_idx: int) -> float | None:
        """Return the Jaccard similarity of two sets, or None if it is below the threshold."""
        left = self.sets[left_idx]
        right = self.sets[right_idx]
        n_common = np.count_nonzero(left[np.searchsorted(left[:-1], right)] == right)
        n_union = len(left) + len(right) - n_common
        return (
            n_common / n_union
            if n_common * self.whole >= self.share * n_union
            else None
        )


def spanning_links(
    sets: Sequence[np.ndarray], labels: Sequence[int], threshold: Fraction
) -> Iterator[tuple[int, int]]:
    """Yield (label, smallest label in its connected component) for each non-root label in this tile.

    Sets with the same label start out connected. Unconnected sets are intersected only if the Hamming
    distance of their sketches allows a match, so a dense cluster costs one comparison per set.
    """
    tile = _Tile(sets, threshold)
    roots = np.array(labels)
    for i in range(len(sets)):
        candidates = tile.candidates(i, np.flatnonzero(roots[:i] != roots[i]))
        while len(candidates):
            j, candidates = candidates[0], candidates[1:]
            if tile.similarity(i, j):
                low, high = sorted(roots[[i, j]])
                roots[roots == high] = low
                candidates = candidates[roots[candidates] != low]
    yield from {
        (label, root) for label, root in zip(labels, roots.tolist()) if label != root
    }


def all_similar_pairs(
    sets: Sequence[np.ndarray], group_ids: Sequence[int], threshold: Fraction
) -> Iterator[tuple[int, int, float]]:
    """Yield the indices and similarity of every pair of sets from different groups that meets ``threshold``."""
    tile = _Tile(sets, threshold)
    group_ids = np.array(group_ids)
    for i in range(len(sets)):
        for j in tile.candidates(i, np.flatnonzero(group_ids[:i] != group_ids[i])):
            if similarity := tile.similarity(i, j):
                yield i, j, similarity
