"""SentencePiece segmentation using a Viterbi search vectorized over words of equal length.

At each position, the hashes of all substrings ending there are looked up in the sorted piece keys, and the
match with the best path score is stored as the backpointer. This is sufficient for a unigram model.
BPE is defined by merges, but its output is also the only segmentation in which every pair of adjacent
pieces would remain separate if encoded in isolation. Restricting transitions to such pairs makes the same
search return exactly the BPE ids.
"""

import heapq
import re
from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from segscore.llm.kernels.ragged import (
    binary_array,
    offsets_from_counts,
    flat_bytes,
    list_array,
)
from segscore.llm.kernels.word_cache import WordCache

SPACE_MARK = "▁"
HASH_BASE = 0x9E3779B97F4A7C15
FILTER_BITS = 19
WORDS_PER_BATCH = 8192
# A longer word (e.g. one letter repeated a million times) would be a batch of one. Direct BPE gives the same ids.
MAX_BATCHED_WORD_LENGTH = 64
UNKNOWN_PENALTY = 10.0
NO_PIECE = -1


def _hash_piece(piece: str) -> int:
    key = 0
    for character in piece:
        key = (key * HASH_BASE + ord(character) + 1) % 2**64
    return key


def bpe_piece_spans(
    word: str, scores: Mapping[str, float]
) -> Iterator[tuple[int, int]]:
    """Yield the (start, end) span of each BPE merge in ``word``: highest score first, leftmost on ties."""
    end_of = list(range(1, len(word) + 1))
    start_of = list(range(-1, len(word)))
    merge_heap = []

    def push_merge(start: int, middle: int, end: int) -> None:
        if word[start:end] in scores:
            heapq.heappush(merge_heap, (-scores[word[start:end]], start, middle, end))

    for start in range(len(word) - 1):
        push_merge(start, start + 1, start + 2)
    while merge_heap:
        _, start, middle, end = heapq.heappop(merge_heap)
        if end_of[start] == middle and end_of[middle] == end:
            end_of[start], end_of[middle], start_of[end] = end, None, start
            yield start, end
            if start > 0:
                push_merge(start_of[start], start, end)
            if end < len(word):
                push_merge(start, end, end_of[end])


class PieceTable:
    """A SentencePiece vocabulary stored as arrays indexed by piece id.

    ``surfaces`` holds the decoded bytes of each id, and ``scores`` covers the ids that can match text. ``byte_ids``
    are the byte-fallback ids for out-of-vocabulary characters, and ``unknown_id`` replaces any out-of-range id.
    """

    def __init__(
        self,
        surfaces: Sequence[bytes],
        scores: Mapping[int, float],
        byte_ids: Sequence[int],
        unknown_id: int,
        is_bpe: bool,
    ):
        self.surfaces = pa.array(surfaces, pa.large_binary())
        self.byte_ids = np.array(byte_ids, np.int32)
        self.unknown_id = unknown_id
        self.is_bpe = is_bpe
        self.id_of = {surfaces[piece_id].decode(): piece_id for piece_id in scores}
        self.score_of = {
            piece: scores[piece_id] for piece, piece_id in self.id_of.items()
        }

        ids = np.array([*self.id_of.values()])
        self.scores = np.full(len(surfaces), min(scores.values()) - UNKNOWN_PENALTY)
        self.lengths = np.ones(len(surfaces), np.int64)
        self.keys = np.zeros(len(surfaces), np.uint64)
        self.scores[ids], self.lengths[ids] = [*self.score_of.values()], [
            *map(len, self.id_of)
        ]
        self.keys[ids] = np.array([*map(_hash_piece, self.id_of)], np.uint64)
        self.shifts = np.uint64(HASH_BASE) ** self.lengths.astype(np.uint64)
        self.sorted_ids = ids[np.argsort(self.keys[ids])]
        self.sorted_keys = self.keys[self.sorted_ids]
        self.may_be_key = np.zeros(2**FILTER_BITS, bool)
        self.may_be_key[self._filter_slots(self.sorted_keys)] = True

        # Text can be split at a character boundary if no piece contains the byte pair spanning it.
        self.parts = np.ones((256, 256), bool)
        self.parts[:, 0x80:0xC0] = False
        for pair in {
            pair for piece_id in scores for pair in pairwise(surfaces[piece_id])
        }:
            self.parts[pair] = False
        if is_bpe:
            self._record_merges()

    def _record_merges(self) -> None:
        """Record each piece's first and last sub-pieces and next merge score at every merge step."""
        shape = (len(self.lengths), self.lengths.max())
        self.first_part, self.last_part = (
            np.full(shape, self.unknown_id, np.int32) for _ in range(2)
        )
        self.next_score = np.full(shape, -np.inf, np.float32)
        for piece, piece_id in self.id_of.items():
            prefixes, suffixes, scores = [piece[0]], [piece[-1]], []
            for start, end in bpe_piece_spans(piece, self.score_of):
                prefixes.append(piece[:end] if start == 0 else prefixes[-1])
                suffixes.append(piece[start:] if end == len(piece) else suffixes[-1])
                scores.append(self.score_of[piece[start:end]])
            self.first_part[piece_id, : len(prefixes)] = [
                self.id_of[part] for part in prefixes
            ]
            self.last_part[piece_id, : len(suffixes)] = [
                self.id_of[part] for part in suffixes
            ]
            self.next_score[piece_id, : len(scores)] = scores
            if prefixes[-1] != piece:
                self.scores[piece_id] = -np.inf

    @staticmethod
    def _filter_slots(keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(HASH_BASE)) >> np.uint64(64 - FILTER_BITS)).view(
            np.int64
        )

    def _probe(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up ``keys`` in the vocabulary and return the matching indices and their piece ids."""
        indices = np.flatnonzero(self.may_be_key[self._filter_slots(keys)])
        ranks = np.searchsorted(self.sorted_keys[:-1], keys[indices])
        is_piece = self.sorted_keys[ranks] == keys[indices]
        return indices[is_piece], self.sorted_ids[ranks[is_piece]]

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay the merges of adjacent pieces by priority, returning True where none crosses their boundary."""
        pairs, pair_idx = np.unique(
            left * len(self.lengths) + right, return_inverse=True
        )
        left_pos, right_pos = (
            ids * self.next_score.shape[1]
            for ids in np.divmod(pairs, len(self.lengths))
        )
        is_separate = np.ones(len(pairs), bool)
        active_pairs = np.arange(len(pairs))
        while len(active_pairs):
            suffix = self.last_part.take(left_pos)
            prefix = self.first_part.take(right_pos)
            indices, merged_ids = self._probe(
                self.keys[suffix] * self.shifts[prefix] + self.keys[prefix]
            )
            cross_score = np.full(len(active_pairs), -np.inf, np.float32)
            cross_score[indices] = self.scores[merged_ids]
            left_score = self.next_score.take(left_pos)
            right_score = self.next_score.take(right_pos)
            merges_across = (
                (cross_score > left_score)
                & (cross_score >= right_score)
                & (suffix != self.unknown_id)
            )
            is_separate[active_pairs[merges_across]] = False
            is_active = ~merges_across & (np.maximum(left_score, right_score) > -np.inf)
            left_pos = (left_pos + (left_score >= right_score))[is_active]
            right_pos = (right_pos + (left_score < right_score))[is_active]
            active_pairs = active_pairs[is_active]
        return is_separate[pair_idx]

    def _best_paths(self, code_points: np.ndarray) -> np.ndarray:
        """Segment a (position, word) matrix of code points, returning each piece's id at its last position."""
        length, n_words = code_points.shape
        words = np.arange(n_words)
        max_piece_length = self.lengths.max()
        best_scores = np.zeros((length + 1, n_words))
        backpointers = np.full((length + 1, n_words), self.unknown_id)
        hashes = np.zeros((0, n_words), np.uint64)
        for end, column in enumerate(code_points.astype(np.uint64) + np.uint64(1), 1):
            hashes = np.vstack(
                [column, hashes[: max_piece_length - 1] * np.uint64(HASH_BASE) + column]
            )
            indices, pieces = self._probe(hashes.ravel())
            start = end - 1 - indices // n_words
            word = indices % n_words
            piece_scores = self.scores[pieces]
            if self.is_bpe:
                piece_scores[~self._stay_apart(backpointers[start, word], pieces)] = (
                    -np.inf
                )
            path_scores = np.full(hashes.shape, -np.inf)
            candidates = np.full(hashes.shape, self.unknown_id)
            path_scores[0] = best_scores[end - 1] + self.scores[self.unknown_id]
            path_scores.put(indices, best_scores[start, word] + piece_scores)
            candidates.put(indices, pieces)
            best_idx = path_scores.argmax(axis=0)
            best_scores[end], backpointers[end] = (
                path_scores[best_idx, words],
                candidates[best_idx, words],
            )

        piece_ids = np.full(code_points.shape, NO_PIECE, np.int32)
        ends = np.full(n_words, length)
        while len(words):
            piece_ids[ends - 1, words] = pieces = backpointers[ends, words]
            ends = ends - self.lengths[pieces]
            words, ends = words[ends > 0], ends[ends > 0]
        return piece_ids

    def _merged(self, word: str) -> np.ndarray:
        """Segment one long word by applying BPE merges directly, using the output format of ``_best_paths``."""
        piece_ids = np.array(
            [self.id_of.get(character, self.unknown_id) for character in word], np.int32
        )
        for start, end in bpe_piece_spans(word, self.score_of):
            piece_ids[start:end] = NO_PIECE
            piece_ids[end - 1] = self.id_of[word[start:end]]
        return piece_ids

    def _encode_words(self, words: pa.Array) -> pa.Array:
        data, byte_offsets = flat_bytes(words)
        text = data.tobytes().decode()
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        is_lead_byte = (data & 0xC0) != 0x80
        char_offsets = offsets_from_counts(is_lead_byte)
        starts = char_offsets[byte_offsets[:-1]]
        lengths = np.diff(char_offsets[byte_offsets])

        piece_ids = np.empty(len(code_points), np.int32)
        for length in np.unique(lengths):
            bucket_starts = starts[lengths == length]
            if self.is_bpe and length > MAX_BATCHED_WORD_LENGTH:
                for start in bucket_starts:
                    piece_ids[start : start + length] = self._merged(
                        text[start : start + length]
                    )
                continue
            for batch_start in range(0, len(bucket_starts), WORDS_PER_BATCH):
                indices = (
                    np.arange(length)[:, None]
                    + bucket_starts[batch_start : batch_start + WORDS_PER_BATCH]
                )
                piece_ids[indices] = self._best_paths(code_points[indices])

        ids_by_byte = piece_ids[char_offsets[1:] - 1]
        is_byte_fallback = ids_by_byte == self.unknown_id
        has_id = is_byte_fallback | (is_lead_byte & (ids_by_byte != NO_PIECE))
        ids = np.where(is_byte_fallback, self.byte_ids[data], ids_by_byte)[has_id]
        return binary_array(ids, offsets_from_counts(has_id)[byte_offsets])

    def new_cache(self) -> WordCache:
        """Create a cache of encoded words to reuse across ``encode`` calls."""
        return WordCache(self._encode_words)

    def encode(self, texts: pa.Array, cache: WordCache) -> pa.Array:
        """Encode each text to ids, prepending a space to non-empty texts. Nulls are preserved."""
        data, offsets = flat_bytes(pc.replace_substring(texts, SPACE_MARK, " "))
        has_text = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][has_text], ord(" "))
        offsets = offsets + offsets_from_counts(has_text)
        byte_pairs = (data[:-1].astype(np.uint16) << 8) | data[1:]
        packed, id_offsets = cache.encode(data, offsets, self.parts.ravel()[byte_pairs])
        return list_array(packed.view(np.int32), id_offsets // 4, texts.is_null())

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of ids to text, stripping one leading space. Nulls are preserved."""
        ids = id_lists.flatten().fill_null(self.unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self.surfaces)), ids, self.unknown_id)
        data, offsets = flat_bytes(self.surfaces.take(ids))
        joined = binary_array(
            data,
            offsets[
                offsets_from_counts(id_lists.value_lengths().fill_null(0).to_numpy())
            ],
        )
        texts = [_decode_utf8(raw).removeprefix(" ") for raw in joined.to_pylist()]
        return pa.array(
            texts, pa.string(), mask=id_lists.is_null().to_numpy(zero_copy_only=False)
        )


def _decode_utf8(raw: bytes) -> str:
    """Decode UTF-8, emitting one replacement character per invalid byte."""
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return re.sub(r"[\udc80-\udcff]", "�", raw.decode(errors="surrogateescape"))
