"""Word-level tokenization cache. Most words in a batch have been seen before, so their ids can be reused."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from segscore.llm.kernels.ragged import binary_array, flat_bytes

MAX_CACHED_BYTES = 12 * 2**20


class WordCache:
    """Cache of ``encode_words`` results. Both words and their packed ids are stored as binary arrays."""

    def __init__(self, encode_words: Callable[[pa.Array], pa.Array]):
        self.encode_words = encode_words
        self.words = self.ids = pa.array([], pa.large_binary())

    def encode(
        self, data: np.ndarray, text_offsets: np.ndarray, can_split: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the packed ids of the texts as bytes and offsets.

        ``can_split[i]`` indicates that no token can span ``data[i]`` and ``data[i + 1]``.
        """
        if self.words.nbytes > MAX_CACHED_BYTES:
            self.words = self.ids = pa.array([], pa.large_binary())
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = can_split
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)

        dict_encoded = binary_array(data, word_offsets).dictionary_encode()
        cache_idx = self._places_of(dict_encoded.dictionary)
        packed, id_offsets = flat_bytes(
            self.ids.take(cache_idx).take(dict_encoded.indices)
        )
        return packed, id_offsets[np.searchsorted(word_offsets, text_offsets)]

    def _places_of(self, distinct_words: pa.Array) -> np.ndarray:
        """Return the cache index of each word, encoding and inserting any cache misses."""
        # Look up the cached words in the batch, since the batch needs a much smaller hash table.
        batch_idx = pc.index_in(self.words, distinct_words)
        cache_idx = np.full(len(distinct_words), -1)
        cache_idx[batch_idx.drop_null().to_numpy()] = pc.indices_nonzero(
            batch_idx.is_valid()
        ).to_numpy()
        if len(misses := np.flatnonzero(cache_idx < 0)):
            cache_idx[misses], new_words = len(self.words) + np.arange(
                len(misses)
            ), distinct_words.take(misses)
            self.words = pa.concat_arrays([self.words, new_words])
            self.ids = pa.concat_arrays([self.ids, self.encode_words(new_words)])
            # Both arrays were reallocated. Release the old buffers, which the memory pool would otherwise retain.
            pa.default_memory_pool().release_unused()
        return cache_idx
