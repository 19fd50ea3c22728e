"""Token ids from a ``tokenizers`` definition, packed as unsigned integers."""

import os
import re

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, models, pre_tokenizers

from segscore.llm.kernels.ragged import binary_array, offsets_from_counts, flat_bytes
from segscore.llm.kernels.word_cache import WordCache

WORDS_PER_CALL = 64
# UTF-8 lead bytes of all non-ASCII whitespace characters.
UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
# Visible ASCII except "." and ",", where words are split.
UNSPLIT_TOKEN_PATTERN = re.compile(r"[!-+/-~-]+")


class TextEncoder:
    """Encoder equivalent to ``Tokenizer.encode(text, add_special_tokens=False)`` that caches per word when safe."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.id_type = np.dtype(
            "<u2" if self.tokenizer.get_vocab_size() <= 2**16 else "<u4"
        )
        self.cache = None
        if self._splits_at_spaces():
            self.cache = WordCache(self._encode_words)
            tokens = map(
                self.tokenizer.id_to_token, range(self.tokenizer.get_vocab_size())
            )
            self.token_bytes = np.array([len(token or "") for token in tokens])
            added_lead_bytes = [
                ord(token.content[0])
                for token in self.tokenizer.get_added_tokens_decoder().values()
            ]
            self.is_plain = np.arange(256) > ord(" ")
            self.is_plain[UNICODE_SPACE_LEAD_BYTES + added_lead_bytes] = False

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as one binary value of packed ``id_type`` ids, treating nulls as empty."""
        if self.cache is None:
            return binary_array(*self._encode_whole(texts.fill_null("")))
        data, offsets = flat_bytes(texts)
        is_letter = (data[:-1] | 0x20) - np.uint8(ord("a")) < 26
        precedes_punct = is_letter & ((data[1:] == ord(".")) | (data[1:] == ord(",")))
        return binary_array(
            *self.cache.encode(
                data, offsets, precedes_punct | self._opens_word(data, offsets)[1:]
            )
        )

    def _opens_word(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Mark pre-tokenizer boundaries: spaces and line feeds not followed by whitespace or an added token."""
        is_word_start = (data == ord(" ")) | (data == ord("\n"))
        is_word_start[:-1] &= self.is_plain.take(data[1:])
        is_word_start[offsets[offsets > 0] - 1] = False
        return is_word_start

    def _splits_at_spaces(self) -> bool:
        model = self.tokenizer.model
        pre_tokenizer = self.tokenizer.pre_tokenizer
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        return (
            self.tokenizer.normalizer is None
            and isinstance(model, models.BPE)
            and not (model.continuing_subword_prefix or model.end_of_word_suffix)
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and all(
                self.tokenizer.token_to_id(byte) is not None
                for byte in pre_tokenizer.alphabet()
            )
            and all(
                UNSPLIT_TOKEN_PATTERN.fullmatch(token.content) for token in added_tokens
            )
            and not any(
                token.lstrip or token.rstrip or token.single_word
                for token in added_tokens
            )
        )

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        # Spark allocates one core per task, so tokenizer threads would only compete with other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encode = self.tokenizer.encode_batch_fast
        ids = [
            np.array(encode([text], add_special_tokens=False)[0].ids, self.id_type)
            for text in texts.to_pylist()
        ]
        return np.concatenate([np.empty(0, self.id_type), *ids]), offsets_from_counts(
            np.array([*map(len, ids)], np.int64)
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Concatenate words that cannot merge into shared tokenizer calls, then split the ids by token byte length."""
        data, offsets = flat_bytes(words)
        is_batch_start = np.append(~self._opens_word(data, offsets)[offsets[:-1]], True)
        is_batch_start[::WORDS_PER_CALL] = True
        ids, _ = self._encode_whole(
            binary_array(data, offsets[is_batch_start]).cast(pa.large_string())
        )
        return binary_array(
            ids, np.searchsorted(offsets_from_counts(self.token_bytes[ids]), offsets)
        )
