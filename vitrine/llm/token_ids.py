"""Batch encoding of texts into token ids, packed as little-endian unsigned 32-bit integers."""

import struct
from collections.abc import Sequence
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

ID_BYTES = 4
WORD_MEMORY_BYTES = 64 << 20

_TRAILING_PUNCTUATION = '!"#$%&)*,.:;?'


def pack_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class TextEncoder:
    """Encodes texts to the same ids as the wrapped tokenizer, without special tokens, padding or truncation.

    With ``by_word``, ids are cached per word. This suits tokenizers that split on whitespace and discard it.
    """

    def __init__(self, tokenizer: Tokenizer, by_word: bool):
        tokenizer.no_padding()
        tokenizer.no_truncation()
        self._tokenizer = tokenizer
        self._by_word = by_word
        self._has_plain_stems = by_word and _has_plain_stems(tokenizer)
        self._forget()

    def encode(self, texts: pa.StringArray) -> pa.BinaryArray:
        if not self._by_word:
            return self._encode_each(texts)
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = words.flatten().dictionary_encode()
        ids = self._word_ids(dict_encoded.dictionary).take(dict_encoded.indices)
        return pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids), b"")

    def _word_ids(self, words: pa.StringArray) -> pa.BinaryArray:
        """Encode words. If the tokenizer allows it, ``Word`` and ``word,`` share the cache entry for their stem."""
        if not self._has_plain_stems:
            return self._recall(words)
        trimmed = pc.ascii_rtrim(words, _TRAILING_PUNCTUATION)
        is_alpha = pc.ascii_is_alpha(trimmed)
        stems = pc.if_else(is_alpha, pc.ascii_lower(trimmed), words)
        punctuation = pc.if_else(is_alpha, pc.ascii_ltrim(words, ascii_letters), "")
        ids = self._recall(pa.concat_arrays([stems, punctuation]))
        return pc.binary_join_element_wise(ids[: len(words)], ids[len(words) :], b"")

    def _recall(self, words: pa.StringArray) -> pa.BinaryArray:
        """Look up words in the cache, encoding and adding misses. The cache is cleared above ``WORD_MEMORY_BYTES``."""
        if self._words.nbytes + self._ids.nbytes > WORD_MEMORY_BYTES:
            self._forget()
        cache_indexes = np.array(pc.index_in(words, self._words).fill_null(-1))
        misses = words.filter(cache_indexes < 0).dictionary_encode()
        cache_indexes[cache_indexes < 0] = len(self._words) + misses.indices.to_numpy()
        all_ids = pa.concat_arrays([self._ids, self._encode_each(misses.dictionary)])
        self._words, self._ids = (
            pa.concat_arrays([self._words, misses.dictionary]),
            all_ids,
        )
        return all_ids.take(cache_indexes)

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array([], pa.binary())

    def _encode_each(self, texts: pa.StringArray) -> pa.BinaryArray:
        encode = self._tokenizer.encode
        model = self._tokenizer.model

        def encode_text(text: str) -> list[int]:
            if self._has_plain_stems and text.isascii() and text.isalpha():
                return [token.id for token in model.tokenize(text)]
            return encode(text, add_special_tokens=False).ids

        return pa.array(
            [pack_ids(encode_text(text)) for text in texts.to_pylist()], pa.binary()
        )


def _has_plain_stems(tokenizer: Tokenizer) -> bool:
    """Check that a run of ASCII letters is pre-tokenized as one lower-case token, separate from trailing punctuation."""
    if tokenizer.normalizer is None or tokenizer.pre_tokenizer is None:
        return False
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if any(
        set(token.content) <= set(ascii_letters + _TRAILING_PUNCTUATION)
        for token in added_tokens
    ):
        return False
    parts = tokenizer.pre_tokenizer.pre_tokenize_str(
        tokenizer.normalizer.normalize_str(ascii_letters + _TRAILING_PUNCTUATION)
    )
    return [part for part, _ in parts] == [ascii_letters.lower(), _TRAILING_PUNCTUATION]
