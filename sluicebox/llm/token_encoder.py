"""Batch text encoding with the ``tokenizers`` library, caching the token ids of each distinct word."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from sluicebox.llm.arrays import (
    split_before,
    flatten_text_bytes,
    to_list_array,
    lengths_to_offsets,
    iter_text_ranges,
)

_MAX_CACHE_BYTES = 2**25
_BYTES_PER_CALL = 2**14

_IS_WORD_DELIMITER = np.isin(np.arange(256), list(b" \n.,;:!?"))
_IS_ALPHANUMERIC = np.array([bytes([byte]).isalnum() for byte in range(256)])


class TokenEncoder:
    """Caching encoder that matches ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    A byte-level tokenizer pre-tokenizes with a fixed regex before applying merges, so a text can be
    split wherever that regex is guaranteed to split, and the ids of each part can be cached. Other
    tokenizers receive the unsplit texts.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _splits_at_word_ends(self._tokenizer)
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as one flat array, plus per-text offsets into it."""
        data, offsets = flatten_text_bytes(texts)
        split_mask = (
            _find_word_ends(data) if self._by_word else np.zeros(len(data), bool)
        )
        words, word_offsets = split_before(data, offsets, split_mask)
        ids = self._ids_of(words.dictionary).take(words.indices)
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()[word_offsets].astype(
            np.int64
        )

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.large_binary()), pa.array(
            [], pa.list_(pa.uint32())
        )

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        cache_indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        new_words = words.take(cache_misses)
        new_ids = (
            self._encoded(new_words[start:end])
            for start, end in iter_text_ranges(new_words, _BYTES_PER_CALL)
        )
        self._words, self._ids = pa.concat_arrays(
            [self._words, new_words]
        ), pa.concat_arrays([self._ids, *new_ids])
        return self._ids.take(cache_indices)

    def _encoded(self, words: pa.Array) -> pa.ListArray:
        strings = [
            word.decode(errors="replace")
            for word in words.to_numpy(zero_copy_only=False)
        ]
        encoding = self._tokenizer.encode(
            strings, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(strings)
        )
        return to_list_array(
            np.array(encoding.ids, np.uint32), lengths_to_offsets(lengths)
        )


def _find_word_ends(data: np.ndarray) -> np.ndarray:
    """Mark safe split points: a delimiter after an ASCII alphanumeric, or a space after known non-whitespace."""
    is_word_end = np.zeros(len(data), bool)
    is_word_end[1:] = _IS_ALPHANUMERIC[data[:-1]] & _IS_WORD_DELIMITER[data[1:]]
    is_space = data == 0x20
    is_word_end[1:] |= is_space[1:] & (data[:-1] > 0x20) & (data[:-1] < 0x7F)
    # Two-byte UTF-8 characters from U+00C0 upwards are never whitespace.
    is_word_end[2:] |= is_space[2:] & (data[:-2] >= 0xC3) & (data[:-2] < 0xE0)
    return is_word_end


def _splits_at_word_ends(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    is_plain_byte_level = (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    has_boundary_sensitive_tokens = any(
        token.lstrip
        or token.rstrip
        or token.single_word
        or _IS_WORD_DELIMITER[np.frombuffer(token.content.encode(), np.uint8)].any()
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    return (
        is_plain_byte_level
        and not has_boundary_sensitive_tokens
        and tokenizer.normalizer is None
        and not getattr(tokenizer.model, "dropout", None)
    )
