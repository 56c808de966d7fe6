"""Train Zstandard dictionaries on toxic and ordinary text, and score windows by the difference in compressed size."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from sluicebox.llm.arrays import (
    to_binary_array,
    flatten_text_bytes,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)

_MIN_MATCH = 5
STEM_LENGTHS = range(4, 14)
# Prefix for subword pieces (substrings of a run of letters). A piece is counted like a word and is its own only stem.
PIECE_MARKER = b"*"
PIECE_LENGTHS = (_MIN_MATCH, 6, 9, 12)
_SEPARATOR = b"\x01"
# Zstandard stores a block uncompressed unless it saves several bytes, and does not search the last eight bytes
# for matches. Each window is therefore padded with a compressible prefix and an incompressible suffix.
_LEADING_PADDING = b"\x02" * 24
_TRAILING_PADDING = b' !"#$%&()'
# In longer windows, entropy coding would obscure the savings from a match, and later bytes could not reference the dictionary.
_MAX_WINDOW_BYTES = 48


class CompressionDictionaries(NamedTuple):
    toxic: bytes
    ordinary: bytes


class Vocabulary(NamedTuple):
    """Per-class document frequency of each word, and the stems that indicate toxic text (``telling``)."""

    toxic: Counter[bytes]
    ordinary: Counter[bytes]
    telling: set[bytes]


def train_dictionaries(
    vocabulary: Vocabulary, max_bytes: int
) -> CompressionDictionaries:
    """Build the raw content of the toxic and ordinary dictionaries.

    Optimising for compression ratio would fill both with the same common words. Instead, the toxic
    dictionary holds words from toxic text whose stem is rare elsewhere. The ordinary dictionary holds
    similar words from ordinary text, which would otherwise be false positives.
    """
    toxic_counts, ordinary_counts, toxic_stems = vocabulary
    toxic_content = _build_dictionary_content(
        (
            word
            for word, _ in toxic_counts.most_common()
            if not toxic_stems.isdisjoint(_extract_stems(word))
        ),
        max_bytes,
    )
    toxic_ngrams = set(_iter_byte_ngrams(toxic_content))
    hard_negatives = (
        word
        for word, _ in ordinary_counts.most_common()
        if not toxic_ngrams.isdisjoint(_iter_byte_ngrams(_format_entry(word)))
        and toxic_stems.isdisjoint(_extract_stems(word))
    )
    return CompressionDictionaries(
        toxic_content, _build_dictionary_content(hard_negatives, max_bytes)
    )


def _format_entry(word: bytes) -> bytes:
    return (
        word.removeprefix(PIECE_MARKER)
        if word.startswith(PIECE_MARKER)
        else b" %b " % word
    )


def _extract_stems(word: bytes) -> list[bytes]:
    if word.startswith(PIECE_MARKER):
        return [word]
    terminated_word = word + b" "
    return [
        terminated_word[:length]
        for length in STEM_LENGTHS
        if length <= len(terminated_word)
    ]


def _iter_byte_ngrams(text: bytes) -> Iterator[bytes]:
    return (
        text[start : start + _MIN_MATCH] for start in range(len(text) - _MIN_MATCH + 1)
    )


def _build_dictionary_content(words: Iterable[bytes], max_bytes: int) -> bytes:
    """Join words into dictionary content with the most frequent last, where matches are cheapest to encode."""
    entries = [_format_entry(word) for word in words]
    return (
        _SEPARATOR * 8
        + _SEPARATOR.join(reversed(entries))[-max_bytes:]
        + _SEPARATOR * 9
    )


class WindowCompressor:
    """Compresses every window of a text with both dictionaries."""

    def __init__(
        self, dictionaries: CompressionDictionaries, window_words: int
    ) -> None:
        self._toxic, self._ordinary = map(_create_compressor, dictionaries)
        self._window_words = window_words
        self._frame_gain = len(_LEADING_PADDING + _TRAILING_PADDING) - len(
            self._toxic.compress(_LEADING_PADDING + _TRAILING_PADDING)
        )

    def margins(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's bytes saved by the toxic dictionary over the ordinary one (at least 0) and its text index.

        Each word in ``texts`` must be preceded by exactly one space. Long windows are scored as overlapping chunks.
        """
        data, offsets = flatten_text_bytes(texts)
        word_starts = np.flatnonzero(data == 0x20)
        word_offsets = np.searchsorted(word_starts, offsets)
        text_ids = offsets_to_segment_ids(word_offsets)
        is_window_start = (
            np.arange(len(word_starts)) - word_offsets[text_ids]
        ) % self._window_words == 0
        prefix, suffix, separator = (
            pa.scalar(value, pa.large_binary())
            for value in (_LEADING_PADDING, _TRAILING_PADDING, b"")
        )
        chunks, window_ids = _split_with_overlap(
            data, np.append(word_starts[is_window_start], len(data))
        )
        encoded_chunks = chunks.dictionary_encode()
        padded = pc.binary_join_element_wise(
            prefix, encoded_chunks.dictionary, suffix, separator
        )

        toxic_lengths = _compressed_lengths(self._toxic, padded)
        # Skip chunks with no match in the toxic dictionary, since the ordinary one cannot compress them worse.
        matched = np.flatnonzero(
            toxic_lengths <= pc.binary_length(padded).to_numpy() - self._frame_gain - 1
        )
        margins = np.zeros(len(padded), np.int64)
        margins[matched] = np.maximum(
            _compressed_lengths(self._ordinary, padded.take(matched))
            - toxic_lengths[matched],
            0,
        )
        return (
            margins[encoded_chunks.indices.to_numpy()],
            text_ids[is_window_start][window_ids],
        )


def _split_with_overlap(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split windows into chunks that overlap so every subword piece fits in one. Return the chunks and their window ids."""
    overlap = max(PIECE_LENGTHS)
    step = _MAX_WINDOW_BYTES - overlap
    chunk_offsets = lengths_to_offsets(
        np.maximum(-((overlap - np.diff(offsets)) // step), 1)
    )
    window_ids = offsets_to_segment_ids(chunk_offsets)
    starts = offsets[window_ids] + step * (
        np.arange(len(window_ids)) - chunk_offsets[window_ids]
    )
    lengths = np.minimum(offsets[window_ids + 1] - starts, _MAX_WINDOW_BYTES)
    return (
        to_binary_array(
            data[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        ),
        window_ids,
    )


def _create_compressor(content: bytes) -> zstandard.ZstdCompressor:
    table_log = max(len(content).bit_length(), 10)
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        min_match=_MIN_MATCH,
        search_log=6,
        window_log=14,
        hash_log=table_log,
        chain_log=table_log,
    )
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _compressed_lengths(
    compressor: zstandard.ZstdCompressor, windows: pa.Array
) -> np.ndarray:
    return np.fromiter(
        map(len, map(compressor.compress, windows.to_numpy(zero_copy_only=False))),
        np.int64,
    )
