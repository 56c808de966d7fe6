"""Compute the set of word shingles for each text in a batch.

Words are delimited by ASCII whitespace, and only A-Z is lowercased. A text shorter than the shingle size
yields a single shingle containing all its words, and a text with no words yields none.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from sluicebox.llm.arrays import (
    changes,
    splitmix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)


def hash_shingles(texts: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes in one flat array, plus per-text offsets."""
    word_ids, vocabulary, starts, offsets = _build_word_windows(texts, n_words)
    vocabulary_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    word_hashes = np.insert(vocabulary_hashes, 0, 0)[word_ids]
    hashes = word_hashes
    for step in range(1, n_words):
        hashes = hashes[:-1] * 0x9E3779B97F4A7C15 + word_hashes[step:]
    return _deduplicate_per_text(splitmix64(hashes[starts]), offsets)


def factorize_shingles(texts: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Like ``hash_shingles``, but return small integer codes that are collision-free within this batch."""
    word_ids, vocabulary, starts, offsets = _build_word_windows(texts, n_words)
    codes = word_ids[starts]
    for step in range(1, n_words):
        codes = pd.factorize(codes * (len(vocabulary) + 1) + word_ids[starts + step])[0]
    return _deduplicate_per_text(codes, offsets)


def _build_word_windows(
    texts: pa.Array, n_words: int
) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]:
    """Return 1-based word ids (short texts are zero-padded), the vocabulary, shingle starts and per-text offsets."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    word_counts = pc.list_value_length(word_lists).fill_null(0).to_numpy()
    encoded = word_lists.flatten().cast(pa.large_binary()).dictionary_encode()
    n_shingles = np.where(word_counts > 0, np.maximum(word_counts - n_words + 1, 1), 0)
    word_offsets = lengths_to_offsets(np.maximum(word_counts, n_words))
    word_ids = np.zeros(word_offsets[-1], np.int64)
    word_ids[concat_ranges(word_offsets[:-1], word_counts)] = (
        encoded.indices.to_numpy() + 1
    )
    return (
        word_ids,
        encoded.dictionary,
        concat_ranges(word_offsets[:-1], n_shingles),
        lengths_to_offsets(n_shingles),
    )


def _deduplicate_per_text(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    unique_indices = np.flatnonzero(changes(values, offsets_to_segment_ids(offsets)))
    return values[unique_indices], np.searchsorted(unique_indices, offsets)
