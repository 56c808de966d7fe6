"""Prefilter for duplicate substring detection, using winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003).

A window's *anchor* is the minimum hash of its half-length substrings. Identical windows have the same
anchor, and adjacent windows usually share one. A run of windows whose anchor is unique in the corpus
therefore contains no duplicates. Hash collisions can cause false positives but never false negatives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

from sluicebox.llm.arrays import (
    changes,
    flatten_text_bytes,
    to_list_array,
    offsets_to_segment_ids,
    slice_batches,
)

# Small enough for a slice's arrays to fit in the CPU cache.
_SLICE_BYTES = 2**15
_BATCH_BYTES = 2**22


def anchor_runs(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Replace each ``text`` of at least ``length`` bytes with the ``anchors`` and ``starts`` of its runs."""
    for batch in slice_batches(batches, _BATCH_BYTES):
        slice_results = [
            _compute_anchor_runs(chunk["text"], length)
            for chunk in slice_batches([batch], _SLICE_BYTES)
        ]
        anchors, starts = map(pa.concat_arrays, zip(*slice_results))
        yield batch.drop_columns("text").append_column(
            "anchors", anchors
        ).append_column("starts", starts)


def _compute_anchor_runs(
    texts: pa.Array, length: int
) -> tuple[pa.ListArray, pa.ListArray]:
    data, offsets = flatten_text_bytes(texts)
    ngram_size = (length + 1) // 2
    hashes = _reduce_sliding_windows(
        data.astype(np.uint64) + 1, ngram_size, _combine_hashes
    )
    min_hashes = _reduce_sliding_windows(hashes, length - ngram_size + 1, np.minimum)
    is_run_start = changes(min_hashes)
    # An incoming hash equal to the current anchor is a second occurrence, so it starts a new run.
    is_run_start[1:] |= hashes[length - ngram_size + 1 :] == min_hashes[:-1]
    is_run_start[offsets[:-1]] = True
    starts = np.flatnonzero(is_run_start)
    starts = starts[
        starts + length <= offsets[np.searchsorted(offsets, starts, "right")]
    ]
    run_offsets = np.searchsorted(starts, offsets)
    relative_starts = (starts - offsets[offsets_to_segment_ids(run_offsets)]).astype(
        np.int32
    )
    return to_list_array(min_hashes[starts].view(np.int64), run_offsets), to_list_array(
        relative_starts, run_offsets
    )


def _reduce_sliding_windows(
    values: np.ndarray, width: int, combine: Callable
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, combining two possibly overlapping subwindows per step."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    hashes = left * 0x9E3779B97F4A7C15
    hashes ^= hashes >> 29
    hashes += right
    return hashes
