"""Signatures for an exact Jaccard join (Deng, Li, Wen and Feng, "An efficient partition based method", VLDB 2015).

Sets are grouped into bands by size. Each band hash-partitions the shingle universe into enough segments
that two similar sets cannot differ in all of them. A set probes only for matches that are no larger than
itself. If it can differ from them in up to H shingles, it allocates H + 1 units to its segments, at most two
each. By the pigeonhole principle, a match is then identical in a one-unit segment or differs by at most one
shingle in a two-unit segment. Any such allocation finds all matches, so the lowest-cost one is used.

A segment's signature is the sum of its shingle hashes plus a salt, so deleting a shingle is a subtraction.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from sluicebox.llm.arrays import (
    to_list_array,
    splitmix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    slice_batches,
)
from sluicebox.llm.shingles import hash_shingles

# Salt for one-deletion neighbourhood index keys, to keep them distinct from whole-segment keys.
_DELETION_SALT = np.uint64(0xD6E8FEB86659FD93)
_FIRST_BAND = 16
_BAND_GROWTH = 1.5
_SPARE_SEGMENTS = 2


class _Segments(NamedTuple):
    """Sets partitioned into segments. ``offsets`` delimits each set's segments and ``shingle_offsets`` its shingles."""

    signatures: np.ndarray
    sizes: np.ndarray
    offsets: np.ndarray
    shingles: np.ndarray
    shingle_offsets: np.ndarray

    def deletions(self) -> np.ndarray:
        """Return, for each shingle, the signature of its segment with that shingle removed."""
        return np.repeat(self.signatures, self.sizes) - self.shingles


@dataclass(frozen=True)
class SignatureScheme:
    """Signature scheme for shingles of ``n_words`` words and a Jaccard similarity threshold of ``percent``."""

    n_words: int
    percent: int

    def units(self, size):
        """Return one plus the maximum number of shingles in which a set can differ from a match that is no larger."""
        return 2 * size * (100 - self.percent) // (100 + self.percent) + 1

    def profiles(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace ``text`` with the set's ``size`` and its signatures in its ``own`` band and the band ``above``."""
        for batch in slice_batches(batches):
            own_band, next_band = self._in_both_bands(batch["text"])
            profile_columns = {
                "size": np.diff(own_band.shingle_offsets),
                "own": _to_key_lists(own_band.signatures, own_band.offsets),
                "above": _to_key_lists(next_band.signatures, next_band.offsets),
            }
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "digest": batch["digest"],
                    **profile_columns,
                }
            )

    def neighbourhoods(
        self, batches: Iterable[pa.RecordBatch], asked: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Yield each set's one-deletion index ``keys``, keeping those whose low bits are in the bitmap ``asked``."""
        for batch in slice_batches(batches):
            for segments in self._in_both_bands(batch["text"]):
                keys = (segments.deletions() ^ _DELETION_SALT).view(np.int64)
                matched = np.flatnonzero(
                    asked[keys >> 3 & len(asked) - 1] >> (keys.astype(np.uint8) & 7) & 1
                )
                key_lists = to_list_array(
                    keys[matched], np.searchsorted(matched, segments.shingle_offsets)
                )
                yield pa.record_batch({"digest": batch["digest"], "keys": key_lists})

    def probes(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the index ``keys`` each set probes, based on how many ``others`` contain its ``shared`` segments."""
        for batch in slice_batches(batches):
            shingles, offsets = hash_shingles(batch["text"], self.n_words)
            sizes = np.diff(offsets)
            segments = self._segments(
                shingles, sizes, np.searchsorted(self._band_limits(), sizes)
            )
            shared = batch["shared"].flatten()
            match_counts = np.zeros(len(segments.sizes), np.int64)
            parent_rows = batch["shared"].value_parent_indices().to_numpy()
            match_counts[
                segments.offsets[parent_rows] + shared.field("segment").to_numpy()
            ] = shared.field("others").to_numpy()

            units = _allocate_units(segments, match_counts, self.units(sizes))
            rows = offsets_to_segment_ids(segments.offsets)
            # A segment with no exact match in another set uses a unit but needs no lookup.
            exact_mask = (units > 0) & (match_counts > 0)
            near_mask = units == 2
            near_shingle_mask = np.repeat(units == 2, segments.sizes)
            for keys, key_rows in (
                (segments.signatures[exact_mask], rows[exact_mask]),
                (segments.signatures[near_mask] ^ _DELETION_SALT, rows[near_mask]),
                (
                    segments.deletions()[near_shingle_mask],
                    offsets_to_segment_ids(offsets)[near_shingle_mask],
                ),
            ):
                key_offsets = np.searchsorted(key_rows, np.arange(len(batch) + 1))
                yield pa.record_batch(
                    {"node": batch["node"], "keys": _to_key_lists(keys, key_offsets)}
                )

    def _band_limits(self) -> np.ndarray:
        """Return each band's maximum set size. Bands are wide enough that a larger match is at most one band up."""
        limits = [_FIRST_BAND]
        while limits[-1] < 2**40:
            limits.append(math.ceil(limits[-1] * max(_BAND_GROWTH, 100 / self.percent)))
        return np.array(limits)

    def _in_both_bands(self, texts: pa.Array) -> tuple[_Segments, _Segments]:
        """Segment every set in its own band, and also in the next band if it could have a match there."""
        shingles, offsets = hash_shingles(texts, self.n_words)
        sizes = np.diff(offsets)
        limits = self._band_limits()
        bands = np.searchsorted(limits, sizes)
        needs_next_band = 100 * sizes // self.percent > limits[bands]
        next_band = self._segments(
            shingles[np.repeat(needs_next_band, sizes)],
            sizes * needs_next_band,
            bands + 1,
        )
        return self._segments(shingles, sizes, bands), next_band

    def _segments(
        self, shingles: np.ndarray, sizes: np.ndarray, bands: np.ndarray
    ) -> _Segments:
        """Partition each set into segments. These are hash ranges, so sorted shingles are already grouped by segment."""
        segment_counts = (self.units(self._band_limits()[bands]) + _SPARE_SEGMENTS) * (
            sizes > 0
        )
        offsets = lengths_to_offsets(segment_counts)
        local_segment_ids = (shingles >> 33).view(np.int64) * np.repeat(
            segment_counts, sizes
        ) >> 31
        segment_sizes = np.bincount(
            np.repeat(offsets[:-1], sizes) + local_segment_ids, minlength=offsets[-1]
        )
        hash_sums = np.diff(
            np.insert(np.cumsum(shingles), 0, 0)[lengths_to_offsets(segment_sizes)]
        )
        salts = splitmix64(
            concat_ranges((bands + 1) << 40, segment_counts).view(np.uint64)
        )
        return _Segments(
            hash_sums + salts,
            segment_sizes,
            offsets,
            shingles,
            lengths_to_offsets(sizes),
        )


def _allocate_units(
    segments: _Segments, match_counts: np.ndarray, units: np.ndarray
) -> np.ndarray:
    """Allocate each set's units to its segments, lowest cost first, and return the unit count per segment.

    The first unit costs the length of the segment's posting list, which is known. The second unit's cost is
    estimated as one lookup per shingle, plus a penalty for small segments, whose deletion keys match many sets.
    """
    second_unit_costs = (
        match_counts
        + segments.sizes
        + 1
        + (2**20 >> np.minimum(7 * segments.sizes, 21))
    )
    costs = np.concatenate((match_counts, second_unit_costs))
    rows = np.tile(offsets_to_segment_ids(segments.offsets), 2)
    order = np.lexsort((costs, rows))
    selected = order[
        np.arange(len(order)) - 2 * segments.offsets[rows[order]] < units[rows[order]]
    ]
    return np.bincount(
        selected % max(len(match_counts), 1), minlength=len(match_counts)
    )


def _to_key_lists(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return to_list_array(values.view(np.int64), offsets)
