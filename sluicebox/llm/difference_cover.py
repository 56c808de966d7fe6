"""Distributed suffix sorting by the difference cover modulo 3 (Kärkkäinen, Sanders and Burkhardt, JACM 2006).

Positions 1 and 2 modulo 3 form the sample. Their triples are sorted and ranked, and sorting the suffixes of
the reduced string of ranks sorts the sampled suffixes. Any two positions both land in the sample after a
common shift of at most two, so the sample ranks are also enough to merge in the remaining suffixes.

Suffixes are sorted by their first ``depth`` symbols only. Each recursion level divides the depth by three,
so a text of one repeated letter needs no more levels than any other. The order is exact: two suffixes get
the same rank if and only if they are equal up to that depth. Each block is treated as a separate,
zero-padded string.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sluicebox.llm.arrays import lengths_to_offsets
from sluicebox.llm.tuple_ranks import (
    SortSpec,
    iter_block_rows,
    to_block_batch,
    lexicographic_ranks,
    distributed_sort,
    unpacked,
)
from sluicebox.workspace import ScratchTables

_BLOCK_KEY = ["section", "block"]
# Up to this depth, sorting whole prefixes is cheaper than another recursion level, which takes three sorts.
_MAX_DIRECT_SORT_DEPTH = 10
# Field offsets in a merge tuple. The head is the first two symbols; the tail is those the sample ranks do not cover.
_RESIDUE, _HEAD, _TAIL = 0, 3, 5


def find_first_occurrences(
    blocks: DataFrame, depth: int, range_size: int, scratch: ScratchTables
) -> DataFrame:
    """Flag each selected position whose first ``depth`` bytes occur at no earlier selected position in its section.

    ``blocks`` is a materialized table with packed bytes in ``values`` and a packed selection flag per byte in
    ``wanted``. Equal prefixes are adjacent in suffix order, so a position is a first occurrence if its prefix
    differs from the preceding one.
    """
    if depth <= _MAX_DIRECT_SORT_DEPTH:
        sort_input, tuple_fn, rank_fn = (
            blocks,
            partial(_extract_prefixes, depth=depth),
            lexicographic_ranks,
        )
    else:
        # A byte triple packs into an integer that serves as its rank, so no sort is needed here.
        strings = blocks.select(*_BLOCK_KEY, "values")
        reduced = strings.mapInArrow(
            partial(_encode_byte_triples, depth=depth), strings.schema
        )
        sort_input = _with_sample_ranks(
            blocks.select(*_BLOCK_KEY, "values", "wanted"),
            reduced,
            depth,
            range_size,
            scratch,
        )
        tuple_fn, rank_fn = partial(_build_merge_tuples, depth=depth), merged_ranks

    def build_selected_tuples(block: dict) -> np.ndarray:
        return tuple_fn(block).compress(unpacked(block["wanted"])[0], axis=1)

    return distributed_sort(
        sort_input,
        SortSpec(build_selected_tuples, rank_fn, range_size, mark_first=True),
        scratch,
    )


def _with_sample_ranks(
    strings: DataFrame,
    reduced: DataFrame,
    depth: int,
    range_size: int,
    parent_scratch: ScratchTables,
) -> DataFrame:
    """Stage ``strings`` with the ranks of their sampled suffixes in ``names``, computed from the ``reduced`` strings."""
    with ScratchTables() as scratch:
        ranks = _rank_suffixes(
            scratch.staged(reduced), _reduced_depth(depth), range_size, scratch
        )
        return parent_scratch.staged(
            strings.join(ranks.withColumnRenamed("values", "names"), _BLOCK_KEY)
        )


def _rank_suffixes(
    strings: DataFrame, depth: int, range_size: int, scratch: ScratchTables
) -> DataFrame:
    """Return the rank of every suffix of ``strings``, which must be staged in ``scratch``."""
    if depth <= _MAX_DIRECT_SORT_DEPTH:
        prefix_spec = SortSpec(
            partial(_extract_prefixes, depth=depth), lexicographic_ranks, range_size
        )
        return distributed_sort(strings, prefix_spec, scratch)
    triple_spec = SortSpec(
        partial(_sample_triples, depth=depth), lexicographic_ranks, range_size
    )
    merge_input = _with_sample_ranks(
        strings,
        distributed_sort(strings, triple_spec, scratch),
        depth,
        range_size,
        scratch,
    )
    scratch.release(strings)
    return distributed_sort(
        merge_input,
        SortSpec(partial(_build_merge_tuples, depth=depth), merged_ranks, range_size),
        scratch,
    )


def _reduced_depth(depth: int) -> int:
    """Return the number of triples that fit within ``depth`` after the maximum shift of two."""
    return (depth - 2) // 3


def _shift_symbols(symbols: np.ndarray, shifts: Sequence[int]) -> list[np.ndarray]:
    """Return ``symbols`` shifted left by each of ``shifts``, zero-padded to the original length."""
    padded = np.pad(symbols, (0, max(shifts)))
    return [padded[shift : shift + len(symbols)] for shift in shifts]


def _extract_prefixes(block: dict, depth: int) -> np.ndarray:
    return np.stack(_shift_symbols(unpacked(block["values"])[0], range(depth)))


def _sample_triples(block: dict, depth: int) -> np.ndarray:
    """Return the triples at positions 1 modulo 3, followed by the same number at positions 2 modulo 3.

    Both halves extend into the zero padding for the full depth, so that no suffix of the block crosses from
    one half into the other.
    """
    symbols = unpacked(block["values"])[0]
    padded = np.pad(symbols, (0, depth + -(len(symbols) + depth) % 3))
    return np.stack(
        [
            np.concatenate((field[1::3], field[2::3]))
            for field in _shift_symbols(padded, range(3))
        ]
    )


def _encode_byte_triples(
    batches: Iterable[pa.RecordBatch], depth: int
) -> Iterator[pa.RecordBatch]:
    for block in iter_block_rows(batches):
        first, second, third = _sample_triples(block, depth).astype(np.uint32)
        yield to_block_batch(
            block["section"], block["block"], first << 16 | second << 8 | third
        )


def _build_merge_tuples(block: dict, depth: int) -> np.ndarray:
    """Build a tuple per position: its residue, the next sample ranks at residues 1 and 2, and its head and tail symbols."""
    symbols = _shift_symbols(
        unpacked(block["values"])[0], [0, 1, *range(3 * _reduced_depth(depth), depth)]
    )
    n, (mod1_ranks, mod2_ranks) = len(symbols[0]), unpacked(block["names"]).reshape(
        2, -1
    )
    residues = np.tile(np.arange(3, dtype=np.uint8), n // 3 + 1)[:n]
    return np.stack(
        [
            residues,
            np.repeat(mod1_ranks, 3)[1 : n + 1],
            np.repeat(mod2_ranks, 3)[:n],
            *symbols,
        ]
    )


def merged_ranks(tuples: np.ndarray) -> np.ndarray:
    """Compute the dense ranks of merge tuples by counting the smaller suffixes in each residue class.

    Each shift maps two of the three residue classes into the sample, which makes their suffixes comparable.
    """
    residues = tuples[_RESIDUE]
    n_smaller = np.zeros(tuples.shape[1], np.int64)
    for shift in range(3):
        mod1_indices, mod2_indices = (
            np.flatnonzero(residues == (target - shift) % 3) for target in (1, 2)
        )
        indices = np.concatenate((mod1_indices, mod2_indices))
        sample_ranks = np.concatenate(
            (tuples[1, mod1_indices], tuples[2, mod2_indices])
        )
        head, tail = (
            fields.take(indices, axis=1)
            for fields in (tuples[_HEAD : _HEAD + shift], tuples[_TAIL + shift :])
        )
        ranks = lexicographic_ranks([*head, sample_ranks, *tail]).astype(np.int64)
        mod1_ranks, mod2_ranks = np.split(ranks, [len(mod1_indices)])
        # Each class maps to residue 1 under exactly one shift, so suffixes within the class are counted only then.
        n_smaller[mod1_indices] += lengths_to_offsets(np.bincount(ranks))[mod1_ranks]
        n_smaller[mod2_indices] += lengths_to_offsets(
            np.bincount(mod1_ranks, minlength=len(indices))
        )[mod2_ranks]
    is_rank_used = np.zeros(len(n_smaller), bool)
    is_rank_used[n_smaller] = True
    return (np.cumsum(is_rank_used, dtype=np.int32) - 1)[n_smaller]
