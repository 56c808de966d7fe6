"""Distributed sample sort of tuples that are stored in blocks of compressed arrays.

A *blocks* table has a ``section``, a ``block`` number and compressed arrays. Tuples are compared only
within their section. Each block sorts and deduplicates its tuples locally, sends each one to the task for
its key range, and receives a number for it in reply. A tuple therefore costs a few compressed bytes instead
of a row, and even a hot tuple that makes up a third of the data is sent only once per block.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter
from random import Random

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from sluicebox.llm.arrays import changes, lengths_to_offsets
from sluicebox.operators.joins import join_dimension
from sluicebox.workspace import ScratchTables

_MESSAGES_SCHEMA = "section long, target long, origin long, payload binary"
_SAMPLES_PER_RANGE = 64
# Headroom for skew: a key range may hold 2 ** _SPARE_BITS times its target number of distinct tuples.
_SPARE_BITS = 4


def compress_array(values: np.ndarray) -> bytes:
    """Compress a vector or matrix of unsigned integers, grouping bytes of equal significance (byte shuffle)."""
    matrix = np.atleast_2d(values)
    matrix = np.ascontiguousarray(matrix, np.min_scalar_type(matrix.max(initial=0)))
    byte_planes = (
        matrix.view(np.uint8).reshape(*matrix.shape, matrix.itemsize).transpose(0, 2, 1)
    )
    return bytes([len(matrix), matrix.itemsize]) + zstandard.compress(
        np.ascontiguousarray(byte_planes), 1
    )


def unpacked(payload: bytes) -> np.ndarray:
    """Decompress the output of ``compress_array``. The result is always a matrix."""
    n_rows, width = payload[:2]
    byte_planes = np.frombuffer(zstandard.decompress(payload[2:]), np.uint8).reshape(
        n_rows, width, -1
    )
    matrix = np.empty((n_rows, byte_planes.shape[2], width), np.uint8)
    for byte in range(width):
        matrix[:, :, byte] = byte_planes[:, byte]
    return matrix.view(f"<u{width}")[:, :, 0]


def lexicographic_ranks(fields: Iterable[np.ndarray]) -> np.ndarray:
    """Return the dense rank of each tuple, given one array per field.

    Uses a radix sort with the widest digits that fit in a 64-bit word alongside a position, because
    NumPy's ``sort`` on plain words is several times faster than ``argsort``.
    """
    fields = list(fields)
    n = len(fields[0])
    positions = np.arange(n, dtype=np.uint64)
    position_bits = n.bit_length()
    digits, order = _split_radix_digits(fields, 64 - position_bits), None
    for digit in digits:
        words = (digit if order is None else digit[order]) << position_bits
        words |= positions
        words.sort()
        permutation = (words & (2**position_bits - 1)).view(np.int64)
        order = permutation if order is None else order[permutation]
    is_new_rank = changes(
        words >> position_bits, *(digit[order] for digit in digits[:-1])
    )
    ranks = np.empty(n, np.int32)
    ranks[order] = np.cumsum(is_new_rank, dtype=np.int32) - 1
    return ranks


def _split_radix_digits(fields: list[np.ndarray], width: int) -> list[np.ndarray]:
    """Split each tuple into radix digits of ``width`` bits, least significant first."""
    digits = [np.zeros(len(fields[0]), np.uint64)]
    used_bits = 0
    for field in reversed(fields):
        n_bits = int(field.max(initial=0)).bit_length()
        remainder = field.astype(np.uint64)
        while used_bits + n_bits > width:
            digits[-1] |= (remainder & (2 ** (width - used_bits) - 1)) << used_bits
            digits.append(np.zeros_like(remainder))
            remainder = remainder >> (width - used_bits)
            n_bits = n_bits - (width - used_bits)
            used_bits = 0
        remainder <<= used_bits
        digits[-1] |= remainder
        used_bits += n_bits
    return digits


def mark_first_occurrences(ranks: np.ndarray) -> np.ndarray:
    """Return a boolean mask that is true at the first occurrence of each rank."""
    words = np.sort(ranks.astype(np.int64) << 32 | np.arange(len(ranks)))
    is_first = np.zeros(len(ranks), bool)
    is_first[words[changes(words >> 32)] & 0xFFFFFFFF] = True
    return is_first


def iter_block_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(len(batch)):
            yield batch[i : i + 1].to_pylist()[0]


def to_block_batch(section: int, block: int, values: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"section": [section], "block": [block], "values": [compress_array(values)]}
    )


@dataclass(frozen=True)
class SortSpec:
    """The configuration and stages of a distributed sort.

    ``tuples_of`` returns a block's tuples as the columns of a matrix, and ``ranks_of`` returns the dense ranks
    of any such matrix. The result for each tuple is an integer ID that preserves tuple order and equality or,
    with ``mark_first``, a flag for whether it is the first occurrence of that tuple in block order.
    """

    tuples_of: Callable[[dict], np.ndarray]
    ranks_of: Callable[[np.ndarray], np.ndarray]
    range_size: int
    mark_first: bool = False

    def samples(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_block_rows(batches):
            tuples = self.tuples_of(block)
            n_samples = -(-tuples.shape[1] * _SAMPLES_PER_RANGE // self.range_size)
            sample_indices = np.random.default_rng(block["block"]).integers(
                tuples.shape[1], size=n_samples
            )
            yield _build_message_batch(
                block["section"],
                [0],
                block["block"],
                [compress_array(tuples[:, sample_indices])],
            )

    def splitters(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for section, _, _, payloads in _group_messages_by_target(batches):
            sample = np.hstack(list(map(unpacked, payloads)))
            splitter_indices = np.argsort(self.ranks_of(sample))[
                _SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE
            ]
            yield pa.record_batch(
                {
                    "section": [section],
                    "splitters": [compress_array(sample[:, splitter_indices])],
                }
            )

    def requests(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit each block's distinct tuples, partitioned by key range, and the local rank of every tuple.

        The local ranks are sent to one of the target ranges, tagged with a negative origin, and returned unchanged.
        """
        for block in iter_block_rows(batches):
            splitters, tuples = unpacked(block["splitters"]), self.tuples_of(block)
            splitter_ranks, ranks = np.split(
                self.ranks_of(np.hstack((splitters, tuples))), [splitters.shape[1]]
            )
            is_present = np.zeros(len(splitter_ranks) + len(ranks), bool)
            is_present[ranks] = True
            prefix_counts = lengths_to_offsets(is_present)
            ranks, distinct_indices = prefix_counts[ranks], np.empty(
                prefix_counts[-1], np.int64
            )
            distinct_indices[ranks] = np.arange(len(ranks))
            bounds = [0, *prefix_counts[splitter_ranks], len(distinct_indices)]
            payloads = {
                target: compress_array(tuples.take(distinct_indices[start:end], axis=1))
                for target, (start, end) in enumerate(pairwise(bounds))
                if start < end
            }
            section = block["section"]
            block_id = block["block"]
            targets = list(payloads)
            yield _build_message_batch(
                section, targets, block_id, list(payloads.values())
            )
            yield _build_message_batch(
                section,
                [Random(block_id).choice(targets)],
                ~block_id,
                [compress_array(ranks)],
            )

    def replies(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rank_bits = (self.range_size - 1).bit_length() + _SPARE_BITS
        for section, target, origins, payloads in _group_messages_by_target(batches):
            n_echoed = bisect_left(origins, 0)
            if n_echoed:
                yield _build_message_batch(
                    section,
                    [~origin for origin in origins[:n_echoed]],
                    -1,
                    payloads[:n_echoed],
                )
            matrices = list(map(unpacked, payloads[n_echoed:]))
            ranks = self.ranks_of(np.hstack(matrices))
            if ranks.max() >> rank_bits:
                raise OverflowError("the sample left one key range far too wide")
            results = (
                mark_first_occurrences(ranks)
                if self.mark_first
                else ranks.astype(np.int64) | target << rank_bits
            )
            bounds = lengths_to_offsets([matrix.shape[1] for matrix in matrices])
            replies = [
                compress_array(results[start:end]) for start, end in pairwise(bounds)
            ]
            yield _build_message_batch(section, origins[n_echoed:], target, replies)

    def answers(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for section, block, _, payloads in _group_messages_by_target(batches):
            ranks, *replies = (unpacked(payload)[0] for payload in payloads)
            values = np.concatenate(replies)[ranks]
            yield to_block_batch(
                section,
                block,
                values & mark_first_occurrences(ranks) if self.mark_first else values,
            )


def distributed_sort(
    blocks: DataFrame, spec: SortSpec, scratch: ScratchTables
) -> DataFrame:
    """Sort the tuples of materialized blocks, returning ``section``, ``block`` and the compressed result ``values``."""

    def shuffle_by_target(messages: DataFrame) -> DataFrame:
        return messages.repartition("section", "target").sortWithinPartitions(
            "section", "target", "origin"
        )

    samples = shuffle_by_target(blocks.mapInArrow(spec.samples, _MESSAGES_SCHEMA))
    splitters = scratch.staged(
        samples.mapInArrow(spec.splitters, "section long, splitters binary")
    )
    requests = join_dimension(blocks, splitters, "section").mapInArrow(
        spec.requests, _MESSAGES_SCHEMA
    )
    replies = shuffle_by_target(requests).mapInArrow(spec.replies, _MESSAGES_SCHEMA)
    return shuffle_by_target(replies).mapInArrow(
        spec.answers, "section long, block long, values binary"
    )


def _build_message_batch(
    section: int, targets: list[int], origin: int, payloads: list[bytes]
) -> pa.RecordBatch:
    n = len(targets)
    return pa.record_batch(
        {
            "section": [section] * n,
            "target": targets,
            "origin": [origin] * n,
            "payload": payloads,
        }
    )


def _group_messages_by_target(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, int, list[int], list[bytes]]]:
    """Yield ``(section, target, origins, payloads)`` for each target. The messages must already be sorted."""
    messages = (message for batch in batches for message in batch.to_pylist())
    for (section, target), group in groupby(messages, itemgetter("section", "target")):
        origins, payloads = zip(*map(itemgetter("origin", "payload"), group))
        yield section, target, list(origins), list(payloads)
