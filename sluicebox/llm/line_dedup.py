"""Line-level deduplication across documents, for boilerplate such as navigation, licence and cookie notices.

The texts are read in three passes. The first builds two Bloom filters over the lines, tracking bits set
at least once and at least twice. The second shuffles only the candidate lines that match the set-twice
filter and computes their exact document counts. The third rewrites the documents that have lines to drop.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    count_distinct,
    isnull,
    lit,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from sluicebox.llm.arrays import (
    changes,
    splitmix64,
    offsets_to_segment_ids,
    slice_batches,
)
from sluicebox.llm.frames import (
    join_annotations,
    unnest_input_columns,
    doc_id,
    nest_input_columns,
    text_or_empty,
)
from sluicebox.operators.joins import join_dimension
from sluicebox.operators.sizing import estimate_size_bytes
from sluicebox.workspace import ScratchTables, staged

_WHITE_SPACE = " \t\n\v\f\r"
_NUM_BLOOM_HASHES = 3
_SEGMENT_BITS = 2**18
_INPUT_BYTES_PER_BIT = 16
_SLICE_BYTES = 8 * 2**20


def drop_repeated_lines(
    docs: DataFrame,
    *,
    min_chars: int = 40,
    min_documents: int = 2,
    keep: Literal["first", "last"] = "first",
    max_filter_bytes: int = 2**27,
) -> DataFrame:
    """Remove repeated lines from ``text`` and add ``n_lines`` and ``n_dropped`` columns.

    Lines are keyed by trimming whitespace and lowercasing A-Z. If a key has at least ``min_chars``
    code points and occurs under at least ``min_documents`` distinct ids, its lines are dropped from
    every document except the one with the smallest (``keep="first"``) or largest id.

    Returns one row per input row. A null or empty text counts as one empty line and is unchanged.
    Rows with the same id count as one document, and a null id sorts before all others. Texts are
    never truncated. The broadcast Bloom filter scales with the input up to ``max_filter_bytes``; an
    undersized filter shuffles more lines but gives the same result.
    """
    if min_documents < 2 or min_chars < 1 or keep not in ("first", "last"):
        raise ValueError(
            "need min_documents >= 2, min_chars >= 1, and keep 'first' or 'last'"
        )
    key_columns = doc_id(), xxhash64(text_or_empty()).alias("version")
    texts = docs.select(*key_columns, text_or_empty())
    duplicate_filter = docs.sparkSession.sparkContext.broadcast(
        _build_duplicate_filter(texts, min_chars, max_filter_bytes)
    )
    with ScratchTables() as scratch:
        find_candidates = partial(
            _find_candidate_lines, twice=duplicate_filter, min_chars=min_chars
        )
        candidates = scratch.staged(
            texts.mapInArrow(
                find_candidates, "key binary, doc_id long, version long, line int"
            )
        )
        lines_to_drop = staged(_find_lines_to_drop(candidates, min_documents, keep))
    duplicate_filter.unpersist()

    annotated = join_annotations(
        nest_input_columns(docs, *key_columns), lines_to_drop, ["doc_id", "version"]
    )
    annotated = annotated.withColumn("lines", split(text_or_empty("row.text"), "\n"))
    retained_indices = array_except(sequence(lit(0), size("lines") - 1), "lost")
    deduplicated_text = array_join(
        transform(retained_indices, lambda i: col("lines")[i]), "\n"
    )
    return unnest_input_columns(
        annotated,
        text=when(isnull("lost"), col("row.text")).otherwise(deduplicated_text),
        n_lines=size("lines").cast("long"),
        n_dropped=coalesce(array_size("lost"), lit(0)).cast("long"),
    )


def _find_lines_to_drop(
    candidates: DataFrame, min_documents: int, keep: str
) -> DataFrame:
    """Return the line numbers to drop from each text. Ids are wrapped in a struct so aggregates include null ids."""
    id_struct = struct("doc_id")
    retained_id = F.min(id_struct) if keep == "first" else F.max(id_struct)
    duplicate_keys = (
        candidates.groupBy("key")
        .agg(count_distinct(id_struct).alias("documents"), retained_id.alias("keeper"))
        .where(col("documents") >= min_documents)
        .select("key", "keeper")
    )
    lines_to_drop = join_dimension(candidates, duplicate_keys, "key").where(
        ~col("doc_id").eqNullSafe(col("keeper.doc_id"))
    )
    return lines_to_drop.groupBy("doc_id", "version").agg(
        collect_set("line").alias("lost")
    )


def _build_duplicate_filter(
    texts: DataFrame, min_chars: int, max_filter_bytes: int
) -> np.ndarray:
    """Build the packed Bloom filter of bits set at least twice. Executors merge the partial filters by segment."""
    target_bits = min(
        estimate_size_bytes(texts.select("text")) // _INPUT_BYTES_PER_BIT,
        8 * max_filter_bytes,
    )
    n_segments = max(target_bits // _SEGMENT_BITS, 1)
    build_filters = partial(
        _build_partial_filters, n_bits=n_segments * _SEGMENT_BITS, min_chars=min_chars
    )
    merged = (
        texts.select("text")
        .mapInArrow(build_filters, "segment long, once binary, twice binary")
        .repartition("segment")
        .sortWithinPartitions("segment")
        .mapInArrow(_merge_filters, "segment long, bits binary")
    )
    bits = np.zeros((n_segments, _SEGMENT_BITS // 8), np.uint8)
    for segment, packed in merged.collect():
        bits[segment] = np.frombuffer(packed, np.uint8)
    return bits.ravel()


class _EligibleLines(NamedTuple):
    """The lines in a batch that meet the minimum length for deduplication."""

    rows: np.ndarray
    numbers: np.ndarray
    keys: list[bytes]

    @classmethod
    def of(cls, texts: pa.Array, min_chars: int) -> _EligibleLines:
        lines = pc.split_pattern(pc.ascii_lower(texts), "\n")
        keys = pc.ascii_trim(lines.flatten(), _WHITE_SPACE)
        offsets = lines.offsets.to_numpy()
        eligible = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_chars)
        rows = offsets_to_segment_ids(offsets)[eligible]
        return cls(
            rows,
            eligible - offsets[rows],
            keys.take(eligible).cast(pa.large_binary()).to_pylist(),
        )

    def positions(self, n_bits: int) -> np.ndarray:
        """Return each line's Bloom filter bit positions, with one row per hash function."""
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.keys), np.uint64, len(self.keys)
        )
        return (
            splitmix64(hashes + np.arange(_NUM_BLOOM_HASHES, dtype=np.uint64)[:, None])
            % n_bits
        ).astype(np.int64)


def _build_partial_filters(
    batches: Iterable[pa.RecordBatch], n_bits: int, min_chars: int
) -> Iterator[pa.RecordBatch]:
    """Build both filters for each batch. They are sparse, so each segment is serialised as its set bit positions."""
    for batch in slice_batches(batches, _SLICE_BYTES):
        bits, counts = np.unique(
            _EligibleLines.of(batch["text"], min_chars).positions(n_bits),
            return_counts=True,
        )
        segments, bit_offsets = bits // _SEGMENT_BITS, (bits % _SEGMENT_BITS).astype(
            np.uint32
        )
        starts = np.flatnonzero(changes(segments))
        segment_slices = [slice(*bounds) for bounds in pairwise([*starts, len(bits)])]
        once = pa.array(
            [bit_offsets[span].tobytes() for span in segment_slices], pa.binary()
        )
        twice = pa.array(
            [bit_offsets[span][counts[span] > 1].tobytes() for span in segment_slices],
            pa.binary(),
        )
        yield pa.record_batch(
            {"segment": segments[starts], "once": once, "twice": twice}
        )


def _merge_filters(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge partial filters by segment, keeping the bits set twice in one filter or set in at least two."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for segment, group in groupby(rows, lambda row: row["segment"]):
        once, twice = np.zeros((2, _SEGMENT_BITS), bool)
        for row in group:
            set_bits = np.frombuffer(row["once"], np.uint32)
            twice[set_bits] |= once[set_bits]
            twice[np.frombuffer(row["twice"], np.uint32)] = True
            once[set_bits] = True
        yield pa.record_batch(
            {
                "segment": [segment],
                "bits": [np.packbits(twice, bitorder="little").tobytes()],
            }
        )


def _find_candidate_lines(
    batches: Iterable[pa.RecordBatch], twice: Broadcast, min_chars: int
) -> Iterator[pa.RecordBatch]:
    """Yield the lines that match the set-twice Bloom filter, identified by the SHA-256 of their key."""
    for batch in slice_batches(batches, _SLICE_BYTES):
        lines = _EligibleLines.of(batch["text"], min_chars)
        positions = lines.positions(8 * len(twice.value))
        candidates = np.flatnonzero(
            ((twice.value[positions >> 3] >> (positions & 7)) & 1).all(axis=0)
        )
        yield pa.record_batch(
            {
                "key": pa.array(
                    [hashlib.sha256(lines.keys[i]).digest() for i in candidates],
                    pa.binary(),
                ),
                "doc_id": batch["doc_id"].take(lines.rows[candidates]),
                "version": batch["version"].take(lines.rows[candidates]),
                "line": lines.numbers[candidates].astype(np.int32),
            }
        )
