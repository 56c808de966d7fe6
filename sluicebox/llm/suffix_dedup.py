"""Exact substring deduplication with a distributed suffix array.

1. Filter out text that cannot be a duplicate (see ``anchors``). The remaining candidate substrings are
   called *pieces*. Identical pieces are sorted only once.
2. Equal windows have the same anchor, so pieces are partitioned by anchor into independent *sections*. They
   are packed into blocks such that any two equal windows appear in corpus order.
3. Sort the suffixes of each section across the cluster (see ``difference_cover``) and compare each suffix
   with its predecessor.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    inline,
    lag,
    lead,
    lit,
    pmod,
    posexplode,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from sluicebox.functions.conditions import holds
from sluicebox.llm.anchors import anchor_runs
from sluicebox.llm.arrays import (
    changes,
    flatten_text_bytes,
    to_list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    slice_batches,
)
from sluicebox.llm.difference_cover import find_first_occurrences
from sluicebox.llm.frames import (
    UNCOMPRESSED_PARQUET_OPTIONS,
    join_annotations,
    unnest_input_columns,
    doc_id,
    nest_input_columns,
    low_footprint_conf,
    split_by_bloom_filter,
    text_or_empty,
)
from sluicebox.llm.tuple_ranks import compress_array, unpacked
from sluicebox.operators.frames import alias_columns, union_all
from sluicebox.operators.joins import anti_join_null_safe
from sluicebox.workspace import ScratchTables, staged

_DOCUMENT_KEY = ["doc_id", "version"]
_POSITION_KEY = [*_DOCUMENT_KEY, "start"]
_CHUNK_KEY = [*_DOCUMENT_KEY, "base"]
_SPANS_SCHEMA = "doc_id long, version long, start long, end long"
_BLOCKS_SCHEMA = """section long, block long, values binary, wanted binary,
             pieces array<struct<doc_id: long, version: long, start: long, end: long>>"""
_BLOCKS_PER_SECTION = 64
# Sections are sorted in up to this many sequential passes to reduce peak disk usage.
_NUM_PASSES = 3
_SECTIONS_PER_PASS = 6


def drop_repeated_passages(
    docs: DataFrame, *, min_bytes: int = 100, block_bytes: int = 2**18
) -> DataFrame:
    """Remove repeated substrings of at least ``min_bytes`` UTF-8 bytes from each text, keeping the first occurrence.

    A byte is removed if it is covered by a substring of that length that also starts earlier, either in a
    document with a smaller id or in the same text (overlaps included). Substrings never cross document
    boundaries and are matched against the original input. Adds ``spans``, the maximal removed ranges as
    ``start`` and ``end`` byte offsets, and ``kept``, the remaining bytes. ``kept`` is binary because a span
    boundary may fall inside a multi-byte character.

    Null texts are treated as empty, and long texts are never truncated. Null ids sort first. Different
    texts with the same id are ordered by text hash. Rows with the same id and text count as one document,
    so they get the same result and are not deduplicated against each other.
    """
    if min_bytes < 1 or block_bytes < 256:
        raise ValueError("need min_bytes >= 1 and block_bytes >= 256")
    key_columns = doc_id(), xxhash64(text_or_empty()).alias("version")
    texts_df = docs.select(*key_columns, text_or_empty().cast("binary").alias("text"))
    with low_footprint_conf(docs.sparkSession), ScratchTables() as scratch:
        pieces_df, duplicate_spans_df = _extract_distinct_pieces(
            texts_df, min_bytes, block_bytes, scratch
        )
        n_bytes = pieces_df.agg(F.sum(col("end") - col("start"))).first()[0] or 0
        n_sections = math.ceil(n_bytes / (_BLOCKS_PER_SECTION * block_bytes))
        n_passes = min(math.ceil(n_sections / _SECTIONS_PER_PASS), _NUM_PASSES)
        sectioned_df = pieces_df.withColumn(
            "section", pmod(xxhash64("home"), lit(n_sections))
        )
        repeated_span_dfs = [
            _find_repeated_spans(
                sectioned_df.where(col("section") % n_passes == pass_idx),
                min_bytes,
                block_bytes,
                scratch,
            )
            for pass_idx in range(n_passes)
        ]
        spans_by_doc = _merge_overlapping_spans(
            union_all([duplicate_spans_df, *repeated_span_dfs]), _DOCUMENT_KEY
        ).groupBy(*_DOCUMENT_KEY)
        removals_df = staged(
            spans_by_doc.agg(
                sort_array(collect_list(struct("start", "end"))).alias("spans")
            )
        )

    annotated_df = join_annotations(
        nest_input_columns(docs, *key_columns), removals_df, _DOCUMENT_KEY
    )
    spans = coalesce("spans", array().cast(removals_df.schema["spans"].dataType))
    return unnest_input_columns(
        annotated_df,
        spans=spans,
        kept=_remove_spans(text_or_empty("row.text").cast("binary"), spans),
    )


def _extract_distinct_pieces(
    texts_df: DataFrame,
    length: int,
    windows_per_chunk: int,
    output_scratch: ScratchTables,
) -> tuple[DataFrame, DataFrame]:
    """Return the first occurrence of each distinct piece, and the spans of later exact duplicates.

    Long texts are split into overlapping chunks. Identical chunks are processed only at their first occurrence.
    """
    chunks_df = (
        texts_df.where(F.length("text") >= length)
        .withColumn(
            "base",
            explode(expr(f"sequence(0, length(text) - {length}, {windows_per_chunk})")),
        )
        .withColumn(
            "text", expr(f"substring(text, base + 1, {windows_per_chunk + length - 1})")
        )
    )
    with ScratchTables() as scratch:
        hashed_chunks_df = _select_substrings(chunks_df, col("base"), col("text"))
        schema = (
            f"{_SPANS_SCHEMA}, digest binary, anchors array<long>, starts array<int>"
        )
        anchors_df = scratch.staged(
            hashed_chunks_df.mapInArrow(partial(anchor_runs, length=length), schema),
            **UNCOMPRESSED_PARQUET_OPTIONS,
        )
        duplicate_chunks_df = output_scratch.staged(
            _find_duplicate_spans(anchors_df, scratch)
        )
        candidates_df = scratch.staged(
            _find_candidate_ranges(
                _exclude_positions(anchors_df, duplicate_chunks_df), length, scratch
            )
        )
        scratch.release(anchors_df)

        ranges_df = join_annotations(chunks_df, candidates_df, _CHUNK_KEY).select(
            "*", inline("stretches")
        )
        piece_text = expr(f"substring(text, start + 1, end - start + {length - 1})")
        pieces_df = scratch.staged(
            _select_substrings(ranges_df, expr("base + start"), piece_text, "home")
        )
        duplicate_pieces_df = output_scratch.staged(
            _find_duplicate_spans(pieces_df, scratch)
        )
        distinct_pieces_df = output_scratch.staged(
            _exclude_positions(pieces_df, duplicate_pieces_df).drop("digest").distinct()
        )
        return distinct_pieces_df, duplicate_chunks_df.union(duplicate_pieces_df)


def _select_substrings(
    df: DataFrame, start: Column, text: Column, *passthrough_columns: str
) -> DataFrame:
    """Select a substring of each text along with its ``start``, ``end`` and SHA-256 ``digest``."""
    substrings_df = df.select(
        *_DOCUMENT_KEY,
        *passthrough_columns,
        *alias_columns(start=start.cast("long"), text=text),
    )
    return substrings_df.withColumns(
        {"end": col("start") + F.length("text"), "digest": unhex(sha2("text", 256))}
    )


def _find_duplicate_spans(
    substrings_df: DataFrame, scratch: ScratchTables
) -> DataFrame:
    position = struct(*_POSITION_KEY)
    duplicate_digests_df = (
        substrings_df.groupBy("digest")
        .agg(*alias_columns(first=F.min(position), copies=F.count("*")))
        .where("copies > 1")
    )
    return (
        substrings_df.join(scratch.staged(duplicate_digests_df), "digest")
        .where(position != col("first"))
        .select(*_POSITION_KEY, "end")
    )


def _exclude_positions(substrings_df: DataFrame, duplicates_df: DataFrame) -> DataFrame:
    candidates_df, unmatched_df = split_by_bloom_filter(
        substrings_df, duplicates_df, _POSITION_KEY
    )
    return anti_join_null_safe(candidates_df, duplicates_df, _POSITION_KEY).union(
        unmatched_df
    )


def _find_candidate_ranges(
    anchors_df: DataFrame, length: int, scratch: ScratchTables
) -> DataFrame:
    """Return, per chunk, the window ranges (``stretches``) whose anchors also occur elsewhere and share a ``home``.

    An anchor's ``home`` is its partition key: the minimum hash of the texts that contain it. It is constant
    across a shared passage, so the passage stays in one piece and its occurrences are co-located.
    """
    runs_df = anchors_df.select(
        "*", posexplode("anchors").alias("run", "anchor")
    ).selectExpr(
        *_DOCUMENT_KEY,
        "int(start) AS base",
        "anchor",
        f"coalesce(get(starts, run + 1), int(end - start - {length - 1})) AS end",
        "starts[run] AS start",
    )
    anchor_keys_df = runs_df.groupBy("anchor").agg(
        *alias_columns(runs=F.count("*"), home=F.min(F.hash("version")))
    )
    anchor_keys_df = scratch.staged(anchor_keys_df.where("runs > 1").drop("runs"))
    candidates_df = split_by_bloom_filter(runs_df, anchor_keys_df, ["anchor"])[0].join(
        anchor_keys_df.hint("shuffle_hash"), "anchor"
    )
    merged_df = _merge_overlapping_spans(candidates_df, [*_CHUNK_KEY, "home"])
    return merged_df.groupBy(*_CHUNK_KEY).agg(
        collect_list(struct("start", "end", "home")).alias("stretches")
    )


def _find_repeated_spans(
    pieces_df: DataFrame, length: int, block_bytes: int, output_scratch: ScratchTables
) -> DataFrame:
    """Return the spans covered by repeated windows in the given pieces."""
    sort_keys = ["section", "home", *_POSITION_KEY]
    sorted_df = pieces_df.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    with ScratchTables() as scratch:
        blocks_df = scratch.staged(
            sorted_df.mapInArrow(
                partial(_blocks, length=length, block_bytes=block_bytes), _BLOCKS_SCHEMA
            )
        )
        first_occurrences_df = find_first_occurrences(
            blocks_df, length, block_bytes, scratch
        )
        joined_df = first_occurrences_df.join(
            blocks_df.select("block", "pieces"), "block"
        )
        return output_scratch.staged(
            joined_df.mapInArrow(
                partial(_repeated_windows_to_spans, length=length), _SPANS_SCHEMA
            )
        )


def _blocks(
    batches: Iterable[pa.RecordBatch], length: int, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate pieces into blocks. ``wanted`` marks the suffixes whose window lies within a single piece."""
    block_ids = count(TaskContext.get().partitionId() << 32)
    for batch in slice_batches(batches, block_bytes):
        sections = batch["section"].to_numpy()
        for start, end in pairwise([*np.flatnonzero(changes(sections)), len(batch)]):
            data, offsets = flatten_text_bytes(batch["text"][start:end])
            suffix_mask = np.zeros(len(data), bool)
            suffix_mask[concat_ranges(offsets[:-1], np.diff(offsets) - length + 1)] = (
                True
            )
            yield pa.record_batch(
                {
                    "section": sections[start : start + 1],
                    "block": [next(block_ids)],
                    "values": [compress_array(data)],
                    "wanted": [compress_array(suffix_mask)],
                    "pieces": to_list_array(
                        batch[start:end]
                        .select([*_POSITION_KEY, "end"])
                        .to_struct_array(),
                        [0, end - start],
                    ),
                }
            )


def _repeated_windows_to_spans(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Emit one span for each run of consecutive windows in a piece that are not first occurrences."""
    for batch in batches:
        for packed_flags, piece_list in zip(batch["values"], batch["pieces"]):
            is_first, pieces = unpacked(packed_flags.as_py())[0], piece_list.values
            starts = pieces.field("start").to_numpy()
            offsets = lengths_to_offsets(
                pieces.field("end").to_numpy() - starts - length + 1
            )
            run_bounds = np.append(
                np.flatnonzero(changes(is_first, offsets_to_segment_ids(offsets))),
                len(is_first),
            )
            repeated_runs = np.flatnonzero(is_first[run_bounds[:-1]] == 0)
            piece_indices = (
                np.searchsorted(offsets, run_bounds[repeated_runs], "right") - 1
            )
            shift = starts[piece_indices] - offsets[piece_indices]
            span_columns = {
                "start": run_bounds[repeated_runs] + shift,
                "end": run_bounds[repeated_runs + 1] + shift + length - 1,
            }
            yield pa.record_batch(
                {name: pieces.field(name).take(piece_indices) for name in _DOCUMENT_KEY}
                | span_columns
            )


def _merge_overlapping_spans(spans_df: DataFrame, keys: list[str]) -> DataFrame:
    """Merge adjacent or overlapping spans per key. Spans come from runs of windows, so they are never nested."""
    window_spec = Window.partitionBy(*keys).orderBy("start")
    is_group_start = ~holds(lag("end").over(window_spec) >= col("start"))
    is_group_end = ~holds(lead("start").over(window_spec) <= col("end"))
    boundaries_df = spans_df.select(
        *keys, "start", "end", *alias_columns(opens=is_group_start, closes=is_group_end)
    ).where("opens OR closes")
    merged_end = when(col("closes"), col("end")).otherwise(
        lead("end").over(window_spec)
    )
    return (
        boundaries_df.withColumn("end", merged_end)
        .where("opens")
        .select(*keys, "start", "end")
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Return the bytes outside the spans. Joins them as strings, which takes one pass and does not validate UTF-8."""
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], 2**31 - 2)

    def extract_gaps(full_text: Column) -> Column:
        return zip_with(
            starts,
            ends,
            lambda start, end: substring(full_text, start + 1, end - start).cast(
                "string"
            ),
        )

    return array_join(transform(array(text), extract_gaps)[0], "").cast("binary")
