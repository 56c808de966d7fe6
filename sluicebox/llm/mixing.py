"""Mix data sources to target weights by sampling fixed-size token blocks.

Each source's documents are arranged in seeded random order on a ring that is divided into blocks.
Sainte-Laguë apportionment gives each source an integer quota of blocks per shard. Starting from a
seeded first block, the shards take their quotas in order, wrapping around the ring when a source is
upsampled. The selected blocks are contiguous, so at most two documents per source are split.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    element_at,
    explode,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    posexplode,
    regexp_count,
    sequence,
    transform,
    xxhash64,
)

from sluicebox.llm.apportionment import allocate_capped_shares, compute_shard_quotas
from sluicebox.llm.frames import (
    WORD_PATTERN,
    join_annotations,
    unnest_input_columns,
    doc_id,
    nest_input_columns,
    text_or_empty,
    with_offsets,
)
from sluicebox.workspace import staged

Weights = Mapping[str | None, float] | Callable[[Sequence[str | None]], Sequence[float]]

_DOCUMENT_KEY = ["doc_id", "draw"]
_ROWS_PER_CELL = 64


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for a data mix.

    ``sources`` holds each source's ``source_size``, ``target`` and ``quotas`` (blocks per shard).
    ``selection`` holds each distinct document's ``size``, its sampled token count (``taken``) and the
    shard of each full copy (``shards``). Duplicate rows are stored once, with their count in ``rows``.
    """

    sources: DataFrame
    selection: DataFrame
    seed: int

    def report(self) -> DataFrame:
        """Return one row per input row with its sampled tokens and copies, and its source's size and target."""
        exploded = self.selection.withColumn(
            "repeat", explode(sequence(lit(1), "rows"))
        )
        return exploded.join(broadcast(self.sources), "source_number").select(
            "doc_id",
            "size",
            "source_size",
            "target",
            "taken",
            "source",
            F.size("shards").alias("copies"),
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the mixed corpus, with one row per ``copy`` of each selected document and that copy's ``shard``.

        Texts are never truncated. A partially selected document is included if its middle token is selected.
        """
        selected = self.selection.where(F.size("shards") > 0).select(
            *_DOCUMENT_KEY, "shards"
        )
        annotated = join_annotations(
            nest_input_columns(docs, doc_id(), _seeded_document_hash(self.seed)),
            selected,
            _DOCUMENT_KEY,
        )
        copies = annotated.select("row", posexplode("shards").alias("copy", "shard"))
        return unnest_input_columns(copies, copy=col("copy"), shard=col("shard"))


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    *,
    budget_share: float = 1.0,
    max_repeats: int = 2,
    block_tokens: int = 128,
    n_shards: int = 8,
    size: Column | None = None,
    seed: int = 0,
    max_sources: int = 100_000,
) -> MixPlan:
    """Plan a mix with a budget of ``budget_share`` times the tokens in ``docs``, which must have a ``source`` column.

    ``weights`` is either a mapping from source to weight (0 if missing) or a function that takes all
    sources, sorted by code point with null last, and returns their weights. Each target is capped at
    ``max_repeats`` times the source size, and the excess is redistributed by weight. ``size`` is a
    row's token count and defaults to its word count. One row per source is collected and broadcast,
    so more than ``max_sources`` sources raises ``ValueError``.

    Null sources and null ids are treated as regular values. A null or empty text has no tokens and is
    never selected. A text may span any number of blocks. Duplicate rows all count towards the totals
    and split their sampled tokens evenly. Empty input produces an empty mix.
    """
    size = (
        regexp_count(text_or_empty(), lit(WORD_PATTERN))
        if size is None
        else coalesce(size, lit(0))
    )
    doc_sizes = docs.select(
        doc_id(),
        _seeded_document_hash(seed),
        col("source").cast("string"),
        size.cast("long").alias("size"),
    )
    distinct_docs = staged(
        doc_sizes.groupBy(*doc_sizes.columns).agg(count("*").alias("rows"))
    )
    distinct_docs = distinct_docs.withColumn("tokens", col("size") * col("rows"))

    source_totals = distinct_docs.groupBy("source").agg(
        F.sum("tokens").alias("tokens"), count("*").alias("units")
    )
    source_totals = sorted(
        source_totals.take(max_sources + 1),
        key=lambda row: (row.source is None, row.source),
    )
    if len(source_totals) > max_sources:
        raise ValueError(
            f"more than {max_sources} sources; group them or raise max_sources"
        )
    names = [row.source for row in source_totals]
    sizes = np.array([row.tokens for row in source_totals], np.int64)
    cell_counts = np.array(
        [row.units // _ROWS_PER_CELL + 1 for row in source_totals], np.int64
    )
    targets = allocate_capped_shares(
        budget_share * sizes.sum(),
        _resolve_weights(names, weights),
        max_repeats * sizes.astype(float),
    )
    sources = pa.table(
        {
            "source": pa.array(names, pa.string()),
            "source_number": np.arange(len(names)),
            "source_size": sizes,
            "target": targets,
            "quotas": pa.array(
                compute_shard_quotas(targets, block_tokens, n_shards).tolist(),
                pa.list_(pa.int64()),
            ),
            "first_block": np.random.default_rng(seed).integers(
                np.maximum(sizes // block_tokens, 1)
            ),
            "cells": cell_counts,
        }
    )
    sources = docs.sparkSession.createDataFrame(sources)
    ring = _assign_ring_offsets(
        distinct_docs, sources, int(cell_counts.max(initial=1))
    ).join(broadcast(sources), "source_number")
    return MixPlan(
        sources, staged(_compute_selection(ring, block_tokens, max_repeats)), seed
    )


def _seeded_document_hash(seed: int) -> Column:
    source = col("source").cast("string")
    return xxhash64(lit(seed), doc_id(), isnull(source), source, text_or_empty()).alias(
        "draw"
    )


def _resolve_weights(names: Sequence[str | None], weights: Weights) -> np.ndarray:
    values = np.array(
        (
            weights(names)
            if callable(weights)
            else [weights.get(name, 0) for name in names]
        ),
        float,
    )
    if len(values) != len(names) or not (np.isfinite(values) & (values >= 0)).all():
        raise ValueError("every source needs a finite weight that is not negative")
    return values


def _assign_ring_offsets(
    distinct_docs: DataFrame, sources: DataFrame, max_cells: int
) -> DataFrame:
    """Add each document's ``start`` offset on its source's ring.

    The running sum is computed per hash bucket (``cell``), so window partitions stay small even for large sources.
    """
    source_lookup = sources.select(
        col("source").alias("name"), "source_number", "cells"
    )
    bucketed = distinct_docs.join(
        broadcast(source_lookup), col("source").eqNullSafe(col("name"))
    ).select(
        *_DOCUMENT_KEY,
        "size",
        "rows",
        "tokens",
        "source_number",
        pmod("draw", "cells").alias("cell"),
    )
    cell_key = ["source_number", "cell"]
    cell_totals = bucketed.groupBy(*cell_key).agg(F.sum("tokens").alias("tokens"))
    cell_offsets = with_offsets(
        cell_totals, "cell", "tokens", max_cells, by=["source_number"]
    ).drop("tokens")
    running_window = (
        Window.partitionBy(*cell_key)
        .orderBy("draw", "doc_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    start = col("offset") + F.sum("tokens").over(running_window) - col("tokens")
    return bucketed.join(cell_offsets, cell_key).withColumn("start", start)


def _compute_selection(
    ring: DataFrame, block_tokens: int, max_repeats: int
) -> DataFrame:
    """Compute each document's sampled tokens and shards. Positions are token offsets from the first selected block."""
    ring_length = greatest("source_size", lit(1))
    tokens = col("tokens")
    shard_starts = aggregate(
        "quotas",
        array(lit(0).cast("long")),
        lambda starts, quota: array_append(
            starts, element_at(starts, -1) + quota * block_tokens
        ),
    )
    ring = ring.withColumns(
        {
            "shard_starts": shard_starts,
            "place": pmod(
                col("start") - col("first_block") * block_tokens, ring_length
            ),
        }
    ).withColumn(
        "chosen",
        least(element_at("shard_starts", -1), max_repeats * col("source_size")),
    )
    position = col("place")
    selected_tokens = col("chosen")

    def count_partial_epoch_tokens(end: Column) -> Column:
        """Count the tokens before ``end`` that fall in the final, partial pass over the ring."""
        remainder = selected_tokens % ring_length
        return least(end, remainder) + least(
            greatest(end - ring_length, lit(0)), remainder
        )

    sampled_tokens = (
        _int_div(selected_tokens, ring_length) * tokens
        + count_partial_epoch_tokens(position + tokens)
        - count_partial_epoch_tokens(position)
    )
    midpoint = (position + _int_div(tokens, lit(2))) % ring_length
    copy_offsets = transform(
        sequence(lit(0), lit(max_repeats - 1)),
        lambda epoch: midpoint + epoch * ring_length,
    )
    shards = transform(
        F.filter(
            copy_offsets, lambda offset: (offset < selected_tokens) & (tokens > 0)
        ),
        lambda offset: F.size(F.filter("shard_starts", lambda start: start <= offset))
        - 1,
    )
    return ring.select(
        *_DOCUMENT_KEY,
        "source_number",
        "size",
        "rows",
        _int_div(sampled_tokens, col("rows")).alias("taken"),
        shards.alias("shards"),
    )


def _int_div(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)
