"""Exact ordered window calculations for skewed keys that are too large for one task.

A plain window sends all rows of a key to one task. This module splits large keys into chunks at
sampled boundaries. Windows are evaluated within each chunk, and one summary row per chunk carries
values across the boundaries. The data is shuffled once, and the broadcast size is bounded by
``MAX_CHUNK_BOUNDARIES``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    greatest,
    last,
    lead,
    lit,
    max_by,
    min_by,
    pmod,
    sort_array,
    struct,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from sluicebox.operators.frames import with_pushdown_barrier
from sluicebox.operators.sizing import min_rows_per_task
from sluicebox.session import min_chunk_rows, shuffle_partitions
from sluicebox.workspace import staged

CHUNK_COLUMN = "_run"
IS_CHUNKED_COLUMN = "_is_cut"

MAX_CHUNK_BOUNDARIES = 65_535
_CHUNKS_PER_PARTITION = 16


@dataclass(frozen=True)
class WindowMeasure:
    """A window calculation that can be evaluated in chunks.

    ``along`` evaluates it over a window of either rows or chunk summaries. ``summarise``
    aggregates a chunk, given its values and their sort keys. ``combine`` merges the result within
    the row's chunk with the value carried over from the other chunks.
    """

    value: Column
    along: Callable[[Column, WindowSpec], Column]
    summarise: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def last_before(value: Column) -> WindowMeasure:
    """Return a measure for the last non-null value in the preceding rows."""
    return WindowMeasure(
        value,
        lambda values, window: last(values, ignorenulls=True).over(
            _preceding_rows(window)
        ),
        lambda values, sort_key: max_by(values, when(values.isNotNull(), sort_key)),
        coalesce,
    )


def max_before(value: Column) -> WindowMeasure:
    """Return a measure for the maximum over the preceding rows."""
    return WindowMeasure(
        value,
        lambda values, window: F.max(values).over(_preceding_rows(window)),
        lambda values, _: F.max(values),
        greatest,
    )


def sum_before(value: Column) -> WindowMeasure:
    """Return a measure for the sum over the preceding rows; 0 for the first row."""
    return WindowMeasure(
        value,
        lambda values, window: F.sum(values).over(_preceding_rows(window)),
        lambda values, _: F.sum(values),
        lambda chunk_sum, carry: zeroifnull(chunk_sum) + zeroifnull(carry),
    )


def previous_row(*columns: str) -> WindowMeasure:
    """Return a measure for the previous row's ``columns`` as a struct; null for the first row."""
    return last_before(struct(*columns))


def next_row(*columns: str) -> WindowMeasure:
    """Return a measure for the next row's ``columns`` as a struct; null for the last row."""
    return WindowMeasure(
        struct(*columns),
        lambda values, window: lead(values).over(window),
        min_by,
        coalesce,
    )


@dataclass(frozen=True)
class ChunkedWindow:
    """A window partitioned by ``keys`` in ascending ``order`` (nulls first), with a chunk index on each row."""

    runs: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    has_cuts: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        stage: bool = True,
    ) -> ChunkedWindow:
        """Split ``df`` into chunks. It is read several times, so disable ``stage`` only if it is cheap to recompute.

        Keys must not be null, and ``order`` must be unique within each key. Boundary rows are
        sampled by hash alone, so keys get boundaries in proportion to their size, and a recomputed
        task selects the same ones.
        """
        df = staged(df) if stage else df
        spark, row_count = df.sparkSession, df.count()
        if row_count <= min_rows_per_task(spark):
            return cls(
                df.withColumns({IS_CHUNKED_COLUMN: lit(False), CHUNK_COLUMN: lit(0)}),
                keys,
                order,
                has_cuts=False,
            )

        max_boundaries = min(
            2 * _CHUNKS_PER_PARTITION * shuffle_partitions(spark) - 1,
            MAX_CHUNK_BOUNDARIES,
        )
        rows_per_chunk = max(2 * row_count // max_boundaries, min_chunk_rows(spark))
        row_hash = xxhash64(*keys, *order)
        sort_key = struct(*order)
        boundaries = (
            df.where(pmod(row_hash, lit(rows_per_chunk)) == 0)
            .select(*keys, *order)
            .orderBy(row_hash, *keys, *order)
            .limit(max_boundaries)
            .groupBy(*keys)
            .agg(sort_array(collect_list(sort_key)).alias("_cuts"))
        )
        chunked = df.join(broadcast(boundaries), list(keys), "left").withColumns(
            {IS_CHUNKED_COLUMN: col("_cuts").isNotNull(), CHUNK_COLUMN: lit(0)}
        )
        # Binary search for the number of boundaries at or before the row, unrolled to stay in generated code.
        for bit in reversed(range(max_boundaries.bit_length())):
            candidate_index = col(CHUNK_COLUMN) + (1 << bit)
            reached_boundary = try_element_at("_cuts", candidate_index) <= sort_key
            chunked = chunked.withColumn(
                CHUNK_COLUMN,
                when(reached_boundary, candidate_index).otherwise(col(CHUNK_COLUMN)),
            )
        # Each step references the previous one three times, so block pushdown: inlining the steps
        # into a join or filter on the chunk index would grow the expression exponentially.
        return cls(
            chunked.drop("_cuts").withColumn(
                CHUNK_COLUMN, with_pushdown_barrier(col(CHUNK_COLUMN))
            ),
            keys,
            order,
            has_cuts=True,
        )

    def measure(self, **measures: WindowMeasure) -> ChunkedWindow:
        """Add one column per measure."""
        within_chunk = Window.partitionBy(
            *self.keys, IS_CHUNKED_COLUMN, CHUNK_COLUMN
        ).orderBy(*self.order)
        across_chunks = Window.partitionBy(*self.keys).orderBy(CHUNK_COLUMN)
        sort_key = struct(*self.order)
        carryover = (
            self.runs.where(IS_CHUNKED_COLUMN)
            .groupBy(*self.keys, CHUNK_COLUMN)
            .agg(
                *(
                    measure.summarise(measure.value, sort_key).alias(name)
                    for name, measure in measures.items()
                )
            )
            .select(
                *self.keys,
                CHUNK_COLUMN,
                *(
                    measure.along(col(name), across_chunks).alias(f"_carried_{name}")
                    for name, measure in measures.items()
                ),
            )
        )
        result = (
            self.runs.withColumns(
                {
                    name: measure.along(measure.value, within_chunk)
                    for name, measure in measures.items()
                }
            )
            .join(broadcast(carryover), [*self.keys, CHUNK_COLUMN], "left")
            .withColumns(
                {
                    name: measure.combine(col(name), col(f"_carried_{name}"))
                    for name, measure in measures.items()
                }
            )
        )
        return replace(
            self, runs=result.drop(*(f"_carried_{name}" for name in measures))
        )

    def where(self, condition: Column) -> ChunkedWindow:
        """Filter the rows. Subsequent measures reuse the chunks and need no additional shuffle."""
        return replace(self, runs=self.runs.where(condition))

    @property
    def rows(self) -> DataFrame:
        return self.runs.drop(IS_CHUNKED_COLUMN, CHUNK_COLUMN)
