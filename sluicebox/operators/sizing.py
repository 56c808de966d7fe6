"""Heuristics based on data size. They affect only performance, never results."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from sluicebox.session import min_chunk_rows, shuffle_partitions

# The smallest file split that Spark assigns to a task.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024
_MAX_RANGES = 128


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the size estimate shown by ``explain("cost")``, which for stored data is based on file sizes."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size is within the session's broadcast threshold."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def min_rows_per_task(spark: SparkSession) -> int:
    """Return the row count (80,000 by default) up to which a single task is faster than splitting the work."""
    return 8 * min_chunk_rows(spark)


def is_small_scan(scan: DataFrame) -> bool:
    """Return whether a scan is too small to be split across even half of the cores."""
    return (
        2 * estimate_size_bytes(scan)
        < _MIN_SPLIT_BYTES * scan.sparkSession.sparkContext.defaultParallelism
    )


def compute_covering_ranges(
    df: DataFrame, value: Column, width: int
) -> list[tuple[int, int]]:
    """Return at most 128 inclusive ranges that cover every non-null integer ``value``.

    Values are bucketed by ``width``, which is increased if it produces too many ranges.
    """
    values = df.select(value.alias("value")).dropna()
    while True:
        buckets = (
            values.groupBy(expr(f"value div {width}"))
            .agg(F.min("value"), F.max("value"))
            .take(_MAX_RANGES + 1)
        )
        if len(buckets) <= _MAX_RANGES:
            return sorted((low, high) for _, low, high in buckets)
        width *= _MAX_RANGES


def limit_sketch_partitions(df: DataFrame) -> DataFrame:
    """Cap the partition count, so that the number of sketches a task merges scales with the cluster, not the data."""
    return df.coalesce(4 * shuffle_partitions(df.sparkSession))


def compact_for_write(cached_df: DataFrame, row_count: int) -> DataFrame:
    """Coalesce to as few partitions as ``row_count`` needs, so that small batches do not create many small files."""
    return cached_df.coalesce(
        math.ceil(row_count / min_rows_per_task(cached_df.sparkSession))
    )
