"""Top-N selection per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number


def top_n_per_group(
    df: DataFrame, group_col: str, order_by: Sequence[Column], limit: int, rank_col: str
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their 1-based row number in ``rank_col``.

    Spark applies a limit on ``row_number`` in every task before the shuffle, so even a heavily
    skewed group is never shuffled in full. This only applies up to ``windowGroupLimitThreshold``.
    """
    max_limit = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if limit > max_limit:
        raise ValueError(
            f"at most {max_limit} rows per group can be picked before the shuffle, not {limit}"
        )
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    )
    return ranked.where(col(rank_col) <= limit)
