"""Micro-batch metrics and alerts for on-call monitoring. Duplicate rows from batch retries are counted once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, try_divide

from sluicebox.defaults import PREVIEW_ROWS
from sluicebox.functions.conditions import holds
from sluicebox.functions.exact import to_wide_decimal
from sluicebox.operators.ranking import top_n_per_group
from sluicebox.operators.rules import (
    CORE_RULES,
    EXTENDED_RULES,
    PREVIEW_COLUMNS,
    Rule,
    conditions,
    preview_sort_order,
    with_rejection_reason_at_batch_time,
)
from sluicebox.operators.sequences import ChunkedWindow, sum_before
from sluicebox.registry import job
from sluicebox.schemas import SILVER
from sluicebox.sources.tables import read_table


@job
def batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clean and rejected rows per batch under the core rules, and alert on any rejection."""
    reason = col("rejection_reason")
    return (
        with_rejection_reason_at_batch_time(
            read_table(spark, data_dir, SILVER).distinct()
        )
        .groupBy("batch_id")
        .agg(
            count_if(reason.isNull()).alias("silver_rows"),
            count(reason).alias("quarantine_rows"),
            count_if(reason == "INVALID_SHOP_ID").alias("invalid_shop_rows"),
            count_if(reason == "LATE_ARRIVAL").alias("late_rows"),
            (count(reason) > 0).alias("alert"),
        )
    )


@job
def quarantine_preview(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: Sequence[Rule] = CORE_RULES,
    rows: int = PREVIEW_ROWS,
) -> DataFrame:
    """Return the most recent rejected orders per batch, with their shop and rejection reason."""
    rejected = with_rejection_reason_at_batch_time(
        read_table(spark, data_dir, SILVER), rules
    ).where("rejection_reason IS NOT NULL")
    preview = top_n_per_group(
        rejected.select("batch_id", *PREVIEW_COLUMNS).distinct(),
        "batch_id",
        preview_sort_order(),
        rows,
        "row_no",
    )
    return preview.select("batch_id", "row_no", *PREVIEW_COLUMNS)


@job
def rejection_rate_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: Sequence[Rule] = EXTENDED_RULES,
    baseline_batches: int = 10,
    min_hits: int = 5,
    factor: int = 2,
) -> DataFrame:
    """Alert when a rule's hit rate in a batch exceeds ``factor`` times its baseline over the preceding batches.

    Rules are counted independently, so one violation cannot mask another.
    """
    rule_conditions = conditions(rules, col("batch_time"))
    counts = (
        read_table(spark, data_dir, SILVER)
        .distinct()
        .groupBy("batch_id")
        .agg(
            count("*").alias("row_count"),
            *(
                count_if(condition).alias(reason)
                for reason, condition in rule_conditions.items()
            ),
        )
        .unpivot(["batch_id", "row_count"], list(rule_conditions), "rule", "hits")
    )
    exceeds_threshold = to_wide_decimal("hits") * col(
        "baseline_rows"
    ) > factor * to_wide_decimal("baseline_hits") * col("row_count")
    return _with_baseline(counts, baseline_batches).select(
        "batch_id",
        "rule",
        "row_count",
        "hits",
        (col("hits") / col("row_count")).alias("rate"),
        try_divide("baseline_hits", "baseline_rows").alias("baseline_rate"),
        holds((col("hits") >= min_hits) & exceeds_threshold).alias("alert"),
    )


def _with_baseline(counts: DataFrame, num_batches: int) -> DataFrame:
    """Add rolling sums over the preceding ``num_batches`` batches, computed as the difference of two running totals."""
    running_totals = (
        ChunkedWindow.of(counts, ["rule"], ["batch_id"])
        .measure(
            place=sum_before(lit(1)),
            past_hits=sum_before(col("hits")),
            past_rows=sum_before(col("row_count")),
        )
        .rows
    )
    lagged_totals = running_totals.selectExpr(
        "rule",
        f"place + {num_batches} AS place",
        "past_hits AS old_hits",
        "past_rows AS old_rows",
    )
    return running_totals.join(lagged_totals, ["rule", "place"], "left").selectExpr(
        *counts.columns,
        "past_hits - zeroifnull(old_hits) AS baseline_hits",
        "past_rows - zeroifnull(old_rows) AS baseline_rows",
    )
