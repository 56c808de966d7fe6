"""Detection of order timing anomalies: bursts and duplicate submissions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from sluicebox.defaults import BURST_FACTOR, BURST_ORDERS, DUPLICATE_SUBMISSION_GAP
from sluicebox.functions.times import SECOND, to_micros, micros_between, period_start
from sluicebox.operators.frames import alias_columns
from sluicebox.operators.sequences import ChunkedWindow, previous_row


def created_second() -> Column:
    return period_start("created_at", SECOND).alias("second_start")


def find_burst_seconds(
    orders: DataFrame,
    min_orders: int = BURST_ORDERS,
    factor: int = BURST_FACTOR,
    **extra_aggs: Column,
) -> DataFrame:
    """Find the seconds with at least ``min_orders`` orders and at least ``factor`` times the baseline.

    The baseline is the mean order count over all seconds that have orders.
    """
    per_second = (
        orders.where("created_at IS NOT NULL")
        .groupBy(created_second())
        .agg(count("*").alias("orders"), *alias_columns(**extra_aggs))
    )
    totals = per_second.select(
        struct(*alias_columns(orders=F.sum("orders"), seconds=count("*")))
    ).scalar()
    scaled_orders = col("orders") * totals["seconds"]
    bursts = per_second.where(
        (col("orders") >= min_orders) & (scaled_orders >= factor * totals["orders"])
    )
    return bursts.withColumn("times_baseline", scaled_orders / totals["orders"])


def find_rapid_repeat_orders(
    orders: DataFrame, max_gap: timedelta = DUPLICATE_SUBMISSION_GAP
) -> DataFrame:
    """Find the orders placed at most ``max_gap`` after the same customer's previous order."""
    order_times = orders.select("order_id", "customer_id", "created_at").dropna()
    by_customer = ChunkedWindow.of(
        order_times, ["customer_id"], ["created_at", "order_id"], stage=False
    )
    return (
        by_customer.measure(previous=previous_row("order_id", "created_at"))
        .rows.select(
            *order_times.columns,
            col("previous.order_id").alias("previous_order_id"),
            micros_between("previous.created_at", "created_at").alias("gap_micros"),
        )
        .where(col("gap_micros") <= to_micros(max_gap))
    )
