"""Order volume anomalies: bursts, duplicate submissions and deviations from the baseline."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    explode,
    lit,
    sqrt,
    timestamp_micros,
    when,
)

from sluicebox.defaults import (
    BURST_FACTOR,
    BURST_ORDERS,
    DUPLICATE_SUBMISSION_GAP,
    EXPORT_TIME,
)
from sluicebox.functions.conditions import first_matching_label
from sluicebox.functions.exact import exceeds_std_devs, to_wide_decimal
from sluicebox.functions.times import (
    DAY,
    EPOCH,
    HOUR,
    hour_of_day,
    to_micros,
    period_index,
)
from sluicebox.operators.joins import join_dimension
from sluicebox.operators.timing import find_burst_seconds, find_rapid_repeat_orders
from sluicebox.registry import job
from sluicebox.schemas import ORDERS, SHOPS
from sluicebox.sources.tables import read_table, read_tables


@job
def detect_bursts(
    spark: SparkSession,
    data_dir: str,
    *,
    min_orders: int = BURST_ORDERS,
    factor: int = BURST_FACTOR,
) -> DataFrame:
    """Find the seconds with abnormally high order volume, and count the distinct customers in each."""
    orders = read_table(spark, data_dir, ORDERS)
    return find_burst_seconds(
        orders, min_orders, factor, customers=count_distinct("customer_id")
    )


@job
def double_submissions(
    spark: SparkSession, data_dir: str, *, within: timedelta = DUPLICATE_SUBMISSION_GAP
) -> DataFrame:
    """Flag likely duplicate submissions: orders placed right after the same customer's previous order.

    The duplicate gets its own order id, so a uniqueness check cannot detect it.
    """
    return find_rapid_repeat_orders(read_table(spark, data_dir, ORDERS), within)


@job
def order_volume_baseline(
    spark: SparkSession,
    data_dir: str,
    *,
    until: datetime = EXPORT_TIME,
    deviations: int = 3,
) -> DataFrame:
    """Compare each shop's hourly order counts on the day of ``until`` with the same hour on all earlier days.

    An hour is HIGH or LOW if it is more than ``deviations`` standard deviations from the mean. The
    standard deviation is floored at one order, so a single order cannot trigger an alert for a low-volume shop.
    """
    orders, shops = read_tables(spark, data_dir, ORDERS, SHOPS)
    current_day, elapsed = divmod(until - EPOCH, DAY)
    day, count = col("day"), col("count")
    hourly_counts = (
        join_dimension(
            orders.select("order_id", "shop_id", "created_at"),
            shops,
            "shop_id",
            "left_semi",
            keys_like=orders,
        )
        .groupBy(
            "shop_id",
            period_index("created_at", DAY).alias("day"),
            hour_of_day("created_at").alias("hour"),
        )
        .count()
    )
    hourly_stats = hourly_counts.groupBy("shop_id", "hour").agg(
        F.sum(when(day == current_day, count)).alias("orders"),
        F.sum(when(day < current_day, count)).alias("total"),
        F.sum(when(day < current_day, to_wide_decimal(count) * count)).alias("squares"),
    )
    shop_hours = shops.select(
        "shop_id",
        explode(lit(list(range(elapsed // HOUR))).cast("array<bigint>")).alias("hour"),
    )
    observed = (
        shop_hours.join(hourly_stats, ["shop_id", "hour"], "left")
        .fillna(0)
        .withColumn(
            "days",
            current_day
            - hourly_counts.select(F.min(when(day < current_day, day))).scalar(),
        )
    )

    days = col("days")
    total = col("total")
    sum_squares = col("squares")
    excess = col("orders") * days - total
    is_outlier = exceeds_std_devs(
        col("orders"), days, total, sum_squares, deviations
    ) & (F.abs(excess) > deviations * days)
    return observed.select(
        "shop_id",
        timestamp_micros(
            current_day * to_micros(DAY) + col("hour") * to_micros(HOUR)
        ).alias("hour_start"),
        "orders",
        (total / days).alias("expected"),
        (sqrt(sum_squares * days - to_wide_decimal(total) * total) / days).alias(
            "spread"
        ),
        first_matching_label(
            {"HIGH": is_outlier & (excess > 0), "LOW": is_outlier}, "NORMAL"
        ).alias("verdict"),
    )
