"""Jobs that measure message lateness to help tune thresholds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    struct,
    unix_millis,
    zeroifnull,
)

from sluicebox.defaults import ORDER_WINDOW
from sluicebox.functions.exact import saturating_subtract
from sluicebox.functions.times import MINUTE, period_start, add_duration
from sluicebox.operators.envelopes import (
    decode_after_images,
    decode_envelope,
    filter_by_topics,
)
from sluicebox.operators.frames import alias_columns
from sluicebox.operators.sequences import ChunkedWindow, max_before
from sluicebox.operators.sizing import limit_sketch_partitions
from sluicebox.registry import job
from sluicebox.schemas import ARRIVAL_ORDER, CDC_TABLES, ORDERS
from sluicebox.sources.messages import read_messages

# A quantile's rank error is at most the message count divided by this value.
_QUANTILE_ACCURACY = 5000


@job
def arrival_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail latency from database commit to broker for each topic.

    Delays that would overflow a bigint are clamped to its range.
    """
    envelopes = decode_envelope(
        filter_by_topics(read_messages(spark, data_dir), *CDC_TABLES), source=True
    )
    delay_ms = saturating_subtract(unix_millis("msg_timestamp"), col("commit_ms"))
    quantiles = percentile_approx(delay_ms, [0.5, 0.95, 0.99], _QUANTILE_ACCURACY)
    return (
        limit_sketch_partitions(envelopes.where("commit_ms IS NOT NULL"))
        .groupBy("topic")
        .agg(
            count("*").alias("messages"),
            F.min(delay_ms).alias("min_ms"),
            *alias_columns(
                p50_ms=quantiles[0], p95_ms=quantiles[1], p99_ms=quantiles[2]
            ),
            F.max(delay_ms).alias("max_ms"),
        )
    )


@job
def watermark_loss_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    delay_minutes: Sequence[int] = (0, 5, 10, 30, 60, 120),
) -> DataFrame:
    """Count the order messages and entire orders that could be dropped at each watermark delay.

    This assumes the worst case, in which the watermark advances after every message.
    """
    images = decode_after_images(
        read_messages(spark, data_dir), ORDERS, ["order_id", "created_at"]
    )
    events = images.where("created_at IS NOT NULL").select(
        "topic", *ARRIVAL_ORDER, "order_id", "created_at"
    )
    arrivals = (
        ChunkedWindow.of(events, ["topic"], ARRIVAL_ORDER)
        .measure(reached=max_before(col("created_at")))
        .rows
    )

    def is_dropped(minutes: int) -> Column:
        return add_duration(
            period_start("created_at", ORDER_WINDOW), ORDER_WINDOW + minutes * MINUTE
        ) <= col("reached")

    def summarize_losses(minutes: int) -> Column:
        dropped_count = col(f"lost_{minutes}")
        return struct(
            lit(minutes).alias("delay_minutes"),
            zeroifnull(F.sum("sent")).alias("messages"),
            zeroifnull(F.sum(dropped_count)).alias("lost_messages"),
            count_if(isnotnull("order_id") & (dropped_count > 0)).alias(
                "affected_orders"
            ),
            count_if(isnotnull("order_id") & (dropped_count == col("sent"))).alias(
                "vanished_orders"
            ),
        )

    dropped_counts = (
        count_if(is_dropped(minutes)).alias(f"lost_{minutes}")
        for minutes in delay_minutes
    )
    per_order = arrivals.groupBy("order_id").agg(
        count("*").alias("sent"), *dropped_counts
    )
    return per_order.agg(
        array(*map(summarize_losses, delay_minutes)).alias("sweep")
    ).select(inline("sweep"))
