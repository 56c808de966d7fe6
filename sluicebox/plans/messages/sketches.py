"""Approximate aggregations using fixed-size, mergeable sketches, which avoid shuffling every id."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    struct,
    when,
)

from sluicebox.functions.times import DAY, HOUR, MINUTE, period_start
from sluicebox.operators.envelopes import (
    decode_after_images,
    decode_envelope,
    is_table_topic,
    filter_by_topics,
    wire_type,
)
from sluicebox.operators.frames import alias_columns
from sluicebox.operators.sizing import limit_sketch_partitions
from sluicebox.registry import job
from sluicebox.schemas import ID, ORDER_ITEMS, ORDERS
from sluicebox.sinks.tables import overwrite_directory
from sluicebox.sources.messages import read_messages
from sluicebox.workspace import resolve_output_dir

SUMMARY_PERIOD = 10 * MINUTE
TIME_GRAINS = {"ten_minutes": SUMMARY_PERIOD, "hour": HOUR, "day": DAY}
TRACKED_FIELDS = {
    "order_id": ORDERS,
    "customer_id": ORDERS,
    "shop_id": ORDERS,
    "product_id": ORDER_ITEMS,
}

# 2^14 HyperLogLog registers give a standard error of 0.8 percent.
_HLL_LG_CONFIG_K = 14
# This many counters per potential hot key keeps the count error below a tenth of the threshold.
_COUNTERS_PER_HOT_KEY = 40


@job
def distinct_orders_estimate(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write ten-minute HLL sketches of the order topic and roll them up into distinct id estimates per period."""
    after_images = limit_sketch_partitions(
        decode_after_images(
            read_messages(spark, data_dir), ORDERS, ["order_id", "customer_id"]
        )
    )
    sketches = after_images.groupBy(
        period_start("msg_timestamp", SUMMARY_PERIOD).alias("summary_start")
    ).agg(
        count("*").alias("messages"),
        hll_sketch_agg("order_id", _HLL_LG_CONFIG_K).alias("orders"),
        hll_sketch_agg("customer_id", _HLL_LG_CONFIG_K).alias("customers"),
    )
    return roll_up_sketches(
        overwrite_directory(
            sketches, resolve_output_dir(spark, "order_summaries", output)
        )
    )


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Roll up stored sketches to each time grain. An id in several sketches is counted once per period."""
    periods = [
        struct(
            *alias_columns(
                grain=lit(grain), period_start=period_start("summary_start", duration)
            )
        )
        for grain, duration in TIME_GRAINS.items()
    ]
    return (
        sketches.select("*", inline(array(*periods)))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("messages").alias("messages"),
            *(
                _estimate_distinct_count(hll_union_agg(sketch_col)).alias(sketch_col)
                for sketch_col in ("orders", "customers")
            ),
        )
    )


def _estimate_distinct_count(sketch: Column) -> Column:
    """Estimate a sketch's distinct count. The self-union makes the estimate independent of insertion order."""
    return hll_sketch_estimate(hll_union(sketch, sketch))


@job
def hot_keys_estimate(
    spark: SparkSession, data_dir: str, *, share: float = 0.01
) -> DataFrame:
    """Find the orders, customers, shops and products that appear in at least ``share`` of their topic's after-images.

    Counts come from a frequent-items sketch. To avoid false negatives, the threshold is 75% of
    ``share``, so keys slightly below ``share`` are also reported.
    """
    envelopes = decode_envelope(
        filter_by_topics(read_messages(spark, data_dir), *TRACKED_FIELDS.values()),
        after=wire_type(dict.fromkeys(TRACKED_FIELDS, ID)),
    )
    tracked_keys = limit_sketch_partitions(envelopes).select(
        *(
            when(is_table_topic(table), col("after")[name]).alias(name)
            for name, table in TRACKED_FIELDS.items()
        )
    )
    threshold = 0.75 * share
    max_hot_keys = math.ceil(1 / threshold)
    top_keys = call_function(
        "approx_top_k",
        col("key_value"),
        lit(max_hot_keys),
        lit(max_hot_keys * _COUNTERS_PER_HOT_KEY),
    )
    return (
        tracked_keys.unpivot([], list(TRACKED_FIELDS), "field_name", "key_value")
        .where("key_value IS NOT NULL")
        .groupBy("field_name")
        .agg(top_keys.alias("heaviest"), count("*").alias("field_total"))
        .select(
            "field_name",
            inline("heaviest").alias("key_value", "estimated_messages"),
            "field_total",
        )
        .where(col("estimated_messages") >= threshold * col("field_total"))
    )
