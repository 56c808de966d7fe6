"""Batch jobs that write the silver and quarantine layers."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_from_unix_date

from sluicebox.functions.times import period_index
from sluicebox.operators.changes import get_latest_records
from sluicebox.operators.consolidation import (
    CONSOLIDATED_COLUMNS,
    consolidate_orders,
    order_events,
)
from sluicebox.operators.rules import (
    CORE_RULES,
    Rule,
    with_rejection_reason,
    with_rejection_reason_at_batch_time,
)
from sluicebox.registry import job
from sluicebox.schemas import ORDER_VERSION_COLUMNS, ORDER_VERSION_KEY, SILVER
from sluicebox.sinks.layers import Layers, rebuild_layers
from sluicebox.sinks.tables import overwrite_directory
from sluicebox.sources.messages import read_messages
from sluicebox.sources.tables import read_table
from sluicebox.workspace import resolve_output_dir


@job
def backfill_order_layers(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: Sequence[Rule] = CORE_RULES,
    output: str | None = None,
) -> DataFrame:
    """Rebuild both layers from the raw order topic, overwriting their contents.

    Each order is validated as of the arrival time of its first message. Using wall-clock time
    would quarantine all historical orders as late during a replay.
    """
    orders = consolidate_orders(
        order_events(read_messages(spark, data_dir)),
        first_seen_at=F.min("msg_timestamp"),
    )
    tagged = with_rejection_reason(orders, rules, col("first_seen_at"))
    written = rebuild_layers(
        tagged, resolve_output_dir(spark, "backfilled_layers", output)
    )
    return written.select(
        *CONSOLIDATED_COLUMNS, "first_seen_at", "rejection_reason", "layer"
    )


@job
def split_order_batches(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: Sequence[Rule] = CORE_RULES,
    output: str | None = None,
) -> DataFrame:
    """Validate ingested order versions as of their batch time, and write them to silver and quarantine.

    Reprocessed batches are overwritten; all other batches are left unchanged.
    """
    tagged = with_rejection_reason_at_batch_time(
        read_table(spark, data_dir, SILVER), rules
    )
    layers = Layers.under(resolve_output_dir(spark, "layers", output))
    written = layers.replace_batches(
        tagged, clean_columns=[*ORDER_VERSION_COLUMNS, "batch_id"]
    )
    return written.select(
        "batch_id", "order_id", "shop_id", "created_at", "rejection_reason", "layer"
    )


@job
def compact_silver(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write a table with only the latest version per order, shop and window. The source log is not modified.

    The table is partitioned by UTC date, ``created_on``, so queries for recent orders can prune older partitions.
    """
    current = get_current_silver(read_table(spark, data_dir, SILVER))
    created_on = date_from_unix_date(
        period_index("created_at", timedelta(days=1)).cast("int")
    )
    rebalanced = current.withColumn("created_on", created_on).hint(
        "rebalance", "created_on"
    )
    return overwrite_directory(
        rebalanced,
        resolve_output_dir(spark, "compacted_silver", output),
        ["created_on"],
    ).drop("created_on")


def get_current_silver(versions: DataFrame) -> DataFrame:
    """Return the latest batch's row for each key. Duplicates from batch retries are merged by per-column maximum."""
    value_columns = (
        "cust_id",
        "total_price",
        "paid_amount",
        "stock_quantity",
        "final_status_score",
        "created_at",
    )
    per_batch = versions.groupBy(*ORDER_VERSION_KEY, "batch_id").agg(
        *(F.max(name).alias(name) for name in value_columns)
    )
    return get_latest_records(
        per_batch, ORDER_VERSION_KEY, "batch_id", versions=count("*")
    )
