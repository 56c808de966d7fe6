"""Jobs that report connector stalls, redeliveries and out-of-order changes, and compact the change topics."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, explode, lit, struct

from sluicebox.defaults import HEARTBEAT_INTERVAL
from sluicebox.functions.times import (
    SECOND,
    to_micros,
    micros_between,
    period_index,
    count_whole_periods,
)
from sluicebox.operators.changes import (
    CHANGE_COLUMNS,
    decode_multi_table_changes,
    get_latest_records,
)
from sluicebox.operators.sequences import ChunkedWindow, max_before
from sluicebox.registry import job
from sluicebox.schemas import ARRIVAL_ORDER, CDC_TABLES, MESSAGES
from sluicebox.sinks.tables import overwrite_directory
from sluicebox.sources.messages import read_messages
from sluicebox.sources.tables import read_table
from sluicebox.workspace import resolve_output_dir


@job
def topic_stalls(
    spark: SparkSession, data_dir: str, *, tolerated: timedelta = 2 * HEARTBEAT_INTERVAL
) -> DataFrame:
    """List gaps between messages that are longer than ``tolerated``, per topic and across all topics.

    A gap on one topic may just mean an idle table. A gap on ``*`` (all topics) means that not
    even a heartbeat arrived: the connector stalled, and the messages that followed were late.
    """
    # A gap within one period is too short to report, so only each period's first and last timestamps are shuffled.
    periods = (
        read_table(spark, data_dir, MESSAGES)
        .withColumn("topic", explode(array("topic", lit("*"))))
        .groupBy("topic", period_index("msg_timestamp", tolerated).alias("period"))
        .agg(
            F.min("msg_timestamp").alias("silent_until"),
            F.max("msg_timestamp").alias("last_heard"),
        )
    )
    gaps = (
        ChunkedWindow.of(periods, ["topic"], ["period"])
        .measure(silent_from=max_before(col("last_heard")))
        .rows
    )
    gap_micros = micros_between("silent_from", "silent_until")
    return gaps.where(gap_micros > to_micros(tolerated)).select(
        "topic",
        "silent_from",
        "silent_until",
        count_whole_periods(gap_micros, SECOND).alias("silent_seconds"),
    )


@job
def redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count redelivered changes per topic, and report how long deduplication state must be retained."""
    delivery_count = col("copies")
    return (
        decode_multi_table_changes(read_messages(spark, data_dir), CDC_TABLES, {})
        .groupBy("topic", "row_key", "lsn")
        .agg(
            count("*").alias("copies"),
            micros_between(F.min("msg_timestamp"), F.max("msg_timestamp")).alias(
                "span"
            ),
        )
        .groupBy("topic")
        .agg(
            count("*").alias("changes"),
            count_if(delivery_count > 1).alias("redelivered_changes"),
            F.sum(delivery_count - 1).alias("redeliveries"),
            F.max(delivery_count).alias("most_copies"),
            F.max("span").alias("longest_repeat_micros"),
        )
    )


@job
def overtaken_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List out-of-order changes, which were first delivered after a newer change to the same row.

    A consumer that applies messages in arrival order would overwrite newer values with these.
    """
    first_deliveries = (
        decode_multi_table_changes(read_messages(spark, data_dir), CDC_TABLES, {})
        .groupBy(*CHANGE_COLUMNS)
        .agg(F.min(struct(*ARRIVAL_ORDER)).alias("arrival"))
        .select(*CHANGE_COLUMNS, "arrival.*")
    )
    arrival_window = ChunkedWindow.of(
        first_deliveries, ["topic", "row_key"], ARRIVAL_ORDER
    )
    return arrival_window.measure(overtaken_by_lsn=max_before(col("lsn"))).rows.where(
        "lsn < overtaken_by_lsn"
    )


@job
def compact_change_topics(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write a compacted archive with only the latest change per row key, for bootstrapping new consumers.

    Replaying it yields the same current state as the full log. Deletes are retained so that
    they still remove rows that the consumer loaded from an export.
    """
    changes = decode_multi_table_changes(read_messages(spark, data_dir), CDC_TABLES, {})
    latest_changes = get_latest_records(
        changes.select(*MESSAGES.columns, "row_key", "lsn", "op"),
        ["topic", "row_key"],
        struct("lsn", *ARRIVAL_ORDER),
        superseded=count("*") - 1,
    )
    written = overwrite_directory(
        latest_changes, resolve_output_dir(spark, "compacted_topics", output), ["topic"]
    )
    return written.select(*CHANGE_COLUMNS, "msg_partition", "msg_offset", "superseded")
