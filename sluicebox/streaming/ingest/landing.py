"""Message ingestion: raw archiving, per-table routing, deduplication and late data capture."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    length,
    lit,
    zeroifnull,
)

from sluicebox.defaults import MAX_ORDER_AGE, MESSAGES_PER_BATCH
from sluicebox.functions.times import (
    SECOND,
    millis_to_timestamp,
    micros_between,
    count_whole_periods,
)
from sluicebox.operators.changes import decode_table_changes, decode_multi_table_changes
from sluicebox.operators.envelopes import decode_after_images, filter_by_topics
from sluicebox.operators.frames import alias_columns, union_all
from sluicebox.operators.rules import rule_late_arrival, with_rejection_reason
from sluicebox.registry import job
from sluicebox.schemas import CDC_TABLES, MESSAGES, ORDERS, TOPIC_PREFIX, Table
from sluicebox.sinks.tables import write_batch
from sluicebox.sources.messages import create_backlog_source, read_backlog_stream
from sluicebox.sources.tables import read_table, read_output_or_empty
from sluicebox.streaming.replay import capped_replay
from sluicebox.streaming.running import (
    Stream,
    parquet_append_stream,
    foreach_batch_stream,
)
from sluicebox.streaming.state import drop_redeliveries
from sluicebox.workspace import run_concurrently, resolve_output_dir


def archive_messages(messages: DataFrame, path: str, checkpoint: str) -> Stream:
    """Write every message unchanged, in one directory per micro-batch. The source controls the batch size."""
    return foreach_batch_stream(
        messages,
        lambda batch, batch_id: write_batch(batch, path, batch_id),
        checkpoint,
        "append",
    )


@job
def rate_limited_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    cap: int = MESSAGES_PER_BATCH,
    output: str | None = None,
) -> DataFrame:
    """Archive all topics in batches of at most ``cap`` messages, and return statistics per topic partition."""
    output_dir = resolve_output_dir(spark, "raw_archive", output)
    messages = capped_replay(
        create_backlog_source(spark, data_dir).read_changes(spark),
        f"{output_dir}/replay",
        cap,
    )
    archive_messages(
        messages, f"{output_dir}/archive", f"{output_dir}/checkpoint"
    ).drain()

    archive = read_output_or_empty(
        spark, f"{output_dir}/archive", f"{MESSAGES.schema}, batch_id bigint"
    )
    max_batch_size = archive.groupBy("batch_id").count().agg(F.max("count")).scalar()
    return (
        archive.groupBy("topic", "msg_partition")
        .agg(
            count("*").alias("messages"),
            count_if(isnull("msg_value")).alias("tombstones"),
            zeroifnull(F.sum(length("msg_value"))).alias("value_bytes"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
        )
        .withColumn("largest_batch", max_batch_size)
    )


@job
def archive_backlog(
    spark: SparkSession, data_dir: str, *, batches: int = 5, output: str | None = None
) -> DataFrame:
    """Run ``rate_limited_ingest``, raising the cap as needed to fit the backlog in about ``batches`` batches."""
    cap = max(
        MESSAGES_PER_BATCH,
        math.ceil(read_table(spark, data_dir, MESSAGES).count() / batches),
    )
    return rate_limited_ingest(spark, data_dir, cap=cap, output=output)


def route_changes(
    messages: DataFrame, tables: Sequence[Table], output_dir: str, checkpoint: str
) -> Stream:
    """Decode each table's changes with its schema and write them to ``output_dir/<table>``, ignoring other topics."""

    def write_table_changes(batch: DataFrame, batch_id: int, table: Table) -> None:
        changes = decode_table_changes(batch, table, table.value_columns).select(
            "op", "lsn", *table.columns
        )
        write_batch(changes, f"{output_dir}/{table.captured_as}", batch_id)

    def route_batch(batch: DataFrame, batch_id: int) -> None:
        # Re-read the batch for each table: raw messages take far more space in a cache than in the source.
        run_concurrently(
            batch.sparkSession,
            *(partial(write_table_changes, batch, batch_id, table) for table in tables),
        )

    return foreach_batch_stream(
        filter_by_topics(messages, *tables).select("topic", "msg_value"),
        route_batch,
        checkpoint,
        "append",
    )


@job
def route_topics(
    spark: SparkSession,
    data_dir: str,
    *,
    tables: Sequence[Table] = CDC_TABLES,
    topic_prefix: str = TOPIC_PREFIX,
    output: str | None = None,
) -> DataFrame:
    """Split the multi-topic stream into one typed change table per CDC table, and summarise the output."""
    output_dir = resolve_output_dir(spark, "routed", output)
    routed_tables = [replace(table, topic_prefix=topic_prefix) for table in tables]
    route_changes(
        read_backlog_stream(spark, data_dir),
        routed_tables,
        f"{output_dir}/tables",
        f"{output_dir}/checkpoint",
    ).drain()

    def read_routed_changes(table: Table) -> DataFrame:
        changes = read_output_or_empty(
            spark,
            f"{output_dir}/tables/{table.captured_as}",
            f"op string, lsn bigint, {table.schema}",
        )
        null_count = sum(isnull(name).cast("int") for name in table.columns)
        summary_columns = alias_columns(
            table_name=lit(table.captured_as), row_key=col(table.key), nulls=null_count
        )
        return changes.select("op", "lsn", *summary_columns)

    return (
        union_all(map(read_routed_changes, routed_tables))
        .groupBy("table_name", "op")
        .agg(
            count("*").alias("changes"),
            count_distinct("row_key").alias("distinct_keys"),
            F.min("lsn").alias("min_lsn"),
            F.max("lsn").alias("max_lsn"),
            F.sum("nulls").alias("null_values"),
        )
    )


def deduplicate_changes(
    messages: DataFrame,
    remember: timedelta | None,
    tables: Sequence[Table] = CDC_TABLES,
) -> DataFrame:
    """Deduplicate the tables' changes by topic, row key and LSN, keeping each change's raw message."""
    dedup_keys = ["topic", "row_key", "lsn"]
    committed_at = millis_to_timestamp(col("commit_ms")).alias("committed_at")
    changes = decode_multi_table_changes(messages, tables, {})
    delivered_changes = changes.select(
        *dedup_keys, "op", committed_at, "msg_value", "msg_offset", "msg_timestamp"
    )
    return drop_redeliveries(delivered_changes, dedup_keys, remember)


@job
def drop_redeliveries_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    remember: timedelta | None = None,
    output: str | None = None,
) -> DataFrame:
    """Emit each change exactly once, no matter how many times the connector delivered it.

    Duplicates do not affect maxima, but they inflate sums and counts. By default, state is kept for the
    whole backlog; ``remember`` limits state retention, at the cost of letting later duplicates through.
    """
    output_dir = resolve_output_dir(spark, "distinct_changes", output)
    changes = deduplicate_changes(read_backlog_stream(spark, data_dir), remember)
    parquet_append_stream(
        changes, f"{output_dir}/changes", f"{output_dir}/checkpoint"
    ).drain()
    return read_output_or_empty(spark, f"{output_dir}/changes", changes.schema).drop(
        "msg_value", "msg_timestamp"
    )


def filter_late_messages(
    messages: DataFrame, max_age: timedelta = MAX_ORDER_AGE
) -> DataFrame:
    """Return messages whose order was already older than ``max_age`` on arrival. This filter is stateless."""
    columns = ["order_id", "shop_id", "status", "created_at"]
    validated = with_rejection_reason(
        decode_after_images(messages, ORDERS, columns),
        [rule_late_arrival(max_age)],
        col("msg_timestamp"),
    )
    delay = count_whole_periods(
        micros_between("created_at", "msg_timestamp"), SECOND
    ).alias("delay_seconds")
    late_messages = validated.where("rejection_reason IS NOT NULL")
    return late_messages.select(
        "msg_partition", "msg_offset", *columns, delay, "rejection_reason"
    )


@job
def capture_late_rows_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    max_age: timedelta = MAX_ORDER_AGE,
    output: str | None = None,
) -> DataFrame:
    """Write very late order messages to a dedicated quarantine.

    The cleansing stream's watermark drops them before its rules can reject them, so without
    this job they would be silently lost.
    """
    output_dir = resolve_output_dir(spark, "late_messages", output)
    late_messages = filter_late_messages(read_backlog_stream(spark, data_dir), max_age)
    parquet_append_stream(
        late_messages, f"{output_dir}/quarantine", f"{output_dir}/checkpoint"
    ).drain()
    return read_output_or_empty(spark, f"{output_dir}/quarantine", late_messages.schema)
