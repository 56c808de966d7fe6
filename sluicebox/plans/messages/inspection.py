"""Jobs that profile topic contents and detect schema drift and offset gaps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_union,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lit,
    map_filter,
    map_keys,
    when,
)

from sluicebox.functions.status import STATUS_SCORES, status_score
from sluicebox.functions.text import normalize_text
from sluicebox.operators.envelopes import (
    decode_after_images,
    decode_envelope,
    is_table_topic,
    filter_by_topics,
)
from sluicebox.operators.sequences import ChunkedWindow, previous_row
from sluicebox.registry import job
from sluicebox.schemas import CDC_TABLES, MESSAGES, ORDERS, Table
from sluicebox.sources.messages import read_messages
from sluicebox.sources.tables import read_table
from sluicebox.workspace import staged


@job
def status_vocabulary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each distinct raw order status with its score and its probable canonical status.

    Only exact matches are scored, so a producer that sends ``shipped`` would otherwise go unnoticed.
    """
    status_counts = (
        decode_after_images(
            read_messages(spark, data_dir), ORDERS, ["order_id", "status"]
        )
        .groupBy("status")
        .agg(count("*").alias("messages"), count_distinct("order_id").alias("orders"))
    )
    probable_status = when(
        normalize_text("status").isin(*STATUS_SCORES), normalize_text("status")
    )
    return status_counts.select(
        "status",
        status_score().alias("status_score"),
        "messages",
        "orders",
        probable_status.alias("probable_status"),
    )


@job
def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the fields present in messages with the declared columns of their tables.

    Messages have no embedded schema, so an added, renamed or dropped field silently reads as null.
    """
    return profile_field_usage(read_messages(spark, data_dir))


def profile_field_usage(
    messages: DataFrame, tables: Sequence[Table] = CDC_TABLES
) -> DataFrame:
    """Return present, absent and null after-image counts and first/last seen times per topic and declared or observed field."""
    # There are few distinct field sets, so aggregate by field set before exploding into individual fields.
    field_set_counts = staged(
        decode_envelope(
            filter_by_topics(messages, *tables), after="map<string, string>"
        )
        .where("after IS NOT NULL")
        .groupBy(
            "topic",
            map_keys("after").alias("fields"),
            map_keys(map_filter("after", lambda _, value: value.isNull())).alias(
                "null_fields"
            ),
        )
        .agg(
            count("*").alias("images"),
            F.min("msg_timestamp").alias("since"),
            F.max("msg_timestamp").alias("until"),
        )
    )
    declared_columns = coalesce(
        *(when(is_table_topic(table), lit(list(table.columns))) for table in tables)
    )
    is_present = array_contains("fields", col("field_name"))
    is_null = array_contains("null_fields", col("field_name"))
    image_count = col("images")
    topic_totals = broadcast(
        field_set_counts.groupBy("topic").agg(F.sum(image_count).alias("images"))
    )
    return (
        field_set_counts.withColumn(
            "field_name", explode(array_union("fields", declared_columns))
        )
        .groupBy("topic", "field_name")
        .agg(
            F.sum(when(is_present, image_count).otherwise(0)).alias("present"),
            F.sum(when(is_null, image_count).otherwise(0)).alias("json_nulls"),
            F.min(when(is_present, col("since"))).alias("first_seen_at"),
            F.max(when(is_present, col("until"))).alias("last_seen_at"),
        )
        .join(topic_totals, "topic")
        .select(
            "topic",
            "field_name",
            array_contains(declared_columns, col("field_name")).alias("declared"),
            "present",
            (image_count - col("present")).alias("absent"),
            "json_nulls",
            "first_seen_at",
            "last_seen_at",
        )
    )


@job
def partition_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the offset ranges missing from the archive. An empty result means the archive is complete."""
    records = read_table(spark, data_dir, MESSAGES).select(
        "topic", "msg_partition", "msg_offset", "msg_timestamp"
    )
    offset_window = ChunkedWindow.of(
        records, ["topic", "msg_partition"], ["msg_offset"], stage=False
    )
    with_previous = offset_window.measure(
        previous=previous_row("msg_offset", "msg_timestamp")
    ).rows
    return with_previous.where("msg_offset > previous.msg_offset + 1").selectExpr(
        "topic",
        "msg_partition",
        "previous.msg_offset + 1 AS first_missing",
        "msg_offset - 1 AS last_missing",
        "msg_offset - previous.msg_offset - 1 AS missing_count",
        "previous.msg_timestamp AS before_time",
        "msg_timestamp AS after_time",
    )
