"""Jobs that convert between the wire format and typed rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    is_variant_null,
    isnotnull,
    isnull,
    length,
    lit,
)

from sluicebox.functions.conditions import is_distinct_from, first_matching_label
from sluicebox.operators.changes import (
    distinct_changes,
    is_delete,
    get_key_fields,
    extract_primary_key,
    decode_keyed_envelopes,
    invalid_message_reason,
)
from sluicebox.operators.envelopes import (
    decode_envelope,
    encode_envelope,
    image_columns,
    is_table_topic,
    filter_by_topics,
    wire_type,
)
from sluicebox.operators.strict_json import with_json_object
from sluicebox.registry import job
from sluicebox.schemas import (
    CDC_TABLES,
    MESSAGES,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    TIME,
    Table,
    to_ddl,
)
from sluicebox.sinks.tables import overwrite_directory
from sluicebox.sources.messages import read_messages
from sluicebox.sources.tables import read_table
from sluicebox.workspace import resolve_output_dir


@job
def decode_order_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every order message into flat, typed columns.

    Tombstones and corrupt values are retained and identified by ``kind``, so no input fails
    the job or is dropped.
    """
    before_fields = ORDERS.fields(["order_id", "status"])
    after_fields = ORDERS.fields(
        [
            "order_id",
            "customer_id",
            "shop_id",
            "status",
            *ORDERS.extras,
            "created_at",
            "updated_at",
        ]
    )
    messages = filter_by_topics(read_messages(spark, data_dir), ORDERS)
    return decode_envelope(
        messages, wire_type(after_fields), wire_type(before_fields), source=True
    ).select(
        "msg_partition",
        "msg_offset",
        "kind",
        "op",
        "lsn",
        *image_columns("before", before_fields, prefix="before_"),
        *image_columns("after", after_fields),
    )


@job
def decode_payment_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the amount of each payment change, and classify null amounts as missing or invalid."""
    is_missing = isnull("image.amount") | is_variant_null("image.amount")
    amount_state = first_matching_label(
        {"MISSING": is_missing, "INVALID": isnull("amount")}, "OK"
    ).alias("amount_state")
    changes = distinct_changes(
        read_messages(spark, data_dir), PAYMENTS, ["order_id", "amount"], amount_state
    )
    return changes.where(~is_delete()).drop("op")


@job
def conform_item_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform order item changes to a single ``price`` column across producer schema versions.

    ``unit_price`` is used as a fallback only when the message has no ``price`` field at all.
    An explicitly null or malformed price stays null.
    """
    uses_unit_price = isnotnull("image.unit_price") & isnull("image.price")
    columns = [*ORDER_ITEMS.value_columns, "unit_price"]
    changes = distinct_changes(
        read_messages(spark, data_dir),
        ORDER_ITEMS,
        columns,
        uses_unit_price.alias("renamed"),
    )
    return changes.withColumn("price", expr("if(renamed, unit_price, price)")).drop(
        "unit_price"
    )


@job
def encode_payment_backfill(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the exported payments as snapshot messages for backfilling the payments topic."""
    messages = encode_envelope(read_table(spark, data_dir, PAYMENTS), PAYMENTS)
    output_dir = resolve_output_dir(spark, "payment_backfill", output)
    written = overwrite_directory(
        messages.select("payment_id", "topic", "msg_key", "msg_value"), output_dir
    )
    return written.selectExpr(
        "payment_id",
        "topic",
        "string(msg_key) AS key_json",
        "string(msg_value) AS value_json",
    )


@job
def dead_letter_messages(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Dead-letter the messages that other jobs would skip or misroute, preserving their raw bytes and adding a reason."""
    written = overwrite_directory(
        dead_letters(read_messages(spark, data_dir)),
        resolve_output_dir(spark, "dead_letters", output),
    )
    value_bytes = length("msg_value").cast("bigint").alias("value_bytes")
    return written.select(
        "topic", "msg_partition", "msg_offset", "msg_timestamp", "reason", value_bytes
    )


def dead_letters(
    messages: DataFrame, tables: Sequence[Table] = CDC_TABLES
) -> DataFrame:
    """Return invalid messages from the tables' topics, with the first matching ``reason``. Tombstones are valid."""
    event_time_fields = {"created_at": TIME}
    envelopes = decode_keyed_envelopes(
        messages.where("msg_value IS NOT NULL"), tables, event_time_fields
    )
    requires_event_time = is_table_topic(
        *(table for table in tables if "created_at" in table.columns)
    )
    # Nearly every key matches the connector's serialization exactly, so only parse the keys of potentially invalid messages.
    key_name = first_matching_label(
        {table.key: is_table_topic(table) for table in tables}
    )
    expected_key = concat(lit('{"'), key_name, lit('":'), "row_key", lit("}")).cast(
        "binary"
    )
    candidates = (
        envelopes.select("*", *image_columns("image", event_time_fields))
        .withColumns(
            {
                "unusable": invalid_message_reason(),
                "untimed": requires_event_time & ~is_delete() & isnull("created_at"),
            }
        )
        .where(
            isnotnull("unusable")
            | col("untimed")
            | is_distinct_from("msg_key", expected_key)
        )
    )
    with_parsed_key = with_json_object(
        candidates, "key", col("msg_key"), to_ddl(get_key_fields(tables))
    )
    routing_errors = {
        "KEY_MISMATCH": is_distinct_from(
            extract_primary_key(col("key"), tables), "row_key"
        ),
        "NO_EVENT_TIME": col("untimed"),
    }
    reason = coalesce("unusable", first_matching_label(routing_errors))
    return with_parsed_key.select(*MESSAGES.columns, reason.alias("reason")).where(
        "reason IS NOT NULL"
    )
