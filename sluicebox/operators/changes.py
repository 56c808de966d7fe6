"""Decoding CDC envelopes into changes, and applying changes to get the current rows of a table.

A change is an envelope with a known op, a log sequence number (``lsn``) and a primary key in its row image,
which is ``before`` for a delete and ``after`` otherwise. Changes to a key are ordered by LSN only.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, max_by, struct, when

from sluicebox.functions.conditions import first_matching_label, holds
from sluicebox.functions.times import epoch_millis
from sluicebox.operators.envelopes import (
    decode_after_images,
    decode_envelope,
    image_columns,
    is_table_topic,
    filter_by_topics,
    wire_type,
)
from sluicebox.operators.frames import with_pushdown_barrier, alias_columns, union_all
from sluicebox.operators.sequences import ChunkedWindow
from sluicebox.schemas import MESSAGES, Table

# Insert, snapshot read, update and delete.
CDC_OPS = ("c", "r", "u", "d")
CHANGE_COLUMNS = ("topic", "row_key", "lsn", "op")


def is_insert(op_column: str = "op") -> Column:
    return col(op_column) == "c"


def is_delete(op_column: str = "op") -> Column:
    return col(op_column) == "d"


def prefilter_inserts(messages: DataFrame) -> DataFrame:
    """Skip parsing messages that cannot be inserts because they contain neither "c" nor its Unicode escape."""
    return messages.where(
        col("msg_value").contains(b'"c"') | col("msg_value").contains(b"\\u0063")
    )


def is_committed_before(cutoff: datetime) -> Column:
    return col("commit_ms") < epoch_millis(cutoff)


def get_key_fields(tables: Sequence[Table]) -> dict[str, str]:
    return {table.key: table.columns[table.key] for table in tables}


def extract_primary_key(row: Column, tables: Sequence[Table]) -> Column:
    """Return the primary key field of ``row`` for the table that the message belongs to."""
    return coalesce(*(when(is_table_topic(table), row[table.key]) for table in tables))


def decode_keyed_envelopes(
    messages: DataFrame, tables: Sequence[Table], fields: Mapping[str, str]
) -> DataFrame:
    """Decode all messages on the tables' topics, adding the row ``image`` in wire format and its ``row_key``."""
    image_type = wire_type({**get_key_fields(tables), **fields})
    return (
        decode_envelope(
            filter_by_topics(messages, *tables),
            after=image_type,
            before=image_type,
            source=True,
        )
        .withColumn("image", when(is_delete(), col("before")).otherwise(col("after")))
        .withColumn(
            "row_key", with_pushdown_barrier(extract_primary_key(col("image"), tables))
        )
    )


def invalid_message_reason() -> Column:
    """Return the reason a row from ``decode_keyed_envelopes`` is not a valid change, or null if it is valid."""
    reasons = {
        "CORRUPT": col("kind") == "corrupt",
        "BAD_OP": ~holds(col("op").isin(*CDC_OPS)),
        "NO_LSN": isnull("lsn"),
        "NO_KEY": isnull("row_key"),
    }
    return first_matching_label(reasons)


def find_invalid_messages(messages: DataFrame, tables: Sequence[Table]) -> DataFrame:
    """Return the messages on the tables' topics that are neither valid changes nor tombstones, with a ``reason``."""
    envelopes = decode_keyed_envelopes(
        messages.where("msg_value IS NOT NULL"), tables, {}
    )
    return envelopes.select(
        *MESSAGES.columns, invalid_message_reason().alias("reason")
    ).where("reason IS NOT NULL")


def decode_multi_table_changes(
    messages: DataFrame, tables: Sequence[Table], fields: Mapping[str, str]
) -> DataFrame:
    """Decode the changes of several tables in one pass, extracting ``fields`` from the image. Keeps redeliveries."""
    is_valid = (
        col("op").isin(*CDC_OPS) & col("lsn").isNotNull() & col("row_key").isNotNull()
    )
    return (
        decode_keyed_envelopes(messages, tables, fields)
        .where(is_valid)
        .select("*", *image_columns("image", fields))
    )


def decode_table_changes(
    messages: DataFrame, table: Table, columns: Sequence[str]
) -> DataFrame:
    """Decode the changes of one table, extracting its key and ``columns``. Keeps redeliveries."""
    return decode_multi_table_changes(
        messages, [table], table.fields([table.key, *columns])
    )


def extract_inserted_rows(
    messages: DataFrame, table: Table, columns: Sequence[str]
) -> DataFrame:
    """Return ``columns`` and ``msg_offset`` for every delivered insert in which none of them is null."""
    inserts = decode_after_images(prefilter_inserts(messages), table, columns).where(
        is_insert()
    )
    return inserts.select(*columns, "msg_offset").dropna()


def distinct_changes(
    messages: DataFrame,
    table: Table,
    columns: Sequence[str],
    *extra_columns: Column | str,
) -> DataFrame:
    """Return one row per change: its key, ``lsn``, ``op``, ``columns`` and any ``extra_columns`` from its envelope.

    Redeliveries are identical in all of these, so a hash aggregate with a map-side combine deduplicates them.
    """
    return (
        decode_table_changes(messages, table, columns)
        .select(table.key, "lsn", "op", *columns, *extra_columns)
        .distinct()
    )


def build_change_histories(
    messages: DataFrame, table: Table, columns: Sequence[str], *extra_columns: Column
) -> ChunkedWindow:
    """Return the deduplicated changes of each key in LSN order, with their ``commit_ms``."""
    return ChunkedWindow.of(
        distinct_changes(messages, table, columns, "commit_ms", *extra_columns),
        [table.key],
        ["lsn"],
    )


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Column | str, **extra_aggs: Column
) -> DataFrame:
    """Return the row with the greatest ``order_by`` for each key, plus any ``extra_aggs`` over all of the key's rows.

    Partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    value_columns = [name for name in df.columns if name not in keys]
    latest_df = df.groupBy(*keys).agg(
        max_by(struct(*value_columns), order_by).alias("winner"),
        *alias_columns(**extra_aggs),
    )
    return latest_df.select(
        *(name if name in keys else f"winner.{name}" for name in df.columns),
        *extra_aggs,
    )


def get_latest_changes(
    messages: DataFrame, table: Table, columns: Sequence[str]
) -> DataFrame:
    """Return the change with the greatest LSN per key, including deletes. On a stream this is a stateful aggregation."""
    changes = decode_table_changes(messages, table, columns).select(
        table.key, *columns, "lsn", "op"
    )
    return get_latest_records(changes, [table.key], "lsn")


def get_current_rows(latest_changes: DataFrame) -> DataFrame:
    """Return the current rows by filtering deletes out of the latest change per key."""
    return latest_changes.where(~is_delete()).drop("op")


def apply_changes(
    changes: DataFrame, exports: Mapping[Table, DataFrame], **extra_aggs: Column
) -> DataFrame:
    """Merge changes into several table exports in one shuffle, keeping the latest row per ``topic`` and ``row_key``.

    ``changes`` comes from ``decode_multi_table_changes``. The result includes deletes. An exported row
    that has no change is returned as a snapshot read with a null LSN.
    """
    snapshots = (
        export_df.select(
            "*",
            *alias_columns(topic=lit(table.topic), row_key=col(table.key), op=lit("r")),
        )
        for table, export_df in exports.items()
    )
    changelog = union_all([changes, *snapshots]).select(*changes.columns)
    # Inside a struct a null sorts first, so any change takes precedence over an exported row.
    return get_latest_records(
        changelog, ["topic", "row_key"], struct("lsn"), **extra_aggs
    )


def get_latest_states(
    messages: DataFrame,
    tables: Sequence[Table],
    fields: Mapping[str, str],
    exports: Mapping[Table, DataFrame],
) -> DataFrame:
    """Return each table row's ``fields`` after applying all messages, with its latest ``lsn`` and ``op``."""
    return apply_changes(
        decode_multi_table_changes(messages, tables, fields).select(
            *CHANGE_COLUMNS, *fields
        ),
        exports,
    )
