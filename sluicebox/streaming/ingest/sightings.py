"""Redelivery detection, backed by a state table of previously seen changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull

from sluicebox.schemas import ID, TEXT
from sluicebox.sinks.keyed_table import DELETED_COLUMN, KeyedTable

# The LSN is the leading key column: it increases over time, so a batch reads only the tail of the table.
_CHANGE_KEY_COLUMNS = {"lsn": "bigint", "topic": TEXT, "row_key": ID}


def open_seen_changes(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, _CHANGE_KEY_COLUMNS, list(_CHANGE_KEY_COLUMNS))


def count_deliveries(changes: DataFrame) -> DataFrame:
    """Deduplicate changes, adding the delivery count as ``copies`` and keeping the earliest ``msg_timestamp``."""
    group_columns = [name for name in changes.columns if name != "msg_timestamp"]
    return changes.groupBy(*group_columns).agg(
        count("*").alias("copies"), F.min("msg_timestamp").alias("msg_timestamp")
    )


def record_seen_changes(
    seen_changes: KeyedTable, changes: DataFrame, batch_id: int
) -> DataFrame:
    """Record a batch's distinct changes and add an ``is_new`` flag for those not seen in an earlier batch."""
    seen_changes.merge(changes, batch_id)
    previously_seen = seen_changes.read_near(changes, before=batch_id)
    return (
        changes.join(previously_seen, list(_CHANGE_KEY_COLUMNS), "left")
        .withColumn("is_new", isnull(DELETED_COLUMN))
        .drop(DELETED_COLUMN)
    )
