"""Reconstruct the orders table from the change log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from sluicebox.defaults import EXPORT_TIME
from sluicebox.functions.conditions import holds
from sluicebox.functions.times import HOUR, epoch_millis
from sluicebox.operators.changes import (
    CHANGE_COLUMNS,
    apply_changes,
    is_committed_before,
    get_current_rows,
    get_latest_changes,
    decode_table_changes,
    distinct_changes,
    is_delete,
)
from sluicebox.registry import job
from sluicebox.schemas import ORDERS, Table
from sluicebox.sinks.keyed_table import KeyedTable
from sluicebox.sinks.tables import overwrite_directory
from sluicebox.sources.messages import read_messages
from sluicebox.sources.tables import read_table
from sluicebox.workspace import resolve_output_dir


@job
def apply_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the current orders from the change log alone, keeping each order's latest change and dropping deletes."""
    return get_current_rows(
        get_latest_changes(read_messages(spark, data_dir), ORDERS, ORDERS.value_columns)
    )


@job
def orders_as_of(
    spark: SparkSession, data_dir: str, *, moment: datetime = EXPORT_TIME + HOUR
) -> DataFrame:
    """Reconstruct the orders table as of a point in time after the export, such as just before a bad write."""
    changes = decode_table_changes(
        read_messages(spark, data_dir), ORDERS, ORDERS.value_columns
    )
    committed = changes.where(col("commit_ms") <= epoch_millis(moment)).select(
        *CHANGE_COLUMNS, *ORDERS.columns
    )
    states = apply_changes(committed, {ORDERS: read_table(spark, data_dir, ORDERS)})
    return get_current_rows(states).select(*ORDERS.columns, "lsn")


@job
def snapshot_bootstrap(
    spark: SparkSession,
    data_dir: str,
    *,
    export_time: datetime = EXPORT_TIME,
    output: str | None = None,
) -> DataFrame:
    """Write a typed order change log: the export as the initial snapshot, followed by the changes committed since.

    The output is fully overwritten, so a rerun cannot load the export twice.
    """
    changelog = bootstrap_changelog(
        read_table(spark, data_dir, ORDERS),
        read_messages(spark, data_dir),
        ORDERS,
        export_time,
    )
    return overwrite_directory(
        changelog, resolve_output_dir(spark, "order_log", output)
    )


def bootstrap_changelog(
    export: DataFrame, messages: DataFrame, table: Table, export_time: datetime
) -> DataFrame:
    """Union the exported rows, as snapshot reads at LSN 0, with every change not known to predate the export."""
    snapshot = export.selectExpr(
        "'snapshot' AS origin",
        table.key,
        "0L AS lsn",
        "'r' AS op",
        *table.value_columns,
    )
    changes = distinct_changes(messages, table, table.value_columns, "commit_ms")
    incremental_changes = changes.where(~holds(is_committed_before(export_time))).drop(
        "commit_ms"
    )
    return snapshot.unionByName(incremental_changes.withColumn("origin", lit("log")))


@job
def merge_changes_into_orders(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Load the exported orders into a table, merge the change log into it, and record the action for each order.

    The export is loaded only once. The merge is atomic and idempotent: an interrupted merge is not
    visible to readers, and a merge with no newer changes is a no-op.
    """
    columns = {**ORDERS.columns, "lsn": "bigint", "action": "string"}
    target = KeyedTable(
        spark, resolve_output_dir(spark, "orders", output), columns, [ORDERS.key]
    )
    target.load(
        read_table(spark, data_dir, ORDERS).selectExpr(
            "*", "NULL AS lsn", "'UNTOUCHED' AS action"
        )
    )

    existing = target.read_with_deleted().selectExpr(
        ORDERS.key, "lsn AS stored_lsn", "action <> 'INSERTED' AS exported"
    )
    new_changes = (
        get_latest_changes(read_messages(spark, data_dir), ORDERS, ORDERS.value_columns)
        .join(existing, ORDERS.key, "left")
        .where("stored_lsn IS NULL OR lsn > stored_lsn")
        .withColumn("action", expr("if(exported, 'UPDATED', 'INSERTED')"))
    )
    target.merge(new_changes, target.last_batch() + 1, delete_when=is_delete())
    return target.read()
