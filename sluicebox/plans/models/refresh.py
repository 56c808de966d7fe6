"""Incremental refresh of the curated orders."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, when

from sluicebox.defaults import AS_OF
from sluicebox.functions.conditions import is_distinct_from, first_matching_label
from sluicebox.functions.times import EPOCH, MINUTE, epoch_micros, to_timestamp_column
from sluicebox.operators.frames import union_all
from sluicebox.plans.models.orders import is_curated
from sluicebox.registry import job
from sluicebox.schemas import ORDER_VERSION_KEY, SILVER
from sluicebox.sinks.keyed_table import KeyedTable
from sluicebox.sources.tables import read_table
from sluicebox.workspace import resolve_output_dir

_VALUE_COLUMNS = ("batch_id", "final_status_score")


def open_curated_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the curated table, keyed by order, shop and window. Merge batch ids are refresh times in epoch microseconds."""
    return KeyedTable(
        spark,
        path,
        SILVER.fields([*ORDER_VERSION_KEY, *_VALUE_COLUMNS]),
        ORDER_VERSION_KEY,
    )


def refresh_curated(table: KeyedTable, versions: DataFrame, clock: datetime) -> None:
    """Merge the changes between the table's last refresh and ``clock``.

    Rows are included once both their batch time and creation time have been reached, and deleted
    when they expire. Only rows within an hour of either refresh time are read, and only changed
    keys are written. This is a no-op if the table was already refreshed at or after ``clock``.
    """
    last_refresh_micros = table.last_batch()
    if last_refresh_micros is not None and last_refresh_micros >= epoch_micros(clock):
        return
    was_included = (
        lit(False)
        if last_refresh_micros is None
        else _is_included_at(EPOCH + timedelta(microseconds=last_refresh_micros))
    )
    is_included = _is_included_at(clock)
    states = (
        versions.where(was_included | is_included)
        .groupBy(*ORDER_VERSION_KEY)
        .agg(
            _max_values_where(was_included).alias("old"),
            _max_values_where(is_included).alias("new"),
        )
    )
    changes = states.where(is_distinct_from("old", "new")).select(
        *ORDER_VERSION_KEY, "new.*"
    )
    table.merge(changes, epoch_micros(clock), delete_when=isnull("batch_id"))


def _is_included_at(clock: datetime) -> Column:
    return (col("batch_time") <= to_timestamp_column(clock)) & is_curated(clock)


def _max_values_where(condition: Column) -> Column:
    return struct(
        *(F.max(when(condition, col(name))).alias(name) for name in _VALUE_COLUMNS)
    )


@job
def incremental_curated_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    first_clock: datetime = AS_OF - 30 * MINUTE,
    clock: datetime = AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Refresh the curated table at ``first_clock`` and again at ``clock``, and report how each row changed."""
    table = open_curated_table(
        spark, resolve_output_dir(spark, "refreshed_orders", output)
    )
    versions = read_table(spark, data_dir, SILVER)
    snapshots = []
    for label, refresh_time in (("old", first_clock), ("new", clock)):
        refresh_curated(table, versions, refresh_time)
        snapshots.append(
            table.read(before=epoch_micros(refresh_time) + 1).withColumn(
                label, lit(True)
            )
        )

    in_old = isnotnull("old.batch_id")
    in_new = isnotnull("new.batch_id")
    action = first_matching_label(
        {
            "INSERTED": ~in_old,
            "EXPIRED": ~in_new,
            "UPDATED": is_distinct_from("old", "new"),
        },
        "UNCHANGED",
    )
    return (
        union_all(snapshots)
        .groupBy(*ORDER_VERSION_KEY)
        .agg(*(_max_values_where(col(label)).alias(label) for label in ("old", "new")))
        .withColumn("shown", when(in_new, col("new")).otherwise(col("old")))
        .select(*ORDER_VERSION_KEY, "shown.*", action.alias("action"))
    )
