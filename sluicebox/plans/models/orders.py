"""Models for curated and rejected orders."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from sluicebox.defaults import AS_OF, MAX_ORDER_AGE, SENTINEL_SHOP_ID
from sluicebox.functions.conditions import holds
from sluicebox.functions.times import Clock, to_timestamp_column, add_duration
from sluicebox.operators.rules import (
    CORE_RULES,
    any_rule_violated,
    first_rejection_reason,
)
from sluicebox.registry import job
from sluicebox.schemas import ORDER_VERSION_COLUMNS, SILVER
from sluicebox.sinks.tables import materialize
from sluicebox.sources.tables import read_table, read_layer, table_path
from sluicebox.workspace import resolve_output_dir

Model = Callable[[DataFrame, Clock], DataFrame]


def is_curated(clock: Clock) -> Column:
    """Return whether an order version has a non-null, non-sentinel shop id and is recent but not future-dated."""
    now = to_timestamp_column(clock)
    return (col("shop_id") != SENTINEL_SHOP_ID) & col("created_at").between(
        add_duration(now, -MAX_ORDER_AGE), now
    )


def curated_orders(versions: DataFrame, clock: Clock = None) -> DataFrame:
    return (
        versions.where(is_curated(clock))
        .select(*ORDER_VERSION_COLUMNS)
        .drop("is_swapped")
    )


def rejected_orders(
    versions: DataFrame, clock: Clock = None, exhaustive: bool = False
) -> DataFrame:
    """Return the order versions that violate a core rule, with the rejection reason.

    Versions with a null shop id or a null or future timestamp are neither curated nor rejected;
    ``exhaustive`` includes them as ``OTHER_ERROR``.
    """
    is_rejected = (
        ~holds(is_curated(clock))
        if exhaustive
        else any_rule_violated(CORE_RULES, clock)
    )
    return versions.where(is_rejected).withColumn(
        "rejection_reason", first_rejection_reason(CORE_RULES, clock, "OTHER_ERROR")
    )


def build_model(
    spark: SparkSession,
    model: Model,
    layer_path: str,
    table: str,
    clock: Clock = None,
    location: str | None = None,
) -> DataFrame:
    """Apply ``model`` to the silver layer at ``layer_path``, then overwrite and return the catalog table ``table``."""
    return materialize(
        model(read_layer(spark, layer_path), clock), table, location=location
    )


@job
def build_curated_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = "curated_orders",
    clock: Clock = AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Rebuild the curated orders table: orders from the last hour, excluding the sentinel shop id."""
    location = resolve_output_dir(spark, table, output)
    return build_model(
        spark, curated_orders, table_path(data_dir, SILVER), table, clock, location
    )


@job
def build_rejected_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = "rejected_orders",
    clock: Clock = AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Rebuild the rejected orders table: orders that have the sentinel shop id or are over an hour old, with the reason."""
    location = resolve_output_dir(spark, table, output)
    return build_model(
        spark, rejected_orders, table_path(data_dir, SILVER), table, clock, location
    )


@job
def exhaustive_rejections(
    spark: SparkSession, data_dir: str, *, clock: Clock = AS_OF
) -> DataFrame:
    """Return a rejection reason for every silver row that is not curated, including rows that violate no rule."""
    rejected_df = rejected_orders(
        read_table(spark, data_dir, SILVER), clock, exhaustive=True
    )
    return rejected_df.select(
        "order_id", "shop_id", "created_at", "batch_id", "rejection_reason"
    )
