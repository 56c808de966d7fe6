"""Enrich orders with the derived columns that the validation rules require."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluicebox.defaults import EXPORT_TIME
from sluicebox.functions.times import Clock
from sluicebox.operators.amounts import with_line_totals, with_payment_totals
from sluicebox.operators.rules import (
    EXTENDED_RULES,
    Rule,
    all_rejection_reasons,
    with_rejection_reason,
)
from sluicebox.operators.stock import compute_running_stock
from sluicebox.registry import job
from sluicebox.schemas import (
    INVENTORY,
    MONEY_SUM,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    WIDE_MONEY,
)
from sluicebox.sinks.layers import rebuild_layers
from sluicebox.sources.tables import read_tables
from sluicebox.workspace import resolve_output_dir


def with_figures(
    orders: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    inventory: DataFrame,
    money_type: str = MONEY_SUM,
) -> DataFrame:
    """Add ``total_price``, ``paid_amount`` and ``stock_quantity``, each null if unknown."""
    running_stock = compute_running_stock(inventory, items, orders)
    min_stock = running_stock.groupBy("order_id").agg(
        F.min("stock_left").alias("stock_quantity")
    )
    orders_with_totals = with_payment_totals(
        with_line_totals(orders, items, money_type), payments
    )
    return orders_with_totals.join(min_stock.hint("merge"), "order_id", "left").select(
        *orders.columns, *ORDERS.extras
    )


@job
def enrich_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each order with its total price, paid amount, and the minimum remaining stock across its products."""
    enriched = with_figures(
        *read_tables(spark, data_dir, ORDERS, ORDER_ITEMS, PAYMENTS, INVENTORY)
    )
    return enriched.drop("status", "updated_at")


@job
def validate_enriched_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: Sequence[Rule] = EXTENDED_RULES,
    clock: Clock = EXPORT_TIME,
    output: str | None = None,
) -> DataFrame:
    """Validate the exported orders using their computed totals and stock, and write them to silver and quarantine.

    For a rejected order, ``reasons`` lists every failed rule, not just the primary ``rejection_reason``.
    """
    enriched = with_figures(
        *read_tables(spark, data_dir, ORDERS, ORDER_ITEMS, PAYMENTS, INVENTORY),
        WIDE_MONEY,
    )
    validated = with_rejection_reason(
        enriched.drop("status", "updated_at"), rules, clock
    )
    validated = validated.withColumn("reasons", all_rejection_reasons(rules, clock))
    stored = rebuild_layers(validated, resolve_output_dir(spark, "validated", output))
    return stored.select("order_id", "reasons", "rejection_reason", "layer")
