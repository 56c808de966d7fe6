"""Inventory balances, oversell detection and stock allocation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sluicebox.functions.conditions import holds
from sluicebox.operators.allocation import allocate_stock
from sluicebox.operators.stock import (
    compute_running_stock,
    compute_stock_balances,
    build_stock_requests,
)
from sluicebox.registry import job
from sluicebox.schemas import INVENTORY, ORDER_ITEMS, ORDERS
from sluicebox.sources.tables import read_tables


@job
def inventory_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subtract the units sold from each product's opening stock, and flag the products that are oversold."""
    balances = compute_stock_balances(
        *read_tables(spark, data_dir, INVENTORY, ORDER_ITEMS)
    )
    return balances.withColumn("oversold", holds(col("balance") < 0))


@job
def stock_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's running stock balance after each order, and flag the orders that took it below zero."""
    return compute_running_stock(
        *read_tables(spark, data_dir, INVENTORY, ORDER_ITEMS, ORDERS)
    ).selectExpr(
        "*",
        "stock_left < 0 AS oversold",
        "stock_left < 0 AND stock_left + units >= 0 AS crossed_zero",
    )


@job
def allocate_stock_without_overselling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each product's opening stock to orders on a first-come, first-served basis.

    A request that exceeds the remaining stock is rejected in full, so a later, smaller one may still succeed.
    """
    return allocate_stock(
        build_stock_requests(
            *read_tables(spark, data_dir, INVENTORY, ORDER_ITEMS, ORDERS)
        )
    )
