"""Stock balances and running stock levels per product."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, zeroifnull

from sluicebox.operators.joins import join_dimension
from sluicebox.operators.sequences import ChunkedWindow, sum_before


def sum_quantity() -> Column:
    """Sum order line quantities. Nulls count as zero, and negative quantities return stock."""
    return zeroifnull(F.sum("quantity"))


def compute_stock_balances(inventory: DataFrame, items: DataFrame) -> DataFrame:
    """Compute ``opening_stock``, ``units_sold`` and ``balance`` for every product in the inventory."""
    units_sold = items.groupBy("product_id").agg(sum_quantity().alias("units_sold"))
    return (
        inventory.select("product_id", col("stock_quantity").alias("opening_stock"))
        .join(units_sold, "product_id", "left")
        .fillna(0, ["units_sold"])
        .withColumn("balance", col("opening_stock") - col("units_sold"))
    )


def build_stock_requests(
    inventory: DataFrame, items: DataFrame, orders: DataFrame
) -> ChunkedWindow:
    """Return the ``units`` requested per order and product with a known ``opening_stock``, in FIFO order.

    Orders with a null ``created_at`` sort last.
    """
    opening_stock = inventory.select(
        "product_id", col("stock_quantity").alias("opening_stock")
    ).dropna()
    items_with_stock = join_dimension(
        items.drop("price"), opening_stock, "product_id", keys_like=items
    )
    requests = (
        join_dimension(
            items_with_stock,
            orders.select("order_id", "created_at"),
            "order_id",
            keys_like=items,
            broadcast=False,
        )
        .groupBy("product_id", "order_id", "opening_stock", "created_at")
        .agg(sum_quantity().alias("units"))
        .withColumn("undated", isnull("created_at"))
    )
    return ChunkedWindow.of(
        requests, ["product_id"], ["undated", "created_at", "order_id"]
    )


def compute_running_stock(
    inventory: DataFrame, items: DataFrame, orders: DataFrame
) -> DataFrame:
    """Compute ``stock_left`` after each request, assuming every order is fulfilled."""
    requests = (
        build_stock_requests(inventory, items, orders)
        .measure(taken=sum_before(col("units")))
        .rows
    )
    return requests.selectExpr(
        "product_id",
        "order_id",
        "created_at",
        "units",
        "opening_stock - taken - units AS stock_left",
    )
