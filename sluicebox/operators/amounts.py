"""Line item and payment totals per order.

Lines and payments are aggregated to one row per order before any join, which avoids join fan-out and lets
an order with very many rows be partially aggregated map-side. The totals have as many rows as the orders
and are already partitioned by order, so they use a sort-merge join and are never broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, when, zeroifnull

from sluicebox.functions.money import line_value, money_sum
from sluicebox.functions.status import is_successful
from sluicebox.schemas import MONEY_SUM


def aggregate_line_totals(items: DataFrame, money_type: str = MONEY_SUM) -> DataFrame:
    """Compute ``lines``, ``units``, ``total_price`` and ``incomplete_lines`` (those with a null value) per order."""
    return (
        items.where("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(
            count("*").alias("lines"),
            zeroifnull(F.sum("quantity")).alias("units"),
            money_sum(line_value(), money_type).alias("total_price"),
            count_if(line_value().isNull()).alias("incomplete_lines"),
        )
    )


def aggregate_payment_totals(payments: DataFrame) -> DataFrame:
    """Compute ``is_paid``, ``paid_amount`` and the number of unsuccessful ``attempts`` per order."""
    return (
        payments.where("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(
            bool_or(is_successful()).alias("is_paid"),
            money_sum(when(is_successful(), col("amount"))).alias("paid_amount"),
            count_if(~is_successful()).alias("attempts"),
        )
    )


def with_line_totals(
    orders: DataFrame, items: DataFrame, money_type: str = MONEY_SUM
) -> DataFrame:
    """Add the line totals. An order without lines gets zero counts and a null ``total_price``."""
    totals = aggregate_line_totals(items, money_type).hint("merge")
    return orders.join(totals, "order_id", "left").fillna(
        0, ["lines", "units", "incomplete_lines"]
    )


def with_payment_totals(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Add the payment totals. An unpaid order keeps a null amount, since zero would make it look underpaid."""
    totals = aggregate_payment_totals(payments).hint("merge")
    return orders.join(totals, "order_id", "left").fillna(
        {"is_paid": False, "attempts": 0}
    )
