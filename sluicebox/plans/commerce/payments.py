"""Reconcile orders with their payments."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from sluicebox.defaults import EXPORT_TIME, PAYMENT_GRACE
from sluicebox.functions.money import is_forced_payment
from sluicebox.functions.status import is_successful
from sluicebox.functions.times import Clock, micros_between, is_older_than
from sluicebox.operators.amounts import (
    aggregate_line_totals,
    aggregate_payment_totals,
    with_payment_totals,
)
from sluicebox.operators.joins import join_dimension
from sluicebox.registry import job
from sluicebox.schemas import MONEY_SUM, ORDER_ITEMS, ORDERS, PAYMENTS
from sluicebox.sources.tables import read_table, read_tables


@job
def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each order's exact total from its lines, and count the lines with a missing quantity or price."""
    return aggregate_line_totals(read_table(spark, data_dir, ORDER_ITEMS))


@job
def unpaid_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    clock: Clock = EXPORT_TIME,
    grace: timedelta = PAYMENT_GRACE,
) -> DataFrame:
    """Find overdue ("zombie") orders, which have no successful payment after their grace period.

    An order and its payment are committed separately, so even a valid order is briefly unpaid.
    """
    return find_overdue_orders(
        *read_tables(spark, data_dir, ORDERS, PAYMENTS), clock, grace
    )


def find_overdue_orders(
    orders: DataFrame,
    payments: DataFrame,
    clock: Clock = None,
    grace: timedelta = PAYMENT_GRACE,
) -> DataFrame:
    due_orders = with_payment_totals(
        orders.where(is_older_than("created_at", grace, clock)), payments
    )
    return due_orders.where("NOT is_paid").select(
        "order_id", "customer_id", "shop_id", "created_at", "attempts"
    )


@job
def reconcile_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List overpaid and underpaid orders, and flag payments forced to 1.00."""
    return find_payment_mismatches(*read_tables(spark, data_dir, ORDER_ITEMS, PAYMENTS))


def find_payment_mismatches(items: DataFrame, payments: DataFrame) -> DataFrame:
    difference = (col("paid_amount") - col("total_price")).try_cast(MONEY_SUM)
    return (
        aggregate_line_totals(items)
        .join(aggregate_payment_totals(payments), "order_id")
        .where("paid_amount <> total_price")
        .select(
            "order_id",
            "total_price",
            "paid_amount",
            difference.alias("difference"),
            when(difference < 0, "UNDERPAID").otherwise("OVERPAID").alias("verdict"),
            is_forced_payment().alias("forced_to_one"),
        )
    )


@job
def duplicate_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find refund candidates: successful payments that duplicate an earlier one with the same order and amount."""
    return find_duplicate_charges(read_table(spark, data_dir, PAYMENTS))


def find_duplicate_charges(payments: DataFrame) -> DataFrame:
    charges = (
        payments.where(is_successful())
        .select("payment_id", "order_id", "amount", "created_at")
        .dropna()
    )
    original_charges = (
        charges.groupBy("order_id", "amount")
        .agg(
            F.min(struct("created_at", "payment_id")).alias("original"),
            count("*").alias("charges"),
        )
        .where("charges > 1")
    )
    return (
        join_dimension(charges, original_charges, ["order_id", "amount"])
        .where("payment_id <> original.payment_id")
        .select(
            "payment_id",
            "order_id",
            "amount",
            col("original.payment_id").alias("original_payment_id"),
            micros_between("original.created_at", "created_at").alias("gap_micros"),
        )
    )
