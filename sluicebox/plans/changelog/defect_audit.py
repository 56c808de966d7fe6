"""Audit new orders for all known defects in a single pass over the change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnotnull, when

from sluicebox.defaults import FRESHNESS_LIMIT
from sluicebox.functions.conditions import holds
from sluicebox.functions.money import charged_price, line_value
from sluicebox.functions.status import is_successful, is_sentinel_shop
from sluicebox.functions.times import is_older_than
from sluicebox.operators.changes import (
    CHANGE_COLUMNS,
    apply_changes,
    get_current_rows,
    is_delete,
    is_insert,
    decode_multi_table_changes,
)
from sluicebox.operators.envelopes import is_table_topic
from sluicebox.operators.frames import union_all
from sluicebox.operators.joins import join_dimension
from sluicebox.operators.stock import compute_stock_balances
from sluicebox.operators.timing import (
    find_burst_seconds,
    created_second,
    find_rapid_repeat_orders,
)
from sluicebox.registry import job
from sluicebox.schemas import INVENTORY, ORDER_ITEMS, ORDERS, PAYMENTS
from sluicebox.sources.messages import read_messages
from sluicebox.sources.tables import read_tables
from sluicebox.workspace import staged

_AUDIT_FIELDS = {
    **ORDERS.fields(["order_id", "customer_id", "shop_id", "status", "created_at"]),
    **ORDER_ITEMS.fields(["product_id", "quantity", "price", "unit_price"]),
    **PAYMENTS.fields(["amount"]),
}


@job
def eight_defect_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every order inserted in the change log for each of the eight defects independently.

    The defects are late arrival, duplicate submission, status regression, burst, missing payment,
    overselling, underpayment and a swapped shop.
    """
    items, inventory = read_tables(spark, data_dir, ORDER_ITEMS, INVENTORY)
    current_rows = staged(
        _get_current_rows(read_messages(spark, data_dir), items), partition_by=["topic"]
    )
    orders = current_rows.where(
        is_table_topic(ORDERS) & isnotnull("announced_at")
    ).select(
        "order_id",
        "customer_id",
        "shop_id",
        "created_at",
        created_second(),
        "announced_at",
        "set_back",
    )
    bursts = find_burst_seconds(orders).selectExpr("second_start", "true AS in_burst")
    enriched = (
        join_dimension(orders, bursts, "second_start", "left")
        .join(
            find_rapid_repeat_orders(orders).select("order_id", "previous_order_id"),
            "order_id",
            "left",
        )
        .join(_summarize_orders(current_rows, inventory), "order_id", "left")
    )
    defects = {
        "late_arrival": is_older_than(
            "created_at", FRESHNESS_LIMIT, col("announced_at")
        ),
        "duplicate": isnotnull("previous_order_id"),
        "out_of_order": col("set_back"),
        "burst": col("in_burst"),
        "zombie_order": ~holds("is_paid"),
        "overselling": col("oversold"),
        "price_hijack": col("paid_amount") < col("total_price"),
        "swapped_shop": is_sentinel_shop(),
    }
    return enriched.select(
        "order_id",
        *(holds(condition).alias(name) for name, condition in defects.items()),
    )


def _get_current_rows(messages: DataFrame, exported_items: DataFrame) -> DataFrame:
    """Return current orders, lines and payments, with their first insert message time and a status regression flag."""
    shipped_lsn, delivered_lsn = (
        when(~is_delete() & (col("status") == status), col("lsn"))
        for status in ("SHIPPED", "DELIVERED")
    )
    changes = decode_multi_table_changes(
        messages, [ORDERS, ORDER_ITEMS, PAYMENTS], _AUDIT_FIELDS
    )
    states = apply_changes(
        changes.select(*CHANGE_COLUMNS, "msg_timestamp", *_AUDIT_FIELDS),
        {ORDER_ITEMS: exported_items},
        announced_at=F.min(when(is_insert(), col("msg_timestamp"))),
        set_back=F.max(shipped_lsn) > F.min(delivered_lsn),
    )
    return get_current_rows(states).drop("lsn", "msg_timestamp")


def _summarize_orders(current_rows: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return each order's total price, paid amount, and whether it is paid or includes an oversold product."""
    lines = current_rows.where(is_table_topic(ORDER_ITEMS)).select(
        "row_key",
        "order_id",
        "product_id",
        "quantity",
        line_value(charged_price()).alias("value"),
    )
    oversold = (
        compute_stock_balances(inventory, lines)
        .where("balance < 0")
        .selectExpr("product_id", "true AS oversold")
    )
    payments = current_rows.where(
        is_table_topic(PAYMENTS) & is_successful()
    ).selectExpr("order_id", "amount", "true AS is_paid")
    return (
        union_all([join_dimension(lines, oversold, "product_id", "left"), payments])
        .groupBy("order_id")
        .agg(
            F.sum("value").alias("total_price"),
            F.sum("amount").alias("paid_amount"),
            bool_or("is_paid").alias("is_paid"),
            bool_or("oversold").alias("oversold"),
        )
    )
