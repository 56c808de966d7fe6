"""Cross-table consistency checks on the change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, struct, when

from sluicebox.functions.conditions import is_distinct_from, first_matching_label
from sluicebox.functions.money import charged_price, line_value, money_sum
from sluicebox.functions.status import is_successful
from sluicebox.operators.changes import (
    is_delete,
    is_insert,
    get_latest_states,
    decode_multi_table_changes,
)
from sluicebox.operators.envelopes import is_table_topic
from sluicebox.operators.joins import join_dimension
from sluicebox.operators.sequences import ChunkedWindow, last_before
from sluicebox.registry import job
from sluicebox.schemas import (
    DELIVERIES,
    MONEY_SUM,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
)
from sluicebox.sources.messages import read_messages
from sluicebox.sources.tables import read_table
from sluicebox.workspace import staged


@job
def item_price_vs_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find new order lines whose price differs from the list price in effect when they were inserted.

    This is an as-of join: lines and catalogue changes are ordered by LSN per product, and each line
    takes the latest preceding list price. The exported price applies until the product's first change.
    """
    fields = ORDER_ITEMS.fields(["order_id", "product_id", "price", "unit_price"])
    is_product_change = is_table_topic(PRODUCTS)
    changes = (
        decode_multi_table_changes(
            read_messages(spark, data_dir), [ORDER_ITEMS, PRODUCTS], fields
        )
        .where((is_product_change | is_insert()) & isnotnull("product_id"))
        .select(
            "product_id",
            "lsn",
            is_product_change.alias("is_listing"),
            "row_key",
            "order_id",
            when(~is_product_change, charged_price())
            .when(~is_delete(), col("price"))
            .alias("price"),
        )
    )
    timeline = staged(changes.distinct())
    lines = (
        ChunkedWindow.of(
            timeline, ["product_id"], ["lsn", "is_listing", "row_key"], stage=False
        )
        .measure(listing=last_before(when(col("is_listing"), struct("price"))))
        .rows.where("NOT is_listing")
    )
    catalogue = read_table(spark, data_dir, PRODUCTS).selectExpr(
        "product_id", "price AS exported_price"
    )
    return (
        join_dimension(lines, catalogue, "product_id", "left", keys_like=timeline)
        .selectExpr(
            "row_key AS order_item_id",
            "lsn",
            "order_id",
            "product_id",
            "price AS charged_price",
            "if(listing IS NULL, exported_price, listing.price) AS list_price",
        )
        .where("charged_price <> list_price")
        .withColumn(
            "difference", (col("charged_price") - col("list_price")).cast(MONEY_SUM)
        )
    )


@job
def delivery_status_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the deliveries with no matching order, or where only one of the delivery and its order is DELIVERED."""
    exports = {ORDERS: read_table(spark, data_dir, ORDERS)}
    fields = ORDERS.fields(["order_id", "status"])
    states = get_latest_states(
        read_messages(spark, data_dir), [DELIVERIES, ORDERS], fields, exports
    )
    current_rows = staged(states.where(~is_delete()))
    deliveries = current_rows.where(is_table_topic(DELIVERIES)).selectExpr(
        "row_key AS delivery_id", "order_id", "status AS delivery_status"
    )
    orders = current_rows.where(is_table_topic(ORDERS)).selectExpr(
        "order_id", "status AS order_status", "true AS ordered"
    )

    delivery_completed, order_completed = (
        col(name).eqNullSafe("DELIVERED")
        for name in ("delivery_status", "order_status")
    )
    conflicts = {
        "NO_ORDER": isnull("ordered"),
        "ORDER_BEHIND": delivery_completed & ~order_completed,
        "DELIVERY_BEHIND": order_completed & ~delivery_completed,
    }
    return (
        join_dimension(deliveries, orders, "order_id", "left")
        .select(
            *deliveries.columns,
            "order_status",
            first_matching_label(conflicts).alias("conflict"),
        )
        .where("conflict IS NOT NULL")
    )


@job
def orphans_after_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned order lines and payments whose parent order has been deleted."""
    child_tables = (ORDER_ITEMS, PAYMENTS)
    exports = {table: read_table(spark, data_dir, table) for table in child_tables}
    states = get_latest_states(
        read_messages(spark, data_dir),
        [ORDERS, *child_tables],
        ORDERS.fields(["order_id"]),
        exports,
    )
    candidates = staged(states.where(is_table_topic(ORDERS) == is_delete()))

    table_name = first_matching_label(
        {table.name: is_table_topic(table) for table in child_tables}
    ).alias("table_name")
    child_rows = candidates.where(~is_delete()).select(
        table_name, col("row_key").alias("row_id"), "order_id"
    )
    deleted_orders = candidates.where(is_delete()).selectExpr(
        "order_id", "lsn AS delete_lsn"
    )
    return join_dimension(child_rows, deleted_orders, "order_id").select(
        *child_rows.columns, "delete_lsn"
    )


@job
def checkout_figures_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the current orders whose checkout total or paid amount does not match their lines and payments.

    In streaming, the extended rules see only the amounts reported at checkout, so they may
    misclassify these orders. Orders with no reported total are skipped.
    """
    child_tables = (ORDER_ITEMS, PAYMENTS)
    exports = {table: read_table(spark, data_dir, table) for table in child_tables}
    fields = {
        **ORDERS.fields(["order_id", "total_price", "paid_amount"]),
        **ORDER_ITEMS.fields(["quantity", "price", "unit_price"]),
        **PAYMENTS.fields(["amount", "status"]),
    }
    return (
        get_latest_states(
            read_messages(spark, data_dir), [ORDERS, *child_tables], fields, exports
        )
        .where(~is_delete())
        .groupBy("order_id")
        .agg(
            F.max(when(is_table_topic(ORDERS), col("total_price"))).alias(
                "claimed_total"
            ),
            money_sum(
                when(is_table_topic(ORDER_ITEMS), line_value(charged_price()))
            ).alias("actual_total"),
            F.max(when(is_table_topic(ORDERS), col("paid_amount"))).alias(
                "claimed_paid"
            ),
            money_sum(
                when(is_table_topic(PAYMENTS) & is_successful(), col("amount"))
            ).alias("actual_paid"),
        )
        .withColumn("total_differs", is_distinct_from("claimed_total", "actual_total"))
        .withColumn("paid_differs", is_distinct_from("claimed_paid", "actual_paid"))
        .where("claimed_total IS NOT NULL AND (total_differs OR paid_differs)")
    )
