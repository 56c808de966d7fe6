"""Reports on the revenue impact of defects, by shop and by day and category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    grouping,
    lit,
    rank,
    when,
)

from sluicebox.functions.conditions import first_matching_label
from sluicebox.functions.money import line_value, money_sum, coalesce_zero
from sluicebox.functions.status import is_sentinel_shop
from sluicebox.functions.times import utc_date
from sluicebox.operators.amounts import with_line_totals, with_payment_totals
from sluicebox.operators.joins import join_dimension
from sluicebox.registry import job
from sluicebox.schemas import CATEGORIES, ORDER_ITEMS, ORDERS, PAYMENTS, PRODUCTS, SHOPS
from sluicebox.sources.tables import read_tables


@job
def shop_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the shops by their rate of unpaid and underpaid orders, and report their outstanding balance."""
    shops, orders, items, payments = read_tables(
        spark, data_dir, SHOPS, ORDERS, ORDER_ITEMS, PAYMENTS
    )
    amount_due = coalesce_zero("total_price") - coalesce_zero("paid_amount")
    shop_metrics = (
        with_payment_totals(with_line_totals(orders, items), payments)
        .groupBy("shop_id")
        .agg(
            count("*").alias("orders"),
            count_if(~col("is_paid")).alias("unpaid_orders"),
            count_if(col("is_paid") & (amount_due > 0)).alias("underpaid_orders"),
            F.sum(when(amount_due > 0, amount_due)).alias("outstanding"),
        )
    )
    defect_rate = expr(
        "zeroifnull(try_divide(unpaid_orders + underpaid_orders, orders))"
    )
    # The unpartitioned window is safe: it has one row per shop, regardless of order volume.
    return (
        shops.join(shop_metrics, "shop_id", "left")
        .fillna(0, ["orders", "unpaid_orders", "underpaid_orders"])
        .withColumns(
            {"outstanding": coalesce_zero("outstanding"), "defect_rate": defect_rate}
        )
        .withColumn("defect_rank", rank().over(Window.orderBy(desc("defect_rate"))))
    )


@job
def revenue_at_risk_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the value of unpaid and misattributed orders by day and category, with daily subtotals and a grand total."""
    orders, items, payments, products, categories = read_tables(
        spark, data_dir, ORDERS, ORDER_ITEMS, PAYMENTS, PRODUCTS, CATEGORIES
    )
    risk_flags = with_payment_totals(
        orders.where("created_at IS NOT NULL"), payments
    ).select(
        "order_id",
        utc_date("created_at").alias("order_date"),
        (is_sentinel_shop() | ~col("is_paid")).alias("at_risk"),
    )
    # Each order has one row per category. Flag one of them to count distinct orders without reshuffling their ids.
    is_first_category = col("category") == F.min("category").over(
        Window.partitionBy("order_id")
    )
    is_detail = grouping("category") == 0
    return (
        _sum_spend_by_category(items, products, categories)
        .join(risk_flags, "order_id")
        .withColumn("leading", is_first_category)
        .rollup("order_date", "category")
        .agg(
            first_matching_label(
                {"detail": is_detail, "day": grouping("order_date") == 0}, "total"
            ).alias("level"),
            when(is_detail, count("*")).otherwise(count_if("leading")).alias("orders"),
            money_sum("value").alias("total_value"),
            coalesce_zero(F.sum(when(col("at_risk"), col("value")))).alias(
                "value_at_risk"
            ),
        )
        .select(
            "level", "order_date", "category", "orders", "total_value", "value_at_risk"
        )
    )


def _sum_spend_by_category(
    items: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Sum the line values by order and category."""
    category_names = categories.selectExpr("category_id", "name AS category")
    lines = items.select(
        "order_item_id", "order_id", "product_id", line_value().alias("value")
    ).dropna(subset="value")
    lines_with_category = join_dimension(
        lines,
        products.select("product_id", "category_id"),
        "product_id",
        "left",
        keys_like=items,
    )
    return (
        join_dimension(
            lines_with_category,
            category_names,
            "category_id",
            "left",
            keys_like=products,
        )
        .groupBy("order_id", coalesce("category", lit("UNKNOWN")).alias("category"))
        .agg(F.sum("value").alias("value"))
    )
