"""Imputation of the shop for orders that have the sentinel shop id."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    isnotnull,
    min_by,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from sluicebox.defaults import TRAINING_END
from sluicebox.functions.status import is_sentinel_shop
from sluicebox.functions.times import to_timestamp_column
from sluicebox.operators.joins import join_dimension
from sluicebox.registry import job
from sluicebox.schemas import ORDERS, SHOPS
from sluicebox.sources.tables import read_tables


@job
def infer_swapped_shop(
    spark: SparkSession, data_dir: str, *, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Predict the shop of each order with the sentinel shop id from its customer's orders before ``training_end``.

    Later orders with a known shop also get a prediction, with role ``holdout``, to estimate the
    accuracy of the predictions with role ``repair``.
    """
    predictions = infer_order_shops(
        *read_tables(spark, data_dir, ORDERS, SHOPS), training_end
    )
    return predictions.select("order_id", "role", "shop_id", "predicted_shop_id")


@job
def swapped_shop_accuracy(
    spark: SparkSession, data_dir: str, *, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Measure holdout accuracy per customer loyalty bucket, to decide which shop predictions to apply."""
    predictions = infer_order_shops(
        *read_tables(spark, data_dir, ORDERS, SHOPS), training_end
    )
    is_holdout = col("role") == "holdout"
    correct_count = count_if(is_holdout & (col("shop_id") == col("predicted_shop_id")))
    return predictions.groupBy("loyalty_percent").agg(
        count_if(~is_holdout).alias("repair_orders"),
        count_if(is_holdout).alias("holdout_orders"),
        correct_count.alias("correct"),
        try_divide(correct_count, count_if(is_holdout)).alias("accuracy"),
    )


def infer_order_shops(
    orders: DataFrame, shops: DataFrame, training_end: datetime
) -> DataFrame:
    """Predict the customer's most frequent shop for each repair and holdout order.

    Customers with no training history fall back to the most popular shop, and ties go to the lower
    shop id. ``loyalty_percent`` is the predicted shop's share of the customer's training orders,
    rounded down to a multiple of ten. The denominator is smoothed by adding one, so that a single
    past order does not yield 100%.
    """
    dated_orders = orders.where(isnotnull("created_at") & ~is_sentinel_shop()).drop(
        "status", "updated_at"
    )
    valid_orders = join_dimension(
        dated_orders, shops, "shop_id", "left_semi", keys_like=orders
    )
    is_training = col("created_at") < to_timestamp_column(training_end)

    order_counts = (
        valid_orders.where(is_training).groupBy("customer_id", "shop_id").count()
    )
    top_shop = min_by("shop_id", struct(-col("count"), "shop_id"))
    loyalty = expr("10 * (10 * max(count) DIV (sum(count) + 1))")
    preferred_shops = order_counts.groupBy("customer_id").agg(
        top_shop.alias("usual_shop"), loyalty.alias("loyalty")
    )
    fallback_shop = (
        order_counts.groupBy("shop_id")
        .agg(F.sum("count").alias("count"))
        .agg(top_shop)
        .scalar()
    )

    orders_to_predict = valid_orders.where(~is_training).unionByName(
        orders.where(is_sentinel_shop()).select(*valid_orders.columns)
    )
    return join_dimension(
        orders_to_predict, preferred_shops, "customer_id", "left", keys_like=orders
    ).select(
        "order_id",
        when(is_sentinel_shop(), "repair").otherwise("holdout").alias("role"),
        "shop_id",
        coalesce("usual_shop", fallback_shop).alias("predicted_shop_id"),
        zeroifnull("loyalty").alias("loyalty_percent"),
    )
