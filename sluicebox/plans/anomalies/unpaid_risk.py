"""Predict which orders will remain unpaid.

The model is a weight-of-evidence scorecard: each level of each factor adds its weight to an
order's log odds. It is fitted from counts in a single aggregation, so it scales to any number of
customers and is deterministic.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    log,
    log2,
    try_divide,
    when,
)

from sluicebox.defaults import TRAINING_END
from sluicebox.functions.exact import to_wide_decimal
from sluicebox.functions.times import hour_of_day, to_timestamp_column
from sluicebox.operators.amounts import with_line_totals, with_payment_totals
from sluicebox.operators.frames import alias_columns
from sluicebox.operators.joins import join_dimension
from sluicebox.registry import job
from sluicebox.schemas import ORDER_ITEMS, ORDERS, PAYMENTS
from sluicebox.sinks.tables import overwrite_directory
from sluicebox.sources.tables import read_tables, read_output_or_empty
from sluicebox.workspace import resolve_output_dir, staged

# ``base`` is the intercept: it has one level shared by all orders, whose weight is the overall log odds.
RISK_FACTORS = ("base", "size_band", "hour", "shop_id", "customer_id")
# Caps the credibility of a level with a single order, even if its factor explains all the variance.
_MAX_EXPLAINED_VARIANCE = 0.5


@job
def unpaid_risk_model(
    spark: SparkSession,
    data_dir: str,
    *,
    training_end: datetime = TRAINING_END,
    output: str | None = None,
) -> DataFrame:
    """Train the unpaid risk model on the orders before ``training_end``, save it, and score the later orders.

    The model uses only features available when an order is placed, so a risky order can be held
    before its grace period ends. ``unpaid`` is the ground-truth label.
    """
    orders, items, payments = read_tables(
        spark, data_dir, ORDERS, ORDER_ITEMS, PAYMENTS
    )
    features = build_order_factors(orders.where("created_at IS NOT NULL"), items)
    labelled = staged(
        with_payment_totals(features, payments).selectExpr(
            *features.columns, "NOT is_paid AS unpaid"
        )
    )
    is_training = col("created_at") < to_timestamp_column(training_end)

    model_path = resolve_output_dir(spark, "unpaid_risk_model", output)
    overwrite_directory(
        fit_scorecard(labelled.where(is_training)), model_path, ["factor"]
    )
    return with_risk_score(labelled.where(~is_training), model_path).select(
        "order_id", "unpaid", "risk"
    )


def build_order_factors(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return each order's level for every factor. Sizes are bucketed by powers of two; band 0 means no units."""
    size_band = when(col("units") > 0, ceil(log2("units")) + 1).otherwise(0)
    derived_columns = alias_columns(
        base=lit(0).cast("bigint"), size_band=size_band, hour=hour_of_day("created_at")
    )
    return with_line_totals(orders, items).select(
        "order_id", "created_at", "shop_id", "customer_id", *derived_columns
    )


def fit_scorecard(training_data: DataFrame) -> DataFrame:
    """Fit a ``weight`` for each ``level`` of each ``factor`` from orders with an ``unpaid`` label.

    A level's unpaid rate is shrunk towards the overall rate, more strongly the fewer orders it has and
    the less variance its factor explains (Buhlmann credibility). A factor that is pure noise gets zero weight.
    """
    order_count = col("orders")
    unpaid_count = col("unpaid")
    level_counts = (
        training_data.unpivot("unpaid", RISK_FACTORS, "factor", "level")
        .groupBy("factor", "level")
        .agg(count("*").alias("orders"), count_if("unpaid").alias("unpaid"))
    )
    overall_rate = col("overall")
    explained = col("explained")
    credibility = order_count * explained / (1 + (order_count - 1) * explained)
    smoothed_rate = overall_rate + credibility * (
        unpaid_count / order_count - overall_rate
    )
    weight = _log_odds(smoothed_rate) - when(
        col("factor") != "base", _log_odds(overall_rate)
    ).otherwise(0)
    factor_stats = broadcast(
        _compute_explained_variance(level_counts)
    )  # One row per factor, so safe to broadcast.
    return level_counts.join(factor_stats, "factor").select(
        "factor", "level", weight.alias("weight")
    )


def _compute_explained_variance(level_counts: DataFrame) -> DataFrame:
    """Return the ``overall`` unpaid rate and the fraction of its variance ``explained`` by each factor."""
    order_count = col("orders")
    unpaid_count = col("unpaid")
    total_orders = F.sum(order_count)
    total_unpaid = F.sum(unpaid_count)
    dof = count("*") - 1
    overall_rate = (total_unpaid + 0.5) / (total_orders + 1)
    # Sum as decimals for a deterministic result: a sum of doubles depends on row order.
    ss_between = (
        F.sum((unpaid_count / order_count * unpaid_count).cast("decimal(28,9)"))
        - total_unpaid / total_orders * total_unpaid
    )
    excess_chi2 = ss_between / (overall_rate * (1 - overall_rate)) - dof
    explained = try_divide(
        excess_chi2,
        total_orders
        - F.sum(to_wide_decimal(order_count) * order_count) / total_orders
        - dof,
    )
    clamped = least(greatest(explained, lit(0.0)), lit(_MAX_EXPLAINED_VARIANCE))
    return level_counts.groupBy("factor").agg(
        *alias_columns(overall=overall_rate, explained=clamped)
    )


def with_risk_score(orders: DataFrame, model_path: str) -> DataFrame:
    """Add ``risk`` to materialized ``build_order_factors`` output, using the scorecard saved at ``model_path``.

    Levels not seen in training have zero weight.
    """
    scored = orders.withColumn("log_odds", lit(0.0))
    for factor in RISK_FACTORS:
        weights = read_output_or_empty(
            orders.sparkSession,
            f"{model_path}/factor={factor}",
            "level bigint, weight double",
        )
        joined = join_dimension(
            scored, weights.toDF(factor, "weight"), factor, "left", keys_like=orders
        )
        scored = joined.selectExpr(
            *orders.columns, "log_odds + zeroifnull(weight) AS log_odds"
        )
    return scored.selectExpr(*orders.columns, "1 / (1 + exp(-log_odds)) AS risk")


def _log_odds(rate: Column) -> Column:
    return log(rate / (1 - rate))
