"""Detection of hourly demand spikes per product."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_min,
    col,
    collect_list,
    inline,
    size,
    sort_array,
    struct,
    when,
)

from sluicebox.functions.exact import exceeds_std_devs, to_wide_decimal
from sluicebox.functions.times import HOUR, period_start
from sluicebox.operators.frames import alias_columns
from sluicebox.operators.joins import join_dimension
from sluicebox.registry import job
from sluicebox.schemas import ORDER_ITEMS, ORDERS
from sluicebox.sources.tables import read_tables
from sluicebox.workspace import staged


@job
def product_demand_spikes(
    spark: SparkSession, data_dir: str, *, deviations: int = 3
) -> DataFrame:
    """Find the hours in which a product's sales far exceed its baseline.

    A large spike inflates the mean and masks smaller ones, so this uses iterative sigma clipping:
    hours more than ``deviations`` standard deviations above the mean are removed and the rest are
    re-evaluated, until no outliers remain.
    """
    items, orders = read_tables(spark, data_dir, ORDER_ITEMS, ORDERS)
    sales = items.where("product_id IS NOT NULL AND quantity > 0").drop("price")
    order_hours = orders.select(
        "order_id", period_start("created_at", HOUR).alias("hour_start")
    ).dropna()
    sales_with_hour = join_dimension(sales, order_hours, "order_id", keys_like=items)
    hourly_sales = sales_with_hour.groupBy("product_id", "hour_start").agg(
        F.sum("quantity").alias("units")
    )
    return find_outlier_hours(staged(hourly_sales), deviations)


def find_outlier_hours(hourly_sales: DataFrame, deviations: int) -> DataFrame:
    """Return the hours removed by sigma clipping, with the round that removed each and the mean of the remaining hours.

    All rounds are computed in a single pass over a histogram of the product's hourly units. The
    histogram is always small, since k distinct totals require k hours and at least k * k / 2 units.
    """
    units, hours = col("units"), col("count")
    histograms = (
        hourly_sales.groupBy("product_id", "units")
        .count()
        .groupBy("product_id")
        .agg(
            sort_array(
                collect_list(struct(units, hours.alias("hours"))), asc=False
            ).alias("histogram"),
            _moments_struct(
                F.sum(hours),
                F.sum(units * hours),
                F.sum(to_wide_decimal(units) * units * hours),
            ).alias("everything"),
        )
    )
    clip_result = _sigma_clip(col("histogram"), col("everything"), deviations)
    clipped = histograms.select("product_id", inline(array(clip_result)))
    cutoffs = clipped.where("size(floors) > 0").selectExpr(
        "product_id", "floors", "remaining.total / remaining.hours AS baseline_units"
    )
    prior_rounds = size(F.filter("floors", lambda cutoff: units < cutoff))
    return (
        join_dimension(hourly_sales, cutoffs, "product_id")
        .where(units >= array_min("floors"))
        .select(
            "product_id",
            "hour_start",
            "units",
            (prior_rounds + 1).alias("round_no"),
            "baseline_units",
        )
    )


def _moments_struct(hours: Column, total: Column, sum_squares: Column) -> Column:
    return struct(
        *alias_columns(hours=hours, total=total, squares=to_wide_decimal(sum_squares))
    )


def _sigma_clip(histogram: Column, initial_moments: Column, deviations: int) -> Column:
    """Fold over the histogram in descending order, removing outliers.

    The accumulator holds the moments used by the current round (``judging``), the moments of the
    hours not yet removed (``remaining``), and the lowest unit count removed in each round (``floors``).
    """

    def is_outlier(units: Column, moments: Column) -> Column:
        above_mean = to_wide_decimal(units) * moments["hours"] > moments["total"]
        return above_mean & exceeds_std_devs(
            units, moments["hours"], moments["total"], moments["squares"], deviations
        )

    def clip_bucket(acc: Column, bucket: Column) -> Column:
        units = bucket["units"]
        hours = bucket["hours"]
        remaining = acc["remaining"]
        cutoffs = acc["floors"]
        bucket_total = units * hours
        next_remaining = _moments_struct(
            remaining["hours"] - hours,
            remaining["total"] - bucket_total,
            remaining["squares"] - to_wide_decimal(units) * bucket_total,
        )

        def remove_bucket(round_moments: Column, prior_cutoffs: Column) -> Column:
            return struct(
                *alias_columns(
                    judging=round_moments,
                    remaining=next_remaining,
                    floors=array_append(prior_cutoffs, units),
                )
            )

        in_current_round = (size(cutoffs) > 0) & is_outlier(units, acc["judging"])
        return (
            when(
                in_current_round,
                remove_bucket(acc["judging"], F.slice(cutoffs, 1, size(cutoffs) - 1)),
            )
            .when(is_outlier(units, remaining), remove_bucket(remaining, cutoffs))
            .otherwise(acc)
        )

    initial_acc = struct(
        *alias_columns(
            judging=initial_moments,
            remaining=initial_moments,
            floors=array().cast("array<bigint>"),
        )
    )
    return aggregate(histogram, initial_acc, clip_bucket)
