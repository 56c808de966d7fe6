"""Multivariate outlier detection for orders."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    col,
    covar_pop,
    greatest,
    lit,
    log1p,
    zeroifnull,
)

from sluicebox.operators.amounts import with_line_totals, with_payment_totals
from sluicebox.registry import job
from sluicebox.schemas import ORDER_ITEMS, ORDERS, PAYMENTS, WIDE_MONEY
from sluicebox.sources.tables import read_tables
from sluicebox.workspace import staged

FEATURE_COLUMNS = ("lines", "units", "total_price", "paid_amount")
# The 99.9th percentile of a chi-squared distribution with one degree of freedom per feature.
OUTLIER_THRESHOLD = 18.47
# Added to each variance to keep the covariance matrix invertible when a feature is constant.
_RIDGE_PENALTY = 0.001


@job
def order_anomaly_scores(
    spark: SparkSession, data_dir: str, *, threshold: float = OUTLIER_THRESHOLD
) -> DataFrame:
    """Score each order by the squared Mahalanobis distance of its size, value and payment.

    A high score can come from an unusual combination of individually normal values, which
    surfaces data quality issues that no rule covers yet. Features are log-transformed.
    """
    orders, items, payments = read_tables(
        spark, data_dir, ORDERS, ORDER_ITEMS, PAYMENTS
    )
    order_totals = with_payment_totals(
        with_line_totals(orders, items, WIDE_MONEY), payments
    )
    log_features = (
        log1p(greatest(name, lit(0))).alias(name) for name in FEATURE_COLUMNS
    )
    features = staged(order_totals.select("order_id", *log_features))
    scored = features.select(
        "order_id", squared_mahalanobis(features, FEATURE_COLUMNS).alias("score")
    )
    return scored.withColumn("unusual", col("score") > threshold)


def squared_mahalanobis(df: DataFrame, columns: Sequence[str]) -> Column:
    """Estimate the mean and covariance in one aggregation, and return the squared Mahalanobis distance expression."""
    means, covariance = df.agg(
        array(*(zeroifnull(avg(name)) for name in columns)),
        array(
            *(
                array(*(zeroifnull(covar_pop(row_name, name)) for name in columns))
                for row_name in columns
            )
        ),
    ).first()
    whitening = np.linalg.inv(
        np.linalg.cholesky(np.array(covariance) + _RIDGE_PENALTY * np.eye(len(columns)))
    )
    centred = [col(name) - mean for name, mean in zip(columns, means)]
    whitened = [
        sum(value * weight for value, weight in zip(centred, weights))
        for weights in whitening.tolist()
    ]
    return sum(component * component for component in whitened)
