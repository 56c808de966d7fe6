"""Data tests for the curated orders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sluicebox.defaults import ACCEPTED_SHOP_IDS, AS_OF, FRESHNESS_LIMIT
from sluicebox.functions.money import is_forced_payment
from sluicebox.functions.status import ALL_SCORES
from sluicebox.functions.times import Clock
from sluicebox.operators.checks import (
    Check,
    RowCheck,
    check_accepted_values,
    check_freshness,
    check_not_null,
    check_unique,
)
from sluicebox.operators.rules import rule_overselling
from sluicebox.plans.models.orders import curated_orders
from sluicebox.registry import job
from sluicebox.schemas import SILVER
from sluicebox.sinks.failures import (
    run_checks,
    store_failing_rows,
    store_failing_values,
)
from sluicebox.sources.tables import read_table
from sluicebox.workspace import resolve_output_dir

CURATED_ORDER_CHECKS: Sequence[Check] = (
    check_unique("order_id"),
    check_not_null("order_id"),
    check_accepted_values("shop_id", ACCEPTED_SHOP_IDS),
    check_accepted_values(
        "final_status_score", ALL_SCORES, name="accepted_status_score"
    ),
    check_freshness("created_at", FRESHNESS_LIMIT, name="no_late_arrival"),
    RowCheck("no_overselling", rule_overselling().condition),
    RowCheck("no_price_hijack", lambda _: is_forced_payment()),
)


@job
def run_data_tests(
    spark: SparkSession,
    data_dir: str,
    *,
    checks: Sequence[Check] = CURATED_ORDER_CHECKS,
    clock: Clock = AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Run all data tests on the curated orders, store the failures, and report pass or fail for each test."""
    curated_df = curated_orders(read_table(spark, data_dir, SILVER), clock)
    return run_checks(
        curated_df, checks, resolve_output_dir(spark, "failures", output), clock
    )


@job
def stored_row_failures(
    spark: SparkSession,
    data_dir: str,
    *,
    checks: Sequence[Check] = CURATED_ORDER_CHECKS,
    clock: Clock = AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Store and return the curated rows that fail a row-level check, once per failed check."""
    curated_df = curated_orders(read_table(spark, data_dir, SILVER), clock)
    return store_failing_rows(
        curated_df, checks, resolve_output_dir(spark, "failures", output), clock
    ).select(
        "check_name",
        "order_id",
        "shop_id",
        "total_price",
        "paid_amount",
        "stock_quantity",
        "created_at",
    )


@job
def stored_value_failures(
    spark: SparkSession,
    data_dir: str,
    *,
    checks: Sequence[Check] = CURATED_ORDER_CHECKS,
    clock: Clock = AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Store and return the duplicate or invalid ids and scores in the curated orders, with their row counts."""
    curated_df = curated_orders(read_table(spark, data_dir, SILVER), clock)
    failures_df = store_failing_values(
        curated_df, checks, resolve_output_dir(spark, "failures", output)
    )
    return failures_df.withColumn("failing_value", col("failing_value").cast("bigint"))
