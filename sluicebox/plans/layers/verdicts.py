"""Jobs that report validation rule results for order versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, when

from sluicebox.defaults import AS_OF
from sluicebox.functions.conditions import first_matching_label, holds
from sluicebox.functions.money import coalesce_zero
from sluicebox.functions.times import Clock
from sluicebox.operators.rules import (
    CLEAN,
    CORE_RULES,
    EXTENDED_RULES,
    Rule,
    conditions,
    first_rejection_reason,
    with_rejection_reason,
)
from sluicebox.registry import job
from sluicebox.schemas import SILVER
from sluicebox.sources.tables import read_table


@job
def tag_five_rules(
    spark: SparkSession, data_dir: str, *, clock: Clock = AS_OF
) -> DataFrame:
    """Flag the extended rules that each order version violates, and add the resulting rejection reason."""
    flags = [
        holds(condition).alias(reason.lower())
        for reason, condition in conditions(EXTENDED_RULES, clock).items()
    ]
    tagged = with_rejection_reason(
        read_table(spark, data_dir, SILVER), EXTENDED_RULES, clock
    )
    return tagged.select("order_id", "shop_id", "batch_id", *flags, "rejection_reason")


@job
def compare_rule_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the core and extended rules by row count, order count and total value for each pair of verdicts."""
    clock = col("batch_time")
    return (
        read_table(spark, data_dir, SILVER)
        .distinct()
        .groupBy(
            first_rejection_reason(CORE_RULES, clock, CLEAN).alias("core_verdict"),
            first_rejection_reason(EXTENDED_RULES, clock, CLEAN).alias(
                "extended_verdict"
            ),
        )
        .agg(
            count("*").alias("row_count"),
            count_distinct("order_id").alias("orders"),
            coalesce_zero(F.sum("total_price")).alias("total_value"),
        )
    )


@job
def final_order_verdicts(
    spark: SparkSession, data_dir: str, *, rules: Sequence[Rule] = CORE_RULES
) -> DataFrame:
    """Return each order's verdict from its latest batch, and flag orders with versions in both layers.

    If that batch contains several versions of an order, the first violated rule takes precedence.
    """
    verdicts = [*(rule.reason for rule in rules), CLEAN]
    precedence = first_matching_label(
        dict(enumerate(conditions(rules, col("batch_time")).values())), len(rules)
    )
    versions = (
        read_table(spark, data_dir, SILVER).where("order_id IS NOT NULL").distinct()
    )
    last_batch = F.max("batch_id")
    in_last_batch = {
        verdict: F.max(when(precedence == index, col("batch_id"))) == last_batch
        for index, verdict in enumerate(verdicts)
    }
    orders = versions.groupBy("order_id").agg(
        last_batch.alias("last_batch_id"),
        first_matching_label(in_last_batch).alias("verdict"),
        count_if(precedence == len(rules)).alias("clean_versions"),
        count_if(precedence < len(rules)).alias("rejected_versions"),
    )
    return orders.selectExpr(
        "*", "clean_versions > 0 AND rejected_versions > 0 AS in_both_layers"
    )
