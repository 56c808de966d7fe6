"""Jobs that audit and replay quarantined orders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    isnull,
    lit,
    min_by,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from sluicebox.defaults import AS_OF, MAX_ORDER_AGE
from sluicebox.functions.conditions import first_matching_label
from sluicebox.functions.exact import to_wide_decimal
from sluicebox.functions.status import is_sentinel_shop, status_name
from sluicebox.functions.times import Clock, to_timestamp_column, is_older_than
from sluicebox.operators.changes import get_latest_records
from sluicebox.operators.envelopes import encode_envelope
from sluicebox.operators.joins import join_dimension
from sluicebox.operators.ranking import top_n_per_group
from sluicebox.operators.rules import (
    CORE_RULES,
    EXTENDED_RULES,
    Rule,
    with_rejection_reason,
    with_rejection_reason_at_batch_time,
)
from sluicebox.registry import job
from sluicebox.schemas import ORDERS, SHOPS, SILVER
from sluicebox.sinks.tables import insert_missing, overwrite_directory
from sluicebox.sources.tables import read_table, read_tables
from sluicebox.workspace import run_concurrently, resolve_output_dir


@job
def replay_quarantine(
    spark: SparkSession,
    data_dir: str,
    *,
    clock: Clock = AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Release quarantined orders that can be repaired or only became late after ingestion.

    Released orders are written idempotently to ``released`` as messages for the order topic.
    The remaining orders overwrite ``quarantine``.
    """
    output_dir = resolve_output_dir(spark, "quarantine_replay", output)
    versions, shops = read_tables(spark, data_dir, SILVER, SHOPS)
    reviewed = overwrite_directory(
        review_quarantine(versions, shops, clock), f"{output_dir}/review"
    )
    is_released = col("outcome") == "RELEASED"
    messages = _encode_released_orders(reviewed.where(is_released), clock)
    run_concurrently(
        spark,
        lambda: insert_missing(
            messages, f"{output_dir}/released", ["order_id", "shop_id"]
        ),
        lambda: overwrite_directory(
            reviewed.where(~is_released), f"{output_dir}/quarantine"
        ),
    )
    return reviewed.select(
        "order_id",
        "shop_id",
        "created_at",
        "rejection_reason",
        "repaired_shop_id",
        "outcome",
    )


def review_quarantine(versions: DataFrame, shops: DataFrame, clock: Clock) -> DataFrame:
    """Return one row per rejected order and shop, with its ``outcome`` and, for sentinel shops, ``repaired_shop_id``.

    A sentinel shop ID is repaired with the order's most recent valid shop ID. A late order is
    released if it was not yet late when first ingested.
    """
    max_columns = (
        "cust_id",
        "final_status_score",
        "created_at",
        "batch_id",
        *ORDERS.extras,
    )
    per_order_shop = (
        versions.where("order_id IS NOT NULL")
        .groupBy("order_id", "shop_id")
        .agg(
            *(F.max(name).alias(name) for name in max_columns),
            F.min("batch_time").alias("landed_at"),
        )
    )
    valid_shops = shops.where(~is_sentinel_shop()).selectExpr(
        "shop_id", "true AS is_real"
    )
    latest_first = when(col("is_real"), struct(-to_wide_decimal("batch_id"), "shop_id"))
    per_order = (
        join_dimension(
            per_order_shop, valid_shops, "shop_id", "left", keys_like=versions
        )
        .groupBy("order_id")
        .agg(
            F.min("landed_at").alias("first_landed_at"),
            min_by("shop_id", latest_first).alias("last_real_shop"),
        )
    )
    rejected = with_rejection_reason(per_order_shop, CORE_RULES, clock).where(
        "rejection_reason IS NOT NULL"
    )
    blocking_conditions = {
        "NO_VALID_SHOP": is_sentinel_shop() & isnull("last_real_shop"),
        "STILL_LATE": is_older_than(
            "created_at", MAX_ORDER_AGE, col("first_landed_at")
        ),
    }
    return join_dimension(rejected, per_order, "order_id", keys_like=versions).select(
        *rejected.columns,
        when(is_sentinel_shop(), col("last_real_shop")).alias("repaired_shop_id"),
        first_matching_label(blocking_conditions, "RELEASED").alias("outcome"),
    )


def _encode_released_orders(released: DataFrame, clock: Clock) -> DataFrame:
    """Encode one message per order and shop, deduplicating repaired and unrepaired versions with the same shop ID."""
    orders = released.select(
        "order_id",
        col("cust_id").alias("customer_id"),
        coalesce("repaired_shop_id", "shop_id").alias("shop_id"),
        status_name("final_status_score").alias("status"),
        "created_at",
        to_timestamp_column(clock).alias("updated_at"),
        *ORDERS.extras,
        struct("batch_id", isnull("repaired_shop_id")).alias("rank"),
    )
    messages = encode_envelope(
        get_latest_records(orders, ["order_id", "shop_id"], "rank"), ORDERS
    )
    return messages.select("order_id", "shop_id", "topic", "msg_key", "msg_value")


@job
def quarantine_audit_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: Sequence[Rule] = EXTENDED_RULES,
    size: int = 50,
    seed: int = 0,
) -> DataFrame:
    """Sample ``size`` rejected orders per rejection reason for manual review.

    The orders with the lowest seeded hash are selected. Each order is equally likely regardless
    of how many versions it has, and the sample is deterministic for a given seed.
    """
    tagged = with_rejection_reason_at_batch_time(
        read_table(spark, data_dir, SILVER), rules
    )
    population = tagged.select("rejection_reason", "order_id").dropna().distinct()
    sample_hash = xxhash64(lit(seed).cast("bigint"), "rejection_reason", "order_id")
    sampled = (
        top_n_per_group(
            population, "rejection_reason", [sample_hash, col("order_id")], size, "draw"
        )
        .groupBy("rejection_reason")
        .agg(sort_array(collect_list("order_id")).alias("drawn"))
    )
    return (
        sampled.join(population.groupBy("rejection_reason").count(), "rejection_reason")
        .select("*", posexplode("drawn").alias("place", "order_id"))
        .selectExpr(
            "rejection_reason",
            "place + 1 AS sample_no",
            "order_id",
            "count AS population_size",
        )
    )
