"""Change log audits: completeness, consistency with the export, and consolidation accuracy."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, max_by, struct, when

from sluicebox.defaults import EXPORT_TIME
from sluicebox.functions.conditions import (
    all_matching_labels,
    any_of,
    is_distinct_from,
    first_matching_label,
    holds,
)
from sluicebox.functions.status import status_score
from sluicebox.operators.changes import (
    build_change_histories,
    is_committed_before,
    decode_table_changes,
    distinct_changes,
    is_delete,
    is_insert,
    get_latest_records,
)
from sluicebox.operators.envelopes import image_struct
from sluicebox.operators.sequences import previous_row
from sluicebox.registry import job
from sluicebox.schemas import ORDERS
from sluicebox.sources.messages import read_messages
from sluicebox.sources.tables import read_table


@job
def detect_lost_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each order's change history caused by lost messages.

    The before image of a change should equal the after image of the previous change, so a gap
    appears as an image mismatch or an invalid sequence of ops.
    """
    columns = ORDERS.value_columns
    before_image = image_struct("before", ORDERS.fields(columns)).alias("before")
    histories = build_change_histories(
        read_messages(spark, data_dir), ORDERS, columns, before_image
    )
    is_update_or_delete = col("op").isin("u", "d")
    problems = {
        "MISSING_INSERT": is_update_or_delete & is_delete("previous.op"),
        "MISSING_DELETE": is_insert() & ~is_delete("previous.op"),
        "IMAGE_MISMATCH": is_update_or_delete
        & (col("before") != col("previous").dropFields("lsn", "op")),
    }
    changes = histories.measure(previous=previous_row("lsn", "op", *columns)).rows
    return changes.select(
        "order_id",
        "lsn",
        "op",
        col("previous.lsn").alias("previous_lsn"),
        first_matching_label(problems).alias("problem"),
    ).where("problem IS NOT NULL")


@job
def verify_export_against_log(
    spark: SparkSession, data_dir: str, *, export_time: datetime = EXPORT_TIME
) -> DataFrame:
    """List the orders whose exported row does not match their state in the change log at export time."""
    columns = ORDERS.value_columns
    changes = decode_table_changes(
        read_messages(spark, data_dir), ORDERS, columns
    ).where(is_committed_before(export_time))
    latest_changes = get_latest_records(
        changes.select("order_id", "lsn", "op", *columns), ["order_id"], "lsn"
    )
    exported = read_table(spark, data_dir, ORDERS).select(
        "order_id", struct(*columns).alias("exported")
    )

    is_comparable = ~is_delete() & isnotnull("exported")
    differing_columns = all_matching_labels(
        {
            name: is_comparable & is_distinct_from(name, f"exported.{name}")
            for name in columns
        }
    )
    problems = {
        "NOT_IN_EXPORT": ~is_delete() & isnull("exported"),
        "DELETED_IN_LOG": is_delete() & isnotnull("exported"),
        "VALUES_DIFFER": differing_columns.isNotNull(),
    }
    return (
        latest_changes.join(exported, "order_id", "left")
        .select(
            "order_id",
            "lsn",
            first_matching_label(problems).alias("problem"),
            differing_columns.alias("differing_columns"),
        )
        .where("problem IS NOT NULL")
    )


@job
def consolidation_vs_last_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the orders for which max-based consolidation differs from last-write-wins.

    Aggregating with max retains deleted orders, hides status regressions, can pair an order with a
    previous customer, and produces one row per shop for an order whose shop changed.
    """
    changes = distinct_changes(
        read_messages(spark, data_dir), ORDERS, ["customer_id", "shop_id", "status"]
    )
    customer_id = col("customer_id")
    shop_id = col("shop_id")
    lsn = col("lsn")

    def null_if_delete(value: Column) -> Column:
        return when(~is_delete(), value)

    def has_multiple_values(value: Column) -> Column:
        return F.min(null_if_delete(value)) != F.max(null_if_delete(value))

    flags = {
        "deleted": max_by(is_delete(), lsn),
        "status_overstated": F.max(null_if_delete(status_score()))
        > max_by(status_score(), null_if_delete(lsn)),
        "customer_mixed": is_distinct_from(
            F.max(null_if_delete(customer_id)), max_by(customer_id, null_if_delete(lsn))
        ),
        "split_by_shop": has_multiple_values(shop_id)
        | has_multiple_values(shop_id.isNull()),
    }
    orders = changes.groupBy("order_id").agg(
        count(null_if_delete(lsn)).alias("versions"),
        *(holds(flag).alias(name) for name, flag in flags.items()),
    )
    return orders.where((col("versions") > 0) & any_of(map(col, flags)))
