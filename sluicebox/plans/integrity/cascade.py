"""Cascading quarantine that enforces referential integrity and order completeness in an export."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, least, lit, when

from sluicebox.operators.frames import union_all
from sluicebox.operators.joins import join_dimension
from sluicebox.registry import job
from sluicebox.schemas import (
    CATEGORIES,
    CUSTOMERS,
    INVENTORY,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    Table,
)
from sluicebox.sinks.tables import overwrite_directory
from sluicebox.sources.tables import read_table
from sluicebox.workspace import run_concurrently, resolve_output_dir, staged


@job
def cascade_quarantine(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Quarantine orphan rows, rows that reference a quarantined row, and orders with a quarantined item.

    Each table is written partitioned into ``layer=remaining`` and ``layer=quarantine``.
    ``round_no`` is a row's distance from the nearest orphan. The cascade propagates from products
    to order items, up to their orders, then back down to items and payments, where it stops.
    A single pass over the foreign keys in that order therefore finds every affected row.
    """
    output_dir = resolve_output_dir(spark, "intact_export", output)

    def read_export(table: Table) -> DataFrame:
        return read_table(spark, data_dir, table).withColumn(
            "round_no", lit(None).cast("int")
        )

    def write_layers(table: Table, tagged_df: DataFrame) -> DataFrame:
        layer = (
            when(isnull("round_no"), "remaining").otherwise("quarantine").alias("layer")
        )
        return overwrite_directory(
            tagged_df.select(*table.columns, "round_no", layer),
            f"{output_dir}/{table.name}",
            ["layer"],
        )

    products = write_layers(
        PRODUCTS,
        _cascade_from_parent(
            read_export(PRODUCTS), read_export(CATEGORIES), "category_id"
        ),
    )
    items = staged(
        _cascade_from_parent(read_export(ORDER_ITEMS), products, "product_id")
    )
    orders = write_layers(
        ORDERS,
        _cascade_from_order_items(
            _cascade_from_parent(
                read_export(ORDERS), read_export(CUSTOMERS), "customer_id"
            ),
            items,
        ),
    )
    leaf_tables = {
        ORDER_ITEMS: _cascade_from_parent(items, orders, "order_id"),
        PAYMENTS: _cascade_from_parent(read_export(PAYMENTS), orders, "order_id"),
        INVENTORY: _cascade_from_parent(read_export(INVENTORY), products, "product_id"),
    }
    written = run_concurrently(
        spark, *(partial(write_layers, table, df) for table, df in leaf_tables.items())
    )
    return union_all(
        map(
            _select_quarantined_rows,
            [PRODUCTS, ORDERS, *leaf_tables],
            [products, orders, *written],
        )
    )


def _cascade_from_parent(
    child_df: DataFrame, parent_df: DataFrame, join_key: str
) -> DataFrame:
    """Quarantine child rows in round 0 if their parent is missing, or one round after a quarantined parent."""
    parent_status = parent_df.selectExpr(
        join_key, "round_no AS parent_withheld", "true AS parent_found"
    )
    joined = join_dimension(child_df, parent_status, join_key, "left")
    is_orphan = isnotnull(join_key) & isnull("parent_found")
    return _cap_round_number(
        joined, when(is_orphan, 0).otherwise(col("parent_withheld") + 1)
    ).select(child_df.columns)


def _cascade_from_order_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Quarantine each order one round after its earliest quarantined item."""
    min_item_rounds = (
        items.where("round_no IS NOT NULL")
        .groupBy("order_id")
        .agg(F.min("round_no").alias("line_withheld"))
    )
    return _cap_round_number(
        orders.join(min_item_rounds, "order_id", "left"), col("line_withheld") + 1
    )


def _cap_round_number(df: DataFrame, max_round: Column) -> DataFrame:
    return df.withColumn("round_no", least("round_no", max_round))


def _select_quarantined_rows(table: Table, written: DataFrame) -> DataFrame:
    quarantined = written.where("layer = 'quarantine'")
    return quarantined.select(
        lit(table.name).alias("table_name"), col(table.key).alias("row_id"), "round_no"
    )
