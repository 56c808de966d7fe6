"""Constraint definitions for the marketplace tables, and jobs that report violations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from sluicebox.functions.status import is_sentinel_shop
from sluicebox.operators.constraints import (
    Constraints,
    ForeignKey,
    check_constraints,
    find_orphan_rows,
)
from sluicebox.operators.frames import union_all
from sluicebox.registry import job
from sluicebox.schemas import (
    CATEGORIES,
    CUSTOMERS,
    INVENTORY,
    LEGACY_CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    SHOPS,
    SILVER,
)
from sluicebox.sources.tables import read_table, read_tables

# Maximum lengths are in characters and match the source database's column definitions.
CUSTOMER_MAX_LENGTHS = {"first_name": 50, "last_name": 50, "email": 100}
CONSTRAINTS = (
    Constraints(SILVER, primary_key=True),
    Constraints(CATEGORIES, not_null=["name"], max_length={"name": 50}),
    Constraints(
        CUSTOMERS, not_null=["email"], unique=["email"], max_length=CUSTOMER_MAX_LENGTHS
    ),
    Constraints(LEGACY_CUSTOMERS, max_length={"email": 100}),
    Constraints(PRODUCTS, not_null=["name", "price"], max_length={"name": 100}),
    Constraints(ORDERS, max_length={"status": 20}),
    Constraints(ORDER_ITEMS, not_null=["quantity", "price"]),
    Constraints(
        PAYMENTS, not_null=["amount"], max_length={"payment_method": 20, "status": 20}
    ),
)
FOREIGN_KEYS = (
    ForeignKey(PRODUCTS, CATEGORIES),
    ForeignKey(INVENTORY, PRODUCTS),
    ForeignKey(ORDERS, CUSTOMERS),
    ForeignKey(ORDER_ITEMS, ORDERS),
    ForeignKey(ORDER_ITEMS, PRODUCTS),
    ForeignKey(PAYMENTS, ORDERS),
)


@job
def check_table_constraints(
    spark: SparkSession,
    data_dir: str,
    *,
    constraints: Sequence[Constraints] = CONSTRAINTS,
) -> DataFrame:
    """List rows that violate a primary key, not-null, unique or length constraint, which files do not enforce."""
    return union_all(
        check_constraints(read_table(spark, data_dir, spec.table), spec)
        for spec in constraints
    )


@job
def orphan_rows(
    spark: SparkSession,
    data_dir: str,
    *,
    foreign_keys: Sequence[ForeignKey] = FOREIGN_KEYS,
) -> DataFrame:
    """List rows that reference a missing parent, once per violated foreign key."""

    def find_violations(foreign_key: ForeignKey) -> DataFrame:
        child_df, parent_df = read_tables(
            spark, data_dir, foreign_key.child, foreign_key.parent
        )
        child_keys = child_df.select(
            col(foreign_key.child.key).alias("row_id"), foreign_key.column
        )
        return find_orphan_rows(child_keys, parent_df, foreign_key.column).select(
            lit(foreign_key.child.name).alias("table_name"),
            lit(foreign_key.column).alias("column_name"),
            "row_id",
            col(foreign_key.column).alias("missing_id"),
        )

    return union_all(map(find_violations, foreign_keys))


@job
def unknown_shops(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orders whose shop is not in the shops table. ``is_sentinel`` is false for those that no rule detects."""
    orders, shops = read_tables(spark, data_dir, ORDERS, SHOPS)
    columns = ["order_id", "customer_id", "shop_id", "created_at"]
    unmatched_orders = find_orphan_rows(orders.select(*columns), shops, "shop_id")
    return unmatched_orders.select(*columns, is_sentinel_shop().alias("is_sentinel"))
