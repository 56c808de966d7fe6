"""Jobs that migrate legacy-schema rows into the current tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, get, length, lit, nullif, size

from sluicebox.defaults import AS_OF, DEFAULT_SHOP_ID
from sluicebox.functions.conditions import any_of, first_matching_label
from sluicebox.functions.text import words
from sluicebox.functions.times import Clock, to_timestamp_column
from sluicebox.operators.frames import conform_table
from sluicebox.plans.integrity.constraints import CUSTOMER_MAX_LENGTHS
from sluicebox.registry import job
from sluicebox.schemas import CUSTOMERS, LEGACY_CUSTOMERS, LEGACY_ORDERS, ORDERS
from sluicebox.sinks.tables import insert_missing, overwrite_directory
from sluicebox.sources.tables import read_tables
from sluicebox.workspace import run_concurrently, resolve_output_dir


@job
def migrate_legacy_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    clock: Clock = AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Copy the orders table and insert the orders that exist only in the legacy schema.

    Migrated orders get the default shop ID, and ``clock`` as their ``updated_at``. An order
    present in both schemas keeps its current row. The job is idempotent.
    """
    orders, legacy = read_tables(spark, data_dir, ORDERS, LEGACY_ORDERS)
    conformed = conform_table(
        legacy,
        ORDERS,
        {"shop_id": lit(DEFAULT_SHOP_ID), "updated_at": to_timestamp_column(clock)},
    )
    output_dir = resolve_output_dir(spark, "migrated_orders", output)
    insert_missing(
        orders.withColumn("origin", lit("current")), output_dir, [ORDERS.key]
    )
    return insert_missing(
        conformed.withColumn("origin", lit("legacy")), output_dir, [ORDERS.key]
    )


@job
def migrate_legacy_customers(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Split legacy customers' names, insert the rows into the customers table, and report each row's outcome.

    Existing accounts are left unchanged. Rows that exceed the current column lengths are
    quarantined rather than truncated.
    """
    customers, legacy = read_tables(spark, data_dir, CUSTOMERS, LEGACY_CUSTOMERS)
    is_too_long = any_of(
        length(name) > max_length for name, max_length in CUSTOMER_MAX_LENGTHS.items()
    )
    outcome = first_matching_label(
        {"EXISTS": col("known"), "TOO_LONG": is_too_long}, "INSERTED"
    ).alias("outcome")
    existing_keys = customers.selectExpr(CUSTOMERS.key, "true AS known")
    classified = (
        split_customer_names(legacy)
        .join(existing_keys, CUSTOMERS.key, "left")
        .select(*CUSTOMERS.columns, outcome)
    )

    output_dir = resolve_output_dir(spark, "migrated_customers", output)
    report = overwrite_directory(classified, f"{output_dir}/report")
    inserted = report.where("outcome = 'INSERTED'").drop("outcome")
    run_concurrently(
        spark,
        lambda: overwrite_directory(
            customers.unionByName(inserted), f"{output_dir}/customers"
        ),
        lambda: overwrite_directory(
            report.where("outcome = 'TOO_LONG'"), f"{output_dir}/quarantine"
        ),
    )
    return report


def split_customer_names(legacy_customers: DataFrame) -> DataFrame:
    """Conform legacy customers to the current schema, splitting ``name`` after its first word into first and last name."""
    name_parts = words("name")
    last_name = array_join(F.slice(name_parts, 2, size(name_parts)), " ")
    name_columns = {
        "first_name": get(name_parts, 0),
        "last_name": nullif(last_name, lit("")),
    }
    return conform_table(legacy_customers.withColumns(name_columns), CUSTOMERS)
