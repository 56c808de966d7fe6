"""Jobs that run the cleansing stream over a backlog of stored messages."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from sluicebox.defaults import AS_OF
from sluicebox.functions.times import MINUTE
from sluicebox.operators.consolidation import CONSOLIDATED_COLUMNS
from sluicebox.operators.frames import alias_columns, union_all
from sluicebox.operators.rules import CORE_RULES, EXTENDED_RULES, Rule
from sluicebox.plans.models.assertions import CURATED_ORDER_CHECKS
from sluicebox.plans.models.orders import curated_orders, rejected_orders
from sluicebox.registry import job
from sluicebox.schemas import ORDER_VERSION_KEY, ORDERS, SILVER
from sluicebox.sinks.failures import run_checks
from sluicebox.sinks.layers import Layers
from sluicebox.sinks.tables import materialize
from sluicebox.sources.messages import read_backlog_stream
from sluicebox.streaming.cleansing.service import cleanse_orders, current_orders
from sluicebox.workspace import run_concurrently, resolve_output_dir, staged


def cleanse_backlog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    rules: Sequence[Rule] = CORE_RULES,
    clock: datetime | None = AS_OF,
    allowed_lateness: timedelta | None = None,
) -> DataFrame:
    """Stream the stored messages into the layers under ``output_dir`` and return the current orders.

    A backlog contains many updates to old orders, so late data is not dropped by default.
    """
    layers = Layers.under(output_dir)
    messages = read_backlog_stream(spark, data_dir)
    cleanse_orders(
        messages, layers, f"{output_dir}/checkpoint", rules, clock, allowed_lateness
    ).drain()
    return current_orders(spark, layers)


@job
def cleanse_orders_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    clock: datetime | None = AS_OF,
    allowed_lateness: timedelta | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write clean, consolidated orders to the silver layer, and rejected ones to quarantine with a reason.

    Returns the latest version per order, shop and window. Rerunning with the same
    ``output`` resumes from the checkpoint.
    """
    output_dir = resolve_output_dir(spark, "cleansed", output)
    orders = cleanse_backlog(
        spark, data_dir, output_dir, CORE_RULES, clock, allowed_lateness
    )
    return orders.select(*CONSOLIDATED_COLUMNS, "rejection_reason", "layer")


@job
def cleanse_orders_five_rules(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: Sequence[Rule] = EXTENDED_RULES,
    clock: datetime | None = AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Cleanse the order topic with the extended rules, which also validate checkout amounts and stock levels.

    An order that was rejected as unpaid moves to silver once a later message shows its payment.
    """
    orders = cleanse_backlog(
        spark,
        data_dir,
        resolve_output_dir(spark, "cleansed_extended", output),
        rules,
        clock,
    )
    return orders.select(
        *ORDER_VERSION_KEY, *ORDERS.extras, "created_at", "rejection_reason", "layer"
    )


@job
def messages_to_tested_models(
    spark: SparkSession,
    data_dir: str,
    *,
    stream_clock: datetime | None = AS_OF,
    model_clock: datetime | None = AS_OF + 3 * MINUTE,
    table_prefix: str = "streamed",
    output: str | None = None,
) -> DataFrame:
    """Run the pipeline from raw messages to tested models, and count rows per stage and failures per check."""
    output_dir = resolve_output_dir(spark, "end_to_end", output)
    orders = staged(
        cleanse_backlog(spark, data_dir, output_dir, clock=stream_clock),
        partition_by=["layer"],
    )
    stages = {
        name: orders.where(col("layer") == name).select(*SILVER.columns)
        for name in ("silver", "quarantine")
    }

    def materialize_model(name: str, model: DataFrame) -> DataFrame:
        return materialize(
            model, f"{table_prefix}_{name}_orders", location=f"{output_dir}/{name}"
        )

    stages["curated"], stages["rejected"] = run_concurrently(
        spark,
        lambda: materialize_model(
            "curated", curated_orders(stages["silver"], model_clock)
        ),
        lambda: materialize_model(
            "rejected", rejected_orders(stages["silver"], model_clock)
        ),
    )
    check_results = run_checks(
        stages["curated"], CURATED_ORDER_CHECKS, f"{output_dir}/failures", model_clock
    )
    row_counts = (
        df.agg(*alias_columns(name=lit(name), n=count("*")))
        for name, df in stages.items()
    )
    return union_all(
        [*row_counts, check_results.selectExpr("check_name AS name", "failures AS n")]
    )
