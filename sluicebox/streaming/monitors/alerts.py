"""Streaming alerts for order bursts, defect rates and status regressions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when, window

from sluicebox.defaults import BURST_ORDERS, FRESHNESS_LIMIT
from sluicebox.functions.conditions import any_of
from sluicebox.functions.status import is_sentinel_shop, status_score
from sluicebox.functions.times import MINUTE, to_interval_string, is_older_than
from sluicebox.operators.changes import (
    decode_table_changes,
    extract_inserted_rows,
    is_delete,
    is_insert,
    get_latest_records,
)
from sluicebox.operators.envelopes import (
    decode_envelope,
    flatten_after_image,
    filter_by_topics,
    wire_type,
)
from sluicebox.operators.timing import created_second
from sluicebox.registry import job
from sluicebox.schemas import ID, ORDERS, TEXT
from sluicebox.sinks.keyed_table import KeyedTable, exclude_deleted
from sluicebox.sources.messages import read_backlog_stream
from sluicebox.streaming.running import Stream, foreach_batch_stream
from sluicebox.streaming.state import bound_lateness, drop_redeliveries
from sluicebox.workspace import cached, resolve_output_dir


def detect_order_bursts(
    messages: DataFrame, lateness: timedelta | None, min_orders: int = BURST_ORDERS
) -> DataFrame:
    """Return the running order count for each second with at least ``min_orders`` distinct orders."""
    inserts = extract_inserted_rows(messages, ORDERS, ["order_id", "created_at"])
    orders = bound_lateness(
        inserts.select("order_id", created_second(), "msg_offset"),
        "second_start",
        lateness,
    )
    return (
        drop_redeliveries(orders, ["order_id", "second_start"])
        .groupBy("second_start")
        .agg(count("*").alias("orders"))
        .where(col("orders") >= min_orders)
    )


@job
def detect_bursts_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    min_orders: int = BURST_ORDERS,
    allowed_lateness: timedelta | None = None,
    output: str | None = None,
) -> DataFrame:
    """Maintain an alert table of per-second order bursts. Orders are deduplicated, so redeliveries cannot trigger one."""
    bursts = detect_order_bursts(
        read_backlog_stream(spark, data_dir), allowed_lateness, min_orders
    )
    return _upsert_backlog(
        bursts, "second_start", resolve_output_dir(spark, "burst_alerts", output)
    )


def defect_rates(
    messages: DataFrame,
    lateness: timedelta | None,
    width: timedelta = 10 * MINUTE,
    slide: timedelta = 2 * MINUTE,
) -> DataFrame:
    """Return running counts of corrupt, misattributed and late order messages per sliding window of arrival time."""
    fields = ORDERS.fields(["shop_id", "created_at"])
    order_messages = filter_by_topics(messages, ORDERS).where("msg_value IS NOT NULL")
    envelopes = flatten_after_image(
        decode_envelope(order_messages, after=wire_type(fields)), fields
    )
    defect_conditions = {
        "corrupt": col("kind") == "corrupt",
        "swapped": is_sentinel_shop(),
        "late": is_insert()
        & is_older_than("created_at", FRESHNESS_LIMIT, col("msg_timestamp")),
    }
    flagged = envelopes.select(
        "msg_timestamp",
        *(condition.alias(name) for name, condition in defect_conditions.items()),
    )
    return (
        bound_lateness(flagged, "msg_timestamp", lateness)
        .groupBy(
            window(
                "msg_timestamp", to_interval_string(width), to_interval_string(slide)
            )
        )
        .agg(
            count("*").alias("messages"),
            *(count_if(name).alias(name) for name in defect_conditions),
            (count_if(any_of(map(col, defect_conditions))) / count("*")).alias(
                "defect_rate"
            ),
        )
        .selectExpr("window.start AS window_start", "* EXCEPT (window)")
    )


@job
def sliding_defect_rate_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    allowed_lateness: timedelta | None = None,
    output: str | None = None,
) -> DataFrame:
    """Maintain a table of order message defect rates over ten-minute windows that slide every two minutes."""
    rates = defect_rates(read_backlog_stream(spark, data_dir), allowed_lateness)
    return _upsert_backlog(
        rates, "window_start", resolve_output_dir(spark, "defect_rates", output)
    )


def _upsert_backlog(stream: DataFrame, key: str, output_dir: str) -> DataFrame:
    table = KeyedTable(
        stream.sparkSession, f"{output_dir}/table", dict(stream.dtypes), [key]
    )
    foreach_batch_stream(stream, table.merge, f"{output_dir}/checkpoint").drain()
    return table.read()


def open_regression_alerts(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(
        spark,
        path,
        {"order_id": ID, "lsn": "bigint", "status": TEXT, "peak_score": "int"},
        ["order_id"],
    )


def monitor_status_regressions(
    messages: DataFrame, alerts: KeyedTable, checkpoint: str
) -> Stream:
    """Raise, update and clear status regression alerts for the orders in each micro-batch.

    The state holds each order's peak status score and its latest change by LSN, so out-of-order delivery
    alone raises no alert. When the alert table is large, a batch reads only the key ranges covering its orders.
    """
    changes = decode_table_changes(messages, ORDERS, ["status"]).select(
        "order_id", "lsn", "op", "status"
    )
    order_states = get_latest_records(
        changes,
        ["order_id"],
        "lsn",
        peak_score=F.max(when(~is_delete(), status_score())),
    )
    is_regressed = (
        ~is_delete() & (status_score() > 0) & (status_score() < col("peak_score"))
    )

    def merge_alerts(batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as changed_orders:
            active_alerts = exclude_deleted(
                alerts.read_near(changed_orders, before=batch_id)
            ).selectExpr("order_id", "true AS alerted")
            alert_updates = changed_orders.join(
                active_alerts, "order_id", "left"
            ).where(is_regressed | col("alerted"))
            alerts.merge(alert_updates, batch_id, delete_when=~is_regressed)

    return foreach_batch_stream(order_states, merge_alerts, checkpoint)


@job
def regressed_orders_stream(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Maintain an alert table of orders whose status regressed. Recovery, cancellation or deletion clears the alert."""
    output_dir = resolve_output_dir(spark, "regressions", output)
    alerts = open_regression_alerts(spark, f"{output_dir}/alerts")
    monitor_status_regressions(
        read_backlog_stream(spark, data_dir), alerts, f"{output_dir}/checkpoint"
    ).drain()
    return alerts.read()
