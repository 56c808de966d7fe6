"""Detect double submissions by sessionizing orders that a customer places in quick succession.

Spark's session windows emit a session only after the watermark closes it, and send all of a
customer's orders to one task, which causes skew on hot keys such as the guest account. This module
stores sessions in a table instead. Each micro-batch merges its new submissions with the adjacent
stored sessions, using a window that splits large partitions into chunks.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, unix_micros, when

from sluicebox.defaults import DUPLICATE_SUBMISSION_GAP
from sluicebox.functions.conditions import holds
from sluicebox.functions.times import MINUTE, to_micros, period_index, add_duration
from sluicebox.operators.changes import extract_inserted_rows
from sluicebox.operators.frames import alias_columns, union_all
from sluicebox.operators.joins import join_dimension
from sluicebox.operators.sequences import ChunkedWindow, last_before, max_before
from sluicebox.operators.sizing import compute_covering_ranges
from sluicebox.registry import job
from sluicebox.schemas import ID, ORDERS, TIME
from sluicebox.sinks.keyed_table import KeyedTable, exclude_deleted
from sluicebox.sources.messages import read_backlog_stream
from sluicebox.streaming.running import Stream, foreach_batch_stream
from sluicebox.streaming.state import bound_lateness, drop_redeliveries
from sluicebox.workspace import ScratchTables, resolve_output_dir

_SUBMISSION_COLUMNS = ["order_id", "customer_id", "created_at"]
_SESSION_COLUMNS = {
    "customer_id": ID,
    "first_at": TIME,
    "last_at": TIME,
    "submissions": "bigint",
    "min_order_id": ID,
}


def open_session_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the session table. It includes single-submission sessions, since late data may still extend them."""
    return KeyedTable(spark, path, _SESSION_COLUMNS, ["first_at", "customer_id"])


def read_incidents(sessions: KeyedTable) -> DataFrame:
    return sessions.read().where("submissions > 1")


def track_sessions(
    messages: DataFrame,
    sessions: KeyedTable,
    checkpoint: str,
    lateness: timedelta | None,
    gap: timedelta = DUPLICATE_SUBMISSION_GAP,
) -> Stream:
    """Incrementally update the session table. A customer's submissions at most ``gap`` apart share a session."""

    def upsert_sessions(submissions: DataFrame, batch_id: int) -> None:
        # Stage instead of caching: a self-joined batch misses the cache, so deduplication would rerun on every read.
        with ScratchTables() as scratch:
            partial_sessions = scratch.staged(_build_partial_sessions(submissions, gap))
            stored_sessions = exclude_deleted(
                sessions.read_with_deleted(
                    batch_id, lambda: _overlaps_batch_time_range(partial_sessions, gap)
                )
            )
            candidates = partial_sessions.unionByName(
                scratch.staged(
                    _find_adjacent_sessions(stored_sessions, partial_sessions, gap)
                )
            )
            sessions.merge(
                _merge_sessions(candidates, gap), batch_id, delete_when=col("absorbed")
            )

    inserts = bound_lateness(
        extract_inserted_rows(messages, ORDERS, _SUBMISSION_COLUMNS),
        "created_at",
        lateness,
    )
    return foreach_batch_stream(
        drop_redeliveries(inserts, _SUBMISSION_COLUMNS),
        upsert_sessions,
        checkpoint,
        "append",
    )


def _session_merge_aggregates() -> list[Column]:
    agg_funcs = {
        "first_at": F.min,
        "last_at": F.max,
        "submissions": F.sum,
        "min_order_id": F.min,
    }
    return [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]


def _build_partial_sessions(submissions: DataFrame, gap: timedelta) -> DataFrame:
    """Pre-aggregate submissions by customer and ``gap``-sized time bucket. Each group always falls within one session."""
    created_at = col("created_at")
    session_columns = alias_columns(
        first_at=created_at,
        last_at=created_at,
        submissions=lit(1),
        min_order_id=col("order_id"),
    )
    return (
        submissions.select("customer_id", *session_columns)
        .groupBy("customer_id", period_index("first_at", gap))
        .agg(*_session_merge_aggregates())
        .selectExpr(*_SESSION_COLUMNS, "false AS stored")
    )


def _overlaps_batch_time_range(partial_sessions: DataFrame, gap: timedelta) -> Column:
    """Build a predicate for sessions that overlap the batch's time ranges, padded to allow for ``gap``.

    Sessions only grow, so if one version of a session matches, all later versions do too.
    """
    predicates = (
        f"last_at >= timestamp_micros({low - to_micros(gap)}) AND first_at <= timestamp_micros({high + 2 * to_micros(gap)})"
        for low, high in compute_covering_ranges(
            partial_sessions, unix_micros("first_at"), to_micros(MINUTE)
        )
    )
    return expr(" OR ".join(predicates) or "false")


def _find_adjacent_sessions(
    stored_sessions: DataFrame, partial_sessions: DataFrame, gap: timedelta
) -> DataFrame:
    time_bounds = partial_sessions.groupBy("customer_id").agg(
        add_duration(F.min("first_at"), -gap).alias("since"),
        add_duration(F.max("last_at"), gap).alias("until"),
    )
    adjacent_sessions = join_dimension(
        stored_sessions, time_bounds, "customer_id"
    ).where("last_at >= since AND first_at <= until")
    return adjacent_sessions.selectExpr(*_SESSION_COLUMNS, "true AS stored")


def _merge_sessions(candidates: DataFrame, gap: timedelta) -> DataFrame:
    """Return the merged sessions, plus an ``absorbed`` row for each stored session merged into an earlier-starting one."""
    first_at = col("first_at")
    start = col("start")
    new_session_start = when(~holds(first_at <= add_duration("reached", gap)), first_at)
    sessionized = (
        ChunkedWindow.of(
            candidates, ["customer_id"], ["first_at", "stored"], stage=False
        )
        .measure(reached=max_before(col("last_at")))
        .measure(earlier_start=last_before(new_session_start))
        .rows.withColumn("start", coalesce(new_session_start, "earlier_start"))
    )
    merged = sessionized.groupBy("customer_id", start).agg(*_session_merge_aggregates())
    absorbed = sessionized.where(col("stored") & (first_at > start)).selectExpr(
        *_SESSION_COLUMNS, "true AS absorbed"
    )
    return union_all([merged, absorbed])


@job
def double_submission_sessions_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    gap: timedelta = DUPLICATE_SUBMISSION_GAP,
    allowed_lateness: timedelta | None = None,
    output: str | None = None,
) -> DataFrame:
    """Sessionize each customer's orders and report sessions with multiple submissions. No orders are removed."""
    output_dir = resolve_output_dir(spark, "submission_sessions", output)
    sessions = open_session_table(spark, f"{output_dir}/sessions")
    track_sessions(
        read_backlog_stream(spark, data_dir),
        sessions,
        f"{output_dir}/checkpoint",
        allowed_lateness,
        gap,
    ).drain()
    return read_incidents(sessions)
