"""Order history from the change log: versions, column changes and status transitions."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    posexplode,
    struct,
    timestamp_millis,
    when,
)

from sluicebox.defaults import AS_OF, EXPORT_TIME
from sluicebox.functions.conditions import is_distinct_from
from sluicebox.functions.exact import saturating_subtract
from sluicebox.functions.status import ALL_SCORES, status_score
from sluicebox.functions.times import MINUTE, millis_to_timestamp, epoch_millis
from sluicebox.operators.changes import (
    build_change_histories,
    decode_table_changes,
    is_delete,
)
from sluicebox.operators.envelopes import image_struct, to_wire
from sluicebox.operators.frames import union_all
from sluicebox.operators.sequences import max_before, next_row, previous_row, sum_before
from sluicebox.registry import job
from sluicebox.schemas import ORDERS
from sluicebox.sinks.tables import overwrite_directory
from sluicebox.sources.messages import read_messages
from sluicebox.sources.tables import read_table
from sluicebox.workspace import resolve_output_dir

VERSIONED_COLUMNS = ("customer_id", "shop_id", "status")


@job
def order_version_history(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write an SCD Type 2 history table with the validity period of each order version.

    A version ends when the order's customer, shop or status changes, or when it is deleted.
    No-op updates, such as those from a retry loop, do not create a new version.
    """
    histories = build_change_histories(
        read_messages(spark, data_dir), ORDERS, VERSIONED_COLUMNS
    )
    is_unchanged = ~is_delete("previous.op") & (
        col("previous").dropFields("op") == struct(*VERSIONED_COLUMNS)
    )
    version_boundaries = (
        histories.measure(previous=previous_row("op", *VERSIONED_COLUMNS))
        .where(is_delete() | isnull("previous") | ~is_unchanged)
        .measure(
            closing=next_row("lsn", "commit_ms"),
            earlier_versions=sum_before((~is_delete()).cast("int")),
        )
    )
    versions = version_boundaries.rows.where(~is_delete()).select(
        "order_id",
        (col("earlier_versions") + 1).cast("int").alias("version_no"),
        *VERSIONED_COLUMNS,
        col("lsn").alias("from_lsn"),
        col("closing.lsn").alias("to_lsn"),
        millis_to_timestamp(col("commit_ms")).alias("valid_from"),
        millis_to_timestamp(col("closing.commit_ms")).alias("valid_to"),
        isnull("closing").alias("is_current"),
    )
    return overwrite_directory(
        versions, resolve_output_dir(spark, "order_history", output)
    )


@job
def changed_columns_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns changed by each order update, with their old and new values as strings."""
    fields = ORDERS.fields(ORDERS.value_columns)
    updates = (
        decode_table_changes(read_messages(spark, data_dir), ORDERS, list(fields))
        .where("op = 'u' AND before IS NOT NULL")
        .select(
            "order_id",
            "lsn",
            image_struct("before", fields).alias("old"),
            struct(*fields).alias("new"),
        )
    )
    column_diffs = [
        when(
            is_distinct_from(f"old.{name}", f"new.{name}"),
            struct(
                lit(name).alias("column_name"),
                *(
                    to_wire(col(side)[name], data_type)
                    .cast("string")
                    .alias(f"{side}_value")
                    for side in ("old", "new")
                ),
            ),
        )
        for name, data_type in fields.items()
    ]
    return (
        updates.select("order_id", "lsn", inline(array(*column_diffs)))
        .where("column_name IS NOT NULL")
        .distinct()
    )


@job
def status_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the changes that move an order to a lower status than it had previously reached."""
    upserts = build_change_histories(
        read_messages(spark, data_dir), ORDERS, ["status"]
    ).where(~is_delete())
    with_previous_max = upserts.measure(earlier_peak=max_before(status_score())).rows
    scored = with_previous_max.select(
        "order_id",
        "lsn",
        "status",
        status_score().alias("status_score"),
        "earlier_peak",
    )
    return scored.where("status_score < earlier_peak")


@job
def status_transition_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the transitions between each pair of statuses, and measure the time spent in the previous status.

    Durations that would overflow a bigint are clamped to its range.
    """
    status_changes = (
        build_change_histories(read_messages(spark, data_dir), ORDERS, ["status"])
        .where(~is_delete() & isnotnull("commit_ms"))
        .measure(last_write=previous_row("status"))
        .where(is_distinct_from("last_write", struct("status")))
    )
    transitions = status_changes.measure(
        last_stay=previous_row("status", "commit_ms")
    ).rows.where("last_stay IS NOT NULL")
    wait_ms = saturating_subtract(col("commit_ms"), col("last_stay.commit_ms"))
    return transitions.groupBy(
        col("last_stay.status").alias("from_status"), col("status").alias("to_status")
    ).agg(
        count("*").alias("transitions"),
        count_distinct("order_id").alias("orders"),
        F.min(wait_ms).alias("min_wait_ms"),
        F.max(wait_ms).alias("max_wait_ms"),
        avg(wait_ms).alias("mean_wait_ms"),
    )


@job
def status_backlog_timeline(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime = EXPORT_TIME,
    end: datetime = AS_OF,
    step: timedelta = 10 * MINUTE,
) -> DataFrame:
    """Count the orders by status score as of each ``step`` from ``start`` to ``end``.

    A single aggregation computes each order's state at every snapshot time, so the log is shuffled only once.
    """
    snapshot_times = [
        epoch_millis(start + i * step) for i in range((end - start) // step + 1)
    ]
    changes = decode_table_changes(read_messages(spark, data_dir), ORDERS, ["status"])
    deleted_score = -1
    changelog = union_all(
        [
            read_table(spark, data_dir, ORDERS).select(
                "order_id", status_score().alias("exported")
            ),
            changes.select(
                "order_id",
                "lsn",
                "commit_ms",
                when(is_delete(), deleted_score)
                .otherwise(status_score())
                .alias("score"),
            ),
        ]
    )
    snapshot_scores = [
        coalesce(
            max_by("score", when(col("commit_ms") <= as_of_ms, col("lsn"))),
            F.max("exported"),
        )
        for as_of_ms in snapshot_times
    ]
    sequence_counts = (
        changelog.groupBy("order_id")
        .agg(array(*snapshot_scores).alias("scores"))
        .groupBy("scores")
        .count()
    )
    zero_counts = spark.tvf.explode(
        lit([[score] * len(snapshot_times) for score in ALL_SCORES])
    ).selectExpr("col", "0L")
    return (
        sequence_counts.union(zero_counts)
        .select("count", posexplode("scores").alias("step", "status_score"))
        .where(col("status_score") != deleted_score)
        .groupBy(
            timestamp_millis(lit(snapshot_times)[col("step")]).alias("as_of"),
            "status_score",
        )
        .agg(F.sum("count").alias("orders"))
    )
