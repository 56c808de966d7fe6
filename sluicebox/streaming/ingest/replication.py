"""Replication of CDC tables to the data lake."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from sluicebox.defaults import RESTART_TIME
from sluicebox.operators.changes import get_latest_changes, is_delete
from sluicebox.operators.envelopes import filter_by_topics
from sluicebox.registry import job
from sluicebox.schemas import PAYMENTS, Table
from sluicebox.sinks.keyed_table import KeyedTable
from sluicebox.sources.messages import create_archive_source
from sluicebox.sources.tables import read_table
from sluicebox.streaming.replay import deliveries, interrupted_at
from sluicebox.streaming.running import Stream, foreach_batch_stream
from sluicebox.workspace import resolve_output_dir


def open_replica(export: DataFrame, table: Table, path: str) -> KeyedTable:
    """Open the replica at ``path``, bootstrapping it from the export if new. Each row has its latest change's LSN."""
    replica = KeyedTable(
        export.sparkSession, path, {**table.columns, "lsn": "bigint"}, [table.key]
    )
    replica.load(export.selectExpr("*", "NULL AS lsn"))
    return replica


def replicate(
    messages: DataFrame, table: Table, replica: KeyedTable, checkpoint: str
) -> Stream:
    """Merge a table's changes into its replica in each micro-batch.

    The streaming state holds the latest change per key, including deletes, so an out-of-order
    change can neither overwrite a newer row nor restore a deleted one.
    """
    latest_changes = get_latest_changes(messages, table, table.value_columns)
    return foreach_batch_stream(
        latest_changes, partial(replica.merge, delete_when=is_delete()), checkpoint
    )


@job
def replicate_payments_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    stop_at: datetime = RESTART_TIME,
    output: str | None = None,
) -> DataFrame:
    """Keep a replica of the payments table in sync with its topic, across a stop and restart at ``stop_at``."""
    output_dir = resolve_output_dir(spark, "payments_replica", output)
    replica = open_replica(
        read_table(spark, data_dir, PAYMENTS), PAYMENTS, f"{output_dir}/replica"
    )
    messages = filter_by_topics(
        create_archive_source(data_dir).read_changes(spark), PAYMENTS
    )
    for replay_chunk in deliveries(
        messages, interrupted_at(stop_at), f"{output_dir}/replay"
    ):
        replicate(
            replay_chunk.messages, PAYMENTS, replica, f"{output_dir}/checkpoint"
        ).drain()
    return replica.read()
