"""Buffering of order items, payments and deliveries until their parent order arrives."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from sluicebox.functions.conditions import first_matching_label
from sluicebox.functions.times import HOUR, MINUTE, add_duration
from sluicebox.operators.changes import (
    CHANGE_COLUMNS,
    is_delete,
    decode_multi_table_changes,
)
from sluicebox.operators.envelopes import is_table_topic, filter_by_topics
from sluicebox.operators.frames import union_all
from sluicebox.operators.joins import join_dimension
from sluicebox.registry import job
from sluicebox.schemas import (
    DELIVERIES,
    ID,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    TEXT,
    TIME,
    Table,
    to_ddl,
)
from sluicebox.sinks.keyed_table import KeyedTable, exclude_deleted
from sluicebox.sinks.tables import write_batch
from sluicebox.sources.messages import MessageSource, create_archive_source
from sluicebox.sources.tables import read_table, read_output_or_empty
from sluicebox.streaming.ingest.sightings import (
    count_deliveries,
    open_seen_changes,
    record_seen_changes,
)
from sluicebox.streaming.replay import deliveries, every
from sluicebox.streaming.running import foreach_batch_stream
from sluicebox.workspace import ScratchTables, run_concurrently, resolve_output_dir

MAX_ORPHAN_WAIT = 10 * MINUTE


def _fields(table: Table) -> dict[str, str]:
    return table.fields([*table.value_columns, *table.extras])


_CHILD_TABLES = (ORDER_ITEMS, PAYMENTS, DELIVERIES)
_VALUE_COLUMNS = {
    name: data_type
    for table in _CHILD_TABLES
    for name, data_type in _fields(table).items()
}
_CHANGE_SCHEMA = {
    "lsn": "bigint",
    "table_name": TEXT,
    "row_id": ID,
    "op": TEXT,
    "arrived_at": TIME,
    **_VALUE_COLUMNS,
}
_RESOLVED_SCHEMA = {**_CHANGE_SCHEMA, "outcome": TEXT, "released_at": TIME}


@dataclass(frozen=True)
class WaitingRoom:
    """Buffer that releases changes to ``output``, sends orphans to ``quarantine`` and keeps ``state`` between batches.

    Batch ``n`` is step ``2 n``, and an end-of-input flush after it is step ``2 n + 1``. Each step reads
    the state as it was before that step, so retries are idempotent.
    """

    spark: SparkSession
    output: str
    quarantine: str
    state: str
    longest_wait: timedelta = MAX_ORPHAN_WAIT

    @property
    def orders(self) -> KeyedTable:
        """The first-seen time of each order. It is null for exported orders, which count as always known."""
        return KeyedTable(
            self.spark,
            f"{self.state}/orders",
            {"order_id": ID, "known_at": TIME},
            ["order_id"],
        )

    @property
    def waiting(self) -> KeyedTable:
        return KeyedTable(
            self.spark,
            f"{self.state}/waiting",
            _CHANGE_SCHEMA,
            ["lsn", "table_name", "row_id"],
        )

    def read(self) -> DataFrame:
        """Read all changes that have been emitted or quarantined."""
        return union_all(
            read_output_or_empty(self.spark, path, to_ddl(_RESOLVED_SCHEMA))
            for path in (self.output, self.quarantine)
        )

    def admit(self, messages: DataFrame, batch_id: int) -> None:
        step = 2 * batch_id
        seen_changes = open_seen_changes(self.spark, f"{self.state}/seen")
        with ScratchTables() as scratch:
            changes = scratch.staged(count_deliveries(_decode_upserts(messages)))
            _, child_changes, now_micros = run_concurrently(
                self.spark,
                lambda: self._learn_orders(changes.where(is_table_topic(ORDERS)), step),
                lambda: record_seen_changes(
                    seen_changes, changes.where(~is_table_topic(ORDERS)), step
                ),
                lambda: changes.agg(unix_micros(F.max("msg_timestamp"))).first()[0],
            )
            new_changes = child_changes.where("is_new").withColumnsRenamed(
                {"row_key": "row_id", "msg_timestamp": "arrived_at"}
            )
            buffered = self.waiting.read(before=step).withColumn("held", lit(True))
            classified = scratch.staged(
                self._judged(
                    union_all([buffered, new_changes.select(*_CHANGE_SCHEMA)]),
                    now_micros,
                    step,
                )
            )
            self._settle(classified, step)

    def close(self) -> None:
        """Flush all buffered changes to quarantine as orphans once the input has ended."""
        if (last_step := self.waiting.last_batch()) is not None:
            buffered = self.waiting.read(before=last_step | 1).withColumn(
                "held", lit(True)
            )
            self._settle(
                buffered.selectExpr(
                    "*", "'ORPHAN' AS outcome", "timestamp(NULL) AS released_at"
                ),
                last_step | 1,
            )

    def _learn_orders(self, changes: DataFrame, step: int) -> None:
        incoming_orders = changes.groupBy(col("row_key").alias("order_id")).agg(
            F.min("msg_timestamp").alias("known_at")
        )
        known_orders = self.orders.read_near(incoming_orders, before=step).selectExpr(
            "order_id AS known_id", "known_at AS since"
        )
        is_already_known = expr(
            "order_id = known_id AND (since IS NULL OR since <= known_at)"
        )
        self.orders.merge(
            incoming_orders.join(known_orders, is_already_known, "left_anti"), step
        )

    def _judged(
        self, pending: DataFrame, now_micros: int | None, step: int
    ) -> DataFrame:
        """Add the ``outcome`` and ``released_at`` columns. The outcome is null for changes that stay buffered."""
        known_orders = exclude_deleted(
            self.orders.read_near(pending, before=step + 1)
        ).withColumn("is_known", lit(True))
        deadline = add_duration("arrived_at", self.longest_wait)
        ready_at = when(
            isnull("order_id") | col("is_known"), greatest("arrived_at", "known_at")
        )
        outcome_conditions = {
            "PASSED": ready_at == col("arrived_at"),
            "RELEASED": ready_at <= deadline,
            "ORPHAN": ready_at.isNotNull() | (unix_micros(deadline) < lit(now_micros)),
        }
        outcome_columns = {
            "outcome": first_matching_label(outcome_conditions),
            "released_at": when(ready_at <= deadline, ready_at),
        }
        return join_dimension(pending, known_orders, "order_id", "left").withColumns(
            outcome_columns
        )

    def _settle(self, classified: DataFrame, step: int) -> None:
        results = classified.select(*_RESOLVED_SCHEMA)
        run_concurrently(
            self.spark,
            lambda: write_batch(
                results.where("outcome <> 'ORPHAN'"), self.output, step
            ),
            lambda: write_batch(
                results.where("outcome = 'ORPHAN'"), self.quarantine, step
            ),
        )
        self.waiting.merge(
            classified.where("held OR outcome IS NULL"),
            step,
            delete_when=isnotnull("outcome"),
        )


def _decode_upserts(messages: DataFrame) -> DataFrame:
    """Decode all changes except deletes, populating each value column only for the child tables that define it."""
    tables = (ORDERS, *_CHILD_TABLES)
    tables_by_column = {
        name: [table for table in _CHILD_TABLES if name in _fields(table)]
        for name in _VALUE_COLUMNS
    }
    value_columns = (
        when(is_table_topic(*tables_by_column[name]), col(name)).alias(name)
        for name in _VALUE_COLUMNS
    )
    table_name = first_matching_label(
        {table.captured_as: is_table_topic(table) for table in tables}
    ).alias("table_name")
    changes = decode_multi_table_changes(messages, tables, _VALUE_COLUMNS).where(
        ~is_delete()
    )
    return changes.select(*CHANGE_COLUMNS, table_name, "msg_timestamp", *value_columns)


def buffer_orphans(
    source: MessageSource,
    exported_orders: DataFrame,
    buffer: WaitingRoom,
    checkpoint: str,
    *,
    replay_span: timedelta = HOUR,
) -> StreamingQuery | None:
    """Emit each change once its order is known, or quarantine it once stream time passes its deadline.

    For a broker, returns a continuously running query. Stored messages are replayed in arrival
    order, one ``replay_span`` per batch, and any changes still buffered at the end are quarantined.
    """
    buffer.orders.load(exported_orders.selectExpr("order_id", "NULL AS known_at"))
    tables = (ORDERS, *_CHILD_TABLES)
    messages = filter_by_topics(
        source.subscribed([table.topic for table in tables]).read_changes(buffer.spark),
        *tables,
    )
    if not source.ends:
        return foreach_batch_stream(
            messages, buffer.admit, checkpoint, "append"
        ).start()
    for replay_chunk in deliveries(
        messages, every(replay_span), f"{checkpoint}/replay"
    ):
        foreach_batch_stream(
            replay_chunk.messages, buffer.admit, checkpoint, "append"
        ).drain()
    buffer.close()
    return None


@job
def hold_orphans_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    longest_wait: timedelta = MAX_ORPHAN_WAIT,
    output: str | None = None,
) -> DataFrame:
    """Buffer order items, payments and deliveries that arrive before their order, and quarantine them on timeout.

    Each table has its own topic, so a child record can arrive before its parent. Downstream
    consumers never see a reference to an order that has not arrived.
    """
    output_dir = resolve_output_dir(spark, "held_changes", output)
    buffer = WaitingRoom(
        spark,
        f"{output_dir}/released",
        f"{output_dir}/orphans",
        f"{output_dir}/state",
        longest_wait,
    )
    buffer_orphans(
        create_archive_source(data_dir),
        read_table(spark, data_dir, ORDERS),
        buffer,
        f"{output_dir}/checkpoint",
    )
    return buffer.read().select(
        "table_name",
        "row_id",
        "lsn",
        "order_id",
        "arrived_at",
        "outcome",
        "released_at",
    )
