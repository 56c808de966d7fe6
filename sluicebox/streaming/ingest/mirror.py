"""A single stream that maintains a raw archive, a dead-letter directory and a typed replica of each CDC table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct
from pyspark.sql.streaming import StreamingQuery

from sluicebox.operators.changes import (
    CHANGE_COLUMNS,
    decode_table_changes,
    is_delete,
    get_latest_records,
    find_invalid_messages,
)
from sluicebox.operators.envelopes import filter_by_topics
from sluicebox.operators.frames import conform_table, union_all
from sluicebox.registry import job
from sluicebox.schemas import CDC_TABLES, ID, MONEY, TEXT, TIME, TOPIC_PREFIX, Table
from sluicebox.sinks.keyed_table import DELETED_COLUMN, KeyedTable
from sluicebox.sinks.tables import write_batch
from sluicebox.sources.messages import MessageSource, create_backlog_source
from sluicebox.sources.tables import read_output_or_empty, table_path
from sluicebox.streaming.ingest.sightings import (
    count_deliveries,
    open_seen_changes,
    record_seen_changes,
)
from sluicebox.streaming.running import foreach_batch_stream
from sluicebox.workspace import cached, run_concurrently, resolve_output_dir

_CHANGE_STATS_COLUMNS = {"lsn": "bigint", "changes": "bigint", "redeliveries": "bigint"}
_MIRRORED_ROWS = Table(
    "mirrored_rows",
    {
        "table_name": TEXT,
        "row_id": ID,
        **_CHANGE_STATS_COLUMNS,
        **dict.fromkeys(
            ["order_id", "customer_id", "shop_id", "product_id", "category_id"], ID
        ),
        **dict.fromkeys(["name", "address", "status", "payment_method"], TEXT),
        **{
            "quantity": "int",
            "price": MONEY,
            "amount": MONEY,
            "created_at": TIME,
            "updated_at": TIME,
        },
    },
)


@dataclass(frozen=True)
class Mirror:
    """Directories for the raw archive, the dead letters and the table replicas."""

    archive: str
    dead_letters: str
    tables: str

    @classmethod
    def under(cls, base_dir: str) -> Mirror:
        return cls(
            f"{base_dir}/archive", f"{base_dir}/dead_letters", f"{base_dir}/tables"
        )

    def copy_of(self, spark: SparkSession, table: Table) -> KeyedTable:
        """Return the table's replica, where each row has its latest LSN and its change and redelivery counts."""
        return KeyedTable(
            spark,
            f"{self.tables}/{table.captured_as}/rows",
            {**table.columns, **_CHANGE_STATS_COLUMNS},
            [table.key],
        )

    def post(
        self, spark: SparkSession, table: Table, messages: DataFrame, batch_id: int
    ) -> None:
        """Merge a batch into one replica. Deleted rows keep their LSN, so a stale change cannot restore them."""
        replica = self.copy_of(spark, table)
        seen_changes = open_seen_changes(
            spark, f"{self.tables}/{table.captured_as}/seen"
        )
        with cached(count_deliveries(_decode_changes(messages, table))) as changes:
            new_change_count = col("is_new").cast("bigint")
            counts = {
                "changes": new_change_count,
                "redeliveries": col("copies") - new_change_count,
            }
            incoming = record_seen_changes(seen_changes, changes, batch_id).withColumns(
                {**counts, DELETED_COLUMN: is_delete()}
            )
            existing = replica.read_near(changes, before=batch_id).join(
                changes.select(table.key).distinct(), table.key
            )
            latest = get_latest_records(
                existing.unionByName(incoming.select(existing.columns)),
                [table.key],
                struct("lsn"),
                **{f"all_{name}": F.sum(name) for name in counts},
            )
            updates = latest.withColumns({name: col(f"all_{name}") for name in counts})
            replica.merge(updates, batch_id, delete_when=col(DELETED_COLUMN))


def _decode_changes(messages: DataFrame, table: Table) -> DataFrame:
    legacy_price_columns = [name for name in table.extras if name == "unit_price"]
    changes = decode_table_changes(
        messages, table, [*table.value_columns, *legacy_price_columns]
    )
    if legacy_price_columns:
        changes = changes.withColumn(
            "price", expr("if(image.price IS NULL, unit_price, price)")
        )
    return changes.select(*CHANGE_COLUMNS, *table.columns, "msg_timestamp")


def mirror_tables(
    spark: SparkSession,
    source: MessageSource,
    export_dir: str,
    mirror: Mirror,
    checkpoint: str,
    *,
    tables: Sequence[Table] = CDC_TABLES,
    topic_prefix: str = TOPIC_PREFIX,
) -> StreamingQuery:
    """Mirror the tables continuously from a broker, or from stored messages until they are exhausted.

    The first run bootstraps each replica from the export; a table missing from the export starts empty.
    Each batch reads the replicas as they were before that batch, so retries are idempotent.
    """
    cdc_tables = [replace(table, topic_prefix=topic_prefix) for table in tables]

    def bootstrap_replica(table: Table) -> None:
        export = read_output_or_empty(
            spark, table_path(export_dir, table), table.schema
        )
        mirror.copy_of(spark, table).load(
            export.selectExpr("*", "NULL AS lsn", "0 AS changes", "0 AS redeliveries")
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        run_concurrently(
            spark,
            partial(write_batch, batch, mirror.archive, batch_id),
            partial(
                write_batch,
                find_invalid_messages(batch, cdc_tables),
                mirror.dead_letters,
                batch_id,
            ),
            *(
                partial(mirror.post, spark, table, batch, batch_id)
                for table in cdc_tables
            ),
        )

    run_concurrently(
        spark, *(partial(bootstrap_replica, table) for table in cdc_tables)
    )
    messages = source.subscribed([table.topic for table in cdc_tables]).read_changes(
        spark
    )
    return foreach_batch_stream(
        filter_by_topics(messages, *cdc_tables), process_batch, checkpoint, "append"
    ).run(source.ends)


@job
def mirror_captured_tables(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Archive all CDC topics, dead-letter invalid messages, and maintain a typed replica of each table.

    Returns the union of all replicas, with nulls in the columns that a table lacks.
    """
    output_dir = resolve_output_dir(spark, "mirror", output)
    mirror = Mirror.under(output_dir)
    mirror_tables(
        spark,
        create_backlog_source(spark, data_dir),
        data_dir,
        mirror,
        f"{output_dir}/checkpoint",
    )

    def read_replica(table: Table) -> DataFrame:
        key_columns = {"table_name": lit(table.captured_as), "row_id": col(table.key)}
        return conform_table(
            mirror.copy_of(spark, table).read(), _MIRRORED_ROWS, key_columns
        )

    return union_all(map(read_replica, CDC_TABLES))
