"""Builders for small test tables and messages."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from contextlib import AbstractContextManager
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from sluicebox import schemas
from sluicebox.functions.times import epoch_micros, epoch_millis
from sluicebox.schemas import MESSAGES, ORDERS, Table
from sluicebox.session import (
    BACKLOG_BATCH_BYTES_SETTING,
    MIN_CHUNK_ROWS_SETTING,
    ROCKSDB_STATE_SETTINGS,
    overridden,
)
from sluicebox.sources.messages import ArchiveSource

RECENT_TIME = datetime(2024, 1, 1, 11, 59)
STORED_TABLES = [
    value
    for value in vars(schemas).values()
    if isinstance(value, Table) and value is not schemas.DELIVERIES
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "decimal(10,2)": pa.decimal128(10, 2),
}


def large_input_settings(spark: SparkSession) -> AbstractContextManager:
    """Force small inputs through the large-input code paths, using a non-UTC session time zone.

    Disables broadcast joins, chunks window partitions, keeps state in RocksDB and streams one file per micro-batch.
    """
    settings = {
        **ROCKSDB_STATE_SETTINGS,
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        MIN_CHUNK_ROWS_SETTING: "2",
        BACKLOG_BATCH_BYTES_SETTING: "1",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    return overridden(spark, settings)


def at(time: str) -> datetime:
    """Return a datetime for the given time of day on the default reference date, 2024-01-01."""
    return datetime.fromisoformat(f"2024-01-01 {time}")


def make_arrow_table(
    table: Table, rows: Iterable[dict], time_zone: str | None = None
) -> pa.Table:
    """Build an Arrow table with the schema of ``table``. Columns missing from a row are null."""
    types = {**_ARROW_TYPES, "timestamp": pa.timestamp("us", time_zone)}
    return pa.Table.from_pylist(
        list(rows),
        pa.schema({name: types[sql_type] for name, sql_type in table.columns.items()}),
    )


def make_df(spark: SparkSession, table: Table, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(
            table, assign_offsets(rows) if table is MESSAGES else rows, "UTC"
        ),
        table.schema,
    )


def write_tables(directory: Path, **rows_by_table: Sequence[dict]) -> str:
    """Write every stored table to ``directory``. Omitted tables are empty, and messages are split across three files."""
    directory.mkdir(exist_ok=True)
    for table in STORED_TABLES:
        rows = rows_by_table.pop(table.name, [])
        if table is MESSAGES:
            archive = Archive(directory / f"{table.name}.parquet")
            for part in range(3):
                archive.deliver(*assign_offsets(rows)[part::3])
        else:
            pq.write_table(
                make_arrow_table(table, rows), directory / f"{table.name}.parquet"
            )
    assert not rows_by_table, f"unknown tables: {list(rows_by_table)}"
    return str(directory)


def assign_offsets(messages: Iterable[dict], start: int = 0) -> list[dict]:
    """Assign an offset to each message that does not already have one."""
    return [
        {"msg_offset": offset, **message}
        for offset, message in enumerate(messages, start)
    ]


def encode_row(row: dict | None) -> dict | None:
    def encode_value(value):
        if isinstance(value, datetime):
            return epoch_micros(value)
        return str(value) if isinstance(value, Decimal) else value

    return row and {name: encode_value(value) for name, value in row.items()}


def raw_message(
    value: bytes | None,
    topic: str = ORDERS.topic,
    arrived: datetime = RECENT_TIME,
    **record,
) -> dict:
    defaults = {"msg_partition": 0, "timestamp_type": 0}
    return {
        **defaults,
        "msg_value": value,
        "topic": topic,
        "msg_timestamp": arrived,
        **record,
    }


def make_change_message(
    table: Table, op: str, lsn: int, arrived: datetime = RECENT_TIME, **row
) -> dict:
    """Build a valid CDC message with ``row`` as its row image and a commit time equal to its arrival time."""
    images = {
        "before": None,
        "after": None,
        "before" if op == "d" else "after": encode_row(row),
    }
    envelope = {
        **images,
        "source": {"lsn": lsn, "ts_ms": epoch_millis(arrived)},
        "op": op,
    }
    key = json.dumps({table.key: row[table.key]}).encode()
    return raw_message(json.dumps(envelope).encode(), table.topic, arrived, msg_key=key)


class Archive:
    """A directory of message files that tests append to. Each file is streamed as one micro-batch."""

    def __init__(self, directory: Path):
        self.folder = directory
        self._files = self._messages = 0
        directory.mkdir(parents=True)

    def deliver(self, *messages: dict) -> None:
        """Write the messages to a new file atomically, so a running stream never reads a partial file."""
        temp_path = self.folder / f"_{self._files}.parquet"
        pq.write_table(
            make_arrow_table(MESSAGES, assign_offsets(messages, self._messages)),
            temp_path,
        )
        temp_path.rename(self.folder / f"{self._files}.parquet")
        self._files += 1
        self._messages += len(messages)

    def stream(self, spark: SparkSession) -> DataFrame:
        return ArchiveSource(str(self.folder), max_files_per_batch=1).read_changes(
            spark
        )


def delete_last_commit(checkpoint: str) -> None:
    """Delete the checkpoint's latest commit to simulate a crash after a batch is written but before it commits."""
    last_commit = max(
        Path(checkpoint, "commits").glob("[0-9]*"), key=lambda commit: int(commit.name)
    )
    for file in (last_commit, last_commit.with_name(f".{last_commit.name}.crc")):
        file.unlink(missing_ok=True)
