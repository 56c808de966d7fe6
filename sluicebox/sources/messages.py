"""Readers for raw CDC messages from Kafka or a Parquet archive, using the ``schemas.MESSAGES`` schema."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession

from sluicebox.defaults import MESSAGES_PER_BATCH
from sluicebox.operators.sizing import is_small_scan
from sluicebox.schemas import MESSAGES
from sluicebox.session import backlog_batch_bytes
from sluicebox.sources.tables import read_table, table_path
from sluicebox.workspace import is_file

_KAFKA_COLUMNS = (
    "key",
    "value",
    "topic",
    "partition",
    "offset",
    "timestamp",
    "timestampType",
)
# A topic partition with more messages than this in one micro-batch is split across tasks.
_MESSAGES_PER_TASK = 100_000


@dataclass(frozen=True)
class BrokerSource:
    """Kafka topics, read from the earliest offset in rate-limited micro-batches. See ``session.connector_settings``."""

    servers: str
    topics: Sequence[str] = ()
    max_messages_per_batch: int = MESSAGES_PER_BATCH
    start: str = "earliest"
    extra_options: Mapping[str, str] = field(default_factory=dict)
    ends: ClassVar[bool] = False

    def subscribed(self, topics: Sequence[str]) -> BrokerSource:
        return replace(self, topics=topics)

    @property
    def options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": ",".join(self.topics),
            "startingOffsets": self.start,
            "maxOffsetsPerTrigger": str(self.max_messages_per_batch),
            "maxRecordsPerPartition": str(_MESSAGES_PER_TASK),
            **self.extra_options,
        }

    def read_changes(self, spark: SparkSession) -> DataFrame:
        return from_kafka_records(
            spark.readStream.format("kafka").options(**self.options).load()
        )


@dataclass(frozen=True)
class ArchiveSource:
    """Kafka records archived in a Parquet file, directory or glob, read oldest file first.

    Micro-batches can be limited by file count or by bytes. Without a limit, each reads all available files.
    """

    path: str
    max_files_per_batch: int | None = None
    max_bytes_per_batch: int | None = None
    ends: ClassVar[bool] = True

    def subscribed(self, topics: Sequence[str]) -> ArchiveSource:
        """Return this source unchanged: an archive holds all topics, and the caller's filter is pushed down to the scan."""
        return self

    def read_changes(self, spark: SparkSession) -> DataFrame:
        limits = {
            "maxFilesPerTrigger": self.max_files_per_batch,
            "maxBytesPerTrigger": self.max_bytes_per_batch,
        }
        limit_options = {option: limit for option, limit in limits.items() if limit}
        # The streaming file source only accepts a single file if its path is written as a glob.
        parent_dir, separator, filename = self.path.rpartition("/")
        path = (
            f"{parent_dir}{separator}{{{filename}}}"
            if is_file(spark, self.path)
            else self.path
        )
        return (
            spark.readStream.schema(MESSAGES.schema)
            .options(**limit_options)
            .parquet(path)
        )


MessageSource = BrokerSource | ArchiveSource


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Rename the columns of Spark's Kafka source to match the archive schema."""
    return records.select(*_KAFKA_COLUMNS).toDF(*MESSAGES.columns)


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived messages in ``data_dir``."""
    archive = read_table(spark, data_dir, MESSAGES)
    return _repartition_if_small(archive, archive)


def create_archive_source(data_dir: str) -> ArchiveSource:
    """Create a source that reads all new archived messages in ``data_dir`` in one micro-batch."""
    return ArchiveSource(table_path(data_dir, MESSAGES))


def create_backlog_source(spark: SparkSession, data_dir: str) -> ArchiveSource:
    """Create a source that reads the archived messages in ``data_dir`` in size-limited micro-batches."""
    return replace(
        create_archive_source(data_dir), max_bytes_per_batch=backlog_batch_bytes(spark)
    )


def read_backlog_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived messages in ``data_dir`` as a stream."""
    return _repartition_if_small(
        create_backlog_source(spark, data_dir).read_changes(spark),
        read_table(spark, data_dir, MESSAGES),
    )


def _repartition_if_small(messages: DataFrame, archive: DataFrame) -> DataFrame:
    """Repartition the messages if the archive is too small for Spark to split.

    Messages compress well, so even a small archive is worth decoding in parallel.
    """
    if not is_small_scan(archive):
        return messages
    return messages.repartition(
        archive.sparkSession.sparkContext.defaultParallelism, "msg_offset"
    )
