"""Attach sinks to streams and run them continuously or until the backlog is processed."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from sluicebox.session import overridden, stream_settings

BatchSink = Callable[[DataFrame, int], None]

_start_lock = Lock()


@dataclass(frozen=True)
class Stream:
    """A single-use streaming query definition with its sink and checkpoint configured."""

    spark: SparkSession
    writer: DataStreamWriter
    settings: Mapping[str, str] = field(default_factory=dict)

    def with_settings(self, settings: Mapping[str, str]) -> Stream:
        return replace(self, settings={**self.settings, **settings})

    def only_on_input(self) -> Stream:
        """Disable no-data micro-batches, so which rows the watermark drops does not depend on pauses in the input."""
        return self.with_settings(
            {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
        )

    def run(self, available_now: bool) -> StreamingQuery:
        return self.drain() if available_now else self.start()

    def start(self) -> StreamingQuery:
        """Start the query and leave it running. The query keeps ``settings``; the session config is restored."""
        with _start_lock, overridden(
            self.spark, {**stream_settings(self.spark), **self.settings}
        ):
            return self.writer.start()

    def drain(self) -> StreamingQuery:
        """Process all data available since the last checkpoint, then stop."""
        query = replace(self, writer=self.writer.trigger(availableNow=True)).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return query


def foreach_batch_stream(
    df: DataFrame, sink: BatchSink, checkpoint: str, mode: str = "update"
) -> Stream:
    """Write each micro-batch with ``sink``. Batches are replayed after a failure, so the sink must be idempotent."""
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    return Stream(df.sparkSession, writer.foreachBatch(sink))


def parquet_append_stream(
    df: DataFrame, path: str, checkpoint: str, **options: str
) -> Stream:
    """Append the stream to a Parquet directory. The sink's commit log gives Spark readers exactly-once semantics."""
    writer = df.writeStream.format("parquet").options(
        path=path, checkpointLocation=checkpoint, **options
    )
    return Stream(df.sparkSession, writer)
