"""SparkSession creation and configuration helpers."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import urlsplit

import pyspark
from pyspark.sql import SparkSession

MIN_CHUNK_ROWS_SETTING = "spark.sluicebox.minRunRows"
BACKLOG_BATCH_BYTES_SETTING = "spark.sluicebox.backlogBatchBytes"
DEFAULT_BACKLOG_BATCH_BYTES = 8 * 2**30

ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# With isolation enabled, each streaming query start gets its own class loader and recompiles all generated code.
NO_ARTIFACT_ISOLATION_SETTINGS = {"spark.sql.artifact.isolation.enabled": "false"}

_MIN_STREAM_TASK_ROWS = 250
_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Timestamp filters can only be pushed down to Parquet statistics with this encoding.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Capturing call sites costs several JVM round trips per Column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    **NO_ARTIFACT_ISOLATION_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "sluicebox",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session tuned for these jobs. Job results do not depend on any of its settings."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def object_store_settings(endpoint: str) -> dict[str, str]:
    """Return session settings for ``s3a://`` paths on a self-hosted, S3-compatible store.

    The endpoint's scheme determines whether TLS is enabled. Credentials are resolved by Hadoop's
    provider chain, which keeps them out of the Spark configuration.
    """
    url = urlsplit(endpoint if "://" in endpoint else f"https://{endpoint}")
    return {
        "spark.hadoop.fs.s3a.endpoint": url.netloc,
        "spark.hadoop.fs.s3a.path.style.access": "true",
        "spark.hadoop.fs.s3a.connection.ssl.enabled": str(
            url.scheme == "https"
        ).lower(),
    }


def connector_settings(broker: bool, object_store: bool) -> dict[str, str]:
    """Return the ``spark.jars.packages`` setting a new session needs for the requested Kafka and S3A connectors."""
    packages = [
        f"org.apache.spark:spark-sql-kafka-0-10_2.13:{pyspark.__version__}"
    ] * broker
    if object_store:
        hadoop_jars = (Path(pyspark.__file__).parent / "jars").glob(
            "hadoop-client-api-*.jar"
        )
        packages += [
            f"org.apache.hadoop:hadoop-aws:{jar.stem.rpartition('-')[2]}"
            for jar in hadoop_jars
        ]
    return {"spark.jars.packages": ",".join(packages)} if packages else {}


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions to use. Spark's default is too high for local mode."""
    cores = spark.sparkContext.defaultParallelism
    if is_local(spark) and spark.conf.get(_SHUFFLE_PARTITIONS_SETTING, None) is None:
        return cores
    return max(int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING)), cores)


def min_chunk_rows(spark: SparkSession) -> int:
    """Return the minimum average number of rows per chunk when splitting a skewed key."""
    return int(spark.conf.get(MIN_CHUNK_ROWS_SETTING, "10000"))


def backlog_batch_bytes(spark: SparkSession) -> int:
    """Return the backlog bytes to read per micro-batch. The size is fixed because batch boundaries affect watermarks."""
    return int(
        spark.conf.get(BACKLOG_BATCH_BYTES_SETTING, str(DEFAULT_BACKLOG_BATCH_BYTES))
    )


def stream_settings(spark: SparkSession) -> dict[str, str]:
    """Return default settings for a streaming query, omitting any already set on the session.

    A query cannot change its partition count after it starts, and on a cluster its state can outgrow the heap.
    """
    defaults = {
        _SHUFFLE_PARTITIONS_SETTING: str(shuffle_partitions(spark)),
        **({} if is_local(spark) else ROCKSDB_STATE_SETTINGS),
    }
    return {
        setting: value
        for setting, value in defaults.items()
        if spark.conf.get(setting, None) is None
    }


def capped_batch_settings(spark: SparkSession, batch_rows: int) -> dict[str, str]:
    """Return settings that cap shuffle partitions by batch size, since even empty partitions commit state every batch."""
    return {
        _SHUFFLE_PARTITIONS_SETTING: str(
            min(max(batch_rows // _MIN_STREAM_TASK_ROWS, 1), shuffle_partitions(spark))
        )
    }


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    originals = {setting: spark.conf.get(setting, None) for setting in settings}
    try:
        for setting, value in settings.items():
            spark.conf.set(setting, value)
        yield
    finally:
        for setting, original in originals.items():
            if original is None:
                spark.conf.unset(setting)
            else:
                spark.conf.set(setting, original)
