"""Manage directories and intermediate tables on the cluster's shared storage."""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from sluicebox.session import is_local


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, sorted by name."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    )


def make_directory(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    return path


def move_path(spark: SparkSession, source: str, target: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, source)
    if not file_system.rename(hadoop_path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def load_or_create_json(
    spark: SparkSession, path: str, default_factory: Callable[[], Any]
) -> Any:
    """Load the small JSON value at ``path``. The first run creates it with ``default_factory``; later runs reuse it."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        temp_path = unique_name(path)
        with closing(
            file_system.create(_resolve_hadoop_path(spark, temp_path)[1])
        ) as file:
            file.writeUTF(json.dumps(default_factory()))
        move_path(spark, temp_path, path)
    with closing(file_system.open(hadoop_path)) as file:
        return json.loads(file.readUTF())


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="sluicebox-"))
    return context.getCheckpointDir()


def unique_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def resolve_output_dir(
    spark: SparkSession, label: str, base_dir: str | None = None
) -> str:
    """Return a job's output directory: ``base_dir/label``, or a unique path on shared storage if no base is given.

    Jobs can therefore share a base directory, and overwriting one output does not affect anything else in it.
    """
    return (
        f"{base_dir.rstrip('/')}/{label}"
        if base_dir
        else f"{get_checkpoint_root(spark)}/{unique_name(label)}"
    )


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a temporary directory on shared storage that is deleted when the application exits."""
    path = make_directory(spark, resolve_output_dir(spark, label))
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.deleteOnExit(hadoop_path)
    return path


class ScratchTables:
    """Context manager for intermediate tables, which are deleted on ``release`` or when the block exits."""

    def __init__(self) -> None:
        self._folders: dict[DataFrame, str] = {}

    def __enter__(self) -> ScratchTables:
        return self

    def __exit__(self, *_) -> None:
        self.release(*self._folders)

    def staged(
        self, rows: DataFrame, partition_by: Sequence[str] = (), **options: str
    ) -> DataFrame:
        spark = rows.sparkSession
        scratch_dir = create_scratch_dir(spark, "staged")
        rows.write.options(**options).partitionBy(*partition_by).parquet(
            f"{scratch_dir}/rows"
        )
        table = spark.read.schema(rows.schema).parquet(f"{scratch_dir}/rows")
        self._folders[table] = scratch_dir
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete tables returned by this instance's ``staged`` method. They must not be read afterwards."""
        for table in tables:
            file_system, hadoop_path = _resolve_hadoop_path(
                table.sparkSession, self._folders.pop(table)
            )
            file_system.cancelDeleteOnExit(hadoop_path)
            file_system.delete(hadoop_path, True)


def staged(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize ``rows`` to a scratch table and read it back. The table is kept until the application exits.

    Unlike a cache, the table survives executor loss, truncates the lineage and gives the
    optimizer accurate size statistics.
    """
    return ScratchTables().staged(rows, partition_by)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Useful when a micro-batch feeds several writes."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently to improve cluster utilization."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
