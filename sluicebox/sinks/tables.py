"""Writers for plain Parquet directories and catalog tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter

from sluicebox.operators.joins import anti_join_null_safe
from sluicebox.sources.tables import read_layer, read_output_or_empty
from sluicebox.workspace import qualify_path

SUCCESS_MARKER = "_SUCCESS"


def overwrite_directory(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite all data at ``path`` with ``rows``, and read the result back."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        *partition_by
    ).parquet(path)
    return read_layer(rows.sparkSession, path, rows.schema).select(*rows.columns)


def write_with_success_marker(writer: DataFrameWriter, path: str) -> None:
    """Overwrite a directory, creating a ``SUCCESS_MARKER`` file in it once the write completes."""
    options = {
        "partitionOverwriteMode": "static",
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    }
    writer.mode("overwrite").options(**options).parquet(path)


def write_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Write one batch to its ``batch_id`` partition. A retry overwrites only that partition."""
    rows.drop("batch_id").write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def insert_missing(rows: DataFrame, path: str, keys: Sequence[str]) -> DataFrame:
    """Append the rows whose key is not already in the table, and return the full table."""
    spark = rows.sparkSession
    anti_join_null_safe(
        rows, read_output_or_empty(spark, path, rows.schema), keys
    ).write.mode("append").parquet(path)
    return read_layer(spark, path, rows.schema)


def materialize(
    df: DataFrame,
    name: str,
    materialization: str = "table",
    location: str | None = None,
) -> DataFrame:
    """Create or replace the catalog table or temporary view ``name`` from ``df``, and return it.

    A table is stored at ``location`` if given, and otherwise in the warehouse directory.
    """
    if materialization == "view":
        df.createOrReplaceTempView(name)
    elif materialization == "table":
        # Qualify the path, or the catalog would resolve a relative one against the warehouse directory.
        options = {"path": qualify_path(df.sparkSession, location)} if location else {}
        df.write.saveAsTable(name, format="parquet", mode="overwrite", **options)
    else:
        raise ValueError(f"a model is a table or a view, not a {materialization}")
    return df.sparkSession.table(name)
