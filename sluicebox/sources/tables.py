"""Batch reads with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sluicebox.schemas import SILVER, Table
from sluicebox.workspace import exists


def table_path(data_dir: str, table: Table) -> str:
    return f"{str(data_dir).rstrip('/')}/{table.name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table from ``data_dir``. Timestamps stored without a time zone are read as UTC."""
    return read_layer(spark, table_path(data_dir, table), table.schema)


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    return [read_table(spark, data_dir, table) for table in tables]


def read_layer(
    spark: SparkSession, path: str, schema: str | StructType = SILVER.schema
) -> DataFrame:
    """Read a Parquet file or directory from any Hadoop file system, by default with the order version log schema."""
    return spark.read.schema(schema).parquet(path)


def read_output_or_empty(
    spark: SparkSession, path: str, schema: str | StructType
) -> DataFrame:
    """Read a job's output directory, or return an empty DataFrame if it is missing because no rows were written."""
    if exists(spark, path):
        return read_layer(spark, path, schema)
    return create_empty_df(spark, schema)


def create_empty_df(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)
