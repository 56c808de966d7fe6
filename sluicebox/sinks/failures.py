"""Run data tests and store their failures.

The output has one partition per failed check. Every run overwrites it, so a check that passes
again leaves no stale failures.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from sluicebox.functions.times import Clock
from sluicebox.operators.checks import Check, find_failing_rows, find_failing_values
from sluicebox.operators.frames import union_all
from sluicebox.sinks.tables import overwrite_directory
from sluicebox.workspace import run_concurrently


def store_failing_rows(
    df: DataFrame, checks: Sequence[Check], output_dir: str, clock: Clock = None
) -> DataFrame:
    return overwrite_directory(
        find_failing_rows(df, checks, clock), f"{output_dir}/rows", ["check_name"]
    )


def store_failing_values(
    df: DataFrame, checks: Sequence[Check], output_dir: str
) -> DataFrame:
    return overwrite_directory(
        find_failing_values(df, checks), f"{output_dir}/values", ["check_name"]
    )


def store_failures(
    df: DataFrame, checks: Sequence[Check], output_dir: str, clock: Clock = None
) -> list[DataFrame]:
    """Run all checks, then store and return the failing rows and the failing values."""
    if len({check.name for check in checks}) < len(checks):
        raise ValueError("checks need different names")
    return run_concurrently(
        df.sparkSession,
        lambda: store_failing_rows(df, checks, output_dir, clock),
        lambda: store_failing_values(df, checks, output_dir),
    )


def run_checks(
    df: DataFrame, checks: Sequence[Check], output_dir: str, clock: Clock = None
) -> DataFrame:
    """Store the failures, and report ``check_name``, ``failures`` and ``passed`` for every check."""
    failure_dfs = store_failures(df, checks, output_dir, clock)
    failure_flags = (
        failure_df.selectExpr("check_name", "true AS failed")
        for failure_df in failure_dfs
    )
    check_names = lit([check.name for check in checks]).cast("array<string>")
    return (
        union_all(
            [
                df.sparkSession.tvf.explode(check_names).toDF("check_name"),
                *failure_flags,
            ]
        )
        .groupBy("check_name")
        .agg(count("failed").alias("failures"))
        .withColumn("passed", col("failures") == 0)
    )
