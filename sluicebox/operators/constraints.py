"""Validation of database constraints on lake tables, which do not enforce them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    when,
)

from sluicebox.functions.conditions import any_of
from sluicebox.operators.frames import union_all
from sluicebox.operators.joins import join_dimension
from sluicebox.schemas import Table


@dataclass(frozen=True)
class Constraints:
    """Constraints for one table. ``primary_key`` checks that its first column is unique and non-null."""

    table: Table
    primary_key: bool = False
    not_null: Sequence[str] = ()
    unique: Sequence[str] = ()
    max_length: Mapping[str, int] = field(default_factory=dict)


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key: the child column named after the parent's key must be null or match a parent row."""

    child: Table
    parent: Table

    @property
    def column(self) -> str:
        return self.parent.key


def _violation_struct(column: str, rule: str) -> Column:
    return struct(lit(column).alias("column_name"), lit(rule).alias("rule"))


def check_constraints(df: DataFrame, constraints: Constraints) -> DataFrame:
    """Count the violating rows per ``table_name``, ``column_name``, ``rule`` and ``row_id``."""
    key = constraints.table.key
    row_id = col(key).alias("row_id")
    unit_count = lit(1).alias("count")
    violation_dfs = []

    row_checks = {(name, "NOT_NULL"): isnull(name) for name in constraints.not_null}
    row_checks |= {
        (name, "MAX_LENGTH"): length(name) > limit
        for name, limit in constraints.max_length.items()
    }
    if row_checks:
        violations = array(
            *(
                when(failed, _violation_struct(*check))
                for check, failed in row_checks.items()
            )
        )
        violation_dfs.append(
            df.where(any_of(row_checks.values())).select(
                row_id, unit_count, explode(violations).alias("violation")
            )
        )
    if constraints.primary_key:
        invalid_keys = df.groupBy(row_id).count().where("row_id IS NULL OR count > 1")
        violation_dfs.append(
            invalid_keys.withColumn("violation", _violation_struct(key, "PRIMARY_KEY"))
        )
    for name in constraints.unique:
        values = df.select(row_id, col(name).alias("value")).where("value IS NOT NULL")
        duplicate_values = (
            values.groupBy("value").count().where("count > 1").select("value")
        )
        duplicate_rows = join_dimension(values, duplicate_values, "value", "left_semi")
        violation_dfs.append(
            duplicate_rows.select(
                "row_id",
                unit_count,
                _violation_struct(name, "UNIQUE").alias("violation"),
            )
        )

    return (
        union_all(violation_dfs)
        .where("violation IS NOT NULL")
        .select(
            lit(constraints.table.name).alias("table_name"),
            "violation.*",
            "row_id",
            "count",
        )
        .groupBy("table_name", "column_name", "rule", "row_id")
        .agg(F.sum("count").alias("row_count"))
    )


def find_orphan_rows(child: DataFrame, parent: DataFrame, column: str) -> DataFrame:
    """Return the child rows whose non-null ``column`` has no match in the parent."""
    return join_dimension(
        child.where(isnotnull(column)), parent.select(column), column, "left_anti"
    )
