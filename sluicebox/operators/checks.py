"""Declarative data quality checks. A model is scanned once per check type, regardless of the number of checks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from sluicebox.functions.times import Clock, to_timestamp_column, is_older_than


@dataclass(frozen=True)
class RowCheck:
    """A check that fails for each row where the ``fails`` predicate, given the current time, is true."""

    name: str
    fails: Callable[[Column], Column]


@dataclass(frozen=True)
class ValueCheck:
    """A check that fails for each non-null value that is not in ``accepted`` and occurs in over ``max_rows`` rows."""

    name: str
    column: str
    accepted: tuple = ()
    max_rows: int = 0


Check = RowCheck | ValueCheck


def check_unique(column: str) -> ValueCheck:
    return ValueCheck(f"unique_{column}", column, max_rows=1)


def check_not_null(column: str) -> RowCheck:
    return RowCheck(f"not_null_{column}", lambda _: isnull(column))


def check_accepted_values(
    column: str, values: Iterable, name: str | None = None
) -> ValueCheck:
    return ValueCheck(name or f"accepted_{column}", column, accepted=tuple(values))


def check_freshness(
    column: str, max_age: timedelta, name: str | None = None
) -> RowCheck:
    return RowCheck(
        name or f"fresh_{column}", lambda now: is_older_than(column, max_age, now)
    )


def find_failing_rows(
    model: DataFrame, checks: Sequence[Check], clock: Clock
) -> DataFrame:
    """Return each row of the model once per row check that it fails, with the ``check_name``."""
    now = to_timestamp_column(clock)
    failure_conditions = [
        (check.name, check.fails(now))
        for check in checks
        if isinstance(check, RowCheck)
    ]
    failed_names = array(
        *(when(condition, name) for name, condition in failure_conditions)
    ).cast("array<string>")
    return model.select("*", explode(failed_names).alias("check_name")).where(
        "check_name IS NOT NULL"
    )


def find_failing_values(model: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return ``check_name``, ``failing_value`` (as a string) and ``row_count`` for each value failing a value check."""
    candidate_failures = array(
        *(
            struct(
                lit(check.name),
                when(
                    ~col(check.column).isin(list(check.accepted)),
                    col(check.column).cast("string"),
                ),
                lit(check.max_rows),
            )
            for check in checks
            if isinstance(check, ValueCheck)
        )
    ).cast("array<struct<check_name string, failing_value string, max_rows bigint>>")
    return (
        model.select(inline(candidate_failures))
        .where("failing_value IS NOT NULL")
        .groupBy("check_name", "failing_value", "max_rows")
        .agg(count("*").alias("row_count"))
        .where("row_count > max_rows")
        .drop("max_rows")
    )
