"""Helpers that turn conditions into flags and labels. A null condition is treated as false."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, equal_null, lit, nullif, when


def holds(condition: Column | str) -> Column:
    return coalesce(condition, lit(False))


def is_distinct_from(left: Column | str, right: Column | str) -> Column:
    """Null-safe inequality: two nulls are equal, and null differs from every non-null value."""
    return ~equal_null(left, right)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, in a form that supports predicate pushdown."""
    return reduce(or_, conditions, lit(False))


def first_matching_label(
    conditions: Mapping[Any, Column], otherwise: Any = None
) -> Column:
    """Return the label of the first true condition."""
    return coalesce(
        *(when(condition, label) for label, condition in conditions.items()),
        lit(otherwise),
    )


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated labels of all true conditions, or null if there are none."""
    labels = concat_ws(
        ",", *(when(condition, label) for label, condition in conditions.items())
    )
    return nullif(labels, lit(""))
