"""Exact integer arithmetic, so that rounding cannot affect a check and overflow cannot fail a job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, try_subtract, when


def to_wide_decimal(number: Column | str) -> Column:
    """Cast an integer to a decimal wide enough for the product of two 64-bit integers."""
    return (col(number) if isinstance(number, str) else number).cast("decimal(38,0)")


def exceeds_std_devs(
    value: Column, count: Column, total: Column, sum_squares: Column, n_std_devs: int
) -> Column:
    """Check whether ``value`` is more than ``n_std_devs`` population standard deviations from the mean.

    ``count``, ``total`` and ``sum_squares`` are the population's size, sum and sum of squares.
    """
    scaled_diff = to_wide_decimal(value) * count - total
    return scaled_diff * scaled_diff > n_std_devs**2 * (
        to_wide_decimal(count) * sum_squares - to_wide_decimal(total) * total
    )


def saturating_subtract(minuend: Column, subtrahend: Column) -> Column:
    """Subtract two bigints, clamping the result to the bigint range on overflow."""
    limit = when(minuend > subtrahend, 2**63 - 1).when(minuend < subtrahend, -(2**63))
    return coalesce(try_subtract(minuend, subtrahend), limit)
