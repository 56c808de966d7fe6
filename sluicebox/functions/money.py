"""Exact decimal parsing and aggregation of monetary amounts."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from sluicebox.schemas import MONEY, MONEY_SUM

# The amount paid by a tampered checkout, regardless of the order total.
FORCED_AMOUNT = Decimal("1.00")

# Validate before casting: Spark's cast accepts non-ASCII digits and fails on very large exponents.
_DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]{1,3})?\z"


def decode_money(text: Column) -> Column:
    """Parse a decimal string, rounding half up to cents. Return null if it is malformed or out of range."""
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast(MONEY))


def line_value(price: Column | str = "price") -> Column:
    """Return quantity times unit price, or null if either is null."""
    return col("quantity") * (col(price) if isinstance(price, str) else price)


def charged_price() -> Column:
    """Return the unit price from an order line message, falling back to the legacy schema's ``unit_price``."""
    return coalesce("price", "unit_price")


def money_sum(amount: Column | str, data_type: str = MONEY_SUM) -> Column:
    """Return the exact sum, or null (not zero) if there are no values or the sum overflows ``data_type``."""
    return F.sum(amount).try_cast(data_type)


def coalesce_zero(amount: Column | str) -> Column:
    return coalesce(amount, lit(0)).try_cast(MONEY_SUM)


def is_forced_payment() -> Column:
    """Check whether exactly ``FORCED_AMOUNT`` was paid for an order with a higher total."""
    return (col("paid_amount") == FORCED_AMOUNT) & (col("total_price") > FORCED_AMOUNT)
