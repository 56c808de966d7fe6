"""Column expressions for order statuses, payment statuses and shop ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col

from sluicebox.defaults import SENTINEL_SHOP_ID
from sluicebox.functions.conditions import first_matching_label

# Rank of each status in the order lifecycle. Any other value scores 0.
STATUS_SCORES = {"PENDING": 1, "SHIPPED": 2, "DELIVERED": 3}
ALL_SCORES = (0, *STATUS_SCORES.values())


def status_score(status_col: str = "status") -> Column:
    conditions = {
        score: col(status_col) == name for name, score in STATUS_SCORES.items()
    }
    return first_matching_label(conditions, otherwise=0)


def status_name(score_col: str) -> Column:
    """Map a score back to its status. Return null for 0, which covers all unrecognised statuses."""
    return first_matching_label(
        {name: col(score_col) == value for name, value in STATUS_SCORES.items()}
    )


def is_successful() -> Column:
    """Check whether a payment succeeded. The status must match exactly."""
    return col("status").eqNullSafe("SUCCESS")


def is_sentinel_shop(
    shop_col: str = "shop_id", sentinel: int = SENTINEL_SHOP_ID
) -> Column:
    return col(shop_col).eqNullSafe(sentinel)
