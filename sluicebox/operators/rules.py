"""Data quality rules, and the ordered rule sets that route rows to silver or quarantine."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc_nulls_last,
    isnotnull,
    isnull,
)

from sluicebox.defaults import MAX_ORDER_AGE, SENTINEL_SHOP_ID
from sluicebox.functions.conditions import (
    all_matching_labels,
    any_of,
    first_matching_label,
)
from sluicebox.functions.status import is_sentinel_shop
from sluicebox.functions.times import MINUTE, Clock, to_timestamp_column, is_older_than

CLEAN = "CLEAN"
PREVIEW_COLUMNS = ("order_id", "shop_id", "rejection_reason", "created_at")


@dataclass(frozen=True)
class Rule:
    """A rejection reason and its condition, a function of the evaluation time. A null result is not a violation."""

    reason: str
    condition: Callable[[Column], Column]


def rule_invalid_shop(
    reason: str = "INVALID_SHOP_ID", sentinel: int = SENTINEL_SHOP_ID
) -> Rule:
    return Rule(reason, lambda _: is_sentinel_shop(sentinel=sentinel))


def rule_late_arrival(max_age: timedelta) -> Rule:
    return Rule("LATE_ARRIVAL", lambda now: is_older_than("created_at", max_age, now))


def rule_zombie_order() -> Rule:
    return Rule("ZOMBIE_ORDER", lambda _: isnull("paid_amount"))


def rule_overselling() -> Rule:
    return Rule("OVERSELLING", lambda _: col("stock_quantity") < 0)


def rule_price_hijack() -> Rule:
    return Rule("PRICE_HIJACK", lambda _: col("paid_amount") < col("total_price"))


# Each set lists its rules in order of precedence. The core set requires only the order's own columns.
CORE_RULES = (rule_invalid_shop(), rule_late_arrival(MAX_ORDER_AGE))
EXTENDED_RULES = (
    rule_late_arrival(10 * MINUTE),
    rule_zombie_order(),
    rule_overselling(),
    rule_price_hijack(),
    rule_invalid_shop("SWAPPED_SHOP"),
)
RULE_SETS = {"core": CORE_RULES, "extended": EXTENDED_RULES}


def conditions(rules: Sequence[Rule], clock: Clock) -> dict[str, Column]:
    """Return each rule's condition as of ``clock``, keyed by rejection reason."""
    now = to_timestamp_column(clock)
    by_reason = {rule.reason: rule.condition(now) for rule in rules}
    if len(by_reason) < len(rules):
        raise ValueError("the rules of a set need different reasons")
    return by_reason


def any_rule_violated(rules: Sequence[Rule], clock: Clock) -> Column:
    return any_of(conditions(rules, clock).values())


def first_rejection_reason(
    rules: Sequence[Rule], clock: Clock, default: str | None = None
) -> Column:
    return first_matching_label(conditions(rules, clock), default).cast("string")


def all_rejection_reasons(rules: Sequence[Rule], clock: Clock) -> Column:
    return all_matching_labels(conditions(rules, clock))


def with_rejection_reason(
    orders: DataFrame, rules: Sequence[Rule], clock: Clock
) -> DataFrame:
    """Add ``rejection_reason`` from the first violated rule, or null for a valid row."""
    return orders.withColumn("rejection_reason", first_rejection_reason(rules, clock))


def with_rejection_reason_at_batch_time(
    versions: DataFrame, rules: Sequence[Rule] = CORE_RULES
) -> DataFrame:
    """Validate each order version as of the time of the micro-batch that produced it."""
    return with_rejection_reason(versions, rules, col("batch_time"))


def split_valid_and_rejected(tagged_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into valid rows and rejected rows with their reason. Every row is in exactly one output."""
    is_rejected = isnotnull("rejection_reason")
    return tagged_df.where(~is_rejected).drop("rejection_reason"), tagged_df.where(
        is_rejected
    )


def preview_sort_order() -> list[Column]:
    """Return a most-recent-first sort order, with tie-breakers that make previews deterministic."""
    return [
        desc_nulls_last("created_at"),
        *map(asc_nulls_last, ("order_id", "shop_id", "rejection_reason")),
    ]
