"""Boundary-value tests for order validation rules, models and data quality checks."""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal
from typing import NamedTuple

import pytest
from pyspark.sql.functions import col

from sluicebox.defaults import AS_OF
from sluicebox.operators.checks import (
    check_accepted_values,
    check_not_null,
    check_unique,
)
from sluicebox.operators.rules import (
    CORE_RULES,
    EXTENDED_RULES,
    Rule,
    split_valid_and_rejected,
    with_rejection_reason,
)
from sluicebox.plans.models.assertions import CURATED_ORDER_CHECKS
from sluicebox.plans.models.orders import curated_orders, rejected_orders
from sluicebox.schemas import SILVER
from sluicebox.sinks.failures import run_checks, store_failures
from tests.building import at, make_df
from tests.comparing import collect_tuples


class RuleCase(NamedTuple):
    shop: int | None
    age_seconds: int
    total: str | None
    paid: str | None
    stock: int | None
    core: str | None
    extended: str | None
    curated: bool


CASES = {
    1: RuleCase(7, 0, "20", "20", 0, None, None, True),
    2: RuleCase(999, 60, "20", "20", 5, "INVALID_SHOP_ID", "SWAPPED_SHOP", False),
    3: RuleCase(7, 600, "20", "20", 5, None, None, True),
    4: RuleCase(7, 601, "20", "20", 5, None, "LATE_ARRIVAL", True),
    5: RuleCase(7, 3600, "20", "20", 5, None, "LATE_ARRIVAL", True),
    6: RuleCase(7, 3601, "20", "20", 5, "LATE_ARRIVAL", "LATE_ARRIVAL", False),
    7: RuleCase(999, 3601, "20", "20", 5, "INVALID_SHOP_ID", "LATE_ARRIVAL", False),
    8: RuleCase(7, 60, "500", None, -50, None, "ZOMBIE_ORDER", True),
    9: RuleCase(7, 60, "20", "1", -1, None, "OVERSELLING", True),
    10: RuleCase(7, 60, "20", "1", 5, None, "PRICE_HIJACK", True),
    11: RuleCase(7, 300, "20", "19.99", 5, None, "PRICE_HIJACK", True),
    12: RuleCase(None, 60, "20", "20", 5, None, None, False),
    13: RuleCase(7, -1, "20", "20", 5, None, None, False),
    14: RuleCase(51, 60, "20", "25", 5, None, None, True),
    15: RuleCase(7, 60, None, None, None, None, "ZOMBIE_ORDER", True),
}


@pytest.fixture(scope="module")
def orders(spark):
    rows = [
        {
            "order_id": order_id,
            "shop_id": case.shop,
            "created_at": at("12:00") - timedelta(seconds=case.age_seconds),
            "total_price": case.total and Decimal(case.total),
            "paid_amount": case.paid and Decimal(case.paid),
            "stock_quantity": case.stock,
        }
        for order_id, case in CASES.items()
    ]
    return make_df(spark, SILVER, rows)


def reasons(tagged_df):
    return dict(collect_tuples(tagged_df, "order_id", "rejection_reason"))


def test_core_rules(orders):
    assert reasons(with_rejection_reason(orders, CORE_RULES, AS_OF)) == {
        order_id: case.core for order_id, case in CASES.items()
    }


def test_extended_rules(orders):
    assert reasons(with_rejection_reason(orders, EXTENDED_RULES, AS_OF)) == {
        order_id: case.extended for order_id, case in CASES.items()
    }


def test_rules_use_current_time_when_as_of_is_none(orders):
    assert set(reasons(with_rejection_reason(orders, CORE_RULES, None)).values()) == {
        "INVALID_SHOP_ID",
        "LATE_ARRIVAL",
    }


def test_custom_rule_can_be_appended_to_core_rules(orders):
    overpaid_rule = Rule("OVERPAID", lambda _: col("paid_amount") > col("total_price"))
    assert (
        reasons(with_rejection_reason(orders, [*CORE_RULES, overpaid_rule], AS_OF))[14]
        == "OVERPAID"
    )


def test_duplicate_rejection_reasons_raise_error(orders):
    with pytest.raises(ValueError, match="different reasons"):
        with_rejection_reason(orders, [*CORE_RULES, *CORE_RULES], AS_OF)


def test_split_assigns_each_row_to_exactly_one_output(orders):
    valid_df, rejected_df = split_valid_and_rejected(
        with_rejection_reason(orders, EXTENDED_RULES, AS_OF)
    )
    assert sorted(
        collect_tuples(valid_df, "order_id") + collect_tuples(rejected_df, "order_id")
    ) == collect_tuples(orders, "order_id")


def test_curated_model(orders):
    expected = [(order_id,) for order_id, case in CASES.items() if case.curated]
    assert collect_tuples(curated_orders(orders, AS_OF), "order_id") == expected


def test_rejected_model_includes_unclassified_rows_only_when_exhaustive(orders):
    rejected = {order_id: case.core for order_id, case in CASES.items() if case.core}
    assert reasons(rejected_orders(orders, AS_OF)) == rejected
    unclassified = {12: "OTHER_ERROR", 13: "OTHER_ERROR"}
    assert (
        reasons(rejected_orders(orders, AS_OF, exhaustive=True))
        == rejected | unclassified
    )


def test_checks_detect_violations_in_curated_model(orders, tmp_path):
    failed_rows_df, failed_values_df = store_failures(
        curated_orders(orders, AS_OF), CURATED_ORDER_CHECKS, str(tmp_path), AS_OF
    )
    expected = {
        "no_late_arrival": [3, 4, 5],
        "no_overselling": [8, 9],
        "no_price_hijack": [9, 10],
    }
    assert collect_tuples(failed_rows_df, "check_name", "order_id") == [
        (name, order_id) for name, ids in expected.items() for order_id in ids
    ]
    assert collect_tuples(failed_values_df) == [("accepted_shop_id", "51", 1)]


def test_passing_check_clears_previous_failures(spark, tmp_path):
    checks = [
        check_unique("code"),
        check_not_null("code"),
        check_accepted_values("code", ["a", "b"]),
    ]
    invalid_df = spark.createDataFrame(
        [("a",), ("a",), (None,), (None,), ("z",)], "code string"
    )
    report_df = run_checks(invalid_df, checks, str(tmp_path))
    assert collect_tuples(report_df) == [
        ("accepted_code", 1, False),
        ("not_null_code", 2, False),
        ("unique_code", 1, False),
    ]

    report_df = run_checks(invalid_df.where("code = 'a'"), checks, str(tmp_path))
    assert collect_tuples(report_df) == [
        ("accepted_code", 0, True),
        ("not_null_code", 0, True),
        ("unique_code", 1, False),
    ]
    assert [
        partition_dir.name for partition_dir in tmp_path.glob("*/check_name=*")
    ] == ["check_name=unique_code"]


@pytest.mark.parametrize(
    "check",
    [check_unique("order_id"), check_not_null("order_id")],
    ids=lambda check: check.name,
)
def test_each_check_type_runs_independently(orders, tmp_path, check):
    assert collect_tuples(run_checks(orders, [check], str(tmp_path))) == [
        (check.name, 0, True)
    ]
