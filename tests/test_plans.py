"""Tests for the physical plan properties that jobs rely on at scale."""

from __future__ import annotations

import re

import pytest

from sluicebox.defaults import AS_OF
from sluicebox.operators import sequences
from sluicebox.operators.changes import get_latest_changes
from sluicebox.operators.stock import build_stock_requests
from sluicebox.operators.timing import find_burst_seconds
from sluicebox.plans.commerce.enrichment import enrich_orders
from sluicebox.plans.commerce.payments import find_payment_mismatches
from sluicebox.plans.integrity.constraints import orphan_rows
from sluicebox.plans.models.orders import curated_orders, rejected_orders
from sluicebox.schemas import INVENTORY, MESSAGES, ORDER_ITEMS, ORDERS, PAYMENTS, SILVER
from sluicebox.sources.tables import read_table


@pytest.fixture
def table(spark, sample_dir):
    return lambda table_spec: read_table(spark, sample_dir, table_spec)


@pytest.fixture
def plan(capsys):
    def capture_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def steps(plan_text: str, operator_pattern: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator_pattern}\b", plan_text, re.MULTILINE))


def detail(plan_text: str, field_name: str) -> str:
    return re.search(rf"^{field_name}: (.*)$", plan_text, re.MULTILINE)[1]


def test_latest_changes_use_partial_aggregation_before_shuffle(table, plan):
    plan_text = plan(get_latest_changes(table(MESSAGES), ORDERS, ["status"]))
    assert (steps(plan_text, "Exchange"), steps(plan_text, "Window")) == (1, 0)
    assert "partial_max_by" in plan_text


@pytest.mark.parametrize("model", [curated_orders, rejected_orders])
def test_models_push_down_filters_and_do_not_shuffle(table, plan, model):
    plan_text = plan(model(table(SILVER), AS_OF))
    assert all(
        predicate in detail(plan_text, "PushedFilters")
        for predicate in ("shop_id,999", "created_at,2024")
    )
    assert steps(plan_text, "Exchange") == 0


def test_reconciliation_join_reuses_aggregation_partitioning(table, plan, as_if_large):
    assert (
        steps(
            plan(find_payment_mismatches(table(ORDER_ITEMS), table(PAYMENTS))),
            "Exchange",
        )
        == 2
    )


def test_burst_baseline_uses_no_join_or_window(table, plan):
    assert (
        steps(
            plan(find_burst_seconds(table(ORDERS))),
            r"(\w*Join|CartesianProduct|Window)",
        )
        == 0
    )


def test_parent_table_above_threshold_is_not_broadcast(
    spark, sample_dir, plan, as_if_large
):
    assert steps(plan(orphan_rows(spark, sample_dir)), "BroadcastExchange") == 0


def test_stock_requests_broadcast_inventory_but_not_orders(table, plan, monkeypatch):
    monkeypatch.setattr(sequences, "staged", lambda df: df)
    plan_text = plan(
        build_stock_requests(table(INVENTORY), table(ORDER_ITEMS), table(ORDERS)).rows
    )
    assert (
        steps(plan_text, "BroadcastExchange"),
        steps(plan_text, "SortMergeJoin"),
    ) == (1, 1)


def test_per_order_aggregates_are_not_broadcast(spark, sample_dir, capsys):
    enriched_df = enrich_orders(spark, sample_dir)
    enriched_df.collect()
    enriched_df.explain()
    final_plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    assert re.findall(r"(\w+Join) \[order_id#", final_plan) == ["SortMergeJoin"] * 3
