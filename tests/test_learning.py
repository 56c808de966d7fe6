"""Evaluate trained models and suggested data quality checks on holdout data."""

from __future__ import annotations

import random
from datetime import timedelta
from decimal import Decimal

import numpy as np
import pandas as pd

from sluicebox.plans.anomalies.unpaid_risk import (
    build_order_factors,
    unpaid_risk_model,
    with_risk_score,
)
from sluicebox.plans.models.profiling import suggest_checks
from sluicebox.schemas import ORDER_ITEMS, ORDERS
from sluicebox.sources.tables import read_tables
from tests.building import at, large_input_settings, write_tables
from tests.comparing import collect_arrow, run_query, collect_dicts, collect_tuples
from tests.running import parametrize_jobs

LABELLED_ORDERS_SQL = """
    SELECT order_id, created_at >= DATE '2024-01-01' AS held_out, coalesce(sum(quantity), 0)::BIGINT AS units,
        NOT EXISTS (FROM payments p WHERE p.order_id = o.order_id AND p.status = 'SUCCESS') AS unpaid
    FROM shop_orders o LEFT JOIN order_items USING (order_id)
    WHERE created_at IS NOT NULL
    GROUP BY order_id, created_at
    ORDER BY order_id
"""


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def log_loss(probabilities: pd.Series | float, labels: pd.Series) -> float:
    return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()


@parametrize_jobs(unpaid_risk_model)
def test_every_holdout_order_has_label_and_probability(result, data_dir):
    predictions = collect_tuples(result)
    holdout = run_query(
        data_dir, f"SELECT order_id, unpaid FROM ({LABELLED_ORDERS_SQL}) WHERE held_out"
    )
    assert [
        (order_id, unpaid) for order_id, unpaid, _ in predictions
    ] == collect_tuples(holdout)
    assert all(0 < risk < 1 for *_, risk in predictions)


def test_risk_model_outperforms_order_size_and_base_rate_baselines(spark, sample_dir):
    orders = run_query(sample_dir, LABELLED_ORDERS_SQL).to_pandas()
    holdout = orders.merge(
        collect_arrow(unpaid_risk_model(spark, sample_dir)).to_pandas()
    )
    assert area_under_roc(holdout.risk, holdout.unpaid) > area_under_roc(
        holdout.units, holdout.unpaid
    )
    assert log_loss(holdout.risk, holdout.unpaid) < log_loss(
        orders[~orders.held_out].unpaid.mean(), holdout.unpaid
    )


def test_risk_scores_are_reproducible_across_partitioning_and_model_reload(
    spark, sample_dir, tmp_path
):
    expected = collect_tuples(
        unpaid_risk_model(spark, sample_dir, output=str(tmp_path)), "order_id", "risk"
    )
    with large_input_settings(spark):
        assert (
            collect_tuples(unpaid_risk_model(spark, sample_dir), "order_id", "risk")
            == expected
        )
    features_df = build_order_factors(
        *read_tables(spark, sample_dir, ORDERS, ORDER_ITEMS)
    )
    rescored_df = with_risk_score(features_df, f"{tmp_path}/unpaid_risk_model")
    assert set(expected) <= set(collect_tuples(rescored_df, "order_id", "risk"))


def test_risk_model_learns_signal_without_overfitting_or_label_leakage(spark, tmp_path):
    rng = random.Random(5)
    orders = [
        {
            "order_id": order_id,
            "shop_id": order_id % 2,
            "customer_id": rng.randrange(300),
            "created_at": at("05:00") - timedelta(days=order_id < 2000),
        }
        for order_id in range(2200)
    ]
    paid_order_ids = [
        order_id for order_id in range(2000) if rng.random() > (0.1, 0.6)[order_id % 2]
    ]
    payments = [
        {"payment_id": order_id, "order_id": order_id, "status": "SUCCESS"}
        for order_id in paid_order_ids
    ]
    scored_df = unpaid_risk_model(
        spark, write_tables(tmp_path, shop_orders=orders, payments=payments)
    )
    assert all(
        abs(risk - (0.1, 0.6)[order_id % 2]) < 0.1
        for order_id, risk in collect_tuples(scored_df, "order_id", "risk")
    )


def test_suggested_check_counts_match_sql(spark, data_dir):
    for check in collect_dicts(suggest_checks(spark, data_dir, tolerance=0.1)):
        query = f"""
            SELECT count(passes) FILTER (early) AS a, count(*) FILTER (early AND NOT passes) AS b,
                count(passes) FILTER (NOT early) AS c, count(*) FILTER (NOT early AND NOT passes) AS d
            FROM (
                SELECT {check["condition"]} AS passes,
                    2 * batch_id <= min(batch_id) OVER () + max(batch_id) OVER () AS early
                FROM orders_cleansed
            )
        """
        reported_counts = (
            check["training_rows"],
            check["training_failures"],
            check["later_rows"],
            check["later_failures"],
        )
        assert collect_tuples(run_query(data_dir, query)) == [reported_counts]
        assert check["training_failures"] <= 0.1 * check["training_rows"]


def test_suggested_checks_detect_degradation_in_holdout_batches(spark, tmp_path):
    def make_order_version(order_id: int) -> dict:
        batch_id = order_id // 100
        is_invalid = batch_id >= 5 and order_id % 4 == 0
        return {
            "order_id": order_id,
            "cust_id": None if order_id % 2 else 1,
            "shop_id": 999 if is_invalid else order_id % 3,
            "total_price": Decimal(20),
            "paid_amount": Decimal(35 if is_invalid else 10),
            "stock_quantity": None if order_id % 100 == 1 else 5,
            "batch_id": batch_id,
            "batch_time": at("12:00"),
        }

    report_df = suggest_checks(
        spark,
        write_tables(
            tmp_path,
            orders_cleansed=[make_order_version(order_id) for order_id in range(1000)],
        ),
    )
    verdicts = dict(collect_tuples(report_df, "condition", "verdict"))
    assert "cust_id IS NOT NULL" not in verdicts
    assert verdicts["order_id IS NOT NULL"] == "HOLDS"
    assert verdicts["stock_quantity IS NOT NULL"] == "STABLE"
    assert {
        condition for condition, verdict in verdicts.items() if verdict == "DEGRADED"
    } == {
        "shop_id IN (0, 1, 2)",
        "paid_amount BETWEEN 10.00 AND 10.00",
        "paid_amount <= total_price",
    }
