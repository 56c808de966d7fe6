"""Compare iterative jobs against brute-force reference implementations."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from sluicebox.plans.anomalies.demand import find_outlier_hours, product_demand_spikes
from sluicebox.plans.anomalies.outliers import order_anomaly_scores
from sluicebox.plans.commerce.inventory import allocate_stock_without_overselling
from sluicebox.plans.integrity.identities import customer_identity_clusters
from tests.brute_force import allocated, find_connected_components, find_demand_spikes
from tests.comparing import run_query, collect_dicts, collect_tuples
from tests.running import parametrize_jobs


@parametrize_jobs(allocate_stock_without_overselling)
def test_stock_allocation(result, data_dir):
    requests = run_query(
        data_dir,
        """
        SELECT product_id, order_id, coalesce(sum(quantity), 0)::BIGINT, stock_quantity
        FROM order_items JOIN shop_orders USING (order_id) JOIN inventory USING (product_id)
        WHERE stock_quantity IS NOT NULL
        GROUP BY product_id, order_id, stock_quantity, created_at
        ORDER BY created_at NULLS LAST, order_id
        """,
    )
    expected = allocated(row.values() for row in collect_dicts(requests))
    assert collect_tuples(result) == sorted(expected)


@parametrize_jobs(customer_identity_clusters)
def test_identity_clusters(result, data_dir):
    customers = run_query(
        data_dir, "FROM customers UNION ALL BY NAME FROM legacy_customers"
    )
    first_id_by_email, edges = {}, []
    for customer_id, email in collect_tuples(customers, "customer_id", "email"):
        normalized_email = (email or "").strip(" ").encode().lower()
        edges.append(
            (
                customer_id,
                (
                    first_id_by_email.setdefault(normalized_email, customer_id)
                    if b"@" in normalized_email
                    else customer_id
                ),
            )
        )
    expected = [
        (customer_id, members[0], len(members))
        for members in find_connected_components(edges)
        for customer_id in members
    ]
    assert collect_tuples(result) == sorted(expected)


@parametrize_jobs(product_demand_spikes)
def test_demand_spikes(result, data_dir):
    sales = run_query(
        data_dir,
        """
        SELECT product_id, date_trunc('hour', created_at), sum(quantity)::BIGINT
        FROM order_items JOIN shop_orders USING (order_id)
        WHERE product_id IS NOT NULL AND quantity > 0 AND created_at IS NOT NULL
        GROUP BY ALL
        """,
    )
    sales_by_product = defaultdict(dict)
    for product, hour, units in collect_tuples(sales):
        sales_by_product[product][hour] = units
    expected = [
        (product, *spike)
        for product, hourly_units in sales_by_product.items()
        for spike in find_demand_spikes(hourly_units)
    ]
    assert collect_tuples(result) == sorted(expected)


def test_sigma_clipping_finds_masked_spikes_and_uses_exact_threshold(spark):
    sales_by_product = {
        "ladder": [1] * 40 + [10**power for power in range(1, 13)] + [100],
        "exactly three deviations": [1] * 9 + [500],
        "just beyond": [1] * 10 + [500],
        "flat": [5] * 30,
    }
    hourly_sales = [
        (product, hour, units)
        for product, sales in sales_by_product.items()
        for hour, units in enumerate(sales)
    ]
    actual = collect_tuples(
        find_outlier_hours(
            spark.createDataFrame(
                hourly_sales, "product_id string, hour_start int, units bigint"
            ),
            3,
        )
    )
    expected = [
        (name, *spike)
        for name, sales in sales_by_product.items()
        for spike in find_demand_spikes(dict(enumerate(sales)))
    ]
    assert actual == sorted(expected)
    assert {product for product, *_ in actual} == {"ladder", "just beyond"}


@parametrize_jobs(order_anomaly_scores)
def test_anomaly_scores(result, data_dir):
    order_metrics = run_query(
        data_dir,
        """
        SELECT o.order_id, count(order_item_id), greatest(sum(quantity), 0), greatest(sum(quantity * price), 0),
            (SELECT greatest(sum(amount), 0) FROM payments p WHERE p.order_id = o.order_id AND p.status = 'SUCCESS')
        FROM shop_orders o LEFT JOIN order_items USING (order_id)
        GROUP BY o.order_id
        """,
    )
    rows, expected = collect_tuples(order_metrics), []
    if rows:
        features = np.log1p(np.array(rows, dtype=float)[:, 1:])
        precision = np.linalg.inv(np.cov(features.T, bias=True) + 0.001 * np.eye(4))
        scores = [
            centered @ precision @ centered
            for centered in features - features.mean(axis=0)
        ]
        expected = [
            (row[0], pytest.approx(score, rel=1e-9), score > 18.47)
            for row, score in zip(rows, scores)
        ]
    assert collect_tuples(result) == expected
