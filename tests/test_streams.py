"""Tests for the state and output of the landing, monitoring and ledger streams after each micro-batch."""

from __future__ import annotations

from dataclasses import replace
from decimal import Decimal

import pytest

from sluicebox.functions.times import HOUR, MINUTE
from sluicebox.operators.joins import HotKeys
from sluicebox.schemas import INVENTORY, MESSAGES, ORDER_ITEMS, ORDERS, PAYMENTS
from sluicebox.sources.tables import read_table, read_output_or_empty
from sluicebox.streaming.ingest.landing import (
    deduplicate_changes,
    rate_limited_ingest,
    route_topics,
)
from sluicebox.streaming.ingest.replication import open_replica, replicate
from sluicebox.streaming.ledgers.balances import PaymentLedger, StockLedger
from sluicebox.streaming.ledgers.matching import PAYMENT_OUTCOMES, match_payments
from sluicebox.streaming.monitors.alerts import (
    open_regression_alerts,
    monitor_status_regressions,
)
from sluicebox.streaming.monitors.sessions import (
    read_incidents,
    open_session_table,
    track_sessions,
)
from sluicebox.streaming.running import parquet_append_stream
from tests.building import (
    at,
    make_change_message,
    delete_last_commit,
    make_df,
    write_tables,
)
from tests.comparing import assert_tables_equal, run_query, collect_tuples


def test_ingest_archives_each_record_once_in_rate_limited_batches(
    spark, data_dir, tmp_path
):
    report_df = rate_limited_ingest(spark, data_dir, cap=3000, output=str(tmp_path))
    expected_sql = """
        SELECT topic, msg_partition, count(*) AS messages, count(*) - count(msg_value) AS tombstones,
            coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
            min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
        FROM cdc_messages
        GROUP BY ALL
    """
    assert_tables_equal(
        report_df.drop("largest_batch"), run_query(data_dir, expected_sql)
    )

    archive_df = read_output_or_empty(
        spark, f"{tmp_path}/raw_archive/archive", f"{MESSAGES.schema}, batch_id bigint"
    )
    assert_tables_equal(
        archive_df.drop("batch_id"), read_table(spark, data_dir, MESSAGES)
    )
    max_batch_size = max(
        collect_tuples(archive_df.groupBy("batch_id").count(), "count"), default=(0,)
    )
    assert max_batch_size <= (3000,) and set(
        collect_tuples(report_df, "largest_batch")
    ) <= {max_batch_size}


def test_routing_filters_by_topic_prefix_and_table_allowlist(spark, tmp_path):
    messages = [
        make_change_message(
            replace(PAYMENTS, topic_prefix="eu."), "c", 1, payment_id=1
        ),
        make_change_message(replace(ORDERS, topic_prefix="eu."), "c", 2, order_id=1),
        make_change_message(PAYMENTS, "c", 3, payment_id=2),
    ]
    routed_df = route_topics(
        spark,
        write_tables(tmp_path, cdc_messages=messages),
        tables=[PAYMENTS],
        topic_prefix="eu.",
    )
    assert collect_tuples(routed_df) == [("payments", "c", 1, 1, 1, 1, 5)]


def test_changes_are_deduplicated_only_within_watermark(
    spark, archive, checkpoint, tmp_path
):
    for arrival_time, lsns in {
        "10:00": [1, 1, 2],
        "10:30": [1],
        "12:00": [3],
        "12:01": [1],
    }.items():
        archive.deliver(
            *(
                make_change_message(ORDERS, "u", lsn, at(arrival_time), order_id=1)
                for lsn in lsns
            )
        )
        parquet_append_stream(
            deduplicate_changes(archive.stream(spark), remember=HOUR),
            f"{tmp_path}/out",
            checkpoint,
        ).drain()
    emitted_rows = collect_tuples(
        spark.read.parquet(f"{tmp_path}/out"), "msg_timestamp", "lsn"
    )
    assert emitted_rows == [
        (at("10:00"), 1),
        (at("10:00"), 2),
        (at("12:00"), 3),
        (at("12:01"), 1),
    ]


def test_replica_ignores_stale_changes(spark, archive, checkpoint, tmp_path):
    snapshot_df = make_df(
        spark,
        PAYMENTS,
        [{"payment_id": payment_id, "status": "PENDING"} for payment_id in (1, 2, 3)],
    )
    archive.deliver(
        make_change_message(PAYMENTS, "u", 20, payment_id=1, status="SUCCESS"),
        make_change_message(PAYMENTS, "d", 21, payment_id=2),
    )
    archive.deliver(
        *(
            make_change_message(
                PAYMENTS, "u", 10 + payment_id, payment_id=payment_id, status="FAILED"
            )
            for payment_id in (1, 2, 4)
        )
    )
    for _ in range(2):
        replica = open_replica(snapshot_df, PAYMENTS, f"{tmp_path}/replica")
        replicate(archive.stream(spark), PAYMENTS, replica, checkpoint).drain()
        rows = collect_tuples(replica.read(), "payment_id", "status", "lsn")
        assert rows == [(1, "SUCCESS", 20), (3, "PENDING", None), (4, "FAILED", 14)]
        delete_last_commit(checkpoint)


def test_regression_alerts_are_raised_updated_and_cleared(
    spark, archive, checkpoint, tmp_path
):
    alerts = open_regression_alerts(spark, f"{tmp_path}/alerts")

    def process_batch(*changes):
        archive.deliver(
            *(
                make_change_message(ORDERS, op, lsn, order_id=order_id, status=status)
                for order_id, op, lsn, status in changes
            )
        )
        monitor_status_regressions(archive.stream(spark), alerts, checkpoint).drain()
        return collect_tuples(alerts.read(), "order_id", "status")

    assert (
        process_batch(
            (1, "u", 10, "DELIVERED"),
            (2, "u", 11, "DELIVERED"),
            (3, "u", 12, "DELIVERED"),
        )
        == []
    )
    stale_change = (3, "u", 5, "SHIPPED")
    assert process_batch(
        (1, "u", 20, "SHIPPED"), (2, "u", 21, "SHIPPED"), stale_change
    ) == [(1, "SHIPPED"), (2, "SHIPPED")]
    assert process_batch((1, "u", 30, "PENDING"), (2, "d", 31, "SHIPPED")) == [
        (1, "PENDING")
    ]
    assert process_batch((1, "u", 40, "DELIVERED")) == []


def test_late_submission_merges_two_incidents(spark, archive, checkpoint, tmp_path):
    sessions = open_session_table(spark, f"{tmp_path}/sessions")

    def process_batch(*seconds):
        orders = (
            {"order_id": second, "customer_id": 9, "created_at": at(f"11:00:0{second}")}
            for second in seconds
        )
        archive.deliver(
            *(make_change_message(ORDERS, "c", 1, **order) for order in orders)
        )
        track_sessions(
            archive.stream(spark), sessions, checkpoint, lateness=None
        ).drain()
        return [
            (start.second, end.second, count)
            for _, start, end, count, _ in collect_tuples(read_incidents(sessions))
        ]

    assert process_batch(1, 2, 4, 5, 5, 8) == [(1, 2, 2), (4, 5, 2)]
    assert process_batch(3, 2) == [(1, 5, 5)]
    delete_last_commit(checkpoint)
    assert process_batch(0, 9) == [(0, 5, 6), (8, 9, 2)]


def test_submission_batch_is_deduplicated_once(
    spark, archive, checkpoint, tmp_path, as_if_large
):
    sessions = open_session_table(spark, f"{tmp_path}/sessions")
    orders = (
        {"order_id": second, "customer_id": 9, "created_at": at(f"11:00:{second}")}
        for second in range(10, 50)
    )
    archive.deliver(*(make_change_message(ORDERS, "c", 1, **order) for order in orders))
    progress = (
        track_sessions(archive.stream(spark), sessions, checkpoint, lateness=None)
        .drain()
        .lastProgress
    )
    assert [operator.numRowsUpdated for operator in progress.stateOperators] == [40, 40]
    assert collect_tuples(read_incidents(sessions), "submissions", "min_order_id") == [
        (40, 10)
    ]


def test_stock_ledger_tracks_reassigned_and_deleted_items_across_retry(
    spark, archive, checkpoint, tmp_path
):
    inventory_df = make_df(
        spark,
        INVENTORY,
        [{"product_id": product_id, "stock_quantity": 10} for product_id in (1, 2)],
    )
    items_df = make_df(
        spark, ORDER_ITEMS, [{"order_item_id": 1, "product_id": 1, "quantity": 4}]
    )

    def process_change(op, lsn, line, product, quantity):
        archive.deliver(
            make_change_message(
                ORDER_ITEMS,
                op,
                lsn,
                order_item_id=line,
                product_id=product,
                quantity=quantity,
            )
        )
        ledger = StockLedger.open(f"{tmp_path}/book", inventory_df, items_df)
        ledger.follow(archive.stream(spark), checkpoint).drain()
        return dict(collect_tuples(ledger.balances.read(), "product_id", "balance"))

    assert process_change("c", 1, line=2, product=1, quantity=50) == {1: -44, 2: 10}
    assert process_change("u", 2, line=1, product=2, quantity=3) == {1: -40, 2: 7}
    delete_last_commit(checkpoint)
    assert process_change("u", 3, line=2, product=1, quantity=-(2**31)) == {
        1: 10 + 2**31,
        2: 7,
    }
    assert process_change("d", 4, line=2, product=1, quantity=50) == {1: 10, 2: 7}


def test_payment_ledger_tracks_items_payments_refunds_and_deletes(
    spark, archive, checkpoint, tmp_path
):
    ledger = PaymentLedger.open(spark, f"{tmp_path}/book")

    def process_batch(*messages):
        archive.deliver(*messages)
        ledger.follow(archive.stream(spark), checkpoint).drain()
        return collect_tuples(
            ledger.verdicts(), "total_price", "paid_amount", "verdict"
        )

    payment = {"payment_id": 1, "order_id": 1, "amount": Decimal(20)}
    item_message = make_change_message(
        ORDER_ITEMS,
        "c",
        3,
        order_item_id=1,
        order_id=1,
        quantity=2,
        unit_price=Decimal(10),
    )
    assert (
        process_batch(
            make_change_message(PAYMENTS, "c", 2, status="SUCCESS", **payment)
        )
        == []
    )
    assert process_batch(
        make_change_message(ORDERS, "c", 1, order_id=1), item_message
    ) == [(20, 20, "SETTLED")]
    assert process_batch(
        make_change_message(PAYMENTS, "u", 4, status="REFUNDED", **payment),
        item_message,
    ) == [(20, None, "UNPAID")]
    assert process_batch(make_change_message(ORDERS, "d", 5, order_id=1)) == []


@pytest.mark.parametrize("sides", [[], [ORDERS, PAYMENTS]], ids=["plain", "salted"])
def test_order_is_marked_unpaid_after_grace_period(
    spark, archive, checkpoint, tmp_path, sides
):
    hash_queries = (
        f"SELECT xxhash64('{table.topic}', {order_id}L)"
        for table in sides
        for order_id in (1, 2)
    )
    hot_keys = HotKeys([spark.sql(query).first()[0] for query in hash_queries], ways=16)

    def process_batch(orders, payments):
        archive.deliver(
            *(
                make_change_message(
                    ORDERS, "c", order_id, order_id=order_id, created_at=at(time)
                )
                for order_id, time in orders
            ),
            *(
                make_change_message(
                    PAYMENTS,
                    "c",
                    order_id,
                    payment_id=order_id,
                    order_id=order_id,
                    status="SUCCESS",
                    created_at=at(time),
                )
                for order_id, time in payments
            ),
        )
        match_payments(
            archive.stream(spark), f"{tmp_path}/out", checkpoint, MINUTE, hot=hot_keys
        ).drain()
        return collect_tuples(
            read_output_or_empty(
                spark, f"{tmp_path}/out/outcomes", PAYMENT_OUTCOMES.schema
            ),
            "order_id",
            "outcome",
        )

    on_time_payment = (1, "10:10")
    late_payment = (2, "10:10:00.000001")
    assert process_batch(
        [(1, "10:00"), (2, "10:00")], [on_time_payment, on_time_payment, late_payment]
    ) == [(1, "PAID")]
    assert process_batch([(3, "10:30")], [(4, "10:30")]) == [(1, "PAID"), (2, "UNPAID")]
