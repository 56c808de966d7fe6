"""A run into the same output reads the messages that were stored since the last one, and no others."""

from __future__ import annotations

import shutil
from collections.abc import Callable
from concurrent.futures import Future
from decimal import Decimal
from pathlib import Path

import pytest

from sluicebox.schemas import DELIVERIES, ORDER_ITEMS, ORDERS, PAYMENTS
from sluicebox.sources.messages import ArchiveSource, BrokerSource
from sluicebox.streaming.ingest.mirror import (
    Mirror,
    mirror_captured_tables,
    mirror_tables,
)
from sluicebox.streaming.ingest.orphans import (
    WaitingRoom,
    buffer_orphans,
    hold_orphans_stream,
)
from sluicebox.streaming.ingest.replication import replicate_payments_stream
from sluicebox.streaming.ledgers.matching import match_payments_stream
from tests.building import (
    Archive,
    at,
    make_change_message,
    delete_last_commit,
    make_df,
    raw_message,
    write_tables,
)
from tests.comparing import collect_arrow, collect_tuples
from tests.running import run_jobs_concurrently


def order(op: str, lsn: int, order_id: int, arrived: str) -> dict:
    return make_change_message(
        ORDERS,
        op,
        lsn,
        at(arrived),
        order_id=order_id,
        shop_id=1,
        created_at=at("10:55"),
    )


def make_payment_message(lsn: int, order_id: int, arrived: str) -> dict:
    row = {
        "payment_id": order_id,
        "order_id": order_id,
        "status": "SUCCESS",
        "created_at": at("10:56"),
    }
    return make_change_message(PAYMENTS, "c", lsn, at(arrived), **row)


EARLIER_MESSAGES = [
    order("c", 1, 1, "10:56"),
    make_payment_message(2, 1, "10:57"),
    order("c", 3, 2, "11:01"),
    make_payment_message(4, 9, "11:02"),
]
LATER_MESSAGES = [
    order("u", 5, 1, "11:03"),
    order("c", 6, 3, "11:04"),
    make_payment_message(7, 2, "11:05"),
    make_payment_message(4, 9, "11:06"),
]


@pytest.fixture(scope="module")
def resumed(request, spark, tmp_path_factory) -> dict[Callable, Future]:
    root = tmp_path_factory.mktemp("resumed")
    added = Archive(root / "added")
    added.deliver(
        *(
            {**message, "msg_offset": 100 + number}
            for number, message in enumerate(LATER_MESSAGES)
        )
    )

    def run_twice(job: Callable):
        data_dir = write_tables(root / job.__name__, cdc_messages=EARLIER_MESSAGES)
        collect_arrow(job(spark, data_dir, output=f"{data_dir}/output"))
        shutil.copy(
            added.folder / "0.parquet",
            Path(data_dir, "cdc_messages.parquet", "later.parquet"),
        )
        return collect_arrow(job(spark, data_dir, output=f"{data_dir}/output"))

    return run_jobs_concurrently(request, run_twice)


def test_the_mirror_follows_repeats_and_overtaken_changes_through_a_retry(
    spark, archive, checkpoint, tmp_path
):
    export = write_tables(
        tmp_path / "export",
        order_items=[{"order_item_id": n, "price": Decimal(5)} for n in (1, 2)],
    )
    mirror = Mirror.under(f"{tmp_path}/mirror")
    source = ArchiveSource(str(archive.folder))

    def after(*messages):
        archive.deliver(*messages)
        mirror_tables(spark, source, export, mirror, checkpoint, tables=[ORDER_ITEMS])
        return collect_tuples(
            mirror.copy_of(spark, ORDER_ITEMS).read(),
            "order_item_id",
            "price",
            "changes",
            "redeliveries",
        )

    old_schema = make_change_message(
        ORDER_ITEMS, "c", 30, order_item_id=3, unit_price="7"
    )
    null_price = make_change_message(
        ORDER_ITEMS, "c", 40, order_item_id=4, price=None, unit_price="7"
    )
    # The message that is cut off is made up for the test.
    unusable, tombstone = (
        raw_message(value, ORDER_ITEMS.topic) for value in (b'{"op":', None)
    )
    first = after(
        make_change_message(ORDER_ITEMS, "d", 20, order_item_id=2),
        old_schema,
        null_price,
        unusable,
        tombstone,
    )
    assert first == [(1, 5, 0, 0), (3, 7, 1, 0), (4, None, 1, 0)]

    delete_last_commit(checkpoint)
    overtaken = (
        make_change_message(ORDER_ITEMS, "u", 10 + item, order_item_id=item, price="1")
        for item in (2, 3)
    )
    assert after(
        *overtaken, old_schema, old_schema, make_payment_message(1, 1, "11:00")
    ) == [(1, 5, 0, 0), (3, 7, 2, 2), first[2]]
    assert spark.read.parquet(mirror.archive).count() == 9
    assert collect_tuples(
        spark.read.parquet(mirror.dead_letters), "msg_value", "reason"
    ) == [(b'{"op":', "CORRUPT")]


def test_changes_wait_across_restarts_until_their_order_comes_or_their_time_is_up(
    spark, archive, checkpoint, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        BrokerSource, "read_changes", lambda _, session: archive.stream(session)
    )
    room = WaitingRoom(
        spark, f"{tmp_path}/out", f"{tmp_path}/orphans", f"{tmp_path}/state"
    )

    def delivery(order_id: int | None) -> dict:
        return make_change_message(
            DELIVERIES,
            "c",
            1,
            at("10:00"),
            delivery_id=order_id or 0,
            order_id=order_id,
            address="here",
        )

    def after(*messages):
        archive.deliver(*messages)
        query = buffer_orphans(
            BrokerSource("broker.invalid"),
            make_df(spark, ORDERS, [{"order_id": 1}]),
            room,
            checkpoint,
        )
        try:
            query.processAllAvailable()
        finally:
            query.stop()
        return collect_tuples(
            room.read().where("address = 'here'"), "row_id", "outcome", "released_at"
        )

    passed = [
        (0, "PASSED", at("10:00")),
        (1, "PASSED", at("10:00")),
        (2, "PASSED", at("10:00")),
    ]
    assert (
        after(
            *map(delivery, [None, 1, 2, 3, 4]),
            order("c", 1, 2, "10:00"),
            order("c", 2, 8, "10:10"),
        )
        == passed
    )
    delete_last_commit(checkpoint)
    settled = after(
        delivery(3),
        order("c", 3, 3, "10:10"),
        order("d", 4, 4, "10:10"),
        order("u", 5, 8, "10:10:01"),
    )
    assert settled == [*passed, (3, "RELEASED", at("10:10")), (4, "ORPHAN", None)]
