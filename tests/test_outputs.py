"""Tests for the output files that jobs write in addition to the DataFrames they return."""

from __future__ import annotations

from datetime import timedelta

from sluicebox.operators.envelopes import decode_after_images
from sluicebox.plans.changelog.state import apply_order_changes
from sluicebox.plans.integrity.cascade import cascade_quarantine
from sluicebox.plans.integrity.migration import migrate_legacy_customers
from sluicebox.plans.layers.quarantine import replay_quarantine
from sluicebox.plans.layers.writing import compact_silver
from sluicebox.plans.messages.delivery import compact_change_topics
from sluicebox.schemas import ORDERS
from tests.building import at, write_tables
from tests.comparing import assert_tables_equal, collect_tuples


def test_cascade_splits_each_table_into_remaining_and_quarantined_rows(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "tables",
        products=[{"product_id": 1, "category_id": 404}, {"product_id": 2}],
        inventory=[{"product_id": 1}, {"product_id": 2}],
        shop_orders=[{"order_id": 1}, {"order_id": 2}],
        order_items=[
            {"order_item_id": 1, "order_id": 1, "product_id": 1},
            {"order_item_id": 2, "order_id": 1, "product_id": 2},
            {"order_item_id": 3, "order_id": 2, "product_id": 2},
        ],
        payments=[
            {"payment_id": payment, "order_id": order}
            for payment, order in [(1, 1), (2, 2), (3, 404)]
        ],
    )
    cascade_quarantine(spark, data_dir, output=f"{tmp_path}/out")

    def read_quarantine_rounds(table_name):
        df = spark.read.parquet(f"{tmp_path}/out/intact_export/{table_name}")
        assert df.where("(layer = 'remaining') <> (round_no IS NULL)").isEmpty()
        return dict(collect_tuples(df, df.columns[0], "round_no"))

    assert read_quarantine_rounds("products") == {1: 0, 2: None}
    assert read_quarantine_rounds("inventory") == {1: 1, 2: None}
    assert read_quarantine_rounds("order_items") == {1: 1, 2: 3, 3: None}
    assert read_quarantine_rounds("shop_orders") == {1: 2, 2: None}
    assert read_quarantine_rounds("payments") == {1: 3, 2: None, 3: 0}


def test_legacy_customers_are_inserted_or_quarantined(spark, tmp_path):
    # These customer names are synthetic test data.
    names = {1: "Someone Else", 2: "  Ana  de la Cruz ", 3: "x" * 51}
    data_dir = write_tables(
        tmp_path / "tables",
        customers=[{"customer_id": 1, "first_name": "Mo"}],
        legacy_customers=[
            {"customer_id": customer_id, "name": name, "email": ""}
            for customer_id, name in names.items()
        ],
    )
    migrate_legacy_customers(spark, data_dir, output=f"{tmp_path}/out")
    customers_df = spark.read.parquet(f"{tmp_path}/out/migrated_customers/customers")
    assert collect_tuples(customers_df) == [
        (1, "Mo", None, None),
        (2, "Ana", "de la Cruz", ""),
    ]
    quarantined_df = spark.read.parquet(f"{tmp_path}/out/migrated_customers/quarantine")
    assert collect_tuples(quarantined_df, "customer_id", "first_name") == [
        (3, "x" * 51)
    ]


def test_quarantine_replay_emits_released_orders_once(spark, tmp_path):
    history = [
        (1, 7, "10:30"),
        (1, 999, "10:30"),
        (2, 999, "10:30"),
        (3, 7, "08:00"),
        (4, 7, "11:30"),
    ]
    versions = [
        {
            "order_id": order,
            "shop_id": shop,
            "created_at": at(created),
            "batch_id": batch,
            "batch_time": at("10:40"),
        }
        for batch, (order, shop, created) in enumerate(history)
    ]
    data_dir = write_tables(
        tmp_path / "tables", orders_cleansed=versions, shops=[{"shop_id": 7}]
    )
    for _ in range(2):
        replay_quarantine(spark, data_dir, output=f"{tmp_path}/out")

    columns = ["order_id", "shop_id", "created_at"]
    released_df = spark.read.parquet(
        f"{tmp_path}/out/quarantine_replay/released"
    ).select("topic", "msg_value")
    assert collect_tuples(
        decode_after_images(released_df, ORDERS, columns), *columns
    ) == [(1, 7, at("10:30"))]
    quarantined_df = spark.read.parquet(f"{tmp_path}/out/quarantine_replay/quarantine")
    assert collect_tuples(quarantined_df, "order_id", "outcome") == [
        (2, "NO_VALID_SHOP"),
        (3, "STILL_LATE"),
    ]


def test_topic_compaction_preserves_current_order_state(spark, hostile_dir, tmp_path):
    compact_change_topics(spark, hostile_dir, output=str(tmp_path))
    (tmp_path / "compacted_topics").rename(tmp_path / "cdc_messages.parquet")
    assert_tables_equal(
        apply_order_changes(spark, str(tmp_path)),
        apply_order_changes(spark, hostile_dir),
    )


def test_compacted_silver_is_partitioned_by_utc_date(spark, as_if_large, tmp_path):
    timestamps = [
        at("00:00") - timedelta(microseconds=1),
        at("00:00"),
        at("23:59"),
        None,
    ]
    versions = [
        {"order_id": order_id, "created_at": ts, "batch_id": 0}
        for order_id, ts in enumerate(timestamps)
    ]
    compacted_df = compact_silver(
        spark,
        write_tables(tmp_path, orders_cleansed=versions),
        output=f"{tmp_path}/out",
    )
    stored_df = spark.read.parquet(f"{tmp_path}/out/compacted_silver").selectExpr(
        "order_id", "string(created_on)"
    )
    assert collect_tuples(stored_df) == list(
        enumerate(["2023-12-31", "2024-01-01", "2024-01-01", None])
    )
    assert len(compacted_df.inputFiles()) == 3


def test_overwrite_preserves_other_files_in_output_directory(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        orders_cleansed=[{"order_id": 1, "batch_id": 0, "batch_time": at("10:00")}],
    )
    original_contents = {
        file: file.read_bytes() for file in tmp_path.rglob("*") if file.is_file()
    }
    compact_silver(spark, data_dir, output=data_dir)
    assert {file: file.read_bytes() for file in original_contents} == original_contents
