"""Tests for sources, sinks and the shared workspace."""

from __future__ import annotations

import os
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import isnull, lit

from sluicebox.defaults import AS_OF
from sluicebox.functions.times import MINUTE
from sluicebox.operators.frames import conform_table
from sluicebox.plans.models.refresh import open_curated_table, refresh_curated
from sluicebox.schemas import MESSAGES, ORDER_ITEMS, ORDERS, SILVER
from sluicebox.session import (
    ROCKSDB_STATE_SETTINGS,
    object_store_settings,
    overridden,
    stream_settings,
)
from sluicebox.sinks.keyed_table import KeyedTable
from sluicebox.sinks.tables import materialize
from sluicebox.sources.messages import BrokerSource, from_kafka_records
from sluicebox.sources.tables import read_table
from sluicebox.workspace import (
    ScratchTables,
    load_or_create_json,
    get_checkpoint_root,
    staged,
)
from tests.building import make_change_message, make_df
from tests.comparing import assert_tables_equal, collect_tuples


@pytest.fixture
def table(spark, tmp_path) -> KeyedTable:
    return KeyedTable(
        spark, str(tmp_path), {"key": "bigint", "value": "string"}, ["key"]
    )


def make_key_value_df(spark, *rows):
    return spark.createDataFrame(rows, "key bigint, value string")


@pytest.mark.parametrize("compact_every", [1, 2, 50])
def test_merges_upsert_idempotently_and_earlier_versions_stay_readable(
    spark, table, compact_every
):
    table = replace(table, compact_every=compact_every)
    table.load(make_key_value_df(spark, (1, "a"), (2, "b"), (None, "c")))
    table.load(make_key_value_df(spark, (9, "never loaded")))
    for batch_id, rows in enumerate(
        [[(1, "d"), (2, None)], [(None, "e"), (3, "f")], [(2, "g"), (3, None)]]
    ):
        for _ in range(2):
            table.merge(
                make_key_value_df(spark, *rows), batch_id, delete_when=isnull("value")
            )
    assert collect_tuples(table.read()) == [(None, "e"), (1, "d"), (2, "g")]
    assert collect_tuples(table.read(before=1)) == [(None, "c"), (1, "d")]


def test_small_merges_into_large_table_avoid_full_rewrite_and_scan(
    spark, table, as_if_large
):
    table = replace(table, compact_every=2)
    table.load(
        spark.range(600_000).selectExpr("id * 7919 % 600000 AS key", "'old' AS value")
    )
    for batch_id, row in enumerate(
        [(5, "a"), (6, None), (5, "b"), (500_000, "c"), (7, "d")]
    ):
        table.merge(
            make_key_value_df(spark, row), batch_id, delete_when=isnull("value")
        )
    assert os.listdir(f"{table.path}/snapshots") == ["-1"]

    with overridden(spark, {"spark.sql.adaptive.enabled": "false"}):
        pruned_df = table.read_near(
            make_key_value_df(spark, (4, ""), (7, ""), (500_000, ""))
        )
        actual = sorted(map(tuple, pruned_df.collect()))
    assert actual == [
        (4, "old", False),
        (5, "b", False),
        (6, None, True),
        (7, "d", False),
        (500_000, "c", False),
    ]
    scans = pruned_df._jdf.queryExecution().executedPlan().collectLeaves()
    assert (
        sum(
            scans.apply(i).metrics().apply("numOutputRows").value()
            for i in range(scans.size())
        )
        < 60_000
    )


def test_failed_merge_leaves_table_unchanged_and_can_be_retried(spark, table):
    table.load(make_key_value_df(spark, (1, "a")))
    with pytest.raises(Exception, match="lost"):
        table.merge(
            spark.range(9).selectExpr(
                "id AS key", "if(id < 8, 'b', raise_error('lost')) AS value"
            ),
            0,
        )
    assert collect_tuples(table.read()) == [(1, "a")]
    for _ in range(2):
        table.merge(make_key_value_df(spark, (2, "b")), 0)
    assert collect_tuples(table.read()) == [(1, "a"), (2, "b")]


def test_incremental_refresh_matches_full_rebuild(spark, hostile_dir, tmp_path):
    versions_df = read_table(spark, hostile_dir, SILVER)
    refreshed, rebuilt = (
        open_curated_table(spark, f"{tmp_path}/{name}")
        for name in ("refreshed", "rebuilt")
    )
    for minutes in (90, 25, 25, 5, 0, 0):
        refresh_curated(refreshed, versions_df, AS_OF - minutes * MINUTE)
    refresh_curated(rebuilt, versions_df, AS_OF)
    assert_tables_equal(refreshed.read(), rebuilt.read())


@pytest.mark.parametrize("kind", ["table", "view"])
def test_materialize_overwrites_existing_model(spark, kind):
    for value in ("old", "new"):
        materialize(make_key_value_df(spark, (1, value)), f"model_as_{kind}", kind)
    assert collect_tuples(spark.table(f"model_as_{kind}")) == [(1, "new")]


def test_relative_table_location_resolves_against_working_directory(spark, tmp_path):
    materialize(
        make_key_value_df(spark, (1, "a")),
        "placed_model",
        location=os.path.relpath(tmp_path / "model"),
    )
    assert collect_tuples(spark.read.parquet(f"{tmp_path}/model")) == [(1, "a")]


def test_defaults_and_renames_fill_only_missing_columns(spark):
    legacy_df = spark.createDataFrame(
        [(1, None, 2.5)], "order_item_id int, quantity int, unit_price double"
    )
    conformed_df = conform_table(
        legacy_df,
        ORDER_ITEMS,
        {"quantity": lit(1), "product_id": lit(7)},
        {"unit_price": "price"},
    )
    assert dict(conformed_df.dtypes) == ORDER_ITEMS.columns
    assert collect_tuples(conformed_df) == [(1, None, 7, None, 2.5)]


def test_staged_tables_are_written_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in staged(spark.range(3)).inputFiles()
    )


def test_scratch_tables_are_deleted_on_release_or_context_exit(spark):
    with ScratchTables() as scratch:
        staged_dfs = [scratch.staged(spark.range(3)) for _ in range(2)]
        first_file, second_file = (
            Path(df.inputFiles()[0].removeprefix("file:")) for df in staged_dfs
        )
        scratch.release(staged_dfs[0])
        assert second_file.exists() and not first_file.exists()
    assert not second_file.exists()


def make_stub_session(master: str, settings: dict[str, str]) -> SimpleNamespace:
    """Return a minimal 16-core SparkSession stub for testing settings resolution."""

    def get_setting(name, *fallback):
        return settings.get(name, *(fallback or ["200"]))

    context = SimpleNamespace(
        master=master, defaultParallelism=16, getCheckpointDir=lambda: None
    )
    return SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=get_setting))


def test_cluster_requires_checkpoint_dir():
    assert (
        get_checkpoint_root(
            make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(make_stub_session("yarn", {}))


def test_stream_defaults_apply_only_to_unset_settings():
    partitions_key = "spark.sql.shuffle.partitions"
    assert stream_settings(make_stub_session("local[16]", {})) == {partitions_key: "16"}
    assert stream_settings(make_stub_session("yarn", {})) == {
        partitions_key: "200",
        **ROCKSDB_STATE_SETTINGS,
    }
    assert (
        stream_settings(
            make_stub_session(
                "yarn",
                {
                    partitions_key: "8",
                    **dict.fromkeys(ROCKSDB_STATE_SETTINGS, "chosen"),
                },
            )
        )
        == {}
    )


def test_load_or_create_json_reuses_persisted_value(spark, tmp_path):
    assert load_or_create_json(spark, f"{tmp_path}/choice", lambda: [2**63 - 1]) == [
        2**63 - 1
    ]
    assert load_or_create_json(spark, f"{tmp_path}/choice", list) == [2**63 - 1]


def test_kafka_source_reads_from_earliest_offset_with_rate_limit():
    assert BrokerSource(
        "broker.invalid:9092", [ORDERS.topic, ORDER_ITEMS.topic]
    ).options == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "subscribe": "cdc.public.orders,cdc.public.order_items",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "1000",
        "maxRecordsPerPartition": "100000",
    }


def test_kafka_records_are_mapped_to_archive_schema(spark):
    messages_df = make_df(
        spark, MESSAGES, [make_change_message(ORDERS, "c", 1, order_id=1)]
    )
    kafka_df = messages_df.toDF(
        "key", "value", "topic", "partition", "offset", "timestamp", "timestampType"
    )
    assert_tables_equal(
        from_kafka_records(kafka_df.select(*sorted(kafka_df.columns))), messages_df
    )


@pytest.mark.parametrize(
    ("endpoint", "tls"),
    [
        ("http://store.invalid:9000/", "false"),
        ("https://store.invalid:9000", "true"),
        ("store.invalid:9000", "true"),
    ],
)
def test_tls_is_inferred_from_endpoint_scheme(endpoint, tls):
    settings = object_store_settings(endpoint)
    assert settings["spark.hadoop.fs.s3a.endpoint"] == "store.invalid:9000"
    assert settings["spark.hadoop.fs.s3a.connection.ssl.enabled"] == tls
