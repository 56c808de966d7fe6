"""Check that skew-aware operators match reference results and distribute hot keys across tasks."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    lag,
    last,
    lead,
    sort_array,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from sluicebox.operators import allocation
from sluicebox.operators.allocation import allocate_stock
from sluicebox.operators.components import connected_components
from sluicebox.operators.joins import join_dimension
from sluicebox.operators.ranking import top_n_per_group
from sluicebox.operators.sequences import (
    CHUNK_COLUMN,
    ChunkedWindow,
    last_before,
    max_before,
    next_row,
    previous_row,
    sum_before,
)
from sluicebox.session import overridden
from tests.brute_force import allocated, find_connected_components
from tests.comparing import assert_tables_equal, collect_dicts, collect_tuples

pytestmark = pytest.mark.usefixtures("as_if_large")

ROWS = 30_000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 0, most of them with the same position."""
    return spark.range(ROWS).selectExpr(
        "if(id % 3 = 0, 0, id % 5000) AS key",
        "if(id % 4 = 0, hash(id) % 100, 7) AS position",
        "id",
        "if(id % 50 < 45, NULL, hash(id, 1) % 1000) AS value",
    )


def test_chunked_window_matches_native_window(skewed):
    value = col("value")
    actual = ChunkedWindow.of(skewed, ["key"], ["position", "id"]).measure(
        previous=previous_row("id"),
        following=next_row("id"),
        last=last_before(value),
        peak=max_before(value),
        total=sum_before(value),
    )
    window = Window.partitionBy("key").orderBy("position", "id")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_columns = {
        "previous": lag(struct("id")).over(window),
        "following": lead(struct("id")).over(window),
        "last": last(value, ignorenulls=True).over(preceding_window),
        "peak": F.max(value).over(preceding_window),
        "total": zeroifnull(F.sum(value).over(preceding_window)),
    }
    select_exprs = [
        "id",
        "previous.id AS previous",
        "following.id AS following",
        "last",
        "peak",
        "total",
    ]
    assert_tables_equal(
        actual.rows.selectExpr(*select_exprs),
        skewed.withColumns(expected_columns).selectExpr(*select_exprs),
    )


def test_lag_and_lead_skip_chunks_emptied_by_filter(skewed):
    filtered = ChunkedWindow.of(skewed, ["key"], ["id"]).where(col("id") % 3000 == 0)
    actual = filtered.measure(before=previous_row("id"), after=next_row("id"))
    expected_ids = list(range(0, ROWS, 3000))
    lag_lead_df = actual.rows.selectExpr(
        "id", "before.id AS before", "after.id AS after"
    )
    assert collect_tuples(lag_lead_df) == list(
        zip(expected_ids, [None, *expected_ids], [*expected_ids[1:], None])
    )


@pytest.mark.parametrize("partitions", ["16", "8000"])
def test_hot_key_is_split_across_chunks(spark, skewed, partitions):
    with overridden(spark, {"spark.sql.shuffle.partitions": partitions}):
        chunked_df = ChunkedWindow.of(skewed, ["key"], ["position", "id"]).runs
    assert (
        chunked_df.groupBy("key", CHUNK_COLUMN).count().agg(F.max("count")).first()[0]
        < ROWS / 16
    )


def test_optimizer_does_not_duplicate_chunk_lookup(skewed, capsys):
    def count_lookups_in_plan(df) -> int:
        df.explain()
        return capsys.readouterr().out.count("element_at(")

    chunked_df = ChunkedWindow.of(skewed, ["key"], ["position", "id"]).runs
    assert (
        0
        < count_lookups_in_plan(chunked_df.where(col(CHUNK_COLUMN) > 0))
        <= count_lookups_in_plan(chunked_df)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_dimension_matches_native_join(spark, skewed, how):
    fact_df = skewed.withColumn("key", when(col("id") % 7 > 0, col("key")))
    dimension_df = spark.range(0, 5000, 2).selectExpr("id AS key", "id * 2 AS double")
    assert_tables_equal(
        join_dimension(fact_df, dimension_df, "key", how),
        fact_df.join(dimension_df, "key", how),
    )


@pytest.mark.parametrize("key", ["key", "id"], ids=["hot keys", "even keys"])
def test_join_dimension_can_disable_broadcast(spark, skewed, key, capsys):
    dimension_df = spark.range(0, 5000, 2).selectExpr(
        f"id AS {key}", "id * 2 AS double"
    )
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        joined_df = join_dimension(skewed, dimension_df, key, broadcast=False)
        joined_df.explain()
        assert "Broadcast" not in capsys.readouterr().out
        assert_tables_equal(joined_df, skewed.join(dimension_df, key))


def test_join_dimension_distributes_hot_key_across_partitions(spark, skewed):
    with overridden(
        spark,
        {"spark.sql.shuffle.partitions": "32", "spark.sql.adaptive.enabled": "false"},
    ):
        joined_df = join_dimension(skewed, spark.range(5000).toDF("key"), "key")
        assert (
            joined_df.groupBy(spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
            < ROWS / 10
        )


def test_join_dimension_rejects_join_types_incompatible_with_salting(skewed):
    with pytest.raises(ValueError, match="unmatched"):
        join_dimension(skewed, skewed, "key", "full")


def test_top_n_per_group_applies_limit_before_shuffle(skewed, capsys):
    top_df = top_n_per_group(skewed, "key", [desc("id")], 2, "place")
    top_df.explain()
    assert "Partial" in capsys.readouterr().out
    assert collect_tuples(top_df.where("key = 0"), "place", "id") == [
        (1, 29_997),
        (2, 29_994),
    ]
    with pytest.raises(ValueError, match="before the shuffle"):
        top_n_per_group(skewed, "key", [desc("id")], 10**6, "place")


def test_connected_components_on_chain_star_and_random_edges(spark):
    rng = random.Random(3)
    chain = rng.sample(range(1000), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, leaf) for leaf in range(2001, 2600)),
        (5000, 5000),
    ]
    edges += [
        (rng.randrange(3000, 3200), rng.randrange(3000, 3200)) for _ in range(120)
    ]
    components_df = connected_components(
        spark.createDataFrame(edges + edges[:50], "a bigint, b bigint")
    )
    grouped_df = components_df.groupBy("component").agg(
        sort_array(collect_list("node")).alias("nodes")
    )
    assert sorted(row["nodes"] for row in collect_dicts(grouped_df)) == sorted(
        nodes for nodes in find_connected_components(edges) if len(nodes) > 1
    )


@pytest.mark.parametrize(
    ("opening", "sizes"),
    [
        pytest.param(900, [1, 1, 2, 3, 50, 0, -2], id="runs short halfway"),
        pytest.param(500, [1, 1, 2, 2, 3, 10**9], id="refuses absurd requests"),
        pytest.param(901, [2, 4, 6], id="carries one unit to the end"),
        pytest.param(-40, [1, 2, 2, -3], id="starts below zero"),
        pytest.param(10, [97, 89, 61, -71, -53], id="never forgets its start"),
    ],
)
def test_chunked_allocation_matches_sequential_allocation(spark, opening, sizes):
    rng = random.Random(opening)
    requests = [
        (rng.choice([1, 1, 1, 2, order_id]), order_id, rng.choice(sizes), opening)
        for order_id in range(10, 700)
    ]
    requests_df = spark.createDataFrame(
        requests, "product_id bigint, order_id bigint, units bigint, opening_stock int"
    )
    assert collect_tuples(
        allocate_stock(ChunkedWindow.of(requests_df, ["product_id"], ["order_id"]))
    ) == sorted(allocated(requests))


def test_allocation_iterations_do_not_rescan_all_requests(spark, monkeypatch):
    requests = [
        (1 if order_id % 2 else order_id, order_id, 1000 if order_id == 11 else 3, 40)
        for order_id in range(10, 90)
    ]
    requests_df = spark.createDataFrame(
        requests, "product_id bigint, order_id bigint, units bigint, opening_stock int"
    )
    chunked_requests = ChunkedWindow.of(requests_df, ["product_id"], ["order_id"])
    files_per_call, original_try = [], allocation._try

    def spy_try(chunked_df, chunked_window):
        files_per_call.append(set(chunked_df.inputFiles()))
        return original_try(chunked_df, chunked_window)

    monkeypatch.setattr(allocation, "_try", spy_try)
    assert collect_tuples(allocate_stock(chunked_requests)) == sorted(
        allocated(requests)
    )
    assert len(files_per_call) > 1
    assert all(
        files.isdisjoint(chunked_requests.runs.inputFiles()) for files in files_per_call
    )
