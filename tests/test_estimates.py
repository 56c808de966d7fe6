"""Check that estimates and samples stay within their documented error bounds of the exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

from sluicebox.functions.times import epoch_micros, to_micros
from sluicebox.plans.layers.quarantine import quarantine_audit_sample
from sluicebox.plans.messages.lateness import arrival_delay_quantiles
from sluicebox.plans.messages.sketches import (
    TIME_GRAINS,
    TRACKED_FIELDS,
    distinct_orders_estimate,
    hot_keys_estimate,
)
from sluicebox.schemas import ORDERS
from sluicebox.specifications import prepend_views
from tests.building import at, make_change_message, write_tables
from tests.comparing import run_query, collect_dicts, collect_tuples
from tests.running import parametrize_jobs


def query_exact_values(data_dir, view, columns, condition="true"):
    return collect_tuples(
        run_query(
            data_dir,
            prepend_views(
                f"-- uses: {view}\nSELECT {columns} FROM {view} WHERE {condition}"
            ),
        )
    )


@parametrize_jobs(arrival_delay_quantiles)
def test_delay_quantiles(result, data_dir):
    delays_by_topic = defaultdict(list)
    not_null_filter = "key_name IS NOT NULL AND commit_ms IS NOT NULL"
    for topic, delay in query_exact_values(
        data_dir,
        "envelopes",
        "topic, epoch_us(msg_timestamp) // 1000 - commit_ms",
        not_null_filter,
    ):
        delays_by_topic[topic].append(delay)

    report = collect_dicts(result)
    assert sorted(row["topic"] for row in report) == sorted(delays_by_topic)
    for row in report:
        sorted_delays = delays_by_topic[row["topic"]]
        assert (row["messages"], row["min_ms"], row["max_ms"]) == (
            len(sorted_delays),
            sorted_delays[0],
            sorted_delays[-1],
        )
        for percentile in (50, 95, 99):
            estimate = row[f"p{percentile}_ms"]
            tolerance = 0.002 * len(sorted_delays) + 1
            min_rank = bisect_left(sorted_delays, estimate) + 1
            max_rank = bisect_right(sorted_delays, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= percentile / 100 * len(sorted_delays)
                <= max_rank + tolerance
            )


def assert_distinct_counts_accurate(result, data_dir):
    ids_by_period = defaultdict(list)
    for arrival_us, *ids in query_exact_values(
        data_dir, "order_images", "epoch_us(msg_timestamp), order_id, customer_id"
    ):
        for grain, duration in TIME_GRAINS.items():
            ids_by_period[grain, arrival_us - arrival_us % to_micros(duration)].append(
                ids
            )

    report = collect_tuples(result)
    assert len(report) == len(ids_by_period)
    for grain, period_start, message_count, *estimates in report:
        id_pairs = ids_by_period[grain, epoch_micros(period_start)]
        assert message_count == len(id_pairs)
        for estimate, ids in zip(estimates, zip(*id_pairs)):
            exact_count = len(set(ids) - {None})
            assert abs(estimate - exact_count) <= (
                max(0.05 * exact_count, 2) if exact_count else 0
            )


def assert_hot_keys_accurate(result, data_dir):
    report = collect_dicts(result)
    for field, table in TRACKED_FIELDS.items():
        field_filter = (
            f"topic = '{table.topic}' AND side = 'after' AND {field} IS NOT NULL"
        )
        counts = Counter(
            key
            for (key,) in query_exact_values(data_dir, "images", field, field_filter)
        )
        total = counts.total()
        reported = {
            row["key_value"]: row for row in report if row["field_name"] == field
        }
        assert {
            key for key, count in counts.items() if count >= 0.01 * total
        } <= reported.keys()
        for key, row in reported.items():
            assert row["field_total"] == total
            assert (
                counts[key]
                >= 0.005 * total
                >= abs(row["estimated_messages"] - counts[key])
            )


@parametrize_jobs(distinct_orders_estimate)
def test_distinct_counts(result, data_dir):
    assert_distinct_counts_accurate(result, data_dir)


@parametrize_jobs(hot_keys_estimate)
def test_hot_keys(result, data_dir):
    assert_hot_keys_accurate(result, data_dir)


def test_sketches_handle_high_cardinality_and_all_null_ids(spark, tmp_path):
    order_ids = [
        -1 if i % 100 == 0 else -2 if i % 210 == 1 else i for i in range(40_000)
    ]
    data_dir = write_tables(
        tmp_path,
        cdc_messages=[
            make_change_message(ORDERS, "u", 1, order_id=order_id)
            for order_id in order_ids
        ],
    )
    assert_distinct_counts_accurate(distinct_orders_estimate(spark, data_dir), data_dir)
    assert_hot_keys_accurate(hot_keys_estimate(spark, data_dir), data_dir)


def test_distinct_counts_ignore_redeliveries_and_arrival_order(spark, tmp_path):
    messages = [
        make_change_message(ORDERS, "u", 1, order_id=i, customer_id=i % 2000)
        for i in range(4000)
    ]
    unique_dir = write_tables(tmp_path / "once", cdc_messages=messages)
    redelivered_dir = write_tables(
        tmp_path / "repeated", cdc_messages=messages[::-1] + messages[:1001]
    )
    expected, actual = (
        collect_tuples(distinct_orders_estimate(spark, path), "orders", "customers")
        for path in (unique_dir, redelivered_dir)
    )
    assert expected == actual


@parametrize_jobs(quarantine_audit_sample)
def test_audit_sample_is_stratified_by_reason(result, data_dir):
    populations = defaultdict(set)
    samples = defaultdict(list)
    rejected_filter = "order_id IS NOT NULL AND extended_reason IS NOT NULL"
    for reason, order_id in query_exact_values(
        data_dir, "judged_versions", "extended_reason, order_id", rejected_filter
    ):
        populations[reason].add(order_id)

    for reason, sample_number, order_id, population in collect_tuples(result):
        samples[reason].append(order_id)
        assert (sample_number, population) == (
            len(samples[reason]),
            len(populations[reason]),
        )
    for reason, population in populations.items():
        assert samples[reason] == sorted(population & set(samples[reason]))
        assert len(samples[reason]) == min(50, len(population))


def test_audit_sample_depends_on_seed_not_row_order_or_duplicates(spark, tmp_path):
    unpaid_orders = [
        {"order_id": order_id, "batch_id": 0, "batch_time": at("12:00")}
        for order_id in range(2000)
    ]
    unique_dir = write_tables(tmp_path / "once", orders_cleansed=unpaid_orders)
    skewed_dir = write_tables(
        tmp_path / "lopsided",
        orders_cleansed=unpaid_orders[::-1] + unpaid_orders[:1000] * 9,
    )

    sample = collect_tuples(
        quarantine_audit_sample(spark, skewed_dir, size=400, seed=1), "order_id"
    )
    assert sample == collect_tuples(
        quarantine_audit_sample(spark, unique_dir, size=400, seed=1), "order_id"
    )
    assert sample != collect_tuples(
        quarantine_audit_sample(spark, unique_dir, size=400, seed=2), "order_id"
    )
    assert 160 < sum(order_id < 1000 for (order_id,) in sample) < 240
