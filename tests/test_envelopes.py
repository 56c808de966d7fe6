"""Tests for the CDC envelope wire format. The corrupt messages are synthetic test data."""

from __future__ import annotations

import json
from datetime import datetime
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from sluicebox.operators.changes import (
    get_current_rows,
    get_latest_changes,
    decode_table_changes,
    prefilter_inserts,
)
from sluicebox.operators.envelopes import (
    decode_after_images,
    decode_envelope,
    encode_envelope,
)
from sluicebox.plans.messages.codec import dead_letters
from sluicebox.schemas import MESSAGES, ORDERS, PAYMENTS
from tests.building import at, make_change_message, make_df, raw_message
from tests.comparing import assert_tables_equal, collect_dicts, collect_tuples


def decode_json_values(spark, table, column, json_values):
    """Map each JSON literal to its decoded value when sent as ``column`` in an after image."""
    messages = [
        raw_message(f'{{"after":{{"{column}":{value}}}}}'.encode(), table.topic)
        for value in json_values
    ]
    rows = collect_tuples(
        decode_after_images(make_df(spark, MESSAGES, messages), table, [column]),
        "msg_offset",
        column,
    )
    return dict(zip(json_values, (value for _, value in rows)))


def test_envelope_must_be_single_complete_json_object(spark):
    expected_kinds = {
        None: "tombstone",
        b"{}": "envelope",
        b' \n{"op":"c"}\t': "envelope",
        '{"op":"é😀"}'.encode(): "envelope",
        b'{"after":"not a row","source":7}': "envelope",
        b"": "corrupt",
        b"null": "corrupt",
        b"[{}]": "corrupt",
        b'"text"': "corrupt",
        b'{"op":"c"': "corrupt",
        b'{"op":"c"} trailing': "corrupt",
        b'{"op":"c"}}': "corrupt",
        b'{"op":"c"},{"op":"c"}': "corrupt",
        b'{"op":"c",}': "corrupt",
        b'{"op":"c"}],"x":[': "corrupt",
        b'{"op":"c"}],"x":[{}': "corrupt",
        b'{"op":"c"},{}],"x":[{}': "corrupt",
        b'{"op":"c"}],"closed":true}': "corrupt",
        b'{"op":"c"},{"closed":true}]}': "corrupt",
        b'{"after":7},{}]}': "corrupt",
        b"{'op':'c'}": "corrupt",
        b'{"unknown":NaN}': "corrupt",
        b'{"unknown":"\xff"}': "corrupt",
        b'{"after":{"order_id":"x"},"op":': "corrupt",
    }
    messages_df = make_df(spark, MESSAGES, map(raw_message, expected_kinds))
    envelopes_df = decode_envelope(
        messages_df, after="struct<order_id bigint>", source=True
    )
    assert dict(collect_tuples(envelopes_df, "msg_value", "kind")) == expected_kinds


def test_amounts_decode_to_exact_decimals_rounded_half_up(spark):
    amounts = {
        '"12.50"': "12.50",
        "12.5": "12.50",
        "7": "7.00",
        "1e2": "100.00",
        '"1.005"': "1.01",
        '"-1.005"': "-1.01",
        "2.6749999999999998": "2.67",
        '"99999999.994"': "99999999.99",
    }
    assert decode_json_values(spark, PAYMENTS, "amount", amounts) == {
        raw: Decimal(expected) for raw, expected in amounts.items()
    }


def test_invalid_amounts_decode_to_null(spark):
    invalid_amounts = [
        "null",
        '""',
        '"NaN"',
        '"12,50"',
        '"99999999.995"',
        '"١٢"',
        '"1e999999999"',
        "1e999",
        "true",
        "[1]",
    ]
    assert decode_json_values(
        spark, PAYMENTS, "amount", invalid_amounts
    ) == dict.fromkeys(invalid_amounts)


def test_timestamps_decode_only_from_integer_epoch_micros(spark):
    timestamps = {
        "1704110400000001": at("12:00:00.000001"),
        "-1": datetime(1969, 12, 31, 23, 59, 59, 999999),
        **dict.fromkeys(
            [
                '"1704110400000001"',
                "1704110400000001.0",
                '"2024-01-01"',
                str(2**63 - 1),
                str(2**63),
            ]
        ),
    }
    assert decode_json_values(spark, ORDERS, "created_at", timestamps) == timestamps


def test_type_mismatch_does_not_affect_other_fields(spark):
    value = b'{"after":{"order_id":1,"shop_id":{"status":"inner"},"status":"outer"},"source":{"lsn":"x"},"op":"u"}'
    images_df = decode_after_images(
        make_df(spark, MESSAGES, [raw_message(value)]),
        ORDERS,
        ["order_id", "shop_id", "status"],
    )
    assert collect_tuples(images_df, "order_id", "shop_id", "status", "op") == [
        (1, None, "outer", "u")
    ]


_ids = st.integers(-(2**63), 2**63 - 1)
_payment_strategy = st.fixed_dictionaries(
    {"payment_id": _ids},
    optional={
        "order_id": _ids,
        "payment_method": st.text(),
        "amount": st.decimals("-99999999.99", "99999999.99", places=2),
        "status": st.text('"\\\n\x00/é😀 '),
        "created_at": st.datetimes(),
    },
)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(_payment_strategy, min_size=15, max_size=30))
def test_encode_decode_round_trip(spark, rows):
    payments_df = make_df(spark, PAYMENTS, rows)
    messages_df = encode_envelope(payments_df, PAYMENTS).select("topic", "msg_value")
    assert_tables_equal(
        decode_table_changes(messages_df, PAYMENTS, PAYMENTS.value_columns).select(
            *PAYMENTS.columns
        ),
        payments_df,
    )


def test_latest_change_uses_highest_lsn_regardless_of_arrival_order(spark):
    messages = [
        make_change_message(ORDERS, "u", 30, order_id=1, status="SHIPPED"),
        make_change_message(ORDERS, "u", 20, order_id=1, status="DELIVERED"),
        make_change_message(ORDERS, "d", 50, order_id=2),
        make_change_message(ORDERS, "c", 40, order_id=2, status="PENDING"),
        make_change_message(ORDERS, "d", 60, order_id=3),
        make_change_message(ORDERS, "c", 70, order_id=3, status="PENDING"),
        raw_message(None),
    ]
    current_df = get_current_rows(
        get_latest_changes(make_df(spark, MESSAGES, messages), ORDERS, ["status"])
    )
    assert collect_tuples(current_df) == [(1, "SHIPPED", 30), (3, "PENDING", 70)]


def test_insert_prefilter_handles_whitespace_and_unicode_escapes(spark):
    values = [b'{"op":"c"}', b'{"op" : "c"}', b'{"op":"\\u0063"}', b'{"op":"u"}']
    messages_df = make_df(spark, MESSAGES, map(raw_message, values))
    assert collect_tuples(prefilter_inserts(messages_df), "msg_offset") == [
        (0,),
        (1,),
        (2,),
    ]


def test_dead_letters_preserve_raw_key_and_value(spark):
    valid = make_change_message(ORDERS, "c", 1, order_id=7, created_at=at("11:00"))
    key_mismatch = {**valid, "msg_key": json.dumps({"order_id": 8}).encode()}
    corrupt = raw_message(b"\xff\x00\xfe", msg_key=b"\x80")
    dead_letter_rows = collect_dicts(
        dead_letters(
            make_df(spark, MESSAGES, [valid, key_mismatch, corrupt, raw_message(None)])
        )
    )
    assert {
        row["reason"]: (row["msg_key"], row["msg_value"]) for row in dead_letter_rows
    } == {
        "KEY_MISMATCH": (key_mismatch["msg_key"], valid["msg_value"]),
        "CORRUPT": (b"\x80", b"\xff\x00\xfe"),
    }
