"""Generate a small adversarial marketplace dataset. All data, including corrupt messages, is synthetic.

IDs collide frequently with one hot key per ID type, any column may be null, and timestamps fall on
or near rule thresholds. Only key integrity and consistency between redeliveries are preserved.
"""

from __future__ import annotations

import json
import random
from collections.abc import Iterator
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

from sluicebox import schemas
from sluicebox.functions.times import MINUTE, epoch_millis
from sluicebox.schemas import (
    DELIVERIES,
    MONEY,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    SILVER,
    TEXT,
    TIME,
    Table,
)
from tests.building import at, encode_row, raw_message, write_tables

_ID_RANGES = {
    "order_id": 400,
    "order_item_id": 1500,
    "payment_id": 900,
    "delivery_id": 80,
    "customer_id": 60,
    "cust_id": 60,
    "product_id": 25,
    "category_id": 6,
}
_EXTREME_IDS = {2: 2**63 - 1, 3: -(2**63), 4: 2**53 + 1, 5: 2**53}
_CHANGE_COUNTS = {
    ORDERS: 1200,
    ORDER_ITEMS: 700,
    PAYMENTS: 1500,
    PRODUCTS: 80,
    DELIVERIES: 150,
}
_BOUNDARY_TIMES = [
    at(time)
    for time in "00:00 09:50 10:00 10:30 11:00 11:03 11:30 11:50 11:55 11:58 12:00".split()
]
_TIME_OFFSETS = [
    timedelta(microseconds=micros)
    for micros in (0, 0, 0, 1, -1, 1000, -1000, 1000000, 1000001, 2000001, -1000000)
]
_UNEXPECTED_STATUSES = ["CANCELLED", "shipped", " PENDING ", "", "pendıng", "x" * 21]
_ORDER_STATUSES = ["PENDING", "SHIPPED", "DELIVERED"] * 3 + _UNEXPECTED_STATUSES
_PAYMENT_STATUSES = ["SUCCESS"] * 8 + ["FAILED", "success", "SUCCESS ", "REFUNDED"]
_AMOUNTS = [
    Decimal(text)
    for text in "1.00 1.00 1.01 0.99 2.00 2.00 0.00 -3.50 19.99 99999999.99".split()
]
_NAMES = [
    "",
    "  ",
    "Mo",
    " Ana  de la\tCruz ",
    'The "Ö" \\ 店',
    "UNKNOWN",
    "😀" * 50,
    "y" * 51,
    "A " + "z" * 101,
]
_EMAILS = ["m{}@example.org", " M{}@Example.org", "é{}@x", "É{}@x", "none", "@" * 101]
_WRONG_TYPE_VALUES = ["7", 1.5, True, [1], {"order_id": 1}, "", 2**70]
_EDGE_CASE_AMOUNTS = [
    "NaN",
    "12,50",
    "",
    "123456789012.00",
    "1.005",
    "-0.005",
    "99999999.995",
    2,
    1.25,
    True,
    {"cents": 1},
]
_MALFORMED_ENVELOPES = [
    None,
    b"",
    b"[]",
    b"null",
    b"7",
    b"plain text",
    b'{"op":"\xff"}',
    b'{"op":"c"} {}',
    b"{'op':'c'}",
]


def write_adversarial_marketplace(folder: Path, seed: int = 1) -> str:
    return write_tables(folder, **_MarketplaceGenerator(seed).tables())


class _MarketplaceGenerator(random.Random):
    def tables(self) -> dict[str, list[dict]]:
        keyed_tables = (
            ORDERS,
            ORDER_ITEMS,
            PAYMENTS,
            PRODUCTS,
            schemas.INVENTORY,
            schemas.CUSTOMERS,
            schemas.LEGACY_ORDERS,
        )
        tables = {table.name: self.export(table) for table in keyed_tables}
        for table in (schemas.CATEGORIES, schemas.LEGACY_CUSTOMERS):
            rows = self.export(table)
            tables[table.name] = [
                {**row, "name": row["name"] or "", "email": row.get("email") or ""}
                for row in rows
            ]
        shop_ids = (1, 2, 3, 4, 50, 999)
        tables["shops"] = [
            {"shop_id": shop_id, "name": self.value(schemas.SHOPS, "name")}
            for shop_id in shop_ids
        ]
        return {
            **tables,
            SILVER.name: list(self.versions()),
            schemas.MESSAGES.name: self.messages(),
        }

    def sometimes(self, probability: float) -> bool:
        return self.random() < probability

    def moment(self) -> datetime:
        if self.sometimes(0.02):
            return self.choice(
                [datetime(1970, 1, 1), datetime(1500, 3, 1)]
            ) + self.choice(_TIME_OFFSETS)
        if self.sometimes(0.3):
            return at("12:00") - self.randrange(100) * 37 * MINUTE
        return (
            at("11:50") if self.sometimes(0.3) else self.choice(_BOUNDARY_TIMES)
        ) + self.choice(_TIME_OFFSETS)

    def value(self, table: Table, column: str):
        data_type = table.fields([column])[column]
        if self.sometimes(0.06):
            return None
        if column in _ID_RANGES:
            id_value = (
                1 if self.sometimes(0.33) else self.randint(0, _ID_RANGES[column])
            )
            return _EXTREME_IDS.get(id_value, id_value)
        if column == "email":
            return self.choice(_EMAILS).format(self.randrange(15))
        choices = {
            "shop_id": [1, 1, 1, 2, 3, 50, 51, 0, 999],
            "status": _PAYMENT_STATUSES if table is PAYMENTS else _ORDER_STATUSES,
            "quantity": [1, 1, 1, 1, 2, 2, 3, 0, -2, 50 if self.sometimes(0.3) else 1],
            "stock_quantity": [-1, 0, 1, 20, 60, 200],
            "final_status_score": [-1, 0, 1, 2, 3, 9],
            "boolean": [True, False],
            MONEY: _AMOUNTS,
            TEXT: _NAMES,
        }
        return (
            self.moment()
            if data_type == TIME
            else self.choice(choices.get(column) or choices[data_type])
        )

    def row(self, table: Table) -> dict:
        return {column: self.value(table, column) for column in table.columns}

    def export(self, table: Table) -> list[dict]:
        keys = [
            key
            for key in range(_ID_RANGES[table.key])
            if key == 1 or self.sometimes(0.9)
        ]
        return [
            {**self.row(table), table.key: _EXTREME_IDS.get(key, key)}
            for key in self.sample(keys, len(keys))
        ]

    def versions(self) -> Iterator[dict]:
        for _ in range(900):
            batch_id = 44 if self.sometimes(0.33) else self.randrange(0, 62, 3)
            window_start = self.choice([at("11:00"), at("11:50"), None])
            version = {
                column: self.value(SILVER, column)
                for column in schemas.ORDER_VERSION_COLUMNS
            }
            version |= {
                "window_start": window_start,
                "batch_id": batch_id,
                "batch_time": at("10:02") + 2 * batch_id * MINUTE,
            }
            yield from [version] * self.choice([1, 1, 1, 2])

    def image(self, table: Table, key: int | None) -> dict:
        image = encode_row(
            {
                **self.row(table),
                **{name: self.value(table, name) for name in table.extras},
                table.key: key,
            }
        )
        for name, data_type in table.fields(list(image)).items():
            if self.sometimes(0.4 if name in table.extras or name == "price" else 0.02):
                del image[name]
            elif self.sometimes(0.15 if data_type == MONEY else 0.02):
                image[name] = self.choice(
                    {MONEY: _EDGE_CASE_AMOUNTS, TEXT: [3, False]}.get(
                        data_type, _WRONG_TYPE_VALUES
                    )
                )
        if self.sometimes(0.05):
            image[self.choice(["note", "Status"])] = self.choice(
                [None, '{"shop_id":999}', {"shop_id": 999}]
            )
        return image

    def envelopes(self, table: Table) -> Iterator[tuple[int | None, dict]]:
        latest_images: dict[int | None, dict] = {}
        for lsn in sorted(self.sample(range(-5, 2000), _CHANGE_COUNTS[table])):
            key = self.value(table, table.key)
            op = self.choice("c" + "u" * 12 + "dr" if key == 1 else "cccuuudr")
            before = (
                latest_images[key]
                if key in latest_images and self.sometimes(0.8)
                else self.image(table, key)
            )
            after = latest_images[key] = (
                before if self.sometimes(0.4) else self.image(table, key)
            )
            commit_ms = epoch_millis(
                self.choice(_BOUNDARY_TIMES[1:]) + self.choice(_TIME_OFFSETS)
            )
            envelope = {
                "before": before if op in "ud" else None,
                "after": None if op == "d" and self.sometimes(0.9) else after,
                "source": {
                    "lsn": lsn,
                    "ts_ms": (
                        self.choice([None, "soon"])
                        if self.sometimes(0.05)
                        else commit_ms
                    ),
                },
                "op": op,
            }
            if self.sometimes(0.08):
                envelope[self.choice(list(envelope))] = self.choice(
                    [None, "C", 4, [], {}]
                )
            yield key, envelope

    def delivery(self, table: Table, key: int | None, envelope: dict) -> dict:
        json_options = {
            "separators": self.choice([(",", ":"), None]),
            "ensure_ascii": self.sometimes(0.5),
        }
        msg_value = json.dumps(
            envelope, sort_keys=self.sometimes(0.5), **json_options
        ).encode()
        if self.sometimes(0.04):
            msg_value = self.choice(
                [
                    *_MALFORMED_ENVELOPES,
                    msg_value[:-1],
                    msg_value[: len(msg_value) // 2],
                ]
            )
        msg_key = json.dumps({table.key: key}, **json_options).encode()
        if self.sometimes(0.04):
            msg_key = self.choice(
                [
                    None,
                    b"1",
                    b'{"id":1}',
                    json.dumps({table.key: str(key)}).encode(),
                    msg_key[:-1],
                ]
            )
        topic = (
            self.choice([table.topic.upper(), "heartbeat"])
            if self.sometimes(0.02)
            else table.topic
        )
        arrival_time = self.choice(
            [at("10:30"), at("11:00"), at("11:55"), at("12:50")]
        ) + self.choice(_TIME_OFFSETS)
        return raw_message(
            msg_value,
            topic,
            arrival_time,
            msg_key=msg_key,
            msg_partition=self.choice([0, 0, 1, 5]),
        )

    def messages(self) -> list[dict]:
        messages = [
            self.delivery(table, key, envelope)
            for table in _CHANGE_COUNTS
            for key, envelope in self.envelopes(table)
            for _ in range(self.choice([1, 1, 1, 1, 2, 3]))
        ]
        self.shuffle(messages)
        return messages
