"""Schemas for the marketplace tables, raw CDC messages and the silver layer."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

ID = "bigint"
TEXT = "string"
TIME = "timestamp"
MONEY = "decimal(10,2)"
MONEY_SUM = "decimal(18,2)"
# Sums that are only compared or stored use extra precision so that extreme values cannot overflow them.
WIDE_MONEY = "decimal(34,2)"

TOPIC_PREFIX = "cdc.public."


def to_ddl(columns: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to types."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


@dataclass(frozen=True, eq=False)
class Table:
    """A table's schema and, for CDC tables, its topic and message fields.

    The first column is the key. ``captured_as`` is the table name used in its CDC topic, and
    ``extras`` are fields that some producers include in messages but that are not table columns.
    """

    name: str
    columns: Mapping[str, str]
    captured_as: str | None = None
    extras: Mapping[str, str] = field(default_factory=dict)
    topic_prefix: str = TOPIC_PREFIX

    @property
    def key(self) -> str:
        return next(iter(self.columns))

    @property
    def value_columns(self) -> list[str]:
        return list(self.columns)[1:]

    @property
    def schema(self) -> str:
        return to_ddl(self.columns)

    @property
    def topic(self) -> str:
        if self.captured_as is None:
            raise ValueError(f"table {self.name} is not captured")
        return self.topic_prefix + self.captured_as

    def fields(self, names: Iterable[str]) -> dict[str, str]:
        """Return a name-to-type mapping for the given columns or extra fields."""
        field_types = {**self.columns, **self.extras}
        return {name: field_types[name] for name in names}


ORDERS = Table(
    "shop_orders",
    {
        "order_id": ID,
        "customer_id": ID,
        "shop_id": ID,
        "status": TEXT,
        "created_at": TIME,
        "updated_at": TIME,
    },
    captured_as="orders",
    extras={"total_price": MONEY, "paid_amount": MONEY, "stock_quantity": "int"},
)
ORDER_ITEMS = Table(
    "order_items",
    {
        "order_item_id": ID,
        "order_id": ID,
        "product_id": ID,
        "quantity": "int",
        "price": MONEY,
    },
    captured_as="order_items",
    extras={"unit_price": MONEY},
)
PAYMENTS = Table(
    "payments",
    {
        "payment_id": ID,
        "order_id": ID,
        "payment_method": TEXT,
        "amount": MONEY,
        "status": TEXT,
        "created_at": TIME,
    },
    captured_as="payments",
)
PRODUCTS = Table(
    "products",
    {"product_id": ID, "name": TEXT, "category_id": ID, "price": MONEY},
    captured_as="products",
)
DELIVERIES = Table(
    "deliveries",
    {
        "delivery_id": ID,
        "order_id": ID,
        "address": TEXT,
        "status": TEXT,
        "updated_at": TIME,
    },
    captured_as="deliveries",
)
CDC_TABLES = (ORDERS, ORDER_ITEMS, PRODUCTS, PAYMENTS, DELIVERIES)

INVENTORY = Table(
    "inventory", {"product_id": ID, "stock_quantity": "int", "updated_at": TIME}
)
CUSTOMERS = Table(
    "customers",
    {"customer_id": ID, "first_name": TEXT, "last_name": TEXT, "email": TEXT},
)
CATEGORIES = Table("categories", {"category_id": ID, "name": TEXT})
SHOPS = Table("shops", {"shop_id": ID, "name": TEXT})

LEGACY_CUSTOMERS = Table(
    "legacy_customers",
    {"customer_id": ID, "name": TEXT, "email": TEXT, "created_at": TIME},
)
LEGACY_ORDERS = Table(
    "legacy_orders",
    {"order_id": ID, "customer_id": ID, "status": TEXT, "created_at": TIME},
)

MESSAGES = Table(
    "cdc_messages",
    {
        "msg_key": "binary",
        "msg_value": "binary",
        "topic": TEXT,
        "msg_partition": "int",
        "msg_offset": "bigint",
        "msg_timestamp": TIME,
        "timestamp_type": "int",
    },
)
ARRIVAL_ORDER = ("msg_timestamp", "msg_partition", "msg_offset")

# Schema of one version of a consolidated order, shared by both layers.
ORDER_VERSION_COLUMNS = {
    "order_id": ID,
    "cust_id": ID,
    "shop_id": ID,
    "total_price": MONEY,
    "paid_amount": MONEY,
    "stock_quantity": "int",
    "is_swapped": "boolean",
    "final_status_score": "int",
    "created_at": TIME,
    "window_start": TIME,
    "window_end": TIME,
}
ORDER_VERSION_KEY = ("order_id", "shop_id", "window_start")
SILVER = Table(
    "orders_cleansed",
    {**ORDER_VERSION_COLUMNS, "batch_id": "bigint", "batch_time": TIME},
)
