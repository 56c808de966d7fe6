"""Aggregates maintained incrementally under inserts, updates and deletes.

The streaming state holds the latest change per row. Each batch retracts its rows' previous
contributions from the stored totals and adds their new values, so only changed data is read,
aggregated and written. A batch reads the tables as they were before it, so retries are idempotent.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, expr, isnotnull, when, zeroifnull

from sluicebox.functions.conditions import first_matching_label
from sluicebox.functions.money import charged_price, line_value
from sluicebox.functions.status import is_successful
from sluicebox.operators.changes import (
    get_latest_changes,
    is_delete,
    is_insert,
    decode_multi_table_changes,
    get_latest_records,
)
from sluicebox.operators.envelopes import is_table_topic
from sluicebox.operators.frames import alias_columns
from sluicebox.operators.stock import compute_stock_balances
from sluicebox.registry import job
from sluicebox.schemas import (
    ID,
    INVENTORY,
    MONEY_SUM,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    TEXT,
    WIDE_MONEY,
)
from sluicebox.sinks.keyed_table import KeyedTable, exclude_deleted
from sluicebox.sources.messages import read_backlog_stream
from sluicebox.sources.tables import read_tables
from sluicebox.streaming.running import Stream, foreach_batch_stream
from sluicebox.workspace import run_concurrently, resolve_output_dir

_LINE_COLUMNS = ["product_id", "quantity"]
_ACCOUNT_TOTAL_COLUMNS = {
    "placed": "bigint",
    "lines": "bigint",
    "worth": WIDE_MONEY,
    "payments": "bigint",
    "paid": WIDE_MONEY,
}
_ENTRY_FIELDS = {
    **ORDER_ITEMS.fields(["order_id", "quantity", "price", "unit_price"]),
    **PAYMENTS.fields(["amount", "status"]),
}


@dataclass(frozen=True)
class StockLedger:
    """The current order lines, and the balance of each product whose opening stock is known."""

    lines: KeyedTable
    balances: KeyedTable

    @classmethod
    def open(cls, base_dir: str, inventory: DataFrame, items: DataFrame) -> StockLedger:
        """Open the ledger in ``base_dir``, bootstrapping it from the exported tables if new."""
        spark = items.sparkSession
        line_schema = ORDER_ITEMS.fields([ORDER_ITEMS.key, *_LINE_COLUMNS])
        balance_schema = {
            "product_id": ID,
            "export_balance": "bigint",
            "balance": "bigint",
        }
        lines = KeyedTable(spark, f"{base_dir}/lines", line_schema, [ORDER_ITEMS.key])
        balances = KeyedTable(
            spark, f"{base_dir}/balances", balance_schema, ["product_id"]
        )
        initial_balances = (
            compute_stock_balances(inventory, items)
            .dropna()
            .withColumn("export_balance", col("balance"))
        )
        run_concurrently(
            spark, lambda: lines.load(items), lambda: balances.load(initial_balances)
        )
        return cls(lines, balances)

    def follow(self, messages: DataFrame, checkpoint: str) -> Stream:
        return foreach_batch_stream(
            get_latest_changes(messages, ORDER_ITEMS, _LINE_COLUMNS),
            self._post,
            checkpoint,
        )

    def _post(self, lines: DataFrame, batch_id: int) -> None:
        self.lines.merge(lines, batch_id, delete_when=is_delete())
        quantity_deltas = self.lines.net_change(batch_id, "product_id", ["quantity"])
        affected_balances = exclude_deleted(
            self.balances.read_near(quantity_deltas, before=batch_id)
        ).join(quantity_deltas, "product_id")
        self.balances.merge(
            affected_balances.withColumn("balance", col("balance") - col("quantity")),
            batch_id,
        )


@job
def oversell_monitor_stream(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Track each product's stock from order line changes, and return the oversold products.

    The inventory table has no CDC feed, so this is the only live view of stock levels.
    """
    output_dir = resolve_output_dir(spark, "stock_book", output)
    ledger = StockLedger.open(
        output_dir, *read_tables(spark, data_dir, INVENTORY, ORDER_ITEMS)
    )
    ledger.follow(
        read_backlog_stream(spark, data_dir), f"{output_dir}/checkpoint"
    ).drain()
    return (
        ledger.balances.read()
        .where("balance < 0")
        .withColumn("newly_oversold", col("export_balance") >= 0)
    )


@dataclass(frozen=True)
class PaymentLedger:
    """Ledger entries for each current order, line and payment, and the per-order account totals they add up to."""

    entries: KeyedTable
    accounts: KeyedTable

    @classmethod
    def open(cls, spark: SparkSession, base_dir: str) -> PaymentLedger:
        entry_schema = {
            "topic": TEXT,
            "row_key": ID,
            "order_id": ID,
            **_ACCOUNT_TOTAL_COLUMNS,
        }
        account_schema = {"order_id": ID, **_ACCOUNT_TOTAL_COLUMNS, "verdict": TEXT}
        return cls(
            KeyedTable(
                spark, f"{base_dir}/entries", entry_schema, ["row_key", "topic"]
            ),
            KeyedTable(spark, f"{base_dir}/accounts", account_schema, ["order_id"]),
        )

    def follow(self, messages: DataFrame, checkpoint: str) -> Stream:
        amount_columns = alias_columns(
            worth=when(is_table_topic(ORDER_ITEMS), line_value(charged_price())),
            paid=when(is_table_topic(PAYMENTS) & is_successful(), col("amount")),
        )
        changes = decode_multi_table_changes(
            messages, [ORDERS, ORDER_ITEMS, PAYMENTS], _ENTRY_FIELDS
        )
        entry_changes = changes.select(
            "topic", "row_key", "lsn", "op", "order_id", *amount_columns
        )
        entries = get_latest_records(
            entry_changes,
            ["topic", "row_key"],
            "lsn",
            placed=bool_or(is_table_topic(ORDERS) & is_insert()),
        )
        flagged_entries = entries.withColumns(
            {"lines": isnotnull("worth"), "payments": isnotnull("paid")}
        )
        return foreach_batch_stream(flagged_entries, self._post, checkpoint)

    def verdicts(self) -> DataFrame:
        """Return the total, paid amount and reconciliation status of each non-deleted order placed within the stream."""
        return (
            self.accounts.read()
            .where("placed > 0")
            .select(
                "order_id",
                when(col("lines") > 0, col("worth"))
                .try_cast(MONEY_SUM)
                .alias("total_price"),
                when(col("payments") > 0, col("paid"))
                .try_cast(MONEY_SUM)
                .alias("paid_amount"),
                "verdict",
            )
        )

    def _post(self, entries: DataFrame, batch_id: int) -> None:
        self.entries.merge(entries, batch_id, delete_when=is_delete())
        deltas = self.entries.net_change(
            batch_id, "order_id", list(_ACCOUNT_TOTAL_COLUMNS)
        )
        existing = exclude_deleted(self.accounts.read_near(deltas, before=batch_id))
        accounts = deltas.join(existing, "order_id", "left").select(
            "order_id",
            *(
                (deltas[name] + zeroifnull(existing[name])).alias(name)
                for name in _ACCOUNT_TOTAL_COLUMNS
            ),
        )
        status_conditions = {
            "UNPAID": col("payments") == 0,
            "NO_TOTAL": col("lines") == 0,
            "UNDERPAID": col("paid") < col("worth"),
            "OVERPAID": col("paid") > col("worth"),
        }
        reconciled = accounts.withColumn(
            "verdict", first_matching_label(status_conditions, "SETTLED")
        )
        self.accounts.merge(
            reconciled, batch_id, delete_when=expr("placed + lines + payments = 0")
        )


@job
def reconcile_payments_stream(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Maintain each new order's total, paid amount and reconciliation status from the order, line and payment topics.

    Order messages carry at most the amounts recorded at checkout. This job computes the actual
    amounts, with updates, refunds and deletes retracting the values they replace.
    """
    output_dir = resolve_output_dir(spark, "payment_book", output)
    ledger = PaymentLedger.open(spark, output_dir)
    ledger.follow(
        read_backlog_stream(spark, data_dir), f"{output_dir}/checkpoint"
    ).drain()
    return ledger.verdicts()
