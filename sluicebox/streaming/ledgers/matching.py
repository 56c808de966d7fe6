"""Stream-stream join of new orders with their payments."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnotnull, lit, when

from sluicebox.defaults import PAYMENT_GRACE
from sluicebox.functions.status import is_successful
from sluicebox.operators.changes import (
    decode_table_changes,
    is_delete,
    is_insert,
    decode_multi_table_changes,
    prefilter_inserts,
)
from sluicebox.operators.envelopes import is_table_topic
from sluicebox.operators.frames import conform_table, union_all
from sluicebox.operators.joins import SALT_COLUMN, HotKeys, copied, dealt, sample_rows
from sluicebox.registry import job
from sluicebox.schemas import (
    ID,
    MESSAGES,
    MONEY,
    ORDERS,
    PAYMENTS,
    TEXT,
    TIME,
    Table,
    to_ddl,
)
from sluicebox.sinks.tables import overwrite_directory, write_batch
from sluicebox.sources.messages import read_backlog_stream
from sluicebox.sources.tables import read_table, read_output_or_empty
from sluicebox.streaming.running import Stream, foreach_batch_stream
from sluicebox.streaming.state import bound_lateness, drop_redeliveries
from sluicebox.workspace import cached, resolve_output_dir, load_or_create_json

_ORDER_COLUMNS = {"order_id": ID, "order_lsn": "bigint", "created_at": TIME}
_PAYMENT_COLUMNS = {"payment_id": ID, "payment_lsn": "bigint", "paid_at": TIME}
PAYMENT_OUTCOMES = Table(
    "payment_outcomes",
    {**_ORDER_COLUMNS, **_PAYMENT_COLUMNS, "amount": MONEY, "outcome": TEXT},
)


def extract_placed_orders(messages: DataFrame) -> DataFrame:
    inserts = decode_table_changes(
        prefilter_inserts(messages), ORDERS, ["created_at"]
    ).where(is_insert())
    return inserts.selectExpr(
        "order_id", "lsn AS order_lsn", "created_at", "msg_offset"
    ).dropna()


def extract_successful_payments(messages: DataFrame) -> DataFrame:
    return (
        decode_table_changes(
            messages, PAYMENTS, ["order_id", "amount", "status", "created_at"]
        )
        .where(~is_delete() & is_successful())
        .dropna(subset=["order_id", "created_at"])
        .selectExpr(
            "order_id",
            "payment_id",
            "lsn AS payment_lsn",
            "created_at AS paid_at",
            "amount",
            "msg_offset",
        )
    )


def match_payments(
    messages: DataFrame,
    output_dir: str,
    checkpoint: str,
    allowed_lateness: timedelta | None,
    grace: timedelta = PAYMENT_GRACE,
    hot: HotKeys = HotKeys(),
) -> Stream:
    """Append a PAID row for each payment made within ``grace`` of its order, and an UNPAID row if there is none.

    Outcomes are written to ``output_dir/outcomes``, and each batch's new orders to ``output_dir/placed``.
    An order is marked unpaid once both topics have advanced ``allowed_lateness`` past its grace period.
    Without a watermark a payment can always still arrive, so ``finalize_outcomes`` marks the unpaid orders.

    ``hot`` lists skewed (topic, order id) keys. Rows on the skewed side are salted into buckets, and the
    other side's rows are replicated to each bucket. State is keyed by salt, so ``hot`` must stay the
    same for the lifetime of the checkpoint.
    """
    order_buckets, payment_buckets = (
        hot.shares([lit(table.topic), "order_id"]) for table in (ORDERS, PAYMENTS)
    )

    def prepare_join_side(
        df: DataFrame, dedup_keys: list[str], own_buckets: Column, other_buckets: Column
    ) -> DataFrame:
        deduplicated = drop_redeliveries(
            bound_lateness(df, dedup_keys[-1], allowed_lateness), dedup_keys
        )
        return copied(
            dealt(deduplicated, own_buckets).withColumnRenamed(SALT_COLUMN, "share"),
            other_buckets,
        )

    placed_orders = extract_placed_orders(messages)
    orders = prepare_join_side(
        placed_orders, list(_ORDER_COLUMNS), order_buckets, payment_buckets
    )
    payments = prepare_join_side(
        extract_successful_payments(messages),
        list(_PAYMENT_COLUMNS),
        payment_buckets,
        order_buckets,
    )
    payments = payments.withColumnsRenamed(
        {"order_id": "paid_order", "share": "payment_share", SALT_COLUMN: "order_share"}
    )
    deadline = col("created_at") + expr(f"INTERVAL '{grace.total_seconds():f}' SECOND")
    join_conditions = [
        col("order_id") == col("paid_order"),
        col("share") == col("order_share"),
        col(SALT_COLUMN) == col("payment_share"),
        col("paid_at").between(col("created_at"), deadline),
    ]
    joined = orders.join(
        payments, join_conditions, "inner" if allowed_lateness is None else "left_outer"
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as cached_batch:
            write_batch(
                _derive_outcomes(cached_batch.where("joined"), payment_buckets),
                f"{output_dir}/outcomes",
                batch_id,
            )
            write_batch(
                cached_batch.where("joined IS NULL").select(*_ORDER_COLUMNS),
                f"{output_dir}/placed",
                batch_id,
            )

    combined = union_all(
        [
            joined.selectExpr(
                *_ORDER_COLUMNS, *_PAYMENT_COLUMNS, "amount", "true AS joined"
            ),
            placed_orders.select(*_ORDER_COLUMNS),
        ]
    )
    return foreach_batch_stream(combined, process_batch, checkpoint, "append")


def _derive_outcomes(joined: DataFrame, num_buckets: Column) -> DataFrame:
    """Label the joined rows as PAID or UNPAID.

    An order's salted copies all expire in the same batch, and it is unpaid only if none of them matched a payment.
    """
    is_paid = isnotnull("payment_id")
    resolved = (
        joined.groupBy(*_ORDER_COLUMNS, *_PAYMENT_COLUMNS, "amount")
        .count()
        .where(is_paid | (col("count") == num_buckets))
    )
    return conform_table(
        resolved,
        PAYMENT_OUTCOMES,
        {"outcome": when(is_paid, "PAID").otherwise("UNPAID")},
    )


def finalize_outcomes(spark: SparkSession, output_dir: str) -> DataFrame:
    """Write the orders still pending at the end of the input as UNPAID, and return all outcomes.

    These rows go to a separate directory, which is overwritten if the stream resumes and ends again.
    """
    outcomes = read_output_or_empty(
        spark, f"{output_dir}/outcomes", PAYMENT_OUTCOMES.schema
    ).select(*PAYMENT_OUTCOMES.columns)
    placed_orders = (
        read_output_or_empty(spark, f"{output_dir}/placed", to_ddl(_ORDER_COLUMNS))
        .select(*_ORDER_COLUMNS)
        .distinct()
    )
    pending_orders = placed_orders.join(
        outcomes.select(*_ORDER_COLUMNS).distinct(), list(_ORDER_COLUMNS), "left_anti"
    )
    unpaid = conform_table(pending_orders, PAYMENT_OUTCOMES, {"outcome": lit("UNPAID")})
    return outcomes.unionByName(
        overwrite_directory(unpaid, f"{output_dir}/unpaid_at_end")
    )


@job
def match_payments_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    grace: timedelta = PAYMENT_GRACE,
    allowed_lateness: timedelta | None = None,
    output: str | None = None,
) -> DataFrame:
    """Match each new order with the payments made in its grace period, or mark it unpaid if there are none."""

    def find_hot_orders() -> HotKeys:
        sample = sample_rows(read_table(spark, data_dir, MESSAGES))
        changes = decode_multi_table_changes(
            sample, [ORDERS, PAYMENTS], ORDERS.fields(["order_id"])
        )
        return HotKeys.among(
            changes.where(is_table_topic(PAYMENTS) | is_insert()), ["topic", "order_id"]
        )

    output_dir = resolve_output_dir(spark, "payment_matches", output)
    hot_keys = HotKeys(
        *load_or_create_json(spark, f"{output_dir}/hot_orders", find_hot_orders)
    )
    messages = read_backlog_stream(spark, data_dir)
    match_payments(
        messages,
        output_dir,
        f"{output_dir}/checkpoint",
        allowed_lateness,
        grace,
        hot_keys,
    ).drain()
    return finalize_outcomes(spark, output_dir)
