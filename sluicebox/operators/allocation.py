"""Exact first-come, first-served stock allocation that avoids sending a hot product to a single task.

Whether a request can be filled depends on every earlier decision. A hot product's queue is therefore
split into chunks (runs), which are evaluated speculatively in parallel, each from an estimate of its
starting stock. Each trial also reports the range of starting stocks that give the same decisions. Chaining
the trials confirms or corrects the estimates, and only the runs whose start fell outside that range are
retried. Each pass resolves at least one more run per product. A few passes usually resolve them all,
because once stock runs low, later decisions soon stop depending on the starting stock.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    when,
    zeroifnull,
)

from sluicebox.operators import serving
from sluicebox.operators.sequences import IS_CHUNKED_COLUMN, CHUNK_COLUMN, ChunkedWindow
from sluicebox.workspace import ScratchTables

# Pickle by value so that executors can run the allocation without having this package installed.
cloudpickle.register_pickle_by_value(serving)

_RUN_KEY = ["product_id", CHUNK_COLUMN]
_RUN_KEY_SCHEMA = f"product_id bigint, {CHUNK_COLUMN} int"
_ALLOCATION_SCHEMA = f"{_RUN_KEY_SCHEMA}, order_id bigint, units bigint, start bigint, accepted boolean, stock_left bigint"
_TRIAL_SCHEMA = f"{_RUN_KEY_SCHEMA}, tried bigint, taken bigint, refusals bigint, spare bigint, lacking bigint"
_CHAINED_TRIAL_SCHEMA = f"{_TRIAL_SCHEMA}, start bigint, holds boolean"


def allocate_stock(requests: ChunkedWindow) -> DataFrame:
    """Return each request from ``stock.build_stock_requests`` with ``accepted`` and the ``stock_left`` after it."""
    runs = requests.runs.withColumn("start", col("opening_stock").cast("bigint"))
    if requests.has_cuts:
        starting_stocks = broadcast(
            _compute_starting_stocks(requests).withColumnRenamed("start", "settled")
        )
        runs = runs.join(starting_stocks, _RUN_KEY, "left").withColumn(
            "start", coalesce("settled", "start")
        )
    return _allocate_runs(runs, requests).select(
        "product_id", "order_id", "units", "accepted", "stock_left"
    )


def _compute_starting_stocks(requests: ChunkedWindow) -> DataFrame:
    """Compute the exact stock at the ``start`` of each run of the chunked queues.

    Estimates and trials have one row per run, so ``sequences.MAX_CHUNK_BOUNDARIES`` bounds the data that is
    broadcast and chained. The chunked queues are staged with their run assignments, so that no pass rescans
    the other requests or recomputes the chunk boundaries.
    """
    scratch = ScratchTables()
    chunked_df = scratch.staged(requests.runs.where(IS_CHUNKED_COLUMN))
    preceding_runs = (
        Window.partitionBy("product_id")
        .orderBy(CHUNK_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    stock_if_all_accepted = col("opening_stock") - zeroifnull(
        F.sum("units").over(preceding_runs)
    )
    pending_df = (
        chunked_df.groupBy(*_RUN_KEY, "opening_stock")
        .agg(F.sum("units").alias("units"))
        .withColumn(
            "start", greatest(stock_if_all_accepted, least("opening_stock", lit(0)))
        )
    )
    chained_df, resolved_df = None, None
    while True:
        trials = _try(
            chunked_df.join(broadcast(pending_df.select(*_RUN_KEY, "start")), _RUN_KEY),
            requests,
        )
        trials = (
            trials
            if resolved_df is None
            else trials.unionByName(resolved_df.select(*trials.columns))
        )
        stale_dfs = [] if chained_df is None else [chained_df]
        chained_df = scratch.staged(
            trials.groupBy("product_id").applyInArrow(
                serving.chain_trials, _CHAINED_TRIAL_SCHEMA
            )
        )
        scratch.release(*stale_dfs)
        resolved_df = chained_df.where("holds")
        pending_df = chained_df.where("NOT holds")
        if pending_df.isEmpty():
            scratch.release(chunked_df)
            return chained_df.select(*_RUN_KEY, "start")


def _try(runs: DataFrame, requests: ChunkedWindow) -> DataFrame:
    """Run a trial allocation and summarize each run.

    Returns the starting stock ``tried``, the units ``taken``, the number of ``refusals``, the minimum stock left
    after an accepted request for at least one unit (``spare``) and the minimum shortfall of a refusal (``lacking``).
    """
    accepted = col("accepted")
    units = col("units")
    stock_left = col("stock_left")
    return (
        _allocate_runs(runs, requests)
        .groupBy(*_RUN_KEY, col("start").alias("tried"))
        .agg(
            F.sum(when(accepted, units).otherwise(0)).alias("taken"),
            count_if(~accepted).alias("refusals"),
            F.min(when(accepted & (units > 0), stock_left)).alias("spare"),
            F.min(when(~accepted, units - stock_left)).alias("lacking"),
        )
    )


def _allocate_runs(runs: DataFrame, requests: ChunkedWindow) -> DataFrame:
    sorted_df = runs.repartition(*_RUN_KEY).sortWithinPartitions(
        *_RUN_KEY, *requests.order
    )
    return sorted_df.select(*_RUN_KEY, "order_id", "units", "start").mapInArrow(
        serving.serve_runs, _ALLOCATION_SCHEMA
    )
