"""The two sequential steps of ``allocation``, which run on executors."""

from collections.abc import Iterator

import pyarrow as pa

from sluicebox.operators.sequences import CHUNK_COLUMN


def serve_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Allocate stock to sorted requests, starting each chunk from its own ``start`` stock.

    Only one batch is held in memory at a time.
    """
    current_chunk, stock = None, 0
    for batch in batches:
        requests = zip(
            *(
                batch[name].to_numpy().tolist()
                for name in ("product_id", CHUNK_COLUMN, "start", "units")
            )
        )
        accepted, stock_left = [], []
        for product_id, chunk_id, start_stock, units in requests:
            if (product_id, chunk_id) != current_chunk:
                current_chunk = (product_id, chunk_id)
                stock = start_stock
            is_accepted = units <= stock or units <= 0
            if is_accepted:
                stock -= units
            accepted.append(is_accepted)
            stock_left.append(stock)
        result = batch.append_column("accepted", pa.array(accepted, pa.bool_()))
        yield result.append_column("stock_left", pa.array(stock_left, pa.int64()))


def chain_trials(trials: pa.Table) -> pa.Table:
    """Propagate one product's stock through the trial allocations of its chunks.

    Adds each chunk's opening stock as ``start``, and whether its trial is valid for that stock as
    ``holds``. A trial remains valid if the stock is at most ``spare`` units below the ``tried``
    stock and fewer than ``lacking`` units above it. After an invalid trial, the stock is an
    estimate: a difference no larger than the chunk's ``refusals`` is assumed to be absorbed, and a
    larger one is carried forward.
    """
    trials = trials.sort_by(CHUNK_COLUMN)
    stock = trials["tried"][0].as_py()
    start_stocks, valid_flags = [], []
    for trial in trials.to_pylist():
        stock_delta = stock - trial["tried"]
        still_accepted = trial["spare"] is None or -stock_delta <= trial["spare"]
        still_rejected = trial["lacking"] is None or stock_delta < trial["lacking"]
        is_valid = still_accepted and still_rejected
        start_stocks.append(stock)
        valid_flags.append(is_valid)
        closing_stock = trial["tried"] - trial["taken"]
        if is_valid:
            stock = closing_stock + stock_delta
        elif abs(stock_delta) <= trial["refusals"]:
            stock = closing_stock
        else:
            stock = max(closing_stock + stock_delta, min(closing_stock, 0))
    return trials.append_column(
        "start", pa.array(start_stocks, pa.int64())
    ).append_column("holds", pa.array(valid_flags))
