"""Shuffle a corpus into equal-sized shards with a two-pass external shuffle.

The first pass partitions the records by a seeded hash into buckets that fit in memory. The second
applies a Fisher-Yates shuffle to each bucket and writes it. The concatenated buckets form a uniformly
random permutation of the corpus, and each shard is a contiguous range of that permutation.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    expr,
    first,
    isnull,
    lit,
    octet_length,
    pmod,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import StringType

from sluicebox.llm.frames import (
    unnest_input_columns,
    nest_input_columns,
    text_or_empty,
    with_offsets,
)
from sluicebox.operators.joins import MAX_HOT_KEYS
from sluicebox.session import shuffle_partitions
from sluicebox.workspace import ScratchTables

RECORD_OVERHEAD_BYTES = 16
_MIN_BUCKETS_PER_SHARD = 2
_COPIES_PER_ROW = 1024


def record_size() -> Column:
    return octet_length(text_or_empty()).cast("long") + RECORD_OVERHEAD_BYTES


def write_shuffled_shards(
    docs: DataFrame,
    path: str,
    n_shards: int,
    *,
    seed: int = 0,
    bucket_bytes: int = 2**24,
    max_tasks: int = 2**15,
) -> DataFrame:
    """Write the shuffled documents to the new directory ``path``, partitioned by shard, and read them back.

    Adds ``shard`` and ``slot``, the row's consecutive index within its shard. Shard sizes differ by at
    most one row, and with fewer rows than shards the trailing shards are empty. The order depends only
    on the rows and the parameters, not on input partitioning or cluster size.

    Every row is written exactly once, regardless of nulls or text length. Duplicate rows each get their
    own slot, and a row with enough duplicates to overflow a bucket is salted across all buckets.

    A large corpus has millions of buckets, so at most ``max_tasks`` tasks each process a contiguous range
    of them. This limits the number of shuffle blocks and output files without changing the order.
    """
    if n_shards < 1 or max_tasks < 1 or seed < 0:
        raise ValueError(
            "need at least one shard and one task, and a seed that is not negative"
        )
    spark = docs.sparkSession
    records_df = nest_input_columns(docs, record_size().alias("size")).withColumn(
        "draw", _seeded_row_hash(docs, seed)
    )
    with ScratchTables() as scratch:
        hashes_df = scratch.staged(records_df.drop("row"))
        n_rows, n_bytes = hashes_df.agg(count("*"), F.sum("size")).first()
        n_buckets = max(
            math.ceil((n_bytes or 0) / bucket_bytes), _MIN_BUCKETS_PER_SHARD * n_shards
        )
        hot_keys = _find_hot_keys(hashes_df, bucket_bytes)
        buckets_per_task = math.ceil(n_buckets / max_tasks)

        def assign_buckets(df: DataFrame) -> DataFrame:
            return _salt_hot_keys(df, hot_keys).withColumn(
                "bucket", pmod("draw", lit(n_buckets)).cast("int")
            )

        def group_by_bucket(df: DataFrame) -> GroupedData:
            with_task_df = df.withColumn(
                "task", expr(f"int(bucket div {buckets_per_task})")
            )
            return with_task_df.repartitionById(
                math.ceil(n_buckets / buckets_per_task), "task"
            ).groupBy("task", "bucket")

        def shuffle_bucket(bucket: pa.Table, bucket_offset: pa.Table) -> pa.Table:
            # NumPy's shuffle is Fisher-Yates. Sort by row hash first so that task retries are deterministic.
            order = pc.sort_indices(bucket["draw"]).to_numpy().copy()
            np.random.default_rng([seed, bucket_offset["bucket"][0].as_py()]).shuffle(
                order
            )
            shard, slot = _assign_shard_slots(
                bucket_offset["offset"][0].as_py() + np.arange(len(order)),
                n_rows,
                n_shards,
            )
            return pa.table(
                {"row": bucket["row"].take(order), "shard": shard, "slot": slot}
            )

        offsets_df = with_offsets(
            assign_buckets(hashes_df).groupBy("bucket").count(),
            "bucket",
            "count",
            n_buckets,
        )
        schema = (
            records_df.select("row").schema.add("shard", "integer").add("slot", "long")
        )
        shuffled_df = (
            group_by_bucket(assign_buckets(records_df))
            .cogroup(group_by_bucket(offsets_df))
            .applyInArrow(shuffle_bucket, schema)
        )
        shards_df = unnest_input_columns(
            shuffled_df, shard=col("shard"), slot=col("slot")
        )
        shards_df.sortWithinPartitions("shard", "slot").write.partitionBy(
            "shard"
        ).parquet(path, compression="zstd")
    return spark.read.schema(shards_df.schema).parquet(path)


def _seeded_row_hash(docs: DataFrame, seed: int) -> Column:
    """Return a seeded hash of all columns. Non-strings are serialised to JSON, since not all types are hashable."""
    typed_columns = ((col("row")[field.name], field.dataType) for field in docs.schema)
    hash_inputs = (
        (
            struct(isnull(column), column)
            if isinstance(data_type, StringType)
            else to_json(array(column))
        )
        for column, data_type in typed_columns
    )
    return xxhash64(lit(seed), *hash_inputs)


def _find_hot_keys(hashes_df: DataFrame, bucket_bytes: int) -> list[int]:
    """Return the hashes of rows whose duplicates alone would overflow a bucket."""
    totals_df = hashes_df.groupBy("draw").agg(
        count("*").alias("copies"), F.sum("size").alias("bytes")
    )
    hot_keys_df = totals_df.where((col("copies") > 1) & (col("bytes") > bucket_bytes))
    return [
        row.draw
        for row in hot_keys_df.orderBy(desc("bytes"), "draw").take(MAX_HOT_KEYS)
    ]


def _salt_hot_keys(df: DataFrame, hot_keys: list[int]) -> DataFrame:
    """Give each duplicate of a hot row its own hash: count the duplicates, then regenerate them with an index as salt."""
    if not hot_keys:
        return df
    is_hot = col("draw").isin(hot_keys)
    first_values = (first(name).alias(name) for name in df.columns if name != "draw")
    indexed_df = (
        df.where(is_hot)
        .groupBy("draw")
        .agg(count("*").alias("copies"), *first_values)
        .withColumn(
            "first", explode(expr(f"sequence(0L, copies - 1, {_COPIES_PER_ROW}L)"))
        )
        .repartition(shuffle_partitions(df.sparkSession), "draw", "first")
        .withColumn(
            "copy",
            explode(
                expr(f"sequence(first, least(first + {_COPIES_PER_ROW}, copies) - 1)")
            ),
        )
    )
    return df.where(~is_hot).union(
        indexed_df.withColumn("draw", xxhash64("draw", "copy")).select(df.columns)
    )


def _assign_shard_slots(
    positions: np.ndarray, n_rows: int, n_shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Map global positions to (shard, slot). The first ``n_rows % n_shards`` shards each get one extra row."""
    base_size, remainder = divmod(n_rows, n_shards)
    shard = np.where(
        positions < remainder * (base_size + 1),
        positions // (base_size + 1),
        (positions - remainder) // max(base_size, 1),
    )
    return shard.astype(np.int32), positions - shard * base_size - np.minimum(
        shard, remainder
    )
