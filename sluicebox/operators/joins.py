"""A many-to-one join that handles data skew by salting hot keys."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from sluicebox.operators.sizing import is_broadcastable
from sluicebox.session import shuffle_partitions

MAX_HOT_KEYS = 1000
SALT_COLUMN = "_salt"
_SAMPLE_FRACTION = 0.02
_MIN_SAMPLED_ROWS = 5


def sample_rows(df: DataFrame) -> DataFrame:
    return df.sample(_SAMPLE_FRACTION, seed=0)


class HotKeys(NamedTuple):
    """Skewed keys, identified by their ``xxhash64``, each salted into ``ways`` buckets.

    The choice of keys affects only performance, never results.
    """

    hashes: Sequence[int] = ()
    ways: int = 1

    @classmethod
    def among(cls, sample: DataFrame, keys: Sequence[str]) -> HotKeys:
        """Detect the keys in a sample that would each fill at least a quarter of an average shuffle partition."""
        counts = (
            sample.select(xxhash64(*keys).alias("key_hash")).rollup("key_hash").count()
        )
        top_counts = dict(counts.orderBy(desc("count")).take(MAX_HOT_KEYS + 1))
        sample_size = top_counts.pop(None, 0)
        num_partitions = shuffle_partitions(sample.sparkSession)
        threshold = max(sample_size / (4 * num_partitions), _MIN_SAMPLED_ROWS)
        return cls(
            [key_hash for key_hash, count in top_counts.items() if count >= threshold],
            num_partitions,
        )

    def shares(self, keys: Sequence[Column | str]) -> Column:
        """Return the number of salt buckets for each row's key: ``ways`` for a hot key, otherwise 1."""
        return when(xxhash64(*keys).isin(list(self.hashes)), self.ways).otherwise(1)


def dealt(facts: DataFrame, num_buckets: Column) -> DataFrame:
    """Assign each row to a salt bucket by hashing its content, so that task retries are deterministic."""
    return facts.withColumn(SALT_COLUMN, pmod(F.hash(*facts.columns), num_buckets))


def copied(dimension: DataFrame, num_buckets: Column) -> DataFrame:
    """Replicate each row across all salt buckets of its key."""
    return dimension.withColumn(SALT_COLUMN, explode(sequence(lit(0), num_buckets - 1)))


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    keys_like: DataFrame | None = None,
    broadcast: bool = True,
) -> DataFrame:
    """Join ``facts`` to a ``dimension`` that has one row per key.

    A dimension within the broadcast threshold is broadcast. Otherwise, the facts of each hot key
    (including null) are salted across all partitions, and only those keys' dimension rows are
    replicated. Hot keys are detected from a sample of the facts. If the facts are expensive to
    compute, pass a stored table with the same skew as ``keys_like`` to sample instead.

    The threshold is compared with the compressed size, and the in-memory hash table is many times
    larger. Disable ``broadcast`` for a dimension that has about as many rows as the facts.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot keep unmatched dimension rows: {how}")
    keys = [on] if isinstance(on, str) else list(on)
    if not broadcast:
        dimension = dimension.hint("merge")
    elif is_broadcastable(dimension):
        return facts.join(F.broadcast(dimension), keys, how)

    hot_keys = HotKeys.among(
        sample_rows(facts if keys_like is None else keys_like), keys
    )
    if not hot_keys.hashes:
        return facts.join(dimension, keys, how)
    num_buckets = hot_keys.shares(keys)
    return (
        dealt(facts, num_buckets)
        .join(copied(dimension, num_buckets), [*keys, SALT_COLUMN], how)
        .drop(SALT_COLUMN)
    )


def anti_join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left`` whose key is not in ``right``, using null-safe equality."""
    right_keys = right.select(*(col(key).alias(f"_taken_{key}") for key in keys))
    return left.join(
        right_keys,
        [col(key).eqNullSafe(col(f"_taken_{key}")) for key in keys],
        "left_anti",
    )
