"""Upserts and deletes on plain Parquet, which does not support MERGE."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lit, zeroifnull

from sluicebox.operators.changes import get_latest_records
from sluicebox.operators.joins import anti_join_null_safe
from sluicebox.operators.sizing import (
    compute_covering_ranges,
    estimate_size_bytes,
    is_broadcastable,
)
from sluicebox.schemas import to_ddl
from sluicebox.sinks.tables import SUCCESS_MARKER, write_with_success_marker
from sluicebox.sources.tables import create_empty_df
from sluicebox.workspace import glob_paths

DELETED_COLUMN = "_deleted"
_BATCH_COLUMN = "_batch"
_INITIAL_LOAD_BATCH_ID = -1
_SNAPSHOTS_DIR = "snapshots"
# Compaction rewrites the snapshot once the accumulated changes reach this fraction of its size.
_REWRITE_THRESHOLD = 0.25
_KEYS_PER_RANGE = 4096


class _TableVersion(NamedTuple):
    """Batch ids of a snapshot, its latest minor compaction (``fold``) and subsequent merges. Each is optional."""

    snapshot: int | None
    fold: int | None = None
    batches: Sequence[int] = ()

    @property
    def folds(self) -> str:
        return f"folds/since_{'start' if self.snapshot is None else self.snapshot}"

    @property
    def base(self) -> int | None:
        return self.snapshot if self.fold is None else self.fold

    @property
    def log(self) -> str:
        return f"changes/since_{'start' if self.base is None else self.base}"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, stored as a snapshot plus a change log.

    The cost of a batch scales with the batch size, not the table size. A merge writes only its own
    rows, to a directory named after its batch id, so it is idempotent. Files are sorted by key, so
    ``read_near`` skips all Parquet pages except those near the requested keys. After ``compact_every``
    batches the changes are compacted into one directory (minor compaction), or into a new snapshot
    if they are large relative to the current one. Incomplete writes are ignored, and superseded
    directories can be left to the storage retention policy.
    """

    spark: SparkSession
    path: str
    columns: Mapping[str, str]
    keys: Sequence[str]
    compact_every: int = 20

    def load(self, df: DataFrame) -> None:
        """Write the initial snapshot, unless the table has already been written to."""
        if self.last_batch() is None:
            self._write(
                self._by_key_range(df.withColumn(DELETED_COLUMN, lit(False))),
                _SNAPSHOTS_DIR,
                _INITIAL_LOAD_BATCH_ID,
            )

    def merge(
        self, df: DataFrame, batch_id: int, delete_when: Column | None = None
    ) -> None:
        """Upsert ``df`` (one row per key), deleting keys where ``delete_when`` is true. Later batches take precedence."""
        is_deleted = lit(False) if delete_when is None else delete_when.eqNullSafe(True)
        version = self._version(before=batch_id)
        self._write(df.withColumn(DELETED_COLUMN, is_deleted), version.log, batch_id)
        if len(version.batches) + 1 >= self.compact_every:
            self._compact(batch_id)

    def read(self, before: float = math.inf) -> DataFrame:
        """Read the current table, or its state prior to batch ``before``."""
        return exclude_deleted(self.read_with_deleted(before))

    def read_with_deleted(
        self, before: float = math.inf, build_filter: Callable[[], Column] | None = None
    ) -> DataFrame:
        """Like ``read``, but include a tombstone for each deleted key, flagged in ``DELETED_COLUMN``.

        Unless the table is small enough to broadcast, only rows matching the predicate from ``build_filter``
        are read. If one version of a key matches the predicate, all its later versions must match too.
        """
        version = self._version(before)
        snapshot, changes = self._parts(version)
        if build_filter and not is_broadcastable(snapshot.union(changes)):
            condition = build_filter()
            snapshot = snapshot.where(condition)
            changes = changes.where(condition)
        latest = (
            changes
            if version.fold is None and len(version.batches) < 2
            else get_latest_records(changes, self.keys, _BATCH_COLUMN)
        )
        if version.snapshot is not None:
            latest = anti_join_null_safe(snapshot, changes, self.keys).unionByName(
                latest
            )
        return latest.drop(_BATCH_COLUMN)

    def read_near(self, lookup_df: DataFrame, before: float = math.inf) -> DataFrame:
        """Like ``read_with_deleted``, but pruned to key ranges that cover ``lookup_df``.

        Ranges are on the first key column, which must be an integer. Other keys may also be returned.
        """
        key = self.keys[0]

        def build_key_range_filter() -> Column:
            ranges = compute_covering_ranges(lookup_df, col(key), _KEYS_PER_RANGE)
            return expr(
                " OR ".join(f"{key} BETWEEN {low} AND {high}" for low, high in ranges)
                or "false"
            )

        return self.read_with_deleted(before, build_key_range_filter)

    def net_change(
        self, batch_id: int, group_col: str, measures: Sequence[str]
    ) -> DataFrame:
        """Return one merge's net change to the sum of each measure, per affected non-null ``group_col`` value."""
        batch_df = self._scan([f"{self._version(before=batch_id).log}/{batch_id}"])
        replaced_df = exclude_deleted(self.read_near(batch_df, before=batch_id)).join(
            batch_df, list(self.keys), "left_semi"
        )
        retractions = replaced_df.select(
            group_col, *((col(name) * expr("-1L")).alias(name) for name in measures)
        )
        additions = exclude_deleted(batch_df).select(group_col, *measures)
        sums = (zeroifnull(F.sum(name)).alias(name) for name in measures)
        return (
            additions.unionByName(retractions)
            .where(isnotnull(group_col))
            .groupBy(group_col)
            .agg(*sums)
        )

    def last_batch(self) -> int | None:
        """Return the last committed batch id (-1 for the initial load), or None if there is none."""
        version = self._version(before=math.inf)
        return max(version.batches, default=version.base)

    def _compact(self, batch_id: int) -> None:
        version = self._version(before=batch_id + 1)
        if version.base == batch_id:
            return
        snapshot, changes = self._parts(version)
        if estimate_size_bytes(changes) < _REWRITE_THRESHOLD * estimate_size_bytes(
            snapshot
        ):
            self._write(
                self._by_key_range(
                    get_latest_records(changes, self.keys, _BATCH_COLUMN)
                ),
                version.folds,
                batch_id,
            )
        else:
            self._write(
                self._by_key_range(self.read_with_deleted(batch_id + 1)),
                _SNAPSHOTS_DIR,
                batch_id,
            )

    def _version(self, before: float) -> _TableVersion:
        version = _TableVersion(
            max(self._finished(_SNAPSHOTS_DIR, before), default=None)
        )
        version = version._replace(
            fold=max(self._finished(version.folds, before), default=None)
        )
        return version._replace(batches=self._finished(version.log, before))

    def _parts(self, version: _TableVersion) -> tuple[DataFrame, DataFrame]:
        """Return the snapshot rows and the changes written since the snapshot."""
        snapshot_dirs = (
            [] if version.snapshot is None else [f"{_SNAPSHOTS_DIR}/{version.snapshot}"]
        )
        compacted_dirs = (
            [] if version.fold is None else [f"{version.folds}/{version.fold}"]
        )
        return self._scan(snapshot_dirs), self._scan(
            compacted_dirs
            + [f"{version.log}/{batch_id}" for batch_id in version.batches]
        )

    def _finished(self, subdir: str, before: float = math.inf) -> list[int]:
        markers = glob_paths(self.spark, f"{self.path}/{subdir}/*/{SUCCESS_MARKER}")
        return [
            batch_id
            for batch_id in (int(marker.split("/")[-2]) for marker in markers)
            if batch_id < before
        ]

    def _scan(self, subdirs: Sequence[str]) -> DataFrame:
        schema = to_ddl(
            {**self.columns, DELETED_COLUMN: "boolean", _BATCH_COLUMN: "bigint"}
        )
        if not subdirs:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{subdir}" for subdir in subdirs)
        )

    def _by_key_range(self, df: DataFrame) -> DataFrame:
        return df if is_broadcastable(df) else df.repartitionByRange(*self.keys)

    def _write(self, df: DataFrame, subdir: str, batch_id: int) -> None:
        cast_exprs = [
            f"CAST(`{name}` AS {data_type}) AS `{name}`"
            for name, data_type in self.columns.items()
        ]
        sorted_df = df.selectExpr(
            *cast_exprs, DELETED_COLUMN, f"{batch_id}L AS {_BATCH_COLUMN}"
        ).sortWithinPartitions(*self.keys)
        write_with_success_marker(sorted_df.write, f"{self.path}/{subdir}/{batch_id}")


def exclude_deleted(df: DataFrame) -> DataFrame:
    """Filter out tombstones and drop the deletion flag column."""
    return df.where(~col(DELETED_COLUMN)).drop(DELETED_COLUMN)
