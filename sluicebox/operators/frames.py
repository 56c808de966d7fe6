"""General-purpose DataFrame helpers."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit

from sluicebox.schemas import Table


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each column to its keyword, for use in ``select``, ``agg`` and ``struct``."""
    return [column.alias(name) for name, column in columns.items()]


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap an expensive expression in a generator to block predicate pushdown.

    Each filter pushed through a plain projection would evaluate the expression again.
    """
    return explode(array(expr))


def conform_table(
    df: DataFrame,
    table: Table,
    defaults: Mapping[str, Column] | None = None,
    renames: Mapping[str, str] | None = None,
) -> DataFrame:
    """Conform a DataFrame with an older schema to exactly the declared columns and types of ``table``.

    ``renames`` maps old names to new ones. Renames and defaults only supply missing columns;
    nulls in existing columns are preserved.
    """
    renamed = df.withColumnsRenamed(
        {old: new for old, new in (renames or {}).items() if new not in df.columns}
    )
    column_exprs = {**(defaults or {}), **{name: col(name) for name in renamed.columns}}
    return renamed.select(
        *(
            column_exprs.get(name, lit(None)).cast(dtype).alias(name)
            for name, dtype in table.columns.items()
        )
    )
