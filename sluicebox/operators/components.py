"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from sluicebox.operators.joins import join_dimension
from sluicebox.operators.sizing import min_rows_per_task
from sluicebox.workspace import ScratchTables


def connected_components(
    edges: DataFrame, scratch: ScratchTables | None = None
) -> DataFrame:
    """Return ``node`` and ``component`` for every node connected to another by ``edges`` (columns ``a`` and ``b``).

    A component's ID is one of its nodes. In each iteration, every node merges into whichever of
    itself and its neighbours has the smallest hash. This shrinks any graph, including long chains, by
    a constant factor in expectation, so iterations are logarithmic in number and progressively cheaper.
    Neighbours are aggregated, never collected into lists, so a high-degree node costs no more than its
    edges. Iteration stops once the remaining edge count is small enough for a single task. If ``scratch``
    is given, the result reads from its tables.
    """
    scratch = scratch or ScratchTables()
    edges = scratch.staged(_normalize_edges(edges))
    merge_history: list[DataFrame] = []
    while edges.count() > min_rows_per_task(edges.sparkSession):
        merges = scratch.staged(_select_merge_targets(edges, seed=len(merge_history)))
        merge_history.append(merges)
        previous_edges = edges
        edges = scratch.staged(_contract_edges(edges, merges))
        scratch.release(previous_edges)

    components = _find_components_single_partition(edges)
    for merges in reversed(merge_history):
        final_components = components.toDF("component", "final")
        components = join_dimension(
            merges, final_components, "component", "left"
        ).select("node", coalesce("final", "component").alias("component"))
    return components


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.where("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _select_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    hash_a, hash_b = (xxhash64(lit(seed), endpoint) for endpoint in ("a", "b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"),
        when(hash_a <= hash_b, col("a")).otherwise(col("b")).alias("target"),
        least(hash_a, hash_b).alias("rank"),
    )
    return candidates.groupBy("node").agg(min_by("target", "rank").alias("component"))


def _contract_edges(edges: DataFrame, merges: DataFrame) -> DataFrame:
    contracted = edges
    for endpoint in ("a", "b"):
        contracted = join_dimension(
            contracted,
            merges.toDF(endpoint, f"merged_{endpoint}"),
            endpoint,
            keys_like=edges,
        )
    return _normalize_edges(contracted.selectExpr("merged_a AS a", "merged_b AS b"))


def _find_components_single_partition(edges: DataFrame) -> DataFrame:
    def union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parents: dict[int, int] = {}

        def find_root(node: int) -> int:
            while parents.setdefault(node, node) != node:
                parents[node] = parents[parents[node]]
                node = parents[node]
            return node

        for batch in batches:
            for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
                parents[find_root(b)] = find_root(a)
        nodes = list(parents)
        yield pa.record_batch(
            {
                "node": pa.array(nodes, "int64"),
                "component": pa.array(map(find_root, nodes), "int64"),
            }
        )

    return edges.coalesce(1).mapInArrow(union_find, "node bigint, component bigint")
