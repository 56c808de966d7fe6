"""Exact Jaccard comparison between the left and right texts of each candidate group, in tiles of bounded size."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expr, when

from sluicebox.llm.arrays import offsets_to_segment_ids
from sluicebox.llm.pigeonhole import SignatureScheme
from sluicebox.llm.shingles import factorize_shingles
from sluicebox.workspace import ScratchTables

# Fixed overhead added to each text's shingle count when sizing tiles. This bounds the number of texts per tile.
_TEXT_WEIGHT = 256
_MAX_CELLS_PER_BATCH = 2**21


def verify_candidate_links(
    candidates: DataFrame,
    texts: DataFrame,
    scheme: SignatureScheme,
    tile_shingles: int,
    scratch: ScratchTables,
    *,
    spanning: bool,
) -> DataFrame:
    """Return ``group``, ``a`` and ``b`` for each similar pair of a left node and a right node in the same group.

    ``candidates`` has ``group``, ``node``, its ``size`` and a ``left`` flag; ``texts`` has the ``text``
    of each ``node``. With ``spanning``, each tile returns only a spanning forest of its edges, which
    preserves connectivity and keeps the output linear even when all pairs are similar.
    """

    def count_blocks(side_filter: str) -> Column:
        return ceil(
            F.sum(when(expr(side_filter), col("size") + _TEXT_WEIGHT)) / tile_shingles
        )

    def compare_tile(tile: pa.Table) -> pa.Table:
        is_left = tile["left"].to_numpy()
        nodes = tile["node"].to_numpy()
        is_similar = _compute_similarity_mask(
            tile["text"].combine_chunks(), is_left, scheme
        )
        rows, columns = (
            _build_spanning_forest(is_similar) if spanning else np.nonzero(is_similar)
        )
        return pa.table(
            {
                "group": tile["group"].take(0 * rows),
                "a": nodes[is_left][rows],
                "b": nodes[~is_left][columns],
            }
        )

    grid_sizes = (
        candidates.groupBy("group")
        .agg(
            count_blocks("left").alias("n_rows"),
            count_blocks("NOT left").alias("n_columns"),
        )
        .dropna()
    )
    # Spark can split a skewed join partition only if neither side comes directly from an aggregation.
    replicated_df = candidates.join(scratch.staged(grid_sizes), "group").selectExpr(
        "group",
        "node",
        "left",
        "pmod(xxhash64(node), if(left, n_rows, n_columns)) AS own",
        "explode(sequence(0L, if(left, n_columns, n_rows) - 1)) AS other",
    )
    tiles = replicated_df.selectExpr(
        "group",
        "node",
        "left",
        "if(left, own, other) AS i",
        "if(left, other, own) AS j",
    )
    schema = candidates.select("group").schema.add("a", "long").add("b", "long")
    return (
        tiles.join(texts, "node")
        .groupBy("group", "i", "j")
        .applyInArrow(compare_tile, schema)
    )


def _compute_similarity_mask(
    texts: pa.Array, is_left: np.ndarray, scheme: SignatureScheme
) -> np.ndarray:
    """Return a left-by-right mask of similar texts. Intersection sizes come from a product of incidence matrices."""
    shingles, offsets = factorize_shingles(texts, scheme.n_words)
    text_ids = offsets_to_segment_ids(offsets)
    sizes = np.diff(offsets)
    in_left, in_right = np.zeros((2, shingles.max() + 1), bool)
    in_left[shingles[is_left[text_ids]]] = in_right[shingles[~is_left[text_ids]]] = True
    is_shared = in_left & in_right
    text_ids = text_ids[is_shared[shingles]]
    columns = (np.cumsum(is_shared) - 1)[shingles[is_shared[shingles]]]

    intersections = np.zeros((is_left.sum(), (~is_left).sum()), np.int64)
    n_shared = is_shared.sum()
    batch_width = max(_MAX_CELLS_PER_BATCH // len(is_left), 1)
    for start in range(0, n_shared, batch_width):
        in_batch = (columns >= start) & (columns < start + batch_width)
        incidence = np.zeros(
            (len(is_left), min(batch_width, n_shared - start)), np.float32
        )
        incidence[text_ids[in_batch], columns[in_batch] - start] = 1
        intersections += (incidence[is_left] @ incidence[~is_left].T).astype(np.int64)
    return 100 * intersections >= scheme.percent * (
        sizes[is_left, None] + sizes[~is_left] - intersections
    )


def _build_spanning_forest(adjacency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the edges of a spanning forest, linking each row once to every adjacent component of columns."""
    component_ids = np.arange(adjacency.shape[1])
    forest = np.zeros_like(adjacency)
    for row in np.flatnonzero(adjacency.any(axis=1)):
        columns = np.flatnonzero(adjacency[row])
        adjacent_components, first_indices = np.unique(
            component_ids[columns], return_index=True
        )
        forest[row, columns[first_indices]] = True
        component_ids[np.isin(component_ids, adjacent_components)] = (
            adjacent_components[0]
        )
    return np.nonzero(forest)
