"""Maximum inner product search using one-bit quantization (RaBitQ; Gao and Long, SIGMOD 2024).

Each vector is centred, randomly rotated and quantized to its sign bits. Together with a few scalars,
those bits give an unbiased estimate of any inner product and an error bound. Only vectors whose upper
bound reaches a query's current k-th best score are scored exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    xxhash64,
)

from sluicebox.llm.arrays import to_binary_array, changes, flatten_text_bytes
from sluicebox.session import shuffle_partitions
from sluicebox.workspace import staged

_CODES_SCHEMA = "vec_id long, vector array<double>, code binary, scale double, error double, shift double"
_MAX_ESTIMATES_PER_BATCH = 2**20


@dataclass(frozen=True)
class Quantizer:
    centre: np.ndarray
    n_bits: int
    seed: int

    def rotation(self) -> np.ndarray:
        """Return a matrix with orthonormal rows that pads to ``n_bits`` dimensions and rotates uniformly at random."""
        gaussian = np.random.default_rng(self.seed).standard_normal(
            (self.n_bits, len(self.centre))
        )
        q, r = np.linalg.qr(gaussian)
        return (q * np.sign(np.diag(r))).T

    def encode(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add the packed sign bits and the scalars used to estimate ``<q, v>``.

        With ``r = q - centre``, the estimate is ``scale * <rotated r, signs> + shift + <q, centre>``,
        and its standard deviation is at most ``error * |r|``.
        """
        rotation = self.rotation()
        for batch in batches:
            residuals = (
                _to_padded_matrix(batch["vector"], len(self.centre)) - self.centre
            )
            rotated = residuals @ rotation
            norms = np.linalg.norm(residuals, axis=1)
            l1_norms = np.abs(rotated).sum(axis=1)
            scale = norms * np.divide(
                norms, l1_norms, out=np.zeros_like(norms), where=l1_norms > 0
            )
            error = np.sqrt(
                np.maximum(self.n_bits * scale**2 - norms**2, 0) / (self.n_bits - 1)
            )
            packed = np.packbits(rotated > 0, axis=1)
            codes = to_binary_array(
                packed.ravel(), packed.shape[1] * np.arange(len(batch) + 1)
            ).cast(pa.binary())
            code_columns = {
                "code": codes,
                "scale": scale,
                "error": error,
                "shift": residuals @ self.centre,
            }
            yield pa.record_batch(
                {"vec_id": batch["vec_id"], "vector": batch["vector"], **code_columns}
            )


@dataclass(frozen=True)
class CodeIndex:
    codes: DataFrame
    quantizer: Quantizer


def filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``vector`` for the rows that are valid for search.

    Drops rows with a null id, and vectors that are null, empty, all zero or contain a null or
    non-finite component. Duplicate ids are resolved by keeping the lexicographically largest vector.
    """
    vectors = embeddings.select(
        col("vec_id").cast("long"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = forall("vector", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    valid_vectors = vectors.where(
        col("vec_id").isNotNull() & is_finite & exists("vector", lambda x: x != 0)
    )
    return valid_vectors.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def build_index(
    embeddings: DataFrame, *, min_bits: int = 256, seed: int = 0
) -> CodeIndex:
    """Build a quantized index of the valid ``vec_id`` and ``embedding`` rows. Shorter vectors are zero-padded.

    Codes have one bit per dimension and at least ``min_bits`` bits. The estimation error is inversely
    proportional to the square root of the code length.
    """
    vectors = staged(filter_valid_vectors(embeddings))
    means = vectors.select(posexplode("vector")).groupBy("pos").agg(avg("col"))
    centroid = np.array([mean for _, mean in sorted(means.collect())] or [0.0])
    quantizer = Quantizer(
        centroid, 64 * math.ceil(max(len(centroid), min_bits) / 64), seed
    )
    return CodeIndex(
        staged(vectors.mapInArrow(quantizer.encode, _CODES_SCHEMA)), quantizer
    )


def find_nearest_neighbours(
    index: CodeIndex,
    queries: DataFrame,
    k: int,
    *,
    confidence: float = 2.5,
    block_bytes: int = 2**23,
) -> DataFrame:
    """Return each query's top ``k`` matches by inner product: ``query_id``, ``rank``, ``vec_id`` and exact ``score``.

    Queries follow the schema and rules of ``filter_valid_vectors`` and never match their own id. Ties
    are broken by the smaller id. A query with fewer than ``k`` candidates returns all of them, and one
    with none returns no rows. A true neighbour is missed only if its estimation error exceeds
    ``confidence`` standard deviations.

    Each task searches one query block against one index block, of at most ``block_bytes``.
    Rows are hash-partitioned into blocks by id, so duplicate vectors do not cause skew.
    """
    spark = queries.sparkSession
    quantizer = index.quantizer
    valid_queries = staged(filter_valid_vectors(queries))
    rows_per_block = max(block_bytes // (8 * len(quantizer.centre)), 1)
    n_index_blocks = max(math.ceil(index.codes.count() / rows_per_block), 1)
    n_query_blocks = math.ceil(
        max(
            valid_queries.count() / rows_per_block,
            spark.sparkContext.defaultParallelism / n_index_blocks,
        )
    )
    n_partitions = max(
        shuffle_partitions(spark), math.isqrt(n_index_blocks * n_query_blocks)
    )

    def group_by_block_pair(
        rows: DataFrame,
        block_col: str,
        n_blocks: int,
        other_col: str,
        n_other_blocks: int,
    ) -> GroupedData:
        bucketed = rows.withColumn(
            block_col, pmod(xxhash64("vec_id"), lit(n_blocks)).cast("int")
        )
        replicated = bucketed.withColumn(
            other_col, explode(sequence(lit(0), lit(n_other_blocks - 1)))
        )
        return replicated.repartition(
            n_partitions, "query_block", "index_block"
        ).groupBy("query_block", "index_block")

    def search(query_block: pa.Table, index_block: pa.Table) -> pa.Table:
        return _search_block(query_block, index_block, quantizer, k, confidence)

    candidates = (
        group_by_block_pair(
            valid_queries, "query_block", n_query_blocks, "index_block", n_index_blocks
        )
        .cogroup(
            group_by_block_pair(
                index.codes,
                "index_block",
                n_index_blocks,
                "query_block",
                n_query_blocks,
            )
        )
        .applyInArrow(search, "query_id long, vec_id long, score double")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def _search_block(
    queries: pa.Table, codes: pa.Table, quantizer: Quantizer, k: int, confidence: float
) -> pa.Table:
    results = [
        pa.table(
            {
                "query_id": np.empty(0, np.int64),
                "vec_id": np.empty(0, np.int64),
                "score": np.empty(0),
            }
        )
    ]
    if not len(queries) or not len(codes):
        return results[0]
    ids, scale, error, shift = (
        codes[name].to_numpy() for name in ("vec_id", "scale", "error", "shift")
    )
    vectors, query_vectors = (
        _to_padded_matrix(table["vector"].combine_chunks(), len(quantizer.centre))
        for table in (codes, queries)
    )
    bits = np.unpackbits(flatten_text_bytes(codes["code"].combine_chunks())[0]).reshape(
        len(ids), -1
    )
    signs = np.array([-1, 1], np.float32)[bits]
    rotation = quantizer.rotation()
    batch_size = max(_MAX_ESTIMATES_PER_BATCH // len(ids), 1)

    for start in range(0, len(query_vectors), batch_size):
        query_ids = queries["vec_id"][start : start + batch_size].to_numpy()
        query_batch = query_vectors[start : start + batch_size]
        residuals = query_batch - quantizer.centre
        norms = np.linalg.norm(residuals, axis=1, keepdims=True)
        directions = (residuals / np.where(norms > 0, norms, 1)) @ rotation
        upper_bounds = norms * (
            (directions.astype(np.float32) @ signs.T) * scale + confidence * error
        )
        upper_bounds += shift + (query_batch @ quantizer.centre)[:, None]

        # Score the vectors with the highest upper bounds exactly to get a pruning threshold for the rest.
        shortlist_size = min(2 * k + 1, len(ids))
        shortlist = np.argpartition(upper_bounds, -shortlist_size, axis=1)[
            :, -shortlist_size:
        ]
        scores = np.where(
            ids[shortlist] == query_ids[:, None],
            -np.inf,
            np.einsum("qd,qnd->qn", query_batch, vectors[shortlist]),
        )
        threshold = np.sort(scores, axis=1)[:, -min(k, shortlist_size), None]
        rows, columns = np.nonzero(
            ~(upper_bounds < threshold - 1e-9 * np.abs(threshold))
            & (ids != query_ids[:, None])
        )

        exact_scores = _products(query_batch, rows, vectors, columns)
        order = np.lexsort((ids[columns], -exact_scores, rows))
        positions = np.arange(len(order))
        top_k = order[
            positions
            - np.maximum.accumulate(np.where(changes(rows[order]), positions, 0))
            < k
        ]
        results.append(
            pa.table(
                {
                    "query_id": query_ids[rows[top_k]],
                    "vec_id": ids[columns[top_k]],
                    "score": exact_scores[top_k],
                }
            )
        )
    return pa.concat_tables(results)


def _products(
    left: np.ndarray, rows: np.ndarray, right: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute the inner products of the given row pairs. Summation order is fixed, so equal vectors tie exactly."""
    products = np.empty(len(rows))
    batch_size = max(_MAX_ESTIMATES_PER_BATCH // left.shape[1], 1)
    for start in range(0, len(rows), batch_size):
        batch = slice(start, start + batch_size)
        products[batch] = (left[rows[batch]] * right[columns[batch]]).sum(axis=1)
    return products


def _to_padded_matrix(vectors: pa.ListArray, n_dimensions: int) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padded or truncated to ``n_dimensions``.

    Truncation is safe because components beyond the index's dimensions would only be multiplied by zeros.
    """
    lengths = np.diff(vectors.offsets.to_numpy())
    matrix = np.zeros((len(vectors), max(n_dimensions, lengths.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :n_dimensions]
