from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from sluicebox.llm import jobs, neighbours
from sluicebox.llm.neighbours import Quantizer, build_index, find_nearest_neighbours
from tests.comparing import collect_tuples
from tests.llm.corpus import read_stored_rows, with_conflicting_columns


def embeddings(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    )


def compute_recall(results: list[tuple], rows: list[tuple], k: int) -> float:
    """Check the ranks and scores of the returned neighbours, then return recall@k against an exact search."""
    ids, vectors = map(np.array, zip(*rows))
    index_by_id = {vec_id: i for i, vec_id in enumerate(ids)}
    hits = 0
    query_ids = [vec_id for vec_id in ids if vec_id % 20 == 0]
    for query_id in query_ids:
        scores = (vectors * vectors[index_by_id[query_id]]).sum(axis=1)
        expected_ids = [
            vec_id for vec_id in ids[np.lexsort((ids, -scores))] if vec_id != query_id
        ][:k]
        _, ranks, actual_ids, actual_scores = zip(
            *(row for row in results if row[0] == query_id)
        )
        assert list(ranks) == list(range(1, k + 1)) and list(actual_scores) == sorted(
            actual_scores, reverse=True
        )
        assert actual_scores == pytest.approx(
            [scores[index_by_id[vec_id]] for vec_id in actual_ids], abs=1e-12
        )
        hits += len(set(expected_ids) & set(actual_ids))
    return hits / (k * len(query_ids))


def test_job_meets_recall_threshold(spark, sample_dir):
    rows = read_stored_rows(sample_dir, "embeddings", "vec_id", "embedding")
    assert (
        compute_recall(
            collect_tuples(jobs.vector_neighbours(spark, sample_dir)), rows, 20
        )
        >= 0.98
    )


def test_recall_across_blocks_with_varying_norms_and_duplicate_vectors(spark):
    rng = np.random.default_rng(0)
    vectors = (rng.standard_normal((1500, 24)) + 0.5) * rng.lognormal(0, 0.5, (1500, 1))
    vectors[::3] = 3 * vectors[0]
    rows = list(enumerate(vectors.tolist()))
    embeddings_df = embeddings(spark, rows)
    result_df = find_nearest_neighbours(
        build_index(embeddings_df),
        embeddings_df.where("vec_id % 20 = 0"),
        10,
        block_bytes=8 * 24 * 300,
    )
    assert compute_recall(collect_tuples(result_df), rows, 10) >= 0.98


def test_bounds_prune_most_exact_dot_products(monkeypatch):
    vectors = np.random.default_rng(1).standard_normal((5000, 64))
    batch = pa.record_batch({"vec_id": range(5000), "vector": list(vectors)})
    quantizer = Quantizer(np.zeros(64), 256, 0)
    codes = pa.Table.from_batches(quantizer.encode([batch]))
    original_products = neighbours._products
    pair_counts = []
    monkeypatch.setattr(
        neighbours,
        "_products",
        lambda *args: pair_counts.append(len(args[1])) or original_products(*args),
    )
    neighbours._search_block(codes[:50], codes, quantizer, 10, 2.5)
    assert 50 * 10 <= sum(pair_counts) < 0.1 * 50 * 5000


def test_handles_invalid_vectors_and_ties(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (2, [2.0]),
        (2, [2.0]),
        (4, [-1.0, 1.0]),
        (None, [9.0, 9.0]),
    ]
    embeddings_df = embeddings(
        spark,
        rows + [(20 * (i + 1), vector) for i, vector in enumerate(invalid_vectors)],
    )
    result_df = find_nearest_neighbours(
        build_index(embeddings_df), embeddings_df.where("vec_id % 20 = 0"), 20
    )
    assert collect_tuples(result_df) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 4, -1.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_neighbours_without_candidates(spark, rows):
    embeddings_df = embeddings(spark, rows)
    assert (
        find_nearest_neighbours(build_index(embeddings_df), embeddings_df, 5).count()
        == 0
    )
