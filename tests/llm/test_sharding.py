from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pytest

from sluicebox.llm import jobs
from sluicebox.llm.sharding import write_shuffled_shards
from tests.comparing import sort_rows, collect_tuples
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    read_stored_rows,
    with_conflicting_columns,
)


def assert_shards_balanced_and_contiguous(
    shard_slots: list[tuple[int, int]], n_shards: int
) -> None:
    counts = Counter(shard for shard, _ in shard_slots)
    shard_sizes = [counts[shard] for shard in range(n_shards)]
    assert max(shard_sizes) - min(shard_sizes) <= 1
    assert sorted(shard_slots) == [
        (shard, slot) for shard in range(n_shards) for slot in range(shard_sizes[shard])
    ]


def test_job_writes_each_document_exactly_once(spark, sample_dir):
    manifest = jobs.shuffled_shards(spark, sample_dir).toArrow()
    texts = [
        (doc_id, text.encode())
        for doc_id, text in read_stored_rows(sample_dir, "documents", "doc_id", "text")
    ]
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "rows", None)
        for doc_id, text in texts
    ]
    assert collect_tuples(
        manifest, "doc_id", "size", "text_crc32", "law", "grown_shard"
    ) == sort_rows(expected)
    assert_shards_balanced_and_contiguous(collect_tuples(manifest, "shard", "slot"), 40)


@pytest.mark.parametrize(
    "docs, n_shards",
    [(make_edge_case_documents(), 3), (make_edge_case_documents(), 20), ([], 3)],
)
def test_preserves_edge_case_rows(spark, tmp_path, docs, n_shards):
    shards = write_shuffled_shards(
        with_conflicting_columns(make_documents_df(spark, docs)),
        str(tmp_path / "out"),
        n_shards,
    ).toArrow()
    assert collect_tuples(shards, "doc_id", "text", "a.b") == sort_rows(
        (*doc, "theirs") for doc in docs
    )
    assert_shards_balanced_and_contiguous(
        collect_tuples(shards, "shard", "slot"), n_shards
    )


def test_order_is_random_and_depends_on_seed_not_partitioning(spark, tmp_path):
    docs_df = make_documents_df(spark, [(doc_id, "same text") for doc_id in range(600)])

    def get_shuffled_ids(dir_name, df, seed):
        shards_df = write_shuffled_shards(df, str(tmp_path / dir_name), 4, seed=seed)
        return [
            doc_id
            for _, _, doc_id in collect_tuples(shards_df, "shard", "slot", "doc_id")
        ]

    baseline_ids = get_shuffled_ids("first", docs_df, 1)
    assert (
        baseline_ids
        == get_shuffled_ids("dealt anew", docs_df.repartition(7), 1)
        != get_shuffled_ids("reseeded", docs_df, 2)
    )
    assert abs(np.corrcoef(baseline_ids, range(600))[0, 1]) < 0.15


def test_duplicate_rows_in_skewed_bucket_are_spread_across_all_shards(spark, tmp_path):
    docs_df = make_documents_df(
        spark, [(None, "flood")] * 1500 + [(doc_id, "other") for doc_id in range(3000)]
    )
    shards_df = write_shuffled_shards(
        docs_df, str(tmp_path / "out"), 5, bucket_bytes=4000
    )
    assert_shards_balanced_and_contiguous(collect_tuples(shards_df, "shard", "slot"), 5)
    duplicate_counts = [
        count
        for _, count in collect_tuples(
            shards_df.where("text = 'flood'").groupBy("shard").count()
        )
    ]
    assert sum(duplicate_counts) == 1500 and all(
        220 < count < 380 for count in duplicate_counts
    )


def test_lower_max_tasks_writes_fewer_files_in_same_order(spark, tmp_path):
    docs_df = make_documents_df(
        spark, [(doc_id, generate_text(doc_id, 5)) for doc_id in range(600)]
    )
    many_tasks_df, few_tasks_df = (
        write_shuffled_shards(
            docs_df,
            f"{tmp_path}/{max_tasks}",
            4,
            bucket_bytes=2000,
            max_tasks=max_tasks,
        )
        for max_tasks in (99, 3)
    )
    assert collect_tuples(few_tasks_df) == collect_tuples(many_tasks_df)
    assert len(few_tasks_df.inputFiles()) == 3 + 4 - 1 < len(many_tasks_df.inputFiles())
