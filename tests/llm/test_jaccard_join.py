from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from sluicebox.llm import jobs
from sluicebox.llm.jaccard_join import (
    drop_near_duplicates,
    find_similar_groups,
    find_similar_pairs,
)
from sluicebox.llm.pigeonhole import SignatureScheme
from tests.comparing import sort_rows, collect_tuples
from tests.llm import brute_force
from tests.llm.corpus import (
    mutate_text,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    read_stored_rows,
    with_conflicting_columns,
)

RESULT_COLUMNS = "doc_id", "n_shingles", "component_id"


def families() -> list[tuple[int, str]]:
    """Build clusters of near-duplicates around the similarity threshold, with and without their source document.

    Also includes a transitive chain of overlapping texts, short texts, and texts that share a passage.
    """
    texts = [generate_text(1, 150)] + [
        mutate_text(generate_text(seed, 150), 1 + n % 7, n)
        for seed in (1, 2)
        for n in range(60)
    ]
    texts += [
        mutate_text(generate_text(n, n), n_edits, n)
        for n in range(8, 130, 3)
        for n_edits in (0, 1)
    ]
    chain_words = generate_text("chain", 200).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 100, 4)]
    texts += ["a b", "A\tB", "a b c", "b a", "É", "é"] + [
        f"{generate_text(0, 50)} {generate_text(n, n)}" for n in range(40)
    ]
    return list(enumerate(texts + texts[:5] * 8))


@pytest.mark.parametrize("percent", [30, 60, 80, 90, 100])
def test_probes_find_all_similar_pairs_regardless_of_segment_costs(percent):
    rng = random.Random(percent)
    scheme = SignatureScheme(1, percent)
    universe_sizes = [rng.randint(1, 40) for _ in range(300)]
    subsets = [
        rng.sample(range(n), rng.randint(-(-4 * n // 5), n)) for n in universe_sizes
    ]
    docs = [(0, " ".join(map(str, subset))) for subset in subsets]
    row_ids = list(range(len(docs)))
    batch = pa.record_batch(
        {
            "doc_id": row_ids,
            "digest": row_ids,
            "node": row_ids,
            "text": [text for _, text in docs],
        }
    )

    def collect_keys_by_row(batches):
        keys = [set() for _ in docs]
        for row, row_keys in (
            pair
            for record_batch in batches
            for pair in zip(*record_batch.to_pydict().values())
        ):
            keys[row].update(row_keys)
        return keys

    profiles = next(scheme.profiles([batch])).to_pylist()
    key_counts = Counter(
        key for profile in profiles for key in profile["own"] + profile["above"]
    )
    segment_costs = [
        [
            {"segment": n, "others": (key_counts[key] - 1) * rng.choice([1, 2**30])}
            for n, key in enumerate(segment_keys)
        ]
        for segment_keys in (profile["own"] for profile in profiles)
    ]
    probe_keys = collect_keys_by_row(
        scheme.probes([batch.append_column("shared", pa.array(segment_costs))])
    )
    index_keys = collect_keys_by_row(
        scheme.neighbourhoods([batch], asked=np.array([255], np.uint8))
    )
    pairs = brute_force.similar_rows(docs, 1, percent)
    assert pairs
    for pair in pairs:
        smaller, larger = sorted(pair, key=lambda row: profiles[row]["size"])
        assert probe_keys[larger] & {
            *index_keys[smaller],
            *profiles[smaller]["own"],
            *profiles[smaller]["above"],
        }


def test_job_matches_brute_force(spark, sample_dir):
    expected = brute_force.similar_groups(
        read_stored_rows(sample_dir, "documents", "doc_id", "text"), 3, 90
    )
    assert collect_tuples(jobs.near_duplicate_groups(spark, sample_dir)) == sort_rows(
        expected
    )


def test_groups_match_brute_force_on_edge_cases_and_near_duplicates_with_small_tiles(
    spark, as_if_large
):
    docs = make_edge_case_documents() + families()
    groups_df = find_similar_groups(
        with_conflicting_columns(make_documents_df(spark, docs)), tile_shingles=6000
    )
    assert collect_tuples(groups_df, *RESULT_COLUMNS) == sort_rows(
        brute_force.similar_groups(docs, 5, 80)
    )


def test_similar_pairs_include_every_edge_between_distinct_texts(spark):
    boundary_docs = [
        (900, "a b c d e f g h i j k l"),
        (901, "a b c d e f g h i j k"),
        (902, "a b c d e f g h i j"),
    ]
    docs = families() + boundary_docs
    edges, members = find_similar_pairs(
        make_documents_df(spark, docs), shingle_words=3, min_percent=90
    )
    node_by_doc_id = dict(collect_tuples(members))
    edges = collect_tuples(edges)
    expected_pairs = (
        {node_by_doc_id[docs[a][0]], node_by_doc_id[docs[b][0]]}
        for a, b in brute_force.similar_rows(docs, 3, 90)
    )
    assert edges == sorted(
        {tuple(sorted(pair)) for pair in expected_pairs if len(pair) == 2}
    )
    assert (node_by_doc_id[900], node_by_doc_id[901]) in edges and (
        node_by_doc_id[901],
        node_by_doc_id[902],
    ) not in edges


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = generate_text(1, 200)
    expected = [
        (2, mutate_text(text, 1, 0)),
        (3, generate_text(2, 50)),
        (3, generate_text(3, 50)),
        (None, generate_text(4, 9)),
        (7, None),
        (8, ""),
    ]
    docs = with_conflicting_columns(
        make_documents_df(
            spark,
            [(5, text), (None, text), (3, text.title()), *expected, *expected[:2]],
        )
    )
    deduplicated_df = drop_near_duplicates(docs, shingle_words=1, min_percent=60)
    assert deduplicated_df.columns == docs.columns and collect_tuples(
        deduplicated_df, "doc_id", "text"
    ) == sort_rows(expected)


@pytest.mark.parametrize("docs", [[], [(1, None), (2, None)]])
def test_handles_empty_input_and_all_null_text(spark, docs):
    assert collect_tuples(
        find_similar_groups(make_documents_df(spark, docs)), *RESULT_COLUMNS
    ) == [(doc_id, 0, doc_id) for doc_id, _ in docs]
