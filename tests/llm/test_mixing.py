from __future__ import annotations

from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from sluicebox.llm import jobs
from sluicebox.llm.apportionment import (
    allocate_capped_shares,
    apportion_sainte_lague,
    compute_shard_quotas,
)
from sluicebox.llm.mixing import plan_mix
from tests.comparing import sort_rows, collect_tuples
from tests.llm.brute_force import words
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    read_stored_rows,
    with_conflicting_columns,
)


def make_documents_with_source(spark, rows):
    return make_documents_df(spark, rows, source=pa.string())


def assert_near_targets(report: pa.Table, block_tokens: int) -> None:
    token_totals = Counter()
    for source, target, size, tokens in collect_tuples(
        report, "source", "target", "size", "taken"
    ):
        assert 0 <= tokens <= 2 * size
        token_totals[source, target] += tokens
    assert all(
        abs(tokens - target) <= block_tokens
        for (_, target), tokens in token_totals.items()
    )


@given(
    st.lists(st.integers(0, 1000), min_size=1, max_size=6).filter(any),
    st.integers(0, 120),
)
def test_sainte_lague_assigns_seats_to_highest_quotients(votes, n_seats):
    seats = [0] * len(votes)
    for _ in range(n_seats):
        seats[
            max(
                range(len(votes)),
                key=lambda party: Fraction(votes[party], 2 * seats[party] + 1),
            )
        ] += 1
    assert apportion_sainte_lague(np.array(votes, float), n_seats).tolist() == seats


def test_shard_quotas_preserve_global_proportions():
    quotas = compute_shard_quotas(np.array([5e12, 2e12, 1e12 + 77]), 128, 7)
    assert np.ptp(quotas.sum(axis=0)) <= 1 and np.ptp(quotas, axis=1).max() <= 2


def test_redistributes_excess_until_no_share_exceeds_its_cap():
    weights = np.array([5.0, 2, 1])
    caps = np.array([10.0, 30, 100])
    assert allocate_capped_shares(80, weights, caps).tolist() == [10, 30, 40]
    assert allocate_capped_shares(999, weights, caps).tolist() == [10, 30, 100]


def test_job_meets_token_targets(spark, sample_dir):
    report = jobs.source_mix(spark, sample_dir).toArrow()
    docs = read_stored_rows(sample_dir, "documents", "doc_id", "text")
    assert collect_tuples(report, "doc_id", "size") == sort_rows(
        (doc_id, len(words(text))) for doc_id, text in docs
    )
    assert_near_targets(report, 128)


def test_assigns_source_weights_in_code_point_order_with_nulls_last(spark):
    docs_df = make_documents_with_source(
        spark, [(1, generate_text(0, 100), source) for source in (None, "é", "a", "B")]
    )
    targets = collect_tuples(
        jobs.plan_training_mix(docs_df).sources, "source", "target"
    )
    assert targets == [
        (None, 200),
        ("B", 200),
        ("a", pytest.approx(400 / 3)),
        ("é", pytest.approx(200 / 3)),
    ]


def test_handles_edge_cases_and_skewed_source(spark, as_if_large):
    rows = [
        (*doc, [None, "odd"][len(doc[1] or "") % 2])
        for doc in make_edge_case_documents()
    ] + [(1, "", "wordless")]
    rows += [
        (doc_id, generate_text(doc_id, 5 + doc_id % 50), "hot") for doc_id in range(900)
    ]
    docs_df = with_conflicting_columns(make_documents_with_source(spark, rows))
    weights = {"hot": 1, "odd": 2, None: 2, "wordless": 9}
    mix = plan_mix(docs_df, weights, block_tokens=16)
    report = mix.report().toArrow()
    assert collect_tuples(report, "doc_id", "size") == sort_rows(
        (doc_id, len(words(text))) for doc_id, text, _ in rows
    )
    assert_near_targets(report, 16)
    assert collect_tuples(report) == collect_tuples(
        plan_mix(docs_df.repartition(5), weights, block_tokens=16).report()
    )

    hot_rows = [
        row[1:]
        for row in collect_tuples(report, "source", "size", "taken", "copies")
        if row[0] == "hot"
    ]
    assert sum(tokens != size * copies for size, tokens, copies in hot_rows) <= 2
    mixed = mix.apply(docs_df).toArrow()
    expected = [
        (doc_id, copy)
        for doc_id, copies in collect_tuples(report, "doc_id", "copies")
        for copy in range(copies)
    ]
    assert collect_tuples(mixed, "doc_id", "copy") == sort_rows(expected)
    assert set(mixed["shard"].to_pylist()) == set(range(8))


def test_handles_empty_input(spark):
    docs_df = make_documents_with_source(spark, [])
    mix = jobs.plan_training_mix(docs_df)
    assert mix.report().count() == mix.apply(docs_df).count() == 0


def test_raises_when_max_sources_is_exceeded(spark):
    with pytest.raises(ValueError, match="more than 1 sources"):
        plan_mix(
            make_documents_with_source(spark, [(1, "a", "x"), (2, "b", "y")]),
            {},
            max_sources=1,
        )
