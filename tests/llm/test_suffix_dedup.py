from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql.functions import xxhash64

from sluicebox.llm import jobs
from sluicebox.llm.difference_cover import (
    _reduced_depth,
    _build_merge_tuples,
    _sample_triples,
    merged_ranks,
)
from sluicebox.llm.frames import text_or_empty
from sluicebox.llm.suffix_dedup import drop_repeated_passages
from sluicebox.llm.tuple_ranks import lexicographic_ranks, compress_array, unpacked
from tests.comparing import sort_rows, collect_tuples
from tests.llm.brute_force import remove_repeated_passages
from tests.llm.corpus import (
    mutate_text,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    read_stored_rows,
    with_conflicting_columns,
)


def dense_ranks(values: list) -> list[int]:
    rank_by_value = {value: rank for rank, value in enumerate(sorted(set(values)))}
    return [rank_by_value[value] for value in values]


def assert_matches_brute_force(spark, docs, **options) -> dict:
    docs_df = make_documents_df(spark, docs)
    sorted_docs = list(
        map(tuple, docs_df.orderBy("doc_id", xxhash64(text_or_empty())).collect())
    )
    result = drop_repeated_passages(
        with_conflicting_columns(docs_df), **options
    ).collect()
    actual = [
        (row.doc_id, list(map(tuple, row.spans)), bytes(row.kept)) for row in result
    ]
    assert sort_rows(actual) == sort_rows(
        remove_repeated_passages(sorted_docs, options["min_bytes"])
    )
    return {doc_id: spans for doc_id, spans, _ in actual}


@pytest.mark.parametrize("bits", [1, 8, 23, 47, 63])
def test_ranks_and_compresses_tuples_at_any_bit_width(bits):
    rng = np.random.default_rng(bits)
    fields = rng.choice(rng.integers(2**bits, size=3), (5, 400))
    assert unpacked(compress_array(fields)).tolist() == fields.tolist()
    assert lexicographic_ranks(fields).tolist() == dense_ranks(
        list(zip(*fields.tolist()))
    )


@pytest.mark.parametrize("depth", [5, 6, 7, 10, 32])
def test_merging_by_sample_ranks_orders_all_suffixes_across_blocks(depth):
    texts = [bytes(random.Random(n).choices(b"a\0", [4, 1], k=n)) for n in range(1, 50)]
    blocks = [
        {"values": compress_array(np.frombuffer(text, np.uint8))} for text in texts
    ]
    triples = [list(zip(*_sample_triples(block, depth).tolist())) for block in blocks]
    sample_ranks = dense_ranks(
        [
            tuple(block_triples[start : start + _reduced_depth(depth)])
            for block_triples in triples
            for start in range(len(block_triples))
        ]
    )
    for block, block_ranks in zip(
        blocks, np.split(sample_ranks, np.cumsum(list(map(len, triples))))
    ):
        block["names"] = compress_array(block_ranks)
    prefixes = [
        text[start : start + depth].ljust(depth, b"\0")
        for text in texts
        for start in range(len(text))
    ]
    assert merged_ranks(
        np.hstack([_build_merge_tuples(block, depth) for block in blocks])
    ).tolist() == dense_ranks(prefixes)


def test_job_matches_brute_force(spark, sample_dir):
    docs = sorted(read_stored_rows(sample_dir, "documents", "doc_id", "text"))
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for (_, text), (doc_id, spans, deduplicated) in zip(
            docs, remove_repeated_passages(docs, 100)
        )
    ]
    assert collect_tuples(jobs.passage_dedup(spark, sample_dir)) == expected


def test_handles_edge_cases_and_duplicate_passages_across_many_blocks(
    spark, as_if_large
):
    min_length_passage = hashlib.sha512(b"limit").hexdigest()[:100]
    texts = [
        f"[{min_length_passage}]",
        f"({min_length_passage})",
        f"<{min_length_passage[:99]}>",
        "z" * 100,
        "y" * 101,
        "né" * 4000,
    ]
    texts += [
        f"{generate_text(n, n)} {mutate_text(generate_text('shared', 250), n % 4, n)} {generate_text(-n, 9)}"
        for n in range(60)
    ]
    docs = [*enumerate(texts + texts[6:9] * 5), *make_edge_case_documents()]
    spans = assert_matches_brute_force(spark, docs, min_bytes=100, block_bytes=400)
    assert [spans[doc_id] for doc_id in range(6)] == [
        [],
        [(1, 101)],
        [],
        [],
        [(1, 101)],
        [(3, 12_000)],
    ]


@pytest.mark.parametrize("min_bytes", [3, 17, 107])
def test_matches_brute_force_for_varying_min_bytes_on_binary_alphabet(spark, min_bytes):
    texts = ["".join(random.Random(n).choices("ab", k=n)) for n in range(0, 400, 13)]
    texts += [f"{text[n:]}a{text}" for n, text in enumerate(texts)]
    assert_matches_brute_force(
        spark, list(enumerate(texts)), min_bytes=min_bytes, block_bytes=512
    )


@pytest.mark.parametrize("docs", [[], [(1, generate_text(1, 300))]])
def test_handles_input_without_duplicates(spark, docs):
    assert_matches_brute_force(spark, docs, min_bytes=100)
