from __future__ import annotations

import zlib
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sluicebox.llm import jobs
from sluicebox.llm.bit_packing import pack_bits, unpack_bits, min_bit_width
from sluicebox.llm.tables import BYTE_BPE_FILE, tokenizer_path
from sluicebox.llm.token_encoder import TokenEncoder
from sluicebox.llm.token_store import write_token_store
from tests.comparing import sort_rows, collect_tuples
from tests.llm.brute_force import null_first
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    read_stored_rows,
    with_conflicting_columns,
)

FRAGMENTS = [
    *"ab1 \n\t.,!?;:'é  \u0085×日😀\x1c",
    "  ",
    "'s",
    "'ll",
    "<|endoftext|>",
    "the",
]


@pytest.fixture(scope="module", params=[BYTE_BPE_FILE, "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = Path(tokenizer_path(request.param)).read_text(encoding="utf-8")
    return TokenEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def reference_token_ids(texts, end_id):
    tokenizer = Tokenizer.from_file(tokenizer_path(BYTE_BPE_FILE))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for text in texts
    ]


@pytest.mark.parametrize("width", range(1, 33))
def test_bit_packing_is_compact_and_round_trips_from_any_offset(width):
    values = np.random.default_rng(width).integers(2**width, size=101)
    payload = pack_bits(values, width)
    assert int.from_bytes(payload, "little") == sum(
        int(value) << width * n for n, value in enumerate(values)
    )
    assert len(payload) == -(-101 * width // 8)
    for start, count in [(0, 101), (13, 9), (100, 1), (50, 0)]:
        assert (
            unpack_bits(payload, width, start, count).tolist()
            == values[start : start + count].tolist()
        )


def test_bit_width_is_minimal_and_overflow_raises():
    assert [min_bit_width(n) for n in (1, 2, 3, 32_000, 2**16, 2**16 + 1)] == [
        1,
        1,
        2,
        15,
        16,
        17,
    ]
    with pytest.raises(ValueError):
        pack_bits(np.array([8]), 3)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(encoders, texts):
    ids, offsets = encoders[0].encode(pa.array(texts))
    expected = [
        encoders[1].encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


def test_job_matches_reference_tokenizer(spark, sample_dir):
    doc_ids, texts = zip(
        *sorted(read_stored_rows(sample_dir, "documents", "doc_id", "text"))
    )
    encoded = reference_token_ids(texts, 2)
    checksums = [zlib.crc32(np.array(ids, "<u4").tobytes()) for ids in encoded]
    expected = zip(
        doc_ids, accumulate(map(len, encoded), initial=0), map(len, encoded), checksums
    )
    assert collect_tuples(jobs.packed_tokens(spark, sample_dir)) == list(expected)


def test_17_bit_store_round_trips_edge_cases_and_supports_random_access(
    spark, tmp_path, as_if_large
):
    docs = make_edge_case_documents() + [
        (doc_id, generate_text(doc_id, 20)) for doc_id in range(60, 0, -1)
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, docs))
    path = str(tmp_path / "store")
    store = write_token_store(
        docs_df, path, tokenizer_path(BYTE_BPE_FILE), end_id=2**16, block_tokens=200
    )
    starts, doc_ids, payloads = zip(
        *collect_tuples(store.documents(), "start", "doc_id", "ids")
    )
    encoded = [np.frombuffer(payload, "<u4").tolist() for payload in payloads]
    expected = zip(
        (doc_id for doc_id, _ in docs),
        reference_token_ids((text for _, text in docs), 2**16),
    )
    assert sort_rows(zip(doc_ids, encoded)) == sort_rows(expected)
    assert list(doc_ids) == sorted(doc_ids, key=null_first)
    assert list(starts) == list(accumulate(map(len, encoded[:-1]), initial=0))

    all_tokens = [token for ids in encoded for token in ids]
    for start, count in [
        (0, len(all_tokens)),
        (777, 1),
        (150, 3000),
        (len(all_tokens) - 2, 9),
    ]:
        assert store.read(start, count).tolist() == all_tokens[start : start + count]


def test_handles_empty_input(spark, tmp_path):
    store = write_token_store(
        make_documents_df(spark, []),
        str(tmp_path / "store"),
        tokenizer_path(BYTE_BPE_FILE),
        end_id=2,
    )
    assert store.documents().count() == len(store.read(0, 5)) == 0
