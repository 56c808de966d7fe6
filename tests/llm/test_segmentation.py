from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
import sentencepiece

from sluicebox.llm import jobs
from sluicebox.llm.lattice import Vocabulary
from sluicebox.llm.segmentation import decode_pieces, sample_segmentations
from sluicebox.llm.tables import SENTENCEPIECE_FILE, tokenizer_path
from tests.comparing import collect_tuples
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    read_stored_rows,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model_file():
    return tokenizer_path(SENTENCEPIECE_FILE)


@pytest.fixture(scope="module")
def library(model_file):
    return sentencepiece.SentencePieceProcessor(model_file=model_file)


@pytest.fixture(scope="module")
def probabilities(model_file, library):
    """Return a function that computes the probability of every segmentation of a text."""
    log_weights = Vocabulary.load(model_file).log_weights

    def enumerate_segmentations(text):
        splits = (
            (library.piece_to_id(text[:end]), text[end:])
            for end in range(1, len(text) + 1)
        )
        return (
            [
                (piece_id, *tail)
                for piece_id, suffix in splits
                if piece_id
                for tail in enumerate_segmentations(suffix)
            ]
            if text
            else [()]
        )

    def compute_probabilities(text, alpha):
        weights = {
            ids: math.exp(alpha * log_weights[list(ids)].sum())
            for ids in enumerate_segmentations(library.normalize(text))
        }
        return {ids: weight / sum(weights.values()) for ids, weight in weights.items()}

    return compute_probabilities


def test_job_returns_distinct_encodings_that_sentencepiece_decodes(
    spark, sample_dir, library
):
    texts = dict(read_stored_rows(sample_dir, "documents", "doc_id", "text"))
    samples = defaultdict(list)
    for row in jobs.sampled_pieces(spark, sample_dir).toArrow().to_pylist():
        assert row["round_trip"] and library.decode(row["ids"]) == texts[row["doc_id"]]
        assert (
            row["n_tokens"] == len(row["ids"]) and -math.inf < row["log_inclusion"] <= 0
        )
        samples[row["doc_id"]].append(tuple(row["ids"]))
    assert samples.keys() == texts.keys() and all(
        len(set(encodings)) == 2 for encodings in samples.values()
    )


def test_returns_each_segmentation_once_when_n_samples_exceeds_total(
    spark, model_file, probabilities
):
    expected = probabilities("then a", 0.5)
    rows = sample_segmentations(
        make_documents_df(spark, [(1, "then a")]), model_file, n_samples=99
    ).collect()
    assert len(rows) == len(expected) and {row.log_inclusion for row in rows} == {0}
    assert {tuple(row.ids): math.exp(row.log_prob) for row in rows} == pytest.approx(
        expected
    )


def test_distribution_matches_sampling_without_replacement(
    spark, model_file, probabilities
):
    n, probs = 6000, probabilities("in a", 0.15)
    docs_df = make_documents_df(spark, [(doc_id, "in a") for doc_id in range(n)])
    frequencies = Counter()
    weighted_estimates = Counter()
    for row in sample_segmentations(
        docs_df, model_file, n_samples=3, alpha=0.15
    ).collect():
        frequencies[row.sample, tuple(row.ids)] += 1 / n
        weighted_estimates[tuple(row.ids)] += (
            math.exp(row.log_prob - row.log_inclusion) / n
        )
    for ids, p in probs.items():
        second_draw_prob = sum(
            q * p / (1 - q) for other_ids, q in probs.items() if other_ids != ids
        )
        assert [
            frequencies[0, ids],
            frequencies[1, ids],
            weighted_estimates[ids],
        ] == pytest.approx([p, second_draw_prob, p], abs=0.025)


def test_samples_depend_on_key_and_seed_but_not_on_other_rows(spark, model_file):
    docs = [(doc_id, generate_text(doc_id // 2, 80)) for doc_id in range(10)]

    def collect_samples(rows, **options):
        return collect_tuples(
            sample_segmentations(make_documents_df(spark, rows), model_file, **options),
            "doc_id",
            "sample",
            "ids",
        )

    all_samples = collect_samples(docs)
    assert (
        all_samples[6:8]
        == collect_samples(docs[3:4])
        != collect_samples(docs[3:4], seed=1)
    )
    assert all_samples[0][2] != all_samples[2][2]


def test_edge_case_texts_round_trip(spark, model_file):
    docs = make_edge_case_documents() + [
        (1, " "),
        (2, "x" * 5000),
        (3, "<s> <0x41> </s>"),
    ]
    samples_df = sample_segmentations(
        with_conflicting_columns(make_documents_df(spark, docs)),
        model_file,
        verify=True,
    )
    decoded = collect_tuples(
        samples_df.select(
            "doc_id", decode_pieces("ids", model_file).alias("text"), "round_trip"
        )
    )
    assert set(decoded) == {(doc_id, text or "", True) for doc_id, text in docs}
    assert len(decoded) == sum(2 if text else 1 for _, text in docs)


def test_long_unbroken_runs_round_trip_without_byte_fallback(
    spark, model_file, library
):
    docs = list(
        enumerate([" " * 2_000_000, "a" * 500_000, "acgt" * 50_000, "на" * 50_000])
    )
    samples = sample_segmentations(
        make_documents_df(spark, docs), model_file, verify=True
    ).toArrow()
    assert collect_tuples(samples, "doc_id", "round_trip") == [
        (doc_id, True) for doc_id, _ in docs for _ in range(2)
    ]
    assert not any(
        library.is_byte(samples["ids"].combine_chunks().flatten().unique().to_pylist())
    )


def test_probabilities_are_conditional_on_forced_splits_in_long_runs(
    spark, model_file, library, probabilities
):
    allowed = {
        ids: p
        for ids, p in probabilities("then", 0.5).items()
        if ids[-1] == library.piece_to_id("n")
    }
    expected = {ids: p / sum(allowed.values()) for ids, p in allowed.items()}
    samples_df = sample_segmentations(
        make_documents_df(spark, [(0, "a "), (1, "then")]),
        model_file,
        n_samples=99,
        max_unit_bytes=4,
    )
    rows = samples_df.where("doc_id = 1").collect()
    assert {tuple(row.ids): math.exp(row.log_prob) for row in rows} == pytest.approx(
        expected
    )


@pytest.mark.parametrize("docs", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, model_file, docs):
    samples_df = sample_segmentations(
        make_documents_df(spark, docs), model_file, verify=True
    )
    assert collect_tuples(samples_df) == [(1, 0, [], 0, 0, 0, True)] * len(docs)
