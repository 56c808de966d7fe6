from __future__ import annotations

import random
import re
import string
import zlib

import numpy as np
import pytest

from sluicebox.llm import jobs
from sluicebox.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from sluicebox.llm.vocabulary import build_fold_vocabularies
from sluicebox.workspace import ScratchTables
from tests.comparing import sort_rows, collect_tuples
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    read_stored_rows,
    with_conflicting_columns,
)

# Made-up words that stand in for real insults.
TOXIC_WORDS = ["grobnik", "zwerfling", "plonkwit", "fuzzgib"]


def make_toxic_text(text: str, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for toxic_word in rng.choices(TOXIC_WORDS, k=3):
        words.insert(rng.randrange(len(words)), toxic_word)
    return " ".join(words)


def train_model(
    spark, toxic_texts: list[str], non_toxic_texts: list[str]
) -> ToxicityModel:
    docs_df = make_documents_df(spark, list(enumerate(toxic_texts + non_toxic_texts)))
    return train_toxicity(
        docs_df,
        docs_df.selectExpr("doc_id", f"int(doc_id < {len(toxic_texts)}) AS toxic"),
    )


def predict_labels(spark, model: ToxicityModel, texts: list[str]) -> list[int]:
    scored_df = score_toxicity(make_documents_df(spark, list(enumerate(texts))), model)
    return [row.predicted for row in scored_df.orderBy("doc_id").collect()]


@pytest.fixture(scope="module")
def model(spark):
    texts = [generate_text(i, 30 + 3 * i) for i in range(200)]
    docs = [
        (doc_id, text if doc_id % 4 else make_toxic_text(text, doc_id))
        for doc_id, text in enumerate(texts)
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, docs + make_edge_case_documents())
    )
    return train_toxicity(
        docs_df,
        docs_df.selectExpr(
            "doc_id", "int(doc_id BETWEEN 0 AND 199 AND doc_id % 4 = 0) AS toxic"
        ),
    )


def test_job_is_accurate_on_held_out_labels(spark, sample_dir):
    scored_rows = collect_tuples(jobs.toxicity_scores(spark, sample_dir))
    labels = dict(read_stored_rows(sample_dir, "labels", "doc_id", "toxic"))
    for doc_id, held_out, score, predicted in scored_rows:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= 0.5)
    true_labels, predicted = np.array(
        [(labels[row[0]], row[3]) for row in scored_rows if row[1] and row[0] in labels]
    ).T
    assert (
        predicted[true_labels == 1].mean() > 0.6
        and predicted[true_labels == 0].mean() < 0.05
    )


def test_detects_toxic_words_at_end_of_long_text(spark, model):
    clean_text = generate_text("unseen", 30_000)
    docs = [
        (0, clean_text),
        (1, f"{clean_text} {make_toxic_text(generate_text(1, 30), 1).upper()}!"),
        (2, generate_text("short", 8)),
    ]
    assert collect_tuples(
        score_toxicity(make_documents_df(spark, docs), model), "doc_id", "predicted"
    ) == [(0, 0), (1, 1), (2, 0)]


def test_edge_case_rows_are_classified_as_non_toxic(spark, model):
    scored_df = score_toxicity(
        with_conflicting_columns(make_documents_df(spark, make_edge_case_documents())),
        model,
    )
    assert collect_tuples(scored_df, "doc_id", "text", "predicted") == sort_rows(
        (*doc, 0) for doc in make_edge_case_documents()
    )


def test_empty_training_set_yields_constant_score(spark):
    empty_df = make_documents_df(spark, [])
    untrained_model = train_toxicity(
        empty_df, empty_df.selectExpr("doc_id", "1 AS toxic")
    )
    assert (
        len(
            set(
                collect_tuples(
                    score_toxicity(
                        make_documents_df(spark, make_edge_case_documents()),
                        untrained_model,
                    ),
                    "score",
                )
            )
        )
        == 1
    )
    assert collect_tuples(score_toxicity(empty_df, untrained_model)) == []


def test_toxic_dictionary_excludes_words_shared_only_by_near_duplicates(spark):
    duplicated_text = " ".join(["grobnik bystander common", *map(str, range(40))])
    toxic_texts = [f"grobnik common {i}" for i in range(70)] + [
        f"{duplicated_text} {i}" for i in range(8)
    ]
    dictionaries = train_model(
        spark, toxic_texts, [f"grobnet common {i}" for i in range(2000)]
    ).dictionaries
    assert [re.findall(rb"\w+", content) for content in dictionaries] == [
        [b"grobnik"],
        [b"grobnet"],
    ]


def test_stem_selection_counts_words_too_rare_for_the_vocabulary(spark):
    rows = [(f" grobnik plain{i}", True) for i in range(20)]
    rows += [(f" common plain{i}", False) for i in range(20, 400)]
    examples_df = spark.createDataFrame(rows, "text string, label boolean").selectExpr(
        "*", "0 AS fold", "1 AS copies"
    )
    with ScratchTables() as scratch:
        vocabulary = build_fold_vocabularies(examples_df, 1, 22, scratch)[-1]
    assert b"plain0" in vocabulary.toxic and list(vocabulary.ordinary) == [b"common"]
    assert vocabulary.telling == {b"grob", b"grobn", b"grobni", b"grobnik", b"grobnik "}


def test_detects_other_toxic_words_when_training_set_is_skewed_by_near_duplicates(
    spark,
):
    # The duplicated text and its toxic word are synthetic.
    near_duplicates = [
        f"{generate_text('copied', 100)} snarkblat {i}" for i in range(600)
    ]
    toxic_texts = [f"{generate_text(i, 40)} {TOXIC_WORDS[i % 4]}" for i in range(48)]
    trained_model = train_model(
        spark,
        near_duplicates + toxic_texts,
        [generate_text(i, 200) for i in range(48, 1200)],
    )
    texts = [
        f"{generate_text(toxic_word, 40)} {toxic_word}" for toxic_word in TOXIC_WORDS
    ] + [generate_text(toxic_word, 40) for toxic_word in TOXIC_WORDS]
    assert predict_labels(spark, trained_model, texts) == [1] * 4 + [0] * 4


def test_learns_toxic_words_in_unsegmented_text_of_any_length(spark):
    # The clauses are random characters, and the toxic words in them are synthetic.
    rng = random.Random(0)
    han_chars = [chr(0x4E00 + 7 * i) for i in range(500)]
    clause_specs = [
        (han_chars, "咕噜怪", 60),
        (han_chars, "噗哒", 8),
        (string.ascii_lowercase, "grobnik", 60),
    ]

    def generate_clauses(count: int, is_toxic: bool) -> list[str]:
        return [
            (toxic_word * is_toxic).join(
                "".join(rng.choices(alphabet, k=context_length)) for _ in range(2)
            )
            for alphabet, toxic_word, context_length in clause_specs * count
        ]

    trained_model = train_model(
        spark, generate_clauses(30, True), generate_clauses(100, False)
    )
    assert (
        predict_labels(
            spark, trained_model, generate_clauses(3, True) + generate_clauses(3, False)
        )
        == [1] * 9 + [0] * 9
    )
    long_text = "".join(rng.choices(han_chars, k=20_000))
    assert predict_labels(
        spark,
        trained_model,
        [long_text + "".join(generate_clauses(10, True)), long_text],
    ) == [1, 0]
