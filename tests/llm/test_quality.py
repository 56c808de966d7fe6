from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from sluicebox.llm import jobs
from sluicebox.llm.decision_list import (
    Condition,
    Conjunction,
    first_matching_rule,
    learn_decision_list,
)
from sluicebox.llm.quality import BASE_STATISTICS, evaluate_quality, learn_quality_rules
from sluicebox.llm.tables import DOCUMENTS, LABELS
from sluicebox.sources.tables import read_tables
from tests.comparing import sort_rows, collect_tuples
from tests.llm.brute_force import compute_base_statistics
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_documents,
    read_stored_rows,
    with_conflicting_columns,
)

SYMBOL_RULE = Conjunction(
    (Condition("symbol_share", True, 0.1), Condition("words", False, 50))
)


def test_job_statistics_match_brute_force(spark, sample_dir):
    docs = read_stored_rows(sample_dir, "documents", "doc_id", "text")
    actual = collect_tuples(
        jobs.quality_verdicts(spark, sample_dir), "doc_id", *BASE_STATISTICS
    )
    assert actual == sort_rows(
        (doc_id, *compute_base_statistics(text)) for doc_id, text in docs
    )


def test_statistics_match_brute_force_on_edge_cases_and_repetitive_texts(spark):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(["a ", "b ", "a\n", "\n", "#|"], k=n))
        for n in [*range(40), 500, 60_000]
    ]
    docs = make_edge_case_documents() + list(
        enumerate([*random_texts, "a a a a a", "a a a a a a", "ab c d e f a bc d e f"])
    )
    actual = collect_tuples(
        evaluate_quality(
            with_conflicting_columns(make_documents_df(spark, docs)), [SYMBOL_RULE]
        ),
        "doc_id",
        *BASE_STATISTICS,
    )
    assert actual == sort_rows(
        (doc_id, *compute_base_statistics(text)) for doc_id, text in docs
    )


def test_rules_at_threshold_boundaries(spark):
    def make_distinct_words(n):
        return " ".join(f"w{i}" for i in range(n))

    with_repeated_ngram = "a b c d e {} a b c d e".format
    texts = [
        make_distinct_words(9),
        make_distinct_words(10),
        with_repeated_ngram(make_distinct_words(40)),
        with_repeated_ngram(make_distinct_words(39)),
        make_distinct_words(10) + " ####",
        None,
    ]
    result_df = evaluate_quality(
        make_documents_df(spark, enumerate(texts)), [SYMBOL_RULE]
    )
    base_failed = (True, False, "base rules")
    passed = (False, True, None)
    expected = [
        base_failed,
        passed,
        passed,
        base_failed,
        (False, False, "symbol_share > 0.1 and words <= 50"),
        base_failed,
    ]
    assert [
        row[1:]
        for row in collect_tuples(
            result_df, "doc_id", "base_failed", "kept", "rejected_by"
        )
    ] == expected


def test_learned_rules_generalize_to_held_out_labels(spark, sample_dir):
    docs_df, labels_df = read_tables(spark, sample_dir, DOCUMENTS, LABELS)
    rules = learn_quality_rules(docs_df, labels_df.where("doc_id % 3 > 0"))
    held_out_df = evaluate_quality(
        docs_df.join(labels_df.where("doc_id % 3 = 0"), "doc_id"), rules
    ).where("NOT base_failed")
    pass_rate_by_label = dict(
        held_out_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rate_by_label[0] < 0.25 and pass_rate_by_label[1] > 0.97


def test_sequential_covering_recovers_rules_despite_label_noise():
    rng = np.random.default_rng(0)

    def generate_examples(n):
        x = dict(zip("abcd", rng.random((4, n))))
        return x, (x["a"] > 0.6) & (x["b"] < 0.4) | (x["c"] > 0.9)

    features, labels = generate_examples(4000)
    rules = learn_decision_list(
        features, labels ^ (rng.random(4000) < 0.02), min_covered=10
    )
    features, labels = generate_examples(4000)
    assert (
        np.any([rule.holds(features) for rule in rules], axis=0) == labels
    ).mean() > 0.98
    assert len(rules) <= 4


def test_reports_first_matching_rule(spark):
    rules = [
        Conjunction((Condition("x", True, threshold),)) for threshold in (1.5, 0.5)
    ]
    result_df = spark.range(3).select(
        "id", first_matching_rule(rules, {"x": col("id")}).alias("rule")
    )
    assert collect_tuples(result_df) == [(0, None), (1, "x > 0.5"), (2, "x > 1.5")]


def test_filter_plan_computes_statistics_once_without_python_udfs_or_shuffle(
    spark, sample_dir
):
    filtered_df = evaluate_quality(
        read_tables(spark, sample_dir, DOCUMENTS)[0], [SYMBOL_RULE]
    ).where("kept")
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("array_join") == plan.count("xxhash64") == 1
    assert not any(node in plan for node in ("Exchange", "Python", "Arrow"))


@pytest.mark.parametrize("docs", [[], make_edge_case_documents()])
def test_learns_no_rules_without_low_quality_examples(spark, docs):
    docs_df = with_conflicting_columns(make_documents_df(spark, docs))
    rules = learn_quality_rules(docs_df, docs_df.selectExpr("doc_id", "1 AS quality"))
    assert rules == [] and evaluate_quality(docs_df, rules).count() == len(docs)
