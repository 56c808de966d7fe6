from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from sluicebox.llm import jobs
from sluicebox.llm.line_dedup import (
    _EligibleLines,
    _build_duplicate_filter,
    drop_repeated_lines,
)
from sluicebox.specifications import specification
from tests.comparing import assert_tables_equal, sort_rows, run_query, collect_tuples
from tests.llm.brute_force import remove_repeated_lines
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)

RESULT_COLUMNS = "doc_id", "text", "n_lines", "n_dropped"


def test_job_matches_reference_query(spark, sample_dir):
    assert_tables_equal(
        jobs.line_dedup(spark, sample_dir),
        run_query(sample_dir, specification(jobs.line_dedup)),
    )


def test_boilerplate_requires_forty_code_points_and_five_documents(spark):
    long = "é" * 39 + "a"
    short = "é" * 39
    rare = "r" * 40
    docs = [
        (doc_id, f"{long}\n{short}\n{rare}\n{rare}\n\t{long[:-1]}A \r")
        for doc_id in range(4)
    ]
    docs.append((4, f"{long}\n{short}\n{long}\n"))
    expected = [(doc_id, f"{short}\n{rare}\n{rare}", 5, 2) for doc_id in range(4)] + [
        (*docs[4], 4, 0)
    ]
    assert (
        collect_tuples(
            jobs.drop_boilerplate_lines(make_documents_df(spark, docs)), *RESULT_COLUMNS
        )
        == expected
    )


@pytest.mark.parametrize("keep, pick", [("first", min), ("last", max)])
def test_matches_brute_force_on_edge_cases_and_skewed_lines(
    spark, as_if_large, keep, pick
):
    docs = make_edge_case_documents() + [
        (
            n,
            f"{generate_text(n, 12)}\n{generate_text(n % 3 and n, 9)}\n{generate_text(n // 2, 15)}",
        )
        for n in range(90)
    ]
    result_df = drop_repeated_lines(
        with_conflicting_columns(make_documents_df(spark, docs)), keep=keep
    )
    assert collect_tuples(result_df, *RESULT_COLUMNS) == sort_rows(
        remove_repeated_lines(docs, 40, 2, pick)
    )


def test_filter_flags_duplicates_across_partitions_with_few_false_positives(spark):
    lines = [f"line {i}" for i in range(3000)]
    duplicate_filter = _build_duplicate_filter(
        make_documents_df(spark, enumerate(lines + lines[:100])).repartition(5),
        1,
        2**20,
    )
    positions = _EligibleLines.of(pa.array(lines), 1).positions(
        8 * len(duplicate_filter)
    )
    is_candidate = np.unpackbits(duplicate_filter, bitorder="little")[positions].all(
        axis=0
    )
    assert is_candidate[:100].all() and is_candidate[100:].sum() < 10


def test_saturated_filter_does_not_drop_unique_lines(spark):
    docs = [
        (doc_id, "\n".join([*(f"{doc_id} {line}" for line in range(20_000)), "shared"]))
        for doc_id in range(8)
    ]
    result_df = drop_repeated_lines(
        make_documents_df(spark, docs), min_chars=1, max_filter_bytes=1
    )
    assert collect_tuples(result_df, "doc_id", "n_dropped") == [
        (doc_id, min(doc_id, 1)) for doc_id in range(8)
    ]


def test_handles_empty_input(spark):
    assert drop_repeated_lines(make_documents_df(spark, [])).count() == 0
