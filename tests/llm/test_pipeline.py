from __future__ import annotations

import pyarrow as pa
import pytest

import corpus_pipeline
from sluicebox.llm.tables import DOCUMENTS, LABELS
from sluicebox.workspace import staged
from tests.comparing import collect_tuples
from tests.llm.corpus import (
    mutate_text,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)

BOILERPLATE_NOTICE = "This made-up notice stands at the end of many documents."


@pytest.fixture
def tables(spark, tmp_path) -> str:
    """Return a directory with a labels table marking documents 0-29 as high quality and 100-119 as low quality."""
    labels = [
        (doc_id, int(doc_id < 100), None) for doc_id in [*range(30), *range(100, 120)]
    ]
    spark.createDataFrame(labels, LABELS.schema).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    return str(tmp_path)


def test_each_stage_produces_expected_output_with_edge_cases(spark, tables):
    clean_docs = [
        (n, f"{generate_text(n, 60 + 9 * n)}\n{BOILERPLATE_NOTICE}") for n in range(30)
    ]
    low_quality_docs = [
        (n, generate_text(n, 60 + n).replace(" ", "### ") + f"\n{BOILERPLATE_NOTICE}")
        for n in range(100, 130)
    ]
    duplicate_docs = [
        (200, clean_docs[20][1]),
        (201, mutate_text(generate_text(21, 60 + 9 * 21), 1, 0)),
    ]
    rows = [
        (*doc, ["a", "b", None][n % 3])
        for n, doc in enumerate(
            clean_docs + low_quality_docs + duplicate_docs + make_edge_case_documents()
        )
    ]
    docs_df = make_documents_df(spark, rows, source=pa.string())
    rows_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = staged(stage(spark, with_conflicting_columns(docs_df), tables))
        assert docs_df.dtypes == list(DOCUMENTS.columns.items())
        rows_by_stage[name] = collect_tuples(docs_df, "doc_id", "text")
    ids_by_stage = {
        name: [doc_id for doc_id, _ in stage_rows]
        for name, stage_rows in rows_by_stage.items()
    }

    assert ids_by_stage["quality_rules"] == [
        None,
        None,
        *range(30),
        200,
        201,
        9004,
        9005,
        9005,
        9005,
        9006,
    ]
    assert ids_by_stage["line_dedup"] == ids_by_stage["quality_rules"]
    assert [
        doc_id
        for doc_id, text in rows_by_stage["line_dedup"]
        if BOILERPLATE_NOTICE in text
    ] == [200]
    assert ids_by_stage["near_duplicates"] == [None, *range(30), 9004, 9005, 9005, 9006]
    assert set(rows_by_stage["source_mix"]) <= set(rows_by_stage["near_duplicates"])
    assert max(map(rows_by_stage["source_mix"].count, rows_by_stage["source_mix"])) == 2
    encoded_df = corpus_pipeline.STAGES[-1][1](
        spark, with_conflicting_columns(docs_df), tables
    )
    assert collect_tuples(encoded_df, "round_trip") == [(True,)] * 2 * len(
        rows_by_stage["source_mix"]
    )


def test_handles_empty_input(spark, tables):
    spark.createDataFrame([], DOCUMENTS.schema).write.parquet(
        f"{tables}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, tables).count() == 0
