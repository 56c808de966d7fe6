from __future__ import annotations

from itertools import accumulate

import pytest
from pyspark.sql.functions import lit

from sluicebox.llm.frames import (
    join_annotations,
    unnest_input_columns,
    nest_input_columns,
    sample_labelled_docs,
    split_by_bloom_filter,
    with_offsets,
)
from tests.comparing import sort_rows, collect_tuples
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    with_conflicting_columns,
)


@pytest.mark.parametrize("spacing", [1, 100, 1_000_000])
def test_offsets_are_running_sums_within_each_group(spark, spacing):
    cells = spark.range(200).selectExpr(
        "id % 2 AS side", f"id div 2 * {spacing} AS cell", "id AS amount"
    )
    actual = collect_tuples(
        with_offsets(cells, "cell", "amount", 100 * spacing, by=["side"]),
        "side",
        "offset",
    )
    assert actual == [
        (side, total)
        for side in (0, 1)
        for total in accumulate(range(side, 198, 2), initial=0)
    ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    candidates, non_matches = split_by_bloom_filter(
        spark.range(20_000), spark.range(0, 20_000, 10), ["id"]
    )
    assert non_matches.where("id % 10 = 0").count() == 0
    assert 2000 <= candidates.count() == 20_000 - non_matches.count() < 2100


def test_annotation_join_is_null_safe_without_broadcast(spark, as_if_large):
    annotations_df = make_documents_df(spark, [(1, "first"), (None, "nameless")]).toDF(
        "doc_id", "note"
    )
    joined_df = join_annotations(
        make_documents_df(spark, [(1, "a"), (2, "b"), (None, "c")]),
        annotations_df,
        ["doc_id"],
    )
    assert collect_tuples(joined_df) == [
        (None, "c", "nameless"),
        (1, "a", "first"),
        (2, "b", None),
    ]


def test_unnest_overwrites_same_named_columns_and_preserves_others(spark):
    result_df = unnest_input_columns(
        nest_input_columns(
            with_conflicting_columns(make_documents_df(spark, [(1, "a")]))
        ),
        shard=lit(3),
        added=lit(4),
    )
    assert result_df.columns == [
        "doc_id",
        "text",
        *map(str.lower, CONFLICTING_COLUMNS),
        "properties",
        "added",
    ]
    assert collect_tuples(result_df, "row", "a.b", "shard") == [("theirs", "theirs", 3)]


def test_sampling_skips_null_and_conflicting_labels_and_respects_limit(spark):
    docs = make_documents_df(
        spark, [(doc_id, str(doc_id)) for doc_id in [*range(6), None]]
    )
    labels = spark.createDataFrame(
        [(0, 1), (0, 1), (1, 0), (2, 0), (2, 1), (3, None), (None, 1)],
        "doc_id long, y int",
    )
    assert collect_tuples(
        sample_labelled_docs(docs, labels, "y", 9, 0), "text", "label"
    ) == sort_rows([("0", True), ("1", False)])
    assert sample_labelled_docs(docs, labels, "y", 1, 0).count() == 1
