"""Pipeline from raw documents to training token ids: filter, deduplicate, mix and encode.

Each stage takes a session, the previous stage's output and the input table directory. All but the last
return the ``documents`` schema: extra columns are dropped and missing ones are filled with null. Empty
input produces empty output at every stage, and texts are never truncated, whatever their length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from sluicebox.llm.jaccard_join import drop_near_duplicates
from sluicebox.llm.jobs import plan_training_mix, drop_boilerplate_lines
from sluicebox.llm.quality import evaluate_quality, learn_quality_rules
from sluicebox.llm.segmentation import sample_segmentations
from sluicebox.llm.tables import DOCUMENTS, LABELS, SENTENCEPIECE_FILE, tokenizer_path
from sluicebox.operators.frames import conform_table
from sluicebox.sources.tables import read_table
from sluicebox.workspace import ScratchTables


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or the rules learned from ``labels``, including null and empty texts."""
    rules = learn_quality_rules(docs, read_table(spark, sf_dir, LABELS))
    return conform_table(evaluate_quality(docs, rules).where("kept"), DOCUMENTS)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many documents. Every row is kept, even if all of its lines are removed."""
    n_chars = when(col("n_dropped") > 0, length("text")).otherwise(col("n_chars"))
    return conform_table(
        drop_boilerplate_lines(conform_table(docs, DOCUMENTS)).withColumn(
            "n_chars", n_chars
        ),
        DOCUMENTS,
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop duplicate rows and keep the smallest id in each cluster that shares 80% of its five-word shingles."""
    return drop_near_duplicates(
        conform_table(docs, DOCUMENTS), shingle_words=5, min_percent=80
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times according to the training mix. Texts without words are dropped."""
    docs = conform_table(docs, DOCUMENTS)
    return conform_table(plan_training_mix(docs).apply(docs), DOCUMENTS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample two distinct SentencePiece encodings per row. Copies of a document get the same two encodings."""
    return sample_segmentations(
        docs, tokenizer_path(SENTENCEPIECE_FILE), n_samples=2, verify=True
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_boilerplate),
    ("near_duplicates", remove_near_duplicates),
    ("source_mix", mix_sources),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each result is kept as Parquet on shared storage until the next is written."""
    scratch = ScratchTables()
    docs = read_table(spark, sf_dir, DOCUMENTS)
    previous_outputs = []
    for _, stage in STAGES:
        docs = scratch.staged(stage(spark, docs, sf_dir))
        scratch.release(*previous_outputs)
        previous_outputs = [docs]
    return docs
