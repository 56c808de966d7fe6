"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

Document = tuple[int | None, str | None]

SYLLABLES = ["ka", "lo", "mi", "ren", "tu", "é", "sha", "vo", "ün", "pe", "dri", "qua"]
# Names that collide with the operators' own columns, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "row",
    "key",
    "size",
    "draw",
    "version",
    "digest",
    "node",
    "Shard",
    "score",
    "kept",
    "lines",
    "a.b",
]


def generate_text(seed: int | str, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def mutate_text(text: str, n_edits: int, seed: int) -> str:
    """Apply ``n_edits`` random edits to the text, each replacing, deleting or duplicating a word."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice(
            [[f"x{rng.random()}"], [], [words[index]] * 2]
        )
    return " ".join(words)


def make_edge_case_documents() -> list[Document]:
    """Return documents covering nulls, empty, blank and very long texts, duplicate IDs and rows, and varied whitespace."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\x0b\x0c\r "),
        (None, generate_text("nameless", 40)),
        (None, generate_text("other nameless", 40)),
        (None, None),
        (9004, generate_text("nameless", 40)),
        (9005, generate_text("twice", 60)),
        (9005, generate_text("twice", 60)),
        (9005, generate_text("same id", 60)),
        (-7, "ÉCOLE Straße no break\x1c\x85 日本語 😀\x00 ▁mark  \n\nend.\r\n"),
        (2**63 - 1, "one"),
        (9006, "\n".join(generate_text(f"long {line}", 30) for line in range(700))),
    ]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], **extra_column_types: pa.DataType
) -> DataFrame:
    """Build a DataFrame with ``doc_id``, ``text`` and any extra columns."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), **extra_column_types}
    )
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select(
        "*",
        *(lit("theirs").alias(name) for name in CONFLICTING_COLUMNS),
        expr("map('a', 1) AS properties"),
    )


def read_stored_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(Path(data_dir, f"{table}.parquet"), columns=list(columns))
            .to_pydict()
            .values()
        )
    )
