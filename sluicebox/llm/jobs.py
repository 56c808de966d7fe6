"""Jobs that run each corpus operator on a full stored table with production parameters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import aggregate, col, crc32, lit, octet_length, sha2, size

from sluicebox.llm.frames import text_or_empty
from sluicebox.llm.jaccard_join import find_similar_groups
from sluicebox.llm.line_dedup import drop_repeated_lines
from sluicebox.llm.mixing import MixPlan, plan_mix
from sluicebox.llm.neighbours import build_index, find_nearest_neighbours
from sluicebox.llm.quality import BASE_STATISTICS, evaluate_quality, learn_quality_rules
from sluicebox.llm.segmentation import sample_segmentations
from sluicebox.llm.sharding import record_size, write_shuffled_shards
from sluicebox.llm.suffix_dedup import drop_repeated_passages
from sluicebox.llm.tables import (
    BYTE_BPE_FILE,
    DOCUMENTS,
    EMBEDDINGS,
    LABELS,
    SENTENCEPIECE_FILE,
    tokenizer_path,
)
from sluicebox.llm.token_store import write_token_store
from sluicebox.llm.toxicity import score_toxicity, train_toxicity
from sluicebox.sources.tables import read_table
from sluicebox.workspace import resolve_output_dir

SOURCE_WEIGHTS = (5, 2, 1)


def drop_boilerplate_lines(docs: DataFrame) -> DataFrame:
    """Deduplicate lines of 40 or more characters found in at least five documents, keeping them only in the newest."""
    return drop_repeated_lines(docs, min_chars=40, min_documents=5, keep="last")


def plan_training_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 1.5 times the corpus size, using no source more than twice. Source weights cycle through 5, 2 and 1."""

    def assign_round_robin_weights(sources: Sequence[str | None]) -> list[int]:
        return [
            SOURCE_WEIGHTS[index % len(SOURCE_WEIGHTS)] for index in range(len(sources))
        ]

    return plan_mix(docs, assign_round_robin_weights, budget_share=1.5, max_repeats=2)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of boilerplate lines dropped from each document and a digest of the remaining text."""
    cleaned = drop_boilerplate_lines(
        read_table(spark, data_dir, DOCUMENTS).select("doc_id", "text")
    )
    return cleaned.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


def shuffled_shards(
    spark: SparkSession,
    data_dir: str,
    *,
    n_shards: int = 40,
    seed: int = 0,
    output: str | None = None,
) -> DataFrame:
    """Write the documents to equal-length shards in random order, then read back each document's shard and slot."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    shards = write_shuffled_shards(
        docs, resolve_output_dir(spark, "shuffled_shards", output), n_shards, seed=seed
    )
    return shards.select(
        "doc_id",
        record_size().alias("size"),
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base rules and the rules learned from the labels."""
    docs = read_table(spark, data_dir, DOCUMENTS).select("doc_id", "text")
    evaluated = evaluate_quality(
        docs, learn_quality_rules(docs, read_table(spark, data_dir, LABELS))
    )
    return evaluated.select(
        "doc_id", *BASE_STATISTICS, "base_failed", "kept", "rejected_by"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, including repeats."""
    return plan_training_mix(read_table(spark, data_dir, DOCUMENTS)).report()


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out the labels of 20% of the ids for evaluation.

    Rows with a null id are scored, but excluded from both the holdout and training sets.
    """
    is_held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 5).eqNullSafe(0)
    docs = read_table(spark, data_dir, DOCUMENTS)
    model = train_toxicity(
        docs, read_table(spark, data_dir, LABELS).where(~is_held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def sampled_pieces(
    spark: SparkSession,
    data_dir: str,
    *,
    n_samples: int = 2,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Sample distinct SentencePiece encodings of each document and check that each decodes to the original text."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    model_file = tokenizer_path(SENTENCEPIECE_FILE, tokenizer_dir)
    return sample_segmentations(docs, model_file, n_samples=n_samples, verify=True)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using a 90% Jaccard threshold on three-word shingles."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    return find_similar_groups(docs, shingle_words=3, min_percent=90).drop("digest")


def vector_neighbours(
    spark: SparkSession, data_dir: str, *, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Return the top ``k`` neighbours by inner product for each vector whose id is a multiple of ``query_every``."""
    embeddings = read_table(spark, data_dir, EMBEDDINGS)
    return find_nearest_neighbours(
        build_index(embeddings), embeddings.where(col("vec_id") % query_every == 0), k
    )


def packed_tokens(
    spark: SparkSession,
    data_dir: str,
    *,
    end_id: int = 2,
    tokenizer_dir: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write the corpus as bit-packed token ids, then read back each document's offset, token count and checksum."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    path = resolve_output_dir(spark, "packed_tokens", output)
    store = write_token_store(
        docs, path, tokenizer_path(BYTE_BPE_FILE, tokenizer_dir), end_id=end_id
    )
    return store.documents().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def passage_dedup(
    spark: SparkSession, data_dir: str, *, min_bytes: int = 100
) -> DataFrame:
    """Return how many bytes of each document duplicate earlier text, and a digest of the remaining text."""
    docs = read_table(spark, data_dir, DOCUMENTS).select("doc_id", "text")
    removed_bytes = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return drop_repeated_passages(docs, min_bytes=min_bytes).select(
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


ALL_JOBS = (
    line_dedup,
    shuffled_shards,
    quality_verdicts,
    source_mix,
    toxicity_scores,
    sampled_pieces,
    near_duplicate_groups,
    vector_neighbours,
    packed_tokens,
    passage_dedup,
)
