"""Toxicity scoring based on compression distance.

Each text is split into short word windows, and each window is compressed with two Zstandard dictionaries:
one trained on toxic text and one on non-toxic text. A window's margin is the number of bytes that the toxic
dictionary saves over the non-toxic one. The counts of windows that reach each margin threshold are calibrated
into a probability, using held-out documents that the dictionaries were not trained on.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    count,
    lit,
    lower,
    pmod,
    regexp_replace,
    rtrim,
    xxhash64,
)

from sluicebox.llm.arrays import to_list_array, slice_batches, iter_text_ranges
from sluicebox.llm.compression import (
    CompressionDictionaries,
    WindowCompressor,
    train_dictionaries,
)
from sluicebox.llm.frames import (
    unnest_input_columns,
    nest_input_columns,
    sample_labelled_docs,
    text_digest,
    text_or_empty,
)
from sluicebox.llm.jaccard_join import find_similar_groups
from sluicebox.llm.vocabulary import build_fold_vocabularies
from sluicebox.workspace import ScratchTables

MARGINS = (1, 2, 3, 5)
_NUM_FOLDS = 3
# Minimum Jaccard similarity of near-duplicates, in percent. Word order is ignored, as in the vocabulary counts.
_NEAR_DUPLICATE_PERCENT = 80
_RIDGE_PENALTY = 0.5
# Smoothing term added to the window count, so that a single hit in a very short text does not inflate the hit rate.
_PRIOR_WINDOWS = 8


@dataclass(frozen=True)
class ToxicityModel:
    dictionaries: CompressionDictionaries
    window_words: int
    weights: np.ndarray


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 20_000,
    max_words: int = 100_000,
    dictionary_bytes: int = 60_000,
    window_words: int = 2,
    seed: int = 0,
) -> ToxicityModel:
    """Train a model on at most ``max_examples`` documents whose ``toxic`` value in ``labels`` is 0 or 1.

    Each group of duplicates and near-duplicates has a total weight of one per label, split evenly among its texts.
    Long tokens are split into overlapping pieces (n-grams), so terms are also learned in scripts without spaces.
    Only the counts of ``max_words`` words and as many pieces, plus a few values per example, are collected
    to the driver. Unless both classes have examples, every text gets the same score.
    """
    sample_df = sample_labelled_docs(docs, labels, "toxic", max_examples, seed)
    deduplicated_df = sample_df.select(
        _normalize_words(col("text")).alias("text"), "label"
    ).distinct()
    with ScratchTables() as scratch:
        examples = _assign_groups_and_folds(scratch.staged(deduplicated_df), scratch)
        vocabularies = build_fold_vocabularies(examples, _NUM_FOLDS, max_words, scratch)
        *fold_dicts, full_dicts = (
            train_dictionaries(vocabulary, dictionary_bytes)
            for vocabulary in vocabularies
        )
        features, targets, sample_weights = _compute_out_of_fold_features(
            examples, fold_dicts, window_words, max_examples
        )
    return ToxicityModel(
        full_dicts,
        window_words,
        _fit_logistic_regression(features, targets, sample_weights),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` between 0 and 1, and ``predicted``, which is 1 when the score is at least 0.5.

    The score depends only on the full text, so identical texts get the same score regardless of other columns.
    A null or empty text scores the same as any text in which no window reaches a margin threshold.
    """

    @arrow_udf("double")
    def predict_probability(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressor = WindowCompressor(model.dictionaries, model.window_words)
        for texts in batches:
            for start, end in iter_text_ranges(texts):
                yield pa.array(
                    _sigmoid(
                        (
                            _extract_features(compressor, texts[start:end])
                            * model.weights
                        ).sum(axis=1)
                    )
                )

    scored_df = nest_input_columns(
        docs, predict_probability(_normalize_words(text_or_empty())).alias("score")
    )
    return unnest_input_columns(
        scored_df, score=col("score"), predicted=(col("score") >= 0.5).cast("int")
    )


def _normalize_words(text: Column) -> Column:
    """Lowercase the text and keep only its words, each preceded by a single space."""
    return rtrim(
        regexp_replace(concat(lit(" "), lower(text)), r"[^\p{L}\p{M}\p{N}]+", " ")
    )


def _assign_groups_and_folds(examples: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Add each example's near-duplicate ``group``, ``copies`` (group members with its label) and ``fold``.

    Each group is assigned to a single fold to prevent leakage: no text is evaluated with dictionaries
    that were trained on a near-duplicate of it.
    """
    texts = examples.select(xxhash64("text").alias("doc_id"), "text")
    groups = find_similar_groups(
        texts, shingle_words=1, min_percent=_NEAR_DUPLICATE_PERCENT
    )
    groups = groups.select("digest", col("component_id").alias("group")).distinct()
    grouped_df = scratch.staged(
        examples.withColumn("digest", text_digest())
        .join(groups, "digest")
        .drop("digest")
    )
    group_sizes = scratch.staged(
        grouped_df.groupBy("group", "label").agg(count("*").alias("copies"))
    )
    return grouped_df.join(group_sizes, ["group", "label"]).withColumn(
        "fold", pmod("group", lit(_NUM_FOLDS))
    )


def _compute_out_of_fold_features(
    examples: DataFrame,
    fold_dicts: list[CompressionDictionaries],
    window_words: int,
    max_examples: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return features, labels and sample weights, featurizing each example with the other folds' dictionaries."""

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        compressors = [
            WindowCompressor(dictionaries, window_words) for dictionaries in fold_dicts
        ]
        for batch in slice_batches(batches):
            for fold, compressor in enumerate(compressors):
                held_out = batch.filter(batch["fold"].to_numpy() == fold)
                features = _extract_features(compressor, held_out["text"])
                vectors = to_list_array(
                    features.ravel(), features.shape[1] * np.arange(len(held_out) + 1)
                )
                yield pa.record_batch(
                    {
                        "evidence": vectors,
                        "label": held_out["label"],
                        "copies": held_out["copies"],
                    }
                )

    features_df = examples.mapInArrow(
        featurize_batches, "evidence array<double>, label boolean, copies long"
    )
    rows = features_df.orderBy(xxhash64("evidence"), "label", "copies").take(
        max_examples
    )
    features = np.array([row.evidence for row in rows]).reshape(
        len(rows), 1 + 2 * len(MARGINS)
    )
    return (
        features,
        np.array([row.label for row in rows], float),
        np.array([1 / row.copies for row in rows]),
    )


def _extract_features(compressor: WindowCompressor, texts: pa.Array) -> np.ndarray:
    """Return per-text features: an intercept, then the scaled count and rate of windows reaching each of ``MARGINS``."""
    margins, text_indices = compressor.margins(texts)
    window_counts = np.bincount(text_indices, minlength=len(texts)) + _PRIOR_WINDOWS
    hits = np.array(
        [
            np.bincount(text_indices[margins >= threshold], minlength=len(texts))
            for threshold in MARGINS
        ]
    )
    return np.column_stack(
        [np.ones(len(texts)), *np.log1p(hits), *(10 * np.sqrt(hits / window_counts))]
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _fit_logistic_regression(
    features: np.ndarray, targets: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Fit a ridge logistic regression with damped Newton steps, regularized towards predicting non-toxic."""
    prior = np.zeros(features.shape[1])
    prior[0] = -2
    weights = prior.copy()
    for _ in range(100):
        probs = _sigmoid(features @ weights)
        gradient = features.T @ (
            sample_weights * (probs - targets)
        ) + _RIDGE_PENALTY * (weights - prior)
        hessian = (
            features.T * (sample_weights * probs * (1 - probs))
        ) @ features + _RIDGE_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1, 4 * np.abs(step).max())
    return weights
