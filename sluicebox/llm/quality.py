"""Judging documents by fixed base rules and by a decision list that is learned from quality labels.

Statistics and rules are built-in expressions, so judging is one pass without a shuffle or Python.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit, when

from sluicebox.llm.decision_list import (
    Conjunction,
    first_matching_rule,
    learn_decision_list,
)
from sluicebox.llm.frames import (
    unnest_input_columns,
    nest_input_columns,
    sample_labelled_docs,
    text_or_empty,
)
from sluicebox.llm.text_statistics import text_statistics

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
BASE_STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

# What rules may speak of: a statistic, and the one that it is divided by.
FEATURES = {
    "words": ("n_words", None),
    "chars_per_word": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_word_lines"),
    "stops_per_word": ("n_stops", "n_words"),
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "duplicate_line_share": ("n_dup_lines", "n_word_lines"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "short_word_share": ("n_short_words", "n_words"),
}
# A rule must explain this share of the examples, so that it cannot merely memorise wrong labels.
_MIN_COVERED_SHARE = 0.001


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, *, max_examples: int = 20_000, seed: int = 0
) -> list[Conjunction]:
    """Rules that reject the documents whose ``quality`` in ``labels`` is 0 and that the base rules let through.

    The statistics of at most ``max_examples`` labelled documents are collected. Without examples of
    both kinds, nothing is learned.
    """
    sample = sample_labelled_docs(docs, labels, "quality", max_examples, seed)
    measured = sample.select(
        "draw", "label", text_statistics(col("text")).alias("statistics")
    )
    described = measured.where(~_fails_base_rules()).select(
        "draw", "label", *_build_feature_columns(FEATURES).values()
    )
    examples = described.orderBy(described.columns).drop("draw").take(max_examples)
    good, *columns = (
        np.array(examples, float).reshape(len(examples), 1 + len(FEATURES)).T
    )
    min_covered = max(2, round(_MIN_COVERED_SHARE * len(examples)))
    return learn_decision_list(
        dict(zip(FEATURES, columns)), good == 0, min_covered=min_covered, seed=seed
    )


def evaluate_quality(docs: DataFrame, rules: Sequence[Conjunction]) -> DataFrame:
    """The documents with the ``BASE_STATISTICS``, ``base_failed``, ``kept`` and the rule they were ``rejected_by``.

    Words are runs without ASCII white space. The base rules fail a text of under ten words, or with
    over a fifth of its words in five-word windows that it repeats. So a null or empty text counts 0
    of everything and fails. Each row is judged alone and whole: length, ids and repeats do not matter.
    """
    used = {condition.feature for rule in rules for condition in rule.conditions}
    needed = [
        *BASE_STATISTICS,
        *(name for feature in sorted(used) for name in FEATURES[feature] if name),
    ]
    rows = nest_input_columns(docs).select(
        "row", text_statistics(text_or_empty("row.text"), needed).alias("statistics")
    )
    rejected_by = when(_fails_base_rules(), "base rules").otherwise(
        first_matching_rule(rules, _build_feature_columns(used))
    )
    return unnest_input_columns(
        rows,
        **{name: col("statistics")[name] for name in BASE_STATISTICS},
        base_failed=_fails_base_rules(),
        kept=rejected_by.isNull(),
        rejected_by=rejected_by,
    )


def _fails_base_rules() -> Column:
    words = col("statistics.n_words")
    repeated = col("statistics.n_repeat_words")
    return (words < MIN_WORDS) | (100 * repeated > MAX_REPEAT_PERCENT * words)


def _build_feature_columns(names: Iterable[str]) -> dict[str, Column]:
    def ratio(count: str, per: str | None) -> Column:
        return col("statistics")[count] / (
            greatest(col("statistics")[per], lit(1)) if per else 1
        )

    return {name: ratio(*FEATURES[name]).alias(name) for name in names}
