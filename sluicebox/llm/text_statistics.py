"""Per-document text statistics, computed with built-in Spark expressions that need no shuffle."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from sluicebox.llm.frames import WORD_PATTERN
from sluicebox.operators.frames import with_pushdown_barrier

REPEAT_WINDOW = 5
_SHORT_WORD_CHARS = 3
# Above this many duplicate hashes, sorting all n-grams is cheaper than a linear hash lookup for each one.
_SMALL_REPEAT_COUNT = 64


class _TextColumns(NamedTuple):
    whole: Column
    words: Column
    lines: Column


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Catalyst would otherwise recompute it per use, even in a loop."""
    return transform(array(value), lambda bound_value: body(bound_value))[0]


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams. Hashes prefilter the n-grams, and candidates are compared as text."""
    starts = sequence(lit(0), size(words) - REPEAT_WINDOW)

    def get_ngram_words(start: Column) -> list[Column]:
        return [
            words[start],
            *(words[start + step] for step in range(1, REPEAT_WINDOW)),
        ]

    def find_duplicate_hashes(sorted_hashes: Column) -> Column:
        return F.filter(
            sorted_hashes, lambda value, idx: value == get(sorted_hashes, idx - 1)
        )

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, idx: Column) -> Column:
            return ngram["text"].isin(
                get(sorted_ngrams, idx - 1)["text"], get(sorted_ngrams, idx + 1)["text"]
            )

        positions = transform(
            F.filter(sorted_ngrams, is_duplicate)["start"],
            lambda start: sequence(start, start + REPEAT_WINDOW - 1),
        )
        return size(array_distinct(flatten(positions)))

    def build_ngram_struct(start: Column) -> Column:
        return struct(
            concat_ws(" ", *get_ngram_words(start)).alias("text"), start.alias("start")
        )

    def verify_and_count(hashes: Column, duplicate_hashes: Column) -> Column:
        skip_prefilter = size(duplicate_hashes) > _SMALL_REPEAT_COUNT
        candidates = transform(
            F.filter(
                starts,
                lambda start: skip_prefilter
                | array_contains(duplicate_hashes, hashes[start]),
            ),
            build_ngram_struct,
        )
        return when(size(duplicate_hashes) == 0, 0).otherwise(
            _let(sort_array(candidates), count_covered_words)
        )

    def count_from_hashes(hashes: Column) -> Column:
        return _let(
            _let(sort_array(hashes), find_duplicate_hashes),
            lambda duplicate_hashes: verify_and_count(hashes, duplicate_hashes),
        )

    ngram_hashes = transform(starts, lambda start: xxhash64(*get_ngram_words(start)))
    return when(
        size(words) > REPEAT_WINDOW, _let(ngram_hashes, count_from_hashes)
    ).otherwise(0)


def _regex_counter(pattern: str) -> Callable[[_TextColumns], Column]:
    return lambda text: regexp_count(text.whole, lit(pattern))


STATISTICS: dict[str, Callable[[_TextColumns], Column]] = {
    "n_words": lambda text: size(text.words),
    "word_chars": lambda text: length(array_join(text.words, "")),
    "n_symbols": _regex_counter("[#*$%&|<>]"),
    "n_dup_lines": lambda text: size(text.lines) - size(array_distinct(text.lines)),
    "n_repeat_words": lambda text: _count_repeated_words(text.words),
    "n_word_lines": lambda text: size(text.lines),
    "n_distinct_words": lambda text: size(array_distinct(text.words)),
    "n_short_words": lambda text: size(
        F.filter(text.words, lambda word: length(word) <= _SHORT_WORD_CHARS)
    ),
    "n_capitals": _regex_counter(r"\p{Lu}"),
    "n_digits": _regex_counter("[0-9]"),
    "n_stops": _regex_counter("[.!?]"),
}


def text_statistics(text: Column, names: Iterable[str] = STATISTICS) -> Column:
    """Return a struct of the named statistics for a non-null text. Use it as a top-level ``select`` expression.

    The struct is wrapped in a single-row generator, which stops pushed-down filters from recomputing it.
    """
    words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def compute_statistics(tokenized: Column) -> Column:
        text_columns = _TextColumns(text, tokenized["words"], tokenized["lines"])
        return struct(
            *(
                STATISTICS[name](text_columns).cast("long").alias(name)
                for name in dict.fromkeys(names)
            )
        )

    return with_pushdown_barrier(
        _let(struct(words.alias("words"), lines.alias("lines")), compute_statistics)
    )
