"""Vocabularies built from labelled examples: word counts and the stems that indicate toxic text."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    col,
    concat,
    decode,
    desc,
    encode,
    explode,
    least,
    lit,
    log,
    octet_length,
    regexp_extract_all,
    split,
    substring,
    when,
    zeroifnull,
)

from sluicebox.llm.compression import (
    PIECE_LENGTHS,
    PIECE_MARKER,
    STEM_LENGTHS,
    Vocabulary,
)
from sluicebox.operators.frames import union_all
from sluicebox.workspace import ScratchTables

# Longer tokens are counted only by their pieces (byte n-grams).
_MAX_WORD_CHARS = 40
# A stem is discriminative if its toxic to non-toxic frequency ratio and its log-likelihood ratio exceed these.
_MIN_ODDS_RATIO = 20
_MIN_LOG_LIKELIHOOD_RATIO = 10


def build_fold_vocabularies(
    examples: DataFrame, n_folds: int, max_words: int, scratch: ScratchTables
) -> list[Vocabulary]:
    """Build one vocabulary with each ``fold`` held out, followed by one for all examples.

    Each example has a weight of ``1 / copies``. Stems are evaluated over all words: using only the frequent ones
    would misclassify a stem shared by many rare non-toxic words as toxic. Only ``max_words`` words and as many
    pieces are collected: first those with a discriminative stem, then the most frequent in either class.
    """
    fold_columns = [
        (f"toxic_{fold}", f"ordinary_{fold}") for fold in range(n_folds + 1)
    ]
    # Use decimals so that the sums do not depend on aggregation order.
    weight = (1 / col("copies")).cast("decimal(13, 12)")
    count_aggs = {
        name: F.sum(
            when((col("fold") != fold) & (col("label") == label), weight).otherwise(0)
        ).alias(name)
        for fold, names in enumerate(fold_columns)
        for name, label in zip(names, (True, False))
    }
    sum_aggs = [
        zeroifnull(F.sum(name)).cast("double").alias(name) for name in count_aggs
    ]
    words = scratch.staged(
        _words(examples)
        .unionByName(_extract_pieces(examples))
        .groupBy("word")
        .agg(*count_aggs.values())
    )
    word_totals = words.where(~_is_piece("word")).agg(*sum_aggs).first()
    example_totals = examples.agg(*count_aggs.values()).agg(*sum_aggs).first()

    def build_fold_flags(totals: Row) -> Column:
        return array(
            *(
                _is_discriminative(col(toxic), col(other), totals[toxic], totals[other])
                for toxic, other in fold_columns
            )
        )

    # A stem is counted once per word that has it, whereas a piece is counted once per example.
    fold_flags = when(_is_piece("stem"), build_fold_flags(example_totals)).otherwise(
        build_fold_flags(word_totals)
    )
    stem_flags_df = (
        _explode_stems(words)
        .groupBy("stem")
        .agg(*sum_aggs)
        .select("stem", fold_flags.alias("tells"))
    )
    discriminative_df = scratch.staged(
        stem_flags_df.where(array_contains("tells", True))
    )
    discriminative_df = scratch.staged(
        _explode_stems(words.select("word")).join(discriminative_df, "stem")
    )

    flagged_df = words.join(
        discriminative_df.selectExpr("word", "true AS told").distinct(), "word", "left"
    )
    order = (
        desc("told"),
        sum(
            col(name) / (example_totals[name] or 1.0) for name in fold_columns[-1]
        ).desc(),
        "word",
    )
    top_dfs = (
        flagged_df.where(_is_piece("word") == is_piece).orderBy(*order).limit(max_words)
        for is_piece in (False, True)
    )
    selected_df = scratch.staged(union_all(top_dfs))
    stems = (
        discriminative_df.join(selected_df, "word", "left_semi")
        .select("stem", "tells")
        .distinct()
        .collect()
    )
    counts = (
        selected_df.select("word", *(col(name).cast("double") for name in count_aggs))
        .toArrow()
        .to_pydict()
    )
    return [
        Vocabulary(
            *(
                +Counter(dict(sorted(zip(counts["word"], counts[name]))))
                for name in names
            ),
            {bytes(stem) for stem, flags in stems if flags[fold]},
        )
        for fold, names in enumerate(fold_columns)
    ]


def _words(examples: DataFrame) -> DataFrame:
    words = examples.select(
        "fold",
        "label",
        "copies",
        explode(array_distinct(split("text", " "))).alias("word"),
    )
    return words.where(F.length("word").between(1, _MAX_WORD_CHARS)).withColumn(
        "word", col("word").cast("binary")
    )


def _extract_pieces(examples: DataFrame) -> DataFrame:
    """Extract overlapping byte n-grams, starting at every character, from tokens that may contain several words.

    These are tokens longer than a stem, and tokens of three-byte characters, as used by scripts without spaces.
    """
    max_stem_length = lit(STEM_LENGTHS[-1])
    tokens = F.filter(
        split("text", " "),
        lambda token: octet_length(token) > least(max_stem_length, 2 * F.length(token)),
    )
    # Latin-1 lets the regex count bytes. A lookahead finds overlapping matches in one pass over a token of any length.
    latin1_text = decode(array_join(tokens, " ").cast("binary"), "ISO-8859-1")
    patterns = array(
        *(lit(rf"(?=([^ \x80-\xBF][^ ]{{{length - 1}}}))") for length in PIECE_LENGTHS)
    )
    return (
        examples.select("fold", "label", "copies", latin1_text.alias("octets"))
        .withColumn("pattern", explode(patterns))
        .withColumn(
            "piece",
            explode(array_distinct(regexp_extract_all("octets", col("pattern")))),
        )
        .select(
            "fold",
            "label",
            "copies",
            concat(lit(PIECE_MARKER), encode("piece", "ISO-8859-1")).alias("word"),
        )
    )


def _is_piece(column: str) -> Column:
    return substring(column, 1, len(PIECE_MARKER)) == lit(PIECE_MARKER)


def _explode_stems(words: DataFrame) -> DataFrame:
    padded_word = concat("word", lit(b" "))
    prefixes = (
        when(F.length(padded_word) >= length, substring(padded_word, 1, length))
        for length in STEM_LENGTHS
    )
    stems = when(_is_piece("word"), array("word")).otherwise(array(*prefixes))
    return words.withColumn("stem", explode(stems)).where("stem IS NOT NULL")


def _is_discriminative(
    toxic_count: Column, other_count: Column, toxic_total: float, other_total: float
) -> Column:
    if not toxic_total or not other_total:
        return lit(False)
    base_rate = toxic_total / (toxic_total + other_total)
    log_likelihood_ratio = sum(
        when(
            observed > 0,
            observed * log(observed / (toxic_count + other_count) / expected_rate),
        ).otherwise(0)
        for observed, expected_rate in (
            (toxic_count, base_rate),
            (other_count, 1 - base_rate),
        )
    )
    return (
        toxic_count / base_rate > _MIN_ODDS_RATIO * other_count / (1 - base_rate)
    ) & (log_likelihood_ratio > _MIN_LOG_LIKELIHOOD_RATIO)
