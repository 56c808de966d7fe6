"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    expr,
    lit,
    pmod,
    sha2,
    shiftright,
    struct,
    substring,
    unhex,
    xxhash64,
)

from sluicebox.operators.sizing import is_broadcastable
from sluicebox.session import overridden

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Parquet options for tables of hashes or packed arrays.
UNCOMPRESSED_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(2**24),
}

_FAN_OUT = 4096
_MAX_BLOOM_WORDS = 2**21
_KEYS_PER_BLOOM_WORD = 4
_KEYS_PER_FULL_BLOOM_WORD = 24


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty(text: Column | str = "text") -> Column:
    return coalesce(text, lit("")).alias("text")


def text_digest(text: Column | str = "text") -> Column:
    """Return the first 128 bits of the text's SHA-256 hash, used in place of the text where only equality matters."""
    return unhex(substring(sha2(text_or_empty(text), 256), 1, 32)).alias("digest")


def nest_input_columns(docs: DataFrame, *working_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions with ``working_cols``."""
    return docs.select(struct("*").alias("row"), *working_cols)


def unnest_input_columns(df: DataFrame, **output_cols: Column) -> DataFrame:
    """Restore the input columns from ``row`` and add ``output_cols``, replacing any columns of the same name."""
    input_names = df.schema["row"].dataType.names
    columns = {name.lower(): col("row")[name].alias(name) for name in input_names}
    return df.select(
        *(
            columns | {name: value.alias(name) for name, value in output_cols.items()}
        ).values()
    )


def low_footprint_conf(spark: SparkSession) -> AbstractContextManager:
    """Temporarily clean up shuffle files after each action and cap the Arrow batch size, for multi-stage operators."""
    settings = {
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
        "spark.sql.execution.arrow.maxBytesPerBatch": str(4 * 2**20),
    }
    return overridden(spark, settings)


def with_offsets(
    df: DataFrame,
    index_col: str,
    value_col: str,
    index_bound: int,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``offset``, the exclusive prefix sum of ``value_col`` within each group, ordered by ``index_col``.

    Indexes must be less than ``index_bound`` and unique within their group. The sums are computed
    hierarchically, so that no window partition exceeds 4,096 rows.
    """
    df = df.withColumn("parent", expr(f"{index_col} div {_FAN_OUT}"))
    local_offset = F.sum(value_col).over(
        Window.partitionBy(*by, "parent").orderBy(index_col)
    ) - col(value_col)
    if index_bound <= _FAN_OUT:
        return df.withColumn("offset", local_offset).drop("parent")
    totals = df.groupBy(*by, col("parent").alias(index_col)).agg(
        F.sum(value_col).alias(value_col)
    )
    base_offsets = with_offsets(
        totals, index_col, value_col, -(-index_bound // _FAN_OUT), by
    )
    base_offsets = base_offsets.select(
        *by, col(index_col).alias("parent"), col("offset").alias("base")
    )
    return (
        df.join(base_offsets, [*by, "parent"])
        .withColumn("offset", col("base") + local_offset)
        .drop("parent", "base")
    )


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows that may match the materialized ``keys`` and rows that cannot.

    The keys are hashed into a Bloom filter of at most 2**21 words, broadcast as a table with one word per
    row. More keys raise the false positive rate. If they would saturate the filter, all rows are returned
    as possible matches.
    """
    n_keys = keys.count()
    if n_keys > _KEYS_PER_FULL_BLOOM_WORD * _MAX_BLOOM_WORDS:
        return df, df.limit(0)
    n_words = min(max(n_keys // _KEYS_PER_BLOOM_WORD, _FAN_OUT), _MAX_BLOOM_WORDS)
    key_hash = xxhash64(*on)
    word_index = pmod(shiftright(key_hash, 30), lit(n_words))
    bits = (
        call_function("shiftleft", lit(1).cast("long"), _extract_six_bits(key_hash, n))
        for n in range(5)
    )
    mask = reduce(lambda left, right: left.bitwiseOR(right), bits)
    bloom_filter = keys.groupBy(word_index.alias("sieve_word")).agg(
        bit_or(mask).alias("sieve_bits")
    )
    joined = df.join(broadcast(bloom_filter), word_index == col("sieve_word"), "left")
    might_match = coalesce("sieve_bits", lit(0)).bitwiseAND(mask) == mask
    return joined.where(might_match).select(df.columns), joined.where(
        ~might_match
    ).select(df.columns)


def _extract_six_bits(value: Column, n: int) -> Column:
    return shiftright(value, 6 * n).bitwiseAND(63).cast("int")


def join_annotations(
    df: DataFrame, annotations_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Left-join wide rows to a materialized table of sparse annotations, using null-safe key equality.

    The annotations are broadcast if they fit within the session's threshold. Otherwise, a Bloom filter
    on the first join key lets most unmatched rows bypass the shuffle.
    """
    renamed = annotations_df.withColumnsRenamed({key: f"noted_{key}" for key in on})
    join_condition = [col(key).eqNullSafe(col(f"noted_{key}")) for key in on]
    if is_broadcastable(annotations_df):
        joined = df.join(broadcast(renamed), join_condition, "left")
    else:
        maybe_matched, unmatched = split_by_bloom_filter(df, annotations_df, on[:1])
        joined = maybe_matched.join(renamed, join_condition, "left").unionByName(
            unmatched, allowMissingColumns=True
        )
    return joined.drop(*(f"noted_{key}" for key in on))


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int, seed: int
) -> DataFrame:
    """Return ``draw``, ``text`` and a boolean ``label`` for the ``max_rows`` labelled ids with the lowest seeded hash.

    Rows with a null id or label are ignored, as are ids with conflicting labels.
    """
    label = col(label_col).cast("boolean")
    consistent_labels = (
        labels.where(col("doc_id").isNotNull())
        .groupBy(doc_id())
        .agg(F.min(label).alias("label"), F.max(label).alias("greatest"))
        .where("label = greatest")
    )
    shuffled_labels = consistent_labels.select(
        "doc_id", "label", xxhash64(lit(seed), "doc_id").alias("draw")
    ).orderBy("draw")
    texts = docs.select(doc_id(), text_or_empty())
    return texts.join(broadcast(shuffled_labels.limit(max_rows)), "doc_id").select(
        "draw", "text", "label"
    )
