"""SentencePiece encoding with several distinct, randomly sampled segmentations per text, and decoding."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, lit, make_valid_utf8, xxhash64

from sluicebox.llm.arrays import (
    to_list_array,
    splitmix64,
    lengths_to_offsets,
    slice_batches,
)
from sluicebox.llm.frames import doc_id, text_or_empty
from sluicebox.llm.gumbel_search import sample_distinct_paths
from sluicebox.llm.lattice import (
    MAX_CHARACTER_BYTES,
    MAX_UNIT_BYTES,
    Lattice,
    Vocabulary,
)

_SAMPLES_SCHEMA = "doc_id long, sample int, ids array<int>, n_tokens long, log_prob double, log_inclusion double"
_SLICE_BYTES = 2**18


def sample_segmentations(
    docs: DataFrame,
    model_file: str,
    *,
    n_samples: int = 2,
    alpha: float = 0.5,
    key: Column | None = None,
    seed: int = 0,
    verify: bool = False,
    max_unit_bytes: int = MAX_UNIT_BYTES,
) -> DataFrame:
    """Sample ``n_samples`` distinct segmentations of each full text without replacement, one per output row.

    The output has ``doc_id``, ``sample`` (zero-based draw order), ``ids``, ``n_tokens``, the
    segmentation's ``log_prob``, and ``log_inclusion``, the log inclusion probability used to weight
    samples for unbiased estimates. A smaller ``alpha`` gives more diverse samples. With ``verify``, the
    ids are decoded and ``round_trip`` indicates whether the result matches the input text.

    Sampling is seeded per row by ``key`` (the document id by default), so results do not depend on
    partitioning or task retries, and rows with the same key and text get the same samples. Null keys
    are valid. A text with fewer than ``n_samples`` segmentations returns all of them, each with inclusion
    probability 1; a null or empty text has a single segmentation with no ids. Memory usage grows with
    the longest text. Other input columns are dropped.

    A run with no guaranteed token boundary, such as a megabyte of spaces, is still encoded in full, but
    with a forced boundary every ``max_unit_bytes``. Probabilities are conditional on those boundaries.
    """
    if n_samples < 1 or max_unit_bytes < MAX_CHARACTER_BYTES:
        raise ValueError(
            "need at least one sample, and units that can hold a character"
        )
    row_seed = xxhash64(lit(seed), doc_id() if key is None else key)
    options = {
        "n_samples": n_samples,
        "alpha": alpha,
        "max_unit_bytes": max_unit_bytes,
        "verify": verify,
    }
    sample_fn = partial(
        _sample_batches, vocabulary=Vocabulary.load(model_file), **options
    )
    texts_df = docs.select(doc_id(), row_seed.alias("seed"), text_or_empty())
    return texts_df.mapInArrow(
        sample_fn, _SAMPLES_SCHEMA + ", round_trip boolean" * verify
    )


def decode_pieces(ids: Column | str, model_file: str) -> Column:
    """Decode an array of token ids to text. Null becomes an empty string, and invalid UTF-8 becomes U+FFFD."""
    vocabulary = Vocabulary.load(model_file)

    @arrow_udf("binary")
    def decode_udf(batch: pa.Array) -> pa.Array:
        return vocabulary.decode(batch).cast(pa.binary())

    return make_valid_utf8(decode_udf(ids).cast("string"))


def _sample_batches(
    batches: Iterable[pa.RecordBatch],
    vocabulary: Vocabulary,
    n_samples: int,
    alpha: float,
    max_unit_bytes: int,
    verify: bool,
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, _SLICE_BYTES):
        lattice = Lattice(vocabulary, batch["text"], alpha, max_unit_bytes)
        seeds = batch["seed"].to_numpy().view(np.uint64)
        draws = [
            lattice.draw(splitmix64(seeds + sample_idx))
            for sample_idx in range(n_samples)
        ]
        draw_offsets = [starts.searchsorted(lattice.offsets) for _, starts in draws]
        samples_per_text = []
        for row_idx, seed in enumerate(seeds.tolist()):
            row_slices = (
                slice(offsets[row_idx], offsets[row_idx + 1])
                for offsets in draw_offsets
            )
            row_draws = [
                (edges[row_slice], starts[row_slice])
                for (edges, starts), row_slice in zip(draws, row_slices)
            ]
            samples_per_text.append(
                sample_distinct_paths(lattice, row_draws, np.random.default_rng(seed))
            )

        row_indices = np.repeat(np.arange(len(batch)), list(map(len, samples_per_text)))
        paths, log_probs, log_inclusions = zip(
            *(sample for samples in samples_per_text for sample in samples)
        )
        lengths = np.array(list(map(len, paths)))
        columns = {
            "doc_id": batch["doc_id"].take(row_indices),
            "sample": np.array(
                [
                    sample_idx
                    for samples in samples_per_text
                    for sample_idx in range(len(samples))
                ],
                np.int32,
            ),
            "ids": to_list_array(
                lattice.piece[np.concatenate(paths)], lengths_to_offsets(lengths)
            ),
            "n_tokens": lengths,
            "log_prob": np.array(log_probs),
            "log_inclusion": np.array(log_inclusions),
        }
        if verify:
            texts = batch["text"].take(row_indices).cast(pa.large_binary())
            columns["round_trip"] = pc.equal(vocabulary.decode(columns["ids"]), texts)
        yield pa.record_batch(columns)
