"""On-disk storage for a tokenised corpus, with token ids bit-packed to the minimum width for the vocabulary.

A store is a directory with two Parquet tables, so it works on any file system and Spark's commit protocol
handles executor failures:

``blocks``
    Groups of complete documents sorted by id. ``payload`` holds their token ids at ``width`` bits each,
    ``doc_ids`` and ``lengths`` delimit the documents, and ``offset`` is the block's token offset in its ``part``.
``parts``
    The global token offset (``start``) and token count (``n_tokens``) of each partition.

Token ``n`` of the corpus is therefore at bit ``(n - start - offset) * width`` of its block's payload.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from sluicebox.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    slice_batches,
    stretches,
)
from sluicebox.llm.bit_packing import pack_bits, unpack_bits, min_bit_width
from sluicebox.llm.frames import doc_id, text_or_empty, with_offsets
from sluicebox.llm.token_encoder import TokenEncoder

_BLOCKS_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "offset": pa.int64(),
        "n_tokens": pa.int64(),
        "width": pa.int32(),
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int64()),
        "payload": pa.binary(),
    }
)
_PARTS_SCHEMA = "part int, start long, n_tokens long"
# Small row groups limit read amplification on random access.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(2**23),
    "parquet.enable.dictionary": "false",
}
_SLICE_BYTES = 4 * 2**20
_TOKENS_PER_BATCH = 2**20


@dataclass(frozen=True)
class TokenStore:
    spark: SparkSession
    path: str

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian ``uint32`` bytes) for each document."""
        blocks_df = self._blocks().join(self._parts().drop("n_tokens"), "part")
        return blocks_df.mapInArrow(
            _unpack_documents, "doc_id long, start long, n_tokens long, ids binary"
        )

    def read(self, start: int, count: int) -> np.ndarray:
        """Read ``count`` token ids from global offset ``start``. Returns fewer only at the end of the corpus."""
        end = start + count
        id_chunks = [np.empty(0, np.uint32)]
        for part in sorted(
            self._parts()
            .where(f"start < {end} AND start + n_tokens > {start}")
            .collect()
        ):
            start_in_part = start - part.start
            end_in_part = end - part.start
            predicate = f"part = {part.part} AND offset < {end_in_part} AND offset + n_tokens > {start_in_part}"
            for block in sorted(
                self._blocks().where(predicate).collect(),
                key=lambda block: block.offset,
            ):
                start_in_block = max(start_in_part - block.offset, 0)
                end_in_block = min(end_in_part - block.offset, block.n_tokens)
                id_chunks.append(
                    unpack_bits(
                        block.payload,
                        block.width,
                        start_in_block,
                        end_in_block - start_in_block,
                    )
                )
        return np.concatenate(id_chunks)

    def _blocks(self) -> DataFrame:
        return self.spark.read.schema(from_arrow_schema(_BLOCKS_SCHEMA)).parquet(
            f"{self.path}/blocks"
        )

    def _parts(self) -> DataFrame:
        return self.spark.read.schema(_PARTS_SCHEMA).parquet(f"{self.path}/parts")


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    *,
    end_id: int,
    block_tokens: int = 2**15,
) -> TokenStore:
    """Encode each text with a ``tokenizers`` file, append ``end_id``, and write the ids to the new directory ``path``.

    A null or empty text is stored as just ``end_id``, and a text longer than ``block_tokens`` produces
    an oversized block. Every row is stored: null ids sort first, and rows with the same id are ordered
    by text hash. Other columns are dropped. Empty input produces an empty store.
    """
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    width = min_bit_width(
        max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()) + 1
    )
    encode_fn = partial(
        _pack_blocks,
        shared=spark.sparkContext.broadcast({"definition": tokenizer_json}),
        width=width,
        end_id=end_id,
        block_tokens=block_tokens,
    )
    sort_keys = "doc_id", "version"
    texts_df = docs.select(
        doc_id(), xxhash64(text_or_empty()).alias("version"), text_or_empty()
    )
    sorted_df = texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    sorted_df.mapInArrow(encode_fn, from_arrow_schema(_BLOCKS_SCHEMA)).write.options(
        **_PARQUET_OPTIONS
    ).parquet(f"{path}/blocks")

    store = TokenStore(spark, path)
    parts_df = store._blocks().groupBy("part").agg(F.sum("n_tokens").alias("n_tokens"))
    max_partition_id = parts_df.agg(F.max("part")).first()[0] or 0
    parts_df = with_offsets(parts_df, "part", "n_tokens", max_partition_id + 1)
    parts_df.select("part", col("offset").alias("start"), "n_tokens").write.parquet(
        f"{path}/parts"
    )
    return store


def _pack_blocks(
    batches: Iterable[pa.RecordBatch],
    shared: Broadcast,
    width: int,
    end_id: int,
    block_tokens: int,
) -> Iterator[pa.RecordBatch]:
    # Workers reuse a broadcast value across tasks, so storing the encoder there preserves its word cache.
    if "encoder" not in shared.value:
        shared.value["encoder"] = TokenEncoder(shared.value["definition"])
    encoder, partition_id, tokens_written = (
        shared.value["encoder"],
        TaskContext.get().partitionId(),
        0,
    )
    for batch in slice_batches(batches, _SLICE_BYTES):
        ids, offsets = encoder.encode(batch["text"])
        ids, lengths = np.insert(ids, offsets[1:], end_id), np.diff(offsets) + 1
        offsets = lengths_to_offsets(lengths)
        blocks = [
            {
                "part": partition_id,
                "offset": tokens_written + offsets[start],
                "n_tokens": offsets[end] - offsets[start],
                "width": width,
                "doc_ids": batch["doc_id"][start:end].to_pylist(),
                "lengths": lengths[start:end],
                "payload": pack_bits(ids[offsets[start] : offsets[end]], width),
            }
            for start, end in stretches(lengths, block_tokens)
        ]
        tokens_written += len(ids)
        yield pa.RecordBatch.from_pylist(blocks, _BLOCKS_SCHEMA)


def _unpack_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in stretches(batch["n_tokens"].to_numpy(), _TOKENS_PER_BATCH):
            blocks = batch[start:end].to_pylist()
            ids = np.concatenate(
                [
                    unpack_bits(block["payload"], block["width"], 0, block["n_tokens"])
                    for block in blocks
                ]
            )
            doc_starts = [
                block["start"]
                + block["offset"]
                + lengths_to_offsets(block["lengths"])[:-1]
                for block in blocks
            ]
            lengths = batch["lengths"][start:end].flatten().to_numpy()
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_ids"][start:end].flatten(),
                    "start": np.concatenate(doc_starts),
                    "n_tokens": lengths,
                    "ids": to_binary_array(
                        ids.astype("<u4", copy=False), 4 * lengths_to_offsets(lengths)
                    ).cast(pa.binary()),
                }
            )
