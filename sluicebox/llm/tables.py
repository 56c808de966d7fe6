"""Table definitions for a stored corpus, and its associated tokenizer files."""

from __future__ import annotations

import os

from sluicebox.schemas import ID, TEXT, Table

DOCUMENTS = Table(
    "documents",
    {"doc_id": ID, "text": TEXT, "lang": TEXT, "source": TEXT, "n_chars": "bigint"},
)
LABELS = Table("labels", {"doc_id": ID, "quality": "bigint", "toxic": "bigint"})
EMBEDDINGS = Table("embeddings", {"vec_id": ID, "embedding": "array<double>"})

BYTE_BPE_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_FILE = "piece_bpe_32k.model"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("name the folder of tokenizers, or set TOKENIZER_DIR")
    return os.path.join(folder, name)
