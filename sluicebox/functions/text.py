"""Text normalisation that leaves non-ASCII characters unchanged."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import array_remove, split, translate, trim


def normalize_text(text: Column | str) -> Column:
    """Trim leading and trailing spaces and uppercase ASCII letters."""
    return translate(trim(text), ascii_lowercase, ascii_uppercase)


def words(text: Column | str) -> Column:
    """Split text on spaces, dropping empty tokens."""
    return array_remove(split(text, " "), "")
