"""Brute-force reference implementations of the corpus operators."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations, groupby

from tests.llm.corpus import Document


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def null_first(doc_id: int | None) -> tuple:
    return doc_id is not None, doc_id


def remove_repeated_lines(
    docs: list[Document], min_chars: int, min_documents: int, select_canonical_id
) -> list[tuple]:
    def normalize(line: str) -> str:
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)

    def should_keep(doc_id: int | None, line: str) -> bool:
        doc_ids = doc_ids_by_line[normalize(line)]
        return (
            len(normalize(line)) < min_chars
            or len(doc_ids) < min_documents
            or doc_id == select_canonical_id(doc_ids, key=null_first)
        )

    results = []
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        retained_lines = [line for line in lines if should_keep(doc_id, line)]
        results.append(
            (
                doc_id,
                text and "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return results


def compute_base_statistics(text: str | None) -> tuple[int, ...]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        len(b"".join(tokens).decode()),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def shingles(text: str | None, n: int) -> frozenset:
    tokens = [word.lower() for word in words(text)]
    return frozenset(
        b" ".join(tokens[start : start + n])
        for start in range(max(len(tokens) - n + 1, bool(tokens)))
    )


def similar_rows(
    docs: list[Document], n: int, min_percent: int
) -> list[tuple[int, int]]:
    shingle_sets = [shingles(text, n) for _, text in docs]

    def is_similar(a: frozenset, b: frozenset) -> bool:
        if not a or 100 * min(len(a), len(b)) < min_percent * max(len(a), len(b)):
            return False
        intersection_size = len(a & b)
        return 100 * intersection_size >= min_percent * (
            len(a) + len(b) - intersection_size
        )

    return [
        (a, b)
        for a, b in combinations(range(len(docs)), 2)
        if is_similar(shingle_sets[a], shingle_sets[b])
    ]


def similar_groups(docs: list[Document], n: int, min_percent: int) -> list[tuple]:
    components = [{row} for row in range(len(docs))]
    for a, b in similar_rows(docs, n, min_percent):
        for row in (merged := components[a] | components[b]):
            components[row] = merged
    component_ids = [
        min({docs[row][0] for row in component} - {None}, default=None)
        for component in components
    ]
    return [
        (doc_id, len(shingles(text, n)), component_id)
        for (doc_id, text), component_id in zip(docs, component_ids)
    ]


def remove_repeated_passages(ordered_docs: list[Document], length: int) -> list[tuple]:
    """Return (``doc_id``, removed spans, retained bytes) for each document. The input must be in corpus order."""
    seen, results = set(), {}
    for doc in dict.fromkeys(ordered_docs):
        data = (doc[1] or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if (window := data[start : start + length]) in seen:
                removal_mask[start : start + length] = b"\1" * length
            seen.add(window)
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removal_mask.__getitem__)
            if is_removed
        ]
        retained_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results[doc] = doc[0], [(run[0], run[-1] + 1) for run in runs], retained_bytes
    return [results[doc] for doc in ordered_docs]
