"""Segmentation lattices over a SentencePiece vocabulary: all tokenizations of a text and their probabilities."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece

from sluicebox.llm.arrays import (
    to_binary_array,
    changes,
    split_before,
    flatten_text_bytes,
    splitmix64,
    offsets_to_segment_ids,
    concat_ranges,
)

MAX_UNIT_BYTES = 1024
MAX_CHARACTER_BYTES = 4
_PROBABILITY_SCALE = 2**32


@dataclass(frozen=True)
class Vocabulary:
    """A SentencePiece model's pieces as bytes, with the word boundary marker replaced by a space.

    Pieces are indexed in a trie: node ``n`` is the child of ``steps[n - 1] >> 8`` via the byte
    ``steps[n - 1] & 255``. ``spelled[n]`` is the id of the piece ending at that node, or -1 if there is none.
    """

    pieces: pa.Array
    log_weights: np.ndarray
    byte_ids: np.ndarray
    steps: pd.Index
    spelled: np.ndarray
    inner_pairs: np.ndarray
    leading_space: bool

    @classmethod
    def load(cls, model_file: str) -> Vocabulary:
        """Load a model. It must have byte fallback and no normalisation, so any text can be encoded losslessly.

        Unigram scores are used directly as log-probabilities. BPE scores are only ranks, so BPE
        pieces are assigned probabilities following Zipf's law.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        probe_text = "  ﬁ\tA  b "
        if (
            model.unk_id() in byte_ids
            or model.decode(model.encode(probe_text)) != probe_text
        ):
            raise ValueError(f"{model_file} normalises text or has no byte fallback")

        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        normal_ids = [
            piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in special_checks)
        ]
        pieces = [b""] * len(model)
        for byte, piece_id in enumerate(byte_ids):
            pieces[piece_id] = bytes([byte])
        transitions: dict[int, int] = {}
        terminal_nodes = []
        inner_pairs = np.zeros(2**16, bool)
        for piece_id in normal_ids:
            pieces[piece_id], node = (
                model.id_to_piece(piece_id).replace("▁", " ").encode(),
                0,
            )
            for byte in pieces[piece_id]:
                node = transitions.setdefault(node << 8 | byte, len(transitions) + 1)
            terminal_nodes.append(node)
        inner_pairs[
            [
                left << 8 | right
                for piece_id in normal_ids
                for left, right in pairwise(pieces[piece_id])
            ]
        ] = True
        node_piece_ids = np.full(len(transitions) + 1, -1, np.int32)
        node_piece_ids[terminal_nodes] = normal_ids

        scores = np.array(model.get_score(normal_ids))
        if (scores == scores.round()).all():
            zipf_weights = 1 / np.arange(1, len(scores) + 1)
            scores = np.log(zipf_weights / zipf_weights.sum())
        log_weights = np.full(len(model), scores.min())
        log_weights[normal_ids] = scores
        piece_bytes = pa.array(pieces, pa.large_binary())
        leading_space = model.normalize("a") != "a"
        return cls(
            piece_bytes,
            log_weights,
            byte_ids,
            pd.Index(list(transitions)),
            node_piece_ids,
            inner_pairs,
            leading_space,
        )

    def prepared(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the bytes to tokenize and their offsets, adding the model's leading space to non-empty texts."""
        data, offsets = flatten_text_bytes(texts)
        starts = offsets[:-1][(np.diff(offsets) > 0) & self.leading_space]
        return np.insert(data, starts, 0x20), offsets + np.searchsorted(starts, offsets)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes. Control ids and nulls produce no bytes."""
        ids = ids.fill_null([])
        data, piece_offsets = flatten_text_bytes(self.pieces.take(ids.flatten()))
        offsets = piece_offsets[ids.offsets.to_numpy() - ids.offsets[0].as_py()]
        starts = offsets[:-1][(np.diff(offsets) > 0) & self.leading_space]
        space_positions = starts[data[starts] == 0x20]
        return to_binary_array(
            np.delete(data, space_positions),
            offsets - np.searchsorted(space_positions, offsets),
        )


class Lattice:
    """Segmentation lattice for a batch of texts.

    A segmentation's probability is proportional to the product of its piece weights raised to ``alpha``.

    If no piece spans two adjacent bytes, every segmentation has a boundary between them. The units between
    these boundaries (mostly words) are therefore independent, and duplicate units share nodes and edges.
    Long runs with no boundary, such as padding or gene sequences, are split every ``max_unit_bytes``.

    A node's outgoing edges occupy the index range ``[first_sibling, end_sibling)``. Each edge stores its
    ``piece``, its ``length``, the log-probabilities of taking it (``log_prob``) and not taking it
    (``log_other``) from its node, and the first edge of the next node (``follow``, -1 at the end of a unit).
    """

    def __init__(
        self,
        vocabulary: Vocabulary,
        texts: pa.Array,
        alpha: float,
        max_unit_bytes: int = MAX_UNIT_BYTES,
    ) -> None:
        data, self.offsets = vocabulary.prepared(texts)
        is_unit_start = _unit_starts(vocabulary, data, self.offsets, max_unit_bytes)
        units, self._unit_offsets = split_before(data, self.offsets, is_unit_start)
        unit_bytes, byte_offsets = flatten_text_bytes(units.dictionary)
        remaining = byte_offsets[1:][offsets_to_segment_ids(byte_offsets)] - np.arange(
            len(unit_bytes)
        )

        first_edges = self._connect(vocabulary, unit_bytes, remaining, alpha)
        self._limit = _cumulative_thresholds(
            self.log_prob, self.first_sibling, self.end_sibling
        )
        with np.errstate(divide="ignore"):
            self.log_other = np.log(-np.expm1(self.log_prob))

        unit_ids = units.indices.to_numpy()
        self._unit_edges = first_edges[byte_offsets[:-1]][unit_ids]
        unit_lengths = np.diff(byte_offsets)[unit_ids]
        self._unit_starts = np.cumsum(unit_lengths) - unit_lengths

    def _connect(
        self,
        vocabulary: Vocabulary,
        unit_bytes: np.ndarray,
        remaining: np.ndarray,
        alpha: float,
    ) -> np.ndarray:
        """Build the edges for the distinct units and return the first outgoing edge at each byte position."""
        source, self.length, self.piece = _build_edges(
            vocabulary, unit_bytes, remaining
        )
        target = np.where(
            self.length == remaining[source], len(unit_bytes), source + self.length
        )
        node_offsets = np.append(np.flatnonzero(changes(source)), len(source)).astype(
            np.int32
        )

        log_weights = alpha * vocabulary.log_weights[self.piece]
        log_totals = _backward_log_weights(
            log_weights, source, target, node_offsets, remaining
        )
        log_weights += log_totals[target]
        log_weights -= log_totals[source]
        self.log_prob = np.minimum(log_weights, 0, out=log_weights)

        self.first_sibling = np.repeat(node_offsets[:-1], np.diff(node_offsets))
        self.end_sibling = np.repeat(node_offsets[1:], np.diff(node_offsets))
        first_edges = np.full(len(unit_bytes) + 1, -1)
        first_edges[source] = self.first_sibling
        self.follow = first_edges[target]
        return first_edges

    def draw(self, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sample one segmentation per text, using only that text's seed. Return the edges and their byte offsets."""
        text_ids = offsets_to_segment_ids(self._unit_offsets)
        positions = self._unit_starts
        edges = self._unit_edges.copy()
        rng_state = splitmix64(
            seeds[text_ids] + (positions - self.offsets[text_ids]).astype(np.uint64)
        )
        sampled_edges = np.full(self.offsets[-1], -1, np.int32)
        while len(edges):
            uniform = rng_state >> 32
            over_threshold = np.flatnonzero(uniform >= self._limit[edges])
            while len(over_threshold):
                edges[over_threshold] += 1
                over_threshold = over_threshold[
                    uniform[over_threshold] >= self._limit[edges[over_threshold]]
                ]
            sampled_edges[positions] = edges
            next_edges = self.follow[edges]
            active = np.flatnonzero(next_edges >= 0)
            positions = positions[active] + self.length[edges[active]]
            edges = next_edges[active]
            # One step of Knuth's 64-bit linear congruential generator.
            rng_state = rng_state[active] * 6364136223846793005 + 1442695040888963407
        starts = np.flatnonzero(sampled_edges >= 0)
        return sampled_edges[starts].astype(np.int64), starts


def _unit_starts(
    vocabulary: Vocabulary, data: np.ndarray, offsets: np.ndarray, max_bytes: int
) -> np.ndarray:
    """Return a mask of each unit's first byte. Long runs are split relative to their start, on UTF-8 boundaries."""
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~vocabulary.inner_pairs[
        data[:-1].astype(np.uint16) << 8 | data[1:]
    ]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    long_runs = np.flatnonzero(np.diff(boundaries) > max_bytes)
    n_splits = (boundaries[long_runs + 1] - boundaries[long_runs] - 1) // max_bytes
    split_points = np.repeat(
        boundaries[long_runs], n_splits
    ) + max_bytes * concat_ranges(np.ones_like(n_splits), n_splits)
    for _ in range(MAX_CHARACTER_BYTES - 1):
        split_points -= data[split_points] >> 6 == 0b10
    is_boundary[split_points] = True
    return is_boundary[:-1]


def _build_edges(
    vocabulary: Vocabulary, unit_bytes: np.ndarray, remaining: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each edge's source, length and piece id, sorted by distance from the unit's end, longest first per node.

    The trie is traversed from all byte positions at once. Positions where no piece starts use byte fallback.
    """
    backward_order = np.argsort(remaining, kind="stable")
    active = np.arange(len(unit_bytes))
    nodes = np.zeros(len(unit_bytes), np.int64)
    matches = []
    unmatched = np.ones(len(unit_bytes), bool)
    for length in count(1):
        nodes = (
            vocabulary.steps.get_indexer(
                nodes << 8 | unit_bytes[backward_order[active] + length - 1]
            )
            + 1
        )
        piece_ids = vocabulary.spelled[nodes]
        matched = np.flatnonzero(piece_ids >= 0)
        matches.append(
            (
                active[matched],
                np.full(len(matched), length, np.int16),
                piece_ids[matched],
            )
        )
        unmatched[active[matched]] = False
        extendable = np.flatnonzero(
            (nodes > 0) & (remaining[backward_order[active]] > length)
        )
        if not len(extendable):
            break
        active = active[extendable]
        nodes = nodes[extendable]
    matches.append(
        (
            np.flatnonzero(unmatched),
            np.ones(unmatched.sum(), np.int16),
            vocabulary.byte_ids[unit_bytes[backward_order[unmatched]]],
        )
    )
    source_ranks, lengths, piece_ids = map(np.concatenate, zip(*reversed(matches)))
    order = np.argsort(source_ranks, kind="stable")
    return backward_order[source_ranks[order]], lengths[order], piece_ids[order]


def _backward_log_weights(
    log_weights: np.ndarray,
    source: np.ndarray,
    target: np.ndarray,
    node_offsets: np.ndarray,
    remaining: np.ndarray,
) -> np.ndarray:
    """Run the backward algorithm: return the log total weight of all paths from each byte to the end of its unit."""
    log_totals = np.zeros(len(remaining) + 1)
    nodes = source[node_offsets[:-1]]
    for start, end in pairwise(
        [*np.flatnonzero(changes(remaining[nodes])), len(nodes)]
    ):
        edges = slice(node_offsets[start], node_offsets[end])
        path_log_weights = log_weights[edges] + log_totals[target[edges]]
        log_totals[nodes[start:end]] = np.logaddexp.reduceat(
            path_log_weights, node_offsets[start:end] - edges.start
        )
    return log_totals


def _cumulative_thresholds(
    log_prob: np.ndarray, first_sibling: np.ndarray, end_sibling: np.ndarray
) -> np.ndarray:
    """Return the cumulative probabilities of each node's outgoing edges, scaled by ``_PROBABILITY_SCALE``.

    Integer sums are exact, so a node's thresholds do not depend on the rest of the batch.
    """
    cumulative = np.zeros(len(log_prob) + 1, np.uint64)
    np.cumsum(
        (np.exp(log_prob) * _PROBABILITY_SCALE).astype(np.uint64), out=cumulative[1:]
    )
    thresholds = cumulative[1:]
    thresholds -= cumulative[first_sibling]
    thresholds[end_sibling - 1] = _PROBABILITY_SCALE
    return thresholds
