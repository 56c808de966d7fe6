"""Sample segmentations without replacement, using A* search over Gumbel-perturbed scores.

If every path's log-probability is perturbed by Gumbel noise, the top k paths form a sample without
replacement (Kool, van Hoof and Welling, ICML 2019). The noise is drawn top-down (Maddison, Tarlow and
Minka, NIPS 2014): the frontier holds disjoint sets of paths, each keyed by its maximum perturbed score.
This heuristic is exact, so every set popped from the frontier yields the next path.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Sequence
from itertools import count
from typing import NamedTuple

import numpy as np

from sluicebox.llm.lattice import Lattice

_NO_EDGES = np.empty(0, np.int64)


class Sample(NamedTuple):
    edges: np.ndarray
    log_prob: float
    log_inclusion: float


class _SearchBranch(NamedTuple):
    """The set of paths that start with ``prefix`` and avoid the ``barred`` edges, which share a source node."""

    prefix: np.ndarray
    log_prefix: float
    barred: tuple[int, ...]


def sample_distinct_paths(
    lattice: Lattice,
    draws: Sequence[tuple[np.ndarray, np.ndarray]],
    rng: np.random.Generator,
) -> list[Sample]:
    """Sample one distinct path per independent draw of a text, or all of its paths if there are fewer than draws.

    The top-scoring path of a branch is a random sample from that branch. It is sampled edge by edge to
    the end of the unit where it diverges, and one of the ``draws`` supplies the rest. The inclusion score
    is the log-probability that a path's perturbed score exceeds that of the best unsampled path.
    """
    tie_breaker = count()
    frontier = [(-rng.gumbel(), next(tie_breaker), _SearchBranch(_NO_EDGES, 0.0, ()))]
    sampled_paths: list[tuple[np.ndarray, float]] = []

    def push_branch(
        score: float, negated_upper_bound: float, branch: _SearchBranch
    ) -> None:
        """Push a branch onto the frontier, conditioning its score to be below that of its parent path."""
        if score > -math.inf:
            heapq.heappush(
                frontier,
                (np.logaddexp(-score, negated_upper_bound), next(tie_breaker), branch),
            )

    for edges, starts in draws:
        if not frontier:
            break
        negated_score, _, branch = heapq.heappop(frontier)
        path, n_fixed = edges, 0
        if branch.barred:
            subpath = _sample_path(
                lattice, _get_allowed_edges(lattice, branch.barred), rng
            )
            head = np.concatenate((branch.prefix, subpath))
            path = np.concatenate(
                (
                    head,
                    edges[
                        starts.searchsorted(starts[0] + lattice.length[head].sum()) :
                    ],
                )
            )
            n_fixed = len(branch.prefix) + 1
            excluded_edges = (*branch.barred, subpath[0])
            log_remaining = np.logaddexp.reduce(
                lattice.log_prob[_get_allowed_edges(lattice, excluded_edges)]
            )
            push_branch(
                branch.log_prefix + log_remaining + rng.gumbel(),
                negated_score,
                branch._replace(barred=excluded_edges),
            )

        log_prefixes = np.zeros(len(path) + 1)
        np.cumsum(lattice.log_prob[path], out=log_prefixes[1:])
        sampled_paths.append((path, log_prefixes[-1]))
        noise = -np.log(rng.standard_exponential(len(path) - n_fixed))
        scores = log_prefixes[n_fixed:-1] + lattice.log_other[path[n_fixed:]] + noise
        # Keep only the top k branches: no others can still be popped or set the threshold.
        top_k = min(len(draws) - len(sampled_paths) + 1, len(scores))
        for index in np.argpartition(scores, -top_k)[-top_k:].tolist():
            step = n_fixed + index
            push_branch(
                scores[index],
                negated_score,
                _SearchBranch(path[:step], log_prefixes[step], (int(path[step]),)),
            )

    threshold = -frontier[0][0] if frontier else -math.inf
    return [
        Sample(path, log_prob, _gumbel_log_survival(log_prob - threshold))
        for path, log_prob in sampled_paths
    ]


def _get_allowed_edges(lattice: Lattice, excluded_edges: tuple[int, ...]) -> list[int]:
    siblings = range(
        lattice.first_sibling[excluded_edges[0]], lattice.end_sibling[excluded_edges[0]]
    )
    return [edge for edge in siblings if edge not in excluded_edges]


def _sample_path(
    lattice: Lattice, candidate_edges: Sequence[int], rng: np.random.Generator
) -> list[int]:
    """Sample a path that starts with one of ``candidate_edges`` and runs to the end of the unit."""
    path = []
    while candidate_edges:
        path.append(
            max(candidate_edges, key=lambda edge: lattice.log_prob[edge] + rng.gumbel())
        )
        next_edge = lattice.follow[path[-1]]
        candidate_edges = (
            range(next_edge, lattice.end_sibling[next_edge]) if next_edge >= 0 else ()
        )
    return path


def _gumbel_log_survival(margin: float) -> float:
    """Return the log-probability that a Gumbel variable exceeds a threshold ``margin`` below its location."""
    return margin if margin < -30 else math.log(-math.expm1(-math.exp(min(margin, 30))))
