"""Budget allocation across sources. Input arrays hold one value per source."""

from __future__ import annotations

import heapq

import numpy as np


def allocate_capped_shares(
    budget: float, weights: np.ndarray, caps: np.ndarray
) -> np.ndarray:
    """Allocate the budget by weight, redistributing any excess over a cap among the uncapped sources, if any."""
    capped = np.zeros(len(weights), bool)
    while True:
        uncapped_weight = weights[~capped].sum()
        shares = np.where(
            capped,
            caps,
            (budget - caps[capped].sum()) * weights / (uncapped_weight or 1),
        )
        if not (shares > caps).any():
            return shares
        capped |= shares > caps


def apportion_sainte_lague(votes: np.ndarray, n_seats: int) -> np.ndarray:
    """Allocate seats by highest quotient ``votes / (2 * seats + 1)``, breaking ties by lowest party index.

    Guaranteed seats are assigned up front using a common divisor, so the cost scales with the number of
    parties rather than seats. Increasing ``n_seats`` never reduces a party's allocation.
    """
    if not votes.any():
        return np.zeros(len(votes), np.int64)
    seats = np.floor(votes / votes.sum() * max(n_seats - len(votes), 0)).astype(
        np.int64
    )
    quotients = [
        (-votes[party] / (2 * seats[party] + 1), party)
        for party in np.flatnonzero(votes)
    ]
    heapq.heapify(quotients)
    for _ in range(n_seats - seats.sum()):
        party = quotients[0][1]
        seats[party] += 1
        heapq.heapreplace(quotients, (-votes[party] / (2 * seats[party] + 1), party))
    return seats


def compute_shard_quotas(
    targets: np.ndarray, block_tokens: int, n_shards: int
) -> np.ndarray:
    """Return the number of blocks that each source (row) contributes to each shard (column).

    Blocks are allocated sequentially by highest quotient, and the sequence is split evenly across shards.
    Each shard, and each contiguous range of shards, therefore preserves the overall source proportions.
    """
    n_blocks = round(targets.sum() / block_tokens)
    cumulative_quotas = [
        apportion_sainte_lague(targets, n_blocks * shard // n_shards)
        for shard in range(n_shards + 1)
    ]
    return np.diff(np.stack(cumulative_quotas, axis=1))
