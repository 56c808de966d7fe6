"""Decision lists of threshold conjunctions, learned by sequential covering (Cohen, "Fast effective rule induction")."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

Features = Mapping[str, np.ndarray]

_GROW_SET_FRACTION = 2 / 3
# A rule can fail because of an unlucky random split, so try several splits before stopping.
_SPLITS_PER_RULE = 3


class Condition(NamedTuple):
    feature: str
    above: bool
    threshold: float

    def holds(self, features: Features | Mapping[str, Column]) -> np.ndarray | Column:
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


class Conjunction(NamedTuple):
    conditions: tuple[Condition, ...]

    def holds(self, features: Features | Mapping[str, Column]) -> np.ndarray | Column:
        return reduce(
            and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


def first_matching_rule(
    rules: Sequence[Conjunction], features: Mapping[str, Column]
) -> Column:
    """Build a single CASE expression that returns the first matching rule as a string, or null."""
    empty_case = when(lit(False), lit(None).cast("string"))
    return reduce(
        lambda acc, rule: acc.when(rule.holds(features), str(rule)), rules, empty_case
    )


def learn_decision_list(
    features: Features,
    labels: np.ndarray,
    *,
    min_precision: float = 0.8,
    min_covered: int = 2,
    max_conditions: int = 3,
    max_rules: int = 16,
    seed: int = 0,
) -> list[Conjunction]:
    """Learn rules for the positive class, most productive first.

    Each rule is grown on two thirds of the examples not covered by earlier rules and pruned on the remaining
    third. It must reach ``min_precision`` both overall and on the pruning set, and cover ``min_covered`` positives.
    """
    rng, uncovered, rules = np.random.default_rng(seed), np.ones(len(labels), bool), []

    def try_learn_rule() -> Conjunction | None:
        grow_mask = uncovered & (rng.random(len(labels)) < _GROW_SET_FRACTION)
        prune_mask = uncovered & ~grow_mask
        if not (conditions := _grow_rule(features, labels, grow_mask, max_conditions)):
            return None
        rule = _prune_rule(conditions, features, labels, prune_mask)
        covered_labels, holdout_labels = (
            labels[mask & rule.holds(features)] for mask in (uncovered, prune_mask)
        )
        is_valid = (
            covered_labels.sum() >= min_covered
            and len(holdout_labels)
            and min(covered_labels.mean(), holdout_labels.mean()) >= min_precision
        )
        return rule if is_valid else None

    while len(rules) < max_rules and (
        rule := next(
            filter(None, (try_learn_rule() for _ in range(_SPLITS_PER_RULE))), None
        )
    ):
        rules.append(rule)
        uncovered &= ~rule.holds(features)
    return rules


def _grow_rule(
    features: Features, labels: np.ndarray, mask: np.ndarray, max_conditions: int
) -> list[Condition]:
    """Greedily add the condition with the highest information gain until no negative example is covered."""
    conditions: list[Condition] = []
    while len(conditions) < max_conditions and 0 < labels[mask].sum() < mask.sum():
        candidates = [
            candidate
            for name, values in features.items()
            for above in (True, False)
            if (
                candidate := _find_best_threshold(
                    name, above, values[mask], labels[mask]
                )
            )
        ]
        if not candidates:
            break
        conditions.append(max(candidates)[-1])
        mask = mask & conditions[-1].holds(features)
    return conditions


def _find_best_threshold(
    name: str, above: bool, values: np.ndarray, labels: np.ndarray
) -> tuple[float, float, Condition] | None:
    """Return the best split's FOIL gain, normalised gap (the tie-breaker) and condition, or None if there is no gain."""
    order = np.argsort(-values if above else values, kind="stable")
    values = values[order]
    true_positives = np.cumsum(labels[order])
    splits = np.flatnonzero((values[1:] != values[:-1]) & (true_positives[:-1] > 0))
    gains = true_positives[splits] * np.log2(
        true_positives[splits] / (splits + 1) / labels.mean()
    )
    if gains.max(initial=0) <= 0:
        return None
    best_split = splits[gains.argmax()]
    gap = abs(values[best_split] - values[best_split + 1]) / values.std()
    return (
        gains.max(),
        gap,
        Condition(name, above, float(values[best_split] + values[best_split + 1]) / 2),
    )


def _prune_rule(
    conditions: list[Condition],
    features: Features,
    labels: np.ndarray,
    mask: np.ndarray,
) -> Conjunction:
    """Return the shortest rule prefix with the best Laplace-smoothed precision on the held-out examples."""

    def smoothed_precision(rule: Conjunction) -> float:
        covered_labels = labels[mask & rule.holds(features)]
        return (covered_labels.sum() + 1) / (len(covered_labels) + 2)

    return max(
        (Conjunction(tuple(conditions[: last + 1])) for last in range(len(conditions))),
        key=smoothed_precision,
    )
