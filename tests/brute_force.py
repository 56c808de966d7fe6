"""Brute-force reference implementations of selected jobs, for inputs that fit in memory."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Iterator
from fractions import Fraction
from itertools import count
from statistics import mean, pvariance


def allocated(requests: Iterable[tuple]) -> Iterator[tuple]:
    """Allocate stock sequentially to (product, order, units, opening stock) requests."""
    stock = {}
    for product, order, units, opening_stock in requests:
        available = stock.setdefault(product, opening_stock)
        accepted = units <= max(available, 0)
        stock[product] = available - units * accepted
        yield product, order, units, accepted, stock[product]


def find_connected_components(edges: Iterable[tuple[Hashable, Hashable]]) -> list[list]:
    """Return the sorted nodes of each connected component."""
    components: list[set] = []
    for edge in edges:
        overlapping = [
            component for component in components if not component.isdisjoint(edge)
        ]
        components = [
            component for component in components if component.isdisjoint(edge)
        ] + [set(edge).union(*overlapping)]
    return [sorted(component) for component in components]


def find_demand_spikes(units_by_hour: dict) -> list[tuple]:
    """Return (hour, units, iteration, final mean) for each high outlier removed by iterative 3-sigma clipping."""
    remaining, spikes = {
        hour: Fraction(units) for hour, units in units_by_hour.items()
    }, []
    for iteration in count(1):
        mean_units, variance = mean(remaining.values()), pvariance(remaining.values())
        outliers = [
            hour
            for hour, units in remaining.items()
            if units > mean_units and (units - mean_units) ** 2 > 9 * variance
        ]
        if not outliers:
            return [(*spike, float(mean_units)) for spike in spikes]
        spikes += [(hour, int(remaining.pop(hour)), iteration) for hour in outliers]
