"""Subset lattice over a set of filters. Each filter order is a path from the empty set to the full set.

A state is a bitmask of the filters applied so far, and an edge applies one more filter. A filter's effect depends
only on its edge, so ``n * 2 ** (n - 1)`` edges fully describe all ``n!`` orders.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple


class Edge(NamedTuple):
    """An edge applying the filter at index ``number`` in state ``before``. ``orders`` counts the paths through it."""

    before: int
    number: int
    orders: int

    @property
    def after(self) -> int:
        """The state after applying this edge's filter."""
        return self.before | 1 << self.number


def weighted_edges(n_filters: int) -> list[Edge]:
    """Return all edges, each weighted by the number of paths into its source times the number out of its target."""
    states = range(1 << n_filters)
    edges = [
        Edge(state, index, 0)
        for state in states
        for index in range(n_filters)
        if not state >> index & 1
    ]
    n_paths_to = [0] * len(states)
    n_paths_from = [0] * len(states)
    n_paths_to[0] = n_paths_from[-1] = 1
    for edge in edges:
        n_paths_to[edge.after] += n_paths_to[edge.before]
    for edge in reversed(edges):
        n_paths_from[edge.before] += n_paths_from[edge.after]
    return [
        edge._replace(orders=n_paths_to[edge.before] * n_paths_from[edge.after])
        for edge in edges
    ]


def enumerate_paths(edges: list[Edge]) -> Iterator[tuple[Edge, ...]]:
    """Yield every filter order as a tuple of edges."""
    out_edges = {}
    for edge in edges:
        out_edges.setdefault(edge.before, []).append(edge)

    def iter_paths_from(state: int) -> Iterator[tuple[Edge, ...]]:
        if state not in out_edges:
            yield ()
        for edge in out_edges.get(state, ()):
            yield from ((edge, *subpath) for subpath in iter_paths_from(edge.after))

    return iter_paths_from(0)
