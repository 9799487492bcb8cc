"""Minimum-cost flow for networks with a few nodes per shard."""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Hashable, Iterator
from dataclasses import dataclass, field


@dataclass(eq=False)
class _Edge:
    head: Hashable
    room: int
    cost: int
    is_forward: bool
    reverse: _Edge = field(init=False, repr=False)


class FlowNetwork:
    """A flow network with integer capacities and costs. Every cycle must have a positive cost."""

    def __init__(self) -> None:
        self._arcs: dict[Hashable, list[_Edge]] = defaultdict(list)

    def connect(
        self, tail: Hashable, head: Hashable, capacity: int, cost: int = 0
    ) -> None:
        """Add a directed edge from ``tail`` to ``head``."""
        forward = _Edge(head, capacity, cost, True)
        backward = _Edge(tail, 0, -cost, False)
        forward.reverse, backward.reverse = backward, forward
        self._arcs[tail].append(forward)
        self._arcs[head].append(backward)

    def cheapest_flow(
        self, source: Hashable, sink: Hashable
    ) -> list[tuple[list[Hashable], int]]:
        """Return the min-cost max flow as (path, flow) pairs. Paths exclude the source.

        Each phase saturates all shortest paths at once, so there is roughly one phase per distinct path cost.
        This consumes the network's capacities in place.
        """
        while sink in (distances := self._distances(source)):
            admissible_edges = {
                node: [
                    edge
                    for edge in self._arcs[node]
                    if distances.get(edge.head) == (cost + edge.cost, hops + 1)
                ]
                for node, (cost, hops) in distances.items()
            }
            for path, flow in _iter_blocking_flow_paths(admissible_edges, source, sink):
                for edge in path:
                    edge.reverse.room += flow
        flow_edges = {
            node: [
                _Edge(edge.head, edge.reverse.room, edge.cost, True)
                for edge in edges
                if edge.is_forward
            ]
            for node, edges in self._arcs.items()
        }
        return [
            ([edge.head for edge in path], flow)
            for path, flow in _iter_blocking_flow_paths(flow_edges, source, sink)
        ]

    def _distances(self, source: Hashable) -> dict[Hashable, tuple[int, int]]:
        """Return the minimum (cost, hops) to each node reachable in the residual graph (Bellman-Ford)."""
        distances = {source: (0, 0)}
        queue = deque([source])
        while queue:
            node = queue.popleft()
            cost, hops = distances[node]
            for edge in self._arcs[node]:
                candidate = (cost + edge.cost, hops + 1)
                if edge.room and (
                    edge.head not in distances or candidate < distances[edge.head]
                ):
                    distances[edge.head] = candidate
                    queue.append(edge.head)
        return distances


def _iter_blocking_flow_paths(
    adjacency: dict, source: Hashable, sink: Hashable
) -> Iterator[tuple[list[_Edge], int]]:
    """Yield a DAG's augmenting paths, consuming residual capacity and pruning saturated or dead-end edges."""
    remaining_edges = {node: edges[::-1] for node, edges in adjacency.items()}
    path: list[_Edge] = []
    while remaining_edges[source]:
        node = path[-1].head if path else source
        if node == sink:
            flow = min(edge.room for edge in path)
            for edge in path:
                edge.room -= flow
            yield path, flow
            path = []
        elif not remaining_edges[node]:
            path.pop()
            remaining_edges[path[-1].head if path else source].pop()
        elif remaining_edges[node][-1].room:
            path.append(remaining_edges[node][-1])
        else:
            remaining_edges[node].pop()
