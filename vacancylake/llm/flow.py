"""Min-cost max-flow allocation of supply to quotas, on a network of membership patterns and sources."""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Hashable, Iterable, Mapping

# The sources to which a document belongs.
Pattern = tuple[Hashable, ...]


def min_cost_max_flow(
    supply_edges: Iterable[tuple[float, Pattern, int]], quotas: Mapping[Hashable, int]
) -> dict[tuple[Pattern, Hashable], int]:
    """Return the flow from each pattern to each of its sources in a minimum-cost maximum flow.

    A supply edge is a (unit cost, pattern, capacity) tuple; several edges for one pattern model a convex cost.
    Uses the successive shortest path algorithm. Only supply edges have a cost, so the shortest path starts
    with the cheapest one that can still reach an unfilled quota, rerouting existing flow if necessary.
    """
    remaining_quota = defaultdict(int, quotas)
    flow: dict[Hashable, dict[Pattern, int]] = defaultdict(lambda: defaultdict(int))
    saturated: set[Hashable] = set()

    def find_augmenting_path(pattern: Pattern) -> list[tuple[Pattern, Hashable]]:
        """Find an augmenting path by BFS. Each edge after the first reroutes flow from the previous source."""
        paths = {
            source: [(pattern, source)] for source in pattern if source not in saturated
        }
        queue = deque(paths)
        while queue:
            source = queue.popleft()
            if remaining_quota[source] > 0:
                return paths[source]
            for supplier in (
                supplier for supplier, amount in flow[source].items() if amount
            ):
                for neighbor in supplier:
                    if neighbor not in paths and neighbor not in saturated:
                        paths[neighbor] = [*paths[source], (supplier, neighbor)]
                        queue.append(neighbor)
        saturated.update(paths)
        return []

    for _, pattern, capacity in sorted(supply_edges, key=lambda edge: edge[0]):
        while capacity and (path := find_augmenting_path(pattern)):
            reverse_edges = [
                (supplier, source) for (_, source), (supplier, _) in zip(path, path[1:])
            ]
            amount = min(
                capacity,
                remaining_quota[path[-1][1]],
                *(flow[source][supplier] for supplier, source in reverse_edges),
            )
            for supplier, source in path:
                flow[source][supplier] += amount
            for supplier, source in reverse_edges:
                flow[source][supplier] -= amount
            remaining_quota[path[-1][1]] -= amount
            capacity -= amount
    return {
        (supplier, source): amount
        for source, inflows in flow.items()
        for supplier, amount in inflows.items()
        if amount
    }
