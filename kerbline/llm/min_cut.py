"""Minimum-cost binary labelling of graph nodes, with a penalty for neighbours that differ, solved as a minimum cut.

See Greig, Porteous and Seheult, "Exact Maximum A Posteriori Estimation for Binary Images" (1989).
"""

from collections.abc import Iterable, Sequence


def _levels(excess: list[int], residual: list[dict[int, int]]) -> dict[int, int]:
    """Return the BFS level of each node reachable from the source in the residual graph."""
    queue = [node for node, amount in enumerate(excess) if amount > 0]
    levels = dict.fromkeys(queue, 0)
    for node in queue:
        for neighbour, capacity in residual[node].items():
            if capacity and neighbour not in levels:
                levels[neighbour] = levels[node] + 1
                queue.append(neighbour)
    return levels


def _push_blocking_flow(
    excess: list[int], residual: list[dict[int, int]], levels: dict[int, int]
) -> None:
    """Push flow along augmenting paths in the level graph until none remain."""
    successors = {
        node: [
            neighbour
            for neighbour in residual[node]
            if levels.get(neighbour) == level + 1
        ]
        for node, level in levels.items()
    }
    for start in [node for node, level in levels.items() if level == 0]:
        path = [start]
        while path and excess[start] > 0:
            node = path[-1]
            if excess[node] < 0:
                path_edges = list(zip(path, path[1:], strict=False))
                bottleneck = min(
                    excess[start],
                    -excess[node],
                    *(residual[a][b] for a, b in path_edges)
                )
                for a, b in path_edges:
                    residual[a][b] -= bottleneck
                    residual[b][a] += bottleneck
                excess[start] -= bottleneck
                excess[node] += bottleneck
                path = [start]
            elif not successors[node]:
                path.pop()
                if path:
                    successors[path[-1]].pop()
            elif residual[node][successors[node][-1]]:
                path.append(successors[node][-1])
            else:
                successors[node].pop()


def min_cut_source_side(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of the minimum cut, using Dinic's maximum flow algorithm.

    A positive terminal capacity gives the node an arc from the source, and a negative one gives it an arc to the sink.
    An edge ``(a, b, capacity)`` costs ``capacity`` if the cut separates its endpoints. Ties are broken in favour of
    the cut with the smallest source side.
    """
    excess = list(terminal_capacities)
    residual = [{} for _ in terminal_capacities]
    for a, b, capacity in edges:
        residual[a][b] = residual[b][a] = residual[a].get(b, 0) + capacity
    while True:
        levels = _levels(excess, residual)
        if all(excess[node] >= 0 for node in levels):
            return [node in levels for node in range(len(excess))]
        _push_blocking_flow(excess, residual, levels)
