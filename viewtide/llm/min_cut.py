"""Minimum-cost binary labelling of a small graph, solved as a minimum cut with Dinic's max-flow algorithm."""

from collections.abc import Iterable, Sequence


def find_min_cut_labels(
    biases: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return the boolean node labels that minimize the total cost.

    A positive bias is the cost of labelling its node false; the magnitude of a negative bias is the cost
    of labelling it true. An edge ``(u, v, cost)`` adds its cost if its nodes get different labels. Ties
    are broken in favour of the labelling with the fewest true nodes.
    """
    source, sink = len(biases), len(biases) + 1
    residual: list[dict[int, int]] = [{} for _ in range(sink + 1)]
    for node, bias in enumerate(biases):
        tail, head = (source, node) if bias > 0 else (node, sink)
        residual[tail][head], residual[head][tail] = abs(bias), 0
    for u, v, cost in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + cost
    while sink in (levels := _levels(residual, source)):
        _saturate_shortest_paths(residual, levels, source, sink)
    return [node in levels for node in range(source)]


def _levels(residual: list[dict[int, int]], source: int) -> dict[int, int]:
    """Return the BFS distance from the source to each node reachable in the residual graph."""
    levels, queue = {source: 0}, [source]
    for node in queue:
        for neighbour, capacity in residual[node].items():
            if capacity and neighbour not in levels:
                levels[neighbour] = levels[node] + 1
                queue.append(neighbour)
    return levels


def _saturate_shortest_paths(
    residual: list[dict[int, int]], levels: dict[int, int], source: int, sink: int
) -> None:
    level_graph = {
        node: [head for head in residual[node] if levels.get(head) == level + 1]
        for node, level in levels.items()
    }
    path = [source]
    while path:
        node = path[-1]
        if node == sink:
            edges = list(zip(path, path[1:]))
            flow = min(residual[tail][head] for tail, head in edges)
            for tail, head in edges:
                residual[tail][head] -= flow
                residual[head][tail] += flow
            del path[1:]
        elif not level_graph[node]:
            path.pop()
            if path:
                level_graph[path[-1]].pop()
        elif residual[node][level_graph[node][-1]]:
            path.append(level_graph[node][-1])
        else:
            level_graph[node].pop()
