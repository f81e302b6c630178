"""Minimum-cost binary labelling of a graph using max-flow/min-cut."""

from collections.abc import Iterable, Sequence


def find_source_side(
    gains: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of a minimum cut.

    A positive gain gives the capacity of an edge from the source, and a negative gain that of an
    edge to the sink. ``edges`` holds undirected ``(u, v, capacity)`` edges, where the capacity is
    the cost of cutting the edge. Ties go to the cut with the fewest nodes on the source side.
    """
    excess = list(gains)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity

    while True:
        parents = _build_bfs_tree(excess, residual)
        deficit_nodes = [node for node in parents if excess[node] < 0]
        if not deficit_nodes:
            return [node in parents for node in range(len(excess))]
        for target in deficit_nodes:
            _augment(target, parents, excess, residual)


def _build_bfs_tree(
    excess: list[int], residual: list[dict[int, int]]
) -> dict[int, int | None]:
    """Return the BFS parent map, starting from all nodes with residual capacity from the source."""
    queue = [node for node, amount in enumerate(excess) if amount > 0]
    parents: dict[int, int | None] = dict.fromkeys(queue)
    for node in queue:
        if excess[node] >= 0:
            for neighbour, capacity in residual[node].items():
                if capacity and neighbour not in parents:
                    parents[neighbour] = node
                    queue.append(neighbour)
    return parents


def _augment(
    target: int,
    parents: dict[int, int | None],
    excess: list[int],
    residual: list[dict[int, int]],
) -> None:
    """Push the bottleneck flow along the BFS path to ``target``, a node connected to the sink."""
    path, node, flow = [], target, -excess[target]
    while flow and (parent := parents[node]) is not None:
        path.append((parent, node))
        flow = min(flow, residual[parent][node])
        node = parent
    if flow := flow and min(flow, excess[node]):
        excess[node] -= flow
        excess[target] += flow
        for u, v in path:
            residual[u][v] -= flow
            residual[v][u] += flow
