"""Optimal binary graph partitioning using max-flow/min-cut (Greig, Porteous and Seheult, 1989)."""

from collections import deque
from collections.abc import Iterable, Sequence


def find_source_partition(
    gains: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return a mask of the nodes that maximize total `gains` minus the capacity of the undirected `edges` cut.

    A positive gain is the capacity from the source to the node; a negative gain is the capacity from the node to the
    sink. Flow is pushed along shortest augmenting paths. The nodes still reachable from the source then form the
    source side of a minimum cut. Ties are broken in favour of the partition with the fewest nodes.
    """
    supply = list(gains)
    residual: list[dict[int, int]] = [{} for _ in supply]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity

    # Once a node has no path to the sink it cannot regain one, so later searches skip it.
    is_source_side = [False] * len(supply)
    for start in range(len(supply)):
        while supply[start] > 0 and not is_source_side[start]:
            parents, queue = {start: start}, deque([start])
            while queue and supply[queue[0]] >= 0:
                node = queue.popleft()
                for neighbour, capacity in residual[node].items():
                    if (
                        capacity
                        and neighbour not in parents
                        and not is_source_side[neighbour]
                    ):
                        parents[neighbour] = node
                        queue.append(neighbour)
            if queue:
                _augment_path(supply, residual, parents, start, queue[0])
            else:
                for node in parents:
                    is_source_side[node] = True
    return is_source_side


def _augment_path(
    supply: list[int],
    residual: list[dict],
    parents: dict[int, int],
    start: int,
    end: int,
) -> None:
    path, node = [], end
    while node != start:
        path.append((parents[node], node))
        node = parents[node]
    flow = min(
        supply[start], -supply[end], *(residual[tail][head] for tail, head in path)
    )
    supply[start] -= flow
    supply[end] += flow
    for tail, head in path:
        residual[tail][head] -= flow
        residual[head][tail] += flow
