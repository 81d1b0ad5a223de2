"""Minimum-cost flow by successive shortest paths, for networks with a few arcs per shard."""

from collections import defaultdict, deque
from collections.abc import Hashable, Iterable, Iterator, Sequence
from typing import NamedTuple


class Arc(NamedTuple):
    tail: Hashable
    head: Hashable
    capacity: int
    cost: int = 0


def solve_min_cost_flow(
    arcs: Sequence[Arc], source: Hashable, sink: Hashable
) -> list[tuple[list[Hashable], int]]:
    """Return the min-cost max flow as (path, flow) pairs, where each path lists its nodes after ``source``."""
    # Index 2i is the i-th arc and 2i + 1 is its reverse, whose residual capacity equals the current flow.
    residual_arcs = [
        residual_arc
        for arc in arcs
        for residual_arc in (arc, Arc(arc.head, arc.tail, 0, -arc.cost))
    ]
    residual_capacity = [arc.capacity for arc in residual_arcs]
    # Break cost ties by arc count so that the shortest-path subgraph is acyclic.
    lengths = [arc.cost * len(residual_arcs) + 1 for arc in residual_arcs]

    while sink in (
        distance := _compute_shortest_distances(
            residual_arcs, lengths, residual_capacity, source
        )
    ):
        admissible_arc_ids = [
            arc_id
            for arc_id, arc in enumerate(residual_arcs)
            if residual_capacity[arc_id]
            and arc.tail in distance
            and distance[arc.head] == distance[arc.tail] + lengths[arc_id]
        ]
        for path, flow in _augment_paths(
            residual_arcs, admissible_arc_ids, residual_capacity, source, sink
        ):
            for arc_id in path:
                residual_capacity[arc_id ^ 1] += flow

    paths = _augment_paths(
        arcs, range(len(arcs)), residual_capacity[1::2], source, sink
    )
    return [([arcs[arc_id].head for arc_id in path], flow) for path, flow in paths]


def _group_arcs_by_tail(
    arcs: Sequence[Arc], arc_ids: Iterable[int]
) -> dict[Hashable, deque[int]]:
    outgoing = defaultdict(deque)
    for arc_id in arc_ids:
        outgoing[arcs[arc_id].tail].append(arc_id)
    return outgoing


def _compute_shortest_distances(
    arcs: Sequence[Arc],
    lengths: list[int],
    residual_capacity: list[int],
    source: Hashable,
) -> dict[Hashable, int]:
    """Compute Bellman-Ford distances from ``source`` over arcs with residual capacity."""
    outgoing = _group_arcs_by_tail(
        arcs, (arc_id for arc_id in range(len(arcs)) if residual_capacity[arc_id])
    )
    distance, queue = {source: 0}, deque([source])
    while queue:
        node = queue.popleft()
        for arc_id in outgoing[node]:
            head = arcs[arc_id].head
            new_distance = distance[node] + lengths[arc_id]
            if head not in distance or new_distance < distance[head]:
                distance[head] = new_distance
                queue.append(head)
    return distance


def _augment_paths(
    arcs: Sequence[Arc],
    arc_ids: Iterable[int],
    residual_capacity: list[int],
    source: Hashable,
    sink: Hashable,
) -> Iterator[tuple[list[int], int]]:
    """Yield the (path, flow) pairs of a blocking flow over ``arc_ids``, reducing ``residual_capacity`` in place."""
    outgoing, path = _group_arcs_by_tail(arcs, arc_ids), []
    while outgoing[source]:
        node = arcs[path[-1]].head if path else source
        if node == sink:
            flow = min(residual_capacity[arc_id] for arc_id in path)
            for arc_id in path:
                residual_capacity[arc_id] -= flow
            yield path, flow
            path = []
        elif not outgoing[node]:
            outgoing[arcs[path.pop()].tail].popleft()
        elif residual_capacity[outgoing[node][0]]:
            path.append(outgoing[node][0])
        else:
            outgoing[node].popleft()
