"""Segmentation lattices over byte strings, searched with a forward Viterbi pass and backward A*.

Scores are integers so that sums are exact and tie-breaking is deterministic across batches.
"""

import heapq
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from reelmood.llm.chunks import lengths_to_offsets, find_run_starts

UNREACHABLE = 1 << 62


class Edges(NamedTuple):
    """Piece matches as parallel arrays of start offset, length in bytes and piece id."""

    places: np.ndarray
    lengths: np.ndarray
    pieces: np.ndarray


class Lattices:
    """Lattices for a batch of segments, delimited by consecutive ``offsets`` into one byte string.

    A segment of n bytes has n + 1 nodes. The forward pass computes the best score to each node, vectorized over
    all segments. An edge's loss is the best score at its head minus the best score to that head via the edge.
    """

    def __init__(self, offsets: np.ndarray, edges: Edges, piece_scores: np.ndarray):
        segment_count = len(offsets) - 1
        segment_ids = np.repeat(
            np.arange(segment_count, dtype=np.int32), np.diff(offsets)
        )[edges.places]
        tails = edges.places + segment_ids
        heads = tails + edges.lengths
        edge_scores = piece_scores[edges.pieces]
        self._first_nodes = offsets[:-1] + np.arange(segment_count)
        self._last_nodes = offsets[1:] + np.arange(segment_count)

        node_scores = np.full(offsets[-1] + segment_count, -UNREACHABLE)
        node_scores[self._first_nodes] = 0
        depths = heads - self._first_nodes[segment_ids]
        by_depth = np.argsort(
            depths.astype(np.min_scalar_type(depths.max(initial=0))), kind="stable"
        )
        for start, end in pairwise(
            [*find_run_starts(depths[by_depth]).tolist(), len(depths)]
        ):
            level = by_depth[start:end]
            np.maximum.at(
                node_scores,
                heads[level],
                node_scores[tails[level]] + edge_scores[level],
            )
        self.best_scores = node_scores[self._last_nodes]

        by_head = np.argsort(heads, kind="stable")
        self._entering = lengths_to_offsets(
            np.bincount(heads, minlength=len(node_scores))
        )
        self._losses = (node_scores[heads] - node_scores[tails] - edge_scores)[by_head]
        self._tails = tails[by_head]
        self._pieces = edges.pieces[by_head]
        self._heads = heads[by_head]

    def best_paths(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the piece ids on each segment's best path, their offsets, and the loss of each second-best path.

        Ties go to the path whose last differing piece is longer. The loss is ``UNREACHABLE`` for a segment
        with only one path.
        """
        zero_loss_edges = np.flatnonzero(self._losses == 0)
        best_edge = np.full(len(self._entering) - 1, -1)
        np.maximum.at(best_edge, self._heads[zero_loss_edges], zero_loss_edges)

        on_path = np.zeros(len(self._losses), bool)
        edges = best_edge[self._last_nodes]
        while len(edges := edges[edges >= 0]):
            on_path[edges] = True
            edges = best_edge[self._tails[edges]]

        # The second-best path merges into the best path through exactly one off-path edge.
        joins_path = on_path[best_edge[self._heads]] & ~on_path
        first_edges = self._entering[self._first_nodes]
        second_best_losses = np.minimum.reduceat(
            np.where(joins_path, self._losses, UNREACHABLE), first_edges
        )
        return (
            self._pieces[on_path],
            lengths_to_offsets(np.add.reduceat(on_path, first_edges)),
            second_best_losses,
        )

    def ranked_paths(
        self, segment_ids: Sequence[int]
    ) -> Iterator[tuple[int, list[list[int]]]]:
        """Yield ``(loss, piece ids per segment)`` for every path through the concatenated segments, best first.

        The A* search runs backward. A node's forward score is an exact heuristic for the remaining path,
        so partial paths are ranked by cumulative loss and there are no dead ends.
        """
        first_nodes = self._first_nodes[segment_ids].tolist()
        last_nodes = self._last_nodes[segment_ids].tolist()
        in_edge_offsets, losses, tails, pieces = map(
            memoryview, (self._entering, self._losses, self._tails, self._pieces)
        )
        # Break ties in LIFO order so that one path is completed before the next is expanded.
        tiebreaker = 0
        frontier = [(0, 0, len(segment_ids) - 1, last_nodes[-1], None)]
        while frontier:
            loss, _, segment_index, node, suffix = heapq.heappop(frontier)
            if node == first_nodes[segment_index]:
                if segment_index == 0:
                    yield loss, _backtrack(suffix, len(segment_ids))
                    continue
                segment_index, node = segment_index - 1, last_nodes[segment_index - 1]
            for edge in range(in_edge_offsets[node], in_edge_offsets[node + 1]):
                tiebreaker -= 1
                heapq.heappush(
                    frontier,
                    (
                        loss + losses[edge],
                        tiebreaker,
                        segment_index,
                        tails[edge],
                        (segment_index, pieces[edge], suffix),
                    ),
                )


def _backtrack(path: tuple | None, segment_count: int) -> list[list[int]]:
    pieces = [[] for _ in range(segment_count)]
    while path:
        segment_index, piece_id, path = path
        pieces[segment_index].append(piece_id)
    return pieces
