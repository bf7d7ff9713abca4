"""A kd-tree over one shard's projected points, with incremental search by increasing radius."""

import heapq
from typing import NamedTuple

import numpy as np

_LEAF_POINTS = 512


class KdSplits(NamedTuple):
    """The split axis and split value of each internal node, in heap order."""

    axes: np.ndarray
    values: np.ndarray

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf containing each point. A point on a split goes to the right child."""
        rows = np.arange(len(points))
        nodes = np.ones(len(points), np.intp)
        for _ in range(len(self.axes).bit_length() - 1):
            nodes = 2 * nodes + (points[rows, self.axes[nodes]] >= self.values[nodes])
        return nodes


class KdTree:
    """A complete binary tree in heap order: node ``i`` has children ``2i`` and ``2i + 1``.

    Each node splits its points in half at the median of its widest axis, even if they are equal.
    """

    def __init__(self, points: np.ndarray, leaf_points: int = _LEAF_POINTS):
        self.first_leaf = 1 << ((len(points) - 1) // leaf_points).bit_length()
        self.low, self.high = np.zeros((2, 2 * self.first_leaf, points.shape[1]))
        self.cuts = KdSplits(
            np.zeros(self.first_leaf, np.intp), np.zeros(self.first_leaf)
        )
        members = {1: np.arange(len(points))}
        for node in range(1, 2 * self.first_leaf):
            node_points = points[members[node]]
            self.low[node], self.high[node] = node_points.min(axis=0), node_points.max(
                axis=0
            )
            if node < self.first_leaf:
                axis = np.argmax(self.high[node] - self.low[node])
                mid = len(node_points) // 2
                rows = members.pop(node)[np.argpartition(node_points[:, axis], mid)]
                members[2 * node], members[2 * node + 1] = rows[:mid], rows[mid:]
                self.cuts.axes[node], self.cuts.values[node] = (
                    axis,
                    points[rows[mid], axis],
                )
        sq_norms = np.square(points).sum(axis=1)
        self.leaves = {
            node: (rows, points[rows], sq_norms[rows]) for node, rows in members.items()
        }


class BestFirstSearch:
    """An incremental search that expands nodes in order of squared distance from ``query``."""

    def __init__(self, tree: KdTree, query: np.ndarray):
        self._tree, self._centre = tree, query
        self._gaps = (
            np.square(query - query.clip(tree.low, tree.high)).sum(axis=1).tolist()
        )
        self._closed = [(self._gaps[1], 1)]
        self._rows = np.empty(0, np.intp)
        self._distances = np.empty(0)

    def frontier(self) -> float:
        """Return a lower bound on the remaining squared distances, or infinity if none remain."""
        min_box_distance = self._closed[0][0] if self._closed else np.inf
        return self._distances.min(initial=min_box_distance)

    def advance(self, sq_radius: float) -> np.ndarray:
        """Return the rows within squared distance ``sq_radius`` that were not already returned."""
        rows, distances = [self._rows], [self._distances]
        doubled_query = 2 * self._centre
        query_sq_norm = self._centre @ self._centre
        while self._closed and self._closed[0][0] <= sq_radius:
            _, node = heapq.heappop(self._closed)
            if node < self._tree.first_leaf:
                for child in (2 * node, 2 * node + 1):
                    heapq.heappush(self._closed, (self._gaps[child], child))
            else:
                members, points, sq_norms = self._tree.leaves[node]
                rows.append(members)
                distances.append(sq_norms - points @ doubled_query + query_sq_norm)
        rows = np.concatenate(rows)
        distances = np.concatenate(distances)
        in_radius = distances <= sq_radius
        self._rows, self._distances = rows[~in_radius], distances[~in_radius]
        return rows[in_radius]
