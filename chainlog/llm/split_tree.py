"""A tree over vectors that parts each node's by their nearest split point and knows how far siblings lie.

Every node has a few split points, and a vector goes to the nearest one's subtree (so a node is cut by many
hyperplanes at once). For each split point, the node keeps the range of its distances to the vectors of every
sibling's subtree. A search for vectors at a certain distance, neither nearer nor farther, then rules subtrees out: by
the triangle inequality, the range and the query's own distance to the split point leave only certain distances.

The origin takes part as one more point, so that ranges of lengths are kept too and searches can
ask for inner products. The tree is laid out on a bounded sample; its ranges come from all vectors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from chainlog.llm.whole_vectors import products, squares

FAN_OUT = 8
# Split points are chosen from so many vectors of the sample for each that is needed.
CANDIDATES = 4


def distances(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    """The Euclidean distance from each vector to each point, from exact squares."""
    return np.sqrt((squares(vectors)[:, None] + squares(points) - 2 * products(vectors, points)).astype(np.float64))


def spread_points(sample: np.ndarray, n: int) -> np.ndarray:
    """Up to ``n`` different vectors of the sample that lie far from one another."""
    some = np.unique(sample[: CANDIDATES * n], axis=0)
    chosen = [0]
    nearest = distances(some, some[:1])[:, 0]
    while len(chosen) < n and nearest.max() > 0:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, distances(some, some[chosen[-1:]])[:, 0])
    return some[chosen]


@dataclass
class Node:
    """Split points, with the origin last, and what follows each: another node's number, or -1 - the number of a leaf."""

    points: np.ndarray
    children: list[int]
    # nearest[i, j] and farthest[i, j]: the range of distances from point i to the vectors of subtree j; empty at first.
    nearest: np.ndarray
    farthest: np.ndarray


class SplitTree:
    """The tree's nodes; number 0 is the root. A tree without nodes has the one leaf 0."""

    def __init__(self, sample: np.ndarray, n_rows: int, leaf_rows: int):
        """Cut until a leaf holds about ``leaf_rows`` of ``n_rows`` vectors, as far as the sample can tell."""
        self.nodes: list[Node] = []
        self.n_leaves = 0
        todo: list[tuple[np.ndarray, Node | None, int]] = [(sample, None, 0)]
        while todo:
            own, parent, place = todo.pop()
            points = spread_points(own, FAN_OUT) if len(own) >= 2 * FAN_OUT and len(own) * n_rows > leaf_rows * len(sample) else own[:0]
            if len(points) > 1:
                number, n = len(self.nodes), len(points)
                node = Node(np.vstack([points, 0 * points[:1]]), [0] * n, np.full((n + 1, n), np.inf), np.full((n + 1, n), -np.inf))
                self.nodes.append(node)
                nearest = distances(own, points).argmin(axis=1)
                todo += [(own[nearest == k], node, k) for k in range(n)]
            else:
                number = -1 - self.n_leaves
                self.n_leaves += 1
            if parent:
                parent.children[place] = number

    def leaves(self, vectors: np.ndarray, widen: bool = False) -> np.ndarray:
        """The leaf that each vector belongs to; with ``widen``, ranges on the way come to include the vectors."""
        found = np.zeros(len(vectors), np.int64)
        todo = [(0, np.arange(len(vectors)))] if self.nodes else []
        while todo:
            number, rows = todo.pop()
            node = self.nodes[number]
            away = distances(vectors[rows], node.points)
            nearest = away[:, :-1].argmin(axis=1)
            for k, child in enumerate(node.children):
                mine = nearest == k
                if not mine.any():
                    continue
                if widen:
                    node.nearest[:, k] = np.minimum(node.nearest[:, k], away[mine].min(axis=0))
                    node.farthest[:, k] = np.maximum(node.farthest[:, k], away[mine].max(axis=0))
                if child < 0:
                    found[rows[mine]] = -1 - child
                else:
                    todo.append((child, rows[mine]))
        return found

    def ranges(self) -> list[tuple[int, int, int, float, float]]:
        """(node, point, subtree, nearest, farthest) of each range that is not empty."""
        return [
            (number, int(i), int(j), float(node.nearest[i, j]), float(node.farthest[i, j]))
            for number, node in enumerate(self.nodes)
            for i, j in zip(*np.nonzero(node.nearest <= node.farthest))
        ]

    def set_range(self, node: int, point: int, subtree: int, nearest: float, farthest: float) -> None:
        self.nodes[node].nearest[point, subtree], self.nodes[node].farthest[point, subtree] = nearest, farthest

    def leaves_within(self, vector: np.ndarray, windows: list[tuple[float, float]]) -> list[int]:
        """The leaves that may hold a vector whose inner product with ``vector`` is in one of the windows."""
        if not self.nodes:
            return [0]
        found, todo, length = [], [0], float(squares(vector[None])[0])
        low, high = np.array(windows, np.float64).reshape(-1, 2).T[:, :, None]
        while todo:
            node = self.nodes[todo.pop()]
            away = distances(vector[None], node.points)[0][:, None]
            # A subtree's vectors are at least and at most so far away, by the triangle over each point.
            least = np.maximum(away - node.farthest, node.nearest - away).max(axis=0)
            most = (away + node.farthest).min(axis=0)
            # Inner products of the window, for vectors of the subtree's lengths, are a ring of distances.
            inner = length + node.nearest[-1] ** 2 - 2 * high
            outer = length + node.farthest[-1] ** 2 - 2 * low
            slack = 1e-6 * (1 + length + node.farthest[-1] ** 2)
            hit = (np.maximum(least, 0) ** 2 <= outer + slack) & (np.sign(most) * most**2 >= inner - slack)
            for k in np.flatnonzero(hit.any(axis=0)):
                child = node.children[k]
                if child < 0:
                    found.append(-1 - child)
                else:
                    todo.append(child)
        return found
