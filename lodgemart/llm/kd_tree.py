"""A kd-tree for incremental nearest-neighbour search (Hjaltason and Samet, 1999)."""

import heapq
import math
from collections.abc import Iterator

import numpy as np

LEAF_POINTS = 256


class KdTree:
    """A kd-tree split at the median of the widest dimension, with a bounding box per node."""

    def __init__(self, points: np.ndarray, leaf_points: int = LEAF_POINTS) -> None:
        indices_by_node = [np.arange(len(points))]
        self._children: dict[int, tuple[int, int]] = {}
        self._leaves: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        boxes = []
        for node, indices in enumerate(indices_by_node):
            coords = points[indices]
            boxes.append((coords.min(axis=0), coords.max(axis=0)))
            if len(indices) <= leaf_points:
                self._leaves[node] = indices, np.ascontiguousarray(coords.T)
            else:
                mid = len(indices) // 2
                order = indices[
                    np.argpartition(coords[:, np.ptp(coords, axis=0).argmax()], mid)
                ]
                self._children[node] = len(indices_by_node), len(indices_by_node) + 1
                indices_by_node += [order[:mid], order[mid:]]
        self._low, self._high = np.array(boxes).transpose(1, 0, 2)

    def neighbours(
        self, query: np.ndarray, first: int
    ) -> Iterator[tuple[np.ndarray, float]]:
        """Yield all point indices in growing batches by distance, starting with the nearest ``first``.

        Each batch comes with a squared radius that all later points lie beyond. A node is expanded
        only once its bounding box is within the radius of the current batch.
        """
        box_offsets = query - np.clip(query, self._low, self._high)
        box_distances = np.einsum("ij,ij->i", box_offsets, box_offsets).tolist()
        node_heap = [(box_distances[0], 0)]
        indices, distances = np.zeros(0, np.int64), np.zeros(0)

        def expand_nodes(max_distance: float, target_count: float) -> None:
            nonlocal indices, distances
            leaves, num_points = [], len(indices)
            while (
                node_heap
                and node_heap[0][0] <= max_distance
                and num_points < target_count
            ):
                node = heapq.heappop(node_heap)[1]
                for child in self._children.get(node, ()):
                    heapq.heappush(node_heap, (box_distances[child], child))
                if node in self._leaves:
                    leaves.append(self._leaves[node])
                    num_points += len(leaves[-1][0])
            if leaves:
                new_indices, coords = zip(*leaves)
                offsets = np.concatenate(coords, axis=1)
                offsets -= query[:, None]
                indices = np.concatenate([indices, *new_indices])
                distances = np.concatenate(
                    [distances, np.einsum("ij,ij->j", offsets, offsets)]
                )

        def kth_distance(k: int) -> float:
            return (
                np.partition(distances, k - 1)[k - 1] if len(indices) >= k else math.inf
            )

        batch_size = first
        while node_heap or len(indices):
            expand_nodes(math.inf, target_count=batch_size)
            if node_heap:
                expand_nodes(kth_distance(batch_size), target_count=math.inf)
            radius = kth_distance(batch_size)
            in_radius = distances <= radius
            yield indices.compress(in_radius), radius
            remaining = np.flatnonzero(~in_radius)
            indices, distances = indices.take(remaining), distances.take(remaining)
            batch_size = max(min(2 * batch_size, len(indices) // 4), batch_size)
