"""An M-tree (Ciaccia, Patella and Zezula, 1997) for exact maximum inner product search.

The inner product is not a metric, so vectors are scaled into the unit ball and mapped onto the unit
sphere by adding one dimension, and queries are normalised to unit length. In that space, a smaller
distance means a higher inner product. Distances are only used for pruning; ranking uses the scores.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

PAGE_CAPACITY = 32
# Added to every pruning bound so that floating-point error in a distance never prunes a tie.
DISTANCE_TOLERANCE = 1e-6
# Larger than any distance on the unit sphere.
UNBOUNDED_RADIUS = 3.0
# An entry with no child is a leaf entry (a stored vector); an entry with no row is an empty slot.
ENTRY_DTYPE = np.dtype(
    [("row", "i8"), ("child", "i8"), ("radius", "f8"), ("to_parent", "f8")]
)
NULL_INDEX = -1


class SearchHits(NamedTuple):
    """Parallel arrays of (query index, vector index) pairs with their scores and distances."""

    query: np.ndarray
    row: np.ndarray
    score: np.ndarray
    distance: np.ndarray

    def chosen(self, indexer: np.ndarray) -> SearchHits:
        """Return the hits selected by a boolean mask or an index array."""
        return SearchHits(*(values[indexer] for values in self))


class MTree:
    """A balanced, bulk-loaded M-tree. Requires at least one vector.

    Each entry stores a routing vector, the covering radius of its subtree, and its distance to the
    parent routing vector. ``computed`` counts the inner products evaluated across all searches.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids = ids
        self.vectors = vectors
        self.computed = 0
        norms = np.linalg.norm(vectors, axis=1)
        self._scale = norms.max() or 1.0
        extra_dim = np.sqrt(1 - (norms / self._scale) ** 2)
        points = np.column_stack([vectors / self._scale, extra_dim])
        subtree_capacity = 1
        while subtree_capacity * PAGE_CAPACITY < len(ids):
            subtree_capacity *= PAGE_CAPACITY
        pages: list[np.ndarray] = []
        _add_page(pages, points, np.arange(len(ids)), subtree_capacity, parent=None)
        self._row, self._child, self._radius, self._to_parent = (
            np.array([page[field] for page in pages]) for field in ENTRY_DTYPE.names
        )

    def search(self, ids: np.ndarray | None, queries: np.ndarray, k: int) -> SearchHits:
        """Return the top ``k`` vectors per query, excluding its own id and breaking ties by smaller id.

        Runs a best-first search vectorised across queries. Each query has a priority queue of pages
        keyed by lower-bound distance, and stops once its next page cannot contain a better vector.
        """
        norms = np.linalg.norm(queries, axis=1)
        cosine_scale = 1 / (np.where(norms > 0, norms, 1) * self._scale)
        queue = np.full((len(queries), len(self._row)), np.inf)
        queue[:, 0] = 0
        routing_distance = np.zeros_like(queue)
        search_radius = np.full(len(queries), UNBOUNDED_RADIUS)
        top_k = SearchHits(
            *(np.empty(0, dtype) for dtype in (int, int, self.vectors.dtype, float))
        )
        while True:
            page = queue.argmin(axis=1)
            active = np.flatnonzero(queue[np.arange(len(page)), page] <= search_radius)
            if not len(active):
                return top_k
            page = page[active]
            queue[active, page] = np.inf

            # Prune entries with the triangle inequality on stored distances before computing scores.
            lower_bound = np.abs(
                routing_distance[active, page, None] - self._to_parent[page]
            )
            lower_bound -= self._radius[page]
            active_idx, slot = np.nonzero(
                (lower_bound <= search_radius[active, None])
                & (self._row[page] != NULL_INDEX)
            )
            query = active[active_idx]
            entry = (page[active_idx], slot)
            row, child = self._row[entry], self._child[entry]
            score = np.einsum("ij,ij->i", queries[query], self.vectors[row])
            distance = np.sqrt(np.maximum(2 - 2 * (score * cosine_scale[query]), 0))
            self.computed += len(score)

            is_routing = child != NULL_INDEX
            queue[query[is_routing], child[is_routing]] = (
                distance - self._radius[entry]
            )[is_routing]
            routing_distance[query[is_routing], child[is_routing]] = distance[
                is_routing
            ]
            is_hit = ~is_routing & (distance <= search_radius[query])
            if ids is not None:
                is_hit &= self.ids[row] != ids[query]
            if is_hit.any():
                top_k, kth_hits = self._merge(
                    top_k, SearchHits(query, row, score, distance).chosen(is_hit), k
                )
                search_radius[kth_hits.query] = kth_hits.distance + DISTANCE_TOLERANCE

    def _merge(
        self, top_k: SearchHits, new_hits: SearchHits, k: int
    ) -> tuple[SearchHits, SearchHits]:
        """Return the merged top ``k`` hits per query, and the k-th hit of each query that has one."""
        hits = SearchHits(*map(np.concatenate, zip(top_k, new_hits)))
        hits = hits.chosen(np.lexsort((self.ids[hits.row], -hits.score, hits.query)))
        rank = np.arange(len(hits.query)) - np.searchsorted(hits.query, hits.query)
        return hits.chosen(rank < k), hits.chosen(rank == k - 1)


def _add_page(
    pages: list[np.ndarray],
    points: np.ndarray,
    rows: np.ndarray,
    subtree_capacity: int,
    parent: int | None,
) -> int:
    """Append a page for ``rows``, with up to ``subtree_capacity`` rows per entry, and return its index."""
    page_index = len(pages)
    page = np.array([(NULL_INDEX, NULL_INDEX, 0, 0)] * PAGE_CAPACITY, ENTRY_DTYPE)
    pages.append(page)
    entries = page[: -(-len(rows) // subtree_capacity)]
    if subtree_capacity == 1:
        entries["row"] = rows
    else:
        for entry, partition in zip(
            entries, _partition_points(points, rows, len(entries))
        ):
            routing_row = partition[
                _distances(points[partition], points[partition].mean(axis=0)).argmin()
            ]
            entry["row"] = routing_row
            entry["radius"] = _distances(points[partition], points[routing_row]).max()
            entry["child"] = _add_page(
                pages, points, partition, subtree_capacity // PAGE_CAPACITY, routing_row
            )
    if parent is not None:
        entries["to_parent"] = _distances(points[entries["row"]], points[parent])
    return page_index


def _partition_points(
    points: np.ndarray, rows: np.ndarray, num_parts: int
) -> list[np.ndarray]:
    """Split ``rows`` evenly by recursively bisecting along the axis between two distant pivots."""
    if num_parts == 1:
        return [rows]
    subset = points[rows]
    pivot_a = subset[_distances(subset, subset[0]).argmax()]
    pivot_b = subset[_distances(subset, pivot_a).argmax()]
    rows = rows[np.argsort(subset @ (pivot_b - pivot_a), kind="stable")]
    num_left = num_parts // 2
    split = len(rows) * num_left // num_parts
    return _partition_points(points, rows[:split], num_left) + _partition_points(
        points, rows[split:], num_parts - num_left
    )


def _distances(points: np.ndarray, target: np.ndarray) -> np.ndarray:
    return np.linalg.norm(points - target, axis=1)
