"""Exact maximum inner product search over the sparse integer vectors of one shard (Ram and Gray, 2012).

Each node's vectors lie in a ball around its centroid, so their scores are bounded by the centroid's score plus the
radius times the query norm. Terms that appear in none of the node's vectors are excluded from that norm.

Texts differ mostly in terms that are absent from the query, which makes this bound loose. A second radius is computed
over the query's terms only, from the centroid to the point formed by the node's per-term maxima. No vector scores
higher than that point, so the bound uses the smaller of the two radii.

The tree is complete, with 1-based heap indexing, and the vectors are stored in tree order. Each node is therefore a
contiguous index range whose centroid can be computed from prefix sums, so only the radii need to be stored.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Radii and bounds are doubles. Each is inflated by this relative tolerance, which exceeds any rounding error.
_ROUNDING_TOLERANCE = 1e-6
_SPLIT_ROUNDS = 2


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format. All stored values are positive."""

    row: np.ndarray
    term: np.ndarray
    value: np.ndarray

    def only(self, row_mask: np.ndarray) -> SparseRows:
        """Return the rows selected by ``row_mask``, reindexed from 0."""
        entries = np.flatnonzero(row_mask[self.row])
        return SparseRows(
            (np.cumsum(row_mask) - 1)[self.row[entries]],
            self.term[entries],
            self.value[entries],
        )


def build_ball_tree(
    vectors: SparseRows, num_rows: int, dim: int, leaf_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build a ball tree and return the row indices in tree order and the radius of each node."""
    num_leaves = 1 << (-(-num_rows // leaf_size) - 1).bit_length()
    radii = np.zeros(2 * num_leaves)
    sq_norms = np.bincount(vectors.row, np.square(vectors.value, dtype=float), num_rows)

    def build_subtree(
        node: int, rows: np.ndarray, node_vectors: SparseRows
    ) -> np.ndarray:
        def weighted_sum(weights: np.ndarray) -> np.ndarray:
            return np.bincount(
                node_vectors.term, node_vectors.value * weights[node_vectors.row], dim
            )

        def project(direction: np.ndarray) -> np.ndarray:
            return np.bincount(
                node_vectors.row,
                node_vectors.value * direction[node_vectors.term],
                len(rows),
            )

        centroid_dots = project(
            np.bincount(node_vectors.term, node_vectors.value, dim)
        ) / len(rows)
        sq_distances = (sq_norms[rows] + centroid_dots.mean()) * (
            1 + _ROUNDING_TOLERANCE
        ) - 2 * centroid_dots
        radii[node] = np.sqrt(sq_distances.max())
        if node >= num_leaves:
            return rows

        # Approximate the direction of maximum variance by power iteration, starting from the farthest vector.
        projection = np.arange(len(rows)) == sq_distances.argmax()
        for _ in range(_SPLIT_ROUNDS):
            projection = project(weighted_sum(projection - projection.mean()))
        is_left = np.argsort(np.argsort(projection, kind="stable")) < len(rows) // 2
        children = enumerate((is_left, ~is_left), start=2 * node)
        return np.concatenate(
            [
                build_subtree(child, rows[mask], node_vectors.only(mask))
                for child, mask in children
            ]
        )

    return (
        build_subtree(
            1,
            np.arange(num_rows),
            SparseRows(vectors.row, vectors.term, vectors.value.astype(float)),
        ),
        radii,
    )


class BallTree:
    """A ball tree over the vectors of ``ids``. Expects vectors in tree order and entries sorted by term, then row."""

    def __init__(self, ids: np.ndarray, vectors: SparseRows, radii: np.ndarray):
        self.ids = ids
        self.leaves = len(radii) // 2
        self._vectors = vectors
        self._radius = radii
        self._keys = vectors.term * len(ids) + vectors.row
        self._sums = np.cumsum(np.append(0, vectors.value))
        self.first = np.zeros(len(radii), np.int64)
        self.end = np.full(len(radii), len(ids))
        for node in range(1, self.leaves):
            start = self.first[node]
            end = self.end[node]
            children = slice(2 * node, 2 * node + 2)
            self.first[children], self.end[children] = (start, (start + end) // 2), (
                (start + end) // 2,
                end,
            )
        self._peaks = np.stack(
            [self._peaks_at(depth) for depth in range(self.leaves.bit_length())]
        )

    def bounds(self, queries: SparseRows, nodes: np.ndarray) -> np.ndarray:
        """Return an upper bound on each query's score against the vectors in its node."""
        low, high = self._entries(queries, nodes)
        has_term = high > low
        depth = np.frexp(nodes)[1] - 1
        weight = queries.value.astype(float) * has_term
        centroid = (self._sums[high] - self._sums[low]) / (self.end - self.first)[
            nodes
        ][queries.row]
        delta = self._peaks[depth[queries.row], low] * has_term - centroid
        dot, *sq_norms = (
            np.bincount(queries.row, x, len(nodes))
            for x in (weight * centroid, weight**2, delta**2)
        )
        query_norm, projected_radius = np.sqrt(sq_norms)
        return (
            dot + query_norm * np.minimum(self._radius[nodes], projected_radius)
        ) * (1 + _ROUNDING_TOLERANCE)

    def scores(
        self, queries: SparseRows, nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return exact scores and ids for the vectors in each query's node. Scores of smaller nodes are zero-padded."""
        low, high = self._entries(queries, nodes)
        query_entry, vector_entry = expand_ranges(low, high)
        query_idx = queries.row[query_entry]
        starts = self.first[nodes]
        scores = np.zeros((len(nodes), (self.end[nodes] - starts).max()), np.int64)
        flat_idx = (
            query_idx * scores.shape[1]
            + self._vectors.row[vector_entry]
            - starts[query_idx]
        )
        np.add.at(
            scores.ravel(),
            flat_idx,
            queries.value[query_entry] * self._vectors.value[vector_entry],
        )
        return scores, self.ids.take(
            starts[:, None] + np.arange(scores.shape[1]), mode="clip"
        )

    def _peaks_at(self, depth: int) -> np.ndarray:
        """Return the maximum of each (term, node) group at ``depth``, stored at the index of its first entry."""
        edges = self.first[2**depth : 2 ** (depth + 1)]
        node_start = np.repeat(edges, np.diff(edges, append=len(self.ids)))[
            self._vectors.row
        ]
        group_starts = np.flatnonzero(
            np.diff(self._keys - self._vectors.row + node_start, prepend=-1)
        )
        maxima = np.zeros(
            len(self._sums), np.min_scalar_type(self._vectors.value.max(initial=0))
        )
        maxima[group_starts] = np.maximum.reduceat(self._vectors.value, group_starts)
        return maxima

    def _entries(self, queries: SparseRows, nodes: np.ndarray) -> list[np.ndarray]:
        base_key = queries.term * len(self.ids)
        return [
            np.searchsorted(self._keys, base_key + edge[nodes][queries.row])
            for edge in (self.first, self.end)
        ]


class TopScores:
    """Tracks the top ``k`` positive ``scores`` and their ``ids`` for each query. Ties go to the smaller id.

    A score below the query's threshold in ``floors`` is known to be outranked elsewhere and is treated as 0.
    """

    def __init__(self, num_queries: int, k: int, floors: np.ndarray | int = 1):
        self.scores, self.ids = np.zeros((2, num_queries, k), np.int64)
        self._needed = np.full(num_queries, floors, np.int64)
        self.pairs_scored = 0

    def search(self, tree: BallTree, queries: SparseRows) -> None:
        """Run a best-first search for each query until no remaining node can change its top ``k``."""
        frontier = np.zeros((len(self.scores), 2 * tree.leaves))
        frontier[:, 1] = tree.bounds(queries, np.ones(len(frontier), np.int64))
        while True:
            node = frontier.argmax(axis=1)
            bound = frontier.max(axis=1)
            is_active = bound >= self._needed
            if not is_active.any():
                return
            frontier[is_active, node[is_active]] = 0
            if (at_leaf := is_active & (node >= tree.leaves)).any():
                self._offer(at_leaf, *tree.scores(queries.only(at_leaf), node[at_leaf]))
                self.pairs_scored += (tree.end - tree.first)[node[at_leaf]].sum()
            if (at_internal := is_active & (node < tree.leaves)).any():
                internal_queries = queries.only(at_internal)
                for child in (2 * node[at_internal], 2 * node[at_internal] + 1):
                    frontier[at_internal, child] = np.minimum(
                        bound[at_internal], tree.bounds(internal_queries, child)
                    )

    def _offer(
        self, query_mask: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        scores = scores * (scores >= self._needed[query_mask, None])
        has_hits = scores.any(axis=1)
        rows = np.flatnonzero(query_mask)[has_hits]
        scores, ids = np.hstack([self.scores[rows], scores[has_hits]]), np.hstack(
            [self.ids[rows], ids[has_hits]]
        )
        top_idx = np.lexsort((ids, -scores))[:, : self.scores.shape[1]]
        self.scores[rows], self.ids[rows] = (
            np.take_along_axis(values, top_idx, axis=1) for values in (scores, ids)
        )
        self._needed[rows] = np.maximum(self._needed[rows], self.scores[rows, -1])


def expand_ranges(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand the half-open ranges ``[low, high)`` and return the range index and value of each element."""
    range_idx = np.repeat(np.arange(len(low)), high - low)
    return (
        range_idx,
        np.arange(len(range_idx)) + (high - np.cumsum(high - low))[range_idx],
    )
